"""A namespace of tables and the checkpoints of the streams that write to them."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from wardwatch.sources import connectors
from wardwatch.sources.datasets import Dataset
from wardwatch.sources.files import Location
from wardwatch.sources.iceberg import IcebergTable, IcebergMergeTable
from wardwatch.sources.keyed import KeyedTable, revision_log_spec
from wardwatch.sources.parquet import ParquetTable
from wardwatch.sources.scratch import create_scratch_dir
from wardwatch.sources.tables import AppendTable, Table, TableSpec, quoted

DEFAULT_NAMESPACE = "medical"

# URI schemes of stores where a directory rename is a non-atomic, file-by-file copy.
OBJECT_STORE_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cosn",
    "swift",
)


class Lakehouse:
    """A `namespace` under the `warehouse` directory, created if it does not exist.

    Tables use Iceberg if `iceberg_catalog` names a catalog in the session, and Parquet otherwise.
    Parquet tables rely on atomic renames, so they are not allowed on object stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        namespace: str = DEFAULT_NAMESPACE,
        iceberg_catalog: str | None = None,
        checkpoints: str | None = None,
    ):
        self.spark = spark
        self._iceberg = iceberg_catalog is not None
        self._checkpoints = checkpoints or f"{warehouse}/checkpoints/{namespace}"
        scheme = (
            urlsplit(warehouse).scheme
            or urlsplit(str(Location(spark, warehouse))).scheme
        )
        if scheme in OBJECT_STORE_SCHEMES and not self._iceberg:
            raise ValueError(
                f"{warehouse} is an object store, where tables need Iceberg"
            )
        fs_deps = connectors.connectors_for_paths(warehouse, self._checkpoints)
        connectors.require_connectors(
            spark, [connectors.ICEBERG, *fs_deps] if self._iceberg else fs_deps
        )
        self._folder = Location(spark, warehouse) / namespace
        self.namespace = (
            f"{iceberg_catalog}.{namespace}" if self._iceberg else namespace
        )
        location_clause = "" if self._iceberg else f" LOCATION {quoted(self._folder)}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{location_clause}")
        if not self._iceberg:
            registered_uri = unquote(spark.catalog.getDatabase(namespace).locationUri)
            if str(Location(spark, registered_uri)) != str(self._folder):
                raise ValueError(
                    f"the namespace {namespace} already lies in {registered_uri}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch directory, deleted on exit."""
        scratch_dir = create_scratch_dir(spark)
        return cls(spark, str(scratch_dir), namespace=scratch_dir.name)

    def full_name(self, table: str) -> str:
        """Return the fully qualified name of `table`."""
        return f"{self.namespace}.{table}"

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists, even if it was created in an earlier session."""
        if self._iceberg:
            return self.spark.catalog.tableExists(self.full_name(spec.name))
        return (
            self._folder / (revision_log_spec(spec) if spec.key else spec).name
        ).exists()

    def table(self, spec: TableSpec) -> AppendTable:
        """Open an append table, creating it if it does not exist."""
        name = self.full_name(spec.name)
        if self._iceberg:
            return IcebergTable(self.spark, name, spec)
        return ParquetTable(self.spark, name, spec, self._folder / spec.name)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Open a table with one row per key, creating it if it does not exist."""
        table_cls = IcebergMergeTable if self._iceberg else KeyedTable
        return table_cls(
            self.full_name(spec.name), spec, self.table(revision_log_spec(spec))
        )

    def open(self, spec: TableSpec) -> Table:
        """Open a keyed table if `spec` has a key, otherwise an append table."""
        return self.keyed_table(spec) if spec.key else self.table(spec)

    def mount(self, dataset: Dataset, data_dir: str) -> str:
        """Register `dataset` as an external table, without copying it, and return its name."""
        name = self.full_name(dataset.name)
        spec = TableSpec(dataset.name, dataset.schema)
        location = Location(self.spark, dataset.path(data_dir))
        self.spark.sql(spec.create_statement(name, "parquet", str(location)))
        return name

    def note(self, key: str) -> str | None:
        """Return the metadata value for `key`, if any. Metadata outlives an in-memory catalog."""
        file = self._folder / "_notes" / key
        return file.read_text() if file.exists() else None

    def make_note(self, key: str, value: str) -> None:
        """Store a write-once metadata `value` under a new `key`."""
        (self._folder / "_notes" / key).write_text(value)

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location for the stream that writes to a table.

        It is named after the table, so a new table version never resumes from an old checkpoint.
        """
        return f"{self._checkpoints}/{spec.name}"
