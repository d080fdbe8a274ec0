"""Apache Iceberg tables, for use with object stores or concurrent writers.

Requires the packages listed in `connectors`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.keyed import KeyedTable
from wardwatch.sources.tables import AppendTable, TableSpec, quoted

_EXTENSIONS = "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"
_BATCH_LABEL_PROPERTY = "batch-label"
_BATCH_NUMBER_PROPERTY = "batch-number"


def catalog_conf(catalog: str, warehouse: str) -> dict[str, str]:
    """Return the Spark config for an Iceberg catalog that stores its metadata in `warehouse`."""
    return {
        "spark.sql.extensions": _EXTENSIONS,
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


def object_store_conf(endpoint: str) -> dict[str, str]:
    """Return the Spark config for an S3-compatible object store.

    Credentials are not included: S3A resolves them from the environment or an instance profile.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def _rewrite_small_files(spark: SparkSession, name: str) -> None:
    catalog, _, table = name.partition(".")
    spark.sql(f"CALL {catalog}.system.rewrite_data_files(table => {quoted(table)})")


class IcebergTable(AppendTable):
    """An append table that commits each batch label with its rows, in the snapshot summary.

    Snapshot expiration must therefore retain the latest snapshot of every job writing to the table.
    """

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        super().__init__(spark, name, spec)
        spark.sql(spec.create_statement(name, "iceberg"))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if label and self.has_batch(label):
            return
        (
            self.spec.conform(df)
            .writeTo(self.name)
            .option(
                f"snapshot-property.{_BATCH_LABEL_PROPERTY}", label or uuid.uuid4().hex
            )
            .option(
                f"snapshot-property.{_BATCH_NUMBER_PROPERTY}", self.batch_count() + 1
            )
            .append()
        )
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame) -> None:
        writer = self.spec.conform(df).writeTo(self.name)
        if self.spec.partition_by:
            writer.overwritePartitions()
        else:
            writer.overwrite(F.lit(True))
        self.spark.catalog.refreshTable(self.name)

    def delete(self, condition: str) -> None:
        self.spark.sql(f"DELETE FROM {self.name} WHERE {condition}")

    def is_new(self) -> bool:
        return self._snapshots().isEmpty()

    def has_batch(self, label: str) -> bool:
        return (
            not self._snapshots()
            .filter(F.col("summary")[_BATCH_LABEL_PROPERTY] == label)
            .isEmpty()
        )

    def batch_count(self) -> int:
        batch_number = F.col("summary")[_BATCH_NUMBER_PROPERTY].cast("bigint")
        return self._snapshots().agg(F.max(batch_number)).first()[0] or 0

    def compact(self) -> None:
        _rewrite_small_files(self.spark, self.name)

    def _snapshots(self) -> DataFrame:
        return self.spark.table(f"{self.name}.snapshots")


class IcebergMergeTable(KeyedTable):
    """A keyed table that stages each batch in its log until `MERGE INTO` has applied it.

    The log accepts each batch once, and the merge is idempotent if it reruns after a crash.
    """

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(self.spec.columns)

    read_wide = _all_stored = read

    def compact(self) -> None:
        _rewrite_small_files(self.spark, self.name)

    def _expose(self) -> None:
        self.spark.sql(self.spec.create_statement(self.name, "iceberg"))

    def _absorb(self) -> None:
        merge_condition = " AND ".join(
            f"stored.{name} <=> change.{name}" for name in self.spec.key
        )
        ordering_keys = (
            f"struct({', '.join(f'{alias}.{name}' for name in self.spec.newest_by)})"
            for alias in ("change", "stored")
        )
        update_condition = " >= ".join(ordering_keys) if self.spec.newest_by else "true"
        self.spark.sql(
            f"MERGE INTO {self.name} stored USING ({self._newest_sql}) change ON {merge_condition}"
            " WHEN MATCHED AND change.withdrawn THEN DELETE"
            f" WHEN MATCHED AND {update_condition} THEN UPDATE SET *"
            " WHEN NOT MATCHED AND NOT change.withdrawn THEN INSERT *"
        )
        self._revisions.delete("true")
