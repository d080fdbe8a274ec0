"""Plain Parquet tables in the session catalog, for clusters without a transactional format.

Spark's file sink would hide rows written to the same table by a batch job, and a plain append
would duplicate a replayed batch. Data is therefore written to a staging directory and published
by rename, which requires a file system with atomic renames and one writer per table at a time:

    <table>/staging/<random>/           in-progress writes, not visible to readers
    <table>/batches/<writer>/<number>/  committed batch; a writer's latest is its commit marker
    <table>/data/[<day>/]v<number>/     data files; the catalog points to the highest version

Appends to an unpartitioned table use a single rename, so readers never see a partial batch.
"""

import math
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.files import FileCounter, Location, write_parquet
from wardwatch.sources.tables import (
    AppendTable,
    TableSpec,
    format_batch_label,
    date_partition_filter,
    quoted,
    parse_batch_label,
)

TARGET_FILE_BYTES = 128 << 20

# A stream only compacts partitions with at least this many parts and within the per-core size limit.
TIDY_PIECES = 24
COMPACTION_BYTES_PER_CORE = 256 << 20

# How long to retain versions superseded by streaming compaction, so in-flight queries can finish.
GRACE_SECONDS = 3600

# Estimated cost of opening a file, expressed as the equivalent number of bytes rewritten.
_FILE_OPEN_COST_BYTES = 256 << 10

_PART_FILE_GLOB = "part-*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""


def _parse_version(folder: Location) -> int:
    return int(folder.name.removeprefix("v"))


def _parse_partition_date(partition: str) -> str | None:
    date = partition.partition("=")[2]
    return None if date == _NULL_PARTITION else date


def _compute_checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of `rows`."""
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38)"))
    ).first()


class ParquetTable(AppendTable):
    """A Parquet table at `location`. Its directory and catalog entry are created if missing."""

    def __init__(
        self, spark: SparkSession, name: str, spec: TableSpec, location: Location
    ):
        super().__init__(spark, name, spec)
        self._staging = location / "staging"
        self._batches = location / "batches"
        self._writes = FileCounter(location / "writes")
        self._data = (location / "data").make_folder()
        self._registered: dict[str, str] = {}
        self._last_appended: dict[str, Location] = {}
        # Only directories created by this instance are ever deleted.
        self._own_marks: dict[str, Location] = {}
        self._own_versions: dict[str, Location] = {}
        self._retired: deque[tuple[float, Location]] = deque()
        if spec.partition_by:
            provider, initial_location = "parquet", self._data
        else:
            provider = "parquet OPTIONS (recursiveFileLookup true)"
            initial_location = self._folder(_UNPARTITIONED).make_folder()
        spark.sql(spec.create_statement(name, provider, str(initial_location)))
        self._register(self._current())

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        if label and not re.fullmatch(r"\w[\w.-]*(@\d+)?", label):
            raise ValueError(f"the label {label!r} cannot serve as a folder name")
        label = label or format_batch_label("unlabelled", self.batch_count())
        writer, batch_id = parse_batch_label(label)
        batch_dir = (self._batches / writer).make_folder() / str(batch_id)
        if self.has_batch(label):
            self._publish(batch_dir)
            return
        self._stage(self._gathered(rows)).move_to(batch_dir)
        self._publish(batch_dir)
        if writer in self._own_marks:
            self._own_marks[writer].remove()
        self._own_marks[writer] = batch_dir

    def complete_appends(self) -> None:
        for batch_dir in self._batches.glob("*/*"):
            if batch_dir.count("*/*.parquet"):
                self._publish(batch_dir)

    def replace(self, rows: DataFrame) -> None:
        staging_dir = self._stage(self._gathered(rows))
        self._switch_to(staging_dir, self._partitions(staging_dir))

    def delete(self, condition: str) -> None:
        self.complete_appends()
        matched_df = self.read().filter(condition)
        partition_col = self.spec.partition_by
        if partition_col:
            partitions = [
                f"{partition_col}={date or _NULL_PARTITION}"
                for date in self._days_of(matched_df)
            ]
        else:
            partitions = [] if matched_df.isEmpty() else [_UNPARTITIONED]
        if partitions:
            remaining_df = self._rows_of(partitions).filter(
                f"({condition}) IS NOT TRUE"
            )
            self._switch_to(self._stage(self._gathered(remaining_df)), partitions)

    def is_new(self) -> bool:
        return self.batch_count() == 0

    def has_batch(self, label: str) -> bool:
        writer, batch_id = parse_batch_label(label)
        return any(
            int(marker.name) >= batch_id
            for marker in (self._batches / writer).glob("*")
        )

    def batch_count(self) -> int:
        return self._writes.value()

    def file_count(self) -> int:
        """Return the number of active data files in the table."""
        return sum(map(self._file_count, self._current().values()))

    def superseded_folders(self) -> list[str]:
        """List old version directories, which are safe to delete once no query is reading them."""
        return [
            str(folder)
            for partition, current_dir in self._current().items()
            for folder in (self._data / partition).glob("v*")
            if folder.name != current_dir.name
        ]

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions whose average file size is less than half of `target_bytes`.

        The new files are read back and verified by checksum before they are published.
        """
        partition_sizes = {
            partition: folder.size()
            for partition, folder in self._current().items()
            if self._file_count(folder) > max(1, 2 * folder.size() / target_bytes)
        }
        if not partition_sizes:
            return
        num_files = math.ceil(sum(partition_sizes.values()) / target_bytes)
        staging_dir = self._stage(
            self._as_files(self._rows_of(partition_sizes), num_files)
        )

        self.spark.catalog.refreshTable(self.name)
        reader = self.spark.read.schema(self.spec.schema)
        compacted_df = reader.parquet(
            str(staging_dir), recursiveFileLookup=not self.spec.partition_by
        )
        if _compute_checksum(
            compacted_df.select(self.spec.columns)
        ) != _compute_checksum(self._rows_of(partition_sizes)):
            raise RuntimeError(
                f"the rewritten files differ from {self.name}, which is left as is"
            )
        self._switch_to(staging_dir, partition_sizes)

    def tidy(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
        to_compact = {
            name: folder
            for name, folder in self._last_appended.items()
            if self._is_due(folder)
        }
        self._last_appended = {}
        if to_compact:
            df = (
                transform(self._rows_of(to_compact))
                if transform
                else self._rows_of(to_compact)
            )
            num_files = math.ceil(
                sum(folder.size() for folder in to_compact.values()) / TARGET_FILE_BYTES
            )
            new_versions = self._switch_to(
                self._stage(self._as_files(df, num_files)), to_compact
            )
            for partition in to_compact.keys() & self._own_versions.keys():
                self._retired.append((time.monotonic(), self._own_versions[partition]))
            self._own_versions |= new_versions
        while self._retired and time.monotonic() - self._retired[0][0] >= GRACE_SECONDS:
            self._retired.popleft()[1].remove()

    def _is_due(self, folder: Location) -> bool:
        """Return whether the cost of opening small files across batches justifies compaction."""
        num_parts = folder.count(_PART_FILE_GLOB)
        if num_parts < TIDY_PIECES:
            return False
        size_bytes = folder.size()
        num_cores = self.spark.sparkContext.defaultParallelism
        excess_parts = max(num_parts - size_bytes / TARGET_FILE_BYTES, 0)
        return size_bytes <= min(
            excess_parts**2 / 2 * _FILE_OPEN_COST_BYTES,
            COMPACTION_BYTES_PER_CORE * num_cores,
        )

    def _file_count(self, folder: Location) -> int:
        return folder.count("*.parquet" if self.spec.partition_by else "*/*.parquet")

    def _rows_of(self, partitions: Collection[str]) -> DataFrame:
        partition_col = self.spec.partition_by
        return (
            self.read().filter(
                date_partition_filter(
                    partition_col, list(map(_parse_partition_date, partitions))
                )
            )
            if partition_col
            else self.read()
        )

    def _in_time_order(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(
            self.spec.partition_by, *self.spec.timed_by[-1:]
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the schema and, if partitioned, rebalance by date to handle skew."""
        rows = self.spec.conform(rows)
        partition_col = self.spec.partition_by
        return (
            self._in_time_order(rows.hint("rebalance", partition_col))
            if partition_col
            else rows
        )

    def _as_files(self, rows: DataFrame, num_files: int) -> DataFrame:
        if not self.spec.partition_by:
            return rows.coalesce(num_files)
        range_cols = (
            self.spec.partition_by,
            *self.spec.timed_by[-1:],
            F.xxhash64(*rows.columns),
        )
        return self._in_time_order(rows.repartitionByRange(num_files, *range_cols))

    def _stage(self, rows: DataFrame) -> Location:
        """Stage `rows` as parts to rename: files per date, or one directory if unpartitioned."""
        self._writes.advance()
        staging_dir = self._staging / uuid.uuid4().hex
        partition_col = self.spec.partition_by
        write_parquet(
            rows,
            staging_dir if partition_col else staging_dir / f"part-{staging_dir.name}",
            partition_col,
        )
        return staging_dir

    def _publish(self, batch_dir: Location) -> None:
        """Move any unpublished parts of a committed batch into the table."""
        version_dirs = {
            partition: self._folder(partition)
            for partition in self._partitions(batch_dir)
        }
        for partition, folder in version_dirs.items():
            folder.make_folder()
            for part in (batch_dir / partition).glob(_PART_FILE_GLOB):
                part.move_to(folder / part.name)
        self._register(version_dirs)
        self._last_appended = version_dirs

    def _switch_to(
        self, staging_dir: Location, partitions: Collection[str]
    ) -> dict[str, Location]:
        """Promote each partition's staged data to its next version (empty if none was staged)."""
        version_dirs = {}
        for partition in partitions:
            current_dir = self._folder(partition)
            next_version = (
                _parse_version(current_dir) + 1 if current_dir.exists() else 1
            )
            version_dirs[partition] = (
                current_dir.parent.make_folder() / f"v{next_version}"
            )
            (staging_dir / partition).make_folder().move_to(version_dirs[partition])
        self._register(version_dirs)
        staging_dir.remove()
        return version_dirs

    def _partitions(self, root: Location) -> list[str]:
        if not self.spec.partition_by:
            return [_UNPARTITIONED]
        return [folder.name for folder in root.glob(f"{self.spec.partition_by}=*")]

    def _folder(self, partition: str) -> Location:
        partition_dir = self._data / partition
        return max(
            partition_dir.glob("v*"), key=_parse_version, default=partition_dir / "v1"
        )

    def _current(self) -> dict[str, Location]:
        partitions = self._partitions(self._data)
        return {
            partition: self._folder(partition).make_folder() for partition in partitions
        }

    def _register(self, version_dirs: Mapping[str, Location]) -> None:
        """Update partition locations in the catalog and invalidate the cached file listing."""
        changed_dirs = {
            self._clause(partition): folder
            for partition, folder in version_dirs.items()
            if self._registered.get(partition) != folder.name
        }
        if self.spec.partition_by and changed_dirs:
            partition_specs = (
                f"{clause} LOCATION {quoted(folder)}"
                for clause, folder in changed_dirs.items()
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(partition_specs)}")
        for clause, folder in changed_dirs.items():
            if _parse_version(folder) > 1:
                self._alter(f"{clause} SET LOCATION {quoted(folder)}")
        self._registered |= {
            partition: folder.name for partition, folder in version_dirs.items()
        }
        # Altering the table invalidates Spark's cached file listing; a refresh would relist all files.
        self._alter("UNSET TBLPROPERTIES IF EXISTS ('numFiles')")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _clause(self, partition: str) -> str:
        if partition == _UNPARTITIONED:
            return ""
        date = _parse_partition_date(partition)
        return (
            f"PARTITION ({self.spec.partition_by} = {quoted(date) if date else 'null'})"
        )
