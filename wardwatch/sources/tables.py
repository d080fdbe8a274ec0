"""Table interfaces used by the jobs, independent of the storage format."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.operators.joins import absent_from, present_in
from wardwatch.sources.periods import TimeRanges


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    `partition_by` names a date column. `key` deduplicates the table to one row per key, keeping the
    row with the highest `newest_by` values; the latest write breaks ties. `timed_by` names the
    timestamp column, or start and end columns, used to sort files within a date partition.
    `private` lists a keyed table's internal columns, which are intended only for its writer.
    """

    name: str
    schema: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    timed_by: tuple[str, ...] = ()
    private: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self._fields.fieldNames()

    @property
    def properties_clause(self) -> str:
        pairs = (
            f"{quoted(key)} = {quoted(value)}" for key, value in self.properties.items()
        )
        return f"TBLPROPERTIES ({', '.join(pairs)})" if self.properties else ""

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of `df` to match the table schema."""
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        )
        return df.selectExpr(*cast_exprs)

    def create_statement(
        self, name: str, provider: str, location: str | None = None
    ) -> str:
        """Build the CREATE TABLE IF NOT EXISTS statement for the fully qualified `name`."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}) USING {provider}"
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({self.partition_by})")
        if location:
            clauses.append(f"LOCATION {quoted(location)}")
        return " ".join([*clauses, self.properties_clause]).rstrip()


def quoted(value: object) -> str:
    """Return `value` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_batch_label(writer: str, batch_id: int) -> str:
    """Build a batch label. Batch IDs must increase monotonically for each `writer`."""
    return f"{writer}@{batch_id}"


def parse_batch_label(label: str) -> tuple[str, int]:
    """Split a label into writer and batch ID. A bare name is a single-batch writer with ID 0."""
    writer, _, batch_id = label.partition("@")
    return writer, int(batch_id or 0)


def date_partition_filter(partition_col: str, dates: Sequence[str | None]) -> Column:
    """Build a partition pruning filter for `dates`. `None` matches rows with a null date."""
    predicate = F.col(partition_col).isin(
        [F.lit(date).cast("date") for date in dates if date is not None]
    )
    return predicate | F.col(partition_col).isNull() if None in dates else predicate


class Table(ABC):
    """A table that supports full scans and reads pruned to the rows relevant to a batch."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the output of many small writes without changing the result of `read`."""

    @abstractmethod
    def is_new(self) -> bool:
        """Return whether the table is known to have no data yet, using metadata only."""

    def _days_of(self, df: DataFrame) -> list[str | None]:
        partition_col = self.spec.partition_by
        dates_df = (
            df.select(partition_col)
            .distinct()
            .select(F.col(partition_col).cast("string"))
        )
        return [row[0] for row in dates_df.collect()]

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates in `df`. Only the distinct dates are collected."""
        return self.read().filter(
            date_partition_filter(self.spec.partition_by, self._days_of(df))
        )

    def during(self, time_ranges: TimeRanges) -> DataFrame:
        """Read a superset of the rows overlapping `time_ranges`, skipping other files and pages."""
        partition_col = self.spec.partition_by
        time_cols = self.spec.timed_by
        partition_filter = time_ranges.include_day(partition_col) | F.isnull(
            partition_col
        )
        return self.read().filter(
            partition_filter & time_ranges.may_overlap(time_cols[0], time_cols[-1])
        )

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `df` on `join_keys` (semi join).

        The scan is pruned to the minutes in `df` if the keys include the time columns, or else to
        its dates if they include the partition column. `df` is evaluated twice and should be cached.
        """
        if self.is_new():
            return self.read().limit(0)
        if self.spec.timed_by and set(self.spec.timed_by) <= set(join_keys):
            existing_df = self.during(TimeRanges.of(df, *self.spec.timed_by))
        else:
            existing_df = (
                self.on_days_of(df)
                if self.spec.partition_by in join_keys
                else self.read()
            )
        return present_in(existing_df, df, join_keys)

    def lacking(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` that match no stored row on `join_keys` (anti join).

        The table is filtered to the batch's keys first, so a small batch never shuffles the table.
        """
        return absent_from(df, self.matching(df, join_keys), join_keys)


class AppendTable(Table):
    """A catalog table with exactly-once batch appends."""

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(self.spec.columns)

    @abstractmethod
    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows` unless a batch with this `label` has already been committed."""

    def complete_appends(self) -> None:
        """Recover appends interrupted by a crash, for formats with non-atomic appends."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in `rows`, or the whole table if unpartitioned."""

    @abstractmethod
    def delete(self, condition: str) -> None:
        """Delete the rows that match the SQL `condition`."""

    def tidy(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact small files in the partitions this writer last appended to, if needed.

        `transform` may drop rows during the rewrite. No-op for formats with concurrent compaction.
        """

    @abstractmethod
    def has_batch(self, label: str) -> bool:
        """Return whether a batch with this `label` has been committed."""

    @abstractmethod
    def batch_count(self) -> int:
        """Return a counter that increases with every appended batch."""
