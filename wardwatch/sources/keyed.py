"""Merge-on-read upserts on top of an append table.

Each write appends the changed rows to a log, `<name>_log`, with a new revision number, so the cost
of a micro-batch scales with its changes rather than the table size. A view with the table's name
exposes the latest row per key to SQL readers. The writer incrementally removes superseded rows.
"""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.joins import absent_from
from wardwatch.sources.scratch import materialize
from wardwatch.sources.tables import AppendTable, Table, TableSpec, format_batch_label


def revision_log_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the revision log that backs the keyed table `spec`."""
    schema = f"{spec.schema}, revision bigint, withdrawn boolean"
    return dataclasses.replace(
        spec, name=f"{spec.name}_log", schema=schema, key=(), newest_by=()
    )


class KeyedTable(Table):
    """A table with one row per key. The key includes the partition and `timed_by` columns."""

    def __init__(self, name: str, spec: TableSpec, revision_log: AppendTable):
        super().__init__(revision_log.spark, name, spec)
        self._revisions = revision_log
        order_by = ", ".join(
            f"{column} DESC" for column in (*spec.newest_by, "revision")
        )
        window_sql = (
            f"PARTITION BY {', '.join(spec.key)} ORDER BY {order_by}, withdrawn"
        )
        self._age = f"row_number() OVER ({window_sql}) AS age"
        ranked_sql = f"SELECT *, {self._age} FROM {revision_log.name}"
        self._newest_sql = f"SELECT * FROM ({ranked_sql}) WHERE age = 1"
        self._expose()

    def read(self) -> DataFrame:
        df = self._revisions.read()
        df = df.filter(~F.col("withdrawn")) if self._is_settled() else self._current(df)
        return df.select(self.spec.columns)

    def read_wide(self) -> DataFrame:
        """Return the same rows as `read`, optimized for rows much larger than their keys.

        Only keys are shuffled to find superseded rows, which are then removed with an anti join.
        """
        df = self._revisions.read()
        if not self._is_settled():
            join_keys = [*self.spec.key, "revision", "withdrawn"]
            superseded = (
                df.selectExpr("*", self._age).filter("age > 1").select(join_keys)
            )
            df = absent_from(df, materialize(superseded), join_keys)
        return df.filter(~F.col("withdrawn")).select(self.spec.columns)

    def is_new(self) -> bool:
        return self._revisions.is_new()

    def greatest_ever(self, column: Column, default: int) -> int:
        """Return the maximum of `column`, or `default` if there is none, without shuffling rows.

        The value must never decrease for a given key.
        """
        max_value = (
            None if self.is_new() else self._all_stored().agg(F.max(column)).first()[0]
        )
        return default if max_value is None else max_value

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert the rows of `df`, which must have unique keys."""
        self._write(df.withColumn("withdrawn", F.lit(False)), label)

    def revise(self, old: DataFrame, new: DataFrame, label: str | None = None) -> None:
        """Replace the stored rows `old` with `new`, writing only the differences."""
        columns = self.spec.columns
        deltas = old.select(*columns, F.lit(-1).alias("vote")).union(
            new.select(*columns, F.lit(1))
        )
        changes = (
            deltas.groupBy(columns).agg(F.sum("vote").alias("vote")).filter("vote != 0")
        )
        self._write(changes.withColumn("withdrawn", F.col("vote") < 0), label)

    def withdraw(self, df: DataFrame) -> None:
        """Write tombstones for the stored rows in `df`, using only key and `newest_by` columns."""
        retained_cols = *self.spec.key, *self.spec.newest_by
        null_cols = {
            name: F.lit(None) for name in self.spec.columns if name not in retained_cols
        }
        self._write(df.withColumns({**null_cols, "withdrawn": F.lit(True)}), None)

    def compact(self) -> None:
        """Remove superseded rows so that reads are plain scans until the next write.

        Date partitions with a single revision are not rewritten.
        """
        if self.is_new() or self._is_settled():
            return
        log = self._revisions
        log.complete_appends()
        df, date_col = log.read(), self.spec.partition_by
        if date_col:
            dates = df.groupBy(date_col).agg(
                (F.min("revision") < F.max("revision")).alias("mixed")
            )
            df = log.on_days_of(dates.filter("mixed"))
        latest = df.selectExpr("*", self._age).filter("age = 1")
        log.replace(latest.withColumn("revision", F.lit(log.batch_count())))
        log.append(
            log.read().limit(0), format_batch_label("settled", log.batch_count() + 1)
        )

    def _all_stored(self) -> DataFrame:
        return self._revisions.read()

    def _expose(self) -> None:
        """Register a view of the current rows in the catalog."""
        public_cols = ", ".join(
            name for name in self.spec.columns if name not in self.spec.private
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} {self.spec.properties_clause}"
            f" AS SELECT {public_cols} FROM ({self._newest_sql}) WHERE NOT withdrawn"
        )

    def _absorb(self) -> None:
        """Compact the revision log as needed after a write."""
        self._revisions.tidy(self._current)

    def _write(self, changes: DataFrame, label: str | None) -> None:
        revision = F.lit(self._revisions.batch_count() + 1)
        self._revisions.append(changes.withColumn("revision", revision), label)
        self._absorb()

    def _is_settled(self) -> bool:
        last_batch = self._revisions.batch_count()
        return last_batch == 1 or self._revisions.has_batch(
            format_batch_label("settled", last_batch)
        )

    def _current(self, revisions: DataFrame) -> DataFrame:
        return (
            revisions.selectExpr("*", self._age)
            .filter("age = 1 AND NOT withdrawn")
            .drop("age")
        )
