"""Find maximal runs of consecutive readings with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardwatch.functions.clock import elapsed_micros
from wardwatch.operators.readings import PATIENT_SLICE, READING_ORDER


def collapse_normal_runs(readings: DataFrame, is_normal: Column) -> DataFrame:
    """Keep only the first of consecutive normal readings in each slice of a `timeline`.

    One normal reading is enough to end a run, so runs of all other states are unchanged and much
    cheaper to compute.
    """
    was_normal = F.lag(is_normal).over(
        Window.partitionBy(PATIENT_SLICE).orderBy(READING_ORDER)
    )
    flagged = readings.withColumn(
        "still_calm", (is_normal & was_normal).eqNullSafe(True)
    )
    return flagged.filter(~F.col("still_calm")).drop("still_calm")


def _continues_run(
    window: WindowSpec, start_col: str, end_col: str, max_gap: int | None
) -> Column:
    """Return whether a row belongs to the same run as the previous row."""
    previous_end = F.lag(end_col).over(window)
    same_state = previous_end.isNotNull() & F.lag("state").over(window).eqNullSafe(
        F.col("state")
    )
    return (
        same_state
        if max_gap is None
        else same_state & (elapsed_micros(previous_end, start_col) <= max_gap)
    )


def _count_run_starts(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count_if(~F.col("continues")).over(running_window)


def _next_run(window: WindowSpec) -> Column:
    return F.lead(F.struct("state", "started_at")).over(window)


def _pieces(readings: DataFrame, keys: Sequence[str], max_gap: int | None) -> DataFrame:
    """Return the run segments within each time slice, numbered from 1 in `piece`."""
    slice_window = Window.partitionBy(*keys, "slice")
    window = slice_window.orderBy(*READING_ORDER)
    return (
        readings.withColumn(
            "continues", _continues_run(window, "taken_at", "taken_at", max_gap)
        )
        .withColumn("piece", _count_run_starts(window))
        .groupBy(*keys, "slice", "piece", "state")
        .agg(
            F.max(F.when(~F.col("continues"), F.col("reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("taken_at").alias("started_at"),
            F.max("taken_at").alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("peak").alias("peak"),
        )
        .withColumn("next", _next_run(slice_window.orderBy("piece")))
    )


def find_runs(
    readings: DataFrame,
    keys: Sequence[str],
    state: Column,
    keep: Column,
    max_gap: int | None = None,
    peak: Column | None = None,
) -> DataFrame:
    """Return the runs of equal `state` per key in a `timeline` that satisfy the predicate `keep`.

    A gap longer than `max_gap` also ends a run. Each run has `state`, `first_reading_id`,
    `started_at`, `ended_at`, `readings`, the maximum `peak`, and a `next` struct with the `state`
    and `started_at` of the following run, if any.

    Runs are first computed per time slice. Only a slice's first and last segments can be part of a
    longer run, so the task that merges them gets at most two rows per slice, even for a skewed key.
    """
    run_cols = {
        "state": state,
        "peak": F.lit(None).cast("bigint") if peak is None else peak,
    }
    segments = _pieces(readings.withColumns(run_cols), keys, max_gap)

    is_interior = (F.col("piece") > 1) & F.col("next").isNotNull()
    window = Window.partitionBy(*keys, "own_slice").orderBy("slice", "piece")
    continues = (F.col("piece") == 1) & _continues_run(
        window, "started_at", "ended_at", max_gap
    )
    return (
        segments.filter(~is_interior | keep)
        .withColumn("own_slice", F.when(is_interior, F.col("slice")))
        .withColumns(
            {"continues": continues, "next": F.coalesce("next", _next_run(window))}
        )
        .withColumn("run", _count_run_starts(window))
        .groupBy(*keys, "own_slice", "run", "state")
        .agg(
            F.min_by("first_reading_id", "slice").alias("first_reading_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak"),
            F.max_by("next", "slice").alias("next"),
        )
        .filter(keep)
        .drop("own_slice", "run")
    )
