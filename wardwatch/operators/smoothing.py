"""Exact exponential smoothing for series of any length, parallelized by time slice.

The state is the residual `trail`: the smoothed value minus the raw value. It is zero at a reset,
and otherwise `(1 - weight) * (previous trail + previous value - value)`. Because the recurrence is
linear, a whole time slice reduces to a single step. It is therefore solved once across a key's
slices to get each slice's initial residual, and then within all slices in parallel.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from wardwatch.functions.clock import elapsed_micros
from wardwatch.operators.readings import PATIENT_SLICE, READING_ORDER


def _solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve `trail = gain * previous trail + push` with a recursive-doubling prefix scan."""
    last_residual = 0.0
    for batch in batches:
        gain, residuals = (batch[name].to_numpy().copy() for name in ("gain", "push"))
        stride = 1
        while stride < len(residuals):
            residuals[stride:] += gain[stride:] * residuals[:-stride]
            gain[stride:] = gain[stride:] * gain[:-stride]
            stride *= 2
        residuals += gain * last_residual
        last_residual = residuals[-1]
        yield batch.drop_columns(["gain", "push"]).append_column(
            "trail", pa.array(residuals)
        )


def _with_recurrence(
    df: DataFrame,
    sort_cols: Sequence[str],
    gain: Column,
    offset: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Solve the recurrence and return the `keep` columns plus `trail`.

    `gain` and `offset` must come from a window over the leading `sort_cols`, so that each series
    is already in a single partition. `gain` must be 0 in the first row of a series.
    """
    steps = df.withColumns({"gain": gain, "push": offset}).sortWithinPartitions(
        *sort_cols
    )
    schema = StructType([steps.schema[name] for name in keep]).add(
        "trail", DoubleType()
    )
    return steps.select(*keep, "gain", "push").mapInArrow(_solve_recurrence, schema)


def _link_to_previous(
    df: DataFrame, keys: Sequence[str], value_col: str, max_gap: int
) -> DataFrame:
    """Add `linked` (previous row is within `max_gap`) and `fall` (previous minus current value).

    Both are null in the first row of a slice.
    """
    window = Window.partitionBy(*keys, "slice").orderBy(*READING_ORDER)
    return df.withColumns(
        {
            "linked": elapsed_micros(F.lag("taken_at").over(window), "taken_at")
            <= max_gap,
            "fall": F.lag(value_col).over(window).cast("double") - F.col(value_col),
        }
    )


def _summarize_slices(
    steps: DataFrame, keys: Sequence[str], value_col: str, decay: float
) -> DataFrame:
    """Aggregate each slice to its first and last readings and its recurrence coefficients.

    A slice's final residual is `fade * initial residual + own_trail`.
    """
    desc_window = Window.partitionBy(*keys, "slice").orderBy(
        *map(F.desc, READING_ORDER)
    )
    age_weight = F.pow(F.lit(decay), "age")
    contributes = F.col("linked") & (F.col("restarts") == 0)
    return (
        steps.withColumn("age", F.row_number().over(desc_window) - 1)
        .withColumn("restarts", F.count_if(~F.col("linked")).over(desc_window))
        .groupBy(*keys, "slice")
        .agg(
            F.min("taken_at").alias("first_at"),
            F.max("taken_at").alias("last_at"),
            F.max_by(value_col, "age").alias("first_value"),
            F.min_by(value_col, "age").alias("last_value"),
            F.when(F.max("restarts") == 0, F.min(age_weight))
            .otherwise(0.0)
            .alias("fade"),
            F.sum(
                F.when(contributes, decay * F.col("fall") * age_weight).otherwise(0.0)
            ).alias("own_trail"),
        )
    )


def _initial_slice_states(
    summaries: DataFrame, keys: Sequence[str], decay: float, max_gap: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("slice")

    def lag(name: str) -> Column:
        return F.lag(name).over(window)

    is_linked = elapsed_micros(lag("last_at"), "first_at") <= max_gap
    step = lag("own_trail") + lag("last_value") - F.col("first_value")
    gain = F.when(is_linked, decay * lag("fade")).otherwise(0.0)
    offset = F.when(is_linked, decay * step).otherwise(0.0)
    solved = _with_recurrence(
        summaries, [*keys, "slice"], gain, offset, keep=[*keys, "slice"]
    )
    return solved.withColumnRenamed("trail", "first_trail")


def smooth_exponentially(
    readings: DataFrame, channel_col: str, value_col: str, weight: float, max_gap: int
) -> DataFrame:
    """Add `smoothed = weight * value + (1 - weight) * previous smoothed` to a `timeline`.

    Smoothing resets at the first value of each patient and channel, and after a gap over `max_gap`.
    """
    keys = ["patient_key", channel_col]
    decay = 1.0 - weight
    summaries = _summarize_slices(
        _link_to_previous(readings, keys, value_col, max_gap), keys, value_col, decay
    )
    # Aggregate to one row per slice so the join can reuse the timeline's partitioning.
    by_channel = F.map_from_entries(
        F.collect_list(F.struct(channel_col, "first_trail"))
    )
    initial_states = _initial_slice_states(summaries, keys, decay, max_gap).groupBy(
        PATIENT_SLICE
    )
    seeded = readings.join(
        initial_states.agg(by_channel.alias("first_trail")), PATIENT_SLICE, "left"
    )
    seeded = seeded.withColumn("first_trail", F.col("first_trail")[F.col(channel_col)])

    is_linked = F.col("linked")
    gain = F.when(is_linked, decay).otherwise(0.0)
    offset = F.when(is_linked.isNull(), F.col("first_trail")).otherwise(
        gain * F.col("fall")
    )
    steps = _link_to_previous(seeded, keys, value_col, max_gap)
    columns = readings.drop("slice", "slice_end").columns
    solved = _with_recurrence(
        steps, [*keys, "slice", *READING_ORDER], gain, offset, keep=columns
    )
    return solved.select(
        *columns, (F.col(value_col) + F.col("trail")).alias("smoothed")
    )
