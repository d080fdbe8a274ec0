"""Merge overlapping or nearby time spans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import elapsed_micros, period_start

Aggregations = Mapping[str, Callable[[str], Column]]


def as_spans(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a zero-length span at `time_col`."""
    return df.withColumns({"started_at": F.col(time_col), "ended_at": F.col(time_col)})


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    extra_aggs: Aggregations | None = None,
) -> DataFrame:
    """Merge each key's spans (`started_at`, `ended_at`) that are at most `max_gap` apart.

    `extra_aggs` maps additional columns to their aggregate functions. Merging incrementally gives
    the same result as merging all at once, so batches can be processed in any order.

    Spans that start in the same period of length `max_gap` always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per key and period.
    """
    agg_funcs = {"started_at": F.min, "ended_at": F.max, **(extra_aggs or {})}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, period_start("started_at", max_gap))
        .agg(*aggregates)
        .withColumn("apart", elapsed_micros(previous_max_end, "started_at") > max_gap)
        .withColumn("span", F.count_if("apart").over(window))
        .groupBy(*keys, "span")
        .agg(*aggregates)
        .drop("span")
    )
