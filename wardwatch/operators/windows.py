"""Window calculations that stay parallel and run in linear time on skewed keys.

A standard window sends all rows of a key to one task, and a sliding frame is re-aggregated for
every row. These variants split each key's rows into blocks and use only cumulative frames.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import (
    MINUTE,
    elapsed_micros,
    floor_to,
    explode_time_buckets,
)


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


# Maps each aggregate to the function that merges its partial results from two disjoint row sets.
_COMBINERS = {
    "count": _null_safe_add,
    "sum": _null_safe_add,
    "min": F.least,
    "max": F.greatest,
}


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    width: int,
    measures: Mapping[str, tuple[str, Column]],
    include_ties: bool = True,
) -> DataFrame:
    """Add per-key aggregates over the trailing range from `position - width` to `position`.

    `measures` maps each output column to 'count', 'sum', 'min' or 'max' and its input expression.
    If `include_ties` is false, rows at the current position are excluded.

    With blocks of length `width`, a frame is a prefix of the current block plus a suffix of the
    previous one. A forward pass aggregates the prefix. For the suffix, rows are replicated into
    the next block at an offset of `width`, and a backward pass aggregates the replicas.
    """
    block_window = Window.partitionBy(*keys, "block")
    frame_end = Window.currentRow if include_ties else -1
    forward = block_window.orderBy("position").rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    backward = block_window.orderBy(F.desc("position"))
    is_replica = F.col("echo") > 0
    prefix_aggs = {}
    combined_aggs = {}
    for name, (func_name, value) in measures.items():
        prefix_aggs[name] = F.call_function(func_name, value).over(forward)
        suffix_agg = F.call_function(func_name, F.when(is_replica, value)).over(
            backward
        )
        combined_aggs[name] = _COMBINERS[func_name](F.col(name), suffix_agg)
    has_value = reduce(
        operator.or_, (value.isNotNull() for _, value in measures.values())
    )
    return (
        df.withColumns({"position": position, "block": floor_to(position, width)})
        .withColumns(prefix_aggs)
        .withColumn(
            "echo",
            F.explode(F.when(has_value, F.lit([0, width])).otherwise(F.lit([0]))),
        )
        .withColumns(
            {name: F.col(name) + F.col("echo") for name in ("position", "block")}
        )
        .withColumns(combined_aggs)
        .filter(~is_replica)
        .select(*df.columns, *measures)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 1 << 18,
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` over the preceding rows of the same key.

    Rows are ordered by `position_col`, which must be unique within a key.
    """
    with_blocks = df.withColumn("block", floor_to(F.col(position_col), block_size))
    frame = Window.unboundedPreceding, -1
    preceding_blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "block").orderBy(position_col).rowsBetween(*frame)
    )
    preceding_block_max = (
        with_blocks.groupBy(*keys, "block")
        .agg(F.max(value_col).alias("block_max"))
        .select(
            *keys, "block", F.max("block_max").over(preceding_blocks).alias("carried")
        )
    )
    preceding_max = F.greatest("carried", F.max(value_col).over(preceding_rows))
    return with_blocks.join(preceding_block_max, [*keys, "block"]).select(
        *df.columns, preceding_max.alias(output_col)
    )


def join_nearest_in_time(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """Match each distinct key and time in `left` to the nearest `right` row within `tolerance`.

    The result adds `partner`, a struct of the match's `time_col` and `value_col`, and drops
    unmatched rows. Ties go to the earlier timestamp, then to the lower value.
    """
    left_times = left.select(key_col, time_col, F.lit(True).alias("asked"))
    all_times = (
        left_times.unionByName(
            right.select(key_col, time_col, value_col), allowMissingColumns=True
        )
        .groupBy(key_col, time_col)
        .agg(F.bool_or("asked").alias("asked"), F.min(value_col).alias(value_col))
        .withColumn(
            "slice", explode_time_buckets(time_col, tolerance, tolerance, MINUTE)
        )
    )
    candidate = F.when(F.col(value_col).isNotNull(), F.struct(time_col, value_col))
    slice_window = Window.partitionBy(key_col, "slice")
    neighbors = {
        "earlier": F.last(candidate, ignorenulls=True).over(
            slice_window.orderBy(time_col)
        ),
        "later": F.last(candidate, ignorenulls=True).over(
            slice_window.orderBy(F.desc(time_col))
        ),
    }
    gap_before = elapsed_micros(f"earlier.{time_col}", time_col)
    gap_after = elapsed_micros(time_col, f"later.{time_col}")
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance)), F.col("earlier")
    ).when(gap_after <= tolerance, F.col("later"))
    return (
        all_times.withColumns(neighbors)
        .filter(
            F.col("asked")
            & (F.col("slice") == floor_to(F.unix_micros(time_col), MINUTE))
        )
        .select(key_col, time_col, nearest.alias("partner"))
        .filter(F.col("partner").isNotNull())
    )
