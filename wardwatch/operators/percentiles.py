"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import floor_to


def exact_percentiles(
    counts: DataFrame,
    key_col: str,
    value_col: str,
    percents: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Return the value at rank ceil(percent * n / 100) per key, one column per `percents` entry.

    `counts` has one row per key and integer `value_col`, with its frequency in `count`; it is read
    twice. A histogram locates the bucket containing each rank, and only those buckets are sorted.
    """
    bucketed = counts.withColumn("bucket", floor_to(F.col(value_col), bucket_width))
    key_window = Window.partitionBy(key_col)
    rank = F.call_function("div", F.col("percent") * F.col("total") + 99, F.lit(100))
    target_buckets = (
        bucketed.groupBy(key_col, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("bucket")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percents.values())))))
        .withColumn("rank_in_bucket", rank - F.col("below"))
        .filter(F.col("rank_in_bucket").between(1, F.col("size")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(key_col, "percent").orderBy(value_col)
    )
    percentile_cols = [
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        bucketed.join(target_buckets, [key_col, "bucket"])
        .withColumn("reached", running_count)
        .filter(F.col("reached") >= F.col("rank_in_bucket"))
        .groupBy(key_col)
        .agg(*percentile_cols)
    )
