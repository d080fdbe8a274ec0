"""Topic delivery metrics: duplicates, missing offsets, partition skew, ordering and lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import (
    HOUR,
    SECOND,
    elapsed_micros,
    floor_to,
    period_start,
)
from wardwatch.operators.decode import FIELDS, decode, has_credible_time
from wardwatch.operators.percentiles import exact_percentiles
from wardwatch.operators.windows import with_preceding_max
from wardwatch.sources.datasets import MESSAGES
from wardwatch.sources.scratch import materialize

# Offsets are unique within a partition, so a block of them holds at most this many messages.
OFFSET_BLOCK_SIZE = 1 << 18

LAG_PERCENTILES = {"p50_lag_us": 50, "p95_lag_us": 95, "p99_lag_us": 99}
LAG_BUCKET_WIDTH = SECOND // 10


def get_first_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate complete observations, keeping the first delivery and a delivery count.

    IDs are reused across unrelated readings, so the deduplication key includes all four fields.
    """
    delivery = F.struct("logged_at", "partition_no", "log_offset", "patient_key")
    return (
        decode(messages)
        .dropna(subset=FIELDS)
        .groupBy(FIELDS)
        .agg(
            F.min(delivery).alias("first"),
            F.count("*").alias("deliveries"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .select(
            *FIELDS,
            "first.partition_no",
            "first.log_offset",
            "first.patient_key",
            "deliveries",
            F.col("first.logged_at").alias("first_logged_at"),
            "last_logged_at",
        )
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Combine the disjoint offset ranges of each group, counting the gaps between them."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    gap = F.coalesce(
        F.col("first_offset") - F.lag("last_offset").over(window) - 1, F.lit(0)
    )
    return (
        ranges.withColumn("gap", gap)
        .groupBy(keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            F.sum(F.col("missing_offsets") + F.col("gap")).alias("missing_offsets"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def audit_partitions(
    messages: DataFrame, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Report offset gaps and the most frequent key per topic partition, without decoding messages.

    Gaps are found within offset blocks and then between them, to avoid sorting a whole partition.
    """
    single_offsets = messages.select(
        "partition_no",
        floor_to(F.col("log_offset"), block_size).alias("block"),
        F.lit(1).alias("messages"),
        *(F.col("log_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(F.lit(0).alias(name) for name in ("gaps", "missing_offsets", "longest_gap")),
    )
    blocks = _merge_offset_ranges(single_offsets, ["partition_no", "block"])
    key_stats = (
        messages.dropna(subset=["patient_key"])
        .groupBy("partition_no", "patient_key")
        .count()
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("patients"),
            F.min_by("patient_key", F.struct(-F.col("count"), "patient_key")).alias(
                "top_patient"
            ),
            F.max("count").alias("top_patient_messages"),
        )
    )
    audit = _merge_offset_ranges(blocks, ["partition_no"]).join(
        key_stats, "partition_no", "left"
    )
    return audit.fillna(0, ["patients", "top_patient_messages"])


def audit_order(messages: DataFrame, block_size: int = OFFSET_BLOCK_SIZE) -> DataFrame:
    """Count the partitions used and the out-of-order messages for each patient."""
    keys = ["patient_key", "partition_no"]
    events = materialize(
        decode(messages.dropna(subset=["patient_key"]))
        .filter(has_credible_time())
        .select(*keys, "log_offset", "event_time")
    )
    lateness = F.greatest(elapsed_micros("event_time", "latest_before"), F.lit(0))
    return (
        with_preceding_max(
            events, keys, "log_offset", "event_time", "latest_before", block_size
        )
        .groupBy("patient_key")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("partition_no").alias("partitions_used"),
            F.count_if(lateness > 0).alias("out_of_order"),
            F.max(lateness).alias("max_setback_us"),
        )
    )


def measure_lag(messages: DataFrame) -> DataFrame:
    """Compute exact statistics on the lag from event time to broker arrival, per arrival hour."""
    lag = F.col("lag")

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = materialize(
        decode(messages)
        .dropna(subset=["event_time"])
        .groupBy(
            period_start("logged_at", HOUR).alias("log_hour"),
            elapsed_micros("event_time", "logged_at").alias("lag"),
        )
        .count()
    )
    totals = counts.groupBy("log_hour").agg(
        F.sum("count").alias("messages"),
        count_messages_if(lag < 0).alias("clock_ahead"),
        count_messages_if((lag >= 0) & (lag < SECOND)).alias("within_second"),
        F.max(lag).alias("max_lag_us"),
    )
    percentiles = exact_percentiles(
        counts, "log_hour", "lag", LAG_PERCENTILES, LAG_BUCKET_WIDTH
    )
    return totals.join(percentiles, "log_hour").select(
        "log_hour",
        "messages",
        "clock_ahead",
        "within_second",
        *LAG_PERCENTILES,
        "max_lag_us",
    )


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observation, removing duplicates caused by redelivery."""
    return get_first_deliveries(MESSAGES.read(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and patient key skew for each partition."""
    return audit_partitions(MESSAGES.read(spark, data_dir))


def patient_ordering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether keyed publishing keeps each patient in one partition and in time order."""
    return audit_order(MESSAGES.read(spark, data_dir))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery lag against the sub-second latency target."""
    return measure_lag(MESSAGES.read(spark, data_dir))
