"""Derived tables: the three medallion layers and an incrementally updated daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import HOUR, period_start, utc_date
from wardwatch.functions.vitals import is_critical
from wardwatch.operators.decode import FIELD_TYPES, FIELDS, decode, reject_reason
from wardwatch.sources.datasets import MESSAGES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached, materialize
from wardwatch.sources.tables import TableSpec

BRONZE = TableSpec("bronze_messages", MESSAGES.schema)
SILVER = TableSpec(
    "silver_observations",
    f"patient_key string, {FIELD_TYPES}, event_date date",
    partition_by="event_date",
)
SILVER_REJECTS = TableSpec(
    "silver_rejects",
    "partition_no bigint, log_offset bigint, patient_key string, reason string, raw_value binary",
)
GOLD = TableSpec(
    "gold_patient_hours",
    "patient_key string, loinc_code string, event_hour timestamp, readings bigint,"
    " critical_readings bigint, min_value int, max_value int, mean_value double",
)

DAILY_PATIENT_COUNTS = TableSpec(
    "daily_patient_tallies",
    "loinc_code string, patient_key string, readings bigint, critical_readings bigint,"
    " value_sum bigint, event_date date",
    partition_by="event_date",
)
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    "event_date date, loinc_code string, readings bigint, critical_readings bigint,"
    " patients bigint, mean_value double, delivery string",
    partition_by="event_date",
)


def _summarize_hours(observations: DataFrame) -> DataFrame:
    event_hour = period_start("event_time", HOUR).alias("event_hour")
    return observations.groupBy("patient_key", "loinc_code", event_hour).agg(
        F.count("*").alias("readings"),
        F.count_if(is_critical()).alias("critical_readings"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.avg("metric_value").alias("mean_value"),
    )


def build_medallion_layers(messages: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Build each layer from the stored upstream layer and return gold. Reruns are idempotent.

    Bronze holds raw messages. Silver holds complete, deduplicated observations with a patient key;
    invalid messages go to its reject table. Gold holds hourly aggregates per patient and metric.
    """
    bronze, silver, rejects, gold = map(
        lakehouse.table, (BRONZE, SILVER, SILVER_REJECTS, GOLD)
    )
    bronze.replace(messages)

    is_rejected = F.isnotnull("reason")
    validated = materialize(
        decode(bronze.read())
        .withColumn(
            "reason", reject_reason().when(F.isnull("patient_key"), "no_patient")
        )
        .withColumn("raw_value", F.when(is_rejected, F.col("raw_value")))
        .select(*SILVER_REJECTS.columns, *FIELDS)
    )
    observations = (
        validated.filter(~is_rejected).select("patient_key", *FIELDS).distinct()
    )
    silver.replace(observations.withColumn("event_date", utc_date("event_time")))
    rejects.replace(validated.filter(is_rejected))

    gold.replace(_summarize_hours(silver.read()))
    return gold.read()


def update_daily_summary(
    messages: DataFrame, batch_id: str, lakehouse: Lakehouse
) -> DataFrame:
    """Incrementally update the daily summary with a batch of messages and return the summary.

    Distinct patient counts are not additive, so each batch appends partial aggregates per day,
    metric and patient. Only the affected date partitions are recomputed from those, overwritten
    and flagged as `refreshed`. Earlier messages are never reread; replaying a batch is idempotent.
    """
    patient_counts = lakehouse.table(DAILY_PATIENT_COUNTS)
    summary = lakehouse.table(DAILY_SUMMARY)
    batch_counts = (
        decode(messages)
        .dropna(subset=["loinc_code", "metric_value", "event_time"])
        .groupBy(
            utc_date("event_time").alias("event_date"), "loinc_code", "patient_key"
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_critical()).alias("critical_readings"),
            F.sum("metric_value").alias("value_sum"),
        )
    )
    with cached(batch_counts):
        patient_counts.append(batch_counts, batch_id)
        affected_counts = patient_counts.on_days_of(batch_counts)
        daily_stats = affected_counts.groupBy("event_date", "loinc_code").agg(
            F.sum("readings").alias("readings"),
            F.sum("critical_readings").alias("critical_readings"),
            F.count_distinct("patient_key").alias("patients"),
            (F.sum("value_sum") / F.sum("readings")).alias("mean_value"),
        )
        summary.replace(daily_stats.withColumn("delivery", F.lit(batch_id)))
    return summary.read().withColumn("refreshed", F.col("delivery") == batch_id)


def medallion_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly aggregates per patient and metric via the bronze and silver layers."""
    return build_medallion_layers(
        MESSAGES.read(spark, data_dir), Lakehouse.scratch(spark)
    )
