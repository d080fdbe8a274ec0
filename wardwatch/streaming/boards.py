"""Tables for live dashboards: latest vitals, per-minute patient status and alert rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import MINUTE, period_start, add_duration, utc_date
from wardwatch.functions.vitals import (
    CHANNEL_CODES,
    CHANNELS,
    Channel,
    is_critical,
    status_label,
)
from wardwatch.operators.decode import decode, has_credible_time
from wardwatch.operators.joins import present_in
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import TableSpec
from wardwatch.streaming.anomalies import ANOMALIES
from wardwatch.streaming.subscription import Subscription

RATE_WINDOW_MINUTES = 5

LATEST_VITALS = TableSpec(
    "latest_vitals",
    "patient_key string, loinc_code string, metric_value int, event_time timestamp,"
    " logged_at timestamp, partition_no bigint, log_offset bigint, is_critical boolean",
    key=("patient_key", "loinc_code"),
    newest_by=("event_time", "logged_at", "partition_no", "log_offset"),
    private=("logged_at",),
)

PATIENT_MINUTES = TableSpec(
    "patient_minutes",
    "patient_key string, window_start timestamp, messages bigint, heart_rate int, spo2 int,"
    " status string, heart_rate_at timestamp, spo2_at timestamp, event_date date",
    partition_by="event_date",
    key=("patient_key", "window_start", "event_date"),
    timed_by=("window_start",),
    private=("heart_rate_at", "spo2_at", "event_date"),
)

MINUTE_COUNTS = TableSpec(
    "alert_minute_tallies",
    "minute timestamp, loinc_code string, critical_patient string, readings bigint,"
    " critical_readings bigint, event_date date",
    partition_by="event_date",
    timed_by=("minute",),
)
ALERT_RATES = TableSpec(
    "alert_rates",
    "window_start timestamp, loinc_code string, readings bigint, critical_readings bigint,"
    " critical_share double, critical_patients bigint",
    key=("window_start", "loinc_code"),
)


def _decode_valid_vitals(messages: DataFrame) -> DataFrame:
    vitals = decode(messages).filter(F.col("loinc_code").isin(CHANNEL_CODES))
    return vitals.dropna(subset=["metric_value", "event_time"])


def _get_latest_vitals(decoded: DataFrame) -> DataFrame:
    """Return the latest value per patient and metric from the `decoded` messages."""
    key_columns = LATEST_VITALS.key
    return (
        decoded.filter(has_credible_time())
        .dropna(subset=[*key_columns, "metric_value"])
        .groupBy(*key_columns)
        .agg(F.max(F.struct(*LATEST_VITALS.newest_by, "metric_value")).alias("latest"))
        .select(*key_columns, "latest.*")
        .withColumn("is_critical", is_critical())
    )


def _decode_without_raw_value(messages: DataFrame) -> DataFrame:
    return decode(messages).drop("raw_value")


def track_latest_vitals(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Upsert the latest value per patient and metric, by event time rather than arrival order."""
    table = lakehouse.keyed_table(LATEST_VITALS)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        table.upsert(_get_latest_vitals(batch), batch_label)

    subscription.run(
        _decode_without_raw_value, write_batch, lakehouse.checkpoint(LATEST_VITALS)
    )
    return table.read().drop(*LATEST_VITALS.private)


def track_ward(subscription: Subscription, lakehouse: Lakehouse) -> None:
    """Maintain the anomaly and latest vitals tables, decoding each message only once.

    This replaces the two single-table jobs and resumes from the anomaly job's checkpoint.
    """
    anomaly_table = lakehouse.table(ANOMALIES)
    vitals_table = lakehouse.keyed_table(LATEST_VITALS)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            anomaly_table.append(batch.filter(is_critical()), batch_label)
            vitals_table.upsert(_get_latest_vitals(batch), batch_label)

    subscription.run(
        _decode_without_raw_value, write_batch, lakehouse.checkpoint(ANOMALIES)
    )


def _to_patient_minutes(messages: DataFrame) -> DataFrame:
    """Convert each valid reading to a partial aggregate for its patient and minute."""
    vitals = _decode_valid_vitals(messages.dropna(subset=["patient_key"]))
    return vitals.select(
        "patient_key",
        period_start("event_time", MINUTE).alias("window_start"),
        utc_date("event_time").alias("event_date"),
        F.lit(1).alias("messages"),
        status_label(is_critical()).alias("status"),
        *(F.when(c.matches(), F.col("metric_value")).alias(c.name) for c in CHANNELS),
        *(
            F.when(c.matches(), F.col("event_time")).alias(f"{c.name}_at")
            for c in CHANNELS
        ),
    )


def _aggregate_patient_minutes(patient_minutes: DataFrame) -> DataFrame:
    """Aggregate to one row per patient and minute, breaking event-time ties by highest severity."""

    def latest_value(channel: Channel) -> Column:
        severity = F.col(channel.name).cast("bigint") * channel.direction
        return F.max(F.struct(f"{channel.name}_at", severity, channel.name))[
            channel.name
        ]

    has_critical_status = F.col("status") == status_label(F.lit(True))
    return patient_minutes.groupBy(*PATIENT_MINUTES.key).agg(
        F.sum("messages").alias("messages"),
        status_label(F.bool_or(has_critical_status)).alias("status"),
        *(latest_value(channel).alias(channel.name) for channel in CHANNELS),
        *(
            F.max(f"{channel.name}_at").alias(f"{channel.name}_at")
            for channel in CHANNELS
        ),
    )


def track_patient_status(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Track the latest channel values per patient and minute, and whether any reading was critical.

    Each batch is merged into the existing rows for its minutes, no matter how late it arrives.
    """
    table = lakehouse.keyed_table(PATIENT_MINUTES)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(_aggregate_patient_minutes(batch)) as incoming:
            existing = table.matching(incoming, PATIENT_MINUTES.key)
            table.upsert(
                _aggregate_patient_minutes(existing.unionByName(incoming)), batch_label
            )

    subscription.run(
        _to_patient_minutes, write_batch, lakehouse.checkpoint(PATIENT_MINUTES)
    )
    return table.read().drop(*PATIENT_MINUTES.private)


def _to_minute_counts(messages: DataFrame) -> DataFrame:
    return _decode_valid_vitals(messages).select(
        period_start("event_time", MINUTE).alias("minute"),
        "loinc_code",
        F.when(is_critical(), F.col("patient_key")).alias("critical_patient"),
        is_critical().alias("critical"),
    )


def _expand_to_window_minutes(minute_counts: DataFrame) -> DataFrame:
    """Return all minutes sharing a window with `minute_counts`; `is_start` flags window starts."""
    offsets = [i * MINUTE for i in range(1 - RATE_WINDOW_MINUTES, RATE_WINDOW_MINUTES)]
    return (
        minute_counts.select("minute", F.explode(F.lit(offsets)).alias("step"))
        .groupBy(add_duration("minute", F.col("step")).alias("minute"))
        .agg(F.bool_or(F.col("step") <= 0).alias("is_start"))
        .withColumn("event_date", utc_date("minute"))
    )


def _compute_alert_rates(minute_counts: DataFrame) -> DataFrame:
    window = F.window("minute", f"{RATE_WINDOW_MINUTES} minutes", "1 minute")
    return (
        minute_counts.groupBy(window["start"].alias("window_start"), "loinc_code")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("critical_readings").alias("critical_readings"),
            F.count_distinct("critical_patient").alias("critical_patients"),
        )
        .withColumn("critical_share", F.col("critical_readings") / F.col("readings"))
    )


def track_alert_rate(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Count readings, alerts and distinct critical patients over five-minute sliding windows.

    Distinct counts are not additive, so each batch stores counts per minute and critical patient,
    and the affected windows are recomputed from those counts.
    """
    counts_table = lakehouse.table(MINUTE_COUNTS)
    rates_table = lakehouse.keyed_table(ALERT_RATES)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        minute_counts = batch.groupBy("minute", "loinc_code", "critical_patient").agg(
            F.count("*").alias("readings"),
            F.count_if("critical").alias("critical_readings"),
        )
        with cached(minute_counts), cached(
            _expand_to_window_minutes(minute_counts)
        ) as window_minutes:
            counts_table.append(
                minute_counts.withColumn("event_date", utc_date("minute")), batch_label
            )
            recomputed = _compute_alert_rates(
                counts_table.matching(window_minutes, ["minute", "event_date"])
            )
            affected_windows = window_minutes.filter("is_start").withColumnRenamed(
                "minute", "window_start"
            )
            rates_table.upsert(
                present_in(recomputed, affected_windows, ["window_start"]), batch_label
            )
        counts_table.tidy()

    subscription.run(_to_minute_counts, write_batch, lakehouse.checkpoint(ALERT_RATES))
    return rates_table.read()


def merge_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic and return the latest value per patient and metric."""
    return track_latest_vitals(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def stream_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the status table, with one row per patient and minute."""
    return track_patient_status(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def stream_sliding_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute alert rates across monitors, sliding each minute, to spot alert storms."""
    return track_alert_rate(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )
