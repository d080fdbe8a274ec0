"""Monitor maintenance reports: device error codes, clock skew and mismatched patient keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import DAY, elapsed_micros, utc_date
from wardwatch.functions.vitals import anomaly_type, is_critical, per_channel
from wardwatch.operators.decode import (
    CLOCK_TOLERANCE,
    decode,
    first_code,
    patient_id,
    with_document,
)
from wardwatch.sources.datasets import MESSAGES, STORED_ANOMALIES

# No message takes this long to arrive, so an older event time indicates a clock reset.
MAX_ARRIVAL_DELAY = 30 * DAY

# Placeholder IDs that monitors send while no patient is assigned to them.
PLACEHOLDER_KEYS = ("unassigned", "PAT-00000001")


def find_device_errors(anomalies: DataFrame) -> DataFrame:
    """Summarize values outside the measurable range, with each one's share of its anomaly type."""
    min_value = per_channel(lambda channel: channel.measurable[0])
    max_value = per_channel(lambda channel: channel.measurable[1])
    error_value = F.when(
        ~F.col("metric_value").between(min_value, max_value), F.col("metric_value")
    )
    type_total = F.sum("anomalies").over(Window.partitionBy("anomaly_type"))
    return (
        anomalies.groupBy(
            anomaly_type().alias("anomaly_type"), error_value.alias("error_value")
        )
        .agg(
            F.count("*").alias("anomalies"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn("share_of_type", F.col("anomalies") / type_total)
        .dropna(subset=["error_value"])
    )


def find_clock_skew(messages: DataFrame) -> DataFrame:
    """Find patient keys and arrival dates with event times in the future or the distant past."""
    skew = elapsed_micros("logged_at", "event_time")
    is_ahead = skew > CLOCK_TOLERANCE
    is_reset = skew < -MAX_ARRIVAL_DELAY
    return (
        decode(messages.dropna(subset=["patient_key"]))
        .groupBy("patient_key", utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("event_time").alias("timed_messages"),
            F.count_if(is_ahead).alias("clock_ahead"),
            F.count_if(is_reset).alias("clock_reset"),
            F.count_if((is_ahead | is_reset) & is_critical()).alias(
                "misdated_anomalies"
            ),
            F.max(F.when(is_ahead, skew)).alias("max_lead_us"),
        )
        .filter(F.col("clock_ahead") + F.col("clock_reset") > 0)
    )


def find_mismatched_keys(
    messages: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_KEYS
) -> DataFrame:
    """Find message keys that differ from the payload's patient ID, grouped by patient and key.

    `fault` is 'missing' for a null or blank key, and 'spelling' if only case and surrounding spaces
    differ. It is 'placeholder_subject' or 'placeholder_key' if the ID or the key, respectively, is
    in `placeholders`. It is 'other_patient' only when both identify real patients.
    """

    def is_placeholder(column: str) -> Column:
        return F.upper(F.trim(column)).isin(
            [placeholder.upper() for placeholder in placeholders]
        )

    document = F.col("document")
    key = F.col("patient_key")
    fields = {
        "patient_id": patient_id(document),
        "loinc_code": first_code(document),
        "metric_value": document["valueQuantity"]["value"]["integer"],
    }
    mismatch_type = (
        F.when(key.isNull() | (F.trim(key) == ""), "missing")
        .when(F.upper(F.trim(key)) == F.upper(F.trim("patient_id")), "spelling")
        .when(is_placeholder("patient_id"), "placeholder_subject")
        .when(is_placeholder("patient_key"), "placeholder_key")
        .otherwise("other_patient")
    )
    return (
        with_document(messages)
        .withColumns(fields)
        .filter(F.isnotnull("patient_id") & ~key.eqNullSafe(F.col("patient_id")))
        .groupBy("patient_id", "patient_key")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_critical()).alias("critical_messages"),
            F.max("logged_at").alias("last_seen"),
        )
        .withColumn("fault", mismatch_type)
    )


def device_error_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device error codes that anomaly detection misclassified as critical readings."""
    return find_device_errors(STORED_ANOMALIES.read(spark, data_dir))


def monitor_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monitors whose clocks produce incorrect event times."""
    return find_clock_skew(MESSAGES.read(spark, data_dir))


def misfiled_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched keys that exclude readings from a patient's dashboards and alarms."""
    return find_mismatched_keys(MESSAGES.read(spark, data_dir))
