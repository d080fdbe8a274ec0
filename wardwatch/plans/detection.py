"""Batch decoding of topic messages and detection of critical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import SECOND, parse_iso
from wardwatch.functions.vitals import (
    CHANNEL_CODES,
    HEART_RATE,
    SPO2,
    is_either_critical,
    status_label,
)
from wardwatch.operators.decode import (
    FIELDS,
    decode,
    detect_anomalies,
    patient_id,
    with_document,
)
from wardwatch.operators.windows import join_nearest_in_time
from wardwatch.sources.console import print_rows
from wardwatch.sources.datasets import MESSAGES
from wardwatch.sources.scratch import materialize

POSITION_COLUMNS = ["partition_no", "log_offset"]
PAIRING_TOLERANCE = SECOND // 2


def show_detection(messages: DataFrame) -> None:
    """Print all decoded messages and then the critical ones, without truncating rows or values."""
    print("All telemetry")
    print_rows(decode(messages).select(FIELDS))
    print("\nCritical readings")
    print_rows(detect_anomalies(messages))


def flatten_observations(messages: DataFrame) -> DataFrame:
    """Flatten all published fields of each JSON observation into one row per coding.

    `coding_no` is 1-based; an observation without codings gets a single row with `coding_no` 0.
    """
    document = F.col("document")
    quantity = document["valueQuantity"]
    codings = F.posexplode_outer("document.code.coding").alias("index", "coding")
    return (
        with_document(messages)
        .filter(document.isNotNull())
        .select(*POSITION_COLUMNS, document, codings)
        .select(
            *POSITION_COLUMNS,
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("coding_no"),
            document["resourceType"].alias("resource_type"),
            document["id"].alias("observation_id"),
            document["status"].alias("status"),
            F.col("coding.system").alias("coding_system"),
            F.col("coding.code").alias("coding_code"),
            F.col("coding.display").alias("coding_display"),
            patient_id(document).alias("patient_id"),
            parse_iso(document["effectiveDateTime"]).alias("event_time"),
            quantity["value"]["number"].alias("quantity_value"),
            quantity["unit"].alias("unit_name"),
            quantity["system"].alias("unit_system"),
            quantity["code"].alias("unit_code"),
        )
    )


def pair_messages(messages: DataFrame, tolerance: int = PAIRING_TOLERANCE) -> DataFrame:
    """Join each heart rate message to the patient's nearest SpO2 in time; add a combined status."""
    join_keys = ["patient_key", "event_time"]
    values = materialize(
        decode(messages)
        .filter(F.col("loinc_code").isin(CHANNEL_CODES))
        .select(*POSITION_COLUMNS, *join_keys, "loinc_code", "metric_value")
        .dropna()
    )
    heart_rates = values.filter(HEART_RATE.matches())
    spo2_values = values.filter(SPO2.matches())
    matches = join_nearest_in_time(
        heart_rates, spo2_values, *join_keys, "metric_value", tolerance
    )
    pairs = heart_rates.join(matches, join_keys, "left").select(
        *POSITION_COLUMNS,
        *join_keys,
        F.col("metric_value").alias("heart_rate"),
        F.col("partner.metric_value").alias("spo2"),
        F.col("partner.event_time").alias("spo2_time"),
    )
    return pairs.withColumn("status", status_label(is_either_critical()))


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset and four decoded fields of every message, even if malformed."""
    return decode(MESSAGES.read(spark, data_dir)).select(*POSITION_COLUMNS, *FIELDS)


def parse_full_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse full observations, including the patient, status, units and codings detection skips."""
    return flatten_observations(MESSAGES.read(spark, data_dir))


def batch_detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect critical readings in batch, returning the same rows that the streaming job stores."""
    return detect_anomalies(MESSAGES.read(spark, data_dir))


def pair_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair heart rate and SpO2 values that were measured together but published separately."""
    return pair_messages(MESSAGES.read(spark, data_dir))
