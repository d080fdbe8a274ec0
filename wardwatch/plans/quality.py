"""Data quality checks for what the fixed schema hides: rejects, missed alarms and schema drift."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.functions.clock import parse_iso, utc_date
from wardwatch.functions.vitals import (
    CHANNEL_CODES,
    HEART_RATE,
    SPO2,
    is_critical,
    is_anomalous,
)
from wardwatch.operators.decode import (
    DETECTION_SCHEMA,
    OBSERVATION_SCHEMA,
    decode,
    first_code,
    reject_reason,
    with_document,
    with_json_members,
)
from wardwatch.operators.encode import FINAL_STATUS, RESOURCE_TYPE, subject_reference
from wardwatch.sources.datasets import MESSAGES, METRIC_CODES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import TableSpec

QUARANTINE = TableSpec(
    "quarantine",
    "partition_no bigint, log_offset bigint, patient_key string, reason string,"
    " still_critical boolean, raw_value binary",
)

EXPECTED_MEMBER_TYPES = {
    member.name: "object" if isinstance(member.dataType, StructType) else "string"
    for member in OBSERVATION_SCHEMA
}


def quarantine(messages: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Quarantine messages that do not fully decode, with their raw bytes and reject reason.

    Accepted messages are counted in the same pass. Raises RuntimeError if the accepted and
    rejected counts do not sum to the input count.
    """
    observation = Observation()
    accepted_count = F.count_if(F.isnull("reason")).alias("accepted")
    classified = (
        decode(messages)
        .withColumns({"reason": reject_reason(), "still_critical": is_critical()})
        .observe(observation, F.count("*").alias("seen"), accepted_count)
    )
    table = lakehouse.table(QUARANTINE)
    table.replace(classified.filter(F.col("reason").isNotNull()))
    rejected_count = table.read().count()
    if observation.get["accepted"] + rejected_count != observation.get["seen"]:
        raise RuntimeError(
            f"{rejected_count} stored rejects do not account for {observation.get}"
        )
    return table.read()


def find_missed_readings(messages: DataFrame) -> DataFrame:
    """Return messages that are critical under lenient parsing but dropped by strict decoding.

    Lenient parsing accepts decimal or quoted values, and codes that are padded or appear after
    the first coding. `cause` is 'code' if the strict code differs, and 'value' otherwise.
    """
    value = F.col("document.valueQuantity.value")
    strict_code = first_code(F.col("document"))
    codes = F.transform("document.code.coding", lambda coding: F.trim(coding["code"]))
    strict_columns = {"loinc_code": strict_code, "metric_value": value["integer"]}
    lenient_columns = {
        "loinc_code": F.get(F.filter(codes, lambda code: code.isin(CHANNEL_CODES)), 0),
        "metric_value": F.coalesce(value["number"], value["quoted"]),
    }
    return (
        with_document(messages, DETECTION_SCHEMA)
        .withColumns(lenient_columns)
        .filter(is_anomalous())
        .withColumnsRenamed(
            {"loinc_code": "lenient_code", "metric_value": "lenient_value"}
        )
        .withColumns(strict_columns)
        .filter(~is_critical())
        .select(
            "partition_no",
            "log_offset",
            "patient_key",
            F.col("lenient_code").alias("loinc_code"),
            "lenient_value",
            parse_iso(F.col("document.effectiveDateTime")).alias("event_time"),
            F.when(strict_code == F.col("lenient_code"), "value")
            .otherwise("code")
            .alias("cause"),
        )
    )


def check_conformance(messages: DataFrame, metric_codes: DataFrame) -> DataFrame:
    """Count the messages that violate each observation format rule, per day."""
    document = F.col("document")
    rules = {
        "resource_type": document["resourceType"] == RESOURCE_TYPE,
        "status": document["status"] == FINAL_STATUS,
        "subject": document["subject"]["reference"] == subject_reference("patient_key"),
        "unknown_code": F.col("loinc_code").isNotNull(),
        "unit": F.isnull("loinc_code")
        | (document["valueQuantity"]["code"] == F.col("unit_code")),
    }
    violations = {
        "not_json_object": document.isNull(),
        **{
            rule: document.isNotNull() & ~passed.eqNullSafe(True)
            for rule, passed in rules.items()
        },
    }
    units = metric_codes.select("loinc_code", "unit_code")
    violation_counts = [
        F.count_if(failed).alias(rule) for rule, failed in violations.items()
    ]
    return (
        with_document(messages)
        .join(units, first_code(document) == F.col("loinc_code"), "left")
        .groupBy(utc_date("logged_at").alias("log_date"))
        .agg(F.count("*").alias("messages"), *violation_counts)
        .unpivot(["log_date", "messages"], list(violations), "rule_name", "violations")
        .filter(F.col("violations") > 0)
        .select("log_date", "rule_name", "violations", "messages")
    )


def count_members(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON member name and type, with first and last seen times.

    Messages are pre-aggregated by structure before their members are exploded.
    """
    expected = [
        F.struct(F.lit(name).alias("key"), F.lit(json_type).alias("value"))
        for name, json_type in EXPECTED_MEMBER_TYPES.items()
    ]
    members = F.inline(
        F.when(F.col("is_plain"), F.array(*expected)).otherwise(F.col("members"))
    )
    structure_counts = (
        with_json_members(messages)
        .groupBy("is_plain", "members")
        .agg(
            F.count("*").alias("messages"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    return (
        structure_counts.select("*", members.alias("member_name", "json_type"))
        .groupBy("member_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "is_expected", F.col("member_name").isin(list(EXPECTED_MEMBER_TYPES))
        )
    )


def count_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by outcome per arrival date. The five outcome counts sum to the total."""
    is_readable = F.col("loinc_code").isNotNull() & F.col("metric_value").isNotNull()
    is_monitored = F.col("loinc_code").isin(CHANNEL_CODES)
    return (
        decode(messages)
        .groupBy(utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_readable).alias("unreadable"),
            F.count_if(is_readable & ~is_monitored).alias("other_metric"),
            F.count_if(is_readable & is_monitored & ~is_critical()).alias(
                "not_critical"
            ),
            F.count_if(HEART_RATE.is_anomaly()).alias("tachycardia"),
            F.count_if(SPO2.is_anomaly()).alias("hypoxemia"),
            F.count_if(is_critical() & F.isnull("event_time")).alias(
                "anomalies_without_time"
            ),
        )
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table, with each message's size instead of its raw bytes."""
    return quarantine(MESSAGES.read(spark, data_dir), Lakehouse.scratch(spark)).select(
        "partition_no",
        "log_offset",
        "patient_key",
        "reason",
        F.octet_length("raw_value").alias("raw_bytes"),
        "still_critical",
    )


def missed_critical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical readings that never reach the anomaly table because of how they were written."""
    return find_missed_readings(MESSAGES.read(spark, data_dir))


def conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of messages with an invalid type, status, subject, code or unit."""
    return check_conformance(
        MESSAGES.read(spark, data_dir), METRIC_CODES.read(spark, data_dir)
    )


def schema_drift_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON members and types that producers actually send, to detect schema drift."""
    return count_members(MESSAGES.read(spark, data_dir))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily reconciliation report in which every message has exactly one outcome."""
    return count_message_outcomes(MESSAGES.read(spark, data_dir))
