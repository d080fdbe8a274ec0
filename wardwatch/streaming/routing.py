"""Streaming jobs that route messages to four tables or assign alert bands from a threshold table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import MINUTE, elapsed_micros
from wardwatch.functions.vitals import is_anomalous
from wardwatch.operators.decode import FIELD_TYPES, FIELDS, decode, reject_reason
from wardwatch.sources.datasets import METRIC_CODES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import TableSpec
from wardwatch.streaming.anomalies import ORIGIN_TYPES
from wardwatch.streaming.subscription import Subscription

LATENESS_THRESHOLD = 10 * MINUTE

_MESSAGE_TYPES = f"{ORIGIN_TYPES}, {FIELD_TYPES}"
ROUTED_CRITICAL = TableSpec("routed_critical", _MESSAGE_TYPES)
ROUTED_LATE = TableSpec("routed_late_critical", _MESSAGE_TYPES)
ROUTED_REJECTS = TableSpec(
    "routed_rejects", f"{_MESSAGE_TYPES}, reason string, raw_value binary"
)
ROUTED_ROUTINE = TableSpec("routed_routine", _MESSAGE_TYPES)
ROUTES = {
    "critical": ROUTED_CRITICAL,
    "late_critical": ROUTED_LATE,
    "reject": ROUTED_REJECTS,
    "routine": ROUTED_ROUTINE,
}
ALERTS = TableSpec("alerts", f"{_MESSAGE_TYPES}, display_name string, band string")


def with_route(messages: DataFrame) -> DataFrame:
    """Decode messages and add a `route` column. Only rejected messages retain `raw_value`."""
    route = (
        F.when(
            is_anomalous()
            & (elapsed_micros("event_time", "logged_at") > LATENESS_THRESHOLD),
            "late_critical",
        )
        .when(is_anomalous(), "critical")
        .when(F.isnotnull("reason"), "reject")
        .otherwise("routine")
    )
    return (
        decode(messages)
        .withColumn("reason", reject_reason())
        .withColumn("route", route)
        .withColumn("raw_value", F.when(F.col("route") == "reject", F.col("raw_value")))
    )


def route_messages(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Write each message to its route's table and return the union of the four tables.

    Each table tracks its committed batches, so a restart completes a partially written batch.
    """
    tables = {route: lakehouse.table(spec) for route, spec in ROUTES.items()}

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            for route, table in tables.items():
                table.append(batch.filter(F.col("route") == route), batch_label)

    subscription.run(with_route, write_batch, lakehouse.checkpoint(ROUTES["critical"]))
    route_dfs = (
        table.read().select(
            "partition_no", "log_offset", F.lit(route).alias("route"), *FIELDS
        )
        for route, table in tables.items()
    )
    return reduce(DataFrame.union, route_dfs)


def find_out_of_range_readings(
    messages: DataFrame, metric_codes: DataFrame
) -> DataFrame:
    """Return readings outside their metric's normal range, labeled with their alert `band`."""
    value = F.col("metric_value")
    band = (
        F.when(value <= F.col("critical_low"), "critical_low")
        .when(value >= F.col("critical_high"), "critical_high")
        .when(value < F.col("normal_low"), "low")
        .when(value > F.col("normal_high"), "high")
    )
    classified = (
        decode(messages).join(metric_codes, "loinc_code").withColumn("band", band)
    )
    return classified.filter(F.isnotnull("band")).select(ALERTS.columns)


def store_alerts(
    subscription: Subscription, metric_codes: DataFrame, lakehouse: Lakehouse
) -> DataFrame:
    """Append readings that breach a threshold in `metric_codes` to the alert table."""
    table = lakehouse.table(ALERTS)
    subscription.run(
        lambda messages: find_out_of_range_readings(messages, metric_codes),
        table.append,
        lakehouse.checkpoint(ALERTS),
    )
    return table.read()


def stream_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and route each message as critical, late critical, rejected or routine."""
    return route_messages(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def stream_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return warnings and critical alerts for metrics in `METRIC_CODES`."""
    metric_codes = METRIC_CODES.read(spark, data_dir)
    return store_alerts(
        Subscription.replay(spark, data_dir), metric_codes, Lakehouse.scratch(spark)
    )
