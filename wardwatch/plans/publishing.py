"""Publish monitor readings as keyed JSON messages and format their status log lines."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import format_iso
from wardwatch.functions.vitals import (
    CHANNELS,
    is_either_critical,
    per_channel,
    status_label,
)
from wardwatch.operators.decode import decode
from wardwatch.operators.encode import observation_json
from wardwatch.operators.readings import channel_values
from wardwatch.sources.console import print_rows
from wardwatch.sources.datasets import METRIC_CODES, READINGS
from wardwatch.sources.scratch import materialize, create_scratch_dir
from wardwatch.sources.topics import FolderTopic, Run, Topic

log = logging.getLogger(__name__)

# Publisher log line format. Fixed-width fields keep the columns aligned in a terminal.
STATUS_LINE = "[KAFKA SENT][%-8s] HR: %3d bpm | SPO2: %3d%% | Timestamp: %s"


def publish(
    readings: DataFrame, metric_codes: DataFrame, topic: Topic, run: Run | None = None
) -> int:
    """Publish one message per measured value and return the number delivered.

    Each patient's messages are sent in time order, with heart rate before SpO2.
    """
    values = channel_values(readings).withColumn(
        "channel_no", per_channel(CHANNELS.index)
    )
    order_by = ["taken_at", "channel_no", "reading_id"]
    count = topic.publish(
        values, observation_json(metric_codes), order_by, run or Run()
    )
    log.info("Delivered %d messages to %s.", count, topic.name)
    return count


@dataclass(frozen=True)
class DeliveryReport:
    """Delivery results for one publishing run.

    `partitions` maps each partition to its delivered message count. `patients` has a row for each
    `patient_key`, with its `partition_no` and its `sent`, `delivered` and `failed` counts.
    `error` holds the error message if the run failed.
    """

    topic: str
    partitions: dict[int, int]
    patients: DataFrame
    error: str | None


def publish_and_confirm(
    readings: DataFrame, metric_codes: DataFrame, topic: Topic
) -> DeliveryReport:
    """Publish, then count this run's messages in the topic. Send errors are reported, not raised."""
    run, error = Run(), None
    try:
        publish(readings, metric_codes, topic, run)
    except (OSError, Py4JJavaError, PySparkException) as exc:
        error = str(exc)
        log.error("Publishing to %s failed: %s", topic.name, error)

    delivered = materialize(
        topic.read_run(run).groupBy("patient_key", "partition_no").count()
    )
    partition_counts = dict(
        sorted(delivered.groupBy("partition_no").sum("count").collect())
    )
    log.info("The partitions of %s took %s.", topic.name, partition_counts)
    attempted = channel_values(readings).select(
        "patient_key", F.lit(True).alias("offered")
    )
    patient_counts = (
        attempted.unionByName(delivered, allowMissingColumns=True)
        .groupBy("patient_key")
        .agg(
            F.when(F.isnotnull("patient_key"), F.max("partition_no")).alias(
                "partition_no"
            ),
            F.count("offered").alias("sent"),
            F.zeroifnull(F.sum("count")).alias("delivered"),
        )
        .withColumn("failed", F.greatest(F.col("sent") - F.col("delivered"), F.lit(0)))
    )
    return DeliveryReport(topic.name, partition_counts, patient_counts, error)


def describe_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's status and log line; the line is null if a value or time is missing."""
    status = status_label(is_either_critical())
    line = F.format_string(
        STATUS_LINE, status, "heart_rate", "spo2", format_iso("taken_at")
    )
    is_complete = (
        F.isnotnull("heart_rate") & F.isnotnull("spo2") & F.isnotnull("taken_at")
    )
    with_status = readings.withColumns(
        {"status": status, "line": F.when(is_complete, line)}
    )
    return with_status.select("reading_id", "status", "line")


def print_status(readings: DataFrame) -> None:
    """Print the log line of every complete reading."""
    print_rows(describe_readings(readings).select("line").dropna(), header=False)


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings to a new folder topic, then read back and decode its messages."""
    topic = FolderTopic(spark, str(create_scratch_dir(spark)))
    publish(READINGS.read(spark, data_dir), METRIC_CODES.read(spark, data_dir), topic)
    return decode(topic.read()).select(
        "patient_key",
        "observation_id",
        "loinc_code",
        "metric_value",
        format_iso("event_time").alias("effective_time"),
        F.col("raw_value").cast("string").alias("message"),
    )


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's log lines, marking a reading critical if either channel is."""
    return describe_readings(READINGS.read(spark, data_dir))
