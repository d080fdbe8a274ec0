"""Streaming jobs that write critical readings from the topic to the anomaly tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import utc_date
from wardwatch.operators.decode import FIELD_TYPES, decode_critical
from wardwatch.sources.datasets import STORED_ANOMALIES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import TableSpec
from wardwatch.streaming.subscription import Subscription

ORIGIN_TYPES = "partition_no bigint, log_offset bigint, patient_key string"

# Table names are versioned, and each checkpoint is named after its table.
ANOMALIES = TableSpec("anomalies_v1", FIELD_TYPES)
TRACEABLE_ANOMALIES = TableSpec("anomalies_v2", f"{ORIGIN_TYPES}, {FIELD_TYPES}")
DAILY_ANOMALIES = TableSpec(
    "daily_anomalies_v1", f"{FIELD_TYPES}, event_date date", partition_by="event_date"
)
UNIQUE_ANOMALIES = TableSpec(
    "unique_anomalies_v1",
    f"{FIELD_TYPES}, event_date date",
    partition_by="event_date",
    timed_by=("event_time",),
)
UNTIMED_ANOMALIES = TableSpec(
    "untimed_anomalies_v1", f"{ORIGIN_TYPES}, {FIELD_TYPES}, reason string"
)


def _decode_anomalies_with_date(messages: DataFrame) -> DataFrame:
    return decode_critical(messages).withColumn("event_date", utc_date("event_time"))


def store_anomalies(
    subscription: Subscription, lakehouse: Lakehouse, layout: TableSpec = ANOMALIES
) -> DataFrame:
    """Append each critical message to the `layout` table exactly once and return the table.

    The schema may include any decoded message column and `event_date`. Existing rows are
    preserved. A table spec with a new name starts from a new checkpoint.
    """
    table = lakehouse.table(layout)
    subscription.run(
        lambda messages: _decode_anomalies_with_date(messages).select(layout.columns),
        table.append,
        lakehouse.checkpoint(layout),
    )
    return table.read()


def backfill_history(
    history: DataFrame, lakehouse: Lakehouse, layout: TableSpec = ANOMALIES
) -> None:
    """Backfill historical anomalies into the `layout` table. The write is idempotent."""
    history_with_date = history.withColumn("event_date", utc_date("event_time"))
    lakehouse.table(layout).append(history_with_date, "history")


def store_unique_anomalies(
    subscription: Subscription, lakehouse: Lakehouse
) -> DataFrame:
    """Append deduplicated anomalies, dropping redeliveries no matter how late they arrive.

    Duplicates share an event time, so each batch is only checked against the minutes it covers.
    Records without an event time cannot be deduplicated and are written to a reject table.
    """
    unique_table = lakehouse.table(UNIQUE_ANOMALIES)
    reject_table = lakehouse.table(UNTIMED_ANOMALIES)
    dedup_columns = UNIQUE_ANOMALIES.columns

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            rejects = batch.filter(F.isnull("event_time"))
            reject_table.append(
                rejects.withColumn("reason", F.lit("no_event_time")), batch_label
            )
            deduplicated = (
                batch.filter(F.isnotnull("event_time")).select(dedup_columns).distinct()
            )
            unique_table.append(
                unique_table.lacking(deduplicated, dedup_columns), batch_label
            )
        unique_table.tidy()

    subscription.run(
        lambda messages: _decode_anomalies_with_date(messages).drop("raw_value"),
        write_batch,
        lakehouse.checkpoint(UNIQUE_ANOMALIES),
    )
    return unique_table.read().drop("event_date")


def stream_anomalies_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic into the anomaly table and return the table."""
    return store_anomalies(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def rebuild_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both table versions and return v2, which adds partition, offset and patient key."""
    subscription = Subscription.replay(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    store_anomalies(subscription, lakehouse, ANOMALIES)
    return store_anomalies(subscription, lakehouse, TRACEABLE_ANOMALIES)


def anomalies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical and streamed anomalies into one table partitioned by event date."""
    lakehouse = Lakehouse.scratch(spark)
    backfill_history(STORED_ANOMALIES.read(spark, data_dir), lakehouse, DAILY_ANOMALIES)
    return store_anomalies(
        Subscription.replay(spark, data_dir), lakehouse, DAILY_ANOMALIES
    )


def stream_dedup_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return its anomalies, deduplicating redelivered messages."""
    return store_unique_anomalies(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )
