"""Sessionization of patient messages into anomaly incidents and silences (gaps in activity)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import MINUTE, SECOND, elapsed_micros, utc_date
from wardwatch.functions.vitals import HEART_RATE, SPO2
from wardwatch.operators.decode import decode, decode_critical, has_credible_time
from wardwatch.operators.joins import present_in
from wardwatch.operators.spans import as_spans, merge_spans
from wardwatch.sources.keyed import KeyedTable
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.periods import TimeRanges
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import Table, TableSpec
from wardwatch.streaming.subscription import Subscription

INCIDENT_GAP = 30 * SECOND
SILENCE_THRESHOLD = MINUTE


def _span_table_spec(
    name: str, start_col: str, end_col: str, extra_schema: str
) -> TableSpec:
    """Build a date-partitioned spec; open spans and those crossing midnight get a null date."""
    return TableSpec(
        name,
        f"patient_key string, {start_col} timestamp, {end_col} timestamp, {extra_schema}, event_date date",
        partition_by="event_date",
        key=("patient_key", start_col, end_col, "event_date"),
        timed_by=(start_col, end_col),
        private=("event_date",),
    )


INCIDENTS = _span_table_spec(
    "incidents",
    "started_at",
    "ended_at",
    "tachycardia_messages bigint, hypoxemia_messages bigint, max_heart_rate int, min_spo2 int",
)
_INCIDENT_AGGREGATIONS = {
    "tachycardia_messages": F.sum,
    "hypoxemia_messages": F.sum,
    "max_heart_rate": F.max,
    "min_spo2": F.min,
}

SILENCES = _span_table_spec(
    "silences", "last_seen_at", "resumed_at", "silent_us bigint"
)
MONITORS = TableSpec(
    "monitors",
    "patient_key string, started_at timestamp, ended_at timestamp, event_date date",
    partition_by="event_date",
    key=("patient_key", "ended_at", "event_date"),
    timed_by=("ended_at",),
    private=("event_date",),
)


def _with_partition_date(spans: DataFrame, spec: TableSpec) -> DataFrame:
    start_date, end_date = map(utc_date, spec.timed_by)
    return spans.withColumn("event_date", F.when(start_date == end_date, start_date))


def _read_nearby_spans(table: Table, incoming: DataFrame, margin_us: int) -> DataFrame:
    """Read stored spans that may be within `margin_us` of the same patient's `incoming` spans."""
    if table.is_new():
        return table.read().limit(0)
    time_ranges = TimeRanges.of(incoming, "started_at", "ended_at").widened(
        margin_us, margin_us
    )
    return present_in(table.during(time_ranges), incoming, ["patient_key"])


def _to_incident_spans(messages: DataFrame) -> DataFrame:
    anomalies = decode_critical(messages).dropna(subset=["patient_key", "event_time"])
    return as_spans(anomalies, "event_time").select(
        "patient_key",
        "started_at",
        "ended_at",
        HEART_RATE.matches().cast("bigint").alias("tachycardia_messages"),
        SPO2.matches().cast("bigint").alias("hypoxemia_messages"),
        F.when(HEART_RATE.matches(), F.col("metric_value")).alias("max_heart_rate"),
        F.when(SPO2.matches(), F.col("metric_value")).alias("min_spo2"),
    )


def track_incidents(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Sessionize each patient's heart rate and SpO2 anomalies into incidents with a 30-second gap.

    Each batch is merged with nearby stored incidents, so a late message may merge two of them.
    """
    table = lakehouse.keyed_table(INCIDENTS)

    def merge_incidents(spans: DataFrame) -> DataFrame:
        merged = merge_spans(
            spans, ["patient_key"], INCIDENT_GAP, _INCIDENT_AGGREGATIONS
        )
        return _with_partition_date(merged, INCIDENTS)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(merge_incidents(batch)) as incoming:
            existing = _read_nearby_spans(table, incoming, INCIDENT_GAP)
            table.revise(
                existing, merge_incidents(existing.unionByName(incoming)), batch_label
            )

    subscription.run(_to_incident_spans, write_batch, lakehouse.checkpoint(INCIDENTS))
    return table.read().drop(*INCIDENTS.private)


def _to_activity_spans(messages: DataFrame) -> DataFrame:
    valid_messages = decode(messages.dropna(subset=["patient_key"])).filter(
        has_credible_time()
    )
    return as_spans(valid_messages, "event_time").select(
        "patient_key", "started_at", "ended_at"
    )


def _find_closed_silences(activity_spans: DataFrame, silences: DataFrame) -> DataFrame:
    """Find gaps over the threshold using a running count of `activity_spans` minus `silences`."""

    def to_boundary_events(
        spans: DataFrame, increment_col: str, decrement_col: str
    ) -> DataFrame:
        stack_expr = (
            f"stack(2, {increment_col}, 1, {decrement_col}, -1) AS (last_seen_at, step)"
        )
        return spans.selectExpr("patient_key", stack_expr)

    patient_window = Window.partitionBy("patient_key").orderBy("last_seen_at")
    return (
        to_boundary_events(activity_spans, "started_at", "ended_at")
        .union(to_boundary_events(silences, "resumed_at", "last_seen_at"))
        .withColumn("layers", F.sum("step").over(patient_window))
        .withColumn("resumed_at", F.lead("last_seen_at").over(patient_window))
        .withColumn("silent_us", elapsed_micros("last_seen_at", "resumed_at"))
        .filter((F.col("layers") == 0) & (F.col("silent_us") > SILENCE_THRESHOLD))
    )


def _with_open_silences(
    silences: DataFrame, monitors: DataFrame, stream_time: int
) -> DataFrame:
    """Add open silences for `monitors` over a minute behind `stream_time` (the max event time)."""
    timed_out = monitors.filter(
        stream_time - F.unix_micros("ended_at") > SILENCE_THRESHOLD
    )
    open_silences = timed_out.select(
        "patient_key", F.col("ended_at").alias("last_seen_at")
    )
    return _with_partition_date(
        silences.unionByName(open_silences, allowMissingColumns=True), SILENCES
    )


def _filter_affected_monitors(
    monitor_table: KeyedTable,
    incoming: DataFrame,
    prev_stream_time: int,
    stream_time: int,
) -> DataFrame:
    """Return monitors that have `incoming` spans or time out between the two stream times."""
    timed_out = monitor_table.during(
        TimeRanges(
            [(prev_stream_time - SILENCE_THRESHOLD, stream_time - SILENCE_THRESHOLD)]
        )
    )
    return (
        monitor_table.matching(incoming, ["patient_key"])
        .unionByName(timed_out)
        .distinct()
    )


def track_silences(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Incrementally maintain the silences table, including open silences.

    A monitor is active from its first message to its last, except during its silences. Each batch
    is merged into that state, so a late message only shortens, splits or deletes the silences it
    overlaps.
    """
    silence_table = lakehouse.keyed_table(SILENCES)
    monitor_table = lakehouse.keyed_table(MONITORS)
    last_seen_us = F.unix_micros("ended_at")

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(merge_spans(batch, ["patient_key"], SILENCE_THRESHOLD)) as incoming:
            batch_max_time = incoming.agg(F.max(last_seen_us)).first()[0]
            if batch_max_time is None:
                return
            prev_stream_time = monitor_table.greatest_ever(
                last_seen_us, default=batch_max_time
            )
            stream_time = max(prev_stream_time, batch_max_time)
            with cached(
                _filter_affected_monitors(
                    monitor_table, incoming, prev_stream_time, stream_time
                )
            ) as affected_monitors:
                activity_spans = affected_monitors.drop("event_date").unionByName(
                    incoming
                )
                updated_monitors = activity_spans.groupBy("patient_key").agg(
                    F.min("started_at").alias("started_at"),
                    F.max("ended_at").alias("ended_at"),
                    utc_date(F.max("ended_at")).alias("event_date"),
                )
                existing_silences = _read_nearby_spans(silence_table, incoming, 0)
                # Write silences first: their previous state is derived from the old monitor rows.
                silence_table.revise(
                    _with_open_silences(
                        existing_silences, affected_monitors, prev_stream_time
                    ),
                    _with_open_silences(
                        _find_closed_silences(activity_spans, existing_silences),
                        updated_monitors,
                        stream_time,
                    ),
                    batch_label,
                )
                monitor_table.revise(affected_monitors, updated_monitors, batch_label)

    subscription.run(_to_activity_spans, write_batch, lakehouse.checkpoint(SILENCES))
    return silence_table.read().drop(*SILENCES.private)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and group its anomalies into incidents with a 30-second session gap."""
    return track_incidents(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def stream_silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitors that stopped sending for over a minute, which value filters cannot detect."""
    return track_silences(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )
