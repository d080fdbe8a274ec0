"""Staff alarms: escalate when both channels are critical and suppress repeats during a cooldown."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_to,
    period_start,
    add_duration,
    explode_time_buckets,
    utc_date,
)
from wardwatch.functions.vitals import (
    HEART_RATE,
    SPO2,
    Channel,
    anomaly_type,
    signed_by_severity,
)
from wardwatch.operators.cooldown import SLICE_WIDTHS, assign_alarms
from wardwatch.operators.decode import decode_critical
from wardwatch.operators.joins import absent_from, present_in
from wardwatch.operators.readings import CROWD
from wardwatch.sources.keyed import KeyedTable
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.periods import TimeRanges
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import Table, TableSpec
from wardwatch.streaming.subscription import Subscription

COINCIDENCE_WINDOW = 2 * SECOND
COOLDOWN = MINUTE

# Initial time range for recomputing shifted alarms, and its growth factor per iteration.
INITIAL_SCAN_RANGE = 10 * MINUTE
_SCAN_GROWTH_FACTOR = 8

_SERIES_KEY = ["patient_key", "loinc_code"]

CRITICAL_EVENTS = TableSpec(
    "escalation_events",
    "patient_key string, loinc_code string, metric_value int, event_time timestamp,"
    " period timestamp, event_date date",
    partition_by="event_date",
    timed_by=("period",),
)
ESCALATIONS = TableSpec(
    "escalations",
    "patient_key string, heart_rate_time timestamp, heart_rate int, spo2_time timestamp, spo2 int",
)

ALARM_EVENTS = TableSpec(
    "alarm_events",
    "patient_key string, loinc_code string, event_time timestamp, messages bigint,"
    " severity bigint, event_date date",
    partition_by="event_date",
    timed_by=("event_time",),
)
ALARMS = TableSpec(
    "alarms",
    "patient_key string, loinc_code string, anomaly_type string, raised_at timestamp,"
    " messages bigint, worst_value int, event_date date",
    partition_by="event_date",
    key=(*_SERIES_KEY, "raised_at", "event_date"),
    timed_by=("raised_at",),
    private=("loinc_code", "event_date"),
)


def _decode_complete_anomalies(messages: DataFrame) -> DataFrame:
    return (
        decode_critical(messages)
        .select(*_SERIES_KEY, "metric_value", "event_time")
        .dropna()
    )


def _explode_to_adjacent_buckets(events_df: DataFrame) -> DataFrame:
    """Explode each event into its own and both adjacent time buckets to cover all join matches."""
    buckets = F.array(
        *(add_duration("period", offset * COINCIDENCE_WINDOW) for offset in (-1, 0, 1))
    )
    exploded_df = events_df.withColumn("period", F.explode(buckets))
    return exploded_df.withColumn("event_date", utc_date("period"))


def _find_new_coincidences(events_df: DataFrame) -> DataFrame:
    """Pair tachycardia and hypoxemia events within the window where at least one `is_new`."""

    def select_channel(df: DataFrame, channel: Channel) -> DataFrame:
        return df.filter(channel.matches()).select(
            "patient_key",
            "period",
            F.col("event_time").alias(f"{channel.name}_time"),
            F.col("metric_value").alias(channel.name),
            F.col("is_new").alias(f"{channel.name}_is_new"),
        )

    return (
        select_channel(events_df, HEART_RATE)
        .join(
            select_channel(_explode_to_adjacent_buckets(events_df), SPO2),
            ["patient_key", "period"],
        )
        .filter(
            F.abs(elapsed_micros("heart_rate_time", "spo2_time")) <= COINCIDENCE_WINDOW
        )
        .filter(F.col("heart_rate_is_new") | F.col("spo2_is_new"))
    )


def track_escalations(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Append an escalation when a patient has tachycardia and hypoxemia within two seconds.

    Each pair is written by the first batch in which both of its events are available.
    """
    events_table = lakehouse.table(CRITICAL_EVENTS)
    escalations_table = lakehouse.table(ESCALATIONS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        bucketed_df = batch_df.distinct().withColumn(
            "period", period_start("event_time", COINCIDENCE_WINDOW)
        )
        with cached(
            bucketed_df.withColumn("event_date", utc_date("period"))
        ) as incoming_df:
            lookup_df = _explode_to_adjacent_buckets(incoming_df)
            existing_df = events_table.matching(
                lookup_df, ["patient_key", "period", "event_date"]
            )
            new_df = absent_from(incoming_df, existing_df, CRITICAL_EVENTS.columns)
            combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
                new_df.withColumn("is_new", F.lit(True))
            )
            # Write escalations first: once the events are stored, a replay won't treat them as new.
            escalations_table.append(_find_new_coincidences(combined_df), label)
            events_table.append(new_df, label)
        events_table.tidy()

    subscription.run(
        _decode_complete_anomalies, write_batch, lakehouse.checkpoint(ESCALATIONS)
    )
    return escalations_table.read()


def _compute_alarms(events_df: DataFrame, existing_alarms_df: DataFrame) -> DataFrame:
    """Compute alarms from `events_df` combined with the existing alarms.

    Each existing alarm is treated as one pre-aggregated event. The result is exact unless a new
    alarm precedes it by less than the cooldown, which is flagged in the `displaces` column.
    """
    summaries_df = existing_alarms_df.select(
        *_SERIES_KEY,
        F.col("raised_at").alias("event_time"),
        "messages",
        signed_by_severity(F.col("worst_value")).alias("severity"),
        F.col("raised_at").alias("stored_at"),
    )
    combined_df = summaries_df.unionByName(
        events_df.drop("event_date"), allowMissingColumns=True
    )
    slice_widths = SLICE_WIDTHS if events_df.count() > CROWD else ()
    return (
        assign_alarms(combined_df, _SERIES_KEY, "event_time", COOLDOWN, slice_widths)
        .groupBy(*_SERIES_KEY, "raised_at")
        .agg(
            F.sum("messages").alias("messages"),
            signed_by_severity(F.max("severity")).cast("int").alias("worst_value"),
            (F.max("stored_at") > F.col("raised_at")).alias("displaces"),
        )
        .withColumns(
            {"anomaly_type": anomaly_type(), "event_date": utc_date("raised_at")}
        )
    )


def _covered_by(events_df: DataFrame, alarms: DataFrame) -> DataFrame:
    event_bucket = floor_to(F.unix_micros("event_time"), COOLDOWN)
    alarm_buckets = explode_time_buckets("raised_at", 0, COOLDOWN, COOLDOWN).alias(
        "period"
    )
    return (
        events_df.withColumn("period", event_bucket)
        .join(
            alarms.select(*_SERIES_KEY, "raised_at", alarm_buckets),
            [*_SERIES_KEY, "period"],
        )
        .filter(elapsed_micros("raised_at", "event_time").between(0, COOLDOWN - 1))
        .select(events_df.columns)
    )


def _update_alarms(
    incoming_df: DataFrame, events_table: Table, alarms: KeyedTable, label: str
) -> None:
    """Merge incoming events into the alarms within one cooldown of them.

    `events_table` is read only where an existing alarm is displaced. Subsequent alarms are then
    recomputed from their events over an expanding range until they align with the existing ones.
    """
    if alarms.is_new():
        alarms.upsert(_compute_alarms(incoming_df, alarms.read().limit(0)), label)
        return
    with ExitStack() as cache_stack:

        def cache(df: DataFrame) -> DataFrame:
            return cache_stack.enter_context(cached(df))

        batch_ranges = TimeRanges.of(incoming_df, "event_time").widened(
            COOLDOWN, COOLDOWN
        )
        existing_df = present_in(alarms.during(batch_ranges), incoming_df, _SERIES_KEY)
        updated_df = cache(_compute_alarms(incoming_df, existing_df))
        conflicts_df, scan_range = updated_df.filter("displaces"), INITIAL_SCAN_RANGE
        conflict_ranges = TimeRanges.of(conflicts_df, "raised_at")
        while conflict_ranges and not updated_df.filter("displaces").isEmpty():
            expanded_ranges = conflict_ranges.widened(
                scan_range + COOLDOWN, 2 * (scan_range + COOLDOWN)
            )
            existing_df = cache(
                present_in(
                    alarms.during(batch_ranges | expanded_ranges),
                    incoming_df,
                    _SERIES_KEY,
                )
            )
            bucketed_df = existing_df.withColumn(
                "zone", floor_to(F.unix_micros("raised_at"), scan_range)
            )
            conflict_buckets_df = conflicts_df.withColumn(
                "zone", explode_time_buckets("raised_at", 0, scan_range, scan_range)
            )
            invalidated_df, retained_df = (
                join_fn(bucketed_df, conflict_buckets_df, [*_SERIES_KEY, "zone"])
                for join_fn in (present_in, absent_from)
            )
            events_df = cache(
                incoming_df.unionByName(
                    _covered_by(events_table.during(expanded_ranges), invalidated_df)
                )
            )
            updated_df, scan_range = (
                cache(_compute_alarms(events_df, retained_df)),
                scan_range * _SCAN_GROWTH_FACTOR,
            )
        alarms.revise(existing_df, updated_df, label)


def track_alarms(subscription: Subscription, lakehouse: Lakehouse) -> DataFrame:
    """Maintain one alarm per patient and anomaly type for each one-minute cooldown.

    Most messages, including redeliveries, only raise a new alarm or update an existing one. A late
    message can shift subsequent alarms, so the events are also stored for recomputation.
    """
    events_table = lakehouse.table(ALARM_EVENTS)
    alarms_table = lakehouse.keyed_table(ALARMS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        aggregated_df = batch_df.groupBy(*_SERIES_KEY, "event_time").agg(
            F.count("*").alias("messages"),
            F.max(signed_by_severity(F.col("metric_value"))).alias("severity"),
        )
        with cached(
            aggregated_df.withColumn("event_date", utc_date("event_time"))
        ) as incoming_df:
            # Update alarms first, while the events table holds only events they already include.
            _update_alarms(incoming_df, events_table, alarms_table, label)
            events_table.append(incoming_df, label)
        events_table.tidy()

    subscription.run(
        _decode_complete_anomalies, write_batch, lakehouse.checkpoint(ALARMS)
    )
    return alarms_table.read().drop(*ALARMS.private)


def stream_both_channels_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return each patient's co-occurring tachycardia and hypoxemia events."""
    return track_escalations(
        Subscription.replay(spark, data_dir), Lakehouse.scratch(spark)
    )


def stream_alarm_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return alarms, suppressing repeats for a minute to limit alarm fatigue."""
    return track_alarms(Subscription.replay(spark, data_dir), Lakehouse.scratch(spark))
