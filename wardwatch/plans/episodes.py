"""Run detection on patient readings: critical episodes, onsets, desaturations and stuck sensors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import MINUTE, SECOND, elapsed_micros, floor_to
from wardwatch.functions.vitals import (
    CHANNELS,
    HEART_RATE,
    SPO2,
    anomaly_type,
    is_either_critical,
    is_critical,
    signed_by_severity,
)
from wardwatch.operators.latch import latch
from wardwatch.operators.readings import (
    PATIENT_CHANNEL,
    PATIENT_SLICE,
    READING_ORDER,
    channel_values,
    in_own_slice,
    timeline,
)
from wardwatch.operators.runs import find_runs, collapse_normal_runs
from wardwatch.operators.windows import with_trailing_aggregates
from wardwatch.sources.datasets import READINGS
from wardwatch.sources.scratch import materialize

MAX_GAP = 30 * SECOND
MIN_STUCK_READINGS = 20
ONSET_LOOK_BACK = MINUTE

# Look-back history is assembled from fixed-length periods, once per size-capped bucket of onsets.
_PERIODS_PER_LOOK_BACK = 6
ONSETS_PER_BUCKET = 64

DESATURATION_DROP = 4
DESATURATION_DURATION = 10 * SECOND
DESATURATION_LOOK_BACK = 2 * MINUTE

_RUN_COLUMNS = ["first_reading_id", "started_at", "ended_at", "readings"]


def find_episodes(readings: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Find runs of critical values per channel, ended by a normal value or a gap over `max_gap`."""
    both_normal = ~HEART_RATE.breaches(F.col("heart_rate")) & ~SPO2.breaches(
        F.col("spo2")
    )
    episodes = find_runs(
        channel_values(collapse_normal_runs(timeline(readings), both_normal)),
        PATIENT_CHANNEL,
        state=is_critical(),
        keep=F.col("state"),
        max_gap=max_gap,
        peak=signed_by_severity(F.col("metric_value")),
    )
    worst = signed_by_severity(F.col("peak")).cast("int")
    return episodes.select(
        "patient_key",
        anomaly_type().alias("anomaly_type"),
        *_RUN_COLUMNS,
        worst.alias("worst_value")
    )


def find_stuck_sensors(
    readings: DataFrame, min_readings: int = MIN_STUCK_READINGS, max_gap: int = MAX_GAP
) -> DataFrame:
    """Find runs of at least `min_readings` readings with constant heart rate and SpO2."""
    is_complete = F.isnotnull("heart_rate") & F.isnotnull("spo2")
    runs = find_runs(
        timeline(readings),
        ["patient_key"],
        state=F.when(is_complete, F.struct("heart_rate", "spo2")),
        keep=F.isnotnull("state") & (F.col("readings") >= min_readings),
        max_gap=max_gap,
    )
    return runs.select("patient_key", *_RUN_COLUMNS, "state.*").withColumn(
        "is_critical", is_either_critical()
    )


def _count_before(times: Column, cutoff: Column) -> Column:
    """Count the elements of the sorted `times` array below `cutoff`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(times, count + step - 1) < cutoff, count + step).otherwise(
            count
        )

    return F.aggregate(
        F.lit([1 << power for power in range(29, -1, -1)]), F.lit(0), advance
    )


def describe_onsets(readings: DataFrame, look_back: int = ONSET_LOOK_BACK) -> DataFrame:
    """Return each transition to critical with its look-back values and recovery time.

    Only readings with both values are used. Onsets are bucketed within each key and short period
    to spread skewed periods across tasks. Each bucket is joined to the history its onsets need,
    which is only slightly longer than one look-back window, and each onset slices its own window
    from that history.
    """
    complete = timeline(readings.dropna(subset=["heart_rate", "spo2"]))
    period_us = max(look_back // _PERIODS_PER_LOOK_BACK, 1)
    time_us = F.unix_micros("taken_at")
    bucket_keys = ["patient_key", "period", "lane"]
    row_num = F.row_number().over(
        Window.partitionBy("patient_key", "period").orderBy("reading_id")
    )
    onsets = materialize(
        find_runs(complete, ["patient_key"], is_either_critical(), keep=F.col("state"))
        .withColumnsRenamed(
            {"first_reading_id": "reading_id", "started_at": "taken_at"}
        )
        .withColumn("period", floor_to(time_us, period_us))
        .withColumn("lane", F.ceil(row_num / ONSETS_PER_BUCKET))
        .select(
            "reading_id",
            *bucket_keys,
            "taken_at",
            F.col("next.started_at").alias("recovered_at")
        )
    )

    columns = ["time", *(channel.name for channel in CHANNELS)]
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("time", "reading_id", *columns[1:]))
    )
    period_arrays = (
        complete.withColumn("time", time_us)
        .groupBy("patient_key", floor_to(time_us, period_us).alias("part"))
        .agg(*(sorted_readings[name].alias(name) for name in columns))
    )
    period_starts = F.sequence(
        floor_to(F.col("period") - look_back, period_us), "period", F.lit(period_us)
    )
    sorted_periods = F.sort_array(F.collect_list(F.struct("part", *columns)))
    histories = (
        onsets.select(bucket_keys)
        .distinct()
        .withColumn("part", F.explode(period_starts))
        .join(period_arrays, ["patient_key", "part"])
        .groupBy(bucket_keys)
        .agg(*(F.flatten(sorted_periods[name]).alias(name) for name in columns))
    )

    cutoffs = {"skipped": time_us - look_back, "reached": time_us}
    slice_start = F.col("skipped") + 1
    slice_length = F.col("reached") - F.col("skipped")
    return (
        onsets.join(histories, bucket_keys)
        .withColumns(
            {
                name: _count_before(F.col("time"), cutoff)
                for name, cutoff in cutoffs.items()
            }
        )
        .select(
            "reading_id",
            "patient_key",
            "taken_at",
            F.slice("heart_rate", slice_start, slice_length).alias(
                "heart_rates_before"
            ),
            F.slice("spo2", slice_start, slice_length).alias("spo2_before"),
            "recovered_at",
        )
    )


def find_desaturations(
    readings: DataFrame,
    min_drop: int = DESATURATION_DROP,
    min_duration: int = DESATURATION_DURATION,
    look_back: int = DESATURATION_LOOK_BACK,
) -> DataFrame:
    """Find runs where SpO2 stays at least `min_drop` below baseline for `min_duration` or longer.

    The baseline is the maximum in the `look_back` window before the run starts. It stays fixed
    until SpO2 recovers or there is a gap in the readings. Error codes are excluded.
    `reached_limit` indicates whether SpO2 also breached the fixed alarm threshold.
    """
    valid = readings.filter(F.col("spo2").between(*SPO2.measurable))
    previous_time = F.lag("taken_at").over(
        Window.partitionBy(PATIENT_SLICE).orderBy(READING_ORDER)
    )
    follows_gap = F.coalesce(
        elapsed_micros(previous_time, "taken_at") > MAX_GAP, F.lit(True)
    )
    df = timeline(valid, look_back=max(look_back, MAX_GAP)).withColumn(
        "paused", follows_gap
    )
    aggs = {"best": ("max", F.col("spo2"))}
    with_baseline = with_trailing_aggregates(
        df, PATIENT_SLICE, F.unix_micros("taken_at"), look_back, aggs
    )
    runs = find_runs(
        latch(
            with_baseline.filter(in_own_slice()),
            F.col("spo2"),
            F.col("best") - min_drop,
            F.col("paused"),
        ),
        ["patient_key"],
        state=F.col("latched"),
        keep=F.col("state")
        & (elapsed_micros("started_at", "ended_at") >= min_duration),
        max_gap=MAX_GAP,
        peak=-F.col("spo2"),
    )
    min_spo2 = -F.col("peak")
    reached_limit = SPO2.breaches(min_spo2).alias("reached_limit")
    return runs.select(
        "patient_key", *_RUN_COLUMNS, min_spo2.alias("lowest_spo2"), reached_limit
    )


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tachycardia and hypoxemia episodes with their time range and worst value."""
    return find_episodes(READINGS.read(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stuck sensor runs, which can raise false alarms or mask real ones."""
    return find_stuck_sensors(READINGS.read(spark, data_dir))


def anomaly_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical onset with the preceding minute of readings and the recovery time."""
    return describe_onsets(READINGS.read(spark, data_dir))


def desaturation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sustained desaturations, including those that stay above the alarm threshold."""
    return find_desaturations(READINGS.read(spark, data_dir))
