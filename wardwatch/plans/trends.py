"""Per-patient time series: rolling aggregates, resampling, smoothing and time in critical state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import HOUR, MINUTE, SECOND, period_start, add_duration
from wardwatch.functions.vitals import CHANNELS, channel_name, is_either_critical
from wardwatch.operators.readings import (
    PATIENT_SLICE,
    READING_ORDER,
    filter_attributable,
    channel_values,
    in_own_slice,
    timeline,
)
from wardwatch.operators.smoothing import smooth_exponentially
from wardwatch.operators.windows import with_trailing_aggregates
from wardwatch.sources.datasets import READINGS

TREND_WINDOW = MINUTE
RESAMPLE_INTERVAL = 5 * SECOND
MAX_FILL_STEPS = 6
SMOOTHING_WEIGHT = 0.2
SMOOTHING_MAX_GAP = 30 * SECOND
MAX_HOLD = 5 * SECOND


def with_trends(readings: DataFrame, window_size: int = TREND_WINDOW) -> DataFrame:
    """Compute per-patient rolling statistics over the time window ending at each reading."""
    heart_rate = F.col("heart_rate").cast("bigint")
    spo2 = F.col("spo2").cast("bigint")
    aggregates = {
        "window_readings": ("count", F.lit(1)),
        "heart_rates": ("count", heart_rate),
        "heart_rate_sum": ("sum", heart_rate),
        "lowest_heart_rate": ("min", heart_rate),
        "saturations": ("count", spo2),
        "spo2_sum": ("sum", spo2),
        "highest_spo2": ("max", spo2),
    }
    sliced = timeline(readings, look_back=window_size)
    windowed = with_trailing_aggregates(
        sliced, PATIENT_SLICE, F.unix_micros("taken_at"), window_size, aggregates
    )
    return windowed.filter(in_own_slice()).select(
        "reading_id",
        "patient_key",
        "taken_at",
        "window_readings",
        F.try_divide("heart_rate_sum", "heart_rates").alias("mean_heart_rate"),
        F.try_divide("spo2_sum", "saturations").alias("mean_spo2"),
        (heart_rate - F.col("lowest_heart_rate")).alias("heart_rate_rise"),
        (F.col("highest_spo2") - spo2).alias("spo2_drop"),
    )


def resample(
    readings: DataFrame,
    interval: int = RESAMPLE_INTERVAL,
    max_fill_steps: int = MAX_FILL_STEPS,
) -> DataFrame:
    """Resample each channel to a fixed `interval`, forward-filling its latest value.

    A value is used while it is less than `max_fill_steps` intervals old. Readings are first
    aggregated to one row per interval, then exploded to the grid times that row can fill. This
    avoids sorting each patient's readings.
    """
    names = [channel.name for channel in CHANNELS]
    first_grid_time = period_start(add_duration("taken_at", interval - 1), interval)
    latest_values = [
        F.max(F.when(F.isnotnull(name), F.struct(*READING_ORDER, name)))[name].alias(
            name
        )
        for name in names
    ]
    filled_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("age"))).alias(name)
        for name in names
    ]
    return (
        filter_attributable(readings)
        .dropna(how="all", subset=names)
        .groupBy("patient_key", first_grid_time.alias("first_served"))
        .agg(*latest_values)
        .withColumn(
            "age", F.explode(F.lit([step * interval for step in range(max_fill_steps)]))
        )
        .groupBy(
            "patient_key", add_duration("first_served", F.col("age")).alias("grid_time")
        )
        .agg(*filled_values)
    )


def smooth_channels(
    readings: DataFrame,
    weight: float = SMOOTHING_WEIGHT,
    max_gap: int = SMOOTHING_MAX_GAP,
) -> DataFrame:
    """Return each raw channel value with its exponentially smoothed value."""
    values = channel_values(timeline(readings))
    smoothed = smooth_exponentially(
        values, "loinc_code", "metric_value", weight, max_gap
    )
    return smoothed.select(
        "reading_id",
        channel_name().alias("channel"),
        "patient_key",
        "taken_at",
        F.col("metric_value").alias("raw_value"),
        "smoothed",
    )


def measure_time_in_state(readings: DataFrame, max_hold: int = MAX_HOLD) -> DataFrame:
    """Compute monitored time and time in critical state per patient and hour.

    A reading is valid until the next one, capped at `max_hold`. Readings near the end of a time
    slice are replicated into the next, and each slice counts only the time within its bounds.
    """
    time = F.unix_micros("taken_at")
    next_time = F.lead(time).over(
        Window.partitionBy(PATIENT_SLICE).orderBy(READING_ORDER)
    )
    duration = F.least(next_time, time + max_hold, "slice_end") - F.greatest(
        time, "slice"
    )
    return (
        timeline(readings, look_back=max_hold)
        .withColumn("held", duration)
        .filter(F.col("held") > 0)
        .groupBy(
            "patient_key",
            period_start(F.timestamp_micros("slice"), HOUR).alias("hour_start"),
        )
        .agg(
            F.sum("held").alias("monitored_us"),
            F.sum(F.when(is_either_critical(), F.col("held")).otherwise(0)).alias(
                "critical_us"
            ),
        )
        .withColumn("critical_share", F.col("critical_us") / F.col("monitored_us"))
    )


def rolling_vital_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute rolling statistics to reveal drift before a threshold is crossed."""
    return with_trends(READINGS.read(spark, data_dir))


def resample_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to five-second intervals for charts, forward-filling only short gaps."""
    return resample(READINGS.read(spark, data_dir))


def smoothed_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the signals so that an isolated spike has less effect than a sustained change."""
    return smooth_channels(READINGS.read(spark, data_dir))


def time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's monitored and critical durations per hour."""
    return measure_time_in_state(READINGS.read(spark, data_dir))
