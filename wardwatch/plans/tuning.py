"""Backtest alternative alarm rules to weigh alarm fatigue against missed events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import SECOND, elapsed_micros
from wardwatch.functions.vitals import (
    HEART_RATE,
    SPO2,
    Channel,
    anomaly_type,
    per_channel,
)
from wardwatch.operators.readings import PATIENT_CHANNEL, channel_values, timeline
from wardwatch.operators.runs import find_runs
from wardwatch.plans.episodes import find_episodes
from wardwatch.sources.datasets import READINGS

CANDIDATE_THRESHOLDS = {HEART_RATE: range(100, 141, 5), SPO2: range(84, 95)}
CANDIDATE_DELAY_SECONDS = (0, 2, 5, 10, 15, 30, 60)


def sweep_thresholds(
    readings: DataFrame,
    thresholds: Mapping[Channel, Sequence[int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the flagged readings, alarms and patients for each candidate threshold.

    All thresholds are evaluated in one pass. A value's level is the number of thresholds it
    breaches, and a threshold's alarm ends when the level drops below that threshold's level.
    """
    sorted_thresholds = {
        channel: sorted(candidates, reverse=channel.direction < 0)
        for channel, candidates in thresholds.items()
    }
    candidates = [
        F.struct(
            F.lit(channel.loinc_code).alias("loinc_code"),
            F.lit(level).alias("level"),
            F.lit(threshold).alias("threshold"),
        )
        for channel, channel_thresholds in sorted_thresholds.items()
        for level, threshold in enumerate(channel_thresholds, start=1)
    ]

    def count_breaches(channel: Channel) -> Column:
        value = F.col("metric_value")
        return sum(
            channel.breaches(value, threshold).cast("int")
            for threshold in sorted_thresholds[channel]
        )

    values = channel_values(timeline(readings))
    is_alarm_end = F.coalesce("next.state", F.lit(0)) < F.col("level")
    flagged = (
        find_runs(
            values,
            PATIENT_CHANNEL,
            state=per_channel(count_breaches),
            keep=F.col("state") > 0,
        )
        .withColumn("level", F.explode(F.sequence(F.lit(1), "state")))
        .groupBy("loinc_code", "level")
        .agg(
            F.sum("readings").alias("flagged_readings"),
            F.count_if(is_alarm_end).alias("alarms"),
            F.count_distinct("patient_key").alias("patients"),
        )
    )
    count_columns = ["flagged_readings", "alarms", "patients"]
    return (
        readings.sparkSession.tvf.inline(F.array(*candidates))
        .join(flagged, ["loinc_code", "level"], "left")
        .select(anomaly_type().alias("anomaly_type"), "threshold", *count_columns)
        .fillna(0, count_columns)
    )


def sweep_delays(
    readings: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count raised and suppressed alarms per anomaly type and candidate delay in seconds.

    `alarms` counts episodes that last at least the delay, and `patients` counts the patients with
    such an episode. Shorter episodes and their readings are counted as silenced.
    """
    meets_delay = elapsed_micros("started_at", "ended_at") / SECOND >= F.col(
        "delay_seconds"
    )
    return (
        find_episodes(readings)
        .withColumn("delay_seconds", F.explode(F.lit(list(delays))))
        .groupBy("anomaly_type", "delay_seconds")
        .agg(
            F.count_if(meets_delay).alias("alarms"),
            F.count_distinct(F.when(meets_delay, F.col("patient_key"))).alias(
                "patients"
            ),
            F.count_if(~meets_delay).alias("silenced_episodes"),
            F.sum(F.when(meets_delay, 0).otherwise(F.col("readings"))).alias(
                "silenced_readings"
            ),
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate alarm thresholds against historical readings."""
    return sweep_thresholds(READINGS.read(spark, data_dir))


def alarm_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate alarm delays, which suppress short spikes, against historical readings."""
    return sweep_delays(READINGS.read(spark, data_dir))
