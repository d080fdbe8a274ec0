"""Daily and per-patient statistics of the readings.

The exact medians here do not collect a group's rows: Spark keeps one count per distinct value and
merges those counts across tasks, and a monitor reports only a few hundred distinct values.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import utc_date
from wardwatch.functions.vitals import (
    both_critical,
    channel_name,
    is_either_critical,
    is_critical,
)
from wardwatch.operators.readings import (
    filter_attributable,
    channel_values,
    deduplicate_readings,
)
from wardwatch.sources.datasets import READINGS
from wardwatch.sources.scratch import materialize

TOP_N_PATIENTS = 5
PERCENTILES = (1, 5, 50, 95, 99)
PERCENTILE_ACCURACY = 2_000
HLL_LG_CONFIG_K = 14
TRAILING_DAYS = 7
MIN_BASELINE_VALUES = 30
OUTLIER_MAD_THRESHOLD = 5


def _with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_date", utc_date("taken_at"))


def summarize_days(readings: DataFrame) -> DataFrame:
    """Compute counts, medians, worst values and channel correlation per patient and day."""
    has_both = F.isnotnull("heart_rate") & F.isnotnull("spo2")
    stddevs = [
        F.stddev_pop(F.when(has_both, F.col(name))) for name in ("heart_rate", "spo2")
    ]
    # Avoid `corr`, which raises an error in ANSI mode when a channel is constant.
    correlation = F.try_divide(
        F.covar_pop("heart_rate", "spo2"), stddevs[0] * stddevs[1]
    )
    return (
        _with_reading_date(deduplicate_readings(readings))
        .groupBy("patient_key", "reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_either_critical()).alias("critical_readings"),
            F.count_if(both_critical()).alias("both_critical"),
            F.median("heart_rate").alias("median_heart_rate"),
            F.max("heart_rate").alias("max_heart_rate"),
            F.median("spo2").alias("median_spo2"),
            F.min("spo2").alias("min_spo2"),
            F.round(correlation, 6).alias("correlation"),
        )
    )


def rank_patients(readings: DataFrame, top_n: int = TOP_N_PATIENTS) -> DataFrame:
    """Return each day's `top_n` patients by critical readings, breaking ties by the smaller key."""
    window = Window.partitionBy("reading_date").orderBy(
        F.desc("critical_readings"), "patient_key"
    )
    return (
        _with_reading_date(deduplicate_readings(readings))
        .groupBy("reading_date", "patient_key")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_either_critical()).alias("critical_readings"),
        )
        .filter(F.col("critical_readings") > 0)
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .select("reading_date", "place", "patient_key", "readings", "critical_readings")
        .withColumn("critical_share", F.col("critical_readings") / F.col("readings"))
    )


def estimate_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles per channel over all monitors with mergeable quantile sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("metric_value", quantiles, PERCENTILE_ACCURACY)
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        channel_values(_with_reading_date(readings.dropna(subset=["taken_at"])))
        .groupBy("reading_date", channel_name().alias("channel"))
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .select("*", by_percentile.alias("pct", "estimate"))
        .select("reading_date", "channel", "pct", "readings", "estimate")
    )


def estimate_distinct_patients(readings: DataFrame) -> DataFrame:
    """Estimate total and critical distinct patient counts per day and trailing week.

    HyperLogLog sketches are built once per day, then unioned to get the weekly counts.
    """
    # Hash the keys first because HLL sketches ignore empty strings.
    key_hash = F.xxhash64("patient_key")
    cohorts = {
        "patients": key_hash,
        "critical_patients": F.when(is_either_critical(), key_hash),
    }
    is_same_day = F.col("age") == 0
    sketches = {
        **{name: F.when(is_same_day, F.col(name)) for name in cohorts},
        **{f"{name}_{TRAILING_DAYS}d": F.col(name) for name in cohorts},
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
        for name, sketch in sketches.items()
    ]
    return (
        _with_reading_date(filter_attributable(readings))
        .groupBy("reading_date")
        .agg(
            *(
                F.hll_sketch_agg(keys, HLL_LG_CONFIG_K).alias(name)
                for name, keys in cohorts.items()
            )
        )
        .withColumn("age", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy(F.date_add("reading_date", "age").alias("reading_date"))
        .agg(F.bool_or(is_same_day).alias("has_readings"), *estimates)
        .filter("has_readings")
        .drop("has_readings")
    )


def find_outliers(
    readings: DataFrame,
    mad_threshold: float = OUTLIER_MAD_THRESHOLD,
    min_values: int = MIN_BASELINE_VALUES,
) -> DataFrame:
    """Return values over `mad_threshold` median absolute deviations (MAD) from a patient's median.

    The median, MAD and outlier values are computed from a histogram per patient and channel.
    Only the small set of outlier values is joined back to the readings.
    """
    series_keys = ["patient_key", "loinc_code"]
    values = channel_values(deduplicate_readings(readings))
    window = Window.partitionBy(*series_keys)
    residual = F.col("metric_value") - F.col("baseline")
    mad = F.percentile(F.abs(residual), 0.5, F.col("count")).over(window)
    outliers = (
        values.groupBy(*series_keys, "metric_value")
        .count()
        .withColumn("total", F.sum("count").over(window))
        .withColumn(
            "baseline", F.percentile("metric_value", 0.5, F.col("count")).over(window)
        )
        .withColumn("spread", F.greatest(mad, F.lit(1.0)))
        .filter(
            (F.col("total") >= min_values)
            & (F.abs(residual) > mad_threshold * F.col("spread"))
        )
    )
    return (
        channel_values(filter_attributable(readings))
        .join(materialize(outliers), [*series_keys, "metric_value"])
        .select(
            "reading_id",
            channel_name().alias("channel"),
            "patient_key",
            F.col("metric_value").alias("raw_value"),
            "baseline",
            "spread",
            (residual / F.col("spread")).alias("deviation"),
            is_critical().alias("is_critical"),
        )
        .distinct()
    )


def patient_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per patient and day for clinical handover."""
    return summarize_days(READINGS.read(spark, data_dir))


def top_patients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five patients with the most critical readings each day, for review."""
    return rank_patients(READINGS.read(spark, data_dir))


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of both channels, to monitor drift and tune alarm thresholds."""
    return estimate_percentiles(READINGS.read(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of monitored and critical patients per day and trailing week."""
    return estimate_distinct_patients(READINGS.read(spark, data_dir))


def personal_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers relative to each patient's baseline, regardless of the fixed thresholds."""
    return find_outliers(READINGS.read(spark, data_dir))
