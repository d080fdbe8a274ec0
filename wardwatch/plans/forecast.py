"""Early warning model: the probability that a patient with normal vitals soon becomes critical."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import SECOND, add_duration
from wardwatch.functions.vitals import HEART_RATE, SPO2, Channel, is_either_critical
from wardwatch.operators.readings import PATIENT_SLICE, in_own_slice, timeline
from wardwatch.operators.windows import with_trailing_aggregates
from wardwatch.sources.datasets import READINGS
from wardwatch.sources.scratch import materialize

HORIZON = 10 * SECOND
MIN_CRITICAL_READINGS = 3
FEATURE_WINDOW = 10 * SECOND
FEATURE_STEP = 0.025
TRAINING_END = datetime(2026, 3, 11, tzinfo=UTC)

# Distance from each channel's threshold beyond which a value is no longer predictive of risk.
SAFE_MARGINS = {HEART_RATE: 40, SPO2: 10}


def _threshold_proximity(channel: Channel) -> Column:
    """Scale from 0 (safe margin) to 1 (threshold), clipping so device errors cannot dominate."""
    excess = (F.col(channel.name).cast("double") - channel.limit) * channel.direction
    clipped = F.least(
        F.greatest(1 + excess / SAFE_MARGINS[channel], F.lit(0.0)), F.lit(1.5)
    )
    return F.when(F.isnotnull(channel.name), clipped)


def _build_features() -> dict[str, Column]:
    """Build features for threshold proximity, trend, and recent reading and alarm counts.

    Either channel makes a reading critical, so each feature takes the more extreme of the two.
    """
    proximities = [_threshold_proximity(channel) for channel in SAFE_MARGINS]
    deltas = [
        proximity - F.col(f"{channel.name}_sum") / F.col(f"{channel.name}_count")
        for channel, proximity in zip(SAFE_MARGINS, proximities)
    ]
    return {
        "level": F.greatest(*proximities),
        "worsening": F.greatest(*deltas, F.lit(0.0)),
        "recovering": F.least(*deltas, F.lit(0.0)),
        "recent_readings": F.log("readings_before"),
        "recent_alarms": F.log1p("critical_before"),
    }


def build_examples(readings: DataFrame) -> DataFrame:
    """Build labeled examples with trailing-window features from normal readings with both values.

    `turns_critical` is true if at least `MIN_CRITICAL_READINGS` critical readings follow within
    `HORIZON`.
    """
    time_us = F.unix_micros("taken_at")
    critical_count = ("count", F.when(is_either_critical(), 1))
    aggs = {"readings_before": ("count", F.lit(1)), "critical_before": critical_count}
    for channel in SAFE_MARGINS:
        aggs |= {
            f"{channel.name}_{func}": (func, _threshold_proximity(channel))
            for func in ("sum", "count")
        }
    df = timeline(readings, look_back=FEATURE_WINDOW, look_ahead=HORIZON)
    df = with_trailing_aggregates(
        df,
        PATIENT_SLICE,
        -time_us,
        HORIZON,
        {"ahead": critical_count},
        include_ties=False,
    )
    return (
        with_trailing_aggregates(df, PATIENT_SLICE, time_us, FEATURE_WINDOW, aggs)
        .dropna(subset=["heart_rate", "spo2"])
        .filter(in_own_slice() & ~is_either_critical())
        .select(
            "reading_id",
            "patient_key",
            "taken_at",
            (F.col("ahead") >= MIN_CRITICAL_READINGS).alias("turns_critical"),
            *(feature.alias(name) for name, feature in _build_features().items()),
        )
    )


def fit_risk_model(examples: DataFrame) -> Column:
    """Train a logistic regression and return it as an expression over the feature columns.

    Features are quantized and examples aggregated into weighted rows, so the cost of a training
    iteration does not grow with the data. If either class is missing, no model can be fitted and
    the risk falls back to the smoothed base rate.
    """
    feature_cols = list(_build_features())
    quantized = [
        (F.rint(F.col(name) / FEATURE_STEP) * FEATURE_STEP).alias(name)
        for name in feature_cols
    ]
    label = F.col("turns_critical").cast("double").alias("label")
    bin_counts = materialize(examples.groupBy(label, *quantized).count())
    class_counts = dict(bin_counts.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))
    training = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        bin_counts
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    ).fit(training)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def forecast(readings: DataFrame, training_end: datetime = TRAINING_END) -> DataFrame:
    """Train on readings before `training_end` and predict `risk` for examples from then on.

    Examples whose horizon reaches `training_end` are excluded from training to avoid label leakage.
    """
    examples = materialize(build_examples(readings))
    risk = fit_risk_model(
        examples.filter(add_duration("taken_at", HORIZON) < training_end)
    )
    return examples.filter(F.col("taken_at") >= training_end).select(
        "reading_id", "patient_key", "taken_at", "turns_critical", risk.alias("risk")
    )


def forecast_critical_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk and actual outcome for the holdout period."""
    return forecast(READINGS.read(spark, data_dir))
