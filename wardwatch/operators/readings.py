"""Filter, deduplicate and reshape monitor readings for the per-patient jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.clock import (
    SHORT_TIME_BUCKETS,
    TIME_BUCKET,
    period_start,
    explode_time_buckets,
)
from wardwatch.functions.vitals import CHANNELS
from wardwatch.sources.scratch import materialize

READING_ORDER = ["taken_at", "reading_id"]
PATIENT_CHANNEL = ["patient_key", "loinc_code"]
PATIENT_SLICE = ["patient_key", "slice"]

# Skew threshold: this many rows in a key's slice, or duplicates of a reading, cause a straggler.
CROWD = 200_000


def filter_attributable(readings: DataFrame) -> DataFrame:
    """Return the readings that have a patient key and a timestamp, including duplicates."""
    return readings.dropna(subset=["patient_key", "taken_at"])


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct readings that have a patient key and a timestamp."""
    return filter_attributable(readings).distinct()


def _find_skewed_keys(readings: DataFrame, min_sample_count: int = 50) -> DataFrame:
    """Return the skewed patient keys; `flooded` flags those with a heavily duplicated reading.

    Skew is estimated from a small sample. The estimate only affects how the work is partitioned.
    """
    return (
        readings.select(
            "patient_key",
            "reading_id",
            period_start("taken_at", TIME_BUCKET).alias("slice"),
        )
        .sample(min_sample_count / CROWD, seed=0)
        .groupingSets(
            [PATIENT_SLICE, [*PATIENT_SLICE, "reading_id"]],
            *PATIENT_SLICE,
            "reading_id",
        )
        .count()
        .filter(F.col("count") >= min_sample_count)
        .groupBy("patient_key")
        .agg(F.bool_or(F.isnotnull("reading_id")).alias("flooded"))
    )


def timeline(readings: DataFrame, look_back: int = 0, look_ahead: int = 0) -> DataFrame:
    """Return the same readings as `deduplicate_readings`, bucketed into time slices.

    Each slice spans `slice` to `slice_end`, in microseconds. The result is partitioned by
    `PATIENT_SLICE`, so windows within a slice need no further shuffle. A slice also includes the
    readings within `look_back` before its start and `look_ahead` after its end; use `in_own_slice`
    to filter out these overlap rows.

    Duplicates are adjacent after the sort and are dropped there. Rows are deduplicated before the
    sort only if a reading is duplicated heavily enough to cause skew.
    """
    df = filter_attributable(readings)
    slice_width = F.lit(TIME_BUCKET)
    skewed_keys = _find_skewed_keys(df)
    has_duplicate_skew = skewed_keys.agg(F.bool_or("flooded")).first()[0]
    if has_duplicate_skew is not None:
        df = df.distinct() if has_duplicate_skew else df
        df = df.join(materialize(skewed_keys), "patient_key", "left")
        short_width = next(
            (width for width in SHORT_TIME_BUCKETS if width >= look_back + look_ahead),
            TIME_BUCKET,
        )
        slice_width = F.when(F.isnotnull("flooded"), short_width).otherwise(TIME_BUCKET)
    previous_id = F.lag("reading_id").over(
        Window.partitionBy(PATIENT_SLICE).orderBy(READING_ORDER)
    )
    return (
        df.withColumn(
            "slice",
            explode_time_buckets("taken_at", look_ahead, look_back, slice_width),
        )
        .withColumn("is_copy", previous_id.eqNullSafe(F.col("reading_id")))
        .filter(~F.col("is_copy"))
        .select(
            *readings.columns,
            "slice",
            (F.col("slice") + slice_width).alias("slice_end"),
        )
    )


def in_own_slice() -> Column:
    """Return whether a `timeline` row falls within its slice rather than in the overlap."""
    return F.unix_micros("taken_at").between(F.col("slice"), F.col("slice_end") - 1)


def channel_values(readings: DataFrame) -> DataFrame:
    """Unpivot the channel columns into `loinc_code` and `metric_value`, dropping null values."""
    channel_structs = [
        F.struct(
            F.lit(channel.loinc_code).alias("loinc_code"),
            F.col(channel.name).alias("metric_value"),
        )
        for channel in CHANNELS
    ]
    return (
        readings.select("*", F.inline(F.array(*channel_structs)))
        .drop(*(channel.name for channel in CHANNELS))
        .filter(F.col("metric_value").isNotNull())
    )
