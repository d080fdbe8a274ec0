"""Reports on the anomaly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import to_utc_ntz, utc_date
from wardwatch.functions.vitals import anomaly_type
from wardwatch.operators.decode import FIELDS
from wardwatch.sources.datasets import STORED_ANOMALIES

ROLLUP_LEVELS = ["anomaly_type", "event_date", "event_hour"]


def roll_up(anomalies: DataFrame) -> DataFrame:
    """Roll up counts and value statistics by type, day and hour, with a grand total at `depth` 0.

    The table is pre-aggregated by hour before the grouping sets expand its rows. The grand total
    omits value statistics, which would mix units, and is returned even if the table is empty.
    """
    hourly_stats = anomalies.groupBy(
        anomaly_type().alias("anomaly_type"),
        utc_date("event_time").alias("event_date"),
        F.hour(to_utc_ntz("event_time")).alias("event_hour"),
    ).agg(
        F.count("*").alias("anomalies"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.sum("metric_value").alias("value_sum"),
    )
    depth = sum(1 - F.grouping(level) for level in ROLLUP_LEVELS).cast("int")
    grouping_sets = [
        ROLLUP_LEVELS[:length] for length in range(1, len(ROLLUP_LEVELS) + 1)
    ]
    subtotals = hourly_stats.groupingSets(grouping_sets, *ROLLUP_LEVELS).agg(
        depth.alias("depth"),
        F.sum("anomalies").alias("anomalies"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("value_sum") / F.sum("anomalies")).alias("mean_value"),
    )
    grand_total = anomalies.agg(
        F.lit(0).alias("depth"), F.count("*").alias("anomalies")
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *ROLLUP_LEVELS, "anomalies", "min_value", "max_value", "mean_value"
    )


def find_id_collisions(anomalies: DataFrame) -> DataFrame:
    """Return the ids shared by two or more distinct readings. Duplicates are not collisions."""
    return (
        anomalies.dropna(subset=["observation_id"])
        .groupBy(FIELDS)
        .count()
        .groupBy("observation_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("count").alias("stored_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("readings") > 1)
    )


def anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly dashboard metrics at four levels of granularity."""
    return roll_up(STORED_ANOMALIES.read(spark, data_dir))


def observation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ids that do not uniquely identify an observation."""
    return find_id_collisions(STORED_ANOMALIES.read(spark, data_dir))
