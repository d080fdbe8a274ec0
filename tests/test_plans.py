"""Physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from wardwatch.operators.decode import detect_anomalies
from wardwatch.operators.readings import timeline
from wardwatch.plans import (
    delivery,
    detection,
    episodes,
    hybrid,
    retrieval,
    summaries,
    trends,
    tuning,
    vectorize,
)
from wardwatch.session import by_default
from wardwatch.sources.datasets import MESSAGES


def test_detection_decodes_once_and_never_shuffles(spark, ward_dir):
    plan = get_executed_plan(
        detect_anomalies(spark.read.parquet(MESSAGES.path(ward_dir)))
    )
    assert (plan.count("regexp_replace"), plan.count("parseJson")) == (1, 1)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (delivery.topic_partition_audit, "raw_value"),
        (vectorize.reconcile_collection, "embedding"),
    ],
)
def test_unused_wide_column_is_pruned(spark, ward_dir, query, column):
    assert column not in get_executed_plan(query(spark, ward_dir))


def test_rolling_trends_use_one_shuffle(spark, ward_dir):
    plan = get_executed_plan(trends.rolling_vital_trends(spark, ward_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan) == [
        ("patient_key", "slice")
    ]


@pytest.mark.parametrize(
    "query",
    [
        detection.pair_channels,
        episodes.anomaly_lead_up,
        hybrid.hybrid_keyword_search,
        retrieval.similar_anomalies,
        retrieval.diverse_retrieval,
        summaries.approx_distinct_patients,
        trends.resample_vitals,
        trends.smoothed_vitals,
        tuning.threshold_sweep,
    ],
)
def test_plan_avoids_cross_join_single_partition_and_row_udf(spark, ward_dir, query):
    plan = get_executed_plan(query(spark, ward_dir))
    assert (
        re.findall("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan) == []
    )


@pytest.mark.parametrize(
    "query", [summaries.top_patients_per_day, retrieval.similar_anomalies]
)
def test_top_k_limit_is_applied_before_shuffle(spark, ward_dir, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(query(spark, ward_dir))
    )


def test_skewed_key_is_spread_across_partitions(spark):
    readings = spark.range(60_000).select(
        F.col("id").alias("reading_id"),
        F.lit("SHARED").alias("patient_key"),
        F.timestamp_seconds("id").alias("taken_at"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = (
            timeline(readings).groupBy(F.spark_partition_id()).count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(partition_sizes) == 4 and max(size for _, size in partition_sizes) < 22_000
    )


def test_onsets_within_one_second_are_spread_across_partitions(spark):
    readings = spark.range(3000).select(
        F.col("id").alias("reading_id"),
        F.lit("SHARED").alias("patient_key"),
        F.timestamp_micros("id").alias("taken_at"),
        (70 + F.col("id") % 2 * 60).cast("int").alias("heart_rate"),
        F.lit(98).alias("spo2"),
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with by_default(spark, shuffle_conf):
        onsets = episodes.describe_onsets(readings).filter(
            "size(spo2_before) = reading_id"
        )
        sizes = [
            size for _, size in onsets.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(sizes) == 4 and sum(sizes) == 1500 and max(sizes) < 750
