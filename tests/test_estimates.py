"""Tests for sketch accuracy against exact results and early-warning forecasts on holdout data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, at, collect_sorted_rows
from wardwatch.plans import forecast, summaries
from wardwatch.sources.datasets import READINGS


@pytest.mark.parametrize("data", ["sample_dir", "ward_dir"])
def test_percentile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = defaultdict(list)
    for _, _, time, *vitals in collect_sorted_rows(READINGS.read(spark, data_dir)):
        for channel, value in zip(("heart_rate", "spo2"), vitals):
            if time and value is not None:
                values[time.date(), channel].append(value)
    estimates = collect_sorted_rows(summaries.approx_vital_percentiles(spark, data_dir))
    assert len(estimates) == 5 * len(values)
    for day, channel, percentile, count, estimate in estimates:
        sorted_values = sorted(values[day, channel])
        rank = percentile * count / 100
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) + 1 - tolerance <= rank
        assert rank <= bisect_right(sorted_values, estimate) + tolerance


def assert_patient_counts_are_close(readings_df) -> None:
    patients_by_day = defaultdict(set)
    critical_by_day = defaultdict(set)
    for _, patient, time, heart_rate, spo2 in collect_sorted_rows(readings_df):
        if time and patient is not None:
            patients_by_day[time.date()].add(patient)
            if (heart_rate or 0) >= 110 or (spo2 is not None and spo2 <= 89):
                critical_by_day[time.date()].add(patient)
    estimates = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            summaries.estimate_distinct_patients(readings_df)
        )
    }
    assert estimates.keys() == patients_by_day.keys()
    for day, approx_counts in estimates.items():
        exact_counts = [
            len(
                set().union(
                    *(cohort[day - timedelta(offset)] for offset in range(window_days))
                )
            )
            for window_days in (1, 7)
            for cohort in (patients_by_day, critical_by_day)
        ]
        for estimate, count in zip(approx_counts, exact_counts):
            assert abs(estimate - count) <= 0.05 * count


def test_approx_patient_counts_with_edge_case_keys(spark, ward_dir):
    assert_patient_counts_are_close(READINGS.read(spark, ward_dir))


def test_approx_patient_counts_when_cardinality_exceeds_sketch_size(spark):
    readings_df = spark.range(120_000).select(
        F.col("id").alias("reading_id"),
        (F.col("id") % 70_001).cast("string").alias("patient_key"),
        F.timestamp_seconds(F.col("id") * 3).alias("taken_at"),
        F.when(F.col("id") > 40_000, 120).alias("heart_rate"),
        F.lit(98).alias("spo2"),
    )
    assert_patient_counts_are_close(readings_df)


def test_forecast_labels_match_sql_window(spark, ward_dir):
    examples_df = forecast.build_examples(READINGS.read(spark, ward_dir))
    labels_df = examples_df.select(
        "reading_id", "patient_key", "taken_at", "turns_critical"
    )
    assert_matches_sql(
        labels_df, forecast.forecast_critical_reading, ward_dir, "forecast_outcomes"
    )


def test_forecast_meets_auc_threshold_on_holdout_period(spark, sample_dir):
    scored_pdf = pd.DataFrame(
        collect_sorted_rows(forecast.forecast_critical_reading(spark, sample_dir))
    )
    labels, risk = scored_pdf[3], scored_pdf[4]
    assert risk.between(0, 1).all() and (scored_pdf[2] >= forecast.TRAINING_END).all()
    roc_auc = (risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.85


def test_risk_scores_do_not_leak_future_readings(spark, ward_dir):
    readings_df = READINGS.read(spark, ward_dir)
    within_cutoff = F.col("taken_at") <= at(500)
    point_in_time_risks, full_history_risks = (
        dict(
            forecast.forecast(df, at(0))
            .where(within_cutoff)
            .select("reading_id", "risk")
            .collect()
        )
        for df in (readings_df.where(within_cutoff), readings_df)
    )
    assert len(set(point_in_time_risks.values())) > 10
    assert point_in_time_risks == pytest.approx(full_history_risks, abs=1e-6)


def test_risk_defaults_to_one_half_without_training_data(spark, ward_dir):
    scored_df = forecast.forecast(READINGS.read(spark, ward_dir), at(-3e9))
    assert collect_sorted_rows(scored_df.select("risk").distinct()) == [(0.5,)]
