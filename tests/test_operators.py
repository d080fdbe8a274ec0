"""Test time-sliced operators against pure Python references, with settings the jobs do not use."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests import ward
from tests.support import (
    assert_matches_sql,
    at,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)
from wardwatch.functions.clock import MINUTE, SECOND
from wardwatch.operators import readings as reading_shapes
from wardwatch.operators.cooldown import SLICE_WIDTHS, assign_alarms
from wardwatch.operators.numbering import add_row_index
from wardwatch.operators.percentiles import exact_percentiles
from wardwatch.operators.readings import timeline
from wardwatch.operators.runs import find_runs
from wardwatch.operators.spans import as_spans, merge_spans
from wardwatch.operators.windows import (
    with_preceding_max,
    join_nearest_in_time,
    with_trailing_aggregates,
)
from wardwatch.plans import episodes, trends
from wardwatch.sources.datasets import READINGS

NUMBERED_SCHEMA = "number bigint, key string, place bigint, value int"
TIMED_SCHEMA = "key string, time timestamp, value int"


@pytest.fixture
def readings(spark, ward_dir):
    return READINGS.read(spark, ward_dir)


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple]]:
    """Return sorted, deduplicated (time, id, heart rate, SpO2) tuples for each patient."""
    readings_by_patient = defaultdict(set)
    for reading_id, patient, time, *values in ward.readings():
        if patient is not None and time is not None:
            readings_by_patient[patient].add((time, reading_id, *values))
    return {
        patient: sorted(history) for patient, history in readings_by_patient.items()
    }


def make_numbered_values(count: int, max_offset: int) -> list[tuple]:
    rng = random.Random(count)
    values = [None, *range(-9, 9)]
    return [
        (
            index,
            rng.choice("aab"),
            rng.randint(-max_offset, max_offset),
            rng.choice(values),
        )
        for index in range(count)
    ]


def make_timed_events(count: int, max_offset_seconds: int) -> list[tuple]:
    return [
        (key, at(second), value)
        for _, key, second, value in make_numbered_values(count, max_offset_seconds)
    ]


@pytest.mark.parametrize("include_ties", [True, False])
def test_trailing_aggregates_match_reference(spark, include_ties):
    rows = make_numbered_values(300, 150)
    window_size = 7
    aggregations = {
        agg_name: (agg_name, F.col("value"))
        for agg_name in ("count", "sum", "min", "max")
    }
    result_df = with_trailing_aggregates(
        create_df(spark, NUMBERED_SCHEMA, rows),
        ["key"],
        F.col("place"),
        window_size,
        aggregations,
        include_ties,
    )
    expected = []
    for row in rows:
        frame = range(row[2] - window_size, row[2] + include_ties)
        frame_values = (
            value
            for _, key, position, value in rows
            if key == row[1] and position in frame
        )
        non_null_values = [value for value in frame_values if value is not None]
        aggregates = (
            agg_fn(non_null_values) if non_null_values else None
            for agg_fn in (sum, min, max)
        )
        expected.append((*row, len(non_null_values), *aggregates))
    assert sorted(collect_sorted_rows(result_df)) == expected


def test_preceding_max_propagates_across_blocks(spark):
    rows = make_numbered_values(200, 500)
    input_df = create_df(spark, NUMBERED_SCHEMA, rows)
    result_df = with_preceding_max(
        input_df, ["key"], "number", "place", "best", block_size=4
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (
            *row,
            max(
                (other[2] for other in rows[: row[0]] if other[1] == row[1]),
                default=None,
            ),
        )
        for row in rows
    ]


def test_nearest_time_join_matches_across_slice_boundaries(spark):
    left_rows = make_timed_events(400, 1300)
    right_rows = [row for row in make_timed_events(300, 1300) if row[2] is not None]
    input_dfs = (
        create_df(spark, TIMED_SCHEMA, rows) for rows in (left_rows, right_rows)
    )
    joined_df = join_nearest_in_time(*input_dfs, "key", "time", "value", 9 * SECOND)
    expected = set()
    for key, time, _ in left_rows:
        distance, *nearest = min(
            (abs(t - time), t, value) for k, t, value in right_rows if k == key
        )
        if distance <= timedelta(seconds=9):
            expected.add((key, time, *nearest))
    flattened_df = joined_df.select("key", F.col("time").alias("moment"), "partner.*")
    assert sorted(collect_sorted_rows(flattened_df)) == sorted(expected)


def test_runs_span_multiple_slices(readings, histories):
    def get_state(row):
        return row[0] >= at(900)

    runs_df = find_runs(
        timeline(readings), ["patient_key"], F.col("taken_at") >= at(900), F.lit(True)
    )
    expected = [
        (patient, run[0][1], run[-1][0], len(run))
        for patient, history in histories.items()
        for run in (list(rows) for _, rows in groupby(history, get_state))
    ]
    result_df = runs_df.select(
        "patient_key", "first_reading_id", "ended_at", "readings"
    )
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


def test_trend_lookback_spans_multiple_slices(readings, histories):
    result_df = trends.with_trends(readings, 25 * MINUTE).select(
        "reading_id", "window_readings"
    )
    assert dict(collect_sorted_rows(result_df)) == {
        row[1]: sum(
            0 <= (row[0] - other[0]).total_seconds() <= 25 * 60 for other in history
        )
        for history in histories.values()
        for row in history
    }


def test_low_alpha_ewma_propagates_across_slices(readings, histories):
    expected, alpha = {}, 0.001
    for history in histories.values():
        ewma = previous_time = None
        for time, reading_id, value, _ in history:
            if value is not None:
                should_reset = (
                    previous_time is None or time - previous_time > timedelta(minutes=5)
                )
                ewma = value if should_reset else alpha * value + (1 - alpha) * ewma
                expected[reading_id], previous_time = ewma, time
    result_df = trends.smooth_channels(readings, alpha, 5 * MINUTE).filter(
        "channel = 'heart_rate'"
    )
    assert dict(
        collect_sorted_rows(result_df.select("reading_id", "smoothed"))
    ) == pytest.approx(expected)


def test_heavily_duplicated_reading_is_deduplicated_before_shuffle(
    readings, monkeypatch
):
    monkeypatch.setattr(reading_shapes, "CROWD", 500)
    single_row_df = readings.dropna().orderBy("reading_id").limit(1)
    duplicates_df = single_row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))
    ).drop("copy")
    baseline_df = timeline(readings)
    skewed_df = timeline(readings.union(duplicates_df))
    assert collect_sorted_rows(
        skewed_df.select(readings.columns)
    ) == collect_sorted_rows(baseline_df.select(readings.columns))
    assert [
        "HashAggregate" in get_executed_plan(df) for df in (baseline_df, skewed_df)
    ] == [False, True]


@pytest.mark.parametrize(
    "query",
    [
        episodes.critical_episodes,
        episodes.anomaly_lead_up,
        episodes.stuck_sensor_runs,
        episodes.desaturation_events,
        trends.rolling_vital_trends,
        trends.smoothed_vitals,
        trends.time_in_state,
    ],
)
def test_short_slices_for_skewed_key_do_not_change_results(
    spark, ward_dir, monkeypatch, query
):
    monkeypatch.setattr(reading_shapes, "CROWD", 200)
    assert_matches_sql(query(spark, ward_dir), query, ward_dir)


def test_only_skewed_key_gets_short_slices(readings, monkeypatch):
    monkeypatch.setattr(reading_shapes, "CROWD", 200)
    short_slices_df = timeline(readings).filter(
        F.col("slice_end") - F.col("slice") < MINUTE
    )
    assert collect_sorted_rows(short_slices_df.select("patient_key").distinct()) == [
        ("BUSY",)
    ]


def test_incremental_span_merge_matches_single_pass(spark):
    def merge(df):
        return merge_spans(df, ["key"], 10 * SECOND, {"value": F.max})

    spans_df = as_spans(
        create_df(spark, TIMED_SCHEMA, make_timed_events(300, 700)), "time"
    )
    split_condition = F.coalesce(F.col("value") > 0, F.lit(True))
    partials_df = merge(spans_df.filter(split_condition)).union(
        merge(spans_df.filter(~split_condition))
    )
    assert 10 < merge(spans_df).count() < partials_df.count()
    assert collect_sorted_rows(merge(partials_df)) == collect_sorted_rows(
        merge(spans_df)
    )


@pytest.mark.parametrize(
    ("seconds", "slices"),
    [(7, [10 * MINUTE]), (60, []), (60, SLICE_WIDTHS), (1500, SLICE_WIDTHS)],
)
def test_alarm_cooldown_propagates_across_slices(spark, seconds, slices):
    rows = make_timed_events(900, 3000) + [
        ("steady", at(second), 0) for second in range(0, 2500, 3)
    ]
    expected, last_alarm_times = [], {}
    for key, time in sorted(row[:2] for row in rows):
        if key not in last_alarm_times or time >= last_alarm_times[key] + timedelta(
            seconds=seconds
        ):
            last_alarm_times[key] = time
        expected.append((key, time, last_alarm_times[key]))
    result_df = assign_alarms(
        create_df(spark, TIMED_SCHEMA, rows), ["key"], "time", seconds * SECOND, slices
    )
    assert sorted(collect_sorted_rows(result_df.drop("value"))) == expected


def test_exact_percentiles_match_nearest_rank(spark):
    rows = make_numbered_values(501, 40)
    percentiles = {"low": 1, "middle": 50, "top": 100}
    counts_df = create_df(spark, NUMBERED_SCHEMA, rows).groupBy("key", "place").count()
    sorted_values = {
        key: sorted(row[2] for row in rows if row[1] == key) for key in "ab"
    }
    assert collect_sorted_rows(
        exact_percentiles(counts_df, "key", "place", percentiles, bucket_width=6)
    ) == [
        (
            key,
            *(
                values[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in sorted_values.items()
    ]


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 90, 1, 7).filter("id NOT BETWEEN 10 AND 29")
    indexed_df, count = add_row_index(df, "number")
    assert (
        [row[1] for row in sorted(collect_sorted_rows(indexed_df))]
        == list(range(count))
        == list(range(70))
    )
