"""Tests for each report on a small synthetic dataset, against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import ward
from tests.support import (
    HEART,
    OXYGEN,
    at,
    create_df,
    observation,
    collect_sorted_rows,
    write_rows,
)
from wardwatch import catalog
from wardwatch.functions.vectors import DIMENSIONS
from wardwatch.plans.episodes import find_desaturations
from wardwatch.sources import datasets

FAST, LOW = "Tachycardia", "Hypoxemia"


def message(
    offset,
    partition,
    log_seconds,
    key,
    code,
    value,
    event_time,
    observation_id,
    patient="P",
    **overrides,
):
    subject = {"reference": f"Patient/{patient}"}
    body = observation(
        code, value, event_time, observation_id, subject=subject, **overrides
    )
    return offset, partition, at(log_seconds), key, body.encode()


def vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (DIMENSIONS - len(leading_values))]


INPUT = {
    datasets.MESSAGES: [
        message(0, 0, 0.5, "P", HEART, 120, at(0), "a"),
        message(1, 0, 2, "P", OXYGEN, 88, at(0.4), "b"),
        message(4, 0, 10, "P", HEART, 120, at(0), "a"),
        message(5, 0, 20, "p ", HEART, 70, at(19), "c", status="amended"),
        message(7, 1, 30, "Q", HEART, 110.5, at(30), "d"),
        (8, 1, at(40), None, b"noise"),
        message(9, 1, 50, "Q", "X1", 95, at(1000), "e", "unassigned", note=1),
        message(10, 1, 60, "Q", HEART, 130, None, "f", "Q"),
    ],
    datasets.READINGS: [
        (1, "A", at(0), 100, 95),
        *[(2, "A", at(2), 120, 89)] * 2,
        (3, "A", at(4), 130, None),
        (4, "A", at(40), 110, 97),
        *((100 + second, "F", at(1000 + second), 60, 99) for second in range(29)),
        (129, "F", at(1029), 66, 99),
    ],
    datasets.STORED_ANOMALIES: [
        *[("a", HEART, 120, at(0))] * 2,
        ("a", HEART, 1023, at(3600)),
        (None, OXYGEN, 80, None),
    ],
    datasets.POINTS: [
        (1, vector(1), ("a", FAST, 120, "2026-03-09 00:00:00", "same")),
        (2, vector(3, 4), ("z", LOW, 85, "None", "same")),
        (3, vector(0, 1), ("z", LOW, 85, "None", "slow pulse")),
    ],
    datasets.SEARCH_REQUESTS: [(1, "Pulse?", vector(2), LOW, None, None, None, None)],
    datasets.METRIC_CODES: ward.metric_codes(),
}

# Report name -> (filter condition, columns to select, expected rows).
EXPECTED = {
    "conformance_report": (
        "messages = 8",
        "rule_name violations",
        [
            ("not_json_object", 1),
            ("status", 1),
            ("subject", 3),
            ("unit", 1),
            ("unknown_code", 1),
        ],
    ),
    "message_accounting": (
        "messages = 8",
        "unreadable other_metric not_critical tachycardia hypoxemia anomalies_without_time",
        [(2, 1, 1, 3, 1, 1)],
    ),
    "quarantine_rejects": (
        "true",
        "log_offset reason still_critical",
        [
            (7, "no_value", False),
            (8, "not_json_object", False),
            (10, "no_event_time", True),
        ],
    ),
    "missed_critical_readings": (
        "true",
        "log_offset lenient_value cause",
        [(7, 110.5, "value")],
    ),
    "schema_drift_census": (
        "messages != 7",
        "member_name json_type messages first_seen is_expected",
        [
            ("effectiveDateTime", "null", 1, at(60), True),
            ("effectiveDateTime", "string", 6, at(0.5), True),
            ("note", "number", 1, at(50), False),
        ],
    ),
    "dedup_observations": (
        "true",
        "observation_id log_offset deliveries last_logged_at",
        [
            ("a", 0, 2, at(10)),
            ("b", 1, 1, at(2)),
            ("c", 5, 1, at(20)),
            ("e", 9, 1, at(50)),
        ],
    ),
    "topic_partition_audit": (
        "true",
        "*",
        [(0, 4, 0, 5, 1, 2, 2, 2, "P", 3), (1, 4, 7, 10, 0, 0, 0, 1, "Q", 3)],
    ),
    "patient_ordering_audit": (
        "true",
        "*",
        [("P", 3, 1, 1, 400_000), ("Q", 1, 1, 0, 0), ("p ", 1, 1, 0, 0)],
    ),
    "delivery_lag_report": (
        "true",
        "*",
        [(at(0), 6, 1, 2, 500_000, 10**7, 10**7, 10**7)],
    ),
    "pair_channels": (
        "true",
        "log_offset spo2 spo2_time status",
        [
            (0, 88, at(0.4), "CRITICAL"),
            (4, 88, at(0.4), "CRITICAL"),
            (5, None, None, "NORMAL"),
        ],
    ),
    "medallion_layers": (
        "true",
        "patient_key loinc_code readings critical_readings",
        [
            ("P", HEART, 1, 1),
            ("P", OXYGEN, 1, 1),
            ("p ", HEART, 1, 0),
            ("Q", "X1", 1, 0),
        ],
    ),
    "monitor_clock_errors": (
        "true",
        "*",
        [("Q", at(0).date(), 2, 1, 0, 0, 950_000_000)],
    ),
    "misfiled_patient_keys": (
        "true",
        "patient_id patient_key fault",
        [("P", "Q", "other_patient"), ("P", "p ", "spelling")]
        + [("unassigned", "Q", "placeholder_subject")],
    ),
    "critical_episodes": (
        "true",
        "anomaly_type first_reading_id ended_at readings worst_value",
        [(FAST, 2, at(4), 2, 130), (FAST, 4, at(40), 1, 110), (LOW, 2, at(2), 1, 89)],
    ),
    "anomaly_lead_up": ("true", "*", [(2, "A", at(2), (100,), (95,), None)]),
    "patient_daily_summary": (
        "true",
        "readings critical_readings both_critical median_heart_rate min_spo2 correlation",
        [(4, 3, 1, 115.0, 89, -0.720577), (30, 0, 0, 60.0, 99, None)],
    ),
    "time_in_state": (
        "true",
        "patient_key monitored_us critical_us",
        [("A", 14_000_000, 12_000_000), ("F", 34_000_000, 0)],
    ),
    "rolling_vital_trends": (
        "reading_id IN (2, 4)",
        "reading_id window_readings mean_heart_rate mean_spo2 heart_rate_rise spo2_drop",
        [(2, 2, 110.0, 92.0, 20, 6), (4, 4, 115.0, 93.666667, 10, 0)],
    ),
    "resample_vitals": (
        "patient_key = 'A'",
        "grid_time heart_rate spo2",
        [(at(0), 100, 95), *((at(second), 130, 89) for second in range(5, 31, 5))]
        + [(at(second), 110, 97) for second in range(40, 66, 5)],
    ),
    "stuck_sensor_runs": (
        "true",
        "*",
        [("F", 100, at(1000), at(1028), 29, 60, 99, False)],
    ),
    "threshold_sweep": (
        "threshold IN (88, 89, 100, 115)",
        "*",
        [
            (LOW, 88, 0, 0, 0),
            (LOW, 89, 1, 1, 1),
            (FAST, 100, 4, 1, 1),
            (FAST, 115, 2, 1, 1),
        ],
    ),
    "alarm_delay_sweep": (
        f"anomaly_type = '{FAST}' AND delay_seconds <= 5",
        "delay_seconds alarms patients silenced_episodes silenced_readings",
        [(0, 2, 1, 0, 0), (2, 1, 1, 1, 1), (5, 0, 0, 2, 3)],
    ),
    "top_patients_per_day": ("true", "*", [(at(0).date(), 1, "A", 4, 3, 0.75)]),
    "smoothed_vitals": (
        "patient_key = 'A' AND channel = 'heart_rate'",
        "reading_id smoothed",
        [(1, 100.0), (2, 104.0), (3, 109.2), (4, 110.0)],
    ),
    "personal_baseline_outliers": (
        "true",
        "*",
        [(129, "heart_rate", "F", 66, 60.0, 1.0, 6.0, False)],
    ),
    "anomaly_rollup": (
        "depth != 2",
        "depth anomaly_type event_hour anomalies mean_value",
        [(0, None, None, 4, None), (1, FAST, None, 3, 421.0), (1, LOW, None, 1, 80.0)]
        + [(3, FAST, 0, 2, 120.0), (3, FAST, 1, 1, 1023.0), (3, LOW, None, 1, 80.0)],
    ),
    "observation_id_collisions": ("true", "*", [("a", 2, 3, at(0), at(3600))]),
    "device_error_anomalies": ("true", "error_value share_of_type", [(1023, 0.333333)]),
    "reconcile_collection": (
        "true",
        "metric_value stored_rows points first_point_id finding",
        [
            (120, 2, 1, 1, "ok"),
            (1023, 1, 0, None, "missing"),
            (80, 1, 0, None, "missing"),
        ]
        + [(85, 0, 2, 2, "orphan")],
    ),
    "similar_anomalies": (
        "true",
        "hit_no point_id score",
        [(1, 1, 1.0), (2, 2, 0.6), (3, 3, 0.0)],
    ),
    "filtered_similarity_search": ("true", "*", [(1, 1, 2, 0.6), (1, 2, 3, 0.0)]),
    "retrieval_context": ("true", "*", [(1, "Pulse?", 2, (1, 3), "same\nslow pulse")]),
    "hybrid_keyword_search": (
        "true",
        "hit_no point_id word_rank vector_rank score",
        [(1, 3, 1, 3, 0.032266), (2, 1, None, 1, 0.016393), (3, 2, None, 2, 0.016129)],
    ),
}


@pytest.fixture(scope="module")
def handful_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("handful")
    for dataset, rows in INPUT.items():
        write_rows(Path(dataset.path(data_dir)), dataset, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def reports(spark, handful_dir):
    """Run all reports concurrently, since jobs this small would leave most cores idle."""

    def run_report(name: str, condition: str, columns: str) -> list[tuple]:
        report_df = catalog.discover_queries()[name](spark, handful_dir)
        return collect_sorted_rows(report_df.filter(condition).select(columns.split()))

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_report, name, *case[:2])
        for name, case in EXPECTED.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(reports, name):
    actual = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in reports[name].result()
    ]
    assert sorted(actual, key=repr) == sorted(EXPECTED[name][2], key=repr)


def test_sustained_desaturation_ends_at_recovery_or_data_gap(spark):
    spo2_values = [98] * 12 + [91] * 48 + [88] * 72 + [94] * 150 + [95, 94, 94, 94]
    rows = [
        (step, "steady", at(5 * step), None, spo2)
        for step, spo2 in enumerate(spo2_values)
    ]
    readings_with_gap = zip((0, 5, 20, 200, 215), (98, 93, 93, 93, 93))
    rows += [
        (1000 + second, "paused", at(second), None, spo2)
        for second, spo2 in readings_with_gap
    ]
    assert collect_sorted_rows(
        find_desaturations(create_df(spark, datasets.READINGS.schema, rows))
    ) == [
        ("paused", 1005, at(5), at(20), 2, 93, False),
        ("steady", 12, at(60), at(1405), 270, 88, True),
    ]
