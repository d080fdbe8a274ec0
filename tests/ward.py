"""A small synthetic ward dataset full of edge cases; the malformed text is deliberate.

Timestamps lie on a half-second grid, or a microsecond off it, to test both sides of every
threshold. One hot key spans many time buckets and midnight, and there are ties, duplicates,
extreme values and timestamps before 1970.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np

from tests.support import (
    DATASETS,
    HEART,
    OXYGEN,
    at,
    observation,
    make_quantity,
    write_rows,
)
from wardwatch.functions.vectors import DIMENSIONS
from wardwatch.sources import datasets

INT_MAX = 2**31 - 1
SHORT_STEPS = [0, 0.5, 0.5, 1, 1, 1, 2, 2.000001, 5, 5.000001]
LONG_STEPS = [29.999999, 30, 30.000001, 59.999999, 60, 60.000001, 600]

SESSIONS = [
    ("BUSY", at(-1500), 1400, 0.0),
    ("BUSY", at(-400), 300, 0.02),
    ("busy ", at(-700), 200, 0.1),
    ("", at(-4 * 86_400 - 100), 150, 0.1),
    ("ÅSA", at(2 * 86_400 - 300), 200, 0.3),
    ("SPARSE", at(-3000), 60, 1.0),
    ("RESET", datetime(1969, 12, 31, 23, 58, tzinfo=UTC), 100, 0.05),
    (None, at(0), 20, 0.1),
]


def _generate_measurements(rng: random.Random):
    for patient, time, count, gap_probability in SESSIONS:
        vitals, repeats_left = (105, 91), 0
        for _ in range(count):
            steps = LONG_STEPS if rng.random() < gap_probability else SHORT_STEPS
            time += timedelta(seconds=rng.choice(steps))
            repeats_left = (
                repeats_left - 1
                if repeats_left
                else rng.choice([0] * 60 + [18, 19, 20, 90])
            )
            if repeats_left:
                yield patient, time, *vitals
                continue
            vitals = (
                min(max(vitals[0] + rng.randint(-4, 4), 90), 145),
                min(max(vitals[1] + rng.randint(-1, 1), 82), 97),
            )
            faults = [None] * 6 + [-1, 0, 1023, INT_MAX, -INT_MAX - 1]
            yield patient, time, *(
                rng.choice([value] * 150 + faults) for value in vitals
            )


def readings() -> list[tuple]:
    rng = random.Random(1)
    measurements = [
        *_generate_measurements(rng),
        ("BUSY", None, 150, 70),
        ("LONE", at(7), None, None),
    ]
    ids = rng.sample(range(-5, 10**6), len(measurements))
    rows = [(reading_id, *row) for reading_id, row in zip(ids, measurements)]
    rows += rng.choices(rows, k=60) + [rows[700]] * 40
    return rng.sample(rows, len(rows))


def messages() -> list[tuple]:
    rng = random.Random(2)
    sent = []
    for patient, time, heart_rate, spo2 in _generate_measurements(rng):
        for code, value, unit in ((HEART, heart_rate, "/min"), (OXYGEN, spo2, "%")):
            if rng.random() < 0.2:
                continue
            edge_codes = ["X1", "X2", "unlisted", f"{code} ", 123, None]
            edge_values = [110.0, 88.5, "145", "-3.5", "no signal", INT_MAX + 1]
            edge_times = [
                None,
                "unknown",
                1772409600,
                str(time.date()),
                "2026-02-30T00:00:00",
            ]
            body = observation(
                rng.choice([code] * 90 + edge_codes),
                time=rng.choice([time] * 120 + edge_times),
                name=rng.choice([None, "", 7, *"abcdefgh"]),
                resourceType=rng.choice(["Observation"] * 30 + ["observation"]),
                status=rng.choice(["final"] * 30 + ["amended", None]),
                subject={
                    "reference": rng.choice([f"Patient/{patient}"] * 30 + [patient])
                },
                valueQuantity=make_quantity(
                    rng.choice([value] * 120 + edge_values),
                    rng.choice([unit] * 30 + ["bpm"]),
                ),
            ).encode()
            malformed = [
                None,
                b"",
                body[:40],
                b"[" + body + b"]",
                b"\xff\x00",
                body + b" x",
                b"{}",
            ]
            body = rng.choice(
                [body] * 200 + [body.replace(b", ", b",\r\n")] + malformed
            )
            delay = rng.choice(
                [0, 0.2, 0.999999, 1, 3, 600, 600.000001, -300, -300.000001]
            )
            sent.append((time + timedelta(seconds=delay), patient, body))
    duplicates = rng.choices(sent, k=150) + [sent[900]] * 30
    sent += [
        (time + timedelta(hours=rng.randrange(30)), *rest) for time, *rest in duplicates
    ]
    offsets, rows = [0, 5 * 10**9, -400], []
    for message in rng.sample(sent, len(sent)):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 9, 300_000])
        rows.append((offsets[partition], partition, *message))
    return rows


def stored_anomalies() -> list[tuple]:
    rng = random.Random(3)
    ids = [None, "", "a", "A", "a ", "b|c", "only"]
    times = [None, at(-0.000001), at(0), at(0.12), at(3600), at(-5 * 86_400)]
    values = [(HEART, 110), (HEART, INT_MAX), (OXYGEN, 89), (OXYGEN, -1), ("other", 89)]
    return [
        (rng.choice(ids), *rng.choice(values), rng.choice(times)) for _ in range(150)
    ]


def _generate_embeddings(seed: int, count: int) -> list:
    centroids = np.random.default_rng(0).normal(size=(6, DIMENSIONS))
    rng = np.random.default_rng(seed)
    valid = centroids[rng.integers(6, size=count)] + 0.55 * rng.normal(
        size=(count, DIMENSIONS)
    )
    base = valid[0].tolist()
    invalid = [[], base[:-1], base + [1.0], [0.0] * DIMENSIONS]
    invalid += [
        [bad_value, *base[1:]]
        for bad_value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    scaled = [(valid[1] * factor).tolist() for factor in (2.0**100, 2.0**-100, -1)]
    return [*valid.tolist(), *[centroids[0].tolist()] * 14, *scaled, *invalid]


def _generate_payload(rng: random.Random) -> dict | None:
    fields = {
        "observation_id": [None, "", "a", "A"],
        "anomaly_type": ["Tachycardia", "Hypoxemia", "hypoxemia", None],
        "metric_value": [110, 89, -1, None],
        "event_time": [
            "None",
            None,
            "2026-03-09 00:00:00",
            "2026-03-09 00:00:00.120000",
            "2026",
        ],
        "context": [
            None,
            "",
            "zwei\nZeilen ü",
            *(f"Sentence {number}." for number in range(9)),
        ],
    }
    payload = {name: rng.choice(options) for name, options in fields.items()}
    return rng.choice([payload] * 9 + [None])


def points() -> list[tuple]:
    rng = random.Random(4)
    embeddings = _generate_embeddings(1, 220)
    ids = [2**63 - 1, -(2**63), *rng.sample(range(-20, 400), len(embeddings))]
    return [
        (point_id, embedding, _generate_payload(rng))
        for point_id, embedding in zip(ids, embeddings)
    ]


def generate_point_writes() -> list[tuple]:
    rng = random.Random(5)
    point_ids = [None, *[7] * 20, *range(380, 420)]
    rows = [
        (write_seq, rng.choice(point_ids), embedding, _generate_payload(rng))
        for write_seq, embedding in enumerate([*_generate_embeddings(2, 80), None])
    ]
    rows += rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def generate_searches() -> list[tuple]:
    rng = random.Random(6)
    filter_options = [
        ["Tachycardia", "hypoxemia"],
        [89, 110],
        [89, -2],
        [at(0), at(0.12)],
        [at(0.12)],
    ]
    return [
        (
            request_id,
            rng.choice([None, " ", "heart rate near 110?", "SpO2 of 89"]),
            embedding,
            *(rng.choice([None] * 5 + options) for options in filter_options),
        )
        for request_id, embedding in enumerate([*_generate_embeddings(3, 20), None])
    ]


def metric_codes() -> list[tuple]:
    """Return the metric code lookup rows. SpO2 is deliberately omitted."""
    systems = "codes", "units"
    return [
        (
            HEART,
            "hr-",
            'Heart "rate"',
            "beats/minute",
            "/min",
            60,
            100,
            None,
            110,
            *systems,
        ),
        ("X1", "x-", "Wärme", "°C", "Cel", 92, 100, 88, 120, *systems),
        ("X2", "y-", "Unlimited", "score", "1", None, None, None, None, *systems),
    ]


def write_ward(folder: Path) -> str:
    rows_by_dataset = {
        datasets.MESSAGES: messages(),
        datasets.READINGS: readings(),
        datasets.STORED_ANOMALIES: stored_anomalies(),
        datasets.POINTS: points(),
        datasets.POINT_WRITES: generate_point_writes(),
        datasets.SEARCH_REQUESTS: generate_searches(),
        datasets.METRIC_CODES: metric_codes(),
    }
    for dataset, rows in rows_by_dataset.items():
        write_rows(Path(dataset.path(folder)), dataset, rows)
    return str(folder)


def write_empty_ward(folder: Path) -> str:
    for dataset in DATASETS:
        write_rows(Path(dataset.path(folder)), dataset, [])
    return str(folder)
