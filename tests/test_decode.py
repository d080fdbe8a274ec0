"""Tests for message decoding and the anomaly filter. The malformed messages are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    HEART,
    MIDNIGHT,
    OXYGEN,
    at,
    create_df,
    messages,
    observation,
    collect_sorted_rows,
)
from wardwatch.functions.documents import is_plain
from wardwatch.functions.vitals import is_anomalous
from wardwatch.operators.decode import (
    FIELDS,
    OBSERVATION_SCHEMA,
    decode,
    decode_critical,
    detect_anomalies,
    with_document,
)
from wardwatch.plans.detection import flatten_observations, show_detection
from wardwatch.plans.quality import count_members, find_missed_readings, quarantine
from wardwatch.session import DECODING_CONFIG

VALID_OBSERVATION = observation()
UNPARSED_FIELDS = (False, None, None, None, None)


def expected_fields(name="a", code=HEART, value=120, time=MIDNIGHT):
    return True, name, code, value, time


def with_codings(*codings) -> str:
    return json.dumps(
        json.loads(VALID_OBSERVATION) | {"code": {"coding": list(codings)}}
    )


CASES = [
    (VALID_OBSERVATION, expected_fields()),
    (f" \r\n\t{VALID_OBSERVATION}\n", expected_fields()),
    (observation(note="ü" * 70_000), expected_fields()),
    (observation(name='"$1\\ ü\n'), expected_fields(name='"$1\\ ü\n')),
    (observation(name="$1 {[~]}, :"), expected_fields(name="$1 {[~]}, :")),
    (observation("", 0, "", ""), expected_fields("", "", 0, None)),
    (observation(name=12345, code=123), expected_fields(name="12345", code="123")),
    (
        observation(name="", code=f" {HEART}"),
        expected_fields(name="", code=f" {HEART}"),
    ),
    (observation(name={"a": 1}, code=[HEART]), expected_fields(name=None, code=None)),
    (observation(name=None, code=None), expected_fields(name=None, code=None)),
    (
        VALID_OBSERVATION.replace('"id"', '"ID"').replace("valueQ", "valueq"),
        expected_fields(name=None, value=None),
    ),
    (
        VALID_OBSERVATION.replace('"value"', r'"v\u0061lue"').replace(
            "8867", r"886\u0037"
        ),
        expected_fields(),
    ),
    (VALID_OBSERVATION[:-1] + ', "id": "b"}', expected_fields(name="b")),
    (
        observation(value=1.5)[:-1] + ', "id": "b"}',
        expected_fields(name="b", value=None),
    ),
    (
        VALID_OBSERVATION.replace("120", '120, "value": "x"'),
        expected_fields(value=None),
    ),
    *(
        (observation(value=value), expected_fields(value=value))
        for value in (-1, 2**31 - 1, -(2**31))
    ),
    *(
        (observation(value=value), expected_fields(value=None))
        for value in (
            110.0,
            110.5,
            "145",
            "",
            True,
            None,
            [120],
            {"a": 1},
            2**31,
            10**40,
        )
    ),
    (VALID_OBSERVATION.replace("120", "12e1"), expected_fields(value=None)),
    (observation(valueQuantity=[{"value": 120}]), expected_fields(value=None)),
    (with_codings(), expected_fields(code=None)),
    (with_codings(None, {"code": HEART}), expected_fields(code=None)),
    (with_codings({"code": "W1"}, {"code": HEART}), expected_fields(code="W1")),
    (with_codings({"code": HEART}, "text", [1]), expected_fields()),
    *(
        (observation(time=text), expected_fields(time=time))
        for text, time in {
            "2026-03-09T02:00:00.000001+02:00": at(0.000001),
            "2026-03-08 18:30:00-0530": MIDNIGHT,
            "2026-03-09T00:00:00.123456789Z": at(0.123456),
            "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
            "2026-03-09T01:00+01": MIDNIGHT,
            "20260309T000001Z": at(1),
            "2026-03-09T00:00:00,5Z": at(0.5),
            "2026-03-09": MIDNIGHT,
            "2026-03": datetime(2026, 3, 1, tzinfo=UTC),
        }.items()
    ),
    *(
        (observation(time=invalid_time), expected_fields(time=None))
        for invalid_time in (
            "yesterday",
            "now",
            "",
            "10:00",
            "2026-02-30",
            "03/09/2026",
            1772409600,
            2026,
        )
    ),
    ("{}", (True, None, None, None, None)),
    *(
        (body, UNPARSED_FIELDS)
        for body in (
            None,
            "",
            "null",
            "12",
            "link test",
            VALID_OBSERVATION[:-1],
            f"[{VALID_OBSERVATION}]",
            b"\x00\x9c\xfd",
        )
    ),
    *(
        (VALID_OBSERVATION + suffix, UNPARSED_FIELDS)
        for suffix in (" x", "}", "]", ",", VALID_OBSERVATION, f",{VALID_OBSERVATION}")
    ),
    *(
        (VALID_OBSERVATION + suffix, UNPARSED_FIELDS)
        for suffix in ('],"x":[', '],"closed":true} junk', ',"seal"] junk')
    ),
    ('1],"body":[' + VALID_OBSERVATION, UNPARSED_FIELDS),
    (VALID_OBSERVATION.replace('"', "'"), UNPARSED_FIELDS),
    (VALID_OBSERVATION.replace("120", "NaN"), UNPARSED_FIELDS),
    (VALID_OBSERVATION.replace("final", "fi\tnal"), UNPARSED_FIELDS),
    (VALID_OBSERVATION.replace("120", "0120"), UNPARSED_FIELDS),
    (VALID_OBSERVATION.encode().replace(b'"a"', b'"\xff"'), UNPARSED_FIELDS),
]


def decode_bodies(spark, bodies) -> list[tuple]:
    decoded_df = decode(messages(spark, bodies)).select(
        "log_offset", "is_object", *FIELDS
    )
    return [row[1:] for row in sorted(collect_sorted_rows(decoded_df))]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_fields_are_parsed_or_nulled_independently(any_mode):
    bodies = [body for body, _ in CASES]
    assert list(zip(bodies, decode_bodies(any_mode, bodies))) == CASES


def test_decode_leaves_session_config_unchanged(spark):
    (config_key,), new_session = DECODING_CONFIG, spark.newSession()
    new_session.conf.unset(config_key)
    assert decode_bodies(new_session, [VALID_OBSERVATION[:-1] + ', "id": "b"}']) == [
        expected_fields(name="b")
    ]
    assert new_session.conf.get(config_key, None) is None


def test_anomaly_thresholds_are_inclusive(spark):
    values = {HEART: [85, 109, 110, 145], OXYGEN: [98, 90, 89, 84, -1], "X1": [0, 999]}
    bodies = [observation(code, value) for code in values for value in values[code]]
    anomalies = {
        (row[1], row[2])
        for row in collect_sorted_rows(detect_anomalies(messages(spark, bodies)))
    }
    assert anomalies == {
        (HEART, 110),
        (HEART, 145),
        (OXYGEN, 89),
        (OXYGEN, 84),
        (OXYGEN, -1),
    }


def test_detects_anomalies_in_minimal_string_messages(spark):
    template = (
        '{"id": "a", "code": {"coding": [{"code": "%s"}]}, "valueQuantity": {"value": %d},'
        ' "effectiveDateTime": "2026-03-09T00:00:00Z"}'
    )
    rows = [
        (template % pair,)
        for pair in ((HEART, 70), (HEART, 130), (OXYGEN, 97), (OXYGEN, 82))
    ]
    anomalies_df = detect_anomalies(create_df(spark, "raw_value string", rows))
    assert collect_sorted_rows(anomalies_df) == [
        ("a", OXYGEN, 82, MIDNIGHT),
        ("a", HEART, 130, MIDNIGHT),
    ]


def test_anomaly_filter_keeps_reading_without_id_or_timestamp(spark):
    anomalies_df = detect_anomalies(
        messages(spark, [observation(name=None, time="soon")])
    )
    assert collect_sorted_rows(anomalies_df) == [(None, HEART, 120, None)]


def test_text_prefilter_keeps_all_critical_messages(spark):
    unrelated_fields = {"component": [{"value": 95}], "note": OXYGEN}
    bodies = [
        *(body for body, _ in CASES),
        *(
            observation(code, value)
            for code in (HEART, OXYGEN)
            for value in range(-11, 1102)
        ),
        json.dumps(
            unrelated_fields | json.loads(VALID_OBSERVATION),
            indent="\t",
            separators=(",", "\r\n:\n"),
        ),
        json.dumps(
            unrelated_fields | json.loads(observation(OXYGEN, -(2**31))),
            separators=(",", ":"),
        ),
    ]
    messages_df = messages(spark, bodies)
    assert collect_sorted_rows(decode_critical(messages_df)) == collect_sorted_rows(
        decode(messages_df).filter(is_anomalous())
    )


def reference_decode(text: str) -> tuple:
    def reject_constant(name):
        raise ValueError(name)

    def get_nested(value, *path):
        for key in path:
            container = dict(enumerate(value)) if isinstance(value, list) else value
            value = container.get(key) if isinstance(container, dict) else None
        return value

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        document = None
    value = get_nested(document, "valueQuantity", "value")
    return (
        isinstance(document, dict),
        get_nested(document, "code", "coding", 0, "code") == HEART,
        value if type(value) is int and abs(value + 0.5) < 2**31 else None,
    )


@st.composite
def damaged_messages(draw) -> str:
    text = draw(
        st.sampled_from(
            [VALID_OBSERVATION, observation(value="9"), observation(extra=[{"a": 1.5}])]
        )
    )
    for _ in range(draw(st.integers(1, 2))):
        start = draw(st.integers(0, len(text)))
        replacement = draw(st.sampled_from(["", *'{}[]",:\\ -.e019', "null", '"x":1,']))
        text = text[:start] + replacement + text[start + draw(st.integers(0, 2)) :]
    return text


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_messages(), min_size=300, max_size=300))
def test_decode_matches_strict_parser_on_fuzzed_messages(spark, texts):
    actual = [(row[0], row[2] == HEART, row[3]) for row in decode_bodies(spark, texts)]
    assert actual == [reference_decode(text) for text in texts]


def test_fast_path_matches_full_parser(spark):
    plain_bodies = [
        observation(OXYGEN, 999_999_999, name="$2 {x}"),
        observation("", 0, "", "", status=""),
        json.dumps(json.loads(VALID_OBSERVATION), separators=(",", ":")),
    ]
    plain_df, padded_df = (
        messages(spark, [body + suffix for body in plain_bodies])
        for suffix in ("", "\n")
    )
    uses_fast_path = is_plain(F.col("raw_value"), OBSERVATION_SCHEMA)
    assert [df.filter(uses_fast_path).count() for df in (plain_df, padded_df)] == [3, 0]
    for transform in (with_document, decode, count_members):
        fast_path_rows, parser_rows = (
            collect_sorted_rows(transform(df).drop("raw_value"))
            for df in (plain_df, padded_df)
        )
        assert fast_path_rows == parser_rows


def test_pathological_messages_do_not_fail_jobs(spark):
    extreme_values = [
        *("[" * depth + "]" * depth for depth in (990, 50_000)),
        '{"a":' * 990 + "1" + "}" * 990,
        *("9" * 5000, "1e999999999", "-1e-999999999", "0." + "0" * 900 + "1"),
        *(r'"\ud800"', r'"\u0000"', '"' + "7" * 2_000_000 + '"'),
    ]
    targets = ['"a"', "120", '"final"', '"2026-03-09T00:00:00Z"', f'"{HEART}"']
    pathological_bodies = [
        VALID_OBSERVATION.replace(target, value)
        for target in targets
        for value in extreme_values
    ]
    messages_df = messages(spark, [*pathological_bodies, observation(name="sound")])
    assert ("sound", HEART, 120, MIDNIGHT) in collect_sorted_rows(
        detect_anomalies(messages_df)
    )
    assert (
        len(decode(messages_df).select(FIELDS).toArrow())
        == len(pathological_bodies) + 1
    )
    for report in (flatten_observations, find_missed_readings, count_members):
        assert len(report(messages_df).toArrow()) > 0


def test_flatten_observations_returns_one_row_per_coding(spark):
    bodies = [with_codings({"code": "W1"}, "text", {"code": 7}), with_codings(), "[]"]
    flattened_df = flatten_observations(messages(spark, bodies))
    assert collect_sorted_rows(
        flattened_df.select("log_offset", "coding_no", "coding_code")
    ) == [
        (0, 1, "W1"),
        (0, 2, None),
        (0, 3, "7"),
        (1, 0, None),
    ]


def test_find_missed_readings_reports_cause(spark):
    bodies = [
        with_codings({"code": "W1"}, {"code": f"{HEART} "}),
        observation(OXYGEN, "88.5"),
        observation(OXYGEN, 89.01),
        observation(value="1e3"),
        VALID_OBSERVATION,
    ]
    missed_df = find_missed_readings(messages(spark, bodies))
    assert collect_sorted_rows(
        missed_df.select("log_offset", "lenient_value", "cause")
    ) == [
        (0, 120.0, "code"),
        (1, 88.5, "value"),
    ]


def test_count_members_uses_last_value_for_duplicate_keys(spark):
    body = r'{"a": 1, "\u0061": "1", "": null, "Id": [], "id": {"b": 1, "b": 2}, "n": 1e999}'
    counts_df = count_members(messages(spark, [body]))
    assert set(
        collect_sorted_rows(
            counts_df.select("member_name", "json_type", "messages", "is_expected")
        )
    ) == {
        ("a", "string", 1, False),
        ("", "null", 1, False),
        ("Id", "array", 1, False),
        ("id", "object", 1, True),
        ("n", "number", 1, False),
    }


def test_quarantine_preserves_raw_bytes(spark, lakehouse):
    body_without_time = observation(time=None).encode()
    quarantined_df = quarantine(
        messages(spark, [VALID_OBSERVATION, b"\x00\x9c\xfd", body_without_time]),
        lakehouse,
    )
    assert collect_sorted_rows(
        quarantined_df.select("log_offset", "reason", "still_critical", "raw_value")
    ) == [
        (1, "not_json_object", False, b"\x00\x9c\xfd"),
        (2, "no_event_time", True, body_without_time),
    ]


def test_show_detection_does_not_truncate_rows_or_values(spark, capsys):
    long_id = "x" * 200
    show_detection(
        messages(spark, [observation(value=70)] * 50 + [observation(name=long_id)])
    )
    all_output, critical_output = capsys.readouterr().out.split("Critical readings")
    assert (all_output.count(HEART), critical_output.count(HEART)) == (51, 1)
    assert long_id in critical_output


def test_json_envelope_injection_is_quarantined(spark, lakehouse):
    bodies = [
        VALID_OBSERVATION + '],"x":[',
        VALID_OBSERVATION + '],"closed":true} junk',
        '1],"body":[' + VALID_OBSERVATION,
    ]
    reasons_df = quarantine(messages(spark, bodies), lakehouse).select("reason")
    assert collect_sorted_rows(reasons_df) == [("not_json_object",)] * 3
