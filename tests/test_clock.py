"""Property-based tests of timestamp formatting and parsing against Python's datetime."""

from datetime import UTC

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_sorted_rows
from wardwatch.functions import clock

instants = st.datetimes(timezones=st.just(UTC))
whole_seconds = instants.map(lambda ts: ts.replace(microsecond=0))


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(instants | whole_seconds, min_size=200, max_size=200))
def test_timestamp_formatting_matches_python_and_round_trips(spark, timestamps):
    derived_columns = {
        "date": clock.utc_date("time"),
        "text": clock.format_utc("time"),
        "iso": clock.format_iso("time"),
        "from_text": clock.parse_utc_text(clock.format_utc("time")),
        "from_iso": clock.parse_iso(clock.format_iso("time")),
    }
    result_df = create_df(
        spark, "time timestamp", [(ts,) for ts in timestamps]
    ).withColumns(derived_columns)
    assert sorted(collect_sorted_rows(result_df)) == [
        (ts, ts.date(), str(ts.replace(tzinfo=None)), ts.isoformat(), ts, ts)
        for ts in sorted(timestamps)
    ]
