"""Time arithmetic and formatting in UTC, independent of the session's time zone.

Durations are integer microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.functions.documents import bind_once

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Ordered per-patient processing is partitioned by time bucket, so a key shared by many monitors
# is spread over many tasks. Hot keys get shorter buckets. Each bucket size divides an hour evenly.
TIME_BUCKET = 10 * MINUTE
SHORT_TIME_BUCKETS = (10 * SECOND, MINUTE, 2 * MINUTE)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_ISO = rf"\A{_DATE}[T ]{_TIME}(?:{_ZONE})\z"
_ANY_ISO = (
    rf"\A(\d{{4}}-\d\d\z|{_DATE}\z|{_DATE}[T ](?:{_TIME}|\d\d:\d\d|\d\d))({_ZONE})?\z"
)
_BASIC_ISO = r"\A\d{8}T\d{6}"
_MIN_TIMESTAMP_TEXT = "0000-01-01T00:00:00"


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_duration(time: Column | str, duration: Column | int) -> Column:
    """Add `duration` microseconds to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + duration)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def period_start(time: Column | str, length: Column | int) -> Column:
    """Truncate `time` to the start of its epoch-aligned period of `length`."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), length))


def explode_time_buckets(
    time: str, before: int, after: int, length: Column | int
) -> Column:
    """Emit the start, in epoch microseconds, of each bucket overlapping the range around `time`."""
    first, last = (
        floor_to(F.unix_micros(time) + offset, length) for offset in (-before, after)
    )
    return (
        F.explode(F.sequence(first, last, F.lit(length))) if before or after else first
    )


def to_utc_ntz(time: Column | str) -> Column:
    """Convert `time` to a `timestamp_ntz` in UTC, truncated to seconds."""
    seconds = F.call_function(
        "div", floor_to(F.unix_micros(time), SECOND), F.lit(SECOND)
    )
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of `time`."""
    days = F.call_function("div", floor_to(F.unix_micros(time), DAY), F.lit(DAY))
    return F.date_from_unix_date(days.cast("int"))


def format_utc(time: Column | str) -> Column:
    """Format `time` in UTC as `YYYY-MM-DD HH:MM:SS.ffffff`, omitting a zero fraction."""
    seconds_text = to_utc_ntz(time).cast("string")
    fraction = F.pmod(F.unix_micros(time), F.lit(SECOND))
    digits = F.lpad(fraction.cast("string"), 6, "0")
    return F.concat(
        seconds_text, F.when(fraction == 0, "").otherwise(F.concat(F.lit("."), digits))
    )


def format_iso(time: Column | str) -> Column:
    """Format `time` as `YYYY-MM-DDTHH:MM:SS.ffffff+00:00`, omitting a zero fraction."""
    return F.concat(
        F.replace(format_utc(time), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def parse_utc_text(text: Column) -> Column:
    """Parse the output of `format_utc`; return null for any other format."""
    timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(rf"\A{_DATE} {_TIME}\z"), timestamp)


def _to_extended_format(text: Column) -> Column:
    """Convert ISO 8601 basic format to extended format, and a decimal comma to a point."""
    extended = text
    for position, separator in ((5, "-"), (8, "-"), (14, ":"), (17, ":")):
        extended = F.overlay(extended, F.lit(separator), position, 0)
    return F.translate(
        F.when(text.rlike(_BASIC_ISO), extended).otherwise(text), ",", "."
    )


def _fill_iso_defaults(text: Column) -> Column:
    local, zone = (F.regexp_extract(text, _ANY_ISO, group) for group in (1, 2))
    padding = F.substr(F.lit(_MIN_TIMESTAMP_TEXT), F.length(local) + 1)
    return F.when(
        local != "", F.concat(local, padding, F.when(zone == "", "Z").otherwise(zone))
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string; return null for other formats and invalid dates.

    The zone defaults to UTC, and a partial value such as a date or a month resolves to its start.
    The format is validated first, as a plain cast would also accept a bare number or time of day.
    """
    normalized = bind_once(_to_extended_format(text), _fill_iso_defaults)
    return F.try_to_timestamp(F.when(text.rlike(_FULL_ISO), text).otherwise(normalized))
