"""Decode raw messages into flat observations and filter for the critical ones.

All transformations are narrow and work on both batch and streaming DataFrames. The input must have
a `raw_value` column; its other columns are passed through.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from wardwatch.functions import documents
from wardwatch.functions.clock import MINUTE, elapsed_micros, parse_iso
from wardwatch.functions.documents import json_object_schema, bind_once
from wardwatch.functions.vitals import HEART_RATE, SPO2, Channel, is_anomalous
from wardwatch.operators.encode import SUBJECT_PREFIX
from wardwatch.session import DECODING_CONFIG, by_default

FIELDS = ["observation_id", "loinc_code", "metric_value", "event_time"]
FIELD_TYPES = (
    "observation_id string, loinc_code string, metric_value int, event_time timestamp"
)

_TEXT, _NUMBER = StringType(), VariantType()

# All fields of the published observation format, in the order that producers write them.
OBSERVATION_SCHEMA = json_object_schema(
    resourceType=_TEXT,
    id=_TEXT,
    status=_TEXT,
    code=json_object_schema(
        coding=ArrayType(json_object_schema(system=_TEXT, code=_TEXT, display=_TEXT))
    ),
    subject=json_object_schema(reference=_TEXT),
    effectiveDateTime=_TEXT,
    valueQuantity=json_object_schema(
        value=_NUMBER, unit=_TEXT, system=_TEXT, code=_TEXT
    ),
)

# The subset of fields needed for anomaly detection.
DETECTION_SCHEMA = json_object_schema(
    id=_TEXT,
    code=json_object_schema(coding=ArrayType(json_object_schema(code=_TEXT))),
    effectiveDateTime=_TEXT,
    valueQuantity=json_object_schema(value=_NUMBER),
)

CLOCK_TOLERANCE = 5 * MINUTE


def _with_value(
    document: Column, integer: Column, number: Column, quoted: Column
) -> Column:
    value = F.struct(
        integer.alias("integer"), number.alias("number"), quoted.alias("quoted")
    )
    return document.withField("valueQuantity.value", value)


@cache
def _read(schema: StructType, select: Callable[[Column], Column]) -> Column:
    """Parse `raw_value` with `schema` and apply the `select` projection to the result.

    Plain messages take a regex fast path; only the rest fall back to the JSON parser.
    """
    raw = F.col("raw_value")

    def project_parsed(parsed: Column) -> Column:
        value = parsed["valueQuantity"]["value"]
        converters = (
            documents.as_integer,
            documents.as_number,
            documents.as_quoted_number,
        )
        return select(_with_value(parsed, *(convert(value) for convert in converters)))

    def project_with_fallback(plain_values: Column) -> Column:
        plain_doc = documents.assemble_document(plain_values, schema)
        value = plain_doc["valueQuantity"]["value"]
        plain_doc = _with_value(
            plain_doc, value, value.cast("double"), F.lit(None).cast("double")
        )
        fallback = bind_once(documents.parse(raw, schema), project_parsed)
        return F.when(plain_values.isNotNull(), select(plain_doc)).otherwise(fallback)

    return bind_once(
        documents.extract_plain_values(raw, OBSERVATION_SCHEMA, schema),
        project_with_fallback,
    )


def first_code(document: Column) -> Column:
    """Return the code of the document's first coding, the only one used for detection."""
    return F.get(document["code"]["coding"], 0)["code"]


def patient_id(document: Column) -> Column:
    """Return the patient ID from the subject reference, or null if no patient is referenced."""
    subject = document["subject"]["reference"]
    unprefixed = F.substr(subject, F.lit(len(SUBJECT_PREFIX) + 1))
    return F.when(subject.startswith(SUBJECT_PREFIX), unprefixed)


def _observation_fields(document: Column) -> Column:
    return F.struct(
        document.isNotNull().alias("is_object"),
        document["id"].alias("observation_id"),
        first_code(document).alias("loinc_code"),
        document["valueQuantity"]["value"]["integer"].alias("metric_value"),
        bind_once(document["effectiveDateTime"], parse_iso).alias("event_time"),
    )


def _wrap_document(document: Column) -> Column:
    return F.struct(document.alias("document"))


def _expand_struct(messages: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into columns. The generator stops Catalyst inlining it in later filters."""
    with by_default(messages.sparkSession, DECODING_CONFIG):
        return messages.select("*", F.inline(F.array(struct_col)))


def decode(messages: DataFrame) -> DataFrame:
    """Add the four observation fields and `is_object`. Missing or unparseable fields are null."""
    return _expand_struct(messages, _read(DETECTION_SCHEMA, _observation_fields))


def with_document(
    messages: DataFrame, schema: StructType = OBSERVATION_SCHEMA
) -> DataFrame:
    """Add `document`: the message parsed with `schema`, or null if it is not a single JSON object.

    `valueQuantity.value` holds the three representations that producers use, each null where it
    does not apply: a 32-bit `integer`, any `number`, and a `quoted` number.
    """
    return _expand_struct(messages, _read(schema, _wrap_document))


def with_json_members(messages: DataFrame) -> DataFrame:
    """Add `is_plain` and, for non-plain JSON objects, `members` (top-level field names and types).

    A plain message has exactly the fields of `OBSERVATION_SCHEMA`.
    """
    raw = F.col("raw_value")
    parsed = documents.parse(raw, MapType(_TEXT, VariantType()))
    types = F.map_entries(
        F.transform_values(parsed, lambda _, value: documents.json_type(value))
    )

    def build_struct(is_plain: Column) -> Column:
        return F.struct(
            is_plain.alias("is_plain"), F.when(~is_plain, types).alias("members")
        )

    return _expand_struct(
        messages, bind_once(documents.is_plain(raw, OBSERVATION_SCHEMA), build_struct)
    )


def _may_exceed_threshold(text: Column, channel: Channel) -> Column:
    """Check by digit count and leading digit whether any "value" field may breach the threshold."""
    first_digit = str(channel.limit)[0]
    num_digits = len(str(channel.limit))
    if channel.direction > 0:
        pattern = rf"[{first_digit}-9]\d{{{num_digits - 1}}}|\d{{{num_digits + 1}}}"
    else:
        pattern = rf"-|[0-{first_digit}]?\d{{1,{num_digits - 1}}}\D"
    return text.rlike(rf'"value"\s*:\s*(?:{pattern})')


@cache
def _may_be_critical() -> Column:
    """Build a raw-text prefilter with no false negatives and few false positives.

    A critical message contains its code literally and has a "value" field beyond that code's
    threshold, unless either uses a Unicode escape. Scanning for these is much cheaper than
    parsing (Palkar et al., "Filter Before You Parse", VLDB 2018).
    """
    text = F.col("raw_value").cast("string")
    return (
        (_may_exceed_threshold(text, HEART_RATE) & text.contains(HEART_RATE.loinc_code))
        | (text.contains(SPO2.loinc_code) & _may_exceed_threshold(text, SPO2))
        | text.contains("\\u00")
    )


def decode_critical(messages: DataFrame) -> DataFrame:
    """Decode and return the anomalous messages. Most others are filtered out before parsing."""
    return decode(messages.filter(_may_be_critical())).filter(is_anomalous())


def detect_anomalies(messages: DataFrame) -> DataFrame:
    """Return the four observation fields of each critical message, for the anomaly table."""
    return decode_critical(messages).select(FIELDS)


def reject_reason() -> Column:
    """Return a decoded message's first validation failure, or null if it is complete."""
    return (
        F.when(~F.col("is_object"), "not_json_object")
        .when(F.col("observation_id").isNull(), "no_id")
        .when(F.col("loinc_code").isNull(), "no_code")
        .when(F.col("metric_value").isNull(), "no_value")
        .when(F.col("event_time").isNull(), "no_event_time")
    )


def has_credible_time() -> Column:
    """Check that `event_time` is at most `CLOCK_TOLERANCE` ahead of the broker timestamp."""
    return elapsed_micros("logged_at", "event_time") <= CLOCK_TOLERANCE
