"""Column expressions for the sentence, payload and id stored with an anomaly's embedding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.functions.clock import format_utc
from wardwatch.functions.vitals import anomaly_type, per_channel

# The anomaly sentence template, and the placeholder used for null values.
SENTENCE_TEMPLATE = "Patient anomaly detected: %s. The patient's %s was %s at %s."
NULL_PLACEHOLDER = "None"

PAYLOAD_TYPE = (
    "struct<observation_id: string, anomaly_type: string, metric_value: int,"
    " event_time: string, context: string>"
)
PAYLOAD_KEY_FIELDS = ["observation_id", "anomaly_type", "metric_value", "event_time"]


def _format_event_time() -> Column:
    return F.coalesce(format_utc("event_time"), F.lit(NULL_PLACEHOLDER))


def build_sentence() -> Column:
    """Build the clinical sentence for a row of the anomaly table."""
    measure = per_channel(lambda channel: channel.measure)
    value = F.coalesce(F.col("metric_value").cast("string"), F.lit(NULL_PLACEHOLDER))
    return F.format_string(
        SENTENCE_TEMPLATE, anomaly_type(), measure, value, _format_event_time()
    )


def payload() -> Column:
    """Build the payload struct used to display a search hit without an anomaly table lookup."""
    return F.struct(
        "observation_id",
        anomaly_type().alias("anomaly_type"),
        "metric_value",
        _format_event_time().alias("event_time"),
        build_sentence().alias("context"),
    )


def content_id() -> Column:
    """Derive a deterministic point id from the four stored values of an anomaly.

    They are hashed as a JSON array, so nulls, empty strings and delimiters stay unambiguous. The
    32 hex digits also parse as a UUID, the id format that vector databases accept.
    """
    key_values = F.array(
        "observation_id",
        "loinc_code",
        F.col("metric_value").cast("string"),
        F.unix_micros("event_time").cast("string"),
    )
    return F.substring(F.sha2(F.to_json(key_values), 256), 1, 32)
