"""Serialize monitor readings as JSON observations for publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.clock import format_iso
from wardwatch.functions.vitals import CHANNEL_CODES, per_channel

# Fixed values of the observation format.
RESOURCE_TYPE = "Observation"
FINAL_STATUS = "final"
SUBJECT_PREFIX = "Patient/"


def subject_reference(patient_key: Column | str) -> Column:
    """Build the subject reference that identifies an observation's patient."""
    return F.concat(F.lit(SUBJECT_PREFIX), patient_key)


def observation_json(metric_codes: DataFrame) -> Column:
    """Build the JSON message for a row of `channel_values`.

    The names and units of the two channels are collected from `metric_codes` and embedded in the
    expression as literals. They are omitted for any channel missing from the table.
    """
    channel_rows = metric_codes.filter(F.col("loinc_code").isin(CHANNEL_CODES))
    metadata = {
        row.loinc_code: row.asDict() for row in channel_rows.take(len(CHANNEL_CODES))
    }

    def get_metadata(name: str) -> Column:
        return per_channel(
            lambda channel: metadata.get(channel.loinc_code, {}).get(name)
        )

    coding = F.struct(
        get_metadata("code_system").alias("system"),
        F.col("loinc_code").alias("code"),
        get_metadata("display_name").alias("display"),
    )
    quantity = F.struct(
        F.col("metric_value").alias("value"),
        get_metadata("unit_name").alias("unit"),
        get_metadata("unit_system").alias("system"),
        get_metadata("unit_code").alias("code"),
    )
    prefix = per_channel(lambda channel: channel.id_prefix)
    observation = F.struct(
        F.lit(RESOURCE_TYPE).alias("resourceType"),
        F.concat(prefix, F.col("reading_id").cast("string")).alias("id"),
        F.lit(FINAL_STATUS).alias("status"),
        F.struct(F.array(coding).alias("coding")).alias("code"),
        F.struct(subject_reference("patient_key").alias("reference")).alias("subject"),
        format_iso("taken_at").alias("effectiveDateTime"),
        quantity.alias("valueQuantity"),
    )
    return F.to_json(observation)
