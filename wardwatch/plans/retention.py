"""Retention policy: archive expired anomalies and delete expired points from the collection."""

import dataclasses
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import parse_utc_text
from wardwatch.operators.decode import FIELDS
from wardwatch.plans.vectorize import create_seeded_collection
from wardwatch.sources.collection import Collection
from wardwatch.sources.datasets import STORED_ANOMALIES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import AppendTable, TableSpec, format_batch_label
from wardwatch.streaming.anomalies import ANOMALIES, backfill_history

RETENTION_CUTOFF = datetime(2026, 2, 9, tzinfo=UTC)


def archive_spec(spec: TableSpec) -> TableSpec:
    """Return a table's archive spec, adding the id of the `sweep` that archived each row."""
    schema = f"{spec.schema}, sweep bigint"
    return dataclasses.replace(spec, name=f"{spec.name}_expired", schema=schema)


EXPIRED_ANOMALIES = archive_spec(ANOMALIES)


def _point_time() -> Column:
    return parse_utc_text(F.col("payload.event_time"))


def expire(
    table: AppendTable, archive: AppendTable, collection: Collection, cutoff: datetime
) -> None:
    """Archive rows and delete points older than `cutoff`, keeping those with a null event time.

    Each sweep archives rows, deletes them, then writes a completion marker. A rerun resumes an
    incomplete sweep and archives only the copies of a row that the sweep has not yet archived.
    Rerun before writing to the table again, or a new duplicate of an archived row would be
    treated as already archived.
    """
    is_expired = f"event_time < TIMESTAMP_LTZ '{cutoff.astimezone(UTC).isoformat()}'"
    table.complete_appends()
    archive.complete_appends()
    sweep_id = archive.read().agg(F.max("sweep")).first()[0] or 1
    while archive.has_batch(format_batch_label("swept", sweep_id)):
        sweep_id += 1

    expired = table.read().filter(is_expired)
    archived = archive.read().filter(F.col("sweep") == sweep_id).select(expired.columns)
    archive.append(expired.exceptAll(archived).withColumn("sweep", F.lit(sweep_id)))
    table.delete(is_expired)
    archive.append(archive.read().limit(0), format_batch_label("swept", sweep_id))

    collection.delete(_point_time() < cutoff)


def expire_old_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to scratch copies and return the table, collection and archive contents."""
    lakehouse = Lakehouse.scratch(spark)
    backfill_history(STORED_ANOMALIES.read(spark, data_dir), lakehouse)
    table = lakehouse.table(ANOMALIES)
    archive = lakehouse.table(EXPIRED_ANOMALIES)
    collection = create_seeded_collection(lakehouse, data_dir)
    expire(table, archive, collection, RETENTION_CUTOFF)

    result = collection.read_without_vectors().select(
        F.lit("collection").alias("kept_in"),
        "point_id",
        "payload.observation_id",
        "payload.metric_value",
        _point_time().alias("event_time"),
    )
    for location, source in (("table", table), ("archive", archive)):
        result = result.unionByName(
            source.read().withColumn("kept_in", F.lit(location)), True
        )
    return result.select("kept_in", "point_id", *FIELDS)
