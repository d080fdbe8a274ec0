"""Anomaly table maintenance: backfill records skipped by the live stream and compact files."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.clock import utc_date
from wardwatch.operators.decode import FIELDS, detect_anomalies
from wardwatch.operators.joins import absent_from
from wardwatch.sources.parquet import ParquetTable
from wardwatch.sources.tables import AppendTable
from wardwatch.streaming.anomalies import ANOMALIES

AUDITED_ANOMALIES = dataclasses.replace(
    ANOMALIES,
    name="audited_anomalies_v1",
    schema=f"{ANOMALIES.schema}, backfilled boolean",
)


def backfill(messages: DataFrame, table: AppendTable) -> None:
    """Append the distinct critical readings in `messages` that are missing from `table`.

    Rows are compared with null-safe equality. The backfill is idempotent and never modifies
    existing rows. The `backfilled` and `event_date` columns are populated if the table has them.
    """
    missing = absent_from(detect_anomalies(messages).distinct(), table.read(), FIELDS)
    optional_columns = {"backfilled": F.lit(True), "event_date": utc_date("event_time")}
    table.append(missing.withColumns(optional_columns))


def compact_and_report(table: ParquetTable) -> DataFrame:
    """Compact `table` and return its distinct rows with `copies` and before/after file counts."""
    files_before = table.file_count()
    table.compact()
    file_counts = {"files_before": files_before, "files_after": table.file_count()}
    return (
        table.read()
        .groupBy(table.spec.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {name: F.lit(count).cast("bigint") for name, count in file_counts.items()}
        )
    )
