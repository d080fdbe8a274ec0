"""Ingestion of message archives: JSON Lines files in daily `log_date=YYYY-MM-DD` partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.vitals import is_anomalous
from wardwatch.operators.decode import FIELD_TYPES, decode
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import TableSpec
from wardwatch.sources.topics import StartPosition, batch_limit_options, skip_backlog
from wardwatch.streaming.subscription import Subscription

ARCHIVED_ANOMALIES = TableSpec("archived_anomalies", f"log_date date, {FIELD_TYPES}")
CORRUPT_LINES = TableSpec(
    "corrupt_lines", "log_date date, file_name string, raw_value binary"
)


@dataclass(frozen=True)
class ArchiveSource:
    """Streaming source that reads archive lines as `log_date`, `file_name` and `raw_value`."""

    spark: SparkSession
    path: str

    def read_stream(self, start: StartPosition, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.options(**batch_limit_options(self.spark))
        lines = reader.text(self.path, recursiveFileLookup=True)
        if start == "latest":
            skip_backlog(lines, checkpoint)
        file_path = F.col("_metadata.file_path")
        return lines.select(
            F.regexp_extract(file_path, r".*/log_date=([^/]+)/", 1)
            .try_cast("date")
            .alias("log_date"),
            file_path.alias("file_name"),
            F.col("value").cast("binary").alias("raw_value"),
        )


def _filter_critical_or_corrupt(lines: DataFrame) -> DataFrame:
    is_corrupt = ~F.col("is_object")
    filtered = decode(lines).filter(is_corrupt | is_anomalous())
    return filtered.withColumn("raw_value", F.when(is_corrupt, F.col("raw_value")))


def load_archive(path: str, lakehouse: Lakehouse) -> DataFrame:
    """Incrementally load critical readings from new archive files and return the anomaly table.

    Lines that are not a single JSON object are quarantined with their source file name.
    """
    anomaly_table = lakehouse.table(ARCHIVED_ANOMALIES)
    corrupt_table = lakehouse.table(CORRUPT_LINES)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            corrupt_table.append(batch.filter(~F.col("is_object")), batch_label)
            anomaly_table.append(batch.filter("is_object"), batch_label)

    subscription = Subscription(ArchiveSource(lakehouse.spark, path))
    subscription.run(
        _filter_critical_or_corrupt,
        write_batch,
        lakehouse.checkpoint(ARCHIVED_ANOMALIES),
    )
    return anomaly_table.read()
