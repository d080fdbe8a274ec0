"""Streaming query execution: source, start position, trigger and checkpointing."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardwatch.session import DECODING_CONFIG, by_default
from wardwatch.sources.datasets import MESSAGES, Dataset
from wardwatch.sources.tables import format_batch_label
from wardwatch.sources.topics import FolderTopic, StartPosition, StreamSource

log = logging.getLogger(__name__)

LIVE_INTERVAL = "5 seconds"

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Subscription:
    """A streaming source with its start position and trigger interval.

    If `interval` is set, the job runs on a processing-time trigger until stopped; otherwise it
    processes all available data and exits. `start` only applies to a job's first run.
    """

    source: StreamSource
    start: StartPosition = "earliest"
    interval: str | None = None

    @classmethod
    def live(cls, source: StreamSource) -> Subscription:
        """Create a subscription that skips the backlog and consumes new data as it arrives."""
        return cls(source, "latest", LIVE_INTERVAL)

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, of: Dataset = MESSAGES
    ) -> Subscription:
        """Create a subscription that replays a stored dataset in full."""
        return cls(FolderTopic(spark, of.path(data_dir), of))

    def run(
        self, transform: Transform, write_batch: BatchWriter, checkpoint: str
    ) -> None:
        """Pass each transformed micro-batch to `write_batch`, resuming from `checkpoint`.

        `write_batch` also receives a batch label. The label is stable when a batch is replayed
        after a crash, and differs between checkpoints because it includes the query ID that Spark
        stores in each one.
        """
        spark = self.source.spark

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch, format_batch_label(query_id, batch_id))
            log.info("Wrote batch %d of the stream at %s.", batch_id, checkpoint)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            transform(self.source.read_stream(self.start, checkpoint))
            .writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with by_default(spark, DECODING_CONFIG):
            query = writer.start()
        try:
            self.attend(query)
        finally:
            query.stop()

    def attend(self, query: StreamingQuery) -> None:
        """Block until the query terminates. `run` stops the query as soon as this returns."""
        query.awaitTermination()
