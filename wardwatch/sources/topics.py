"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both expose `log_offset`, `partition_no`, `logged_at`, `patient_key` and `raw_value`.
"""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.sources.connectors import KAFKA, Connector, connectors_for_paths
from wardwatch.sources.datasets import MESSAGES, Dataset
from wardwatch.sources.files import FileCounter, Location, write_parquet

StartPosition = Literal["earliest", "latest"]

# Per-core micro-batch size limit when processing a backlog of files.
BATCH_BYTES_PER_CORE = 256 << 20

# Messages are sorted and encoded in time slices so that one key can be spread across tasks.
_SLICE_SECONDS = 600
_MESSAGES_PER_BUNDLE = 1000

_RUN_HEADER = "publishing-run"
_CLOCK_SKEW_MS = 300_000


@dataclass(frozen=True)
class Run:
    """Identifies a publishing run so that its messages can be read back from the topic."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_ms: int = field(default_factory=lambda: time.time_ns() // 1_000_000)


class StreamSource(Protocol):
    """A source that a streaming job can subscribe to."""

    spark: SparkSession

    def read_stream(
        self, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        """Return a streaming DataFrame. Checkpointed progress overrides `start_position`."""


class Topic(StreamSource, Protocol):
    """A partitioned message log keyed by patient."""

    name: str
    connectors: Sequence[Connector]

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_run(self, run: Run) -> DataFrame:
        """Read the messages published by `run`."""

    def publish(
        self, df: DataFrame, value: Column, order_by: Sequence[str], run: Run
    ) -> int:
        """Publish `value` for each row, keyed by `patient_key`, and return the count once delivered.

        Each patient's messages go to a single partition, sorted by `order_by`. The first sort
        column must be a timestamp.
        """


def _time_slice(order_by: Sequence[str]) -> Column:
    """Return the time slice index. Null timestamps sort first, consistent with `order_by`."""
    return F.coalesce(
        F.floor(F.col(order_by[0]).cast("bigint") / _SLICE_SECONDS), F.lit(-(1 << 62))
    )


def batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int]:
    """Return file source options that cap micro-batches by `max_files` or by cluster size."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def skip_backlog(stream_df: DataFrame, checkpoint_path: str) -> None:
    """Create a checkpoint that marks a file stream's existing files as processed.

    The files are not read. The checkpoint is published with a single rename, so an interrupted
    first run leaves no partial checkpoint. An existing checkpoint is left unchanged.
    """
    checkpoint_dir = Location(stream_df.sparkSession, checkpoint_path)
    if checkpoint_dir.exists():
        return
    staging_dir = checkpoint_dir.parent / f"{checkpoint_dir.name}-{uuid.uuid4().hex}"
    writer = stream_df.writeStream.foreachBatch(lambda batch_df, batch_id: None)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(staging_dir)
    ).awaitTermination()
    staging_dir.move_to(checkpoint_dir)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory or single file with the schema of `dataset`."""

    spark: SparkSession
    path: str
    dataset: Dataset = MESSAGES
    partitions: int = 64
    max_files_per_batch: int | None = None

    @property
    def name(self) -> str:
        return self.path

    @property
    def connectors(self) -> list[Connector]:
        return connectors_for_paths(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.dataset.schema).parquet(self.path)

    def read_run(self, run: Run) -> DataFrame:
        reader = self.spark.read.schema(self.dataset.schema)
        return reader.parquet(self.path, pathGlobFilter=f"{run.id}-*")

    def read_stream(
        self, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        source = Location(self.spark, self.path)
        # The streaming file source only accepts a single file as a glob pattern.
        path = f"{source.parent}/{{{source.name}}}" if source.is_file() else self.path
        limit_options = batch_limit_options(self.spark, self.max_files_per_batch)
        stream_df = (
            self.spark.readStream.schema(self.dataset.schema)
            .options(**limit_options)
            .parquet(path)
        )
        if start_position == "latest":
            skip_backlog(stream_df, checkpoint_path)
        return stream_df

    def publish(
        self, df: DataFrame, value: Column, order_by: Sequence[str], run: Run
    ) -> int:
        """Publish messages ordered by offset, so multiple tasks can write one patient's partition.

        End offsets are saved before the files are published, so the topic is not rescanned and a
        crash leaves at most an offset gap. Concurrent publishers are not supported.
        """
        topic_dir = Location(self.spark, self.path).make_folder()
        run_counter = FileCounter(topic_dir / "_runs")
        staging_dir = topic_dir / f"_{uuid.uuid4().hex}"
        start_offsets = self._end_offsets(topic_dir, run_counter.value())
        try:
            write_parquet(
                self._as_messages(df, value, order_by, start_offsets), staging_dir
            )
            files = staging_dir.glob("*.parquet")
            end_offsets = start_offsets | self._scan_end_offsets(files)
            run_counter.advance()
            (topic_dir / "_ends" / str(run_counter.value())).write_text(
                json.dumps(list(end_offsets.items()))
            )
            for file in files:
                file.move_to(topic_dir / f"{run.id}-{file.name}")
        finally:
            staging_dir.remove()
        return sum(end_offsets.values()) - sum(start_offsets.values())

    def _as_messages(
        self,
        df: DataFrame,
        value: Column,
        order_by: Sequence[str],
        start_offsets: Mapping[int, int],
    ) -> DataFrame:
        """Assign per-partition offsets from cumulative slice counts and row numbers in each slice."""
        partition_no = F.pmod(F.xxhash64("patient_key"), F.lit(self.partitions))
        sliced_df = df.withColumns(
            {"partition_no": partition_no, "slice": _time_slice(order_by)}
        )
        slice_keys = ["partition_no", "slice"]
        offsets_sql = ", ".join(
            f"{start_offsets.get(partition, 0)}L"
            for partition in range(self.partitions)
        )
        running_count = F.sum("count").over(
            Window.partitionBy("partition_no").orderBy("slice")
        )
        first_offset = (
            F.expr(f"array({offsets_sql})[int(partition_no)]")
            + running_count
            - F.col("count")
        )
        slice_offsets_df = (
            sliced_df.groupBy(slice_keys)
            .count()
            .select(*slice_keys, first_offset.alias("first_offset"))
        )
        position = (
            F.row_number().over(Window.partitionBy(slice_keys).orderBy(*order_by)) - 1
        )
        # Encoding makes rows ten times larger, so set the partition count to prevent AQE coalescing.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            sliced_df.repartition(num_partitions, *slice_keys)
            .withColumn("position", position)
            .join(slice_offsets_df, slice_keys)
            .select(
                (F.col("first_offset") + F.col("position")).alias("log_offset"),
                "partition_no",
                F.current_timestamp().alias("logged_at"),
                "patient_key",
                value.cast("binary").alias("raw_value"),
            )
        )

    def _end_offsets(self, topic_dir: Location, run_count: int) -> dict[int, int]:
        """Load the latest saved end offsets. An externally populated topic needs a one-time scan."""
        for run_number in range(run_count, 0, -1):
            if (offsets_file := topic_dir / "_ends" / str(run_number)).exists():
                return dict(json.loads(offsets_file.read_text()))
        return self._scan_end_offsets(topic_dir.glob("*.parquet"))

    def _scan_end_offsets(self, files: Sequence[Location]) -> dict[int, int]:
        if not files:
            return {}
        messages_df = self.spark.read.schema(self.dataset.schema).parquet(
            *map(str, files)
        )
        return dict(
            messages_df.groupBy("partition_no").agg(F.max("log_offset") + 1).collect()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the message schema used by the jobs."""
    return records_df.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").cast("string").alias("patient_key"),
        F.col("value").alias("raw_value"),
    )


def to_kafka_records(
    df: DataFrame, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Build key-value records for Spark's Kafka sink.

    Kafka only guarantees ordering per producer, so one task sends all of a patient's messages.
    Upstream tasks sort, encode and bundle them in parallel. Null-key messages need no ordering.
    """
    slice_window = Window.partitionBy("patient_key", "slice").orderBy(*order_by)
    bundle_id = F.floor(F.col("position") / _MESSAGES_PER_BUNDLE).alias("bundle")
    return (
        df.withColumn("slice", _time_slice(order_by))
        .withColumn("position", F.row_number().over(slice_window))
        .groupBy("patient_key", "slice", bundle_id)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", value.alias("value")))
            ).alias("held")
        )
        .repartition("patient_key", F.when(F.isnull("patient_key"), F.col("slice")))
        .sortWithinPartitions("slice", "bundle")
        .select(
            F.col("patient_key").alias("key"), F.explode("held.value").alias("value")
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector unchanged, for example `kafka.security.protocol`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_messages_per_core: int = 1_000_000

    connectors = (KAFKA,)

    def source_options(self, start_position: StartPosition) -> dict[str, object]:
        """Return Kafka source options. `minPartitions` splits skewed partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.options,
        }

    def sink_options(self) -> dict[str, object]:
        """Return Kafka sink options. Idempotence stops producer retries reordering or duplicating."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def read(self) -> DataFrame:
        options = self.source_options("earliest")
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_stream(
        self, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        max_offsets = (
            self.batch_messages_per_core * self.spark.sparkContext.defaultParallelism
        )
        options = {
            "maxOffsetsPerTrigger": max_offsets,
            **self.source_options(start_position),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read_run(self, run: Run) -> DataFrame:
        options = self.source_options("earliest") | {
            "startingTimestamp": run.started_ms - _CLOCK_SKEW_MS,
            "startingOffsetsByTimestampStrategy": "latest",
            "includeHeaders": True,
        }
        recent_df = self.spark.read.format("kafka").options(**options).load()
        return from_kafka_records(
            recent_df.filter(F.array_contains("headers", _run_header(run)))
        )

    def publish(
        self, df: DataFrame, value: Column, order_by: Sequence[str], run: Run
    ) -> int:
        observation = Observation()
        (
            to_kafka_records(df, value, order_by)
            .withColumn("headers", F.array(_run_header(run)))
            .observe(observation, F.count("*").alias("messages"))
            .write.format("kafka")
            .options(**self.sink_options())
            .mode("append")
            .save()
        )
        return observation.get["messages"]


def _run_header(run: Run) -> Column:
    return F.struct(
        F.lit(_RUN_HEADER).alias("key"), F.lit(run.id.encode()).alias("value")
    )
