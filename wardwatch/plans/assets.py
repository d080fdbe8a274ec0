"""Scheduled incremental refresh of raw messages, anomalies and points, with lineage tracking.

Every stored row is tagged with the number of the run that added it. Each asset reads the upstream
rows added since its own last successful run, so a failed asset catches up in the next run.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardwatch.operators.decode import FIELD_TYPES, detect_anomalies
from wardwatch.operators.encoders import Encoder
from wardwatch.plans.vectorize import distinct_payloads, with_embeddings
from wardwatch.sources import connectors
from wardwatch.sources.collection import Collection, collection_spec
from wardwatch.sources.datasets import MESSAGES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import AppendTable, TableSpec, format_batch_label
from wardwatch.sources.topics import Topic
from wardwatch.streaming.subscription import Subscription

log = logging.getLogger(__name__)

RAW_MESSAGES = TableSpec("asset_raw_messages", f"{MESSAGES.schema}, run_no int")
ANOMALIES = TableSpec("asset_anomalies", f"{FIELD_TYPES}, run_no int")
COLLECTION = collection_spec("asset_collection", id_type="string")
LINEAGE = TableSpec(
    "asset_lineage",
    "run_no int, asset string, upstream string, outcome string, rows_read bigint,"
    " rows_added bigint, rows_total bigint, finished_at timestamp, error string",
)

# Takes the last run number whose upstream rows were consumed; returns (rows read, total rows).
AssetUpdate = Callable[[int], tuple[int, int]]


class _Run:
    """A refresh run. Resumes the previous run if it stopped before every asset was recorded."""

    def __init__(
        self,
        topic: Topic,
        lakehouse: Lakehouse,
        collection: Collection,
        encoder: Encoder,
    ):
        self._topic = topic
        self._points = collection
        self._encoder = encoder
        self._checkpoint = lakehouse.checkpoint(RAW_MESSAGES)
        self._raw = lakehouse.table(RAW_MESSAGES)
        self._anomalies = lakehouse.table(ANOMALIES)
        self.lineage = lakehouse.table(LINEAGE)
        for table in (self._raw, self._anomalies, self.lineage):
            table.complete_appends()
        states = (
            self.lineage.read()
            .groupBy("asset")
            .agg(
                F.max("run_no").alias("recorded"),
                F.max(
                    F.when(F.col("outcome") != "failed", F.col("run_no")).otherwise(0)
                ).alias("done"),
                F.max_by("rows_total", "run_no").alias("total"),
            )
        )
        self._states = {state.asset: state for state in states.collect()}
        self._number = self._state("collection").recorded + 1

    def refresh(self) -> None:
        self._refresh("raw_messages", "topic", self._update_raw_messages)
        self._refresh("anomalies", "raw_messages", self._update_anomalies)
        self._refresh("collection", "anomalies", self._update_collection)

    def _state(self, asset: str) -> Row:
        return self._states.get(asset, Row(recorded=0, done=0, total=0))

    def _refresh(self, asset: str, upstream: str, update: AssetUpdate) -> None:
        state, error = self._state(asset), None
        if state.recorded == self._number:
            return
        try:
            rows_read, rows_total = update(state.done)
            outcome = "updated" if rows_read else "current"
        except Exception as exc:
            log.error("Run %d could not update %s: %r", self._number, asset, exc)
            rows_read, rows_total, outcome, error = 0, state.total, "failed", repr(exc)
        counts = rows_read, rows_total - state.total, rows_total
        values = (
            self._number,
            asset,
            upstream,
            outcome,
            *counts,
            F.current_timestamp(),
            error,
        )
        entry = self.lineage.spark.range(0, 1, 1, 1).select(*map(F.lit, values))
        self.lineage.append(
            entry.toDF(*LINEAGE.columns), format_batch_label(asset, self._number)
        )

    def _append(self, table: AppendTable, rows: DataFrame, label: str) -> None:
        table.append(rows.withColumn("run_no", F.lit(self._number)), label)

    def _update_raw_messages(self, last_consumed_run: int) -> tuple[int, int]:
        def write_batch(batch: DataFrame, label: str) -> None:
            self._append(self._raw, batch, label)

        Subscription(self._topic).run(
            lambda messages: messages, write_batch, self._checkpoint
        )
        return (
            self._raw.read()
            .agg(F.count_if(F.col("run_no") > last_consumed_run), F.count("*"))
            .first()
        )

    def _update_anomalies(self, last_consumed_run: int) -> tuple[int, int]:
        # A run recorded as failed may still have committed its rows.
        while last_consumed_run + 1 < self._number and self._anomalies.has_batch(
            _run_label(last_consumed_run + 1)
        ):
            last_consumed_run += 1
        new_messages = self._raw.read().filter(F.col("run_no") > last_consumed_run)
        if rows_read := new_messages.count():
            self._append(
                self._anomalies,
                detect_anomalies(new_messages),
                _run_label(self._number),
            )
        return rows_read, self._anomalies.read().count()

    def _update_collection(self, last_consumed_run: int) -> tuple[int, int]:
        new_anomalies = self._anomalies.read().filter(
            F.col("run_no") > last_consumed_run
        )
        if rows_read := new_anomalies.count():
            points = with_embeddings(
                distinct_payloads(new_anomalies), self._encoder, rows_read
            )
            self._points.upsert(points, self._encoder.name, _run_label(self._number))
        return rows_read, self._points.read_without_vectors().count()


def _run_label(run_no: int) -> str:
    return format_batch_label("run", run_no)


def refresh_assets(
    topic: Topic, lakehouse: Lakehouse, collection: Collection, encoder: Encoder
) -> DataFrame:
    """Run one refresh and return the full lineage table, with one row per run and asset.

    A failed asset is recorded with its error and does not block the others.
    """
    connectors.require_connectors(lakehouse.spark, topic.connectors)
    run = _Run(topic, lakehouse, collection, encoder)
    run.refresh()
    return run.lineage.read()
