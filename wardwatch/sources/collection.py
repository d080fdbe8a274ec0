"""Vector collections of points (id, embedding, payload), compared by cosine similarity."""

import json
import logging
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.narrative import PAYLOAD_TYPE
from wardwatch.functions.vectors import DIMENSIONS
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import TableSpec

log = logging.getLogger(__name__)

# Placeholder for vectors whose encoder was not specified.
UNKNOWN_ENCODER = "unknown"

POINTS_PER_REQUEST = 256
REQUEST_TIMEOUT_SECONDS = 60

Transport = Callable[[str, str, str | None], dict]


class PointSink(Protocol):
    """A sink that upserts points by `point_id` and records the encoder on the first write."""

    def upsert(self, points: DataFrame, encoder: str, label: str | None = None) -> None:
        """Upsert `points`, which must have unique ids and embeddings produced by `encoder`.

        The sink may skip the write if it has already seen this batch `label`.
        """


def _check_encoder(collection: str, stored: str | None, incoming: str) -> None:
    if stored == UNKNOWN_ENCODER != incoming:
        log.warning(
            "%s has vectors of unknown origin that may not fit %s.",
            collection,
            incoming,
        )
    elif stored not in (None, incoming):
        raise ValueError(
            f"{collection} holds vectors of the encoder {stored}, not of {incoming}"
        )


def _validate_embedding_size(points: DataFrame) -> DataFrame:
    error_message = F.lit(f"the collection takes vectors of {DIMENSIONS} dimensions")
    valid_embedding = F.when(F.size("embedding") == DIMENSIONS, F.col("embedding"))
    return points.withColumn(
        "embedding", valid_embedding.otherwise(F.raise_error(error_message))
    )


def collection_spec(name: str, id_type: str = "bigint") -> TableSpec:
    """Build a collection's spec. `upsert_no` is the queued write that last set a point, if any."""
    return TableSpec(
        name,
        f"point_id {id_type}, upsert_no bigint, embedding array<float>, payload {PAYLOAD_TYPE}",
        key=("point_id",),
        properties={"vector.dimensions": str(DIMENSIONS), "vector.distance": "cosine"},
    )


def set_collection_alias(lakehouse: Lakehouse, name: str, target: str) -> None:
    """Make `name` an alias for the `target` collection."""
    if lakehouse.note(f"{name}.successor") != target:
        lakehouse.make_note(f"{name}.successor", target)


def resolve_collection_alias(lakehouse: Lakehouse, name: str) -> str:
    """Resolve `name` to the active collection, following aliases set by encoder migrations."""
    while target := lakehouse.note(f"{name}.successor"):
        name = target
    return name


class Collection:
    """A collection backed by a lakehouse table, created if it does not exist."""

    def __init__(self, lakehouse: Lakehouse, spec: TableSpec):
        self.name = spec.name
        self._lakehouse = lakehouse
        self._table = lakehouse.keyed_table(spec)

    @property
    def encoder(self) -> str | None:
        """The name of the encoder that produced the vectors; `None` before the first write."""
        return self._lakehouse.note(f"{self.name}.encoder")

    def read(self) -> DataFrame:
        return self._table.read_wide()

    def read_for(self, encoder: str) -> DataFrame:
        """Read points to compare with vectors from `encoder`, raising on an encoder mismatch."""
        _check_encoder(self.name, self.encoder, encoder)
        return self.read()

    def read_without_vectors(self) -> DataFrame:
        return self._table.read().drop("embedding")

    def upsert(self, points: DataFrame, encoder: str, label: str | None = None) -> None:
        """Upsert `points`. Any vector with the wrong dimensions fails the whole write."""
        self.adopt(_validate_embedding_size(points), encoder, label)

    def adopt(
        self,
        points: DataFrame,
        encoder: str = UNKNOWN_ENCODER,
        label: str | None = None,
    ) -> None:
        """Import points from an existing collection without validating their dimensions."""
        if self.encoder is None:
            self._lakehouse.make_note(f"{self.name}.encoder", encoder)
        _check_encoder(self.name, self.encoder, encoder)
        if "upsert_no" not in points.columns:
            points = points.withColumn("upsert_no", F.lit(None).cast("bigint"))
        self._table.upsert(points, label)

    def delete(self, condition: Column) -> None:
        """Delete points whose id and payload match `condition`. `compact` reclaims the space."""
        self._table.withdraw(self.read_without_vectors().filter(condition))

    def compact(self) -> None:
        self._table.compact()


def send_json(method: str, url: str, body: str | None) -> dict:
    """Send a JSON HTTP request, raising on an error status so that Spark retries the task."""
    headers = {"Content-Type": "application/json"}
    request = urllib.request.Request(
        url, body and body.encode(), headers, method=method
    )
    with urllib.request.urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return json.load(response)


class RemoteCollection:
    """A collection accessed through a Qdrant-compatible REST API, created if it does not exist."""

    def __init__(self, url: str, name: str, send: Transport = send_json):
        self._url = f"{url.rstrip('/')}/collections/{name}"
        self._send = send
        if not send("GET", f"{self._url}/exists", None)["result"]["exists"]:
            config = {"vectors": {"size": DIMENSIONS, "distance": "Cosine"}}
            send("PUT", self._url, json.dumps(config))

    def upsert(self, points: DataFrame, encoder: str, label: str | None = None) -> None:
        """Upsert `points` directly from the executors. Task retries are idempotent."""
        config = self._send("GET", self._url, None)["result"].get("config", {})
        stored_encoder = (config.get("metadata") or {}).get("encoder")
        _check_encoder(self._url, stored_encoder, encoder)
        if stored_encoder is None:
            self._send(
                "PATCH", self._url, json.dumps({"metadata": {"encoder": encoder}})
            )
        url = f"{self._url}/points?wait=true"
        send = self._send

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), POINTS_PER_REQUEST):
                    chunk = batch["point"].slice(start, POINTS_PER_REQUEST).to_pylist()
                    send("PUT", url, f'{{"points":[{",".join(chunk)}]}}')
                yield pa.record_batch({"sent": [len(batch)]})

        point = F.expr("struct(point_id AS id, embedding AS vector, payload)")
        point_json = F.to_json(point, {"ignoreNullFields": "false"}).alias("point")
        _validate_embedding_size(points).select(point_json).mapInArrow(
            send_batches, "sent bigint"
        ).count()
