"""Embed the anomaly table into the vector collection and keep the two in sync."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.narrative import (
    PAYLOAD_KEY_FIELDS,
    PAYLOAD_TYPE,
    content_id,
    payload,
)
from wardwatch.functions.vectors import invalid_vector_reason
from wardwatch.functions.vitals import per_channel
from wardwatch.operators.decode import FIELDS
from wardwatch.operators.encoders import Encoder, get_configured_encoder, embed
from wardwatch.operators.joins import absent_from
from wardwatch.operators.numbering import add_row_index
from wardwatch.sources.collection import (
    UNKNOWN_ENCODER,
    Collection,
    PointSink,
    collection_spec,
)
from wardwatch.sources.datasets import POINT_WRITES, POINTS, STORED_ANOMALIES
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import TableSpec

log = logging.getLogger(__name__)

COLLECTION = collection_spec("anomaly_vectors")
PAYLOADS = TableSpec(
    "point_payloads",
    f"point_id string, payload {PAYLOAD_TYPE}, copies bigint",
    key=("point_id",),
)
REJECTED_WRITES = TableSpec(
    "rejected_point_writes", f"{POINT_WRITES.schema}, reason string", key=("upsert_no",)
)

POINTS_PER_TASK = 100_000

# Sequential ids stay below this limit, so they can grow alongside ids from other sources.
_SEQUENTIAL_ID_LIMIT = 1 << 62


def with_embeddings(
    points: DataFrame, encoder: Encoder, row_count: int = 0
) -> DataFrame:
    """Add an `embedding` column computed from each point's `payload.context`.

    Embedding makes rows about 100x larger, so they are first repartitioned across all cores,
    or into more partitions if `row_count` requires it.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    repartitioned = points.repartition(
        max(cores, math.ceil(row_count / POINTS_PER_TASK)), "point_id"
    )
    return repartitioned.withColumn("embedding", embed("payload.context", encoder))


def distinct_payloads(anomalies: DataFrame) -> DataFrame:
    """Deduplicate anomalies into a content-based `point_id`, a `payload` and a `copies` count."""
    return (
        anomalies.groupBy(FIELDS)
        .agg(F.count("*").alias("copies"))
        .select(content_id().alias("point_id"), payload().alias("payload"), "copies")
    )


def _upsert_with_sequential_ids(
    anomalies: DataFrame, first_id: int, sink: PointSink, encoder: Encoder
) -> int:
    """Embed and upsert `anomalies` with sequential ids from `first_id`; return the row count."""
    indexed, row_count = add_row_index(anomalies.select(FIELDS), "position")
    if row_count:
        point_id = (F.col("position") + first_id).alias("point_id")
        points = indexed.select(point_id, payload().alias("payload"))
        sink.upsert(with_embeddings(points, encoder, row_count), encoder.name)
    return row_count


def load_collection(
    spark: SparkSession, table: str, sink: PointSink, encoder: Encoder
) -> int:
    """Upsert one point per row of the catalog `table`, with ids from 1, and return the count.

    If the table is missing or empty, log a warning and write nothing. Other errors propagate.
    """
    if not spark.catalog.tableExists(table):
        log.warning("There is no table %s, so no point was written.", table)
        return 0
    row_count = _upsert_with_sequential_ids(spark.table(table), 1, sink, encoder)
    if row_count:
        log.info(
            "Vectorized %d anomalies of %s with %s.", row_count, table, encoder.name
        )
    else:
        log.warning("The table %s is empty, so no point was written.", table)
    return row_count


def add_missing_points(
    anomalies: DataFrame, collection: Collection, encoder: Encoder
) -> DataFrame:
    """Embed only the anomalies that have no matching payload yet, and return the added points.

    Missing anomalies are derived from the collection itself, so a rerun resumes a partial load.
    """
    existing = collection.read_without_vectors()
    sequential_id = F.when(
        F.col("point_id").between(0, _SEQUENTIAL_ID_LIMIT), F.col("point_id")
    )
    first_id = (existing.agg(F.max(sequential_id)).first()[0] or 0) + 1

    def build_join_key(col: Column) -> Column:
        return F.struct(*(col[name].alias(name) for name in PAYLOAD_KEY_FIELDS)).alias(
            "identity"
        )

    # Payloads store only the anomaly type, so normalize each type's codes before deduplicating.
    normalized = anomalies.withColumn(
        "loinc_code", per_channel(lambda channel: channel.loinc_code)
    )
    expected = (
        normalized.select(FIELDS).distinct().select("*", build_join_key(payload()))
    )
    missing = absent_from(
        expected, existing.select(build_join_key(F.col("payload"))), ["identity"]
    )
    row_count = _upsert_with_sequential_ids(missing, first_id, collection, encoder)
    return collection.read().filter(
        F.col("point_id").between(first_id, first_id + row_count - 1)
    )


def store_payloads(anomalies: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Upsert payloads by content-based id, which stays stable as the anomaly table grows."""
    table = lakehouse.keyed_table(PAYLOADS)
    table.upsert(distinct_payloads(anomalies))
    return table.read()


def apply_writes(
    writes: DataFrame,
    collection: Collection,
    lakehouse: Lakehouse,
    encoder: str = UNKNOWN_ENCODER,
) -> None:
    """Upsert the latest valid queued write for each point, with vectors produced by `encoder`.

    Invalid writes go to a reject table with the reason. A write no newer than the point's last
    applied write is skipped, so the queue can be replayed or applied out of order.
    """
    reason = invalid_vector_reason(F.col("embedding"))
    validated = writes.withColumn(
        "reason", F.when(F.isnull("point_id"), "no_id").otherwise(reason)
    )
    rejected = validated.filter(F.isnotnull("reason")).dropDuplicates(["upsert_no"])
    lakehouse.keyed_table(REJECTED_WRITES).upsert(rejected)

    applied = collection.read_without_vectors().select(
        "point_id", F.col("upsert_no").alias("applied_no")
    )
    row_number = F.row_number().over(
        Window.partitionBy("point_id").orderBy(F.desc("upsert_no"))
    )
    latest = (
        validated.filter(F.isnull("reason"))
        .withColumn("age", row_number)
        .filter("age = 1")
        .join(applied.dropna(), "point_id", "left")
        .filter(F.isnull("applied_no") | (F.col("upsert_no") > F.col("applied_no")))
    )
    collection.upsert(latest, encoder)


def reconcile(anomalies: DataFrame, points: DataFrame) -> DataFrame:
    """Compare row and point counts per anomaly, flagging each as missing, orphan, surplus or ok."""
    stored = anomalies.select(payload().alias("payload"))
    stored_count = F.col("stored_rows")
    point_count = F.col("points")
    finding = (
        F.when(point_count == 0, "missing")
        .when(stored_count == 0, "orphan")
        .when(point_count > stored_count, "surplus")
        .otherwise("ok")
    )
    return (
        stored.unionByName(
            points.select("payload", "point_id"), allowMissingColumns=True
        )
        .groupBy([F.col("payload")[name].alias(name) for name in PAYLOAD_KEY_FIELDS])
        .agg(
            F.count_if(F.isnull("point_id")).alias("stored_rows"),
            F.count("point_id").alias("points"),
            F.min("point_id").alias("first_point_id"),
        )
        .withColumn("finding", finding)
    )


def create_seeded_collection(lakehouse: Lakehouse, data_dir: str) -> Collection:
    """Create a collection in `lakehouse`, seeded with the points from `data_dir`."""
    collection = Collection(lakehouse, COLLECTION)
    collection.adopt(POINTS.read(lakehouse.spark, data_dir))
    return collection


def anomalies_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new collection with a sentence, embedding and payload for every stored anomaly."""
    lakehouse = Lakehouse.scratch(spark)
    collection = Collection(lakehouse, COLLECTION)
    table = lakehouse.mount(STORED_ANOMALIES, data_dir)
    load_collection(spark, table, collection, get_configured_encoder(spark))
    return collection.read().select("point_id", "embedding", "payload.*")


def vectorize_new_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new anomalies into a copy of the collection; return the added points."""
    collection = create_seeded_collection(Lakehouse.scratch(spark), data_dir)
    anomalies = STORED_ANOMALIES.read(spark, data_dir)
    added = add_missing_points(anomalies, collection, get_configured_encoder(spark))
    return added.select("point_id", "embedding", "payload.*")


def stable_point_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct anomaly's payload with a deterministic, content-based id."""
    stored = store_payloads(
        STORED_ANOMALIES.read(spark, data_dir), Lakehouse.scratch(spark)
    )
    return stored.select("point_id", "payload.*", "copies")


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued writes to a copy of the collection and return its points."""
    lakehouse = Lakehouse.scratch(spark)
    collection = create_seeded_collection(lakehouse, data_dir)
    apply_writes(POINT_WRITES.read(spark, data_dir), collection, lakehouse)
    return collection.read().select("point_id", "upsert_no", "embedding", "payload.*")


def reconcile_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the collection with the anomaly table to find missing, orphan or surplus points."""
    return reconcile(
        STORED_ANOMALIES.read(spark, data_dir), POINTS.read(spark, data_dir)
    )
