"""Streaming jobs that index anomalies for vector search and match new points to saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.decode import detect_anomalies
from wardwatch.operators.encoders import Encoder, get_configured_encoder
from wardwatch.operators.joins import absent_from
from wardwatch.operators.similarity import ScoreThreshold, Searcher
from wardwatch.plans.retrieval import as_probes
from wardwatch.plans.vectorize import distinct_payloads, with_embeddings
from wardwatch.sources.collection import Collection, PointSink, collection_spec
from wardwatch.sources.datasets import POINT_WRITES, SEARCH_REQUESTS
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import cached
from wardwatch.sources.tables import TableSpec
from wardwatch.streaming.subscription import Subscription

LIVE_COLLECTION = collection_spec("live_anomaly_vectors", id_type="string")
MIN_MATCH_SCORE = 0.75

MATCHES = TableSpec(
    "search_matches",
    "request_id bigint, upsert_no bigint, point_id bigint, score double, context string",
)


def vectorize_stream(
    subscription: Subscription, sink: PointSink, encoder: Encoder, checkpoint: str
) -> None:
    """Embed each batch's anomalies and upsert them into `sink`.

    Point IDs are derived from content, so redeliveries overwrite points without adding duplicates.
    """

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        sink.upsert(
            with_embeddings(distinct_payloads(batch), encoder),
            encoder.name,
            batch_label,
        )

    subscription.run(detect_anomalies, write_batch, checkpoint)


def match_writes(
    writes: DataFrame, searcher: Searcher, min_score: float = MIN_MATCH_SCORE
) -> DataFrame:
    """Return distinct (saved search, point write) pairs with similarity of at least `min_score`."""
    # A point can be upserted multiple times, so use `upsert_no` as its ID during the search.
    points = writes.dropna(subset=["point_id"]).selectExpr(
        "upsert_no AS point_id", "point_id AS target", "embedding", "payload.context"
    )
    hits = searcher.search(
        points, ScoreThreshold(min_score), carry=["target", "context"]
    )
    matches = hits.selectExpr(
        "probe_id AS request_id",
        "point_id AS upsert_no",
        "target AS point_id",
        "score",
        "context",
    )
    return matches.dropDuplicates(["request_id", "upsert_no"])


def store_search_matches(
    subscription: Subscription, requests: DataFrame, lakehouse: Lakehouse
) -> DataFrame:
    """Append the matches for each batch of point writes, without duplicate notifications on retry.

    `upsert_no` is assigned in send order, so deduplication only scans stored matches within the
    batch's `upsert_no` range. `requests` is read once, at job startup.
    """
    table = lakehouse.table(MATCHES)
    searcher = Searcher(as_probes(requests))

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(match_writes(batch, searcher)) as matches:
            min_upsert_no, max_upsert_no = matches.agg(
                F.min("upsert_no"), F.max("upsert_no")
            ).first()
            existing = table.read().filter(
                F.col("upsert_no").between(min_upsert_no, max_upsert_no)
            )
            table.append(
                absent_from(matches, existing, ["request_id", "upsert_no"]), batch_label
            )

    subscription.run(lambda df: df, write_batch, lakehouse.checkpoint(MATCHES))
    return table.read()


def stream_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic into the vector collection and return its points."""
    subscription = Subscription.replay(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    collection = Collection(lakehouse, LIVE_COLLECTION)
    checkpoint = lakehouse.checkpoint(LIVE_COLLECTION)
    vectorize_stream(
        subscription, collection, get_configured_encoder(spark), checkpoint
    )
    return collection.read().select("point_id", "embedding", "payload.*")


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending point writes and return the saved-search notifications they trigger."""
    subscription = Subscription.replay(spark, data_dir, of=POINT_WRITES)
    return store_search_matches(
        subscription, SEARCH_REQUESTS.read(spark, data_dir), Lakehouse.scratch(spark)
    )
