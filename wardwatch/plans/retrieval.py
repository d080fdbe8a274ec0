"""Exact nearest-neighbor search over the collection."""

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.clock import parse_utc_text
from wardwatch.functions.vectors import (
    SCORE_SCALE,
    pairwise_cosine_scores,
    to_normalized_matrix,
)
from wardwatch.operators.similarity import TopK, search
from wardwatch.sources.datasets import POINTS, SEARCH_REQUESTS

DEFAULT_TOP_K = 10
CONTEXT_PASSAGES = 5
MMR_TOP_K = 5
MMR_CANDIDATES = 30

# Each filter is (point field, comparison operator, request field).
_PAYLOAD_FILTERS = [
    ("anomaly_type", operator.eq, "anomaly_type"),
    ("metric_value", operator.ge, "min_value"),
    ("metric_value", operator.le, "max_value"),
    ("time", operator.ge, "from_time"),
    ("time", operator.lt, "to_time"),
]


def as_probes(requests: DataFrame, *columns) -> DataFrame:
    """Convert search requests to the probe schema that `search` expects."""
    return requests.select(F.col("request_id").alias("probe_id"), "embedding", *columns)


def as_search_results(hits: DataFrame, *columns) -> DataFrame:
    """Convert ranked hits to search results keyed by `request_id`."""
    request_id = F.col("probe_id").alias("request_id")
    return hits.select(request_id, "hit_no", "point_id", "score", *columns)


def find_similar(
    requests: DataFrame, points: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `top_k` most similar points for each request, with their payloads."""
    hits = search(as_probes(requests), points, TopK(top_k), carry=["payload"])
    return as_search_results(hits, "payload.*")


def _matches_filters(probes: pa.Table, points: pa.Table) -> np.ndarray:
    """Return a boolean mask of the points that pass each probe's filters.

    A null bound disables its filter, and a null point field fails any active filter on it.
    """
    mask = np.ones((len(probes), len(points)), bool)
    for point_field, compare, probe_field in _PAYLOAD_FILTERS:
        combined = pa.concat_arrays(
            [*probes[probe_field].chunks, *points[point_field].chunks]
        )
        if not pa.types.is_integer(combined.type):
            combined = combined.dictionary_encode().indices
        bounds, values = np.split(combined.fill_null(0).to_numpy(), [len(probes)])
        has_bound, has_value = np.split(
            combined.is_valid().to_numpy(zero_copy_only=False), [len(probes)]
        )
        mask[has_bound] &= compare(values, bounds[has_bound, None]) & has_value
    return mask


def find_similar_where(
    requests: DataFrame, points: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `top_k` most similar points that match each request's payload filters.

    Filters are applied before top-k selection, so a selective search still gets all its hits.
    """
    time_bounds = [F.unix_micros(name).alias(name) for name in ("from_time", "to_time")]
    probes = as_probes(requests, "anomaly_type", "min_value", "max_value", *time_bounds)
    candidates = points.select(
        "point_id",
        "embedding",
        "payload.anomaly_type",
        "payload.metric_value",
        F.unix_micros(parse_utc_text(F.col("payload.event_time"))).alias("time"),
    )
    return as_search_results(
        search(probes, candidates, TopK(top_k, eligible=_matches_filters))
    )


def assemble_context(
    requests: DataFrame, points: DataFrame, top_k: int = CONTEXT_PASSAGES
) -> DataFrame:
    """Concatenate each request's `top_k` distinct passages into a single context block."""
    sentences = points.select("point_id", "embedding", "payload.context").dropna(
        subset=["context"]
    )
    selection = TopK(top_k, distinct_by="context")
    passages = (
        search(as_probes(requests), sentences, selection, carry=["context"])
        .groupBy(F.col("probe_id").alias("request_id"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hit_no", "point_id", "context"))
            ).alias("hits")
        )
    )
    point_ids = F.coalesce("hits.point_id", F.array())
    return requests.join(passages, "request_id", "left").select(
        "request_id",
        "question",
        F.size(point_ids).alias("passages"),
        point_ids.alias("point_ids"),
        F.concat_ws("\n", "hits.context").alias("context_block"),
    )


def find_diverse(
    requests: DataFrame,
    points: DataFrame,
    top_k: int = MMR_TOP_K,
    num_candidates: int = MMR_CANDIDATES,
) -> DataFrame:
    """Rerank each request's top candidates by maximal marginal relevance (MMR) and keep `top_k`.

    The best hit is selected first. Each later selection maximizes its score minus its highest
    similarity to any point already selected. Ties are broken by the smaller point id.
    """

    def rerank_mmr(hits: pa.Table) -> pa.Table:
        hits = hits.sort_by("point_id")
        vectors = to_normalized_matrix(hits["embedding"])
        similarity = pairwise_cosine_scores(vectors, vectors)
        relevance = np.rint(hits["score"].to_numpy() * SCORE_SCALE)
        selected = [relevance.argmax()]
        while len(selected) < min(top_k, len(hits)):
            mmr_scores = relevance - similarity[selected].max(axis=0)
            mmr_scores[selected] = -np.inf
            selected.append(mmr_scores.argmax())
        reranked = hits.select(["request_id", "point_id", "score"]).take(selected)
        return reranked.add_column(
            1, "pick_no", pa.array(range(1, len(selected) + 1), pa.int32())
        )

    vectors = points.select("point_id", "embedding")
    candidates = search(
        as_probes(requests), vectors, TopK(num_candidates), carry=["embedding"]
    )
    return (
        as_search_results(candidates, "embedding")
        .groupBy("request_id")
        .applyInArrow(
            rerank_mmr, "request_id bigint, pick_no int, point_id bigint, score double"
        )
    )


def similar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stored anomalies most similar to each saved search."""
    return find_similar(
        SEARCH_REQUESTS.read(spark, data_dir), POINTS.read(spark, data_dir)
    )


def filtered_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar anomalies matching each search's type, value and time filters."""
    return find_similar_where(
        SEARCH_REQUESTS.read(spark, data_dir), POINTS.read(spark, data_dir)
    )


def retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with up to five passages for retrieval-augmented generation (RAG)."""
    return assemble_context(
        SEARCH_REQUESTS.read(spark, data_dir), POINTS.read(spark, data_dir)
    )


def diverse_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five diverse matches per search, as templated text makes top hits near-duplicates."""
    return find_diverse(
        SEARCH_REQUESTS.read(spark, data_dir), POINTS.read(spark, data_dir)
    )
