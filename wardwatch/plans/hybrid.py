"""Hybrid search that fuses BM25 keyword search with semantic vector search."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.operators.similarity import TopK, search
from wardwatch.plans.retrieval import DEFAULT_TOP_K, as_search_results, as_probes
from wardwatch.sources.datasets import POINTS, SEARCH_REQUESTS
from wardwatch.sources.scratch import materialize

# BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Each ranking returns up to RANKING_DEPTH points; a rank adds 1 / (RRF_K + rank) to the score.
RANKING_DEPTH = 50
RRF_K = 60


def _tokenize(text_col: str) -> Column:
    tokens = F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list, rank_col: str, n: int
) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).filter(F.col(rank_col) <= n)


def _build_term_profiles(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Build each matching point's `profile` of BM25 inputs: document length and matched terms."""
    return (
        docs.select(
            "point_id",
            F.size("terms").alias("length"),
            F.explode("terms").alias("term"),
        )
        .join(query_terms, "term", "left_semi")
        .groupBy("point_id", "length")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .select("point_id", F.struct("length", "terms").alias("profile"))
    )


def rank_by_bm25(
    requests: DataFrame, points: DataFrame, top_k: int = RANKING_DEPTH
) -> DataFrame:
    """Rank each request's top points by BM25 as `word_rank`, breaking ties by lowest point ID.

    Templated sentences share most terms, so nearly every point matches nearly every query. Points
    with the same profile have the same score, so only distinct profiles are scored.
    """
    query_terms = materialize(
        requests.select(
            "request_id",
            F.explode(F.array_distinct(_tokenize("question"))).alias("term"),
        )
    )
    docs = points.select(
        "point_id", F.explode(F.array(_tokenize("payload.context"))).alias("terms")
    )
    docs = docs.filter(F.size("terms") > 0)
    doc_count, avg_doc_length = docs.agg(F.count("*"), F.avg(F.size("terms"))).first()
    profiles = materialize(_build_term_profiles(docs, query_terms))

    term = F.explode(F.array_distinct("profile.terms")).alias("term")
    doc_freq = F.count("*")
    idf = F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    query_idf = materialize(
        query_terms.join(profiles.select(term).groupBy("term").agg(idf), "term")
    )
    distinct_profiles = materialize(
        _top_n_per_group(profiles, "profile", ["point_id"], "place", top_k)
        .groupBy("profile")
        .agg(
            F.min("point_id").alias("leader"),
            F.collect_list("point_id").alias("point_ids"),
        )
    )

    term_freq = F.size("profile.terms") - F.size(
        F.array_remove("profile.terms", F.col("term"))
    )
    length_norm = K1 * (1 - B + B * F.col("profile.length") / F.lit(avg_doc_length))
    scores = (
        distinct_profiles.select("leader", "profile", term)
        .select(
            "leader",
            "term",
            (term_freq * (K1 + 1) / (term_freq + length_norm)).alias("weight"),
        )
        .join(query_idf, "term")
        .groupBy("request_id", "leader")
        .agg(F.round(F.sum(F.col("idf") * F.col("weight")), 6).alias("score"))
    )
    candidates = (
        _top_n_per_group(
            scores, "request_id", [F.desc("score"), "leader"], "place", top_k
        )
        .join(distinct_profiles, "leader")
        .select("request_id", "score", F.explode("point_ids").alias("point_id"))
    )
    ranked = _top_n_per_group(
        candidates, "request_id", [F.desc("score"), "point_id"], "word_rank", top_k
    )
    return ranked.drop("score")


def hybrid_search(
    requests: DataFrame,
    points: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    depth: int = RANKING_DEPTH,
) -> DataFrame:
    """Return top points per request by reciprocal rank fusion of `word_rank` and `vector_rank`."""
    nearest = search(
        as_probes(requests), points.select("point_id", "embedding"), TopK(depth)
    )
    vector_hits = (
        as_search_results(nearest)
        .withColumnRenamed("hit_no", "vector_rank")
        .drop("score")
    )
    rank_cols = ["word_rank", "vector_rank"]
    score = sum(F.zeroifnull(1.0 / (RRF_K + F.col(rank_col))) for rank_col in rank_cols)
    fused = (
        rank_by_bm25(requests, points, depth)
        .unionByName(vector_hits, allowMissingColumns=True)
        .groupBy("request_id", "point_id")
        .agg(*(F.max(rank_col).alias(rank_col) for rank_col in rank_cols))
        .withColumn("score", score)
    )
    hits = _top_n_per_group(
        fused, "request_id", [F.round("score", 12).desc(), "point_id"], "hit_no", top_k
    )
    return hits.select("request_id", "hit_no", "point_id", *rank_cols, "score")


def hybrid_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten anomalies for each saved search by combined keyword and vector rank."""
    return hybrid_search(
        SEARCH_REQUESTS.read(spark, data_dir), POINTS.read(spark, data_dir)
    )
