"""Semantic search that embeds anomaly sentences and free-text questions with the same model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.encoders import Encoder, get_configured_encoder, embed
from wardwatch.plans.retrieval import DEFAULT_TOP_K, find_similar
from wardwatch.plans.vectorize import distinct_payloads, with_embeddings
from wardwatch.sources.datasets import SEARCH_REQUESTS, STORED_ANOMALIES


def embed_anomalies(anomalies: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed one point per distinct anomaly, deduplicating first to avoid redundant inference."""
    return with_embeddings(distinct_payloads(anomalies), encoder, anomalies.count())


def answer_questions(
    requests: DataFrame, points: DataFrame, encoder: Encoder, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `top_k` nearest points for each non-blank question.

    `points` must have been embedded with the same `encoder`.
    """
    questions = requests.filter(F.col("question").rlike(r"\S")).select(
        "request_id", "question"
    )
    probes = questions.withColumn("embedding", embed("question", encoder))
    hits = find_similar(
        probes, points.select("point_id", "embedding", "payload"), top_k
    )
    return questions.join(hits, "request_id")


def embed_with_pretrained_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each stored anomaly's sentence in 384 dimensions; `encoder` holds the model name."""
    encoder = get_configured_encoder(spark)
    return embed_anomalies(STORED_ANOMALIES.read(spark, data_dir), encoder).select(
        "point_id",
        "embedding",
        "payload.*",
        "copies",
        F.lit(encoder.name).alias("encoder"),
    )


def search_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar anomalies per saved question; `encoder` holds the model name."""
    encoder = get_configured_encoder(spark)
    points = embed_anomalies(STORED_ANOMALIES.read(spark, data_dir), encoder)
    results = answer_questions(SEARCH_REQUESTS.read(spark, data_dir), points, encoder)
    return results.withColumn("encoder", F.lit(encoder.name))
