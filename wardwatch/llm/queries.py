"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wardwatch.llm.decontamination import find_leaks
from wardwatch.llm.extraction import extract_main_text
from wardwatch.llm.mixing import mix_sources
from wardwatch.llm.near_duplicates import find_near_duplicate_groups
from wardwatch.llm.passages import remove_repeated_passages
from wardwatch.llm.quality import QUALITY_METRICS, apply_rules
from wardwatch.llm.secrets import PATTERN_KINDS, SecretScanner, find_secrets
from wardwatch.llm.toxicity import ToxicityModel, fit_toxicity
from wardwatch.llm.warc import list_captures, read_archives, write_archives
from wardwatch.sources.scratch import create_scratch_dir


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        F.size("passages").cast("bigint").alias("n_passages"),
        "n_removed_chars",
        "passages",
        "text",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(PAGES.read(spark, data_dir))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    evaluated_df = apply_rules(DOCUMENTS.read(spark, data_dir))
    return evaluated_df.select("doc_id", *QUALITY_METRICS, "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir), shingle_words=4)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-pattern matches.

    A known-pattern span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_secrets(
        DOCUMENTS.read(spark, data_dir), SecretScanner(with_names=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the captures."""
    archive_dir = str(create_scratch_dir(spark) / "archives")
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    return list_captures(read_archives(spark, archive_dir))


def _is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_holdout())
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    scored_df = toxicity_model(spark, data_dir).score(DOCUMENTS.read(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and max item coverage."""
    docs = DOCUMENTS.read(spark, data_dir)
    item_ids = F.sort_array(F.collect_set("item_id")).cast("array<string>")
    leaks_df = (
        find_leaks(docs, BENCHMARK.read(spark, data_dir))
        .groupBy(F.col("doc_id").alias("leaking_id"))
        .agg(
            F.count("*").alias("n_items"),
            F.array_join(item_ids, ",").alias("items"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks_df, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left")
        .fillna({"n_items": 0, "items": "", "coverage": 0.0, "reparameterised": False})
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            *leaks_df.columns[1:],
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized, temperature-sampled source mix, with one row per document read."""
    mixed_df = mix_sources(DOCUMENTS.read(spark, data_dir))
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )
