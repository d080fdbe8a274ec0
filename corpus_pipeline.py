"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes `(spark, docs, data_dir)`. All but the last return only the columns of the
documents table. Null text is treated as empty and retained until the mixing stage filters it out.
Nulls in other columns pass through, repeated rows are deduplicated, and empty input produces
empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.corpus import BENCHMARK, DOCUMENTS, checkpoint_df
from wardwatch.llm.decontamination import drop_contaminated
from wardwatch.llm.mixing import mix_sources
from wardwatch.llm.near_duplicates import drop_near_duplicates
from wardwatch.llm.queries import toxicity_model
from wardwatch.llm.secrets import redact_secrets
from wardwatch.session import build_session

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in `data_dir`."""
    return toxicity_model(spark, data_dir).drop_toxic(docs.select(OUTPUT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`."""
    return drop_contaminated(
        docs.select(OUTPUT_COLUMNS), BENCHMARK.read(spark, data_dir)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` without dropping any documents."""
    redacted_df = redact_secrets(docs.select(OUTPUT_COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample small sources, downsample large ones, and assign each row a position in the mix."""
    return mix_sources(docs.select(OUTPUT_COLUMNS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, checkpointing to Parquet after each."""
    docs = DOCUMENTS.read(spark, data_dir)
    for _, stage in STAGES:
        docs = checkpoint_df(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
