"""Helpers for small test corpora. All words, insults, credentials and questions are synthetic."""

import random
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df
from wardwatch.llm.corpus import DOCUMENTS

_vocabulary_rng = random.Random(0)
VOCABULARY = [
    "".join(
        _vocabulary_rng.choices(
            string.ascii_lowercase + "éß", k=_vocabulary_rng.randint(4, 11)
        )
    )
    for _ in range(3000)
]

BLANK_TEXTS = [None, "", " \n\t"]


def prose(seed: object, num_words: int) -> list[str]:
    return random.Random(str(seed)).choices(VOCABULARY, k=num_words)


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = rng.choice(VOCABULARY)
    return edited


def as_text(content: list[str] | str | None) -> str | None:
    return " ".join(content) if isinstance(content, list) else content


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text` from strings or word lists."""
    rows = list(zip(ids or range(len(texts)), map(as_text, texts)))
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def run_sql_on_documents(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(data_dir)).create_view(DOCUMENTS.name)
        return connection.sql(statement).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "Cartesian")
    )
