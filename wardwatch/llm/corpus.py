"""Corpus datasets, column expressions and checkpoint helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.session import by_default
from wardwatch.sources.datasets import Dataset
from wardwatch.sources.scratch import materialize

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Dataset("pages", "page_id bigint, url string, html string")
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace `spans` of `text` with `replacement`. Spans must be sorted and non-overlapping."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(parts, replacement)


def hide_partitioning(aggregated: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning from the planner before joining it back to its input.

    Otherwise Spark fuses the aggregation with the join and cannot split a skewed key.
    """
    return aggregated.select(F.inline(F.array(F.struct("*"))))


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, clean up its upstream shuffle files and read it back."""
    with by_default(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)
