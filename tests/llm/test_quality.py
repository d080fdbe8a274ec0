"""Tests for quality metrics (against reference SQL), rule ordering and filtering results."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    assert_native_plan,
    documents,
    prose,
    run_sql_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_rows
from wardwatch.llm import queries
from wardwatch.llm.corpus import DOCUMENTS, LABELS
from wardwatch.llm.quality import (
    QUALITY_METRICS,
    RULES,
    RuleProfile,
    apply_rules,
    order_rules_by_efficiency,
    measure,
    profile_rules,
)
from wardwatch.plain_sql import plain_sql

MEASURES_SQL = plain_sql(queries.quality_rules, "quality_measures")

WORDS = prose(0, 40)
WORDS_BY_FAILED_RULE = {
    None: WORDS,
    "base": WORDS[:9],
    "word_length": [word * 4 for word in WORDS],
    "symbols": [f"#{word}" for word in WORDS],
    "duplicate_lines": [*WORDS, "\nagain\nagain\nagain"],
    "stammering": [word for word in WORDS for _ in range(2)],
    "letterless_words": [*WORDS, *map(str, range(100, 130))],
    "capitals": [word.upper() for word in WORDS],
    "exclamations": [f"{word}!" for word in WORDS],
    "bullet_lines": [f"• {WORDS[i]} and {WORDS[i + 1]}\n" for i in range(0, 40, 2)],
    "cut_off_lines": [f"{word}...\n" for word in WORDS],
    "placeholder_text": [*WORDS, "Lorem ipsum"],
    "broken_encoding": [*WORDS, "caf�"],
}


def test_metrics_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "\n", "\r\n", "\x0b", " ", "#😀 "]
    texts = [
        *("".join(rng.choices(fragments, k=length % 70)) for length in range(400)),
        *("so " * count for count in range(4, 8)),
        as_text(prose(1, 60_000) + prose(1, 7)),
        as_text(prose(2, 45) + prose(2, 5)),
        *BLANK_TEXTS,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    write_rows(Path(DOCUMENTS.path(tmp_path)), DOCUMENTS, rows)
    metrics_df = measure(DOCUMENTS.read(spark, tmp_path)).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_same_rows(metrics_df, run_sql_on_documents(MEASURES_SQL, tmp_path))


@pytest.mark.parametrize(
    "order", [list(RULES), list(reversed(RULES))], ids=["forward", "backward"]
)
def test_each_rule_rejects_violating_document_in_any_order(spark, order):
    result_df = apply_rules(
        documents(spark, list(WORDS_BY_FAILED_RULE.values())), order=order
    )
    actual = sorted(
        collect_sorted_rows(result_df.select("doc_id", "rejected_by", "kept"))
    )
    assert actual == [
        (doc_id, name, name is None) for doc_id, name in enumerate(WORDS_BY_FAILED_RULE)
    ]
    assert_native_plan(result_df)


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "all": lambda text: F.length(text) > 0,
        "trap": lambda text: F.raise_error(text).isNull(),
    }
    result_df = apply_rules(documents(spark, [WORDS, "short"]), rules, list(rules))
    assert collect_sorted_rows(result_df.select("rejected_by")) == [("all",), ("base",)]


def test_rules_are_ordered_by_rejection_rate_per_cost():
    stats_by_rule = {
        "idle": (0, 0.1),
        "dear": (0.6, 9.0),
        "rare": (0.1, 1.0),
        "best": (0.3, 0.2),
    }
    profiles = [RuleProfile(name, *stats) for name, stats in stats_by_rule.items()]
    assert order_rules_by_efficiency(profiles) == ["best", "rare", "dear", "idle"]


def test_profiling_measures_rejection_rate_and_runtime(spark):
    rules = {
        "dear": lambda text: text.startswith(
            F.left(F.sha2(F.repeat(text, 4000), 512), F.lit(0))
        ),
        "cheap": lambda text: text.startswith("bad"),
    }
    docs = documents(
        spark, [["bad"] * (doc_id % 2) + prose(doc_id, 30) for doc_id in range(100)]
    )
    expensive, cheap = profile_rules(docs, rules)
    assert (expensive.rejection_rate, cheap.rejection_rate) == (1, 0.5)
    assert expensive.seconds > cheap.seconds


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, [WORDS, WORDS, *BLANK_TEXTS], [1, 1, 2, 3, None])
    docs = with_conflicting_columns(docs, "N_Words", "kept", "base_failed", "words")
    result_df = apply_rules(docs, order=list(RULES)).select(
        "doc_id", "n_words", "kept", "words"
    )
    expected = [(1, 40, True)] * 2 + [(doc_id, 0, False) for doc_id in (2, 3, None)]
    assert collect_sorted_rows(result_df) == [(*row, "extra") for row in expected]
    assert apply_rules(docs.limit(0)).collect() == []


def test_query_matches_sql_and_quality_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_same_rows(
        result_df.drop("kept"), run_sql_on_documents(MEASURES_SQL, sample_dir)
    )
    result_df = result_df.join(LABELS.read(spark, sample_dir), "doc_id").filter(
        "NOT base_failed"
    )
    kept, quality = np.array(result_df.select("kept", "quality").collect()).T
    assert kept[quality == 1].mean() > 0.99 and kept[quality == 0].mean() < 0.1
