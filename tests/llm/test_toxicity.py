"""Tests for maximal segments (against a brute-force reference) and held-out model accuracy."""

from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm import queries
from wardwatch.llm.corpus import LABELS
from wardwatch.llm.toxicity import fit_toxicity, find_maximal_segments

# Nonsense words used as stand-ins for real insults.
INSULTS = ["grumpf", "snärk", "blorp"]


def reference_maximal_segments(
    scores: list[float], offset: int = 0
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment by brute force, then recurse on either side of it."""
    prefix_sums = [0, *accumulate(scores)]
    spans = list(combinations(range(len(prefix_sums)), 2))
    start, stop = max(
        spans,
        key=lambda span: prefix_sums[span[1]] - prefix_sums[span[0]],
        default=(0, 0),
    )
    if prefix_sums[stop] <= prefix_sums[start]:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop - 1), *right]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(doc_id, 40) + INSULTS * (doc_id % 4 == 0) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts), "toxic"),
        create_labels_df(spark, labels),
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(0, 40))
def test_scan_finds_all_maximal_segments(seed, length):
    rng = np.random.default_rng(seed)
    scores = np.where(rng.random(length) < 0.4, rng.exponential(1.5, length), -1.0)
    positive_indices = np.flatnonzero(scores > 0)
    segments = find_maximal_segments(positive_indices, scores[positive_indices], -1.0)
    assert [segment[:2] for segment in segments] == reference_maximal_segments(
        list(scores)
    )
    assert [segment[2] for segment in segments] == pytest.approx(
        [scores[first : last + 1].sum() for first, last, _ in segments]
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    toxic_passages = ["“GRUMPF”, Snärk… blorp", "blorp!! SNÄRK"]
    text = as_text(
        ["😀", *prose(1, 900), toxic_passages[0], *prose(2, 50_000), toxic_passages[1]]
    )
    scored = collect_by_id(model.score(documents(spark, [text, prose(3, 50_000)])))
    assert scored[0].score > 0.5 > scored[1].score
    assert [text[start:end] for start, end, *_ in scored[0].passages] == [
        toxic_passages[0][1:],
        toxic_passages[1],
    ]


def test_passage_p_value_increases_with_text_length(spark, model):
    texts = [prose(0, length) + INSULTS for length in (20, 20_000)]
    scored = collect_by_id(model.score(documents(spark, texts)))
    assert scored[0].passages[0].p_value < scored[1].passages[0].p_value


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = documents(
        spark, [*BLANK_TEXTS, "fine", "fine", INSULTS], [1, 2, None, 3, 3, None]
    )
    docs = with_conflicting_columns(docs, "score", "row", "segments")
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "score")) == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 3, None)
    ]
    assert all(0 < row.score < 1 for row in model.score(docs).collect())
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]], ids=["none", "clean"])
def test_model_without_toxic_examples_keeps_all_documents(spark, labels):
    docs = documents(spark, [None, INSULTS])
    assert (
        fit_toxicity(docs, create_labels_df(spark, labels)).drop_toxic(docs).count()
        == 2
    )


def test_lexicon_retains_all_toxic_words_in_large_vocabulary(spark):
    # Synthetic numbered words stand in for the clean and toxic vocabularies.
    vocab_size = 100_100
    rng = np.random.default_rng(0)
    vocabs = [
        np.array([f"{prefix}{i:x}" for i in range(vocab_size)]) for prefix in "ct"
    ]
    texts = [
        as_text(rng.permutation(vocabs[doc_id % 2]).tolist()) for doc_id in range(48)
    ]
    labels = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(48)])
    assert (
        len(fit_toxicity(documents(spark, texts), labels).lexicon.words) == vocab_size
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_set(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        LABELS.read(spark, large_dir), "doc_id"
    )
    predicted, toxic = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
