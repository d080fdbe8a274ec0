"""Tests for temperature sampling weights, checked against their formulas, and the resulting mix."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm.mixing import MixTarget, mix_sources, compute_source_weights

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = np.array([10**12, 3 * 10**10, 3 * 10**10, 10**9, 10**8])
SOURCES = ["web"] * 1700 + ["books"] * 200 + [None] * 100
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), source)
    for doc_id, source in enumerate(SOURCES)
]


def evenness(weights: np.ndarray) -> float:
    return -(weights @ np.log(weights)) / np.log(len(weights))


def solve_source_weights(spark, target: MixTarget) -> tuple[float, np.ndarray]:
    sources_df = create_df(
        spark, "source_tokens bigint", [(size,) for size in SOURCE_SIZES.tolist()]
    )
    rows = sorted(compute_source_weights(sources_df, target).collect(), reverse=True)
    exponent = rows[0].exponent
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        SOURCE_SIZES**exponent / (SOURCE_SIZES**exponent).sum()
    )
    return exponent, weights


def test_exponent_meets_target_entropy(spark):
    _, weights = solve_source_weights(spark, MixTarget(entropy=0.7, max_epochs=1e6))
    assert 0.7 - 1e-9 <= evenness(weights) < 0.7 + 1e-5


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, weights = solve_source_weights(spark, MixTarget(entropy=0.99, max_epochs=5))
    assert 5 - 1e-3 < (weights * SOURCE_SIZES.sum() / SOURCE_SIZES).max() <= 5 + 1e-9


def test_handles_boundary_targets_and_rejects_infeasible_budget(spark):
    assert solve_source_weights(spark, MixTarget(entropy=0))[0] == 1
    assert solve_source_weights(spark, MixTarget(entropy=1, max_epochs=1))[0] == 1
    assert solve_source_weights(spark, MixTarget(entropy=1, budget=1000))[
        1
    ] == pytest.approx(0.2, abs=1e-4)
    with pytest.raises(ValueError, match="epochs"):
        solve_source_weights(spark, MixTarget(budget=10**14))


def test_mix_fills_quotas_evenly_regardless_of_partitioning(spark):
    docs = create_df(spark, DOCS_SCHEMA, ROWS)
    target = MixTarget(0.9, 10, budget=15_000)
    mixed_df = mix_sources(docs, target)
    mixed_rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    weights = {row.source: row.weight for row in mixed_rows}
    assert evenness(np.array(list(weights.values()))) == pytest.approx(0.9, abs=1e-5)
    for source, weight in weights.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert 0 <= weight * 15_000 - sum(row.n_tokens for row in source_rows) < 20
        prefix_tokens = sum(row.n_tokens for row in source_rows if row.position < 0.2)
        assert abs(prefix_tokens - 0.2 * weight * 15_000) < 20
        occurrences = Counter(row.doc_id for row in source_rows)
        counts = [
            occurrences[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
    smallest_source_rows = [row for row in mixed_rows if row.source is None]
    epoch_0_ids, epoch_1_ids = (
        [row.doc_id for row in smallest_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert epoch_0_ids != epoch_1_ids and sorted(epoch_0_ids) == sorted(epoch_1_ids)
    assert collect_sorted_rows(
        mix_sources(docs.repartition(7), target)
    ) == collect_sorted_rows(mixed_df)
    assert collect_sorted_rows(
        mix_sources(docs, target, seed=1)
    ) != collect_sorted_rows(mixed_df)
    assert_native_plan(mixed_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "so " * 200_000, "s"),
        (2, None, "s"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*rows, (3, " ", "t")]),
        "weight",
        "block",
        "kept_0",
    )
    mixed_df = mix_sources(docs).select(
        "doc_id", "n_tokens", "weight", "epoch", "block", "kept_0"
    )
    expected = [(1, 2), (1, 2), (None, 200_000)]
    assert collect_sorted_rows(mixed_df) == [
        (*row, 1.0, 0, "extra", "extra") for row in expected
    ]
    assert mix_sources(docs.limit(0)).collect() == []
