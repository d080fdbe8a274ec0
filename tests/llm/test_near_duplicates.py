"""Tests for sketches, connected components and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    documents,
    replace_random_words,
    prose,
    run_sql_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wardwatch.llm import components, queries
from wardwatch.llm.corpus import WORD_PATTERN
from wardwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardwatch.llm.setsketch import SetSketch
from wardwatch.plain_sql import plain_sql

SKETCH = SetSketch.for_threshold(0.8, miss_rate=1e-7)


def random_set(size: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, size)


def reference_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_groups(texts, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in map(as_text, texts):
        words = [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = reference_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_merged_registers_equal_registers_of_union():
    elements = random_set(900)
    left, right, union, empty = SKETCH.registers(
        [elements[:600], elements[400:], elements, elements[:0]]
    )
    assert (SetSketch.merge(left, right) == union).all()
    assert (SetSketch.merge(left, empty) == left).all()


@pytest.mark.parametrize(
    ("own", "theirs"), [(0, 0), (100, 100), (200, 0), (250, 250), (700, 100)]
)
def test_estimates_jaccard_similarity_and_prunes_only_dissimilar_pairs(own, theirs):
    unions = [random_set(1000, seed) for seed in range(300)]
    left = SKETCH.registers([union[: 1000 - theirs] for union in unions])
    right = SKETCH.registers([union[own:] for union in unions])
    true_jaccard = 1 - (own + theirs) / 1000
    size_ratio = (1000 - theirs) / (1000 - own)
    estimates, is_candidate = SKETCH.estimate(
        left, right, np.full(300, size_ratio), 0.8
    )
    assert abs(estimates.mean() - true_jaccard) < 0.01 and estimates.std() < 0.04
    if true_jaccard >= 0.8:
        equal_bands = (left == right).reshape(300, SKETCH.bands, -1).all(axis=2)
        assert is_candidate.all() and equal_bands.any(axis=1).all()
    else:
        assert is_candidate.mean() < 0.01


def test_finds_components_of_path_and_star_graphs_spanning_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    nodes = random.Random(0).sample(range(-5000, 5000), 900)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[400:800]),
    ]
    edges += zip(nodes[800::2], nodes[801::2])
    components_df = components.connected_components(
        create_df(spark, "one bigint, other bigint", edges), 850
    )
    expected = reference_components(nodes, edges)
    assert sorted(collect_sorted_rows(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force_including_tiled_comparisons(spark):
    original = prose("a", 150)
    boilerplate = prose("b", 60)
    sliding_source = prose("c", 400)
    texts = [
        *(replace_random_words(original, seed, 1 + seed % 6) for seed in range(90)),
        *(boilerplate + prose(seed, 4 + seed % 30) for seed in range(60)),
        *(sliding_source[start : start + 100] for start in range(0, 300, 9)),
        *[prose("copied", 30)] * 70,
        *(prose("limit", length) for length in (104, 84)),
        *(prose("beyond", length) for length in (104, 83)),
        *(replace_random_words(prose("long", 40_000), seed, 300) for seed in range(2)),
        *["One two", "one\n TWO", "one two three", "É", "é", "so " * 9, "so " * 500],
        *BLANK_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), block_shingles=10_000
    )
    assert sorted(collect_sorted_rows(groups_df)) == brute_force_groups(texts, 5)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    duplicate, unique = prose(1, 40), prose(2, 40)
    docs = documents(
        spark,
        [duplicate, duplicate, duplicate, duplicate, unique, None, None],
        [5, 5, 7, None, 9, 1, 2],
    )
    docs = with_conflicting_columns(docs, "kept", "component_id", "row", "copy")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (doc_id, "extra") for doc_id in (1, 2, 5, 9, None)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(plain_sql(queries.near_duplicates), sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
