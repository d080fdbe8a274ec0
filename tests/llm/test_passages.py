"""Tests for compact windows and passage deduplication against brute force."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_task_metrics
from wardwatch.llm import passages, postings, queries
from wardwatch.llm.corpus import DOCUMENTS, WORD_PATTERN
from wardwatch.llm.passages import (
    PassageSearchConfig,
    cartesian_tree_nodes,
    remove_repeated_passages,
    find_repeated_passages,
)
from wardwatch.llm.tokens import TokenizedTexts


def covered_word_indices(text: str, spans) -> set[int]:
    starts = (match.start() for match in re.finditer(WORD_PATTERN, text))
    return {
        i
        for i, start in enumerate(starts)
        if any(s.start <= start < s.end for s in spans)
    }


def count_shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[shift:] for shift in range(5))))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), max_size=60), st.integers(1, 8))
def test_each_subsequence_maps_to_one_window_with_same_minimum(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(40)
    nodes = cartesian_tree_nodes(
        hashes, np.array([0]), np.array([len(values)]), width
    ).T
    for start in range(len(values) - width + 1):
        end = start + width
        (node,) = (
            node for low, node, high in nodes if low <= start <= node < end <= high
        )
        assert values[node] == min(values[start:end])


def test_window_count_is_bounded_even_for_single_repeated_word():
    batch = pa.record_batch(
        {"doc_id": [0, 1], "text": [as_text(prose(0, 9000)), "so " * 9000]}
    )
    windows = pa.Table.from_batches(
        PassageSearchConfig(hashes=1, votes=1).windows([batch])
    )
    assert max(Counter(windows["doc_id"].to_pylist()).values()) < 9000 / 15


def test_verification_matches_brute_force():
    config = PassageSearchConfig()
    actual_count = 0
    expected_count = 0
    for seed in range(12):
        source = prose(seed, 120)
        candidate = replace_random_words(source, seed, seed % 3)
        candidate[60:60] = prose("inserted", seed % 4)
        source_bags = [
            count_shingles(source[start : start + 50]) for start in range(71)
        ]
        overlaps = [
            max(
                (count_shingles(candidate[start : start + 50]) & bag).total()
                for bag in source_bags
            )
            for start in range(len(candidate) - 49)
        ]
        expected = np.array([count / (92 - count) >= 0.8 for count in overlaps])
        tokenized = (
            TokenizedTexts(pa.array([as_text(side)] * 2))
            for side in (candidate, source)
        )
        actual = config.compare(*tokenized)[len(candidate) :][: len(expected)]
        assert not (actual & ~expected).any()
        actual_count = actual_count + actual.sum()
        expected_count = expected_count + expected.sum()
    assert actual_count == expected_count > 0


def find_similar_passage_starts(
    candidate: list[str], sources: list[list[str]]
) -> list[int]:
    """Return start indices of `candidate` passages similar to any source passage, by brute force."""
    source_bags = [
        count_shingles(words[i : i + 50])
        for words in sources
        for i in range(len(words) - 49)
    ]
    bags = (count_shingles(candidate[i : i + 50]) for i in range(len(candidate) - 49))
    return [
        i
        for i, bag in enumerate(bags)
        if any((bag & other).total() >= 41 for other in source_bags)
    ]


def make_boilerplate_words(seed: int, num_lines: int) -> list[str]:
    lines = [prose(f"line{i}", 6 + 4 * i) for i in range(4)] + [
        ["so"] * 12,
        ["to", "fro"] * 7,
    ]
    return [
        word
        for line in random.Random(seed).choices(lines, k=num_lines)
        for word in line
    ]


def test_verification_matches_brute_force_with_repeated_lines():
    line = prose("line", 15)
    passage = prose(0, 5) + line + prose(1, 40)
    pairs = [([*passage[:30], "changed", *passage[31:]], line + prose(2, 50) + passage)]
    for seed in range(25):
        source = make_boilerplate_words(seed, 14)
        pairs.append((replace_random_words(source[30:], seed, 3), source))
    candidates, sources = (
        TokenizedTexts(pa.array(map(as_text, side))) for side in zip(*pairs)
    )
    match_masks = np.split(
        PassageSearchConfig().compare(candidates, sources), candidates.bounds[1:-1]
    )
    assert match_masks[0][:11].all()
    for mask, (candidate, source) in zip(match_masks, pairs):
        assert list(np.flatnonzero(mask)) == find_similar_passage_starts(
            candidate, [source]
        )


def test_removes_exact_and_near_duplicates_and_keeps_first_occurrences(spark):
    shared = prose("shared", 50)
    short_passage = prose("brief", 40)
    long_doc = prose("long", 30_000)
    edited = replace_random_words(long_doc[9000:9400], 0, 3)
    texts = [
        prose(0, 70) + shared + prose(1, 30) + short_passage,
        ["😀", *prose(2, 90), "\n".join(shared).replace("e", "E"), *prose(3, 60)],
        prose(4, 80) + short_passage + prose(5, 80),
        long_doc,
        prose(6, 100) + edited + prose(7, 100),
        prose(8, 60) * 3,
        "so " * 60,
        "so " * 900,
        *[long_doc[:200]] * 120,
    ]
    deduped = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert all(
        deduped[doc_id].text == as_text(texts[doc_id]) for doc_id in (0, 2, 3, 5, 6)
    )
    assert all(not deduped[doc_id].text.strip() for doc_id in range(7, len(texts)))
    for doc_id, source_id, start, length in ((1, 0, 91, 50), (4, 3, 100, 400)):
        removed = covered_word_indices(as_text(texts[doc_id]), deduped[doc_id].passages)
        assert (
            set(range(start, start + length))
            <= removed
            <= set(range(start - 5, start + length + 5))
        )
        assert {passage.source_id for passage in deduped[doc_id].passages} == {
            source_id
        }
        assert (
            len(deduped[doc_id].text)
            == len(as_text(texts[doc_id])) - deduped[doc_id].n_removed_chars
        )


def test_finds_duplicate_when_all_min_hashes_first_occur_in_other_documents(spark):
    shared = prose("shared", 50)
    short_overlaps = [
        prose(i, 60) + shared[i : i + 14] + prose(-i - 1, 60) for i in range(0, 50, 2)
    ]
    long_overlaps = [prose(i, 60) + shared[i : i + 30] for i in range(21)]
    texts = [*short_overlaps * 2, *long_overlaps, shared, shared]
    passages_df = find_repeated_passages(documents(spark, texts)).filter(
        f"doc_id >= {len(texts) - 2}"
    )
    assert collect_sorted_rows(passages_df) == [
        (len(texts) - 1, 0, len(as_text(shared)), len(texts) - 2)
    ]


def assert_matches_brute_force(spark, texts: list[list[str]]) -> None:
    deduped = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    for doc_id, words in enumerate(texts):
        sources = [
            other
            for other in texts[:doc_id]
            if (count_shingles(words) & count_shingles(other)).total() >= 41
        ]
        expected = {
            start + i
            for start in find_similar_passage_starts(words, sources)
            for i in range(50)
        }
        assert (
            covered_word_indices(as_text(words), deduped[doc_id].passages) == expected
        )


def test_finds_near_duplicate_when_shared_shingles_first_occur_in_other_documents(
    spark,
):
    shared = prose("shared", 50)
    short_overlaps = [
        prose(i, 60) + shared[i : i + 14] + prose(-i - 1, 60) for i in range(0, 50, 2)
    ]
    long_overlaps = [prose(i, 60) + shared[i : i + 30] for i in range(21)]
    variants = [[*shared[:i], "changed", *shared[i + 1 :]] for i in (25, 10, 40)]
    assert all(find_similar_passage_starts(variant, [shared]) for variant in variants)
    assert_matches_brute_force(
        spark, [*short_overlaps, *long_overlaps, shared, *variants]
    )


def test_matches_brute_force_on_boilerplate_and_near_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "BLOCK_SOURCES", 1)
    monkeypatch.setattr(postings, "BUCKET_BYTES", 10_000)
    boilerplate = [
        replace_random_words(make_boilerplate_words(seed, 7), seed, seed % 2)
        for seed in range(40)
    ]
    variants = [
        replace_random_words(prose("family", 64), seed, 1 + seed % 2)
        for seed in range(60)
    ]
    assert_matches_brute_force(spark, boilerplate + variants)


def test_finds_each_revision_when_only_its_predecessor_is_similar(spark):
    texts, edit_positions = [], (8, 40, 16, 32, 24)
    for chain_id in range(20):
        texts.append(prose(chain_id, 50))
        for position in edit_positions:
            texts.append(
                [*texts[-1][:position], f"edit{chain_id}", *texts[-1][position + 1 :]]
            )
    rows_by_id = collect_by_id(find_repeated_passages(documents(spark, texts)))
    revision_ids = [
        doc_id for doc_id in range(len(texts)) if doc_id % (len(edit_positions) + 1)
    ]
    assert {doc_id: row.source_id for doc_id, row in rows_by_id.items()} == {
        doc_id: doc_id - 1 for doc_id in revision_ids
    }


def test_query_keeps_each_verbatim_passage_in_at_most_one_document(spark, sample_dir):
    texts = dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    deduped = collect_by_id(queries.substring_dedup(spark, sample_dir))
    doc_id_by_hash = {}
    assert deduped.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = text.split()
        removed = covered_word_indices(text, deduped[doc_id].passages)
        for start in range(len(words) - 49):
            if not removed.issuperset(range(start, start + 50)):
                assert (
                    doc_id_by_hash.setdefault(
                        hash(tuple(words[start : start + 50])), doc_id
                    )
                    == doc_id
                )
    for doc_id in random.Random(0).sample(
        [doc_id for doc_id in deduped if deduped[doc_id].passages], 20
    ):
        for start, end, source_id in deduped[doc_id].passages:
            assert (
                count_shingles(texts[doc_id][start:end].split())
                & count_shingles(texts[source_id].split())
            ).total() >= 41


def test_windows_are_not_shuffled_as_individual_records(spark):
    texts = [prose(seed, 20_000) for seed in range(3)]
    actual = []
    docs = documents(spark, [*texts, texts[1][500:560]])
    tasks = collect_task_metrics(
        spark, lambda: actual.extend(collect_sorted_rows(find_repeated_passages(docs)))
    )
    assert actual == [(3, 0, len(as_text(texts[1][500:560])), 1)]
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 1000


def test_rare_shingle_windows_are_written_only_for_unresolved_passages(spark):
    text, actual = prose(0, 20_000), []
    docs = documents(spark, [text, text])
    tasks = collect_task_metrics(
        spark, lambda: actual.extend(collect_sorted_rows(find_repeated_passages(docs)))
    )
    assert actual == [(1, 0, len(as_text(text)), 0)]
    assert sum(task.outputMetrics().recordsWritten() for task in tasks) < 100


def test_verification_sweep_is_skipped_for_simple_edits_and_bounded_for_periodic_text(
    monkeypatch,
):
    line = prose("line", 20)
    sweep_sizes = []
    original_sort = np.sort
    edited_pair = [*prose(0, 100), "changed", *prose(1, 100)], [
        *prose(0, 100),
        "was",
        *prose(1, 100),
    ]
    periodic_pair = [*line * 3, "changed"] * 50, line * 150
    monkeypatch.setattr(
        np, "sort", lambda edges: sweep_sizes.append(len(edges)) or original_sort(edges)
    )
    for (candidate, source), max_edges in ((edited_pair, 0), (periodic_pair, 50_000)):
        match_mask = PassageSearchConfig().compare(
            *(TokenizedTexts(pa.array([as_text(t)])) for t in (candidate, source))
        )
        assert match_mask.sum() == len(candidate) - 49
        assert sum(sweep_sizes) <= max_edges


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 12), st.integers(0, 11))
def test_sliding_nth_smallest_matches_sorting_each_window(values, width, nth):
    windows = (values[i : i + width] for i in range(len(values) - width + 1))
    expected = [sorted(window)[nth % width] for window in windows]
    actual = passages._sliding_nth_smallest(
        np.array(values, np.uint32), width, nth % width
    )
    assert list(actual[: len(expected)]) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.text("abc", min_size=8, max_size=30)] * 2),
        min_size=1,
        max_size=4,
    )
)
def test_verification_matches_brute_force_with_small_vocabulary(pairs):
    def build_shingle_bags(text: str) -> list[Counter]:
        return [Counter(pairwise(text[i : i + 8])) for i in range(len(text) - 7)]

    config = PassageSearchConfig(min_words=8, shingle_words=2, similarity=0.5)
    candidates, sources = (
        TokenizedTexts(pa.array(map(" ".join, side))) for side in zip(*pairs)
    )
    match_masks = np.split(config.compare(candidates, sources), candidates.bounds[1:-1])
    for mask, (candidate, source) in zip(match_masks, pairs):
        expected = [
            any((bag & other).total() >= 5 for other in build_shingle_bags(source))
            for bag in build_shingle_bags(candidate)
        ]
        assert list(mask) == expected + [False] * 7


def test_offsets_use_code_points_for_multibyte_characters(spark):
    def make_multibyte_words(seed, num_words: int) -> list[str]:
        return [
            f"{word}{'é語😀'[i % 3]}" for i, word in enumerate(prose(seed, num_words))
        ]

    shared = make_multibyte_words("shared", 120)
    texts = [
        make_multibyte_words(i, 30 * i)
        + replace_random_words(shared, i, i)
        + make_multibyte_words(-i, 20)
        for i in range(1, 5)
    ]
    assert_matches_brute_force(spark, texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    text = as_text(prose(0, 60))
    docs = documents(spark, [*[text] * 5, *BLANK_TEXTS], [1, 1, None, 2, 2, 3, 4, 5])
    docs = with_conflicting_columns(
        docs, "passages", "n_removed_chars", "start", "source_id"
    )
    deduped_df = remove_repeated_passages(docs).select("doc_id", "text", "start")
    expected = [
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
        *zip((3, 4, 5), BLANK_TEXTS),
        (None, text),
    ]
    assert collect_sorted_rows(deduped_df) == [(*row, "extra") for row in expected]
    assert remove_repeated_passages(docs.limit(0)).collect() == []
