"""Tests for benchmark decontamination, using synthetic questions."""

import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    assert_native_plan,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm import decontamination, queries
from wardwatch.llm.corpus import BENCHMARK, DOCUMENTS
from wardwatch.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)

QUESTION_TEMPLATE = (
    "{0} cycles {1} {2} to the harbour, while {3} walks only {4} {5} to the mill."
    " By how many {6} does {7} travel further than {8}?"
)
BENCHMARK_ITEMS = {
    1: QUESTION_TEMPLATE.format("Tom", 12, "km", "Anna", 5, "km", "km", "Tom", "Anna"),
    2: "which gas do große ferns exhale",
    3: "What is 17 + 4 * 23 - 8 / 2 + 11?",
    4: "yes or no",
    5: " ".join(prose("item", 60)),
    6: None,
}
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Mary Ann",
    "1,250.5",
    "miles",
    "Émile",
    "seven",
    "miles",
    "miles",
    "Mary Ann",
    "Émile",
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Bob", 3, "miles", "Bob", 4, "grams", "hours", "Zoe", "Max"
)

# (text, expected benchmark item ID, whether the item was re-parameterised)
CASES = [
    (BENCHMARK_ITEMS[1], 1, False),
    (BENCHMARK_ITEMS[1].upper(), 1, False),
    (BENCHMARK_ITEMS[1].lower().replace(" ", " |\n"), 1, False),
    (BENCHMARK_ITEMS[1].title(), 1, False),
    (CONSISTENT_VARIANT, 1, True),
    (f"{CONSISTENT_VARIANT} and {CONSISTENT_VARIANT.replace('Émile', 'Jo')}", 1, True),
    (INCONSISTENT_VARIANT, None, None),
    (BENCHMARK_ITEMS[2].upper(), 2, False),
    (BENCHMARK_ITEMS[2].capitalize(), 2, False),
    (BENCHMARK_ITEMS[3], 3, False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 yes or no", None, None),
    (" ".join(prose("item", 60)[20:33]), 5, False),
    (" ".join(prose("item", 60)[20:32]), None, None),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, BENCHMARK.schema, list(BENCHMARK_ITEMS.items()) * 2),
        "key",
        "doc_id",
    )


@pytest.mark.parametrize(
    "words", [decontamination.FILTER_WORDS, 1], ids=["sparse", "saturated"]
)
def test_flags_only_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", words)
    texts = [
        [
            "Old Man River",
            *prose(doc_id, 30_000 if doc_id == 0 else 20),
            text,
            *prose(-doc_id, 20),
        ]
        for doc_id, (text, *_) in enumerate(CASES)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark)
    assert sorted(collect_sorted_rows(leaks_df.drop("coverage"))) == [
        (doc_id, item_id, is_variant)
        for doc_id, (_, item_id, is_variant) in enumerate(CASES)
        if item_id
    ]
    assert_native_plan(leaks_df)


def test_slot_dense_items_match_changed_values_but_not_changed_operators(spark):
    items = [
        BENCHMARK_ITEMS[3],
        "convert 5 km to miles",
        "is 3 * 3 - 3 < 8 + 8",
        "2 4 6 8 10",
    ]
    cases = [
        "What is 5 + 61 * 7 - 90 / 3 + 1.5?",
        "Convert twelve pounds to kg",
        "is 7*7-7 < 20+20",
        "What is 5 - 61 - 7 - 90 - 3 - 1?",
        "what is 5 61 7 90 3 1",
        "is 1 * 2 - 4 < 5 + 6",
    ]
    texts = [
        [*prose(doc_id, 20), text, *prose(-doc_id, 20)]
        for doc_id, text in enumerate(cases)
    ]
    benchmark = create_df(spark, BENCHMARK.schema, list(enumerate(items)))
    leaks_df = find_leaks(documents(spark, texts), benchmark)
    assert collect_sorted_rows(leaks_df) == [(i, i, 1.0, True) for i in range(3)]


def test_common_phrase_generates_no_candidates_but_counts_towards_coverage(spark):
    phrase = prose("stock", 12)
    items = [phrase + prose(i, 28) for i in range(50)]
    benchmark = create_df(spark, BENCHMARK.schema, list(enumerate(map(as_text, items))))
    texts = [
        items[7],
        items[9][:13],
        *([*phrase, "or", *prose(-i, 9)] for i in range(1, 200)),
    ]
    docs = documents(spark, texts, [None, *range(1, len(texts))])
    leaks_df = find_leaks(docs, benchmark).select("doc_id", "item_id", "coverage")
    assert collect_sorted_rows(leaks_df) == [(1, 9, 13 / 40), (None, 7, 1.0)]
    matches_df = decontamination.find_matching_windows(
        docs, benchmark, LeakSearchConfig()
    )
    assert set(collect_sorted_rows(matches_df.select("doc_id", "item_id"))) == {
        (1, 9),
        (None, 7),
    }


def test_tokenises_once_and_builds_windows_only_near_matches(
    spark, benchmark, monkeypatch
):
    captured_dfs = []
    build_windows = decontamination._windows

    def capture_windows(*args):
        captured_dfs.append(build_windows(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(decontamination, "_windows", capture_windows)
    docs = documents(
        spark, [[*prose("before", 2500), BENCHMARK_ITEMS[5], *prose("after", 2500)]]
    )
    assert collect_sorted_rows(find_leaks(docs, benchmark)) == [(0, 5, 1.0, False)]
    (windows_df,) = (df for df in captured_dfs if "row" in df.columns)
    assert windows_df.count() < 200
    assert (
        windows_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize("window", [1, 2, 7, 8])
def test_finds_single_window_match_at_any_document_and_item_offset(spark, window):
    long_item = [f"long{letter}" for letter in "abcdefghijkl"]
    items = [
        long_item,
        *([f"{word}x" for word in prose(size, size)] for size in range(1, window)),
    ]
    excerpts = [
        (0, long_item[i : i + window]) for i in range(len(long_item) - window + 1)
    ]
    cases = [
        (item_id, [*prose("before", prefix_len), *excerpt, *prose("after", suffix_len)])
        for item_id, excerpt in [*excerpts, *enumerate(items[1:], 1)]
        for prefix_len in range(5)
        for suffix_len in (0, 3)
    ]
    benchmark = create_df(spark, BENCHMARK.schema, list(enumerate(map(as_text, items))))
    config = LeakSearchConfig(window=window, shortest_item=1, literals=1, tokens=window)
    leaks_df = find_leaks(
        documents(spark, [text for _, text in cases]), benchmark, config
    )
    assert sorted(collect_sorted_rows(leaks_df.select("doc_id", "item_id"))) == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(cases)
    ]


def test_window_of_capitalised_words_matches_lowercase_item(spark):
    products = "oak, ash, elm, fir, yew, box, bay"
    template = "{} sells timber from her yard near town: {}"
    benchmark = create_df(
        spark, BENCHMARK.schema, [(0, template.format("Anna", products))]
    )
    variant = template.format("Mary Ann", products.title())
    docs = documents(
        spark, [[*prose("before", prefix_len), variant] for prefix_len in range(4)]
    )
    assert collect_sorted_rows(find_leaks(docs, benchmark)) == [
        (doc_id, 0, 1.0, True) for doc_id in range(4)
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, benchmark):
    texts = [
        CONSISTENT_VARIANT,
        "fine",
        CONSISTENT_VARIANT,
        CONSISTENT_VARIANT,
        "fine",
        "fine",
        *BLANK_TEXTS,
    ]
    docs = documents(spark, texts, [None, None, 1, 1, 2, 2, 3, 4, 5])
    docs = with_conflicting_columns(docs, "text_hash", "item_id", "tokens")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text.upper() for row in BENCHMARK.read(spark, sample_dir).collect()]
    expected = {
        row.doc_id: sum(item in row.text.upper() for item in items)
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    }
    rows_by_id = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert {doc_id: row.n_items for doc_id, row in rows_by_id.items()} == expected
    assert any(row.contaminated for row in rows_by_id.values())
