"""Tests for HTML parsing, tree matching and wrapper induction on synthetic sites."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import as_text, collect_by_id, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm import queries
from wardwatch.llm.corpus import PAGES
from wardwatch.llm.dom import match_trees, parse_page, slots
from wardwatch.llm.extraction import extract_main_text

labels = st.sampled_from("ab")
trees = st.recursive(
    st.tuples(labels),
    lambda subtrees: st.builds(
        lambda label, children: (label, *children),
        labels,
        st.lists(subtrees, max_size=4),
    ),
    max_leaves=12,
)


@cache
def largest_matching(first: tuple, second: tuple) -> int:
    """Return the maximum matching size between two sequences of sibling trees, by brute force."""
    if not first or not second:
        return 0
    (label, *children), (other_label, *other_children) = first[0], second[0]
    head_score = (
        1 + largest_matching(tuple(children), tuple(other_children))
        if label == other_label
        else 0
    )
    return max(
        head_score + largest_matching(first[1:], second[1:]),
        largest_matching(first[1:], second),
        largest_matching(first, second[1:]),
    )


def make_sentence(*seed) -> str:
    return as_text(prose(seed, 12))


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<P>a\n  <b>b</b>c<br>d &amp;lt; &#233;&nbsp;<p>1 < 2",
            ["a bc d &lt; é", "1 < 2"],
        ),
        ("x<script>'</p><p>no'</script><!-- <p>no --><style>p{}</style>y", ["xy"]),
        (
            '<p title="a>b" class=text>one</div></p>two<hr>three',
            ["one", "two", "three"],
        ),
        (
            "<ul><li class=ad>no<li>a<ul><li>b</ul></ul><table><td>c<td>d",
            ["a", "b", "c", "d"],
        ),
        (
            "<header>no</header><article><header><h1>a</h2></header>b<footer>no",
            ["a", "b"],
        ),
        (
            "<div hidden>no</div><div class='has-sidebar shadow'>a</div><form>no</form>",
            ["a"],
        ),
        (
            "<form><div id=cookieNotice>no</div><h1>a</h1></form><svg/>b<script>no",
            ["a", "b"],
        ),
        ("<div>a" * 5000, ["a"] * 5000),
        ("a<b " * 50_000, ["a"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_edge_case_markup(source, expected):
    assert [block.text for block in parse_page(source)[1]] == expected


@settings(deadline=None, database=None)
@given(trees, trees)
def test_match_trees_returns_maximum_matching(first, second):
    matching = match_trees(first, second)
    assert len(matching) == largest_matching((first,), (second,))
    assert [matching[node] for node in sorted(matching)] == sorted(
        set(matching.values())
    )


def test_inserted_element_does_not_shift_slots():
    template_tree, _ = parse_page("<div><h2>a</h2></div><div><h1>b</h1><p>c<p>d</div>")
    page_tree, blocks = parse_page(
        "<div><pre>x</pre></div><div><h2>a</h2></div><div><h1>b</h1><p>c"
    )
    slot_names = slots(page_tree, template_tree)
    assert [slot_names[block.node] for block in blocks] == ["0/div/pre", "2", "4", "5"]


def test_separates_content_from_boilerplate_without_markup_hints(spark):
    pages = {}

    def add_page(url: str | None, markup: str | None, *expected_blocks: str) -> None:
        pages[len(pages)] = url, markup, "\n\n".join(expected_blocks)

    for page_num in range(30):
        title, *body = (make_sentence(page_num, i) for i in range(2 + page_num % 4))
        paragraphs = "".join(f"<p>{text}" for text in body)
        add_page(
            f"https://Plain.example:8080/{page_num}",
            "<div class=zz><p>We have moved.</div>" * (page_num % 3 == 0)
            + f"<div>Daily Bugle</div><div class=qq><a href=/>{make_sentence(page_num, 'next')}</a></div>"
            f"<div class=xx>{make_sentence('slogan', page_num % 3)}</div>"
            f"<div><h1>{title}</h1>{paragraphs}<p>Thanks for reading.</div><div>Imprint</div>",
            title,
            *body,
        )
        common_lines = ["A line that many articles quote."] * (page_num % 3 > 0)
        add_page(
            f"//marked.example/{page_num}",
            f"<div>{make_sentence(page_num, 'teaser')}</div><article><h1>{title}</h1>{paragraphs}"
            f"<p>{''.join(common_lines)}<div class=kk>Print this</div><p>Thanks for reading."
            f"<section id=comments><article>{make_sentence(page_num, 'reader')}</article></section>",
            title,
            *body,
            *common_lines,
        )
        mirror_body = [make_sentence("copied", i) for i in range(4)] + [
            make_sentence(page_num)
        ]
        add_page(
            "http://mirror.example",
            f"<article><p>{'<p>'.join(mirror_body)}",
            *mirror_body,
        )
        add_page(
            "http://same.example/",
            f"<!-- {page_num} --><p>{make_sentence('same')}",
            make_sentence("same"),
        )
    long_body = [make_sentence("long", i) for i in range(8000)]
    add_page(
        "http://alone.example", f"<nav>no</nav><p>{'<p>'.join(long_body)}", *long_body
    )
    for url, unique_text in ((None, "a"), ("no host", "b")):
        add_page(url, f"<p>shared<p>{unique_text}", "shared", unique_text)
    for blank in (None, "", "<html><script>no"):
        add_page("https://plain.example/", blank)

    rows = [(page_id, url, markup) for page_id, (url, markup, _) in pages.items()]
    rows += [rows[0], (None, *rows[0][1:])]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES.schema, rows), "text", "host", "page", "chosen"
    )
    actual = extract_main_text(pages_df.repartition(3)).collect()
    assert len(actual) == len(rows)
    assert [row for row in actual if row.text != pages[row.page_id or 0][2]] == []


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(extract_main_text(create_df(spark, PAGES.schema, []))) == []
    )


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    rows_by_id = collect_by_id(queries.html_extraction(spark, sample_dir), "page_id")
    for page_id, url, markup in PAGES.read(spark, sample_dir).collect():
        blocks = re.split("</?(?:p|h1)>", re.split("</?article>", markup)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        article = "\n\n".join(filter(None, texts))
        assert rows_by_id.pop(page_id) == (page_id, url, article, len(article))
    assert not rows_by_id
