"""Tests for token hashes and offsets, using Python regex tokenization as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardwatch.llm.corpus import WORD_PATTERN
from wardwatch.llm.tokens import TokenizedTexts, shingles, slice_text_batches


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb \n\x0b\x00éÉ 😀", max_size=40), min_size=1, max_size=6))
def test_offsets_match_regex_and_hashes_are_equal_iff_tokens_are(texts):
    tokens = TokenizedTexts(pa.array(texts))
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(WORD_PATTERN, text)
    ]
    indices = np.arange(len(tokens.hashes))
    spans = zip(
        tokens.text_of(indices), tokens.start_of(indices), tokens.end_of(indices)
    )
    assert list(spans) == [(i, *match.span()) for i, match in matches]
    lowercased = [match[0].encode().lower() for _, match in matches]
    assert (
        len(set(lowercased))
        == len(set(tokens.hashes))
        == len(set(zip(lowercased, tokens.hashes)))
    )


def test_long_token_and_shingle_hashes_are_order_sensitive():
    first, second = "a" * 8, "b" * 8
    tokens = TokenizedTexts(
        pa.array([f"{first}{second} {second}{first} {first}{second}"])
    )
    assert len(set(tokens.hashes)) == len(set(shingles(tokens.hashes, 2))) == 2


def test_slicing_limits_batch_size_and_preserves_rows():
    texts = ["x" * 200_000] * 9 + ["y" * 3_000_000, ""]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(map(len, slices)) == 3
