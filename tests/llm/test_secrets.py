"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardwatch.llm import queries
from wardwatch.llm.corpus import DOCUMENTS
from wardwatch.llm.secrets import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)

FAKE_SECRET = "q7Zk2Lw9XbT4nVc8RmY1pHs6"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def scan_text(text: str, scanner=SecretScanner()) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in scanner.spans(text)]


@settings(deadline=None, database=None)
@given(st.text("abcXYZ019", max_size=80), st.integers(1, 24))
def test_incremental_entropy_matches_shannon_formula(value, window):
    counters = (
        Counter(value[start : start + window])
        for start in range(len(value) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in counters
    ]
    assert list(window_entropies(value, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 PassWord\' :  "hunter-hunter"', [("assign", "hunter-hunter")]),
        (
            "token=short, api_key=elevenchars, toKen=longenoughvalue".replace("K", "K"),
            [],
        ),
        ("token=token=short", []),
        ("AKIA0000000000000 AKIA00000000000000", [("access", "AKIA00000000000000")]),
        (
            "secret=00112233445566aa",
            [("assign", "00112233445566aa"), ("hex", "00112233445566aa")],
        ),
        (f"use {FAKE_SECRET}== here", [("entropy", f"{FAKE_SECRET}==")]),
        (
            f"{'a' * 15}{'z' * 300}{FAKE_SECRET}",
            [("entropy", f"{'a' * 15}{'z' * 300}{FAKE_SECRET}")],
        ),
        (f"apikey: {FAKE_SECRET}", [("assign", FAKE_SECRET)]),
        (f"sha256: {FAKE_SECRET} and data:image/png;base64,{FAKE_SECRET}", []),
        (
            "3F2504E0-4F89-41D3-9A0C-0305E82C3301 wJalrXUtnFEMI7MDENGbPxRfiCYEXAMPLEKEY",
            [],
        ),
        ("AbstractSingletonProxyFactoryBean docs/v2/User_Guide/chapter-12/README", []),
        (
            "DocCGIXMLRPCRequestHandler NSUTF8StringEncoding PyCF_ALLOW_INCOMPLETE_INPUT",
            [],
        ),
        ("Donaudampfschifffahrtsgesellschaft ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij", []),
    ],
)
def test_detects_secrets_and_ignores_non_secrets(text, expected):
    assert scan_text(text) == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
    ids=len,
)
def test_detects_random_keys_with_high_recall(alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=32)) for seed in range(500)]
    assert sum(bool(scan_text(f"see {key}.")) for key in keys) >= 495


def test_custom_allowlist_skips_value_unless_assigned():
    scanner = SecretScanner(allowed_values=(re.escape(FAKE_SECRET),))
    assert scan_text(f"{FAKE_SECRET} token={FAKE_SECRET}", scanner) == [
        ("assign", FAKE_SECRET)
    ]


def test_redaction_handles_long_texts_and_edge_case_rows(spark):
    blob = base64.b64encode(random.Random(0).randbytes(300_000)).decode()
    filler = "é " * 300_000 + "z" * 200_000 + " " + "g1" * 100_000
    texts = [
        f"{filler} {FAKE_SECRET}",
        f"<{blob}>",
        *["token=00112233445566aa, é"] * 2,
        *BLANK_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, None, None, 3, 4, 5]), "secrets"
    )
    assert collect_sorted_rows(redact_secrets(docs, "*").select("doc_id", "text")) == [
        (1, f"{filler} *"),
        (2, "<*>"),
        *zip((3, 4, 5), BLANK_TEXTS),
        *[(None, "token=*, é")] * 2,
    ]
    rows_by_id = collect_by_id(find_secrets(docs))
    assert rows_by_id[1].secrets == [("entropy", len(filler) + 1, len(texts[0]))]
    assert rows_by_id[3].secrets == find_secrets(docs.limit(0)).collect() == []


def test_query_matches_reference_regexes(spark, sample_dir):
    rows_by_id = collect_by_id(queries.secret_scan(spark, sample_dir))
    for doc_id, text in (
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    ):
        spans_by_kind = {
            "assign": [
                m.span()
                for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I)
                if len(m[2]) >= 12
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
            ],
            "hex": [
                m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
            ],
        }
        spans = [
            (kind, *span)
            for kind, kind_spans in spans_by_kind.items()
            for span in kind_spans
        ]
        serialized = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert rows_by_id[doc_id][1:5] == (*map(len, spans_by_kind.values()), digest)
        assert set(filter(None, serialized.split(","))) <= set(
            rows_by_id[doc_id].spans.split(",")
        )


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        "😀 My_Token' = 'AKIA00000000000000' secret=short",
        "apikey:00112233445566aa",
        None,
    ]
    documents(spark, texts).write.parquet(DOCUMENTS.path(tmp_path))
    expected = [
        (1, 1, 0, "assign:5:33,access:15:33"),
        (1, 0, 1, "assign:0:23,hex:7:23"),
    ]
    assert collect_sorted_rows(queries.secret_scan(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate([*expected, (0, 0, 0, "")])
    ]
