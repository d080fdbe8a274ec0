"""Detect and redact credentials, using regexes for known formats and entropy for unknown ones."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.corpus import sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

_CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_-]"

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class CharsetRule:
    """Entropy threshold for strings matching `pattern`: `bits` per character in any `window`."""

    pattern: str
    window: int
    bits: float


# Hexadecimal, single-case (base 32 and 36) and mixed-case (base 62 and 64) keys. Only the first
# matching rule applies. Nearly all random windows reach their charset's entropy threshold.
CHARSET_RULES = (
    CharsetRule(r"(?=.*[a-fA-F])[0-9a-fA-F]+", 24, 3.0),
    CharsetRule(r"(?=.*\d\D++\d)(?:[0-9a-z]+|[0-9A-Z]+)", 20, 3.3),
    CharsetRule(r"(?=[^a-z]*+[^A-Z]*+[A-Z]|.*\d[A-Za-z]++\d).+", 20, 3.6),
)

# Allowlist of harmless high-entropy strings: UUIDs, placeholders, alphabets and integrity hashes.
ALLOWED_VALUES = (
    r"(?i:.*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"(?i:.*(?:example|placeholder|changeme|redacted|xxxxxx).*)",
    r"(?i:.*(?:abcdefgh|01234567|qwertyui).*)",
    r"sha(?:256|384|512)-.*",
)

# Allowlist of prefixes that immediately precede checksums, revision ids and embedded files.
ALLOWED_CONTEXTS = (
    r"(?i:\b(?:md5|sha-?\d+|checksum|digest|commit|revision|etag)\W{1,4})",
    r";base64,",
)

_CONTEXT_CHARACTERS = 40


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over `value`.

    Each step changes two counts, so only two terms of the sum of count * log2(count) are updated.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = dict.fromkeys(value, 0), 0.0
    for i, incoming in enumerate(value):
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if i + 1 >= window:
            yield math.log2(window) - total / window
            outgoing = value[i + 1 - window]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]


def looks_like_words(value: str) -> bool:
    """Check if `value` resembles a name or path: long tokens with vowels, few embedded digits."""
    tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+", value)
    total_length = sum(map(len, tokens))
    return (
        total_length >= 3.2 * len(tokens)
        and len(re.findall("(?i)[aeiouy]", value)) >= 0.2 * total_length
        and len(re.findall(r"\d[A-Za-z]", value)) <= 1
    )


@dataclass(frozen=True)
class SecretScanner:
    """Scans a single text for secrets.

    An entropy candidate is ignored if it fully matches a pattern in `allowed_values`, directly
    follows a match of `allowed_contexts`, or satisfies `looks_like_words`. Known-pattern matches
    are always reported.

    By default, an assignment's span covers only its value. Set `with_names` to cover the whole
    assignment, starting at the key name (such as `password`).
    """

    classes: tuple[CharsetRule, ...] = CHARSET_RULES
    allowed_values: tuple[str, ...] = ALLOWED_VALUES
    allowed_contexts: tuple[str, ...] = ALLOWED_CONTEXTS
    with_names: bool = False

    @property
    def _candidate(self) -> str:
        return f"{_CANDIDATE_CHARACTER}{{{min(rule.window for rule in self.classes)},}}"

    def _looks_random(self, value: str) -> bool:
        for rule in self.classes:
            if re.fullmatch(rule.pattern, value):
                return any(
                    entropy >= rule.bits
                    for entropy in window_entropies(value, rule.window)
                )
        return False

    def _allowed(self, value: str, prefix: str) -> bool:
        return (
            any(re.fullmatch(pattern, value) for pattern in self.allowed_values)
            or any(
                re.search(rf"(?:{pattern})\Z", prefix)
                for pattern in self.allowed_contexts
            )
            or looks_like_words(value)
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` for each secret, sorted by start and kind.

        A single high-entropy window flags the entire candidate.
        """
        findings, matched_mask = [], bytearray(len(text))
        for kind, (pattern, min_length) in _PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                if end - start >= min_length:
                    findings.append(
                        (kind, match.start() if self.with_names else start, end)
                    )
                    matched_mask[start:end] = b"\1" * (end - start)
        for match in re.finditer(f"({self._candidate})={{0,2}}", text):
            start, end = match.span(1)
            prefix = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            if 0 in matched_mask[start:end] and self._looks_random(match[1]):
                if not self._allowed(match[1], prefix):
                    findings.append(("entropy", *match.span()))
        return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))

    def redact(self, text: str, marker: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start > cursor or not parts:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*parts, text[cursor:]])

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return a mask of texts with any pattern match or candidate, using a single regex pass."""
        prefilter = "|".join(
            [self._candidate, *(pattern for pattern, _ in _PATTERNS.values())]
        )
        return pc.match_substring_regex(texts, prefilter)


def _find_secret_spans(text: Column, scanner: SecretScanner) -> Column:
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_text = [[]] * len(texts)
        for i in np.flatnonzero(scanner.suspects(texts)):
            spans_by_text[i] = scanner.spans(texts[i].as_py())
        return pa.array(spans_by_text, pa.list_(_SPAN))

    return scan(text)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Offsets are in code points and `end` is exclusive. The kinds are `assign` (a value assigned to
    a password, token or key), `access` (a cloud access key), `hex` (16 or more hexadecimal digits)
    and `entropy` (any other high-entropy string that is not allowlisted). Spans of different kinds
    may overlap.

    Rows are scanned independently, without a shuffle. Null and empty texts have no secrets. Other
    columns pass through, but an existing `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", _find_secret_spans(sanitize_text(), scanner))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Replace every secret that `find_secrets` detects with `marker`. Null texts stay null.

    Overlapping or adjacent secrets are replaced by a single marker.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        mask = scanner.suspects(texts)
        redacted = [
            scanner.redact(text, marker) for text in texts.filter(mask).to_pylist()
        ]
        return pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))

    return docs.withColumn("text", redact(F.make_valid_utf8("text")))
