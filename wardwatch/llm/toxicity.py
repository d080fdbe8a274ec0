"""Detect toxic passages by finding the maximal-scoring segments of a text.

Each word is scored by its log-odds of appearing in a toxic versus a clean document, under a
Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A linear scan finds all maximal-scoring segments
(Ruzzo and Tompa, 1999). In n clean words, about K n exp(-lambda s) segments reach score s by chance
(Karlin and Altschul, 1990). Fitting this extreme-value distribution to the clean examples makes
segments comparable across text lengths. Logistic calibration converts their combined evidence into
a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.corpus import checkpoint_df, sanitize_text
from wardwatch.llm.tokens import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    shingles,
    slice_text_batches,
)

_SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start: int, end: int, log_odds: double>>"
)

# Non-ASCII punctuation, symbols and whitespace.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"

# A word is significant if its log-odds exceed the minimum by this many standard errors.
_LEAST_LOG_ODDS, _STANDARD_ERRORS = 1.0, 2.0

# Cap on the score of all other words, so that segments end even when few words are significant.
_MAX_BACKGROUND_SCORE = -0.01


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, preserving code point offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return TokenizedTexts(normalized, PUNCTUATION_TABLE)


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[tuple[int, int, float]]:
    """Return `(first, last, score)` for every maximal-scoring segment, in linear time.

    The sequence has positive `scores` at the ascending `positions`, and `background` elsewhere.
    """
    segments, cumulative_gain = [], 0.0
    for position, score in zip(positions, scores):
        first, start_sum = position, cumulative_gain + position * background
        end_sum = start_sum + score
        cumulative_gain += score - background
        prev_index = len(segments) - 1
        while prev_index >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, back_pointer = segments[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del segments[prev_index:]
            prev_index = back_pointer
        segments.append((first, position, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of significant `words`, their `log_odds`, and the score for all other words."""

    words: np.ndarray
    log_odds: np.ndarray
    background: float

    def _segments(self, tokens: TokenizedTexts) -> pa.Array:
        hashes = tokens.hashes.view(np.int64)
        positions = np.flatnonzero(pc.is_in(hashes, pa.array(self.words)))
        scores = self.log_odds[np.searchsorted(self.words, hashes[positions])].tolist()
        spans, offsets = [], [0]
        for start, end in pairwise(np.searchsorted(positions, tokens.bounds)):
            spans += find_maximal_segments(
                positions[start:end].tolist(), scores[start:end], self.background
            )
            offsets.append(len(spans))
        first, last, score = np.array(spans).reshape(-1, 3).T
        segments = pa.StructArray.from_arrays(
            [
                tokens.start_of(first.astype(int)),
                tokens.end_of(last.astype(int)),
                score,
            ],
            ["start", "end", "log_odds"],
        )
        by_text = pa.ListArray.from_arrays(offsets, segments)
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), by_text], ["n_words", "segments"]
        )

    def scan(self, docs: DataFrame, key_col: str) -> DataFrame:
        """Return `key_col`, `n_words` and all maximal-scoring `segments` for each text."""

        @F.arrow_udf(_SEGMENTS_SCHEMA)
        def scan_texts(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._segments(_tokenize(batch["text"])) for batch in slices]
            )

        return docs.select(key_col, F.inline(F.array(scan_texts(sanitize_text()))))


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    The expected number of segments per word scoring at least s is exp(`log_rate` - `decay` * s).
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> NullDistribution:
        """Fit the tail to scanned clean texts using peaks over threshold, set at the median.

        One pseudo-observation shrinks the decay towards 1, the theoretical value for log-odds.
        """
        peaks_df = clean_df.select(F.explode("segments.log_odds").alias("peak"))
        threshold = peaks_df.agg(F.median(F.round("peak", 2))).first()[0] or 0.0
        excess_df = peaks_df.select((F.col("peak") - threshold).alias("excess")).filter(
            "excess > 0.01"
        )
        count, total = excess_df.agg(F.count("*"), F.sum("excess")).first()
        n_words = clean_df.agg(F.sum("n_words")).first()[0] or 1
        decay = (count + 1) / ((total or 0) + 1)
        return cls(math.log((count + 1) / n_words) + decay * threshold, decay)

    def surprise(self, log_odds: Column) -> Column:
        """Return the negative log expected count of such segments in a clean text of `n_words`."""
        return (
            self.decay * log_odds
            - self.log_rate
            - F.log(F.greatest("n_words", F.lit(1)))
        )

    def p_value(self, log_odds: Column) -> Column:
        """Return the probability that a clean text of `n_words` has a segment scoring this high."""
        return -F.expm1(-F.exp(-self.surprise(log_odds)))

    def evidence(self) -> Column:
        """Return the log-scaled sum of `surprise` over a text's segments.

        Each term goes through softplus, so chance-level segments contribute almost nothing.
        """

        def add_softplus(acc: Column, log_odds: Column) -> Column:
            surprise = self.surprise(log_odds)
            return (
                acc + F.greatest(surprise, F.lit(0)) + F.log1p(F.exp(-F.abs(surprise)))
            )

        return F.log1p(F.aggregate("segments.log_odds", F.lit(0.0), add_softplus))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a null distribution and logistic calibration."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def _judge(self, docs: DataFrame, key_col: str, significance: float) -> DataFrame:
        def with_p_value(segment: Column) -> Column:
            return segment.withField("p_value", self.chance.p_value(segment.log_odds))

        segments = F.transform("segments", with_p_value)
        score = 1 / (1 + F.exp(-self.intercept - self.slope * self.chance.evidence()))
        passages = F.filter(segments, lambda segment: segment.p_value <= significance)
        scanned_df = self.lexicon.scan(docs, key_col)
        return scanned_df.select(
            key_col, score.alias("score"), passages.alias("passages")
        )

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Return `doc_id`, `score` and `passages` for each row of `docs` (`doc_id`, `text`).

        `score` is the probability that the text is toxic, and depends only on the text. `passages`
        contains the `start`, `end` (code points, exclusive), `log_odds` and `p_value` of every
        segment whose p-value is at most `significance`. Null and empty texts get the lowest score.
        Null and duplicate ids pass through, other columns are ignored, and empty input returns an
        empty DataFrame.
        """
        return self._judge(docs, "doc_id", significance)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` scoring below `threshold`, unchanged and without a shuffle."""
        nested_df = docs.select(F.struct("*").alias("row"), "text")
        return (
            self._judge(nested_df, "row", 0.0)
            .filter(F.col("score") < threshold)
            .select("row.*")
        )


def _add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a word-trigram MinHash as `family`, shared by duplicates and most near-duplicates."""
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch["text"])
        minhashes = [
            shingles(word_hashes, min(len(word_hashes), 3)).view(np.int64).min()
            for word_hashes in np.split(tokens.hashes, tokens.bounds[1:-1])
        ]
        yield batch.append_column("family", pa.array(minhashes))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of labelled texts, deduplicated by label and MinHash."""
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("toxic", sanitize_text().alias("text"))
        .mapInArrow(_add_minhash, "toxic boolean, text string, family bigint")
        .groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each word, per batch slice."""
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch["text"])
        order = np.argsort(tokens.hashes, kind="stable")
        hashes = tokens.hashes[order].view(np.int64)
        text_indices = tokens.owners()[order]
        is_new_word = np.diff(hashes, prepend=hashes[:1] - 1) != 0
        is_new_pair = is_new_word | (np.diff(text_indices, prepend=-1) != 0)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        offsets = np.flatnonzero(is_new_word)
        counts = [
            np.add.reduceat(is_new_pair & mask, offsets, dtype=int)
            for mask in (toxic, ~toxic)
        ]
        yield pa.record_batch([hashes[offsets], *counts], ["word", "toxic", "clean"])


def _fit_lexicons(examples_df: DataFrame, prior: float) -> list[Lexicon]:
    """Fit the full lexicon and its leave-one-out variants for toxic and clean examples."""
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts_df = examples_df.mapInArrow(
        _count_document_frequencies, "word bigint, toxic bigint, clean bigint"
    )
    counts_df = checkpoint_df(counts_df.groupBy("word").agg(*sum_exprs))
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts_df.agg(*sum_exprs).first()
    )
    toxic_prior = prior * total_toxic / (total_toxic + total_clean)

    def score_word(held_out_toxic: int, held_out_clean: int) -> Column:
        n_toxic = F.greatest(F.col("toxic") - held_out_toxic, F.lit(0)) + toxic_prior
        n_clean = F.greatest(F.col("clean") - held_out_clean, F.lit(0)) + (
            prior - toxic_prior
        )
        log_odds = F.log(n_toxic / total_toxic) - F.log(n_clean / total_clean)
        std_error = F.sqrt(1 / n_toxic + 1 / n_clean)
        return F.when(
            log_odds - _STANDARD_ERRORS * std_error > _LEAST_LOG_ODDS, log_odds
        )

    variants = {
        "full": score_word(0, 0),
        "as_toxic": score_word(1, 0),
        "as_clean": score_word(0, 1),
    }
    significant = counts_df.withColumns(variants).filter(
        F.coalesce(*variants).isNotNull()
    )
    significant = significant.toArrow().sort_by("word")
    word_tables = [
        significant.filter(significant[variant].is_valid()) for variant in variants
    ]
    toxic_background_rate = 1 - word_tables[0]["toxic"].to_numpy().sum() / total_toxic
    clean_background_rate = 1 - word_tables[0]["clean"].to_numpy().sum() / total_clean
    background = min(
        math.log(toxic_background_rate / clean_background_rate), _MAX_BACKGROUND_SCORE
    )
    return [
        Lexicon(table["word"].to_numpy(), table[variant].to_numpy(), background)
        for variant, table in zip(variants, word_tables)
    ]


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with Platt's smoothed targets and a small ridge.

    One clean pseudo-example with zero evidence makes a model with no training data predict clean.
    """
    evidence = np.append(evidence, 0.0)
    toxic = np.append(toxic, False)
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    design = np.column_stack([np.ones_like(evidence), evidence])
    ridge = 0.01
    weights = np.zeros(2)
    for _ in range(50):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (fitted * (1 - fitted)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted) - ridge * weights)
        weights += step / max(1, np.abs(step).max() / 2)
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    prior: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_examples` labels are used, sampled by a hash of the id. The sample bounds the data
    that is broadcast or collected, and all of its significant words are kept. `prior` is each
    word's document pseudo-count, split so that it favours neither class. Calibration uses
    leave-one-out counts, so each example is scored as if it were unseen.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Duplicate
    texts count once. With no toxic examples, the model classifies every text as clean.
    """
    examples_df = checkpoint_df(_sample_examples(docs, labels, max_examples))
    lexicon, toxic_loo_lexicon, clean_loo_lexicon = _fit_lexicons(examples_df, prior)
    scanned_df = checkpoint_df(
        toxic_loo_lexicon.scan(examples_df.filter("toxic"), "toxic").union(
            clean_loo_lexicon.scan(examples_df.filter("NOT toxic"), "toxic")
        )
    )
    null_dist = NullDistribution.fit(scanned_df.filter("NOT toxic"))
    calibration = scanned_df.select(
        null_dist.evidence().alias("evidence"), "toxic"
    ).toArrow()
    coeffs = _fit_logistic(
        calibration["evidence"].to_numpy(), calibration["toxic"].to_numpy()
    )
    return ToxicityModel(lexicon, null_dist, *coeffs)
