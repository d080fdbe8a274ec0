"""Document quality rules, evaluated as a short-circuit cascade of built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Ordering
the rules by rejection rate per unit cost minimises the expected work, so both are profiled on a
sample. Rule order affects performance but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.documents import bind_once
from wardwatch.llm.corpus import WORD_PATTERN, sanitize_text, split_words
from wardwatch.sources.scratch import cached

QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

REPEAT_WINDOW = 5

# Predicate on the text column, true to reject. A rule may also use the `QUALITY_METRICS` columns.
Rule = Callable[[Column], Column]

# Timings below this are indistinguishable from noise.
_TIMING_NOISE_SECONDS = 0.002


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _word_ratio_rule(max_ratio: float, pattern: str) -> Rule:
    return lambda text: _count(text, pattern) > max_ratio * F.col("n_words")


def _split_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _line_ratio_rule(max_ratio: float, pattern: str) -> Rule:
    def exceeds_ratio(lines: Column) -> Column:
        return F.size(
            F.filter(lines, lambda line: line.rlike(pattern))
        ) > max_ratio * F.size(lines)

    return lambda text: bind_once(_split_lines(text), exceeds_ratio)


def _has_duplicate_lines(text: Column) -> Column:
    """Check for too many duplicate lines. One duplicate, such as a title, is always allowed."""
    n_duplicates = F.col("n_dup_lines")
    return (n_duplicates > 1) & (n_duplicates > 0.3 * F.size(_split_lines(text)))


# Rules that apply to any whitespace-delimited language, adapted from those published for the
# Gopher and C4 corpora.
RULES: Mapping[str, Rule] = {
    "word_length": lambda _: ~F.try_divide("word_chars", "n_words").between(2, 14),
    "symbols": lambda _: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "duplicate_lines": _has_duplicate_lines,
    "stammering": _word_ratio_rule(0.3, r"(?<!\S)(\S++)(?=\s++\1(?!\S))"),
    "letterless_words": _word_ratio_rule(0.3, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    "capitals": _word_ratio_rule(0.3, r"\p{Lu}{2,}+(?!\p{Ll})"),
    "exclamations": _word_ratio_rule(0.2, "!+"),
    "bullet_lines": _line_ratio_rule(0.9, r"^\s*+[-*•‣◦]\s"),
    "cut_off_lines": _line_ratio_rule(0.3, r"(?:\.\.\.|…)\s*+$"),
    "placeholder_text": lambda text: text.rlike("(?i)lorem ipsum"),
    "broken_encoding": _word_ratio_rule(0.01, "\ufffd"),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by an n-gram that occurs more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_repeated)["start"])

    def count_covered_words(repeats: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(repeats, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(repeats, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    # Most texts have no repeats. A cheap hash check detects that, so only the rest need a sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                bind_once(sorted_ngrams, find_repeated_starts), count_covered_words
            )
        )
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            _count(text, "[#*$%&|<>]"),
            bind_once(
                _split_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        ]
        return F.struct(
            [
                value.cast("bigint").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            ]
        )

    return bind_once(split_words(text), build_metrics_struct)


def measure(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, computed from `text`, and a `base_failed` flag to `docs`.

    `word_chars` counts the code points in words and `n_symbols` counts the characters `#*$%&|<>`.
    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words covered by 5-grams that occur more than once. `base_failed` is true if the
    text has fewer than ten words or more than 20% of its words are repeated.
    """
    metrics = bind_once(sanitize_text(), _compute_metrics)
    # A generator stops the optimiser from inlining this into every downstream rule and filter.
    metrics_df = docs.drop(*QUALITY_METRICS).select("*", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    return metrics_df.withColumn(
        "base_failed", (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    )


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and run time on the profiling sample."""

    name: str
    rejection_rate: float
    seconds: float


def _profile_condition(sample_df: DataFrame, condition: Column) -> tuple[float, float]:
    """Return the match rate and the best time of two runs, as the first includes compilation."""
    durations = []
    for _ in range(2):
        start_time = time.perf_counter()
        match_rate = sample_df.agg(F.avg(F.when(condition, 1).otherwise(0))).first()[0]
        durations.append(time.perf_counter() - start_time)
    return match_rate or 0.0, min(durations)


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = 2_000
) -> list[RuleProfile]:
    """Profile each rule separately on about `sample_size` documents, excluding base failures."""
    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    sample_df = measure(docs.select("text").sample(fraction, seed=0)).filter(
        "NOT base_failed"
    )
    with cached(sample_df.repartition(1)) as sample_df:
        _, overhead = _profile_condition(sample_df, sanitize_text() == "")
        timings = {
            name: _profile_condition(sample_df, rule(sanitize_text()))
            for name, rule in rules.items()
        }
    return [
        RuleProfile(name, rate, max(seconds - overhead, _TIMING_NOISE_SECONDS))
        for name, (rate, seconds) in timings.items()
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[str]:
    """Return rule names by descending rejections per second, breaking ties by lowest cost."""
    ranked = sorted(
        profiles, key=lambda rule: (-rule.rejection_rate / rule.seconds, rule.seconds)
    )
    return [rule.name for rule in ranked]


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the rules to `docs`, adding the columns from `measure` plus `kept` and `rejected_by`.

    `rejected_by` names the first failing rule, or `base` if the base check fails. If `order` is
    omitted it comes from `profile_rules`, so `rejected_by` may vary between runs; `kept` does not.

    Rows are evaluated independently, without a shuffle. Null and empty texts have no words and
    fail the base check. A rule that evaluates to null does not reject. Other columns pass through,
    but any named like an added column are overwritten. Empty input returns an empty DataFrame.
    """
    if order is None:
        order = order_rules_by_efficiency(profile_rules(docs, rules))
    if sorted(order) != sorted(rules):
        raise ValueError("the order must name each rule once")
    rejection_reason = F.when(F.col("base_failed"), "base")
    for name in order:
        rejection_reason = rejection_reason.when(rules[name](sanitize_text()), name)
    evaluated_df = measure(docs).withColumn("rejected_by", rejection_reason)
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())
