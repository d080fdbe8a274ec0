"""Mix data sources by temperature sampling, using only built-in Spark functions.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
natural distribution, and 0 makes it uniform. Each source fills its quota of the token budget by
cycling through its documents, which are hashed into blocks that are permuted on every epoch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardwatch.llm.corpus import checkpoint_df, sanitize_text, split_words

# Number of consecutive bisection steps whose midpoints are evaluated in one pass over the sources.
_BISECTIONS_PER_PASS = 7
_PASSES = 3

_TOLERANCE = 1e-9

_ADDED_COLUMNS = ["n_tokens", "weight", "epoch", "position"]


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for the mix.

    The chosen exponent is the largest for which the weights' normalised entropy is at least
    `entropy`. It is increased, up to 1, if a source would otherwise be sampled for more than
    `max_epochs` epochs. `budget` is the size of the mix in tokens and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must lie in 0..1, and max_epochs and budget be positive"
            )


def _compute_weight_profiles(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return each exponent's normalising constant, normalised entropy and max weight per token."""
    tokens = F.col("source_tokens")
    raw_weight = F.pow(tokens, "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    return sorted(
        sources.select(tokens, F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(raw_weight).alias("norm"),
            F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1)).alias(
                "evenness"
            ),
            (F.max(raw_weight / tokens) / F.sum(raw_weight)).alias("weight_a_token"),
        )
        .collect()
    )


def _bisect(sources: DataFrame, predicate: Callable[[Row], bool]) -> tuple[Row, Row]:
    """Return the weight profiles that bracket the exponent at which `predicate` becomes true."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        profiles = _compute_weight_profiles(
            sources, [low + (high - low) * i / steps for i in range(steps + 1)]
        )
        boundary_idx = next(
            (i for i, profile in enumerate(profiles) if predicate(profile)), steps + 1
        )
        lower = profiles[max(boundary_idx - 1, 0)]
        upper = profiles[min(boundary_idx, steps)]
        if lower is upper:
            break
        low, high = lower.exponent, upper.exponent
    return lower, upper


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add `exponent`, `weight` and `quota` (in tokens) to rows with positive `source_tokens`.

    Only one row per exponent is collected to the driver, so this scales to any number of sources.
    """
    total_tokens = sources.agg(F.sum("source_tokens")).first()[0] or 0
    budget = total_tokens if target.budget is None else target.budget
    if total_tokens and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} epochs of {total_tokens}"
        )

    def exceeds_max_epochs(profile: Row) -> bool:
        return profile.weight_a_token * budget > target.max_epochs + _TOLERANCE

    def is_too_skewed(profile: Row) -> bool:
        return (
            profile.evenness < target.entropy - _TOLERANCE
            and not exceeds_max_epochs(profile)
        )

    selected_profile = Row(exponent=1.0, norm=1.0)
    if total_tokens:
        lower, upper = _bisect(sources, is_too_skewed)
        selected_profile = upper if exceeds_max_epochs(lower) else lower
    weight = F.pow("source_tokens", selected_profile.exponent) / selected_profile.norm
    # The epsilon prevents floating-point error from dropping the last token of a full epoch.
    quota = F.floor(weight * budget * (1 + 1e-14))
    new_columns = {
        "exponent": F.lit(selected_profile.exponent),
        "weight": weight,
        "quota": quota,
    }
    return sources.withColumns(new_columns)


def _running_total(
    value_col: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    """Return the cumulative sum of `value_col` per window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _schedule_blocks(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return each sampled block with `readings`, its token offset in each epoch that uses it."""
    sources = checkpoint_df(
        blocks.groupBy("origin").agg(F.sum("block_tokens").alias("source_tokens"))
    )
    epochs = F.sequence(F.lit(0), F.expr("quota DIV source_tokens"))
    sort_keys = [F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"]
    offset_in_epoch = _running_total("block_tokens", ["origin", "epoch"], sort_keys)
    return (
        blocks.join(compute_source_weights(sources, target), "origin")
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "block_offset", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .filter("block_offset < quota")
        .groupBy("origin", "block", "weight", "quota")
        .agg(F.collect_list(F.struct("epoch", "block_offset")).alias("readings"))
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Resample `docs` (`doc_id`, `text`, `source`) to the target mix, with one row per occurrence.

    Adds the document's `n_tokens` (its word count, unless `tokens` is given), its source's
    `weight`, the zero-based `epoch`, and its `position` in the mix from 0 to 1. When sorted by
    position, every contiguous range follows the target weights. A source never exceeds its quota
    and falls short by less than one document. The result depends on `seed`, not on partitioning.
    With n documents there are about sqrt(n) blocks per source, so no task sorts many more rows than
    that, regardless of source size.

    Documents with no tokens, including those with null text, are dropped. A null source is treated
    as a separate source, and null IDs and duplicate rows as ordinary documents. Other columns are
    preserved unless an added column replaces them. Empty input returns an empty DataFrame.
    """
    tokens = F.size(split_words(sanitize_text())) if tokens is None else tokens
    passthrough_cols = docs.drop(*_ADDED_COLUMNS).columns
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    hashed_docs = docs.select(
        *(
            F.col(f"`{name}`").alias(f"kept_{i}")
            for i, name in enumerate(passthrough_cols)
        ),
        F.array("source").alias("origin"),
        F.pmod(doc_hash, F.lit(math.isqrt(docs.count()) + 1)).alias("block"),
        doc_hash.alias("draw"),
        F.explode(F.array(tokens.cast("bigint"))).alias("n_tokens"),
    ).filter("n_tokens > 0")
    blocks = checkpoint_df(
        hashed_docs.groupBy("origin", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
    )
    offset = F.col("block_offset") + F.col("within_block")
    n_tokens = F.col("n_tokens")
    return (
        hashed_docs.withColumn(
            "within_block", _running_total("n_tokens", ["origin", "block"], ["draw"])
        )
        .join(_schedule_blocks(blocks, target, seed), ["origin", "block"])
        .select("*", F.inline("readings"))
        .filter(offset + n_tokens <= F.col("quota"))
        .select(
            *(
                F.col(f"kept_{i}").alias(name)
                for i, name in enumerate(passthrough_cols)
            ),
            n_tokens,
            "weight",
            F.col("epoch").cast("int"),
            ((offset + n_tokens / 2) / F.col("quota")).alias("position"),
        )
    )
