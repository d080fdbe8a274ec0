"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Both sides are converted to templates that replace those tokens with typed placeholders, and sliding
windows (n-grams) of the templates are hash-joined. Matches at the same offset between a document
and an item form an alignment, which counts if it fills the item's slots consistently. Only built-in
Spark functions are used.

Adjacent windows share a run of tokens, called their core. A document's cores are looked up first,
and windows are generated only around cores that may occur in an item. This prefilter has no false
negatives.

A common phrase can occur in thousands of items and millions of documents. If it is too short to be
a leak by itself, it is looked up only for candidate pairs already matched by another window.

A slot-dense item, such as an arithmetic problem, is also looked up by its full template, in which
arithmetic operators count as literals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.corpus import hide_partitioning, checkpoint_df, sanitize_text

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and currency. Plurals in "s" also match.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard yd mile
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter liter millilitre litre cup pint quart gallon
    second sec minute min hour hr day week month year
    mph kph degree celsius fahrenheit percent
    dollar cent euro yen rupee usd eur gbp
""".split()

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Up to three capitalised words form one token, so "Mary Ann" can fill the same slot as "Tom".
_CAPITALISED = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
_PLAIN_TOKEN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++)*+"
_TOKEN = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}+|{_PLAIN_TOKEN}"
_SIGNS = "-+*/^=<>%−×÷"

# Maximum size of a broadcast Bloom filter in 64-bit words; must be a power of two. With 20 million
# benchmark windows, the false positive rate is about 1%.
FILTER_WORDS = 1 << 22

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for benchmark leak detection.

    Windows have `window` tokens. A shorter item forms a single window, and items with fewer than
    `shortest_item` tokens are skipped as too generic. A window with fewer than `literals` literal
    words is too unspecific as a template and must match verbatim, unless its item's full template
    matches and has a literal word or arithmetic operator. A document contains an item if its
    windows cover `tokens` of the item's tokens, or the fraction `coverage` of a shorter item.

    An alignment's consistency is the number of distinct slot values in the item divided by the
    number of distinct (item value, document value) pairs. Names are also checked in the reverse
    direction. If it scores below `consistency`, only its verbatim windows count.
    """

    window: int = 7
    shortest_item: int = 4
    literals: int = 3
    tokens: int = 13
    coverage: float = 0.7
    consistency: float = 0.8

    def is_leak(self, covered: Column) -> Column:
        """Whether `covered` tokens meet the leak threshold for an item of length `item_tokens`."""
        return covered >= F.least(
            F.lit(self.tokens), self.coverage * F.col("item_tokens")
        )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _tokenize_variants(texts: DataFrame, signs: bool = False) -> DataFrame:
    """Return two variants per text: one with `names`, and a case-insensitive one without.

    `text` is replaced by uppercase `tokens` and their `template`. It is tokenised only once,
    since splitting the names on spaces gives the tokens of the second variant.
    """
    units = [f"{unit}{suffix}".upper() for unit in UNITS for suffix in ("", "s")]
    numbers = [word.upper() for word in NUMBER_WORDS]

    def mask_token(token: Column, default: Column) -> Column:
        masked = (
            F.when(token < "A", NUMBER)
            .when(
                token.isin(numbers + units),
                F.when(token.isin(numbers), NUMBER).otherwise(UNIT),
            )
            .otherwise(default)
        )
        return F.when(token.isin(*_SIGNS), token).otherwise(masked) if signs else masked

    def mask_token_or_name(raw_token: Column, token: Column) -> Column:
        is_capitalised = token.startswith(F.left(raw_token, F.lit(1))) & (
            raw_token != token
        )
        return mask_token(token, F.when(is_capitalised, NAME).otherwise(token))

    def make_variant(names: bool, tokens: Column, template: Column) -> Column:
        return F.struct(
            F.lit(names).alias("names"),
            tokens.alias("tokens"),
            template.alias("template"),
        )

    def build_both_variants(raw_tokens: Column) -> Column:
        def with_names(tokens: Column) -> Column:
            return make_variant(
                True, tokens, F.zip_with(raw_tokens, tokens, mask_token_or_name)
            )

        def without_names(tokens: Column) -> Column:
            return make_variant(
                False, tokens, F.transform(tokens, lambda t: mask_token(t, t))
            )

        return _bind_once(
            F.upper(F.array_join(raw_tokens, "\n")),
            lambda upper: F.array(
                _bind_once(F.split(upper, "\n"), with_names),
                _bind_once(
                    F.split(F.replace(upper, F.lit(" "), F.lit("\n")), "\n"),
                    without_names,
                ),
            ),
        )

    raw_tokens = F.regexp_extract_all(
        "text", F.lit(_TOKEN + (f"|[{_SIGNS}]" if signs else "")), 0
    )
    # A generator keeps the optimiser from repeating the tokenisation in inferred filters.
    variants = texts.select("*", F.inline(_bind_once(raw_tokens, build_both_variants)))
    return variants.filter(F.get("tokens", 0) != "").drop("text")


def _windows(
    templates: DataFrame, first: Column, last: Column, search: LeakSearchConfig
) -> DataFrame:
    """Return `key` and `values` of the `width`-token window at each `place`, `first` to `last`."""
    position, width = F.col("place"), F.col("width")

    def elements(column: str) -> list[Column]:
        return [
            F.when(width > i, F.get(column, position + i)) for i in range(search.window)
        ]

    n_literals = reduce(
        add, (F.when(t >= "A", 1).otherwise(0) for t in elements("template"))
    )
    template_key = F.when(
        n_literals >= search.literals, F.xxhash64("names", *elements("template"))
    )
    key = template_key.otherwise(F.xxhash64("names", *elements("tokens")))
    first = F.greatest(first, F.lit(0))
    last = F.least(last, F.size("template") - width)
    return (
        templates.withColumn(
            "place", F.explode(F.when(last >= first, F.sequence(first, last)))
        )
        .withColumns({"key": key, "values": F.slice("tokens", position + 1, width)})
        .withColumn("dense", n_literals < search.literals)
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    return items.withColumn("wording", F.xxhash64("text"))


def _build_item_windows(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    length = F.size("template")
    templates = _tokenize_variants(_prepare_benchmark_items(benchmark))
    templates = templates.filter(length >= search.shortest_item)
    templates = templates.withColumn("width", F.least(length, F.lit(search.window)))
    return _windows(templates, F.lit(0), length, search).select(
        "key",
        "item_id",
        F.xxhash64("item_id", "wording", "names").alias("reading"),
        length.alias("item_tokens"),
        F.col("place").alias("item_place"),
        F.col("values").alias("item_values"),
        F.slice("template", F.col("place") + 1, "width").alias("kinds"),
        F.when(F.col("dense"), F.col("wording")).alias("dense_wording"),
    )


def _flag_common_phrases(windows: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Flag an item's most common windows as `stock` while their total coverage is not a leak."""
    key_counts = hide_partitioning(
        windows.groupBy("key").agg(F.count("*").alias("holders"))
    )
    by_frequency = Window.partitionBy("reading").orderBy(
        F.desc("holders"), "item_place"
    )
    token_positions = F.sequence(
        "item_place", F.col("item_place") + F.size("kinds") - 1
    )
    cumulative_positions = F.collect_list(
        F.when(F.col("rank") <= search.tokens, token_positions)
    )
    covered = F.size(
        F.array_distinct(F.flatten(cumulative_positions.over(by_frequency)))
    )
    return (
        windows.join(key_counts, "key")
        .withColumn("rank", F.row_number().over(by_frequency))
        .withColumn("stock", (F.col("holders") > 1) & ~search.is_leak(covered))
        .drop("holders", "rank")
    )


def _bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str] = ("key",)
) -> DataFrame:
    """Keep `rows` where any of `keys` is in a Bloom filter of `wanted`, without shuffling them."""

    def word_index(key: str) -> Column:
        return F.col(key).bitwiseAND(FILTER_WORDS - 1)

    def mask(key: str) -> Column:
        return F.expr(
            " | ".join(
                f"shiftleft(1L, int({key} >> {bit}))" for bit in (40, 46, 52, 58)
            )
        )

    bloom = wanted.groupBy(word_index("key").alias("word")).agg(
        F.bit_or(mask("key")).alias("bits")
    )
    for key in keys:
        broadcast_bloom = F.broadcast(bloom.withColumnRenamed("bits", f"{key}_bits"))
        rows = rows.join(
            broadcast_bloom, word_index(key) == F.col("word"), "left"
        ).drop("word")
    conditions = (
        F.col(f"{key}_bits").bitwiseAND(mask(key)) == mask(key) for key in keys
    )
    return rows.filter(reduce(or_, conditions))


def _find_candidate_windows(
    templates: DataFrame, wanted: DataFrame, widths: list[int], search: LeakSearchConfig
) -> DataFrame:
    """Return windows of the given `widths` whose core probably occurs in a `wanted` window.

    Every `stride` consecutive windows share one core, from the start of the last to the end of the
    first. Windows can match by template or verbatim, so each core is looked up both ways. For the
    variant without names the template is enough, since equal tokens then have equal templates.
    """
    start, width = F.col("start"), F.col("width")
    stride = F.shiftright(width + 1, 1)

    def hash_core(column: str) -> Column:
        return F.xxhash64(width, F.slice(column, start + 1, width - stride + 1))

    item_cores = (
        wanted.withColumn("width", F.size("kinds"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), stride - 1)))
        .select(
            F.explode(F.array(hash_core("kinds"), hash_core("item_values"))).alias(
                "key"
            )
        )
    )
    return (
        templates.withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("template") - 1, stride))
        )
        .withColumns(
            {
                "core": hash_core("template"),
                "words": F.when(F.col("names"), hash_core("tokens")),
            }
        )
        .transform(_bloom_prefilter, item_cores, ["core", "words"])
        .transform(_windows, start - stride + 1, start, search)
    )


def _find_full_matches(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Find full-template matches of `items` in `texts`, returning each as a single window."""

    def hash_window(position: Column, width: Column) -> Column:
        return F.xxhash64("names", F.slice("template", position + 1, width))

    position = F.col("place")
    length = F.col("item_tokens")
    prefix_len = F.lit(search.shortest_item)
    item_templates = checkpoint_df(
        _tokenize_variants(items, signs=True)
        .filter(F.exists("template", lambda token: ~token.isin(NUMBER, NAME, UNIT)))
        .select(
            hash_window(F.lit(0), F.size("template")).alias("key"),
            hash_window(F.lit(0), prefix_len)
            .bitwiseAND(FILTER_WORDS - 1)
            .alias("head"),
            "item_id",
            F.xxhash64("item_id", "wording", "names", F.lit("whole")).alias("reading"),
            F.size("template").alias("item_tokens"),
            F.lit(0).alias("item_place"),
            F.col("tokens").alias("item_values"),
            F.col("template").alias("kinds"),
        )
        .filter(length >= prefix_len)
    )
    return (
        _tokenize_variants(texts, signs=True)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("template") - 1)))
        .withColumn(
            "head", hash_window(position, prefix_len).bitwiseAND(FILTER_WORDS - 1)
        )
        .join(F.broadcast(item_templates.select("head", length).distinct()), "head")
        .withColumn("key", hash_window(position, length))
        .transform(_bloom_prefilter, item_templates)
        .select(
            "row",
            "place",
            "key",
            F.slice("tokens", position + 1, length).alias("values"),
        )
        .join(item_templates.drop("head"), "key")
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return matching windows for document-item pairs that share more than a common phrase."""
    item_windows = checkpoint_df(
        _flag_common_phrases(_build_item_windows(benchmark, search), search)
    )
    widths, n_dense = item_windows.agg(
        F.collect_set(F.size("kinds")), F.count("dense_wording")
    ).first()
    dense_hashes = item_windows.select("dense_wording").toDF("wording")
    item_windows = item_windows.drop("dense_wording")
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    texts = docs.select(row_key, sanitize_text().alias("text"))
    windows = _find_candidate_windows(
        _tokenize_variants(texts), item_windows, widths or [search.window], search
    )
    windows = checkpoint_df(
        _bloom_prefilter(windows, item_windows).select("row", "place", "key", "values")
    )
    seed_matches = checkpoint_df(windows.join(item_windows.filter("NOT stock"), "key"))
    pairs = seed_matches.select("row", "reading").distinct()
    common_matches = pairs.join(item_windows.filter("stock"), "reading").join(
        windows, ["row", "key"]
    )
    matches = seed_matches.unionByName(common_matches).drop("stock")
    if n_dense:
        items = _prepare_benchmark_items(benchmark).join(
            dense_hashes.dropna(), "wording", "left_semi"
        )
        matches = matches.unionByName(
            checkpoint_df(_find_full_matches(texts, items, search))
        )
    return matches.select("row.*", "*").drop("row")


def _consistency_score(bindings: Column) -> Column:
    def distinct_ratio(pairs: Column, field: str) -> Column:
        n_distinct = F.size(F.array_distinct(pairs[field]))
        return F.coalesce(F.try_divide(n_distinct, F.size(pairs)), F.lit(1))

    name_bindings = F.filter(bindings, lambda binding: binding["kinds"] == NAME)
    return F.least(
        distinct_ratio(bindings, "item_values"), distinct_ratio(name_bindings, "values")
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Aggregate matches into leaks. Each collected set is bounded by one benchmark item's size."""
    pair_columns = [*_ROW_KEY, "item_id", "reading", "item_tokens"]
    tokens = find_matching_windows(docs, benchmark, search).select(
        *pair_columns,
        "item_place",
        (F.col("place") - F.col("item_place")).alias("shift"),
        (F.col("values") == F.col("item_values")).alias("verbatim"),
        F.posexplode(F.arrays_zip("kinds", "item_values", "values")).alias(
            "at", "filling"
        ),
    )
    token_index = F.col("item_place") + F.col("at")
    is_slot = F.col("filling.kinds").isin(NUMBER, NAME, UNIT)
    alignments = tokens.groupBy(*pair_columns, "shift").agg(
        F.collect_set(token_index).alias("matched"),
        F.collect_set(F.when(F.col("verbatim"), token_index)).alias("copied"),
        F.collect_set(F.when(is_slot, F.col("filling"))).alias("fillings"),
    )
    is_consistent = _consistency_score(F.col("fillings")) >= search.consistency
    covered_indices = F.when(is_consistent, F.col("matched")).otherwise(F.col("copied"))
    verbatim_index = F.when(
        F.array_contains("copied", F.col("token_no")), F.col("token_no")
    )
    covered = F.col("covered")
    length = F.col("item_tokens")
    return (
        alignments.withColumn("token_no", F.explode(covered_indices))
        .groupBy(*pair_columns)
        .agg(
            F.size(F.collect_set("token_no")).alias("covered"),
            F.size(F.collect_set(verbatim_index)).alias("copied"),
        )
        .filter(search.is_leak(covered))
        .groupBy(*_ROW_KEY, "item_id")
        .agg(
            F.max(covered / length).alias("coverage"),
            (F.max(F.col("copied") / length) < F.max(covered / length)).alias(
                "reparameterised"
            ),
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document in `docs` (`doc_id`, `text`) and `benchmark` item it contains.

    The columns are `doc_id`, `item_id`, `coverage` (the fraction of the item's tokens matched)
    and `reparameterised` (whether slot values differ). Punctuation, spacing and case are ignored,
    except that a substituted name matches only if it is capitalised, and substituted numbers in
    an arithmetic problem match only if its operators are unchanged.
    A bounded-size Bloom filter is broadcast, and only windows that pass it are shuffled. Strip any
    long shared instruction from the items first, or a document that quotes it will match them all.

    Null and empty texts never match. Null ids are passed through, duplicate rows count once,
    other columns are ignored, and an empty input produces no rows.
    """
    return _compute_leaks(docs, benchmark, search).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks` and return the rest unchanged."""
    leaks = checkpoint_df(_compute_leaks(docs, benchmark, search).select(*_ROW_KEY))
    join_cond = docs.doc_id.eqNullSafe(leaks.doc_id) & (
        F.xxhash64(docs.text) == leaks.text_hash
    )
    return docs.join(leaks, join_cond, "left_anti")
