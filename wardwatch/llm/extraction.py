"""Extract the main text of web pages using per-host wrapper induction.

Each page's DOM tree is aligned with its host's most common tree by simple tree matching, which
assigns corresponding blocks to the same slot. Constant text in a slot is treated as template, and
varying text as content. Menus, adverts and comments also vary, so markup and link density are used
as well. Inference runs on page outlines only; the text itself is shuffled once, at the end.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardwatch.functions.documents import bind_once
from wardwatch.llm.corpus import checkpoint_df, sanitize_text
from wardwatch.llm.dom import IN_ARTICLE, IN_MAIN, parse_page, slots

_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "wording": pa.int64(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
        "region": pa.int32(),
        "title": pa.bool_(),
        "plain": pa.bool_(),
    }
)
_OUTLINE_TYPE = pa.struct({"skeleton": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass(frozen=True)
class RepetitionThreshold:
    """Text is constant if it occurs on at least `pages` and over `share` of its slot's pages."""

    pages: int
    share: float


# Plain blocks inside an `article` or `main` region are likely content, so use a stricter threshold.
TEMPLATE_THRESHOLD = RepetitionThreshold(pages=2, share=0.5)
PROSE_THRESHOLD = RepetitionThreshold(pages=5, share=0.9)

# Minimum average pages per distinct text for a slot to count as rotating slogans or adverts.
_ROTATION_PAGES = 5

# Link density above which a slot outside an article region is classified as a menu.
_MENU_LINK_DENSITY = 0.5

# Minimum fraction of a page's varying text an `article` or `main` region must hold to be selected.
_MIN_REGION_FRACTION = 0.25


def _parse_outline(html: str) -> tuple:
    skeleton, blocks = parse_page(html)
    return json.dumps(skeleton), [
        (
            block.node,
            int.from_bytes(
                blake2b(block.text.encode(), digest_size=8).digest(), signed=True
            ),
            len(block.text),
            block.link_chars,
            block.region,
            block.title,
            block.plain,
        )
        for block in blocks
    ]


def _parse_outlines(sources: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_outline(source.as_py()) for source in sources], _OUTLINE_TYPE
    )


def _extract_block_texts(sources: pa.Array) -> pa.Array:
    """Return the text of each page, with one line per block."""
    texts = (
        "\n".join(block.text for block in parse_page(page.as_py())[1])
        for page in sources
    )
    return pa.array([text.encode() for text in texts], pa.string())


def _assign_slot_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = (
            map(json.loads, batch[name].to_pylist())
            for name in ("skeleton", "exemplar")
        )
        slot_names = pa.array(list(map(slots, *trees)), pa.list_(pa.string()))
        yield batch.select(["host", "skeleton"]).append_column("slots", slot_names)


def _align_blocks(outlines: DataFrame) -> DataFrame:
    """Return each page version's blocks with their `slot`, aligning each distinct tree once."""
    layout_counts = checkpoint_df(outlines.groupBy("host", "skeleton").count())
    exemplars = layout_counts.groupBy("host").agg(
        F.max(F.struct("count", "skeleton"))["skeleton"].alias("exemplar")
    )
    alignments = (
        layout_counts.join(checkpoint_df(exemplars), "host")
        .mapInArrow(
            _assign_slot_names, "host string, skeleton string, slots array<string>"
        )
        .withColumn(
            "slots", F.transform("slots", lambda name: F.xxhash64("host", name))
        )
    )
    return (
        outlines.join(checkpoint_df(alignments), ["host", "skeleton"])
        .select("version", "slots", F.posexplode("blocks").alias("block_no", "block"))
        .select(
            "version", "block_no", F.get("slots", "block.node").alias("slot"), "block.*"
        )
        .withColumn("prose", F.col("plain") & (F.col("region") > 0))
        .drop("node", "plain")
    )


def _get_threshold(field: str) -> Column:
    prose_threshold = F.when(F.col("prose"), getattr(PROSE_THRESHOLD, field))
    return prose_threshold.otherwise(getattr(TEMPLATE_THRESHOLD, field))


def _infer_template(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the constant (`slot`, `wording`) pairs and statistics for the varying slots."""
    slot_page_counts = checkpoint_df(
        blocks.groupBy("slot").agg(F.count_distinct("version").alias("slot_pages"))
    )
    page_count = F.col("pages")
    text_stats = checkpoint_df(
        blocks.groupBy("slot", "wording")
        .agg(
            F.count_distinct("version").alias("pages"),
            *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
            *(F.max(name).alias(name) for name in ("region", "prose")),
        )
        .join(slot_page_counts, "slot")
        .withColumn(
            "constant",
            (page_count >= _get_threshold("pages"))
            & (page_count > _get_threshold("share") * F.col("slot_pages")),
        )
    )
    is_rotating = ~F.col("prose") & (page_count >= _ROTATION_PAGES)
    is_link_dense = F.col("link_chars") > _MENU_LINK_DENSITY * F.col("chars")
    is_menu = is_link_dense & (F.col("region") < IN_ARTICLE)
    varying_slots = (
        text_stats.where("NOT constant")
        .groupBy("slot", "slot_pages")
        .agg(
            F.avg("pages").alias("pages"),
            *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
            *(F.max(name).alias(name) for name in ("region", "prose")),
        )
        .select(
            "slot",
            (is_rotating | is_menu).alias("furniture"),
            (F.col("chars") / F.col("slot_pages")).alias("usual_chars"),
        )
    )
    return text_stats.where("constant").select(
        "slot", "wording", "constant"
    ), checkpoint_df(varying_slots)


def _sum_block_field(blocks: Column, field: str) -> Column:
    return F.aggregate(blocks, F.lit(0.0), lambda acc, block: acc + block[field])


def _drop_template_blocks(blocks: Column) -> Column:
    """Drop constant blocks, but keep mostly constant prose, which indicates duplicate pages."""
    prose_blocks = F.filter(blocks, lambda block: block.prose)
    constant_prose = F.filter(prose_blocks, lambda block: block.constant)
    return bind_once(
        2 * _sum_block_field(constant_prose, "chars")
        > _sum_block_field(prose_blocks, "chars"),
        lambda is_duplicate: F.filter(
            blocks, lambda block: ~block.constant | (block.prose & is_duplicate)
        ),
    )


def _select_content_region(blocks: Column) -> Column:
    """Return the narrowest region holding at least `_MIN_REGION_FRACTION` of the expected text."""
    distinct_slots = F.array_distinct(
        F.transform(
            blocks, lambda block: block.dropFields("block_no", "chars", "constant")
        )
    )

    def has_enough_text(region: int) -> Column:
        region_slots = F.filter(distinct_slots, lambda slot: slot.region >= region)
        return _sum_block_field(
            region_slots, "usual_chars"
        ) >= _MIN_REGION_FRACTION * _sum_block_field(distinct_slots, "usual_chars")

    return (
        F.when(has_enough_text(IN_ARTICLE), IN_ARTICLE)
        .when(has_enough_text(IN_MAIN), IN_MAIN)
        .otherwise(0)
    )


def _select_article_blocks(blocks: Column) -> Column:
    """Return the content region's block indices, including outside titles if it has no title."""

    def filter_by_region(region: Column) -> Column:
        return bind_once(
            F.exists(blocks, lambda block: block.title & (block.region >= region)),
            lambda has_title: F.filter(
                blocks,
                lambda block: (block.region >= region) | (block.title & ~has_title),
            ),
        )

    return bind_once(_select_content_region(blocks), filter_by_region)["block_no"]


def _select_blocks_per_version(outlines: DataFrame) -> DataFrame:
    """Return the content block indices (`chosen`) for each page `version`."""
    blocks = checkpoint_df(_align_blocks(outlines))
    constant_texts, varying_slots = _infer_template(blocks)
    block = F.struct(
        "block_no",
        "slot",
        "chars",
        "region",
        "title",
        "prose",
        F.col("constant").isNotNull().alias("constant"),
        F.coalesce("usual_chars", "chars").alias("usual_chars"),
    )
    return (
        blocks.join(varying_slots, "slot", "left")
        .where("furniture IS NOT TRUE")
        .join(constant_texts, ["slot", "wording"], "left")
        .groupBy("version")
        .agg(F.sort_array(F.collect_list(block)).alias("blocks"))
        .select(
            "version",
            bind_once(
                _drop_template_blocks(F.col("blocks")), _select_article_blocks
            ).alias("chosen"),
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each of `pages` (`page_id`, `url`, `html`).

    The text consists of the page's content blocks in order, separated by blank lines. Within a
    block, character references are decoded and whitespace is collapsed. Pages with identical text
    count once during wrapper induction. If a page is its host's only page, or its URL has no host,
    there is nothing to compare it with, so only its markup and link density are used.

    Null, empty or textless HTML yields empty text, and malformed markup is parsed best-effort.
    Null IDs and duplicate rows are preserved, and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    html = sanitize_text("html")
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        F.struct("page_id", F.xxhash64("url", "html")).alias("page"),
    )
    host = F.lower(F.nullif(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit("")))
    outlines = checkpoint_df(
        keyed_pages.select(
            "page",
            F.coalesce(F.make_valid_utf8(host), F.md5(html)).alias("host"),
            F.arrow_udf(_parse_outlines, from_arrow_type(_OUTLINE_TYPE))(html).alias(
                "outline"
            ),
        ).select(
            "page", "host", "outline.*", F.xxhash64("host", "outline").alias("version")
        )
    )
    version_blocks = checkpoint_df(
        _select_blocks_per_version(outlines.drop("page").dropDuplicates(["version"]))
    )
    page_blocks = checkpoint_df(
        outlines.select("page", "version").distinct().join(version_blocks, "version")
    )

    def concat_selected_blocks(lines: Column) -> Column:
        return F.array_join(
            F.transform("chosen", lambda block_idx: F.get(lines, block_idx)), "\n\n"
        )

    lines = F.arrow_udf(_extract_block_texts, "string")(html).alias("lines")
    text = F.coalesce(
        bind_once(F.split("lines", "\n"), concat_selected_blocks), F.lit("")
    ).alias("text")
    # `page_blocks` grows with the input, so never broadcast it. A shuffle hash join avoids a sort.
    return (
        keyed_pages.select("page", "page_id", "url", lines)
        .join(page_blocks.hint("shuffle_hash"), "page", "left")
        .select("page_id", "url", text)
    )
