"""Near-duplicate detection over word shingles, using SetSketch LSH and exact verification.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Assign documents with a matching band of registers to the same LSH bucket.
3. Compare each document with its bucket's pivot (most central member), first by likelihood from the
   registers, then on the full sets. This takes linear work and resolves most buckets of any size.
4. For buckets that still span multiple components, prune most members with an exact upper bound.
   Compare the rest in tiles of bounded size, emitting only edges that merge two components.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.components import connected_components
from wardwatch.llm.corpus import hide_partitioning, checkpoint_df, sanitize_text
from wardwatch.llm.setsketch import REGISTER_DTYPE, SetSketch
from wardwatch.llm.tokens import TokenizedTexts, shingles, slice_text_batches

# Fixed cost per document, in shingles, so the block budget also limits documents per block.
_DOCUMENT_OVERHEAD = 1_000

_PAIRS_PER_BATCH = 1_000

# Number of salt values used to spread exact duplicates of one text across tasks.
_DUPLICATE_SALT_BUCKETS = 256


@dataclass(frozen=True)
class _ShingleComparator:
    """Executor-side shingling, sketching and similarity checks."""

    shingle_words: int
    percent: int
    sketch: SetSketch

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = TokenizedTexts(texts)
        width = self.shingle_words
        shingle_hashes = shingles(tokens.hashes, width)
        shingle_sets = []
        for start, end in pairwise(tokens.bounds):
            if end - start >= width:
                hashes = shingle_hashes[start : end - width + 1]
            else:
                hashes = shingles(tokens.hashes[start:end], max(end - start, 1))
            hashes = np.sort(hashes.view(np.int64))
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = self._sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in shingle_sets],
                    "digest": [
                        hashlib.blake2b(s, digest_size=16).digest()
                        for s in shingle_sets
                    ],
                    "registers": [
                        row.tobytes() for row in self.sketch.registers(shingle_sets)
                    ],
                }
            )

    def shingle_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = pa.array(self._sets(batch["text"]), pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    def plausible_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = (pa.table(batch) for batch in batches)
        for pairs in (
            chunk for table in tables for chunk in table.to_batches(_PAIRS_PER_BATCH)
        ):
            _, is_candidate = self.sketch.estimate(
                self.sketch.unpack(pairs["registers"].to_pylist()),
                self.sketch.unpack(pairs["pivot_registers"].to_pylist()),
                pairs["n_shingles"].to_numpy() / pairs["pivot_size"].to_numpy(),
                self.percent / 100,
            )
            yield pairs.select(["doc_id", "pivot"]).filter(is_candidate)

    def similar(self, overlap, total_size):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return verified edges between a tile's two sides, skipping pairs already connected."""
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        vocabulary, shingle_ids = np.unique(shingle_sets.flatten(), return_inverse=True)
        encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        right_rows = np.flatnonzero(tile["right"].to_numpy())
        right_shingles = np.concatenate(
            [shingle_ids[:0], *(encoded_sets[i] for i in right_rows)]
        )
        right_offsets = np.cumsum(sizes[right_rows]) - sizes[right_rows]
        left_mask = np.zeros(len(vocabulary), np.int32)
        edges = []
        for left in np.flatnonzero(tile["left"].to_numpy()):
            left_mask[encoded_sets[left]] = 1
            overlap = np.add.reduceat(
                left_mask[right_shingles], right_offsets, dtype=np.int64
            )
            left_mask[encoded_sets[left]] = 0
            for right in right_rows[
                self.similar(overlap, sizes[left] + sizes[right_rows])
            ]:
                if components[right] != components[left]:
                    components[components == components[right]] = components[left]
                    edges.append((doc_ids[left], doc_ids[right]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
        )


def _find_shared_buckets(unique_sketches: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return `bucket`, `doc_id` and `pivot` for the non-pivot members of each LSH bucket.

    The pivot is the member with the largest total bucket size: among edited copies, the original.
    """
    band_bytes = sketch.band_size * REGISTER_DTYPE.itemsize
    band = F.col("band")
    bucket = F.xxhash64(
        band, F.substring("registers", band * band_bytes + 1, band_bytes)
    )
    banded = unique_sketches.withColumn(
        "band", F.explode(F.lit(list(range(sketch.bands))))
    )
    members = banded.select("doc_id", bucket.alias("bucket"))
    sizes = hide_partitioning(members.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    scored = checkpoint_df(
        members.join(sizes, "bucket").select("bucket", "doc_id", centrality)
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    )
    return (
        scored.join(hide_partitioning(pivots), "bucket")
        .filter("doc_id != pivot")
        .drop("centrality")
    )


def _build_pivot_edges(
    members: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    comparator: _ShingleComparator,
) -> DataFrame:
    candidate_pairs = (
        members.select("doc_id", "pivot")
        .distinct()
        .join(sketches, "doc_id")
        .join(sketches.toDF("pivot", "pivot_size", "pivot_registers"), "pivot")
        .mapInArrow(comparator.plausible_pairs, "doc_id bigint, pivot bigint")
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    return (
        candidate_pairs.join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .filter(
            comparator.similar(overlap, F.size("shingles") + F.size("pivot_shingles"))
        )
        .select("doc_id", "pivot")
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _filter_cross_component_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose values for `keys` occur in more than one component."""
    key_flags = df.groupBy(*keys).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return df.join(
        hide_partitioning(key_flags.filter("mixed")), list(keys), "left_semi"
    )


def _find_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets that span components, grouped by `hub` (their pivot's component).

    Buckets of one duplicate cluster share a hub, so each set is shuffled once rather than per band.
    """
    unresolved = _filter_cross_component_rows(
        _with_root(members, roots, "doc_id", "component"), "bucket"
    )
    with_hub = _with_root(unresolved, roots, "pivot", "hub")
    return with_hub.select("hub", "doc_id", "component").distinct()


def _within_reach(
    groups: DataFrame, shingle_sets: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Prune members whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes that one document contains every shingle a member shares with other components.
    It is exact, and eliminates the large groups caused by common boilerplate.
    """
    exploded = groups.join(shingle_sets, "doc_id").select(
        *groups.columns,
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    max_overlap, size = F.col("count"), F.col("size")
    candidates = (
        _filter_cross_component_rows(exploded, "hub", "shingle")
        .groupBy(*groups.columns, size)
        .count()
    )
    candidates = checkpoint_df(
        candidates.filter(comparator.similar(max_overlap, size + max_overlap))
    )
    min_sizes = hide_partitioning(
        candidates.groupBy("hub").agg(F.min(size).alias("smallest"))
    )
    can_match = comparator.similar(max_overlap, size + F.col("smallest"))
    return (
        candidates.join(min_sizes, "hub")
        .filter(can_match)
        .select(*groups.columns, size)
    )


def _assign_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks and list the blocks to compare each member against.

    Blocks in the hub's own component are numbered last and need no comparison with each other.
    """
    in_hub = F.col("component") == F.col("hub")
    cost = F.col("size") + _DOCUMENT_OVERHEAD
    block_counts = groups.groupBy("hub").agg(
        F.ceil(F.sum(F.when(~in_hub, cost).otherwise(0)) / block_shingles).alias(
            "outer"
        ),
        F.ceil(F.sum(F.when(in_hub, cost).otherwise(0)) / block_shingles).alias(
            "inner"
        ),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_hub, n_outer + F.pmod(id_hash, n_inner)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_hub, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return groups.join(
        hide_partitioning(block_counts.filter(n_outer > 0)), "hub"
    ).select(
        "hub",
        "doc_id",
        "component",
        block.alias("block"),
        partner_blocks.alias("partners"),
    )


def _build_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    block, partner = F.col("block"), F.col("partner")
    tile_cols = {
        "row": F.least(block, partner),
        "column": F.greatest(block, partner),
        "left": block <= partner,
        "right": block >= partner,
    }
    return (
        tiles.join(shingle_sets, "doc_id")
        .withColumn("partner", F.explode("partners"))
        .drop("partners")
        .withColumns(tile_cols)
        .groupBy("hub", "row", "column")
        .applyInArrow(
            lambda tile: comparator.link_tile(tile), "doc_id bigint, other_id bigint"
        )
    )


def _build_exact_duplicate_edges(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Link each exact duplicate to the smallest document id with the same shingle set."""
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_DUPLICATE_SALT_BUCKETS)).alias(
        "slice_no"
    )
    salted = sketches.select("doc_id", "digest", salt)
    duplicate_digests = representatives.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("first_id")
    )
    salted_lookup = (
        salted.select("digest", "slice_no").distinct().join(duplicate_digests, "digest")
    )
    duplicates = salted.join(hide_partitioning(salted_lookup), ["digest", "slice_no"])
    return duplicates.select("doc_id", "first_id").filter("doc_id != first_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-7,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` per row of `docs` (`doc_id`, `text`).

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    `percent`. `component_id` is the smallest id in the component, and that document is `kept`.
    Every edge is verified on the full sets of 64-bit shingle hashes. `miss_rate` is the sketches'
    approximate false negative rate at the threshold. `block_shingles` only bounds per-task memory.

    Null or blank texts have no shingles or edges. Rows with a null id have no edges or component
    and are kept. Rows that share an id are treated as one document and get the same component.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    sketch = SetSketch.for_threshold(percent / 100, miss_rate)
    comparator = _ShingleComparator(shingle_words, percent, sketch)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketch_schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    sketches = checkpoint_df(texts.mapInArrow(comparator.sketch_texts, sketch_schema))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint_df(
        valid_sketches.groupBy("digest").agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "n_shingles", "registers")
            ),
            F.count("*").alias("copies"),
        )
    )
    unique_sketches = representatives.drop("digest", "copies")

    members = checkpoint_df(_find_shared_buckets(unique_sketches, sketch))
    candidate_ids = members.select(
        F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    shingle_sets = checkpoint_df(
        texts.join(candidate_ids, "doc_id", "left_semi")
        .mapInArrow(comparator.shingle_texts, "doc_id bigint, shingles array<bigint>")
        .filter("size(shingles) > 0")
    )
    n_docs = sketches.count()
    roots = connected_components(
        _build_pivot_edges(members, unique_sketches, shingle_sets, comparator), n_docs
    )

    groups = _within_reach(
        checkpoint_df(_find_unresolved_groups(members, roots)), shingle_sets, comparator
    )
    tile_edges = _build_tile_edges(
        _assign_tiles(groups, block_shingles), shingle_sets, comparator
    )
    roots = connected_components(
        roots.union(tile_edges).union(
            _build_exact_duplicate_edges(valid_sketches, representatives)
        ),
        n_docs,
    )

    labeled = _with_root(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id", "component_id"
    )
    return labeled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as `kept`, with all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, percent).filter(
        "NOT kept"
    )
    deduped = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").select(
        docs["*"]
    )
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    ranked = deduped.select(
        F.struct("*").alias("row"), F.row_number().over(window).alias("copy")
    )
    return ranked.filter("copy = 1").select("row.*")
