"""Cosine similarity search using per-task matrix multiplication. Only hits are emitted as rows.

Probes (query vectors) have `probe_id` and `embedding`; points have `point_id` and `embedding`.
Rows without a valid embedding are ignored. If points have a `cell`, a probe is compared only with
the points in its `cells`; otherwise it is compared with all points.

Small probe sets are broadcast to avoid shuffling the points. Above the broadcast threshold, both
sides are partitioned into tiles of bounded size, regardless of cell skew. Cells whose ids match
above the low `CELL_GROUP_SHIFT` bits form a cell group (the `district` column) and share tiles, so
a probe is sent once per group rather than once per cell.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from wardwatch.functions.vectors import (
    DIMENSIONS,
    SCORE_SCALE,
    pairwise_cosine_scores,
    filter_valid_embeddings,
    iter_vector_slices,
)
from wardwatch.sources.scratch import materialize

MAX_BROADCAST_VECTORS = 4096
TILE_SIZE = 16_384
PROBE_BATCH_SIZE = 256
CELL_GROUP_SHIFT = 32

# Sentinel below any cosine score; marks a pair that is excluded from the hits.
_INELIGIBLE_SCORE = -2 * SCORE_SCALE

Eligibility = Callable[[pa.Table, pa.Table], np.ndarray]
Vectors = tuple[pa.Table, np.ndarray]


def _max_per_group(matrix: np.ndarray, labels: pa.ChunkedArray) -> np.ndarray:
    """Group the matrix columns by label and return the row-wise maximum of each group."""
    group_ids = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    sort_indices = np.argsort(group_ids)
    group_starts = np.flatnonzero(np.diff(group_ids[sort_indices], prepend=-1))
    return np.maximum.reduceat(matrix[:, sort_indices], group_starts, axis=1)


@dataclass(frozen=True)
class TopK:
    """Select the top `count` points per probe, ranked in `hit_no`; ties go to the smaller id.

    `eligible` returns a boolean mask of the allowed probe-point pairs. Among points with the same
    value in the `distinct_by` column, only the best is kept.
    """

    count: int
    eligible: Eligibility | None = None
    distinct_by: str | None = None

    def pick(self, scores: np.ndarray, probes: pa.Table, points: pa.Table) -> tuple:
        """Return the row and column indices of the hits in a score matrix."""
        if self.eligible:
            scores = np.where(self.eligible(probes, points), scores, _INELIGIBLE_SCORE)
        # Pack the score and the point's id rank into one integer sort key; higher is better.
        id_desc_indices = pc.array_sort_indices(
            points["point_id"], order="descending"
        ).to_numpy()
        sort_keys = scores * len(points) + np.argsort(id_desc_indices)
        if self.distinct_by:
            sort_keys = _max_per_group(sort_keys, points[self.distinct_by])
        k = min(self.count, sort_keys.shape[1])
        sort_keys.partition(-k, axis=1)
        top_scores, id_ranks = np.divmod(sort_keys[:, -k:], len(points))
        rows, columns = np.nonzero(top_scores > _INELIGIBLE_SCORE)
        return rows, id_desc_indices[id_ranks[rows, columns]]

    def condense(self, hit_tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        """Merge a task's partial results, keeping a running top-k per probe."""
        rank_cols = ["probe_id", "point_id", "score", *filter(None, [self.distinct_by])]
        top_hits = []
        for table in hit_tables:
            hits = pa.concat_tables([*top_hits, table])
            ranked = hits.select(rank_cols).to_pandas()
            ranked = ranked.sort_values(["score", "point_id"], ascending=[False, True])
            if self.distinct_by:
                ranked = ranked.drop_duplicates(["probe_id", self.distinct_by])
            top_hits = [
                hits.take(ranked.groupby("probe_id").head(self.count).index.to_numpy())
            ]
        return iter(top_hits)

    def finish(self, hits: DataFrame) -> DataFrame:
        """Select the global top-k per probe from the per-task results."""

        def rank_within(*partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), "point_id"
            )
            return F.row_number().over(window)

        if self.distinct_by:
            rank_in_group = rank_within("probe_id", self.distinct_by)
            hits = hits.withColumn("hit_no", rank_in_group).where("hit_no = 1")
        return hits.withColumn("hit_no", rank_within("probe_id")).where(
            F.col("hit_no") <= self.count
        )


@dataclass(frozen=True)
class ScoreThreshold:
    """Select every probe-point pair whose score is at least `score`."""

    score: float

    def pick(self, scores: np.ndarray, probes: pa.Table, points: pa.Table) -> tuple:
        return np.nonzero(scores >= round(self.score * SCORE_SCALE))

    def condense(self, hit_tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        return hit_tables

    def finish(self, hits: DataFrame) -> DataFrame:
        return hits


Selection = TopK | ScoreThreshold


def collect_if_small(
    vectors: DataFrame, limit: int = MAX_BROADCAST_VECTORS
) -> pa.Table | None:
    """Collect the rows with a correctly sized embedding, or return `None` if over `limit` rows."""
    head = vectors.where(F.size("embedding") == DIMENSIONS).limit(limit + 1).toArrow()
    return head if len(head) <= limit else None


def _subset(vectors: Vectors, indices: Sequence[int]) -> Vectors:
    table, matrix = vectors
    return (
        vectors
        if len(indices) == len(table)
        else (table.take(indices), matrix[indices])
    )


def _search_in_memory(
    probes: Vectors, points: Vectors, selection: Selection, schema: pa.Schema
) -> pa.Table:
    """Search in-memory vectors, scoring the probes in batches."""
    (probe_table, probe_matrix), (point_table, point_matrix) = probes, points
    passthrough = point_table.select(schema.names[2:])
    hit_tables = [schema.empty_table()]
    for start in range(
        0, len(probe_table) if len(point_table) else 0, PROBE_BATCH_SIZE
    ):
        batch = slice(start, start + PROBE_BATCH_SIZE)
        scores = pairwise_cosine_scores(probe_matrix[batch], point_matrix)
        rows, columns = selection.pick(scores, probe_table[batch], point_table)
        hit_cols = [
            probe_table["probe_id"][batch].take(rows),
            scores[rows, columns] / SCORE_SCALE,
        ]
        hit_tables.append(
            pa.table([*hit_cols, *passthrough.take(columns).columns], schema=schema)
        )
    return pa.concat_tables(hit_tables)


def _group_probes_by_cell(probes: Vectors) -> dict[int, list[int]]:
    """Map each cell to the row indices of the probes that search it."""
    probes_by_cell = defaultdict(list)
    for row_index, cells in enumerate(probes[0]["cells"].to_pylist()):
        for cell in cells:
            probes_by_cell[cell].append(row_index)
    return probes_by_cell


def _search_by_cell(
    probes: Vectors,
    probes_by_cell: dict,
    points: Vectors,
    selection: Selection,
    schema: pa.Schema,
) -> pa.Table:
    point_cells = points[0]["cell"].to_numpy()
    hit_tables = [schema.empty_table()]
    for cell in probes_by_cell.keys() & set(point_cells.tolist()):
        cell_points = _subset(points, np.flatnonzero(point_cells == cell))
        hit_tables.append(
            _search_in_memory(
                _subset(probes, probes_by_cell[cell]), cell_points, selection, schema
            )
        )
    return pa.concat_tables(hit_tables)


def _search_batches(
    probes: pa.Table,
    points: Iterable[pa.RecordBatch],
    selection: Selection,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for a small set of `probes`, scanning any number of `points` in batches."""
    valid_probes = filter_valid_embeddings(probes)
    probes_by_cell = _group_probes_by_cell(valid_probes)
    hit_tables = (
        _search_by_cell(
            valid_probes,
            probes_by_cell,
            filter_valid_embeddings(batch),
            selection,
            schema,
        )
        for batch in iter_vector_slices(points)
    )
    for hits in selection.condense(hit_tables):
        yield from hits.to_batches()


def _search_broadcast(
    broadcast_probes: Broadcast,
    points: DataFrame,
    selection: Selection,
    schema: StructType,
) -> DataFrame:
    """Search each partition with the broadcast probes, without shuffling the points."""
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_batches(broadcast_probes.value, batches, selection, arrow_schema)

    return points.mapInArrow(search_partition, schema)


def _plan_tiles(
    probes: DataFrame, points: DataFrame, tile_points: int, tile_probes: int
) -> tuple[DataFrame, int]:
    """Return the tile grid of each cell group and the total number of tiles.

    A grid has `across` probe blocks and `down` point blocks; its tile ids start at `first_tile`.
    """

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("district").agg(
            F.ceil(F.count("*") / block_size).alias(output_col)
        )

    grid = (
        count_blocks(probes, tile_probes, "across")
        .join(count_blocks(points, tile_points, "down"), "district")
        .toArrow()
    )
    tile_counts = grid["across"].to_numpy() * grid["down"].to_numpy()
    grid = grid.append_column(
        "first_tile", pa.array(np.cumsum(tile_counts) - tile_counts)
    )
    return points.sparkSession.createDataFrame(grid), int(tile_counts.sum())


def _search_tiled(
    probes: DataFrame,
    points: DataFrame,
    selection: Selection,
    schema: StructType,
    tile_points: int,
    tile_probes: int,
) -> DataFrame:
    """Search each cell group in blocks of about `tile_points` points and `tile_probes` probes.

    A tile pairs one point block with one probe block. Its task buffers the points, which sort
    first, and then streams the probes.
    """

    def get_cell_group(cell: Column) -> Column:
        return F.shiftright(cell.cast("bigint"), CELL_GROUP_SHIFT)

    cell_groups = F.explode(F.array_distinct(F.transform("cells", get_cell_group)))
    cells_in_group = F.filter(
        "cells", lambda cell: get_cell_group(cell) == F.col("district")
    )
    exploded_probes = probes.withColumn("district", cell_groups).withColumn(
        "cells", cells_in_group
    )
    points = points.withColumn("district", get_cell_group(F.col("cell")))
    arrow_schema = to_arrow_schema(schema)
    grid, num_tiles = _plan_tiles(exploded_probes, points, tile_points, tile_probes)

    def assign_tiles(
        df: DataFrame, kind: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        block_indices = {
            f"{hash_axis}_no": F.pmod(F.xxhash64(f"{kind}_id"), F.col(hash_axis)),
            f"{replicate_axis}_no": F.explode(
                F.sequence(F.lit(0), F.col(replicate_axis) - 1)
            ),
        }
        tile_id = (
            F.col("first_tile") + F.col("across_no") * F.col("down") + F.col("down_no")
        )
        with_blocks = df.join(F.broadcast(grid), "district").withColumns(block_indices)
        return with_blocks.select(
            tile_id.cast("int").alias("tile"), F.struct(df.columns).alias(kind)
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        point_batches = []
        for batch in iter_vector_slices(batches):
            if len(point_structs := batch["point"].drop_null()):
                point_batches.append(pa.RecordBatch.from_struct_array(point_structs))
            if len(probe_structs := batch["probe"].drop_null()):
                probe_table = pa.Table.from_struct_array(probe_structs)
                yield from _search_batches(
                    probe_table, point_batches, selection, arrow_schema
                )

    return (
        assign_tiles(points, "point", "down", "across")
        .unionByName(
            assign_tiles(exploded_probes, "probe", "across", "down"),
            allowMissingColumns=True,
        )
        .repartitionById(max(num_tiles, 1), "tile")
        .sortWithinPartitions(F.asc_nulls_last("point.cell"))
        .mapInArrow(search_tile, schema)
    )


class Searcher:
    """Prepare probes once for repeated searches: broadcast a small set, materialize a large one."""

    def __init__(self, probes: DataFrame, max_shared: int = MAX_BROADCAST_VECTORS):
        if "cells" not in probes.columns:
            probes = probes.withColumn("cells", F.lit([0]))
        self._id_type = probes.schema["probe_id"].dataType
        self._max_shared = max_shared
        self._stored = self._shared = self._visited = None
        probe_table = collect_if_small(probes, max_shared) if max_shared else None
        if probe_table is None:
            self._stored = materialize(probes)
        else:
            self._shared = probes.sparkSession.sparkContext.broadcast(probe_table)
            self._visited = pc.unique(pc.list_flatten(probe_table["cells"]))

    def search(
        self,
        points: DataFrame,
        selection: Selection,
        carry: Sequence[str] = (),
        tile_side: int = TILE_SIZE,
        tile_probes: int | None = None,
    ) -> DataFrame:
        """Return the selected hits: `probe_id`, `score`, `point_id` and the `carry` point columns.

        A tile holds up to about `tile_side` points and `tile_probes` probes (default: `tile_side`).
        """
        schema = StructType().add("probe_id", self._id_type).add("score", DoubleType())
        for name in ("point_id", *carry):
            schema.add(name, points.schema[name].dataType)
        schema = schema.toNullable()
        if "cell" not in points.columns:
            points = points.withColumn("cell", F.lit(0))
        if self._shared is None:
            tile_shape = tile_side, tile_probes or tile_side
            hits = _search_tiled(self._stored, points, selection, schema, *tile_shape)
        else:
            hits = _search_broadcast(
                self._shared, self._within_reach(points), selection, schema
            )
        return selection.finish(hits)

    def _within_reach(self, points: DataFrame) -> DataFrame:
        if 0 < len(self._visited) <= self._max_shared:
            return points.where(
                f"cell IN ({', '.join(map(str, self._visited.to_pylist()))})"
            )
        probed_cells = points.sparkSession.createDataFrame(
            pa.table({"cell": self._visited})
        )
        return points.join(probed_cells, "cell", "left_semi")


def search(
    probes: DataFrame,
    points: DataFrame,
    selection: Selection,
    carry: Sequence[str] = (),
    max_shared: int = MAX_BROADCAST_VECTORS,
    tile_side: int = TILE_SIZE,
    tile_probes: int | None = None,
) -> DataFrame:
    """Run a single search and return the selected hits; see `Searcher.search`."""
    if "cell" not in points.columns:
        probes = probes.drop("cells")
    return Searcher(probes, max_shared).search(
        points, selection, carry, tile_side, tile_probes
    )
