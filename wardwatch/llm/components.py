"""Distributed connected components for graphs that may not fit on one machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.corpus import checkpoint_df

# Arrow batches a task contracts at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100

# Approximate maximum edges per task, and the minimum when adding tasks to use idle cores.
LINKS_PER_TASK = 500_000
_LINKS_WORTH_A_TASK = 5_000


def _find_component_roots(edges: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `count` - 1, given a 2 x n edge array."""
    roots = np.arange(count)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        ids, edges = np.unique(endpoints, return_inverse=True)
        roots = ids[_find_component_roots(edges.reshape(2, -1), len(ids))]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract each partition's edges into star graphs rooted at their smallest nodes."""
    return checkpoint_df(
        edges.repartition(num_partitions).mapInArrow(
            _build_local_stars, "node bigint, root bigint"
        )
    )


def _has_converged(stars: DataFrame) -> bool:
    """Whether every node has exactly one root and no root has a parent."""
    nodes_and_roots = stars.select("node").union(stars.select("root").distinct())
    return nodes_and_roots.groupBy("node").count().filter("count > 1").isEmpty()


def _hook_and_jump(stars: DataFrame) -> DataFrame:
    """Hook each node's other roots to its smallest one, and point the node at its grandparent."""
    parents = stars.groupBy("node").agg(F.min("root").alias("parent"))
    hooks = (
        stars.join(parents, "node").filter("root != parent").select("root", "parent")
    )
    ancestors = parents.join(parents.toDF("parent", "grandparent"), "parent", "left")
    return ancestors.select(
        "node", F.coalesce("grandparent", "parent").alias("root")
    ).union(hooks)


def connected_components(edges: DataFrame, expected_edges: int) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two non-null bigint columns, and `expected_edges` determines the partition count.
    The number of iterations is logarithmic in component size, and each one is checkpointed.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(parallelism, expected_edges // _LINKS_WORTH_A_TASK)
    num_partitions = max(expected_edges // LINKS_PER_TASK + 1, min_partitions)
    stars = _contract_edges(edges.toDF("node", "root"), num_partitions)
    while not _has_converged(stars):
        stars = _contract_edges(_hook_and_jump(stars), num_partitions)
    return stars
