"""Spherical k-means that iterates until convergence and reseeds empty clusters."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.vectors import (
    DIMENSIONS,
    sum_vectors,
    to_list_array,
    l2_normalize,
    to_normalized_matrix,
    filter_valid_embeddings,
    iter_vector_slices,
)

SEED_SAMPLE = 8192
SEED_ITERATIONS = 30
MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 0.02

# Round cosine similarities to this precision so that identical vectors stay in the same cluster.
_DECIMALS = 12


@dataclass(frozen=True)
class _ClusterState:
    """An iteration's input centroids (`anchors`), updated centroids (`centres`) and cluster sizes."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.round(vectors @ centroids.T, _DECIMALS).argmax(axis=1)


def _sum_by_cluster(vectors: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    return np.eye(k)[labels].T @ vectors


def _init_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Initialize centroids with k-means++ on a bounded sample, so few full passes are needed."""
    fraction = min(1.0, SEED_SAMPLE / max(points.count(), 1))
    sample_df = points.sample(fraction, seed=0).filter(
        F.size("embedding") == DIMENSIONS
    )
    _, sample = filter_valid_embeddings(sample_df.select("embedding").toArrow())
    rng = np.random.default_rng(0)
    centroids = np.zeros((k, DIMENSIONS))
    distances = np.ones(len(sample))
    for centroid in centroids:
        if not distances.any():
            break
        centroid[:] = rng.choice(sample, p=distances / distances.sum())
        distances = np.minimum(
            distances, np.round(1 - sample @ centroid, _DECIMALS).clip(0)
        )
    for _ in range(SEED_ITERATIONS):
        centroids = l2_normalize(
            _sum_by_cluster(sample, _nearest_centroid(sample, centroids), k)
        )
    return centroids


def _run_iteration(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[_ClusterState, int]:
    """Run one full pass and return the new state and the number of points that changed cluster."""
    k = len(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, DIMENSIONS + 2))
        for batch in iter_vector_slices(batches):
            _, vectors = filter_valid_embeddings(batch)
            labels = _nearest_centroid(vectors, centroids)
            is_reassigned = labels != _nearest_centroid(vectors, prev_centroids)
            summands = np.column_stack([vectors, np.ones(len(labels)), is_reassigned])
            totals += _sum_by_cluster(summands, labels, k)
        yield pa.record_batch(
            {"cluster_no": np.arange(k), "totals": to_list_array(totals)}
        )

    partial_sums = points.select("embedding").mapInArrow(
        sum_partition, "cluster_no long, totals array<double>"
    )
    totals = np.zeros((k, DIMENSIONS + 2))
    for cluster_no, row in (
        partial_sums.groupBy("cluster_no").agg(sum_vectors("totals")).collect()
    ):
        totals[cluster_no] = row
    sizes, reassignments = np.rint(totals[:, DIMENSIONS:]).astype(np.int64).T
    return (
        _ClusterState(centroids, l2_normalize(totals[:, :DIMENSIONS]), sizes),
        reassignments.sum(),
    )


def _assign_clusters(
    points: DataFrame, state: _ClusterState, passthrough_col: str
) -> DataFrame:
    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_vector_slices(batches):
            rows, vectors = filter_valid_embeddings(batch)
            labels = _nearest_centroid(vectors, state.anchors)
            assignments = {
                passthrough_col: rows[passthrough_col],
                "cluster_no": labels.astype(np.int32),
                "cluster_size": state.sizes[labels],
                "centre_score": np.einsum("ij,ij->i", vectors, state.centres[labels]),
            }
            yield from pa.table(assignments).to_batches()

    passthrough_ddl = (
        f"{passthrough_col} {points.schema[passthrough_col].dataType.simpleString()}"
    )
    schema = (
        f"{passthrough_ddl}, cluster_no int, cluster_size bigint, centre_score double"
    )
    return points.mapInArrow(assign_labels, schema)


def _find_farthest_vector(points: DataFrame, state: _ClusterState) -> np.ndarray | None:
    """Return the vector farthest from its centroid, or `None` if all match their centroids."""
    candidates = _assign_clusters(points, state, "embedding").filter(
        F.round("centre_score", _DECIMALS) < 1
    )
    farthest = candidates.orderBy("centre_score").limit(1).toArrow()
    return to_normalized_matrix(farthest["embedding"])[0] if len(farthest) else None


def cluster_vectors(points: DataFrame, k: int) -> DataFrame:
    """Return `cluster_no`, `cluster_size` and `centre_score` for each point with a valid embedding.

    `centre_score` is the cosine similarity to the cluster's centroid. Each iteration scans the
    points once and shuffles only one partial sum per task and cluster. The algorithm has converged
    when the fraction of points closer to another centroid is at most `CONVERGENCE_TOLERANCE`.
    """
    points = points.select("point_id", "embedding")
    initial_centroids = _init_centroids(points, k)
    state, _ = _run_iteration(points, initial_centroids, initial_centroids)
    for _ in range(MAX_ITERATIONS):
        centroids = state.centres.copy()
        reseed_vector = (
            None if state.sizes.all() else _find_farthest_vector(points, state)
        )
        if reseed_vector is not None:
            centroids[state.sizes.argmin()] = reseed_vector
        next_state, num_reassigned = _run_iteration(points, centroids, state.anchors)
        if (
            reseed_vector is None
            and num_reassigned <= CONVERGENCE_TOLERANCE * state.sizes.sum()
        ):
            return _assign_clusters(points, state, "point_id")
        state = next_state
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")
