"""Tests for similarity search, indexing and clustering against brute-force baselines."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, load_unit_vectors
from wardwatch.functions.vectors import DIMENSIONS
from wardwatch.operators.clustering import cluster_vectors
from wardwatch.operators.similarity import ScoreThreshold, TopK, Searcher, search
from wardwatch.plans.retrieval import as_probes, diverse_retrieval
from wardwatch.sources.datasets import POINTS, SEARCH_REQUESTS

parametrize_data_dirs = pytest.mark.parametrize(
    "data", ["tiny_dir", "sample_dir", "ward_dir"]
)


def create_points_df(spark, vectors):
    rows = [
        (point_id, list(map(float, vector))) for point_id, vector in enumerate(vectors)
    ]
    return create_df(spark, "point_id bigint, embedding array<float>", rows)


def scaled_cosine(left: np.ndarray, right: np.ndarray) -> int:
    return round(float(left @ right) * 1e6)


def verify_hits_and_get_recall(
    hits_df, probes: dict, points: dict, k: int, exclude_self=False
) -> float:
    """Verify hit scores and ranking, and return recall@k against an exact search."""
    hits_by_probe = defaultdict(list)
    for probe, hit_no, point, score in sorted(collect_sorted_rows(hits_df)):
        assert hit_no == len(hits_by_probe[probe]) + 1
        assert round(score * 1e6) == scaled_cosine(probes[probe], points[point])
        hits_by_probe[probe].append((-round(score * 1e6), point))
    assert hits_by_probe.keys() == probes.keys()
    in_top_k = []
    for probe, hits in hits_by_probe.items():
        candidates = points.keys() - ({probe} if exclude_self else set())
        top_k = sorted(
            -scaled_cosine(probes[probe], points[point]) for point in candidates
        )[:k]
        assert hits == sorted(set(hits)) and len(hits) == len(top_k)
        assert {point for _, point in hits} <= candidates
        in_top_k += [distance <= top_k[-1] for distance, _ in hits]
    return np.mean(in_top_k)


@pytest.mark.parametrize(
    "selection",
    [TopK(10), TopK(5, distinct_by="context"), ScoreThreshold(0.75)],
    ids=repr,
)
def test_tiled_search_matches_broadcast_search(spark, ward_dir, selection):
    probes = as_probes(SEARCH_REQUESTS.read(spark, ward_dir))
    points = POINTS.read(spark, ward_dir).select(
        "point_id", "embedding", "payload.context"
    )
    points = points.dropna()
    broadcast = collect_sorted_rows(search(probes, points, selection, ["context"]))
    tiled = collect_sorted_rows(
        search(probes, points, selection, ["context"], max_shared=5, tile_side=20)
    )
    assert broadcast and tiled == broadcast


@pytest.mark.parametrize("max_shared", [3, 0], ids=["broadcast", "tiles"])
def test_searcher_reads_probes_once_across_searches(spark, max_shared):
    points = create_points_df(spark, np.eye(3, DIMENSIONS))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    probes = points.withColumnRenamed("point_id", "probe_id")
    searcher = Searcher(probes.mapInArrow(count_rows, probes.schema), max_shared)
    for point_id in (0, 2):
        hits = searcher.search(
            points.filter(points.point_id == point_id), ScoreThreshold(0.5)
        )
        assert collect_sorted_rows(hits) == [(point_id, 1.0, point_id)]
    assert rows_read.value == 3


@parametrize_data_dirs
def test_diverse_retrieval_matches_brute_force_mmr(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = load_unit_vectors(POINTS, data_dir)
    expected = []
    for request_id, probe in load_unit_vectors(SEARCH_REQUESTS, data_dir).items():
        scores = {
            point: scaled_cosine(probe, vector) for point, vector in points.items()
        }
        candidates, selected = (
            sorted(scores, key=lambda point: (-scores[point], point))[:30],
            [],
        )
        for rank in range(1, 6):
            losses = {
                point: max(
                    (scaled_cosine(points[point], other) for other in selected),
                    default=0,
                )
                - scores[point]
                for point in candidates
            }
            best_id = min(sorted(candidates), key=losses.get)
            candidates.remove(best_id)
            selected.append(points[best_id])
            expected.append((request_id, rank, best_id, scores[best_id] / 1e6))
    assert sorted(collect_sorted_rows(diverse_retrieval(spark, data_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize(("kinds", "clusters"), [(1, 1), (3, 3), (7, 5)])
def test_no_empty_clusters_given_enough_distinct_vectors(
    spark, monkeypatch, kinds, clusters
):
    monkeypatch.setattr("wardwatch.operators.clustering.SEED_SAMPLE", 5)
    distinct_vectors = 1 + np.eye(DIMENSIONS)[:kinds]
    points = create_points_df(spark, [*distinct_vectors, *[distinct_vectors[0]] * 200])
    assert (
        cluster_vectors(points, 5).select("cluster_no").distinct().count() == clusters
    )
