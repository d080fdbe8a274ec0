"""Peak task memory in vector operations must not scale with the Arrow batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from wardwatch.functions.vectors import DIMENSIONS, to_list_array
from wardwatch.operators.clustering import cluster_vectors
from wardwatch.plans.hybrid import hybrid_search
from wardwatch.plans.retrieval import find_diverse

POINT_COUNT = 20_000
BYTES_AS_DOUBLES = POINT_COUNT * DIMENSIONS * 8


@pytest.fixture
def points(spark, tmp_path):
    """Yield synthetic points that reach the Python worker as a single Arrow batch."""
    vectors = np.random.default_rng(0).normal(size=(16, DIMENSIONS)).astype(np.float32)
    ids = np.arange(POINT_COUNT)
    payloads = [{"context": f"pulse {point_id % 16}"} for point_id in ids]
    columns = {
        "point_id": ids,
        "embedding": to_list_array(vectors[ids % 16]),
        "payload": payloads,
    }
    pq.write_table(pa.table(columns), tmp_path / "points.parquet")
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(conf_key)
    spark.conf.set(conf_key, POINT_COUNT)
    yield spark.read.parquet(str(tmp_path / "points.parquet"))
    spark.conf.set(conf_key, original_batch_size)


@pytest.fixture
def peaks(spark, points, monkeypatch):
    """Record the peak memory in bytes of each `mapInArrow` task, excluding its input."""
    peak_bytes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_map_in_arrow = type(points).mapInArrow

    def map_with_tracing(df, func, schema):
        def trace_memory(batches):
            input_batches = list(batches)
            tracemalloc.start()
            yield from func(iter(input_batches))
            peak_bytes.add((tracemalloc.get_traced_memory()[1],))
            tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(type(points), "mapInArrow", map_with_tracing)
    return peak_bytes


def test_clustering_does_not_materialize_full_batch_as_doubles(points, peaks):
    sizes = cluster_vectors(points, 16).toArrow()["cluster_size"].to_pylist()
    assert sizes == [POINT_COUNT // 16] * POINT_COUNT
    assert max(peaks.value) < BYTES_AS_DOUBLES


def test_diverse_search_does_not_materialize_full_batch_as_doubles(points, peaks):
    requests = points.filter("point_id = 3").withColumnRenamed("point_id", "request_id")
    hits = find_diverse(requests, points).toArrow().sort_by("pick_no")
    assert hits["point_id"].to_pylist() == [3, 19, 35, 51, 67]
    assert max(peaks.value) < BYTES_AS_DOUBLES


def test_hybrid_search_does_not_materialize_full_batch_as_doubles(points, peaks):
    requests = points.filter("point_id = 3").select(
        "point_id", "embedding", "payload.context"
    )
    hits = hybrid_search(requests.toDF("request_id", "embedding", "question"), points)
    assert hits.toArrow().sort_by("hit_no")["point_id"].to_pylist() == list(
        range(3, 160, 16)
    )
    assert max(peaks.value) < BYTES_AS_DOUBLES
