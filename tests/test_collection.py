"""Tests for sentence generation, point IDs and vector collection loading."""

import itertools
import json
import logging
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import ward
from tests.support import (
    HEART,
    OXYGEN,
    assert_matches_sql,
    at,
    create_df,
    collect_sorted_rows,
    load_unit_vectors,
)
from wardwatch.functions.narrative import payload, build_sentence
from wardwatch.functions.vectors import invalid_vector_reason
from wardwatch.operators.encoders import HashingEncoder, embed
from wardwatch.plans import vectorize
from wardwatch.sources.collection import Collection, RemoteCollection
from wardwatch.sources.datasets import POINT_WRITES, POINTS, STORED_ANOMALIES


@pytest.fixture
def collection(lakehouse):
    return Collection(lakehouse, vectorize.COLLECTION)


def assert_vectors_match_sentences(points_df) -> None:
    assert points_df.filter(
        invalid_vector_reason(F.col("embedding")).isNotNull()
    ).isEmpty()
    groupings = [["context"], ["embedding"], ["context", "embedding"]]
    assert (
        len({points_df.select(columns).distinct().count() for columns in groupings})
        == 1
    )


def test_build_sentence_formats_anomalies(spark):
    rows = [
        ("a", HEART, 145, at(1)),
        ("b", OXYGEN, 84, at(0.12)),
        ("c", "other", 1, None),
    ]
    sentences_df = create_df(spark, STORED_ANOMALIES.schema, rows).select(
        build_sentence()
    )
    assert [row[0] for row in sentences_df.collect()] == [
        "Patient anomaly detected: Tachycardia. The patient's Heart rate was 145"
        " at 2026-03-09 00:00:01.",
        "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 84"
        " at 2026-03-09 00:00:00.120000.",
        "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 1 at None.",
    ]


@pytest.mark.parametrize("data", ["sample_dir", "ward_dir"])
def test_anomalies_become_points_with_sequential_ids(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points_df = vectorize.anomalies_to_collection(spark, data_dir)
    payloads_df = points_df.drop("point_id", "embedding")
    assert_matches_sql(
        payloads_df, vectorize.anomalies_to_collection, data_dir, "all_payloads"
    )
    ids = sorted(row.point_id for row in points_df.select("point_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert_vectors_match_sentences(points_df)


def test_load_collection_is_idempotent(spark, lakehouse, collection, ward_dir):
    table = lakehouse.mount(STORED_ANOMALIES, ward_dir)
    snapshots = []
    for _ in range(2):
        assert (
            vectorize.load_collection(spark, table, collection, HashingEncoder()) == 150
        )
        snapshots.append(collect_sorted_rows(collection.read().select("payload.*")))
    assert snapshots[0] == snapshots[1]


def test_task_retries_do_not_drop_or_duplicate_points(
    spark, lakehouse, collection, sample_dir
):
    def load_flaky_encoder():
        encode = HashingEncoder().load()
        call_counter = itertools.count()

        def encode_or_fail(texts):
            if next(call_counter) == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")
            return encode(texts) * (-1) ** TaskContext.get().attemptNumber()

        return encode_or_fail

    encoder = SimpleNamespace(name="flaky", load=load_flaky_encoder)
    table = lakehouse.mount(STORED_ANOMALIES, sample_dir)
    count = vectorize.load_collection(spark, table, collection, encoder)
    points_df = collection.read().withColumn(
        "usual", embed("payload.context", HashingEncoder())
    )
    assert sorted(collect_sorted_rows(points_df.select("point_id"))) == [
        (n,) for n in range(1, count + 1)
    ]
    assert points_df.filter(
        "embedding = usual"
    ).isEmpty(), "only second attempts may have written"
    payloads_df = points_df.select("payload.*")
    assert_matches_sql(
        payloads_df, vectorize.anomalies_to_collection, sample_dir, "all_payloads"
    )


def test_missing_or_empty_table_logs_warning(
    spark, lakehouse, collection, empty_dir, caplog
):
    tables = lakehouse.full_name("absent"), lakehouse.mount(STORED_ANOMALIES, empty_dir)
    with caplog.at_level(logging.WARNING):
        for table in tables:
            assert (
                vectorize.load_collection(spark, table, collection, HashingEncoder())
                == 0
            )
    assert "no table" in caplog.text and "is empty" in caplog.text
    assert collection.read().isEmpty()


def test_collection_declares_and_enforces_vector_dimensions(
    spark, lakehouse, collection, ward_dir
):
    table = lakehouse.full_name(vectorize.COLLECTION.name)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    assert properties == {"vector.dimensions": "384", "vector.distance": "cosine"}
    with pytest.raises(SparkRuntimeException, match="384 dimensions"):
        collection.upsert(POINTS.read(spark, ward_dir), "any")
    assert collection.read().isEmpty()


def test_content_ids_are_unique_and_stable_as_table_grows(spark, lakehouse, ward_dir):
    anomalies_df = STORED_ANOMALIES.read(spark, ward_dir)
    initial_df = vectorize.store_payloads(anomalies_df.limit(40), lakehouse).select(
        "point_id", "payload.*"
    )
    initial_rows = set(collect_sorted_rows(initial_df))
    stored_df = vectorize.store_payloads(anomalies_df, lakehouse)
    assert initial_rows < set(
        collect_sorted_rows(stored_df.select("point_id", "payload.*"))
    )

    result_df = vectorize.stable_point_payloads(spark, ward_dir)
    payload_columns = result_df.drop("point_id", "copies").columns
    counts_df = result_df.groupBy(payload_columns).agg(F.sum("copies").alias("copies"))
    assert_matches_sql(
        counts_df, vectorize.stable_point_payloads, ward_dir, "counted_payloads"
    )
    assert result_df.select("point_id").distinct().count() == len(
        set(ward.stored_anomalies())
    )


@pytest.mark.parametrize("data", ["sample_dir", "ward_dir"])
def test_last_valid_write_wins(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_vectors = load_unit_vectors(POINT_WRITES, data_dir)
    columns = "point_id", "upsert_no", F.col("embedding").cast("string"), "payload.*"
    existing_df = POINTS.read(spark, data_dir).withColumn("upsert_no", F.lit(None))
    expected_by_id = {
        row[0]: row for row in collect_sorted_rows(existing_df.select(*columns))
    }
    writes = collect_sorted_rows(POINT_WRITES.read(spark, data_dir).select(*columns))
    for write in sorted(writes, key=lambda row: row[1]):
        if write[0] is not None and write[1] in valid_vectors:
            expected_by_id[write[0]] = write
    result_df = vectorize.upsert_points(spark, data_dir).withColumn(
        "embedding", columns[2]
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected_by_id.values())


def test_apply_writes_is_idempotent_and_order_independent(
    spark, lakehouse, collection, ward_dir
):
    writes_df = POINT_WRITES.read(spark, ward_dir)
    vectorize.apply_writes(writes_df, collection, lakehouse)
    expected = collect_sorted_rows(collection.read())
    for replay_df in (writes_df.filter("upsert_no < 40"), writes_df):
        vectorize.apply_writes(replay_df, collection, lakehouse)
        assert collect_sorted_rows(collection.read()) == expected

    rejected_rows = lakehouse.keyed_table(vectorize.REJECTED_WRITES).read().collect()
    valid_vectors = load_unit_vectors(POINT_WRITES, ward_dir)
    invalid_upsert_nos = {
        row[0]
        for row in ward.generate_point_writes()
        if row[1] is None or row[0] not in valid_vectors
    }
    assert sorted(row.upsert_no for row in rejected_rows) == sorted(invalid_upsert_nos)
    assert {"no_vector", "wrong_size", "not_finite", "all_zero"} <= {
        row.reason for row in rejected_rows
    }


@pytest.mark.parametrize("data", ["sample_dir", "ward_dir"])
def test_incremental_load_adds_only_missing_points(spark, request, data):
    data_dir = request.getfixturevalue(data)
    added_df = vectorize.vectorize_new_anomalies(spark, data_dir)
    payloads_df = added_df.drop("point_id", "embedding")
    query = vectorize.vectorize_new_anomalies
    assert_matches_sql(payloads_df, query, data_dir, "payloads_without_point")
    new_ids_df = added_df.select("point_id").subtract(
        POINTS.read(spark, data_dir).select("point_id")
    )
    assert new_ids_df.count() == added_df.count()
    assert_vectors_match_sentences(added_df)


def test_partial_backfill_resumes_without_duplicates(spark, collection, ward_dir):
    anomalies_df = STORED_ANOMALIES.read(spark, ward_dir)
    counts = [
        vectorize.add_missing_points(batch_df, collection, HashingEncoder()).count()
        for batch_df in (
            anomalies_df.filter("metric_value = 110"),
            anomalies_df,
            anomalies_df,
        )
    ]
    assert counts[2] == 0
    distinct_df = anomalies_df.select(payload()).distinct()
    assert sum(counts) == collection.read().count() == distinct_df.count()


def test_remote_collection_is_created_and_populated(
    spark, lakehouse, tmp_path, ward_dir
):
    def record_request(method, url, body):
        call = [method, url, json.loads(body or "{}")]
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(call))
        return {"result": {"exists": False}}

    remote = RemoteCollection("http://vectors.example/", "cases", record_request)
    table = lakehouse.mount(STORED_ANOMALIES, ward_dir)
    vectorize.load_collection(spark, table, remote, HashingEncoder())

    calls = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    collection_config = {"vectors": {"size": 384, "distance": "Cosine"}}
    assert [
        "PUT",
        "http://vectors.example/collections/cases",
        collection_config,
    ] in calls
    assert {"metadata": {"encoder": "hashed-words"}} in [body for _, _, body in calls]
    points = [point for _, _, body in calls for point in body.get("points", [])]
    assert sorted(point["id"] for point in points) == list(range(1, 151))
    assert {(len(point["vector"]), len(point["payload"])) for point in points} == {
        (384, 5)
    }
