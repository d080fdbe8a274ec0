"""Tests for sentence encoders and semantic search."""

import re

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from wardwatch.functions.vectors import DIMENSIONS, l2_normalize
from wardwatch.operators.encoders import (
    MODEL_DIR_CONFIG_KEY,
    HashingEncoder,
    OnnxEncoder,
    embed,
)
from wardwatch.plans import end_to_end, questions, reembedding, vectorize
from wardwatch.session import by_default
from wardwatch.sources.collection import (
    Collection,
    collection_spec,
    resolve_collection_alias,
)
from wardwatch.sources.datasets import POINTS, SEARCH_REQUESTS, STORED_ANOMALIES
from wardwatch.streaming.points import stream_to_collection

WORDS = ["[UNK]", "heart", "rate", "spo2"]
WORD_VECTORS = (
    np.random.default_rng(0).normal(size=(len(WORDS), DIMENSIONS)).astype("<f4")
)


def encode_all(spark, texts, encoder) -> np.ndarray:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return np.array([row[0] for row in df.select(embed("text", encoder)).collect()])


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_protobuf(*fields: tuple) -> bytes:
    """Serialize (field number, integer or bytes) pairs to the protobuf wire format."""
    return b"".join(
        (
            encode_varint(field_number * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


@pytest.fixture
def model_dir(tmp_path):
    """Write a stub ONNX model that looks up token embeddings in `WORD_VECTORS`."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {word: token_id for token_id, word in enumerate(WORDS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, WORDS[0]))
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_tensor_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float_type, int64_type = 1, 7
    shape = [(1, length) for length in WORD_VECTORS.shape]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                *shape, (2, float_type), (8, b"table"), (9, WORD_VECTORS.tobytes())
            ),
        ),
        (11, encode_tensor_info(b"input_ids", int64_type)),
        (11, encode_tensor_info(b"attention_mask", int64_type)),
        (12, encode_tensor_info(b"tokens", float_type)),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(tmp_path)


def test_hashing_encoder_is_deterministic(spark):
    texts = [
        "heart rate was 120",
        "heart rate was 121",
        "low oxygen at night",
        "",
        None,
    ]
    vectors = encode_all(spark, texts * 30, HashingEncoder())
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert (vectors == np.tile(vectors[:5], (30, 1))).all()
    assert 1 > vectors[0] @ vectors[1] > 0.5 > vectors[0] @ vectors[2]


def test_onnx_encoder_mean_pools_all_tokens(spark, model_dir):
    texts = ["Heart rate", "SpO2", "heart " * 8 + "unknown spo2"]
    token_counts = np.array([[0, 1, 1, 0], [0, 0, 0, 1], [1, 8, 0, 1]])
    vectors = encode_all(
        spark, texts * 9, OnnxEncoder(model_dir, batch_size=2, max_tokens=4)
    )
    expected = l2_normalize(token_counts @ WORD_VECTORS)
    assert np.allclose(vectors, np.tile(expected, (9, 1)), atol=1e-6)


def test_configured_model_embeds_anomalies_and_questions(
    spark, model_dir, ward_dir, tmp_path
):
    with by_default(spark, {MODEL_DIR_CONFIG_KEY: model_dir}):
        results = questions.search_by_question(spark, ward_dir).collect()
    assert {(row.question, row.anomaly_type, row.encoder) for row in results} == {
        ("heart rate near 110?", "Tachycardia", tmp_path.name),
        ("SpO2 of 89", "Hypoxemia", tmp_path.name),
    }


def test_every_stored_anomaly_is_embedded(spark, sample_dir):
    points = questions.embed_with_pretrained_encoder(spark, sample_dir).collect()
    assert (
        sum(row.copies for row in points)
        == STORED_ANOMALIES.read(spark, sample_dir).count()
    )
    assert np.allclose(np.linalg.norm([row.embedding for row in points], axis=1), 1)
    assert {row.encoder for row in points} == {"hashed-words"}
    assert len({tuple(row.embedding) for row in points}) == len(
        {row.context for row in points}
    )


def test_unknown_words_dates_and_word_order_affect_embedding(spark):
    texts = [
        "racing heartbeat",
        "cyanotic, gasping",
        "banana",
        "tachycardia",
        "hypoxemia",
    ]
    texts += [
        "SpO2 on 2026-02-03",
        "SpO2 on 2026-02-04",
        "120 then 130",
        "130 then 120",
    ]
    vectors = encode_all(spark, texts, HashingEncoder())
    assert len(np.unique(vectors, axis=0)) == len(texts)
    assert ((vectors[:3] @ vectors[3:5].T) > 0.5).tolist() == [[1, 0], [0, 1], [0, 0]]


@pytest.mark.parametrize(
    "query",
    [
        vectorize.anomalies_to_collection,
        vectorize.vectorize_new_anomalies,
        end_to_end.readings_to_collection,
        reembedding.reembed_collection,
        stream_to_collection,
    ],
)
def test_collection_upserts_use_configured_model(
    spark, model_dir, tiny_dir, monkeypatch, query
):
    encoder_names = []
    monkeypatch.setattr(
        Collection, "upsert", lambda _, df, name, *args: encoder_names.append(name)
    )
    with by_default(spark, {MODEL_DIR_CONFIG_KEY: model_dir}):
        query(spark, tiny_dir)
    assert encoder_names == [OnnxEncoder(model_dir).name]


def test_failed_encoder_migration_completes_on_retry(spark, lakehouse, ward_dir):
    points_df = POINTS.read(spark, ward_dir)
    searches_df = SEARCH_REQUESTS.read(spark, ward_dir)
    failing_df = searches_df.withColumn(
        "min_value", F.raise_error(F.lit("made-up outage")).cast("int")
    )
    with pytest.raises(SparkRuntimeException, match="made-up outage"):
        reembedding.reembed("cases", points_df, failing_df, lakehouse, HashingEncoder())
    assert resolve_collection_alias(lakehouse, "cases") == "cases"

    migrated_df = reembedding.reembed(
        "cases", points_df, searches_df, lakehouse, HashingEncoder()
    )
    texts_df = migrated_df.drop("embedding", "encoder_name")
    assert_matches_sql(
        texts_df, reembedding.reembed_collection, ward_dir, "texts_to_reembed"
    )
    expected = F.when(
        F.col("status") == "embedded", embed("source_text", HashingEncoder())
    )
    assert migrated_df.filter(~F.col("embedding").eqNullSafe(expected)).isEmpty()

    name = resolve_collection_alias(lakehouse, "cases")
    saved_df = spark.table(lakehouse.full_name(f"{name}_searches"))
    text_searches_df = searches_df.filter("question > ' '")
    assert collect_sorted_rows(saved_df.drop("embedding")) == collect_sorted_rows(
        text_searches_df.drop("embedding")
    )
    collection = Collection(lakehouse, collection_spec(name))
    for operation in (
        collection.read_for,
        lambda encoder: collection.upsert(points_df.limit(0), encoder),
    ):
        with pytest.raises(ValueError, match="hashed-words, not of another"):
            operation("another")


def test_semantic_search_matches_anomaly_type_and_value(spark, sample_dir):
    anomaly_types = {"heart rate": "Tachycardia", "oxygen level": "Hypoxemia"}
    type_matches, absolute_errors = [], []
    for row in questions.search_by_question(spark, sample_dir).collect():
        if match := re.search(r"(heart rate|oxygen level)\D*(\d+)", row.question):
            type_matches.append(anomaly_types[match[1]] == row.anomaly_type)
            absolute_errors.append(abs(int(match[2]) - row.metric_value))
    assert np.mean(type_matches) >= 0.95
    assert np.median(absolute_errors) <= 3
