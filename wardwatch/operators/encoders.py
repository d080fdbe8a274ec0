"""Sentence encoders that run on the executors, so that no clinical text leaves the cluster."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.vectors import DIMENSIONS, to_list_array, l2_normalize

log = logging.getLogger(__name__)

BatchEncoder = Callable[[pa.Array], np.ndarray]

MODEL_DIR_CONFIG_KEY = "spark.wardwatch.model.dir"

# Terms that clinical staff use for each anomaly type, for the fallback hashing encoder.
SYNONYMS = {
    "tachycardia": "tachycardia tachycardic heart heartbeat cardiac pulse bpm hr palpitations"
    " racing",
    "hypoxemia": "hypoxemia hypoxaemia hypoxia hypoxic spo2 oxygen o2 saturation sats desaturation"
    " cyanosis cyanotic breathless gasping",
}

_PUNCTUATION = ".,;:?!()[]\"'"


class Encoder(Protocol):
    """A lightweight model specification that is sent to the executors, which load the model."""

    name: str

    def load(self) -> BatchEncoder:
        """Return a function that encodes texts as a matrix of shape `(len(texts), DIMENSIONS)`."""


def embed(text: Column | str, encoder: Encoder) -> Column:
    """Compute L2-normalized embeddings of `text` in batches, loading the model once per task."""

    @F.arrow_udf("array<float>")
    def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in batches:
            vectors = encode(texts.fill_null("")).astype(np.float32, copy=False)
            yield to_list_array(l2_normalize(vectors))

    return embedding(text)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def _add_hashed_features(
    vectors: np.ndarray, row_ids: np.ndarray, hashes: np.ndarray, weight: float
) -> None:
    """For each hash, add or subtract `weight` in place at four positions in its row."""
    hash_chunks = hashes.astype("<u8").view("<u2").reshape(-1, 4)
    signed_weights = np.where(hash_chunks & 1, np.float32(weight), np.float32(-weight))
    flat_indices = row_ids[:, None] * DIMENSIONS + (hash_chunks >> 1) % DIMENSIONS
    np.add.at(vectors.ravel(), flat_indices.ravel(), signed_weights.ravel())


@dataclass(frozen=True)
class HashingEncoder:
    """A model-free fallback encoder that applies feature hashing to words, numbers and dates.

    Similarity comes from shared tokens, `SYNONYMS` and close numeric values. A low-weight hash of
    the full text distinguishes texts that differ only in word order.
    """

    name: str = "hashed-words"

    def load(self) -> BatchEncoder:
        synonym_map = {
            word: term for term, words in SYNONYMS.items() for word in words.split()
        }
        synonyms = pa.array(synonym_map.keys())
        canonical_terms = pa.array(synonym_map.values())

        def extract_features(tokens: pa.Array) -> Iterator[tuple[pa.Array, float]]:
            """Yield (values, weight) per feature type, with nulls for tokens that lack it."""
            yield tokens, 1.0
            yield canonical_terms.take(pc.index_in(tokens, synonyms)), 1.5
            is_number = pc.match_substring_regex(tokens, "^[0-9]{1,9}$")
            numbers = pc.if_else(is_number, tokens, None).cast(pa.int64())
            for offset, pad_char in ((0, "~"), (5, "^")):
                buckets = pc.divide(pc.add(numbers, offset), 10)
                yield pc.utf8_lpad(buckets.cast(pa.string()), 12, pad_char), 0.75

        def encode(texts: pa.Array) -> np.ndarray:
            lowercased = pc.utf8_lower(texts)
            token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lowercased))
            row_ids = pc.list_parent_indices(token_lists).to_numpy()
            tokens = pc.utf8_trim(
                token_lists.flatten(), _PUNCTUATION
            ).dictionary_encode()
            token_ids = tokens.indices.to_numpy()
            vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
            for feature, weight in extract_features(tokens.dictionary):
                has_feature = feature.is_valid().to_numpy(zero_copy_only=False)
                hashes = np.zeros(len(feature), np.uint64)
                mask = has_feature[token_ids]
                hashes[has_feature] = _hash_texts(feature.drop_null())
                _add_hashed_features(
                    vectors, row_ids[mask], hashes[token_ids[mask]], weight
                )
            _add_hashed_features(
                vectors, np.arange(len(texts)), ~_hash_texts(lowercased), 0.125
            )
            return vectors

        return encode


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained sentence transformer, such as MiniLM, exported to ONNX.

    `folder` contains `model.onnx` and `tokenizer.json` and must be readable on every executor, for
    example as a mounted volume or through `spark-submit --archives`.
    """

    folder: str
    batch_size: int = 64
    max_tokens: int = 256

    @property
    def name(self) -> str:
        return Path(self.folder).name

    def load(self) -> BatchEncoder:
        """Return an encoder that sums token embeddings, splitting long texts into windows.

        After L2 normalization, this is equivalent to mean pooling.
        """
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(Path(self.folder, "tokenizer.json")))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            str(Path(self.folder, "model.onnx")), options
        )
        input_names = [model_input.name for model_input in model.get_inputs()]

        def sum_token_embeddings(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            token_embeddings = model.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return (token_embeddings * mask[:, :, None]).sum(axis=1)

        def encode(texts: pa.Array) -> np.ndarray:
            row_ids, windows = [], []
            for row_id, text in enumerate(texts.to_pylist()):
                encoding = tokenizer.encode(text)
                for window in (encoding, *encoding.overflowing):
                    row_ids.append(row_id)
                    windows.append(window.ids)
            vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
            for start in range(0, len(windows), self.batch_size):
                batch = slice(start, start + self.batch_size)
                np.add.at(vectors, row_ids[batch], sum_token_embeddings(windows[batch]))
            return vectors

        return encode


def get_configured_encoder(
    spark: SparkSession, model_dir: str | None = None
) -> Encoder:
    """Return the ONNX encoder for `model_dir`, which defaults to `spark.wardwatch.model.dir`.

    Falls back to `HashingEncoder` if neither is set.
    """
    model_dir = model_dir or spark.conf.get(MODEL_DIR_CONFIG_KEY, None)
    if not model_dir:
        log.info(
            "%s is not set; hashed words stand in for a model.", MODEL_DIR_CONFIG_KEY
        )
    return OnnxEncoder(model_dir) if model_dir else HashingEncoder()
