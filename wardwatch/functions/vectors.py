"""Helpers for embeddings as Spark columns, and as NumPy matrices on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 384

# Cosine scores are compared and reported at six decimal places, as integer millionths.
SCORE_SCALE = 1_000_000

# Vectors processed at once. Intermediate copies of a full Arrow batch take ten times its memory.
VECTORS_PER_SLICE = 2048


def invalid_vector_reason(embedding: Column) -> Column:
    """Return the reason `embedding` is invalid for cosine similarity, or null if it is valid."""
    # On a miss, array_contains returns null if the array has a null, so this detects NaN and null.
    contains_nan = F.array_contains(embedding, F.lit(float("nan")).cast("float"))
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    return (
        F.when(embedding.isNull(), "no_vector")
        .when(F.size(embedding) != DIMENSIONS, "wrong_size")
        .when(~contains_nan.eqNullSafe(False) | (max_abs == float("inf")), "not_finite")
        .when(max_abs == 0, "all_zero")
    )


def sum_vectors(column: str) -> Column:
    """Sum a group's arrays element-wise, with support for partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def iter_vector_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `VECTORS_PER_SLICE` rows, regardless of the Arrow batch size."""
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_SLICE):
            yield batch.slice(start, VECTORS_PER_SLICE)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; zero or non-finite rows become zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    is_valid = np.isfinite(norms) & (norms > 0)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=is_valid)


def to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to an L2-normalized float64 matrix; invalid ones become zero rows."""
    has_valid_size = pc.fill_null(
        pc.equal(pc.list_value_length(embeddings), DIMENSIONS), False
    )
    values = pc.list_flatten(embeddings.filter(has_valid_size)).to_numpy(
        zero_copy_only=False
    )
    matrix = np.zeros((len(embeddings), DIMENSIONS))
    matrix[has_valid_size.to_numpy(zero_copy_only=False)] = values.reshape(
        -1, DIMENSIONS
    )
    return l2_normalize(matrix)


def filter_valid_embeddings(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows with a valid `embedding`, along with their L2-normalized embeddings."""
    table = pa.table(batch)
    matrix = to_normalized_matrix(batch["embedding"])
    is_valid = matrix.any(axis=1)
    return (
        (table, matrix)
        if is_valid.all()
        else (table.filter(is_valid), matrix[is_valid])
    )


def pairwise_cosine_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarity of unit vectors, as integers scaled by `SCORE_SCALE`."""
    scores = (left * SCORE_SCALE) @ right.T
    return np.rint(scores, out=scores).astype(np.int64)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
