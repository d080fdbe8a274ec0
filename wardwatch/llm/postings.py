"""Find the shingles that occur in more than one document of a corpus.

Shuffling one row per word would be slow, so occurrences are shuffled as packed arrays: first
bucketed by shingle for counting, then bucketed by document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.tokens import TokenizedTexts, shingles, slice_text_batches

# Bytes of input text per bucket, and occurrences packed per batch. Both only bound memory usage.
BUCKET_BYTES = 4 << 20
_PACK_BATCH_SIZE = 1 << 19

_OCCURRENCE_LAYOUT = {"shingle": np.uint32, "doc_id": np.int64, "place": np.int32}
_SHARED_SHINGLE_LAYOUT = {
    "doc_id": np.int64,
    "place": np.int32,
    "frequency": np.uint8,
    "old": np.bool_,
}

# Hash ids modulo a prime so that ids with a common stride are spread across all buckets.
_PRIME, _FACTOR = 1_000_000_007, 618_033_993


def packed_schema(layout: dict) -> str:
    return ", ".join(["bucket bigint", *(f"{name} binary" for name in layout)])


def pack_buckets(
    layout: dict, bucket_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack `columns` into one row per non-empty bucket, serializing each column's values as bytes."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    counts = np.bincount(downcast_ids)
    non_empty_ids = np.flatnonzero(counts)
    packed = {"bucket": non_empty_ids}
    offsets = np.append(0, np.cumsum(counts[non_empty_ids]))
    for (name, dtype), column in zip(layout.items(), columns):
        values = column.astype(dtype, copy=False).take(order)
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        binary_array = pa.Array.from_buffers(
            pa.large_binary(), len(non_empty_ids), buffers
        )
        packed[name] = binary_array.cast(pa.binary())
    return pa.record_batch(packed)


def pack_in_batches(layout: dict, chunks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Buffer small `(bucket_ids, *columns)` chunks and run `pack_buckets` on bounded batches."""
    buffered, row_count = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        row_count += len(chunk[0])
        if row_count >= _PACK_BATCH_SIZE:
            yield pack_buckets(layout, *map(np.concatenate, zip(*buffered)))
            buffered, row_count = [], 0
    if buffered:
        yield pack_buckets(layout, *map(np.concatenate, zip(*buffered)))


def unpack(rows: pa.Table, layout: dict = _SHARED_SHINGLE_LAYOUT) -> list[np.ndarray]:
    """Deserialize packed `rows` into one array per field in `layout`."""
    return [
        np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
        for name, dtype in layout.items()
    ]


@dataclass(frozen=True)
class Postings:
    """Occurrences of all `shingle_words`-word shingles, hash-partitioned into `buckets` buckets."""

    shingle_words: int
    buckets: int

    @classmethod
    def sized_for(cls, texts: DataFrame, shingle_words: int) -> "Postings":
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(shingle_words, total_bytes // BUCKET_BYTES | 1)

    def document_bucket(self) -> Column:
        """Return an expression for the bucket that `shared` assigns to each `doc_id`."""
        return F.pmod("doc_id", F.lit(_PRIME)) * _FACTOR % _PRIME % self.buckets

    def buckets_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Compute `document_bucket` for a NumPy array of `doc_ids`."""
        return doc_ids % _PRIME * _FACTOR % _PRIME % self.buckets

    def _occurrences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in slice_text_batches(batches):
            words = TokenizedTexts(rows["text"])
            hashes = shingles(words.hashes, self.shingle_words)
            word_idx = np.arange(len(hashes))
            text_idx = words.owners()[: len(hashes)]
            in_bounds = word_idx + self.shingle_words <= words.bounds[text_idx + 1]
            hashes = hashes[in_bounds]
            word_idx = word_idx[in_bounds]
            text_idx = text_idx[in_bounds]
            bucket_ids = (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(
                self.buckets
            )
            doc_ids = rows["doc_id"].to_numpy()[text_idx]
            positions = word_idx - words.bounds[text_idx]
            yield bucket_ids, hashes.astype(np.uint32), doc_ids, positions.astype(
                np.int32
            )

    def _count(self, bucket: pa.Table) -> pa.Table:
        hashes, doc_ids, positions = unpack(bucket, _OCCURRENCE_LAYOUT)
        keys = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
        hashes, order = keys >> 32, keys & 0xFFFFFFFF
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.diff(group_starts, append=len(order))
        doc_ids = doc_ids[order]
        seen_earlier = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts), counts
        )
        is_shared = np.logical_or.reduceat(seen_earlier, group_starts)
        keep_mask = np.repeat(is_shared, counts)
        frequency = np.repeat(
            (4 * np.log2(counts[is_shared])).astype(np.uint8), counts[is_shared]
        )
        doc_ids = doc_ids[keep_mask]
        positions = positions[order[keep_mask]]
        bucket_ids = self.buckets_of(doc_ids)
        return pa.table(
            pack_buckets(
                _SHARED_SHINGLE_LAYOUT,
                bucket_ids,
                doc_ids,
                positions,
                frequency,
                seen_earlier[keep_mask],
            )
        )

    def shared(self, texts: DataFrame) -> DataFrame:
        """Return the occurrences of shingles found in multiple `texts`, packed by `document_bucket`.

        Each occurrence has a `doc_id`, a word offset (`place`), the shingle's log-scaled `frequency`
        (always positive), and an `old` flag, set if a document with a smaller id contains the shingle.
        Shingles whose truncated hashes collide count as one, which can cause false positives but
        never false negatives.
        """

        def pack_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return pack_in_batches(_OCCURRENCE_LAYOUT, self._occurrences(batches))

        return (
            texts.mapInArrow(pack_occurrences, packed_schema(_OCCURRENCE_LAYOUT))
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: self._count(bucket),
                packed_schema(_SHARED_SHINGLE_LAYOUT),
            )
        )
