"""Hashing the words of many texts at once, inside a task."""

import string
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Text handled in one step: little enough for the working arrays to stay in the CPU's cache.
_SLICE_BYTES = 512 << 10

# By the bytes that are left of a word, the bits of an eight-byte piece that lie beyond it.
_UNUSED_BITS = np.arange(64, -1, -8).astype(np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """A byte table that lower-cases A-Z and turns the `separators` into spaces."""
    before = string.ascii_uppercase + separators
    return bytes.maketrans(
        before.encode(), string.ascii_lowercase.ljust(len(before)).encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit numbers that looks random."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed 64-bit factors, each of which turns one hash function into another."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(
        1
    )


def _golden_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_GOLDEN_GAMMA), exponent, 2**64))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive hashes, built from runs of doubling length."""
    if not width:
        return np.zeros(len(hashes) + 1, np.uint64)
    combined, length = hashes, 1
    for bit in f"{width:b}"[1:]:
        combined = combined[:-length] * _golden_power(length) + combined[length:]
        length *= 2
        if bit == "1":
            combined = combined[:-1] * _GOLDEN_GAMMA + hashes[length:]
            length += 1
    return mix64(combined)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold a bounded amount of `text`, plus at most one long row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_no = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
        _, firsts, counts = np.unique(slice_no, return_index=True, return_counts=True)
        for first, count in zip(firsts, counts):
            yield batch.slice(first, count)
    pa.default_memory_pool().release_unused()


class TokenizedTexts:
    """The words of some texts. Those of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array, splitting: bytes = WHITESPACE_TABLE):
        parts = texts.cast(pa.large_binary()).to_pylist()
        padded = b" ".join([b"", *parts, b" " * 8])
        self._bytes = np.frombuffer(padded.translate(splitting), np.uint8)
        self._origins = np.cumsum([1, *(len(part) + 1 for part in parts)])
        blank = self._bytes == ord(" ")
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.hashes = self._hash_words()

    def _hash_pieces(self, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        eights = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        values = eights[at]
        values <<= _UNUSED_BITS.take(left, mode="clip")
        values += left.view(np.uint64) * _GOLDEN_GAMMA
        return mix64(values)

    def _hash_words(self) -> np.ndarray:
        """Sum the hashes of each word's eight-byte pieces, salted with their place in it."""
        lengths = self._ends - self._starts
        hashes = self._hash_pieces(self._starts, lengths)
        long = np.flatnonzero(lengths > 8)
        pieces = (lengths[long] - 1) >> 3
        firsts = np.cumsum(pieces) - pieces
        at = np.repeat(self._starts[long] - 8 * firsts, pieces) + 8 * np.arange(
            1, pieces.sum() + 1
        )
        further = self._hash_pieces(at, np.repeat(self._ends[long], pieces) - at)
        hashes[long] += np.add.reduceat(further, firsts)
        return hashes

    def owners(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return self._owners

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of the `words`."""
        return self._owners[words]

    def start_of(self, words: np.ndarray) -> np.ndarray:
        """Where each of the `words` starts in its text, in code points."""
        return self._code_points(self._starts[words], words)

    def end_of(self, words: np.ndarray) -> np.ndarray:
        """Where each of the `words` ends in its text, in code points and exclusive."""
        return self._code_points(self._ends[words], words)

    def byte_start_of(self, words: np.ndarray) -> np.ndarray:
        """Where each of the `words` starts in its text, in bytes."""
        return (self._starts[words] - self._origins[self._owners[words]]).astype(
            np.int32
        )

    def byte_end_of(self, words: np.ndarray) -> np.ndarray:
        """Where each of the `words` ends in its text, in bytes and exclusive."""
        return (self._ends[words] - self._origins[self._owners[words]]).astype(np.int32)

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero((self._bytes & 0xC0) == 0x80)

    def _code_points(self, places: np.ndarray, words: np.ndarray) -> np.ndarray:
        places, origins = (
            at - np.searchsorted(self._continuations, at)
            for at in (places, self._origins)
        )
        return (places - origins[self._owners[words]]).astype(np.int32)
