"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardwatch.llm.tokens import odd_multipliers

REGISTER_DTYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20.0

# Likelihood search grid, as fractions of the maximum similarity possible for two set sizes.
_GRID = np.linspace(0, 1, 101)


@dataclass(frozen=True)
class SetSketch:
    """A sketch configuration with `bands` LSH bands of `band_size` registers each.

    Each register's hash function maps every element to an exponentially distributed value. The
    register stores the minimum, quantised to exponentially spaced levels. The probability that a
    register matches between two sets approximates their Jaccard similarity, and the sketch of a
    union is the element-wise maximum of the individual sketches.
    """

    bands: int
    band_size: int
    miss_rate: float

    @classmethod
    def for_threshold(
        cls, similarity: float, miss_rate: float, band_size: int = 5
    ) -> SetSketch:
        """Choose enough bands to limit the false negative rate at `similarity` to `miss_rate`."""
        p_mismatch = max(1 - similarity**band_size, miss_rate)
        return cls(
            math.ceil(math.log(miss_rate) / math.log(p_mismatch)), band_size, miss_rate
        )

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets yield all zeros."""
        sizes = np.array([len(elements) for elements in sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        low_bits, high_bits = (
            np.concatenate(sets).view(np.uint32).reshape(-1, 2).T.copy()
        )
        hashes = np.empty_like(low_bits)
        minima = np.empty((self.size, len(offsets)), np.uint32)
        for multiplier, min_hashes in zip(
            odd_multipliers(self.size).astype(np.uint32), minima
        ):
            np.multiply(low_bits, multiplier, out=hashes)
            hashes += high_bits
            np.minimum.reduceat(hashes, offsets, out=min_hashes)
        exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / _RATE
        levels = np.floor(1 - np.log(exponential) / math.log(_BASE))
        registers = np.zeros((len(sets), self.size), REGISTER_DTYPE)
        registers[sizes > 0] = levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
        return registers

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def unpack(self, packed: Sequence[bytes]) -> np.ndarray:
        """Deserialise packed bytes into rows of registers."""
        return np.frombuffer(b"".join(packed), REGISTER_DTYPE).reshape(-1, self.size)

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        size_ratio: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's maximum-likelihood similarity and whether it may reach `threshold`.

        The likelihood is based on the counts of greater, smaller and equal registers, given
        `size_ratio` (left set size divided by right set size). Pairs are pruned by a
        likelihood-ratio test with a false negative rate of about `miss_rate`.
        """
        n_greater = (left > right).sum(axis=1, keepdims=True)
        n_smaller = (left < right).sum(axis=1, keepdims=True)
        ratio = size_ratio[:, None]
        max_similarity = np.minimum(ratio, 1 / ratio)
        similarities = np.hstack(
            [max_similarity * _GRID, np.minimum(max_similarity, threshold)]
        )
        p_greater = _prob_register_greater((ratio - similarities) / (1 + ratio))
        p_smaller = _prob_register_greater((1 - ratio * similarities) / (1 + ratio))
        log_likelihood = (
            n_greater * _log(p_greater)
            + n_smaller * _log(p_smaller)
            + (self.size - n_greater - n_smaller) * _log(1 - p_greater - p_smaller)
        )
        estimates = similarities[
            np.arange(len(similarities)), log_likelihood.argmax(axis=1)
        ]
        passes_test = log_likelihood[:, -1] - log_likelihood.max(axis=1) >= math.log(
            self.miss_rate
        )
        passes_size_filter = max_similarity[:, 0] >= threshold - 1e-9
        return estimates, passes_size_filter & (passes_test | (estimates >= threshold))


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    `exclusive_fraction` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)


def _log(probability: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probability, 1e-300))
