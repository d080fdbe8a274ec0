"""Detect passages that are exact or near duplicates of a passage in an earlier document.

1. For each of a few hash functions, build a Cartesian tree over a text's shingles. Each node is a
   compact window: its hash is the min-hash of every passage in its subtree that contains it.
2. Link each window only to the first document with the same min-hash, never to all of them.
3. Run an interval join on each document's linked windows to find the passages on which enough
   hash functions agree, then verify these candidates against the text of each linked source.
4. A min-hash may first occur in unrelated text, so unverified passages whose min-hashes all occur
   in earlier documents are also checked against each other for exact matches.
5. Resolve the remaining passages exactly with prefix filtering: if similar passages differ in at
   most k shingles, they share one of their k + 1 rarest. Compare each unresolved passage with all
   distinct source windows around those shingles, block by block, until it is verified or none remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardwatch.functions.documents import bind_once
from wardwatch.llm.corpus import (
    hide_partitioning,
    replace_spans,
    checkpoint_df,
    sanitize_text,
)
from wardwatch.llm.postings import (
    Postings,
    pack_buckets,
    pack_in_batches,
    packed_schema,
    unpack,
)
from wardwatch.llm.tokens import (
    TokenizedTexts,
    odd_multipliers,
    mix64,
    shingles,
    slice_text_batches,
)

# A window's passages start in [`start`, `stop`), and the last one ends at `end`. These are byte
# offsets, so a span can be sliced without scanning the text. `offset` is `start` in code points.
_WINDOW_FIELDS = {
    "min_hash": np.int64,
    "doc_id": np.int64,
    **dict.fromkeys(["start", "stop", "end", "offset"], np.int32),
}
_LINK_FIELDS = {
    **_WINDOW_FIELDS,
    "source_id": np.int64,
    "source_start": np.int32,
    "source_end": np.int32,
}
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "source_id", "start", "end", "offset"], pa.int64()),
        **dict.fromkeys(["source_start", "source_end"], pa.int64()),
        "unanimous": pa.list_(pa.int64()),
    }
)
_SPAN_FIELDS = {
    "doc_id": np.int64,
    "source_id": np.int64,
    "start": np.int32,
    "end": np.int32,
}
_SPAN_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(dtype) for name, dtype in _SPAN_FIELDS.items()}
)
_FINDING_FIELDS = {"kind": np.int8, "wording": np.int64, **_SPAN_FIELDS}

# Passages with `shingle` among their rarest: either unresolved (`open`) or candidate sources.
_RARE_WINDOW_FIELDS = {
    **dict.fromkeys(["shingle", "wording", "doc_id"], np.int64),
    **dict.fromkeys(["start", "end"], np.int32),
    "open": np.bool_,
}

# Rare-shingle windows to compare. `block` is set for sources and null for unresolved windows.
_COMPARISON_BLOCK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["shingle", "block", "doc_id"], pa.int64()),
        **dict.fromkeys(["start", "end"], pa.int32()),
    }
)

# Values of a finding's `kind`. For a doubtful (unverified) passage, `wording` is its content hash.
_VERIFIED, _DOUBTFUL = range(2)

# Target number of sources per block, and the per-pass growth factor of the compared block range.
BLOCK_SOURCES, _WIDENING = 16, 8

# Break ties between equal hashes by hashed position, which keeps trees shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)

# Number of passage-to-source shingle matches processed per sweep, to bound memory usage.
_MATCHES_PER_SWEEP = 1 << 15


def cartesian_tree_nodes(
    hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int
) -> np.ndarray:
    """Return the rows `low`, `node` and `high` for all subtrees spanning at least `width` positions.

    One tree is built for each of the ascending ranges `lows[i]:highs[i]`. Its root is the position
    of the minimum hash, and the ranges on either side are its subtrees. All trees are built
    together, one level at a time.
    """
    keys = np.append(hashes, np.uint64(0))
    keys &= np.uint64(0xFFFFFFFF << 32)
    keys |= np.arange(len(keys), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    levels = [[np.empty(0, np.int64)] * 3]
    while len(wide_idx := np.flatnonzero(highs - lows >= width)):
        lows, highs = lows[wide_idx], highs[wide_idx]
        min_keys = np.minimum.reduceat(keys[: highs[-1] + 1], _interleave(lows, highs))[
            ::2
        ]
        nodes = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append([lows, nodes, highs])
        lows = _interleave(lows, nodes + 1)
        highs = _interleave(nodes, highs)
    subtrees = np.stack([np.concatenate(row) for row in zip(*levels)])
    return subtrees.take(np.argsort(subtrees[1], kind="stable"), axis=1)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(first), np.int64)
    interleaved[::2], interleaved[1::2] = first, second
    return interleaved


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return a `(start, stop)` row for each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` integers starting at `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _covered_positions(starts: np.ndarray, length: int, end: int) -> np.ndarray:
    """Return the positions below `end` covered by ranges of `length` at the ascending `starts`."""
    return _concat_ranges(starts, np.diff(starts, append=end).clip(max=length))


def _row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def _distinct_row_indices(*columns: np.ndarray) -> np.ndarray:
    """Return one index per distinct row, sorted by row value."""
    order = np.lexsort(columns[::-1])
    return order[_row_change_mask(*(column[order] for column in columns))]


def _lookup_positions(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a position in `keys` for each value in `queries`, or -1 if it is absent."""
    return pc.index_in(queries, pa.array(keys)).fill_null(-1).to_numpy()


def _lookup_hash_positions(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up hashes like `_lookup_positions`, resolving most of them by their leading bits."""
    if not len(keys):
        return np.full(len(queries), -1)
    bits = len(keys).bit_length() + 2
    query_slots, key_slots = (
        (side >> np.uint64(64 - bits)).view(np.int64) for side in (queries, keys)
    )
    table = np.full(1 << bits, -1, np.int32)
    table[key_slots] = np.arange(len(keys), dtype=np.int32)
    positions = table.take(query_slots)
    collisions = np.flatnonzero((positions >= 0) & (keys.take(positions) != queries))
    overwritten = np.flatnonzero(keys.take(table.take(key_slots)) != keys)
    positions[collisions] = np.append(overwritten, -1)[
        _lookup_positions(queries[collisions], keys[overwritten])
    ]
    return positions


def _sliding_nth_smallest(values: np.ndarray, width: int, nth: int) -> np.ndarray:
    """Return the `nth` smallest (0-based) of the `width` unsigned values starting at each position.

    Each sliding window is a suffix of one block of `width` values plus a prefix of the next, so
    only the `nth + 1` smallest values of every prefix and suffix are needed.
    """
    max_value = np.iinfo(values.dtype).max
    padded = np.append(
        values, np.full(2 * width - len(values) % width, max_value, values.dtype)
    )
    blocks = padded.reshape(-1, width).T

    def accumulate_smallest(rows: np.ndarray) -> np.ndarray:
        smallest = np.full((width + 1, nth + 2, rows.shape[1]), max_value, values.dtype)
        smallest[:, 0] = 0
        for previous, row, current in zip(
            smallest, np.ascontiguousarray(rows), smallest[1:]
        ):
            np.minimum(previous[1:], np.maximum(previous[:-1], row), out=current[1:])
        return smallest

    suffixes = accumulate_smallest(blocks[::-1, :-1])[:0:-1]
    prefixes = accumulate_smallest(blocks[:, 1:])[:-1]
    return (
        np.maximum(suffixes, prefixes[:, ::-1], out=suffixes)
        .min(axis=1)
        .T.ravel()[: len(values)]
    )


def _hash_word_ngrams(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of `length` words at each position in `starts`."""
    word_hashes = words.hashes[starts[:, None] + np.arange(length)]
    return mix64(word_hashes @ odd_multipliers(length)).view(np.int64)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and tuning parameters for the repeated-passage search.

    A passage of `min_words` words repeats another of that length if their multisets of
    `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`. A passage is
    compared with the first document containing each of its `hashes` min-hashes once `votes` of them
    have occurred before. `hashes` and `votes` only affect how much work is left for the exact search.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "shingle_words must lie in 1..min_words, and votes in 1..hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Minimum number of shingles that two passages must share to be similar."""
        valid_overlaps = (
            n
            for n in range(1, self.width)
            if n >= self.similarity * (2 * self.width - n)
        )
        return next(valid_overlaps, self.width)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the texts' compact windows. Each passage is in exactly one per hash function."""
        for rows in slice_text_batches(batches):
            words = TokenizedTexts(rows["text"])
            shingle_hashes = shingles(words.hashes, self.shingle_words)
            lows = words.bounds[:-1]
            highs = words.bounds[1:] - self.shingle_words + 1
            for multiplier in odd_multipliers(self.hashes):
                hashes = shingle_hashes * multiplier
                low, node, high = cartesian_tree_nodes(hashes, lows, highs, self.width)
                first_start = np.maximum(low, node - self.width + 1)
                last_start = np.minimum(node, high - self.width)
                yield pa.record_batch(
                    {
                        "min_hash": hashes[node].view(np.int64),
                        "doc_id": rows["doc_id"].take(words.text_of(node)),
                        "start": words.byte_start_of(first_start),
                        "stop": words.byte_start_of(last_start) + 1,
                        "end": words.byte_end_of(last_start + self.min_words - 1),
                        "offset": words.start_of(first_start),
                    }
                )

    def _join_intervals(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of windows with enough votes and the unanimous ranges, using a sweep line."""
        events = np.sort(np.concatenate([starts << 1 | 1, stops << 1]))
        is_last = np.roll(_row_change_mask(events >> 1), -1)
        boundaries = events[is_last] >> 1
        vote_counts = np.cumsum(2 * (events & 1) - 1)[is_last]
        supported = boundaries[vote_counts >= self.votes]
        unanimous = boundaries[_runs(vote_counts >= self.hashes)]
        return (
            np.searchsorted(supported, starts) < np.searchsorted(supported, stops),
            unanimous,
        )

    def candidates(self, bucket: pa.Table) -> pa.Table:
        """Return candidate pairs of a document span and the source span that it may repeat.

        Offsets carry their document's index in the high bits, so one sweep handles all documents.
        """
        min_hash, doc_id, start, stop, end, offset, source_id, *source_bounds = unpack(
            bucket, _LINK_FIELDS
        )
        rows = _distinct_row_indices(
            doc_id, source_id, start.astype(np.int64) << 32 | stop, min_hash
        )
        doc_prefix = np.cumsum(_row_change_mask(doc_id[rows])) << 32
        has_enough_votes, unanimous = self._join_intervals(
            doc_prefix | start[rows], doc_prefix | stop[rows]
        )
        if not has_enough_votes.any():
            return _CANDIDATE_SCHEMA.empty_table()
        rows, doc_prefix = rows[has_enough_votes], doc_prefix[has_enough_votes]
        starts = doc_prefix | start[rows]
        ends = doc_prefix | end[rows]
        group_starts = np.flatnonzero(
            _row_change_mask(source_id[rows]) | (starts > np.roll(ends, 1))
        )
        lows = starts[group_starts]
        highs = np.maximum.reduceat(ends, group_starts)
        first_overlap = np.searchsorted(unanimous[:, 1], lows, "right")
        counts = np.searchsorted(unanimous[:, 0], highs) - first_overlap
        relative_ranges = (
            unanimous[_concat_ranges(first_overlap, counts)]
            - np.repeat(lows, counts)[:, None]
        )
        columns = [
            *(column[rows[group_starts]] for column in (doc_id, source_id, start)),
            highs - doc_prefix[group_starts],
            offset[rows[group_starts]],
            np.minimum.reduceat(source_bounds[0][rows], group_starts),
            np.maximum.reduceat(source_bounds[1][rows], group_starts),
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(2 * counts)), relative_ranges.clip(0).ravel()
            ),
        ]
        return pa.table(columns, schema=_CANDIDATE_SCHEMA)

    def _passages(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index of the first word of every passage."""
        return _concat_ranges(
            words.bounds[:-1], (np.diff(words.bounds) - self.min_words + 1).clip(0)
        )

    def _totals(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum the per-shingle `values` over the passage at each position in `starts`."""
        prefix_sums = np.append(0, np.cumsum(values))
        return (prefix_sums[self.width :] - prefix_sums[: -self.width])[starts]

    def _in_order(self, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Check whether enough of each passage's shingles have increasing `positions` within `width`.

        This is sufficient for similarity and holds for most exact and near duplicates. Each passage
        at `starts` must have at least `needed` shingles with a position in the source.
        """
        matched = np.flatnonzero(positions >= 0)
        source_positions = positions[matched]
        lag = self.needed - 1
        descents = np.cumsum(
            source_positions <= np.roll(source_positions, 1), dtype=np.int32
        )
        doc_span, source_span, descents = (
            column[lag:] - column[: len(column) - lag]
            for column in (matched, source_positions, descents)
        )
        chains = _runs(
            (doc_span < self.width) & (source_span < self.width) & (descents == 0)
        )
        lows = matched[chains[:, 0] + lag] - self.width + 1
        highs = matched[chains[:, 1] - 1]
        return np.append(-1, highs)[np.searchsorted(lows, starts, "right")] >= starts

    def _similar(
        self,
        doc_shingles: np.ndarray,
        starts: np.ndarray,
        source_shingles: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the `starts` of document passages similar to a source passage within `positions`.

        If a passage contains a shingle n times, a source occurrence counts toward the overlap at
        offsets where it is among the first n in the source window. A sweep line sums these ranges.
        """
        covered = _covered_positions(starts, self.width, len(doc_shingles))
        positions = positions[
            _lookup_hash_positions(source_shingles[positions], doc_shingles[covered])
            >= 0
        ]
        positions = positions[np.argsort(source_shingles[positions], kind="stable")]
        group_starts = np.flatnonzero(_row_change_mask(source_shingles[positions]))
        counts = np.diff(group_starts, append=len(positions))
        shingle_ids = _lookup_hash_positions(
            doc_shingles, source_shingles[positions[group_starts]]
        )
        batch_ids = (
            np.cumsum(self._totals(np.append(counts, 0)[shingle_ids], starts))
            // _MATCHES_PER_SWEEP
        )
        similar_starts = []
        for batch in np.split(starts, np.flatnonzero(np.diff(batch_ids)) + 1):
            bags = sliding_window_view(shingle_ids, self.width)[batch]
            keys = (np.arange(len(batch))[:, None] << 32 | bags)[bags >= 0]
            keys, multiplicity = np.unique(keys, return_counts=True)
            shingle_id = keys & 0xFFFFFFFF
            n_matches = counts[shingle_id]
            passage_prefix, group_start, multiplicity, match_offset = (
                np.repeat(column, n_matches)
                for column in (
                    keys - shingle_id,
                    group_starts[shingle_id],
                    multiplicity,
                    np.cumsum(n_matches) - n_matches,
                )
            )
            nth = np.arange(len(match_offset)) - match_offset
            position = positions[group_start + nth]
            lagged_position = positions[group_start + np.maximum(nth - multiplicity, 0)]
            range_starts = np.where(
                nth < multiplicity,
                position,
                np.maximum(position, lagged_position + self.width),
            )
            events = [
                (passage_prefix + range_starts) << 1 | 1,
                (passage_prefix + position + self.width) << 1,
            ]
            events = np.sort(np.concatenate(events))
            overlap = np.cumsum(2 * (events & 1) - 1)
            similar_starts.append(batch[events[overlap >= self.needed] >> 33])
        return np.concatenate(similar_starts)

    def _repeats(
        self, doc_hashes: np.ndarray, source_hashes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each document passage is an exact or near duplicate of any source passage.

        Takes word hashes. Passages are deduplicated on both sides, so each is compared only once.
        """
        doc_passages, source_passages = (
            shingles(side, self.min_words) for side in (doc_hashes, source_hashes)
        )
        _, first_idx, inverse = np.unique(
            doc_passages[starts], return_index=True, return_inverse=True
        )
        starts = starts[first_idx]
        is_repeated = _lookup_hash_positions(doc_passages[starts], source_passages) >= 0
        if not is_repeated.all():
            doc_hashes, source_hashes = (
                shingles(side, self.shingle_words)
                for side in (doc_hashes, source_hashes)
            )
            distinct_starts = np.union1d(
                0, np.unique(source_passages, return_index=True)[1]
            )
            positions = _covered_positions(
                distinct_starts, self.width, len(source_hashes)
            )
            is_repeated |= np.isin(
                starts,
                self._similar(
                    doc_hashes, np.sort(starts[~is_repeated]), source_hashes, positions
                ),
            )
        return is_repeated[inverse]

    def compare(
        self, words: TokenizedTexts, source_words: TokenizedTexts
    ) -> np.ndarray:
        """Return a mask of the `words` that start a passage repeated from the paired source text.

        Hashes are salted with their text's index, so all pairs are compared in a single pass.
        """
        salts = mix64(np.arange(len(words.bounds), dtype=np.uint64))
        doc_hashes, source_hashes = (
            side.hashes ^ salts[side.owners()] for side in (words, source_words)
        )
        positions = _lookup_hash_positions(
            *(
                shingles(side, self.shingle_words)
                for side in (doc_hashes, source_hashes)
            )
        )
        starts = self._passages(words)
        is_repeated = np.zeros(len(doc_hashes), bool)
        starts = starts[self._totals(positions >= 0, starts) >= self.needed]
        if len(starts):
            is_repeated[starts] = self._in_order(positions, starts)
        if len(starts := starts[~is_repeated[starts]]):
            covered = _covered_positions(starts, self.min_words, len(doc_hashes))
            text_idx = np.unique(words.text_of(starts))
            source_hashes = source_hashes[
                _concat_ranges(
                    source_words.bounds[text_idx],
                    np.diff(source_words.bounds)[text_idx],
                )
            ]
            is_repeated[starts] = self._repeats(
                doc_hashes[covered], source_hashes, np.searchsorted(covered, starts)
            )
        return is_repeated

    def _unanimous(
        self, rows: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
    ) -> np.ndarray:
        """Return the `starts` that fall within one of their row's `unanimous` ranges."""
        boundaries = pc.list_parent_indices(rows["unanimous"]).to_numpy() << 32
        boundaries |= rows["unanimous"].flatten().to_numpy()
        positions = words.text_of(starts) << 32 | words.byte_start_of(starts)
        return starts[np.searchsorted(boundaries, positions, "right") & 1 == 1]

    def findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidates' verified spans and their unverified but unanimous passages."""
        for rows in slice_text_batches(batches):
            words = TokenizedTexts(rows["text"])
            source_words = TokenizedTexts(rows["source_text"])
            is_verified = self.compare(words, source_words)
            starts = self._passages(words)
            unverified = self._unanimous(rows, words, starts[~is_verified[starts]])
            run_starts, run_stops = _runs(is_verified).T
            by_kind = {
                _VERIFIED: (run_starts, run_stops - 1, np.zeros_like(run_starts)),
                _DOUBTFUL: (
                    unverified,
                    unverified,
                    _hash_word_ngrams(words, unverified, self.min_words),
                ),
            }
            first_starts, last_starts, content_hashes = map(
                np.concatenate, zip(*by_kind.values())
            )
            parent_rows = rows.select(["doc_id", "source_id", "offset"]).take(
                words.text_of(first_starts)
            )
            yield pa.record_batch(
                {
                    "kind": np.repeat(
                        list(by_kind), [len(columns[0]) for columns in by_kind.values()]
                    ),
                    "doc_id": parent_rows["doc_id"],
                    "source_id": parent_rows["source_id"],
                    "start": pc.add(
                        parent_rows["offset"], words.start_of(first_starts)
                    ),
                    "end": pc.add(
                        parent_rows["offset"],
                        words.end_of(last_starts + self.min_words - 1),
                    ),
                    "wording": content_hashes,
                }
            )

    def _rarest(self, ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each shared shingle among a passage's rarest, with its first and last such passage.

        Shingles that occur in no other document have rank 0.
        """
        padding = self.width - 1
        thresholds = np.zeros(padding + len(ranks), ranks.dtype)
        thresholds[padding + starts] = _sliding_nth_smallest(
            ranks, self.width, self.width - self.needed
        )[starts]
        max_thresholds = ~_sliding_nth_smallest(~thresholds, self.width, 0)[
            : len(ranks)
        ]
        nodes = np.flatnonzero((ranks <= max_thresholds) & (ranks > 0))
        is_rare = (
            sliding_window_view(thresholds, self.width)[nodes] >= ranks[nodes, None]
        )
        return (
            nodes,
            nodes - padding + is_rare.argmax(axis=1),
            nodes - is_rare[:, ::-1].argmax(axis=1),
        )

    def _uncovered(
        self, rows: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
    ) -> np.ndarray:
        """Return the `starts` of passages not contained in any of their row's `spans`."""
        row_prefix = pc.list_parent_indices(rows["spans"]).to_numpy() << 32
        span_starts, span_ends = (
            row_prefix | bound.to_numpy() for bound in rows["spans"].flatten().flatten()
        )
        text_prefix = words.text_of(starts) << 32
        n_started = np.searchsorted(
            span_starts, text_prefix | words.start_of(starts), "right"
        )
        ends = text_prefix | words.end_of(starts + self.min_words - 1)
        return starts[np.append(-1, span_ends)[n_started] < ends]

    def _rare_windows(
        self,
        rows: pa.RecordBatch,
        words: TokenizedTexts,
        frequency: np.ndarray,
        old: np.ndarray,
    ) -> Iterator[list]:
        hashes = shingles(words.hashes, self.shingle_words)
        starts = self._passages(words)
        frequency = frequency[: len(hashes)]
        ranks = (frequency << 24 | hashes.astype(np.uint32) >> 8) * (frequency > 0)
        sources = starts[self._totals(frequency > 0, starts) >= self.needed]
        unresolved = self._uncovered(
            rows, words, starts[self._totals(old, starts) >= self.needed]
        )
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(shingles(words.hashes, self.min_words))
        )
        for selected in filter(len, (sources, unresolved)):
            covered = _covered_positions(selected, self.width, len(ranks))
            rarest = self._rarest(
                ranks[covered], np.flatnonzero(np.isin(covered, selected, kind="table"))
            )
            nodes, first_starts, last_starts = (covered[column] for column in rarest)
            doc_ids = rows["doc_id"].to_numpy()[words.text_of(nodes)]
            span_starts = words.start_of(first_starts)
            span_ends = words.end_of(last_starts + self.min_words - 1)
            content_hashes = (
                prefix_sums[last_starts + 1] - prefix_sums[first_starts]
            ).view(np.int64)
            is_unresolved = np.full(len(nodes), selected is unresolved)
            yield [
                hashes[nodes].view(np.int64),
                content_hashes,
                doc_ids,
                span_starts,
                span_ends,
                is_unresolved,
            ]

    def rare_windows(
        self, bucket: pa.Table, shared_postings: pa.Table
    ) -> list[np.ndarray]:
        """Build the rare-shingle windows for one `bucket` of documents and its `Postings.shared` rows.

        A document's `text` and its `spans`, if any, arrive in separate rows.
        """
        span_rows = bucket.filter(bucket["spans"].is_valid())
        spans = span_rows["spans"].take(
            pc.index_in(bucket["doc_id"], span_rows["doc_id"])
        )
        docs = bucket.select(["doc_id", "text"]).append_column("spans", spans)
        non_null_idx = np.flatnonzero(docs["text"].is_valid().to_numpy())
        unique_ids, first_idx = np.unique(
            docs["doc_id"].to_numpy()[non_null_idx], return_index=True
        )
        doc_ids, positions, frequencies, seen_earlier = unpack(shared_postings)
        positions = (
            _lookup_positions(doc_ids, unique_ids).astype(np.int64) << 32 | positions
        )
        order = np.argsort(positions)
        positions = positions[order]
        run_ends = positions[self.needed - 1 :]
        dense_doc_idx = np.unique(
            run_ends[run_ends - positions[: len(run_ends)] < self.width] >> 32
        )
        windows = [[np.empty(0, dtype) for dtype in _RARE_WINDOW_FIELDS.values()]]
        for rows in slice_text_batches(
            docs.take(non_null_idx[first_idx[dense_doc_idx]]).to_batches()
        ):
            words, doc_idx = TokenizedTexts(rows["text"]), np.searchsorted(
                unique_ids, rows["doc_id"].to_numpy()
            )
            posting_idx = np.arange(
                *np.searchsorted(positions, [doc_idx[0] << 32, (doc_idx[-1] + 1) << 32])
            )
            text_idx = _lookup_positions(positions[posting_idx] >> 32, doc_idx)
            posting_idx = posting_idx[text_idx >= 0]
            text_idx = text_idx[text_idx >= 0]
            word_idx = words.bounds[text_idx] + (positions[posting_idx] & 0xFFFFFFFF)
            frequency, old = (
                np.zeros(len(words.hashes), dtype) for dtype in (np.uint32, bool)
            )
            frequency[word_idx], old[word_idx] = (
                frequencies[order[posting_idx]],
                seen_earlier[order[posting_idx]],
            )
            windows.extend(self._rare_windows(rows, words, frequency, old))
        return _deduplicate_source_windows(*map(np.concatenate, zip(*windows)))


def _deduplicate_source_windows(*windows: np.ndarray) -> list[np.ndarray]:
    """Keep all unresolved `windows` and the earliest source window per shingle and content hash."""
    shingle, content_hash, doc_id, _, _, is_unresolved = windows
    source_idx = np.flatnonzero(~is_unresolved)
    source_idx = source_idx[np.argsort(doc_id[source_idx], kind="stable")]
    _, first_idx = np.unique(
        shingle[source_idx] + 2 * content_hash[source_idx], return_index=True
    )
    keep_idx = np.append(np.flatnonzero(is_unresolved), source_idx[first_idx])
    return [column[keep_idx] for column in windows]


def _link_to_first_source(bucket: pa.Table, postings: Postings) -> pa.Table:
    """Link each window whose min-hash occurs in an earlier document to the first such document."""
    windows = unpack(bucket, _WINDOW_FIELDS)
    order = np.argsort(windows[0])
    min_hash, doc_id, start, stop, end, offset = (column[order] for column in windows)
    is_first = _row_change_mask(min_hash)
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    source_id = np.minimum.reduceat(doc_id, group_starts)[group_ids]
    has_source = doc_id > source_id
    source_start = np.minimum.reduceat(
        np.where(has_source, start.max(), start), group_starts
    )[group_ids]
    source_end = np.maximum.reduceat(np.where(has_source, 0, end), group_starts)[
        group_ids
    ]
    columns = (
        min_hash,
        doc_id,
        start,
        stop,
        end,
        offset,
        source_id,
        source_start,
        source_end,
    )
    links = (column[has_source] for column in columns)
    return pa.table(
        pack_buckets(_LINK_FIELDS, postings.buckets_of(doc_id[has_source]), *links)
    )


def _resolve_findings(bucket: pa.Table) -> pa.Table:
    """Return verified findings, plus unverified ones whose content hash matches an earlier document's."""
    findings = unpack(bucket, _FINDING_FIELDS)
    order = np.argsort(findings[1])
    kind, content_hash, doc_id, source_id, start, end = (
        column[order] for column in findings
    )
    verified = np.flatnonzero(kind == _VERIFIED)
    unverified = np.flatnonzero(kind == _DOUBTFUL)
    is_first = _row_change_mask(content_hash[unverified])
    first_doc_ids = np.minimum.reduceat(doc_id[unverified], np.flatnonzero(is_first))
    source_id[unverified] = first_doc_ids[np.cumsum(is_first) - 1]
    duplicates = unverified[doc_id[unverified] > source_id[unverified]]
    keep_idx = np.append(
        verified,
        duplicates[_distinct_row_indices(doc_id[duplicates], start[duplicates])],
    )
    return pa.table(
        [column[keep_idx] for column in (doc_id, source_id, start, end)],
        schema=_SPAN_SCHEMA,
    )


def _with_span_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add document and source span text to `candidates`. Offsets are in bytes if `texts` is binary."""

    def slice_span(text: str, start: str, end: str) -> Column:
        return F.substring(text, F.col(start) + 1, F.col(end) - F.col(start))

    # Rename both columns in both joins so that `texts` is shuffled only once.
    return (
        candidates.join(texts.toDF("source_id", "source_text"), "source_id")
        .withColumn(
            "source_text", slice_span("source_text", "source_start", "source_end")
        )
        .join(texts.toDF("own_id", "own_text"), F.col("doc_id") == F.col("own_id"))
        .withColumn("text", slice_span("own_text", "start", "end"))
        .select("doc_id", "source_id", "offset", "unanimous", "text", "source_text")
    )


def _find_minhash_spans(
    texts: DataFrame, postings: Postings, config: PassageSearchConfig
) -> DataFrame:
    """Find repeated spans by comparing windows with the first document that has the same min-hash.

    Like postings, windows are shuffled as packed arrays: bucketed by min-hash and then, if linked,
    by document. Unverified passages are then bucketed by content hash.
    """

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            [rows[name].to_numpy() for name in _WINDOW_FIELDS]
            for rows in config.windows(batches)
        )
        bucketed = ((columns[0] % postings.buckets, *columns) for columns in windows)
        return pack_in_batches(_WINDOW_FIELDS, bucketed)

    def bucket_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in config.findings(batches):
            kind, content_hash, doc_id, *rest = (
                rows[name].to_numpy() for name in _FINDING_FIELDS
            )
            bucket_ids = postings.buckets_of(
                np.where(kind == _DOUBTFUL, content_hash, doc_id)
            )
            yield bucket_ids, kind, content_hash, doc_id, *rest

    candidates = checkpoint_df(
        texts.mapInArrow(pack_windows, packed_schema(_WINDOW_FIELDS))
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _link_to_first_source(bucket, postings),
            packed_schema(_LINK_FIELDS),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: config.candidates(bucket),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
    )
    return (
        _with_span_texts(
            candidates, texts.withColumn("text", F.col("text").cast("binary"))
        )
        .mapInArrow(
            lambda rows: pack_in_batches(_FINDING_FIELDS, bucket_findings(rows)),
            packed_schema(_FINDING_FIELDS),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _resolve_findings(bucket), from_arrow_schema(_SPAN_SCHEMA)
        )
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("passage_no", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "passage_no")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("passage_no")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's merged `spans` into a sorted array."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return _merge_overlaps(spans).groupBy("doc_id").agg(sorted_spans.alias("spans"))


def _assign_comparison_blocks(bucket: pa.Table, sources_per_block: int) -> pa.Table:
    """Return unresolved windows and the sources sharing their shingles, with sources split into blocks."""
    windows = unpack(bucket, _RARE_WINDOW_FIELDS)
    shingle, *_, is_unresolved = windows
    is_relevant = _lookup_positions(shingle, shingle[is_unresolved]) >= 0
    shingle, content_hash, *span_columns, is_unresolved = _deduplicate_source_windows(
        *(column[is_relevant] for column in windows)
    )
    _, group_ids = np.unique(shingle, return_inverse=True)
    block_counts = (
        np.ceil(np.bincount(group_ids, ~is_unresolved) / sources_per_block)
        .astype(np.int64)
        .clip(1)
    )
    block = pa.array(content_hash % block_counts[group_ids], mask=is_unresolved)
    return pa.table([shingle, block, *span_columns], schema=_COMPARISON_BLOCK_SCHEMA)


def _add_missed_spans(
    spans: DataFrame, texts: DataFrame, postings: Postings, config: PassageSearchConfig
) -> DataFrame:
    """Extend `spans` with all repeated passages that they do not already cover."""
    sources_per_block = BLOCK_SOURCES

    def pack_rare_windows(docs: pa.Table, shared_postings: pa.Table) -> pa.Table:
        windows = config.rare_windows(docs, shared_postings)
        return pa.table(
            pack_buckets(_RARE_WINDOW_FIELDS, windows[0] % postings.buckets, *windows)
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            rows.select(_SPAN_SCHEMA.names).cast(_SPAN_SCHEMA)
            for rows in config.findings(batches)
        )

    windows = checkpoint_df(
        texts.unionByName(_group_spans_by_document(spans), allowMissingColumns=True)
        .withColumn("bucket", postings.document_bucket())
        .groupBy("bucket")
        .cogroup(checkpoint_df(postings.shared(texts)).groupBy("bucket"))
        .applyInArrow(
            lambda docs, shared: pack_rare_windows(docs, shared),
            packed_schema(_RARE_WINDOW_FIELDS),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _assign_comparison_blocks(bucket, sources_per_block),
            from_arrow_schema(_COMPARISON_BLOCK_SCHEMA),
        )
    )
    unresolved = windows.where("block IS NULL").drop("block")
    sources = windows.where("block IS NOT NULL")
    sources = sources.toDF(
        "shingle", "block", "source_id", "source_start", "source_end"
    )
    is_covered = F.exists(
        "spans", lambda s: (s.start <= F.col("start")) & (F.col("end") <= s.end)
    )
    required_ids = (
        unresolved.select("doc_id").union(sources.select("source_id")).distinct()
    )
    texts = checkpoint_df(
        texts.join(checkpoint_df(required_ids), "doc_id", "left_semi")
    )
    low = 0
    high = 1
    n_blocks = sources.agg(F.max("block") + 1).first()[0] or 0
    while low < n_blocks:
        current_sources = sources.where(F.col("block").between(low, high - 1))
        candidates = checkpoint_df(
            unresolved.join(
                hide_partitioning(
                    current_sources.select("shingle", "block").distinct()
                ),
                "shingle",
            )
            .join(current_sources, ["shingle", "block"])
            .where("source_id < doc_id")
            .groupBy("doc_id", "source_id")
            .agg(
                *(F.min(name).alias(name) for name in ("start", "source_start")),
                *(F.max(name).alias(name) for name in ("end", "source_end")),
            )
        ).withColumns(
            {"offset": F.col("start"), "unanimous": F.array().cast("array<bigint>")}
        )
        new_spans = _with_span_texts(candidates, texts).mapInArrow(
            verify_candidates, from_arrow_schema(_SPAN_SCHEMA)
        )
        spans = spans.unionByName(checkpoint_df(new_spans))
        low = high
        high = high * _WIDENING
        if low < n_blocks:
            unresolved = unresolved.join(
                _group_spans_by_document(spans), "doc_id", "left"
            )
            unresolved = checkpoint_df(
                unresolved.where(~F.coalesce(is_covered, F.lit(False))).drop("spans")
            )
    return spans


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find the spans in `docs` (`doc_id`, `text`) that repeat text from a document with a smaller id.

    Each output row has `doc_id`, `start` and `end` in code points (end exclusive), and `source_id`,
    the earliest document it was verified against. Overlapping passages are merged. Text is split on
    whitespace, and A-Z is lowercased. When documents share an identical passage, at most the first
    goes unreported. Near duplicates are found regardless of which earlier document they match.
    Repeats within a single document are ignored.

    Null, empty or short texts and rows with a null id produce no passages. Rows that share an id must
    be exact duplicates and count once. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    texts = texts.where("doc_id IS NOT NULL")
    postings = Postings.sized_for(texts, config.shingle_words)
    spans = checkpoint_df(_merge_overlaps(_find_minhash_spans(texts, postings, config)))
    return _merge_overlaps(_add_missed_spans(spans, texts, postings, config))


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return every row of `docs` with the spans from `find_repeated_passages` removed from `text`.

    Adds `passages`, the removed spans as offsets into the original text, and `n_removed_chars`, their
    total length, replacing existing columns of those names. Null texts and texts without repeats
    are unchanged.
    """
    passages_by_doc = (
        find_repeated_passages(docs, config)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
                "passages"
            )
        )
    )
    passages = F.coalesce("passages", F.array())
    deduplicated_text = bind_once(
        sanitize_text(), lambda text: replace_spans(text, passages, "")
    )
    n_removed_chars = F.aggregate(
        passages, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        docs.drop("passages")
        .join(passages_by_doc, "doc_id", "left")
        .withColumns(
            {
                "text": F.when(F.size(passages) > 0, deduplicated_text).otherwise(
                    F.col("text")
                ),
                "passages": passages,
                "n_removed_chars": n_removed_chars.cast("bigint"),
            }
        )
    )
