"""Alarm suppression: the first event outside the previous alarm's cooldown raises a new alarm.

Each alarm depends on the previous one, and for a hot key that dependency chain never breaks. To
parallelize it, each time slice is reduced to its *routes*. A route states that if the slice's first
alarm is after the previous route's `entry` and at or before its own, then the slice's last alarm is
raised at `exit`. A single event is also a route, so the same reduction merges slices into wider
ones. Traversing the few top-level routes then gives each slice its inherited alarm, level by level.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wardwatch.functions.clock import DAY, HOUR, MINUTE, floor_to

# These widths limit each task to holding roughly half an hour's worth of a key's events.
SLICE_WIDTHS = (2 * MINUTE, HOUR, DAY)

_NO_ALARM = -(1 << 62)
_NO_INDEX = -1

Batches = Iterator[pa.RecordBatch]


class _RouteGroups:
    """Routes for one or more complete groups, sorted by `entry` within each group."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.exits = rows["exit"].to_numpy()
        is_earliest = rows["is_earliest"].to_numpy()
        entries = rows["entry"].to_numpy()
        self.firsts = np.flatnonzero(is_earliest)
        self.group = np.cumsum(is_earliest) - 1
        self._times = np.sort(entries)
        self._places = self._place(self.group, entries)

    def _place(self, group_ids: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Encode each (group, time) pair as a single integer sort key."""
        return group_ids * (len(self._times) + 1) + np.searchsorted(self._times, times)

    def first_from(self, times: np.ndarray) -> np.ndarray:
        """For each row, find the index of its group's first route with `entry` >= the given time."""
        idx = np.searchsorted(self._places, self._place(self.group, times))
        return np.where(
            np.append(self.group, _NO_INDEX)[idx] == self.group, idx, _NO_INDEX
        )


def _iter_complete_groups(batches: Batches) -> Iterator[_RouteGroups]:
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(
            batch["is_earliest"].to_numpy(zero_copy_only=False)
        )
        if len(group_starts) and (buffer or group_starts[-1]):
            yield _RouteGroups(
                pa.Table.from_batches([*buffer, batch[: group_starts[-1]]])
            )
            buffer, batch = [], batch[group_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield _RouteGroups(pa.Table.from_batches(buffer))


def _reduce_slices(batches: Batches, cooldown: int) -> Batches:
    """Resolve each route to its slice's last alarm by pointer doubling, and deduplicate by exit."""
    for routes in _iter_complete_groups(batches):
        row_idx = np.arange(len(routes.exits))
        next_idx = routes.first_from(routes.exits + cooldown)
        last_idx = np.where(next_idx == _NO_INDEX, row_idx, next_idx)
        while (last_idx[last_idx] != last_idx).any():
            last_idx = last_idx[last_idx]
        # An inherited alarm extends less than one cooldown period into the slice.
        cutoff = routes.first_from(routes.rows["slice"].to_numpy() + cooldown)
        is_run_end = np.diff(last_idx, append=_NO_INDEX) != 0
        mask = (row_idx == cutoff) | (
            is_run_end & ((row_idx < cutoff) | (cutoff == _NO_INDEX))
        )
        exit_col_idx = routes.rows.schema.get_field_index("exit")
        resolved = routes.rows.set_column(
            exit_col_idx, "exit", pa.array(routes.exits[last_idx])
        )
        yield from resolved.filter(mask).to_batches()


def _propagate_alarms(batches: Batches, cooldown: int) -> Batches:
    """Traverse the alarm chains of all groups at once, starting each from its inherited `alarm`."""
    for routes in _iter_complete_groups(batches):
        inherited = routes.rows["alarm"].to_numpy()
        next_idx = routes.first_from(routes.exits + cooldown)
        visited = np.full(len(next_idx), _NO_INDEX)
        frontier = routes.first_from(inherited + cooldown)[routes.firsts]
        while len(frontier := frontier[frontier != _NO_INDEX]):
            visited[frontier] = frontier
            frontier = next_idx[frontier]
        visited = np.maximum.accumulate(visited)
        alarm_after = np.where(
            visited >= routes.firsts[routes.group], routes.exits[visited], inherited
        )
        alarm_before = np.roll(alarm_after, 1)
        alarm_before[routes.firsts] = inherited[routes.firsts]
        rows = routes.rows.append_column("alarm_before", pa.array(alarm_before))
        yield from rows.append_column("alarm_after", pa.array(alarm_after)).to_batches()


def _in_order(routes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    is_earliest = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("entry")) == 1
    )
    flagged = routes.withColumn("is_earliest", is_earliest)
    return flagged.sortWithinPartitions(*group_cols, "entry", F.desc("is_earliest"))


def _with_alarms(
    routes: DataFrame, keys: Sequence[str], cooldown: int, slice_widths: Sequence[int]
) -> DataFrame:
    """Add the time of the latest alarm before and after each route."""
    if slice_widths:
        group_cols = [*keys, "slice"]
        routes = routes.withColumn("slice", floor_to(F.col("entry"), slice_widths[0]))
        ordered = _in_order(routes.select(*group_cols, "entry", "exit"), group_cols)
        reduce_fn = partial(_reduce_slices, cooldown=cooldown)
        reduced = ordered.mapInArrow(reduce_fn, ordered.schema.toNullable())
        inherited = (
            _with_alarms(
                reduced.select(*keys, "entry", "exit"), keys, cooldown, slice_widths[1:]
            )
            .groupBy(*keys, floor_to(F.col("entry"), slice_widths[0]).alias("slice"))
            .agg(F.min("alarm_before").alias("alarm"))
        )
        ordered = _in_order(routes.join(inherited, group_cols, "left"), group_cols)
    else:
        ordered = _in_order(routes.withColumn("alarm", F.lit(_NO_ALARM)), keys)
    schema = StructType(list(ordered.schema.toNullable()))
    schema.add("alarm_before", LongType()).add("alarm_after", LongType())
    return ordered.mapInArrow(partial(_propagate_alarms, cooldown=cooldown), schema)


def assign_alarms(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown: int,
    slice_widths: Sequence[int] = SLICE_WIDTHS,
) -> DataFrame:
    """Add `raised_at`, the timestamp of the alarm that covers each event.

    An alarm covers events with the same key in the interval `[raised_at, raised_at + cooldown)`.
    Each of the `slice_widths` must divide the next. They only affect how the work is partitioned,
    and can be empty for small inputs.
    """
    routes = events.withColumns(
        {"entry": F.unix_micros(time_col), "exit": F.unix_micros(time_col)}
    )
    assigned = _with_alarms(routes, keys, cooldown, slice_widths)
    return assigned.select(
        *events.columns, F.timestamp_micros("alarm_after").alias("raised_at")
    )
