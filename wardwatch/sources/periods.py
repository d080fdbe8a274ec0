"""Time ranges covered by a micro-batch, expressed as filters for predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.clock import DAY, MINUTE, floor_to

# Above this limit, a filter merges the ranges separated by the smallest gaps.
_MAX_RANGES_PER_FILTER = 64

# Spark may rebase pushed-down timestamps before 1900 to another calendar, so filters avoid them.
_YEAR_1900 = -25_566 * DAY


class TimeRanges:
    """Sorted, merged time ranges with inclusive bounds in epoch microseconds."""

    def __init__(self, bounds: Iterable[tuple[int, int]]):
        self.bounds: list[tuple[int, int]] = []
        for start, end in sorted(bounds):
            if self.bounds and start <= self.bounds[-1][1] + 1:
                start, prev_end = self.bounds.pop()
                end = max(end, prev_end)
            self.bounds.append((start, end))

    @classmethod
    def of(
        cls, df: DataFrame, start_col: str, end_col: str | None = None
    ) -> TimeRanges:
        """Build minute-aligned ranges covering `df`. Collects one row per minute to the driver."""
        start_minute, end_minute = (
            floor_to(F.unix_micros(column), MINUTE)
            for column in (start_col, end_col or start_col)
        )
        minute_bounds = (
            df.groupBy(start_minute).agg(F.max(end_minute) + MINUTE - 1).collect()
        )
        return cls(tuple(row) for row in minute_bounds if row[0] is not None)

    def widened(self, before: int, after: int) -> TimeRanges:
        return TimeRanges((start - before, end + after) for start, end in self.bounds)

    def __or__(self, other: TimeRanges) -> TimeRanges:
        return TimeRanges(self.bounds + other.bounds)

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def include_day(self, date_col: str) -> Column:
        """Build a filter matching the dates in `date_col` that overlap any range."""
        epoch_days = {
            day
            for start, end in self.bounds
            for day in range(start // DAY, end // DAY + 1)
        }
        dates_sql = ", ".join(
            f"date_from_unix_date({day})" for day in sorted(epoch_days)
        )
        return F.expr(f"{date_col} IN ({dates_sql})" if epoch_days else "false")

    def may_overlap(self, start_col: str, end_col: str) -> Column:
        """Build a filter matching all rows whose interval overlaps a range, and possibly others."""
        if not self.bounds:
            return F.lit(False)
        gaps = [
            (prev_range[1], next_range[0])
            for prev_range, next_range in pairwise(self.bounds)
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : _MAX_RANGES_PER_FILTER - 1
        ]
        endpoints = [
            self.bounds[0][0],
            *chain.from_iterable(sorted(largest_gaps)),
            self.bounds[-1][1],
        ]
        predicates = (
            f"{start_col} <= timestamp_micros({max(end, _YEAR_1900)})"
            + (
                f" AND {end_col} >= timestamp_micros({start})"
                if start >= _YEAR_1900
                else ""
            )
            for start, end in zip(endpoints[::2], endpoints[1::2])
        )
        return F.expr(" OR ".join(predicates))
