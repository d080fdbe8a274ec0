"""Null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_filter_join(
    rows: DataFrame, others: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    keys = others.select([F.col(name).alias(f"other_{name}") for name in on]).distinct()
    return rows.join(
        keys, [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in on], how
    )


def present_in(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` with a match in `others` on the join keys `on` (null-safe semi join)."""
    return _null_safe_filter_join(rows, others, on, "left_semi")


def absent_from(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` with no match in `others` on the join keys `on` (null-safe anti join)."""
    return _null_safe_filter_join(rows, others, on, "left_anti")
