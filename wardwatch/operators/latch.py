"""A threshold latch over ordered readings: a ceiling stays active until a value exceeds it."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.operators.readings import PATIENT_SLICE, READING_ORDER

_UNLATCHED = -(1 << 62)


def _propagate_ceilings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raise each row's `ceiling` to the highest earlier one that has not been exceeded or reset."""
    prev_ceiling = _UNLATCHED
    for batch in filter(len, batches):
        values = batch["value"].to_numpy()
        candidates = batch["ceiling"].to_numpy()
        resets = batch["reset"].to_numpy(zero_copy_only=False)
        row_idx = np.arange(len(batch))
        active = np.full(len(batch), _UNLATCHED)
        for ceiling in np.union1d(candidates, prev_ceiling):
            set_idx = np.where(
                candidates == ceiling, row_idx, -1 if ceiling == prev_ceiling else -2
            )
            reset_idx = np.where(resets | (values > ceiling), row_idx, -1)
            active[
                np.maximum.accumulate(set_idx) >= np.maximum.accumulate(reset_idx)
            ] = ceiling
        prev_ceiling = active[-1]
        yield batch.set_column(
            batch.schema.get_field_index("ceiling"), "ceiling", pa.array(active)
        )


def _with_propagated_ceilings(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    is_first = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) == 1
    )
    flagged = df.withColumn("reset", is_first | F.col("paused"))
    ordered = flagged.sortWithinPartitions(*group_cols, *order_cols)
    return ordered.mapInArrow(_propagate_ceilings, ordered.schema.toNullable())


def latch(
    readings: DataFrame, value: Column, ceiling: Column, paused: Column
) -> DataFrame:
    """Add a `latched` column to a `timeline`, preserving its partitioning.

    A reading latches if its `value` is at or below its `ceiling`, a low-cardinality integer.
    Later readings stay latched until one exceeds that ceiling or follows a pause. Slices are
    processed independently, and one summary row per slice propagates state across slice boundaries.
    """
    candidate_ceiling = F.when(value <= ceiling, ceiling).otherwise(_UNLATCHED)
    inputs = readings.withColumns(
        {"value": value, "ceiling": candidate_ceiling, "paused": paused}
    )
    slice_local = _with_propagated_ceilings(inputs, PATIENT_SLICE, READING_ORDER)
    summaries = slice_local.groupBy(PATIENT_SLICE).agg(
        F.max("value").alias("value"),
        F.max_by("ceiling", F.struct(*READING_ORDER)).alias("ceiling"),
        F.bool_or("paused").alias("paused"),
    )
    prev_ceiling = F.lag("ceiling", 1, _UNLATCHED).over(
        Window.partitionBy("patient_key").orderBy("slice")
    )
    inherited = _with_propagated_ceilings(summaries, ["patient_key"], ["slice"])
    inherited = inherited.select(*PATIENT_SLICE, prev_ceiling.alias("inherited"))

    window = Window.partitionBy(PATIENT_SLICE).orderBy(READING_ORDER)
    inherits_latch = F.bool_and(
        ~F.col("paused") & (F.col("value") <= F.col("inherited"))
    ).over(window)
    latched = (inherits_latch | (F.col("ceiling") != _UNLATCHED)).alias("latched")
    return slice_local.join(inherited, PATIENT_SLICE).select(*readings.columns, latched)
