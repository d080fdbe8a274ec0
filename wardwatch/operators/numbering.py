"""Consecutive row indexing without moving all rows to a single partition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.sources.scratch import materialize


def add_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `index_col` in its current row order, and the row count.

    Each partition numbers its own rows, and per-partition counts are collected to compute global
    offsets. The rows are materialized in between, so recomputing a task cannot change the indices.
    """
    id_cols = {"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    with_ids = materialize(df.withColumns(id_cols))
    stats = (
        with_ids.groupBy("task")
        .agg(F.count("*").alias("task_rows"), F.min("place").alias("first_place"))
        .toArrow()
        .sort_by("task")
    )
    sizes = stats["task_rows"].to_numpy()
    offsets = np.cumsum(sizes) - sizes - stats["first_place"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        stats.append_column("shift", pa.array(offsets))
    )
    row_index = (F.col("place") + F.col("shift")).alias(index_col)
    return with_ids.join(offsets_df, "task").select(*df.columns, row_index), int(
        sizes.sum()
    )
