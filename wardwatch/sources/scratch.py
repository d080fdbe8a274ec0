"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import by_default
from wardwatch.sources.files import Location, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CACHE_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def create_scratch_dir(spark: SparkSession) -> Location:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application.

    Only a session in local mode may leave the setting out; it then uses the temporary folder.
    """
    root = Location(spark, _get_checkpoint_dir(spark))
    return (root / f"wardwatch_{uuid.uuid4().hex}").make_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back to avoid recomputation."""
    spark = rows.sparkSession
    output_dir = create_scratch_dir(spark) / "rows"
    write_parquet(rows, output_dir)
    return spark.read.schema(rows.schema).parquet(str(output_dir))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    Small shuffle partitions are coalesced so that a small batch is not written as hundreds of files.
    """
    with by_default(rows.sparkSession, _CACHE_REPARTITION_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
