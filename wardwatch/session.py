"""Spark session setup and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key. Spark exposes this only as a session config.
DECODING_CONFIG = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON compresses so well that a few megabytes of input take seconds to process.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every column slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **DECODING_CONFIG,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it.

    The jobs produce the same results in any other session, regardless of time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("wardwatch").config(
        map={**DEFAULT_CONFIG, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
