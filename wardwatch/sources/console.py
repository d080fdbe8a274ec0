"""Console sink."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def print_rows(df: DataFrame, header: bool = True, limit: int | None = None) -> None:
    """Print tab-separated rows without truncating values; warn if there are more than `limit`.

    Without a limit, rows are fetched to the driver one partition at a time.
    """
    if header:
        print(*df.columns, sep="\t")
    cells = [
        F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns
    ]
    lines = df.select(F.concat_ws("\t", *cells))
    for index, (line,) in enumerate(
        lines.take(limit + 1) if limit else lines.toLocalIterator()
    ):
        if limit and index == limit:
            log.warning("There are more rows than the %d that were printed.", limit)
        else:
            print(line)
