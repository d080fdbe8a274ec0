"""Discovery of the queries and tables defined in the job modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from wardwatch import plans, streaming
from wardwatch.sources.tables import TableSpec

Query = Callable[[SparkSession, str], DataFrame]


def _iter_definitions() -> Iterator[object]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield from vars(importlib.import_module(module.name)).values()


def _is_query(candidate: object) -> bool:
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return (
        inspect.isfunction(candidate)
        and candidate.__module__.startswith((plans.__name__, streaming.__name__))
        and inspect.get_annotations(candidate, eval_str=True) == signature
    )


def discover_queries() -> dict[str, Query]:
    """Return every `(spark, data_dir) -> DataFrame` function, keyed by name."""
    return dict(
        sorted(
            (query.__name__, query)
            for query in set(filter(_is_query, _iter_definitions()))
        )
    )


def discover_tables() -> dict[str, TableSpec]:
    """Return the spec of every table that a job writes under a fixed name."""
    return {
        spec.name: spec for spec in _iter_definitions() if isinstance(spec, TableSpec)
    }
