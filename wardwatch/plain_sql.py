"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each query's SQL is stored in `sql/<query name>.sql` next to its module. It documents the expected
result, and the tests compare the Spark job against it. Statements read the datasets as views of
the same name and return times as UTC timestamps without a time zone.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_FOLDER = Path(__file__).parent / "operators" / "sql"

# CTEs that statements can reference by name; each may depend on those listed before it.
_SHARED_RELATIONS = [
    "decoded",
    "timeline",
    "channel_values",
    "stored_payloads",
    "similarities",
]


def _with_shared_relations(statement: str) -> str:
    """Wrap `statement` with CTE definitions for the shared relations it references."""
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement):
            definition = (_SHARED_FOLDER / f"{name}.sql").read_text()
            statement = (
                f"WITH {name} AS (\n{definition})\nSELECT * FROM (\n{statement}\n)"
            )
    return statement


def plain_sql(query: Callable, part: str | None = None) -> str | None:
    """Return the reference SQL for a query function, or `None` if it has no exact expected result.

    If only part of the result is exact, `part` names its SQL file in the same directory.
    """
    sql_path = (
        Path(inspect.getfile(query)).parent / "sql" / f"{part or query.__name__}.sql"
    )
    return _with_shared_relations(sql_path.read_text()) if sql_path.exists() else None
