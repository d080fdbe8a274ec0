"""Helpers for building test inputs and comparing results. Patients and messages are synthetic."""

import json
import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardwatch.functions.vectors import DIMENSIONS
from wardwatch.plain_sql import plain_sql
from wardwatch.sources import datasets

HEART, OXYGEN = "8867-4", "59408-5"
MIDNIGHT = datetime(2026, 3, 9, tzinfo=UTC)
DATASETS = [
    value for value in vars(datasets).values() if isinstance(value, datasets.Dataset)
]


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def observation(
    code=HEART, value=120, time="2026-03-09T00:00:00Z", name="a", **overrides
) -> str:
    """Build a JSON message in the published schema; `overrides` replace or add top-level fields."""
    resource = {
        "resourceType": "Observation",
        "id": name,
        "status": "final",
        "code": {
            "coding": [{"system": "codes", "code": code, "display": "Vital sign"}]
        },
        "subject": {"reference": "Patient/P"},
        "effectiveDateTime": time.isoformat() if isinstance(time, datetime) else time,
        "valueQuantity": make_quantity(value),
    }
    return json.dumps(resource | overrides)


def make_quantity(value, unit_code="/min") -> dict:
    return {"value": value, "unit": "some unit", "system": "units", "code": unit_code}


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def make_message_rows(bodies, first_offset=0, patient="P") -> list[tuple]:
    return [
        (
            offset,
            0,
            at(86_400),
            patient,
            body.encode() if isinstance(body, str) else body,
        )
        for offset, body in enumerate(bodies, first_offset)
    ]


def messages(spark, bodies) -> DataFrame:
    return create_df(spark, datasets.MESSAGES.schema, make_message_rows(bodies))


def write_rows(path: Path, dataset: datasets.Dataset, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(dataset.schema, rows), path)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            connection.read_parquet(dataset.path(data_dir)).create_view(dataset.name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps marked as UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair for pair in zip(actual_rows, expected_rows) if not all(map(_close, *pair))
    ][:3] == []


def assert_matches_sql(
    actual: DataFrame, query, data_dir: str, part: str | None = None
) -> None:
    assert_same_rows(actual, run_sql(plain_sql(query, part), data_dir))


def load_unit_vectors(
    dataset: datasets.Dataset, data_dir: str
) -> dict[int, np.ndarray]:
    """Return a dataset's valid embeddings, L2-normalized and keyed by its first (ID) column."""
    table = pq.read_table(dataset.path(data_dir))
    vectors = {}
    for key, embedding in zip(table[0].to_pylist(), table["embedding"].to_pylist()):
        vector = np.array(embedding or [], float)
        if len(vector) == DIMENSIONS and np.isfinite(vector).all() and vector.any():
            vectors[key] = vector / np.linalg.norm(vector)
    return vectors


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by the file scans of a DataFrame that has already been collected."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def collect_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics of every Spark task it launches."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    task_lists = (
        sc._jsc.sc().statusStore().taskList(stage_id, 0, 10_000)
        for stage_id in stage_ids
    )
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
