"""Tests for the Spark SQL and write calls issued for Iceberg tables. Iceberg itself is mocked."""

import pytest
from pyspark.sql import DataFrameWriterV2

from wardwatch.sources.connectors import Connector
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import TableSpec

NOTES_SPEC = TableSpec("notes", "id bigint, day date", partition_by="day")


@pytest.fixture
def statements(spark, monkeypatch) -> list[str]:
    """Capture submitted SQL statements, parsing them without executing them."""
    captured = []

    def parse_and_record(statement: str) -> None:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        captured.append(statement)

    monkeypatch.setattr(Connector, "is_present", lambda *_: True)
    monkeypatch.setattr(spark, "sql", parse_and_record)
    monkeypatch.setattr(spark.catalog, "refreshTable", lambda name: None)
    return captured


@pytest.fixture
def snapshots(spark, monkeypatch) -> list[dict]:
    """Capture commit summaries and expose them as a mock `snapshots` metadata table."""
    summaries = []
    pending_summary = {}
    original_option = DataFrameWriterV2.option

    def record_option(writer, key: str, value):
        pending_summary[key.removeprefix("snapshot-property.")] = str(value)
        return original_option(writer, key, value)

    def read_snapshots(name: str):
        assert name in (
            "lake.medical.notes.snapshots",
            "lake.medical.notes_log.snapshots",
        )
        return spark.createDataFrame(
            [(s,) for s in summaries], "summary map<string, string>"
        )

    monkeypatch.setattr(DataFrameWriterV2, "option", record_option)
    monkeypatch.setattr(
        DataFrameWriterV2,
        "append",
        lambda writer: summaries.append(dict(pending_summary)),
    )
    monkeypatch.setattr(spark, "table", read_snapshots)
    return summaries


@pytest.fixture
def table(spark, tmp_path, statements):
    return Lakehouse(spark, str(tmp_path), iceberg_catalog="lake").table(NOTES_SPEC)


def test_create_and_compact_issue_valid_sql(table, statements):
    table.compact()
    assert statements == [
        "CREATE NAMESPACE IF NOT EXISTS lake.medical",
        "CREATE TABLE IF NOT EXISTS lake.medical.notes (id bigint, day date) USING iceberg"
        " PARTITIONED BY (day)",
        "CALL lake.system.rewrite_data_files(table => 'medical.notes')",
    ]


def test_replayed_batch_is_not_committed_again(spark, table, snapshots):
    df = spark.range(1).selectExpr("id", "current_date() AS day")
    assert table.is_new()
    for label in ("first", "first", "second"):
        table.append(df, label)
    assert snapshots == [
        {"batch-label": "first", "batch-number": "1"},
        {"batch-label": "second", "batch-number": "2"},
    ]


def test_replace_overwrites_partitions_and_delete_issues_sql(
    spark, table, statements, monkeypatch
):
    writes = []
    monkeypatch.setattr(
        DataFrameWriterV2, "overwritePartitions", lambda _: writes.append("days")
    )
    table.replace(spark.range(1).selectExpr("id", "current_date() AS day"))
    table.delete("id < 5")
    assert (writes, statements[-1]) == (
        ["days"],
        "DELETE FROM lake.medical.notes WHERE id < 5",
    )


def test_upsert_merges_and_clears_change_log(spark, tmp_path, statements, snapshots):
    spec = TableSpec("notes", "id bigint, day date", key=("id",), newest_by=("day",))
    table = Lakehouse(spark, str(tmp_path), iceberg_catalog="lake").keyed_table(spec)
    table.upsert(spark.range(1).selectExpr("id", "current_date() AS day"), "first")
    merge_sql, delete_sql = statements[-2:]
    assert (
        merge_sql.startswith("MERGE INTO lake.medical.notes ")
        and "stored.id <=> change.id" in merge_sql
    )
    assert "struct(change.day) >= struct(stored.day) THEN UPDATE" in merge_sql
    assert (len(snapshots), delete_sql) == (
        1,
        "DELETE FROM lake.medical.notes_log WHERE true",
    )
