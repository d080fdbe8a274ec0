"""Tests for exactly-once appends, replacement, compaction and upserts."""

import dataclasses
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    create_df,
    messages,
    observation,
    collect_sorted_rows,
    count_scanned_rows,
)
from wardwatch.plans import layers
from wardwatch.plans.upkeep import backfill
from wardwatch.sources import parquet
from wardwatch.sources.datasets import MESSAGES
from wardwatch.sources.files import Location
from wardwatch.sources.keyed import revision_log_spec
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.periods import TimeRanges
from wardwatch.sources.scratch import create_scratch_dir
from wardwatch.sources.tables import TableSpec, format_batch_label
from wardwatch.streaming.anomalies import ANOMALIES

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
UNPARTITIONED_SPEC = TableSpec("notes", "name string, level int, day date")
PARTITIONED_SPEC = dataclasses.replace(UNPARTITIONED_SPEC, partition_by="day")
KEYED_SPEC = dataclasses.replace(PARTITIONED_SPEC, key=("name", "day"))
ROWS = [("a", 1, MONDAY), ("a", 1, MONDAY), ("b", 2, TUESDAY), (None, None, None)]

parametrize_partitioning = pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=["flat", "daily"]
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, UNPARTITIONED_SPEC.schema, list(rows))


def make_failing_move(fail_after: int):
    """Return a `Location.move_to` stub that fails after `fail_after` successful data moves."""
    original_move = Location.move_to
    allowed_moves = iter(range(fail_after))

    def move_or_fail(source, target):
        if source.parent.name != "writes" and next(allowed_moves, None) is None:
            raise OSError("made-up outage")
        original_move(source, target)

    return move_or_fail


@parametrize_partitioning
def test_labelled_append_is_idempotent(lakehouse, notes, spec):
    table = lakehouse.table(spec)
    assert table.is_new()
    for label, num_batches in (("first", 1), ("first", 1), ("second", 2)):
        table.append(notes(*ROWS), label)
        assert collect_sorted_rows(
            lakehouse.spark.table(table.name)
        ) == collect_sorted_rows(notes(*ROWS * num_batches))


@pytest.mark.parametrize(
    ("spec", "moves"),
    [
        (UNPARTITIONED_SPEC, 0),
        (UNPARTITIONED_SPEC, 1),
        (PARTITIONED_SPEC, 0),
        (PARTITIONED_SPEC, 1),
        (PARTITIONED_SPEC, 2),
    ],
)
def test_interrupted_append_completes_on_retry(
    lakehouse, notes, monkeypatch, spec, moves
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", make_failing_move(moves))
        lakehouse.table(spec).append(notes(*ROWS), "batch")
    lakehouse.table(spec).append(notes(*ROWS), "batch")
    assert collect_sorted_rows(lakehouse.table(spec).read()) == collect_sorted_rows(
        notes(*ROWS)
    )


@parametrize_partitioning
def test_compaction_preserves_rows_and_commit_markers(lakehouse, notes, spec):
    table = lakehouse.table(spec)
    for label in "abc":
        table.append(notes(*ROWS), label)
    table.compact()
    assert (
        table.file_count()
        == len(table.superseded_folders())
        == (3 if spec is PARTITIONED_SPEC else 1)
    )
    for label in "cd":
        table.append(notes(*ROWS), label)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(notes(*ROWS * 4))


def test_interrupted_compaction_leaves_table_intact(lakehouse, notes, monkeypatch):
    table = lakehouse.table(PARTITIONED_SPEC)
    for label in "ab":
        table.append(notes(*ROWS), label)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", make_failing_move(1))
        table.compact()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(notes(*ROWS * 2))
    assert collect_sorted_rows(
        lakehouse.table(PARTITIONED_SPEC).read()
    ) == collect_sorted_rows(notes(*ROWS * 2))


def test_compaction_aborts_on_staged_data_mismatch(lakehouse, notes, monkeypatch):
    table = lakehouse.table(UNPARTITIONED_SPEC)
    table.append(notes(*ROWS).repartition(4))
    original_stage = parquet.ParquetTable._stage
    monkeypatch.setattr(
        parquet.ParquetTable,
        "_stage",
        lambda self, df: original_stage(self, df.distinct()),
    )
    with pytest.raises(RuntimeError, match="differ"):
        table.compact()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(notes(*ROWS))


@parametrize_partitioning
def test_table_reopens_after_catalog_entry_is_dropped(spark, tmp_path, notes, spec):
    warehouse = str(tmp_path / "ward 'a'")
    namespace = f"kept_{spec.partition_by}".lower()
    table = Lakehouse(spark, warehouse, namespace).table(spec)
    table.append(notes(("old", 0, MONDAY), ("old", 0, None)))
    table.replace(notes(*ROWS))
    spark.sql(f"DROP TABLE {table.name}")
    reopened = Lakehouse(spark, warehouse, namespace)
    assert reopened.holds(spec) and not reopened.holds(ANOMALIES)
    assert collect_sorted_rows(reopened.table(spec).read()) == collect_sorted_rows(
        notes(*ROWS)
    )


def test_matching_prunes_partitions_not_in_batch(lakehouse, notes):
    table = lakehouse.table(PARTITIONED_SPEC)
    table.append(notes(*ROWS))
    batch = notes(("b", 9, TUESDAY), ("c", 9, TUESDAY), (None, 9, None))
    matched_df = table.matching(batch, ["name", "day"])
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(notes(*ROWS[2:]))
    assert not any(str(MONDAY) in file for file in matched_df.inputFiles())
    assert collect_sorted_rows(table.lacking(batch, ["name", "day"])) == [
        ("c", 9, TUESDAY)
    ]


def test_keyed_table_upserts_deletes_and_compacts(lakehouse, notes):
    table = lakehouse.keyed_table(KEYED_SPEC)
    table.upsert(notes(("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, None)), "first")
    table.upsert(notes(("a", 2, MONDAY)))
    table.upsert(notes(("a", 1, MONDAY)), "first")
    table.revise(notes(("b", 1, TUESDAY), ("c", 1, None)), notes(("c", 3, None)))
    expected = [("a", 2, MONDAY), ("c", 3, None)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_wide())
        == expected
    )

    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert lakehouse.table(revision_log_spec(KEYED_SPEC)).read().count() == 3
    table.upsert(notes(("a", 4, MONDAY)))
    assert collect_sorted_rows(table.read()) == [("a", 4, MONDAY), ("c", 3, None)]


def test_keyed_compaction_skips_unchanged_partitions(lakehouse, notes):
    def list_monday_files():
        return table.read().filter(f"day = '{MONDAY}'").inputFiles()

    table = lakehouse.keyed_table(KEYED_SPEC)
    for level in (1, 2):
        table.upsert(
            notes(("a", level, MONDAY), (str(level), 0, MONDAY), ("b", level, TUESDAY))
        )
    table.compact()
    files_before = list_monday_files()
    table.upsert(notes(("b", 3, TUESDAY)))
    table.compact()
    assert list_monday_files() == files_before
    assert collect_sorted_rows(table.read().filter("level > 0")) == [
        ("a", 2, MONDAY),
        ("b", 3, TUESDAY),
    ]


def test_upsert_recovers_when_compaction_runs_before_restart(
    lakehouse, notes, monkeypatch
):
    old_rows, new_rows = (
        [("a", level, MONDAY), ("b", level, TUESDAY)] for level in (1, 2)
    )
    table = lakehouse.keyed_table(KEYED_SPEC)
    table.upsert(notes(*old_rows), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", make_failing_move(2))
        table.upsert(notes(*new_rows), "second")
    lakehouse.keyed_table(KEYED_SPEC).compact()
    reopened = lakehouse.keyed_table(KEYED_SPEC)
    reopened.upsert(notes(*new_rows), "second")
    assert collect_sorted_rows(reopened.read()) == new_rows


@pytest.mark.parametrize("day", [None, "day"], ids=["flat", "daily"])
def test_keyed_table_auto_compacts_and_keeps_latest_rows(
    lakehouse, notes, monkeypatch, day
):
    monkeypatch.setattr(parquet, "TIDY_PIECES", 3)
    monkeypatch.setattr(parquet, "GRACE_SECONDS", 0)
    spec = dataclasses.replace(KEYED_SPEC, partition_by=day)
    table = lakehouse.keyed_table(spec)
    for batch_id in (*range(8), 2):
        batch = notes(("a", batch_id, MONDAY), (str(batch_id % 2), batch_id, MONDAY))
        table.upsert(batch.coalesce(1), format_batch_label("job", batch_id))
    new_session_df = lakehouse.spark.newSession().table(table.name)
    assert collect_sorted_rows(new_session_df) == [
        ("0", 6, MONDAY),
        ("1", 7, MONDAY),
        ("a", 7, MONDAY),
    ]
    revision_log = lakehouse.table(revision_log_spec(spec))
    assert (
        revision_log.read().count() == 5 and len(revision_log.superseded_folders()) == 1
    )
    table_root = (
        revision_log.superseded_folders()[0]
        .removeprefix("file:")
        .partition("/data/")[0]
    )
    assert [marker.name for marker in Path(table_root, "batches", "job").iterdir()] == [
        "7"
    ]


def test_multi_file_append_to_unpartitioned_table_is_atomic(
    lakehouse, notes, monkeypatch
):
    table = lakehouse.table(UNPARTITIONED_SPEC)
    original_move = Location.move_to
    row_counts = set()

    def move_and_record_count(source, target):
        original_move(source, target)
        row_counts.add(lakehouse.spark.newSession().table(table.name).count())

    monkeypatch.setattr(Location, "move_to", move_and_record_count)
    table.append(notes(*ROWS).repartition(4))
    assert row_counts == {0, len(ROWS)}


def test_rows_scanned_per_batch_stay_constant_as_partition_grows(spark, lakehouse):
    def make_events(start_hour: int, hours: float):
        seconds = spark.range(start_hour * 3600, int((start_hour + hours) * 3600))
        return seconds.selectExpr(
            "timestamp_seconds(id) AS time", "DATE '1970-01-01' AS day"
        )

    def measure_rows_scanned() -> int:
        matched_df = table.matching(make_events(0, 0.01), spec.columns)
        assert len(matched_df.collect()) == 36
        return count_scanned_rows(matched_df)

    schema = "time timestamp, day date"
    spec = TableSpec("events", schema, "day", key=("time", "day"), timed_by=("time",))
    table = lakehouse.keyed_table(spec)
    table.upsert(make_events(0, 1))
    baseline = measure_rows_scanned()
    for hour in (1, 4, 7):
        table.upsert(make_events(hour, 3))
    assert measure_rows_scanned() == baseline == 3600


def test_filter_with_many_time_ranges_has_no_false_negatives(spark):
    minutes = spark.range(3000).select(
        F.timestamp_seconds(F.col("id") * 60).alias("time"), "id"
    )
    target_df = minutes.filter("sqrt(id) % 1 = 0 OR id % 31 = 0")
    filtered_df = minutes.filter(
        TimeRanges.of(target_df, "time").may_overlap("time", "time")
    )
    assert target_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 1500


def test_append_rejects_path_like_label(lakehouse, notes):
    with pytest.raises(ValueError, match="label"):
        lakehouse.table(UNPARTITIONED_SPEC).append(notes(*ROWS), "../2026/03")


def test_namespace_cannot_be_opened_in_a_second_warehouse(spark, lakehouse, tmp_path):
    with pytest.raises(ValueError, match="already"):
        Lakehouse(spark, str(tmp_path), lakehouse.namespace)


def test_backfill_inserts_only_missing_rows(spark, lakehouse):
    table = lakehouse.table(ANOMALIES)
    untimed = observation(name=None, time=None)
    timed = observation()
    backfill(messages(spark, [untimed]), table)
    for _ in range(2):
        backfill(messages(spark, [untimed, untimed, timed, timed]), table)
        assert table.read().count() == 2


def test_medallion_layers_reconcile_and_rebuild_idempotently(
    spark, lakehouse, ward_dir
):
    def build_layers():
        layers.build_medallion_layers(MESSAGES.read(spark, ward_dir), lakehouse)
        specs = layers.BRONZE, layers.SILVER, layers.SILVER_REJECTS, layers.GOLD
        return [collect_sorted_rows(lakehouse.table(spec).read()) for spec in specs]

    bronze, silver, rejects, gold = first_build = build_layers()
    assert bronze == collect_sorted_rows(MESSAGES.read(spark, ward_dir))
    assert sum(row[3] for row in gold) == len(silver)
    assert {"not_json_object", "no_patient"} < {row[3] for row in rejects}
    assert build_layers() == first_build


def test_summary_refresh_rewrites_only_affected_partitions(spark, lakehouse):
    def apply_batch(label, *seconds):
        payloads = [observation(time=at(second)) for second in seconds]
        return layers.update_daily_summary(messages(spark, payloads), label, lakehouse)

    def list_sunday_files(summary):
        return summary.filter("event_date = '2026-03-08'").inputFiles()

    files_before = list_sunday_files(apply_batch("first", -5, 5))
    for _ in range(2):
        summary = apply_batch("second", 6)
        assert list_sunday_files(summary) == files_before
        assert collect_sorted_rows(
            summary.select("readings", "patients", "delivery")
        ) == [
            (1, 1, "first"),
            (2, 1, "second"),
        ]


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert (
        str(create_scratch_dir(spark).parent)
        == f"file:{spark.conf.get('spark.checkpoint.dir')}"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_move_never_overwrites(spark, tmp_path):
    for name in "ab":
        Path(tmp_path, name).write_text(name)
    base_dir = Location(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        (base_dir / "a").move_to(base_dir / "b")
