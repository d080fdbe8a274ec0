"""Tests for retention and scheduled refreshes, including recovery from crashes and failures."""

from collections import Counter

import pytest

from tests.support import HEART, at, create_df, observation, collect_sorted_rows
from tests.test_streaming import FileTopic
from wardwatch.operators.decode import FIELD_TYPES, FIELDS
from wardwatch.operators.encoders import HashingEncoder
from wardwatch.plans import assets, retention, vectorize
from wardwatch.plans.census import compute_census
from wardwatch.sources.collection import Collection
from wardwatch.sources.parquet import ParquetTable
from wardwatch.streaming.anomalies import ANOMALIES, DAILY_ANOMALIES, backfill_history
from wardwatch.streaming.boards import LATEST_VITALS, track_ward


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses `except Exception` handlers."""


def stop(*_):
    raise SimulatedCrash


@pytest.mark.parametrize("layout", [ANOMALIES, DAILY_ANOMALIES], ids=["flat", "daily"])
def test_interrupted_retention_does_not_lose_or_duplicate_rows(
    spark, lakehouse, monkeypatch, layout
):
    expired_rows = [("a", HEART, 130, at(-1))] * 2
    retained_rows = [("b", HEART, 131, at(0)), (None, HEART, 132, None)]
    backfill_history(
        create_df(spark, FIELD_TYPES, expired_rows + retained_rows), lakehouse, layout
    )
    table = lakehouse.table(layout)
    archive = lakehouse.table(retention.archive_spec(layout))
    stores = table, archive, Collection(lakehouse, vectorize.COLLECTION)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "delete", stop)
        retention.expire(*stores, at(0))
    for copies in (3, 4):
        table.append(archive.read().limit(1))
        retention.expire(*stores, at(0))
        assert (
            collect_sorted_rows(spark.newSession().table(table.name).select(FIELDS))
            == retained_rows
        )
        assert (
            collect_sorted_rows(archive.read().select(FIELDS))
            == expired_rows[:1] * copies
        )


def test_assets_catch_up_after_failure_and_crash(
    spark, tmp_path, lakehouse, monkeypatch
):
    inbox = FileTopic(spark, tmp_path)
    collection = Collection(lakehouse, assets.COLLECTION)

    def refresh():
        return assets.refresh_assets(
            inbox.topic, lakehouse, collection, HashingEncoder()
        )

    inbox.send(observation(), observation(), b"\xff made-up noise")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(assets, "detect_anomalies", lambda _: 1 / 0)
        patch.setattr(Collection, "read_without_vectors", stop)
        refresh()
    inbox.send(observation(value=150))
    refresh()
    assert collect_sorted_rows(refresh().drop("upstream", "finished_at", "error")) == [
        (1, "anomalies", "failed", 0, 0, 0),
        (1, "collection", "current", 0, 0, 0),
        (1, "raw_messages", "updated", 3, 3, 3),
        (2, "anomalies", "updated", 4, 3, 3),
        (2, "collection", "updated", 3, 2, 2),
        (2, "raw_messages", "updated", 1, 1, 4),
    ]
    raw_df = lakehouse.table(assets.RAW_MESSAGES).read().select("raw_value")
    assert Counter(collect_sorted_rows(raw_df))[b"\xff made-up noise",] == 1


def test_census_uses_only_latest_values(spark, tmp_path, lakehouse):
    inbox = FileTopic(spark, tmp_path)
    inbox.send(observation(value=150, time=at(0)), observation("X1", 5))
    inbox.send(observation(value=80, time=at(9)), observation(value=160, time=at(5)))
    track_ward(inbox.subscription, lakehouse)
    table_names = [
        lakehouse.full_name(spec.name) for spec in (ANOMALIES, LATEST_VITALS)
    ]
    census = compute_census(spark.newSession(), *table_names)
    assert collect_sorted_rows(census) == [(HEART, 1, 0, 80.0, 2), ("X1", 1, 0, 5.0, 0)]
    assert "logged_at" not in spark.table(table_names[1]).columns
