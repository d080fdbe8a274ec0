"""Tests for streaming jobs across micro-batches, with late data, crashes and restarts."""

import itertools
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import ward
from tests.support import (
    HEART,
    assert_matches_sql,
    at,
    create_df,
    make_message_rows,
    observation,
    collect_sorted_rows,
    write_rows,
)
from wardwatch.operators.decode import FIELD_TYPES, FIELDS, decode, detect_anomalies
from wardwatch.operators.encoders import HashingEncoder
from wardwatch.plans.vectorize import distinct_payloads
from wardwatch.sources.collection import Collection
from wardwatch.sources.datasets import (
    MESSAGES,
    METRIC_CODES,
    POINT_WRITES,
    READINGS,
    SEARCH_REQUESTS,
)
from wardwatch.sources.keyed import revision_log_spec
from wardwatch.sources.parquet import ParquetTable
from wardwatch.sources.topics import FolderTopic
from wardwatch.streaming import (
    alarms,
    anomalies,
    archive,
    boards,
    incidents,
    points,
    routing,
)
from wardwatch.streaming.publishing import publish_stream
from wardwatch.streaming.subscription import Subscription


class FileTopic:
    """Test helper that writes files to a `FolderTopic`, one file per micro-batch."""

    def __init__(self, spark, topic_dir: Path, dataset=MESSAGES):
        self.topic = FolderTopic(spark, str(topic_dir), dataset, max_files_per_batch=1)
        self.subscription = Subscription(self.topic)
        self._numbers = itertools.count()

    def deliver(self, rows: list[tuple]) -> None:
        staging_path = Path(self.topic.path, ".draft")
        write_rows(staging_path, self.topic.dataset, rows)
        staging_path.rename(staging_path.with_name(f"{next(self._numbers)}.parquet"))

    def send(self, *payloads) -> None:
        self.deliver(
            make_message_rows(payloads, first_offset=1000 * next(self._numbers))
        )

    def send_at(self, *seconds: float) -> None:
        self.send(*(observation(time=at(second)) for second in seconds))


@pytest.fixture
def inbox(spark, tmp_path):
    return FileTopic(spark, tmp_path)


def crash_after_writes(num_writes: int, run_job) -> None:
    """Run a job and inject a crash immediately after `num_writes` table writes."""
    original_append = ParquetTable.append
    write_counter = itertools.count(1)

    def append_and_crash(table, df, label=None):
        original_append(table, df, label)
        if next(write_counter) == num_writes:
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "append", append_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_job()


def run_with_crashes(inbox: FileTopic, rows: list[tuple], run_job):
    """Run a job over three out-of-order batches, injecting two crashes at different writes."""
    inbox.deliver(rows[0::3])
    run_job()
    inbox.deliver(rows[1::3])
    crash_after_writes(1, run_job)
    inbox.deliver(rows[2::3])
    crash_after_writes(2, run_job)
    return run_job()


JOBS = {
    anomalies.stream_anomalies_to_table: anomalies.store_anomalies,
    anomalies.stream_dedup_anomalies: anomalies.store_unique_anomalies,
    routing.stream_route_messages: routing.route_messages,
    boards.merge_latest_vitals: boards.track_latest_vitals,
    boards.stream_patient_status: boards.track_patient_status,
    boards.stream_sliding_alert_rate: boards.track_alert_rate,
    incidents.stream_alert_sessions: incidents.track_incidents,
    incidents.stream_silent_monitors: incidents.track_silences,
    alarms.stream_both_channels_critical: alarms.track_escalations,
    alarms.stream_alarm_cooldown: alarms.track_alarms,
}


def test_alert_stream_recovers_from_crashes(spark, inbox, lakehouse, ward_dir):
    limits = METRIC_CODES.read(spark, ward_dir)
    result = run_with_crashes(
        inbox,
        ward.messages(),
        lambda: routing.store_alerts(inbox.subscription, limits, lakehouse),
    )
    assert_matches_sql(result, routing.stream_rule_gate, ward_dir)


def test_retried_writes_do_not_duplicate_search_matches(
    spark, tmp_path, lakehouse, ward_dir
):
    inbox = FileTopic(spark, tmp_path, POINT_WRITES)
    requests = SEARCH_REQUESTS.read(spark, ward_dir)
    result = run_with_crashes(
        inbox,
        ward.generate_point_writes(),
        lambda: points.store_search_matches(inbox.subscription, requests, lakehouse),
    )
    assert_matches_sql(result, points.stream_standing_searches, ward_dir)


def test_live_collection_has_one_point_per_anomaly(spark, inbox, lakehouse, ward_dir):
    sink = Collection(lakehouse, points.LIVE_COLLECTION)
    checkpoint = lakehouse.checkpoint(points.LIVE_COLLECTION)
    run_with_crashes(
        inbox,
        ward.messages(),
        lambda: points.vectorize_stream(
            inbox.subscription, sink, HashingEncoder(), checkpoint
        ),
    )
    collection = sink.read()
    expected = distinct_payloads(detect_anomalies(MESSAGES.read(spark, ward_dir))).drop(
        "copies"
    )
    assert collect_sorted_rows(
        collection.select("point_id", "payload")
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(collection.select(F.size("embedding")).distinct()) == [
        (384,)
    ]


@pytest.mark.parametrize("backlog", [0, 2])
def test_latest_starting_offsets_apply_only_to_first_run(inbox, lakehouse, backlog):
    subscription = Subscription(inbox.topic, "latest")
    for _ in range(backlog):
        inbox.send(observation(name="backlog"))
    assert anomalies.store_anomalies(subscription, lakehouse).isEmpty()
    inbox.send(observation(name="while stopped"))
    stored_df = anomalies.store_anomalies(subscription, lakehouse)
    assert collect_sorted_rows(stored_df.select("observation_id")) == [
        ("while stopped",)
    ]


def test_live_job_consumes_topic_until_stopped(spark, inbox, lakehouse):
    def wait_for(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    inbox.send(observation(name="backlog"))
    subscription = Subscription.live(inbox.topic)
    job = threading.Thread(
        target=anomalies.store_anomalies, args=(subscription, lakehouse), daemon=True
    )
    job.start()
    wait_for(
        Path(lakehouse.checkpoint(anomalies.ANOMALIES).removeprefix("file:")).exists
    )
    inbox.send(observation(name="live"))
    table = lakehouse.table(anomalies.ANOMALIES)
    wait_for(lambda: not table.read().isEmpty())
    assert job.is_alive()
    (query,) = spark.streams.active
    wait_for(lambda: not query.status["isTriggerActive"])
    query.stop()
    job.join(60)
    assert collect_sorted_rows(table.read().select("observation_id")) == [("live",)]


def test_readings_are_published_as_they_arrive(spark, tmp_path, ward_dir, capsys):
    inbox = FileTopic(spark, tmp_path / "readings", READINGS)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    codes = METRIC_CODES.read(spark, ward_dir)
    for reading_id in range(2):
        inbox.deliver([(reading_id, "P", at(reading_id), 120, 98)])
        publish_stream(
            inbox.subscription, codes, topic, str(tmp_path / "progress"), log=True
        )
    published_df = decode(topic.read()).select("log_offset", "observation_id")
    assert collect_sorted_rows(published_df) == list(
        enumerate(["hr-0", "spo2-0", "hr-1", "spo2-1"])
    )
    assert capsys.readouterr().out.count("[CRITICAL]") == 2


def test_new_table_version_replays_topic_and_preserves_old_table(inbox, lakehouse):
    inbox.send_at(0, 0)
    old_rows = collect_sorted_rows(
        anomalies.store_anomalies(inbox.subscription, lakehouse)
    )
    new_df = anomalies.store_anomalies(
        inbox.subscription, lakehouse, anomalies.TRACEABLE_ANOMALIES
    )
    assert collect_sorted_rows(new_df.select(FIELDS)) == old_rows
    assert collect_sorted_rows(lakehouse.table(anomalies.ANOMALIES).read()) == old_rows
    assert len(old_rows) == 2


def test_backfill_and_stream_share_date_partitions(spark, inbox, lakehouse):
    history = create_df(
        spark, FIELD_TYPES, [("h", HEART, 130, ts) for ts in (at(-1), at(1), None)]
    )
    for _ in range(2):
        anomalies.backfill_history(history, lakehouse, anomalies.DAILY_ANOMALIES)
    inbox.send_at(2, 86_400)
    stored_df = anomalies.store_anomalies(
        inbox.subscription, lakehouse, anomalies.DAILY_ANOMALIES
    )
    partition_df = stored_df.filter(F.col("event_date") == at(0).date())
    assert (stored_df.count(), partition_df.count()) == (5, 2)
    assert {Path(file).parts[-3] for file in partition_df.inputFiles()} == {
        "event_date=2026-03-09"
    }


def test_anomalies_without_event_time_go_to_reject_table(inbox, lakehouse):
    inbox.send(
        observation(time=None), observation(time=None), observation(value=70, time=None)
    )
    assert anomalies.store_unique_anomalies(inbox.subscription, lakehouse).isEmpty()
    rejects = lakehouse.table(anomalies.UNTIMED_ANOMALIES).read()
    assert collect_sorted_rows(rejects.select("reason")) == [("no_event_time",)] * 2


def test_partitioned_stream_handles_extreme_dates(inbox, lakehouse):
    timestamps = [
        "0000-01-01T00:00:00+05:00",
        "1582-10-10",
        "9999-12-31T23:59:59-05:00",
    ]
    for _ in range(2):
        inbox.send(*(observation(time=ts) for ts in timestamps))
    assert anomalies.store_unique_anomalies(inbox.subscription, lakehouse).count() == 3


def test_routed_rejects_preserve_raw_bytes(inbox, lakehouse):
    inbox.send(b"\xff made-up noise")
    routing.route_messages(inbox.subscription, lakehouse)
    rejects = lakehouse.table(routing.ROUTES["reject"]).read()
    assert collect_sorted_rows(rejects.select("raw_value")) == [
        (b"\xff made-up noise",)
    ]


def test_status_board_counts_very_late_messages_without_a_state_store(inbox, lakehouse):
    inbox.send_at(0, 365 * 86_400)
    inbox.send_at(1)
    status_df = boards.track_patient_status(inbox.subscription, lakehouse)
    assert sorted(collect_sorted_rows(status_df.select("window_start", "messages")))[
        0
    ] == (at(0), 2)
    checkpoint = Path(
        lakehouse.checkpoint(boards.PATIENT_MINUTES).removeprefix("file:")
    )
    assert (checkpoint / "commits").exists() and not (checkpoint / "state").exists()


def test_running_stream_opens_closes_and_retracts_silences(spark, inbox, lakehouse):
    steps = [
        ([("P", 0), ("Q", 10)], []),
        ([("Q", 65)], [("P", at(0), None, None)]),
        ([("P", 30)], []),
        ([("P", 120), ("Q", 120)], [("P", at(30), at(120), 90_000_000)]),
        ([("P", 80)], []),
    ]

    class VerifyingSubscription(Subscription):
        def attend(self, query) -> None:
            for events, expected in steps:
                batch = (
                    (key, [observation(time=at(second))]) for key, second in events
                )
                inbox.deliver(
                    [
                        make_message_rows(payloads, patient=key)[0]
                        for key, payloads in batch
                    ]
                )
                query.processAllAvailable()
                query.processAllAvailable()
                silences_df = spark.newSession().table(lakehouse.full_name("silences"))
                assert collect_sorted_rows(silences_df) == expected

    subscription = VerifyingSubscription(inbox.topic, interval="50 milliseconds")
    incidents.track_silences(subscription, lakehouse)


def test_redelivery_and_clock_reset_do_not_rescan_alarm_events(
    inbox, lakehouse, monkeypatch
):
    inbox.send_at(0, 30, 70)
    inbox.send_at(30, -26 * 365 * 86_400, 130)
    monkeypatch.setattr(
        alarms, "_covered_by", lambda *_: pytest.fail("stored events were read")
    )
    alarms_df = alarms.track_alarms(inbox.subscription, lakehouse).select(
        "raised_at", "messages"
    )
    assert sorted(collect_sorted_rows(alarms_df))[1:] == [
        (at(0), 3),
        (at(70), 1),
        (at(130), 1),
    ]


def test_alarm_shift_cascades_through_entire_sequence(inbox, lakehouse):
    inbox.send_at(*range(0, 3000, 30))
    inbox.send_at(-30)
    alarms_df = alarms.track_alarms(inbox.subscription, lakehouse).select("raised_at")
    assert sorted(collect_sorted_rows(alarms_df)) == [
        (at(second),) for second in range(-30, 3000, 60)
    ]


def test_late_message_merges_two_incidents_without_rewriting_others(inbox, lakehouse):
    inbox.send_at(-30, 30, 500)
    inbox.send_at(0)
    incidents_df = incidents.track_incidents(inbox.subscription, lakehouse)
    assert sorted(
        collect_sorted_rows(
            incidents_df.select("started_at", "ended_at", "tachycardia_messages")
        )
    ) == [
        (at(-30), at(30), 3),
        (at(500), at(500), 1),
    ]
    revisions = lakehouse.table(revision_log_spec(incidents.INCIDENTS)).read()
    assert revisions.filter(F.col("started_at") == at(500)).count() == 1


def test_late_message_shifts_subsequent_alarms(inbox, lakehouse):
    def refresh_alarms():
        alarms_df = alarms.track_alarms(inbox.subscription, lakehouse)
        return sorted(collect_sorted_rows(alarms_df.select("raised_at", "messages")))

    inbox.send_at(-40, 0, 40, 80, 900)
    assert refresh_alarms() == [(at(-40), 2), (at(40), 2), (at(900), 1)]
    inbox.send_at(-80)
    assert refresh_alarms() == [(at(-80), 2), (at(0), 2), (at(80), 1), (at(900), 1)]
    lakehouse.keyed_table(alarms.ALARMS).compact()
    inbox.send_at(59.999999, 960)
    assert refresh_alarms() == [
        (at(-80), 2),
        (at(0), 3),
        (at(80), 1),
        (at(900), 1),
        (at(960), 1),
    ]


def test_archive_loads_each_file_once_and_quarantines_corrupt_lines(
    tmp_path, lakehouse
):
    def add_file(log_date: str, *lines: bytes):
        (tmp_path / f"log_date={log_date}").mkdir()
        (tmp_path / f"log_date={log_date}" / "lines.jsonl").write_bytes(
            b"\n".join(lines)
        )

    valid_line = observation().encode()
    # The corrupt lines are synthetic test data.
    corrupt_lines = [valid_line[:30], b"[" + valid_line + b"]", b"\xff\xfe"]
    add_file(
        "2026-03-01",
        valid_line,
        *corrupt_lines,
        observation(value=70).encode(),
        valid_line,
    )
    archive.load_archive(str(tmp_path), lakehouse)
    add_file("2026-03-02", valid_line)
    loaded_df = archive.load_archive(str(tmp_path), lakehouse)
    assert [row[0].day for row in collect_sorted_rows(loaded_df)] == [1, 1, 2]
    quarantined_rows = lakehouse.table(archive.CORRUPT_LINES).read().collect()
    assert sorted(row.raw_value for row in quarantined_rows) == sorted(corrupt_lines)
    assert all(
        row.file_name.endswith("2026-03-01/lines.jsonl") for row in quarantined_rows
    )
