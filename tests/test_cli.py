"""Tests for the CLI commands, from publishing through search."""

import uuid

import pytest

from wardwatch import cli
from wardwatch.plans.end_to_end import readings_to_collection
from wardwatch.sources.datasets import MESSAGES, POINT_WRITES


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a command in the test session and returns its stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)

    def run_command(*args) -> list[str]:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def storage(tmp_path):
    return (
        "--warehouse",
        tmp_path / "warehouse",
        "--namespace",
        f"ward_{uuid.uuid4().hex}",
    )


def test_pipeline_stages_run_as_separate_commands(
    spark, run, storage, tmp_path, tiny_dir, caplog
):
    topic_args = "--topic", tmp_path / "topic"
    anomaly_count = readings_to_collection(spark, tiny_dir).count()
    run("vectorize", *storage)
    assert "no table" in caplog.text

    assert run("publish", "--data", tiny_dir, *topic_args, "--log")[0].startswith(
        "[KAFKA SENT]"
    )
    run("stream", "anomalies", *topic_args, *storage, "--catch-up")
    assert len(run("show", "anomalies_v1", *storage)) == 1
    run(
        "stream",
        "traceable-anomalies",
        *topic_args,
        *storage,
        "--catch-up",
        "--start",
        "earliest",
    )
    run("compact", "anomalies_v2", *storage)
    run("vectorize", *storage, "--table", "anomalies_v2")
    assert f"Vectorized {anomaly_count} anomalies" in caplog.text

    run("backfill", *topic_args, *storage)
    run("vectorize", *storage, "--only-missing")
    assert len(run("show", "anomaly_vectors", *storage)) == anomaly_count + 1
    header, *hits = run("ask", "hypoxemia, SpO2 of 85", *storage)
    assert len(hits) == 10 and all("Hypoxemia" in hit for hit in hits)


def test_other_commands_populate_output_tables(run, storage, tmp_path, tiny_dir):
    data_args = ("--data", tiny_dir)
    topic_args = ("--topic", MESSAGES.path(tiny_dir))
    replay_args = "--catch-up", "--start", "earliest"
    writes_args = "--writes", POINT_WRITES.path(tiny_dir)
    commands_by_table = {
        "anomaly_vectors": ["run-all", *data_args, "--topic", tmp_path / "topic"],
        "alerts": ["stream-alerts", *data_args, *topic_args, *replay_args],
        "routed_rejects": ["stream", "routes", *topic_args, *replay_args],
        "live_anomaly_vectors": ["stream-points", *topic_args, *replay_args],
        "search_matches": ["stream-matches", *data_args, *writes_args, *replay_args],
        "gold_patient_hours": ["layers", *topic_args],
        "asset_lineage": ["refresh", *topic_args],
        "anomalies_v1_expired": ["expire", "--keep-from", "2026-03-09"],
        "daily_summary": ["summarize", *topic_args, "--delivery", "first"],
    }
    for table, command in commands_by_table.items():
        run(*command, *storage)
        assert len(run("show", table, *storage)) > 1
    lines_before = run("show", "anomaly_vectors", *storage)
    with pytest.raises(ValueError, match="encoder hashed-words"):
        run("apply-writes", *data_args, *storage)
    run("apply-writes", *data_args, *storage, "--encoder", "hashed-words")
    assert set(run("show", "anomaly_vectors", *storage)) != set(lines_before)


def test_census_and_search_after_encoder_migration(run, storage, tiny_dir, caplog):
    topic_args = "--topic", MESSAGES.path(tiny_dir)
    run("stream", "ward", *topic_args, *storage, "--catch-up", "--start", "earliest")
    assert any(line.startswith("8867-4") for line in run("census", *storage))
    for command in ("apply-writes", "reembed"):
        run(command, "--data", tiny_dir, *storage)
    assert (
        len(run("ask", "low oxygen", *storage)) == 11
        and "unknown origin" not in caplog.text
    )


def test_query_prints_results_or_writes_parquet(spark, run, tmp_path, tiny_dir):
    lines = run("query", "anomaly_rollup", "--data", tiny_dir)
    run("query", "anomaly_rollup", "--data", tiny_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(lines) - 1
    assert len(run("query", "status_lines", "--data", tiny_dir, "--rows", 3)) == 4


def test_missing_connectors_are_reported_before_job_starts(run, storage):
    with pytest.raises(
        RuntimeError, match="spark-sql-kafka-0-10_2.13:4.*iceberg-spark-runtime"
    ):
        run(
            "refresh",
            *storage,
            *"--topic t --kafka b.example --iceberg-catalog lake".split(),
        )
    with pytest.raises(ValueError, match="object store"):
        run("vectorize", "--warehouse", "s3a://bucket/lake")


def test_storage_options_configure_iceberg_catalog_without_credentials():
    options = "--warehouse s3a://bucket/w --iceberg-catalog lake --s3-endpoint http://store.example"
    conf = cli.build_session_conf(
        cli.build_parser().parse_args(["vectorize", *options.split()])
    )
    assert conf["spark.sql.catalog.lake.warehouse"] == "s3a://bucket/w"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example"
    assert not any("key" in name for name in conf)


def test_conf_option_is_forwarded_to_spark_session():
    args = cli.build_parser().parse_args(
        "--conf spark.some.key=a=b detect --topic t".split()
    )
    assert cli.build_session_conf(args) == {"spark.some.key": "a=b"}
