"""Tests for encoding readings and publishing them to topics."""

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from tests import ward
from tests.support import (
    HEART,
    OXYGEN,
    at,
    create_df,
    observation,
    collect_sorted_rows,
    write_rows,
)
from wardwatch.operators.decode import decode, detect_anomalies
from wardwatch.plans.publishing import (
    describe_readings,
    publish,
    publish_and_confirm,
    publish_observations,
)
from wardwatch.sources.datasets import MESSAGES, METRIC_CODES, READINGS
from wardwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)


def test_readings_round_trip_through_messages(spark, ward_dir):
    expected = [
        (patient, f"{prefix}{reading_id}", code, value, time and time.isoformat())
        for reading_id, patient, time, heart_rate, spo2 in ward.readings()
        for prefix, code, value in (("hr-", HEART, heart_rate), ("spo2-", OXYGEN, spo2))
        if value is not None
    ]
    published = collect_sorted_rows(
        publish_observations(spark, ward_dir).drop("message")
    )
    assert sorted(published, key=repr) == sorted(expected, key=repr)


def test_published_message_has_expected_format(spark, tmp_path, ward_dir):
    topic = FolderTopic(spark, str(tmp_path))
    reading = create_df(spark, READINGS.schema, [(7, "Å", at(0.12), 72, 98)])
    publish(reading, METRIC_CODES.read(spark, ward_dir), topic)
    heart_rate, spo2 = (
        json.loads(row.raw_value) for row in sorted(topic.read().collect())
    )
    assert heart_rate == {
        "resourceType": "Observation",
        "id": "hr-7",
        "status": "final",
        "code": {
            "coding": [{"system": "codes", "code": HEART, "display": 'Heart "rate"'}]
        },
        "subject": {"reference": "Patient/Å"},
        "effectiveDateTime": "2026-03-09T00:00:00.120000+00:00",
        "valueQuantity": {
            "value": 72,
            "unit": "beats/minute",
            "system": "units",
            "code": "/min",
        },
    }
    assert (spo2["code"], spo2["valueQuantity"]) == (
        {"coding": [{"code": OXYGEN}]},
        {"value": 98},
    )


def test_each_patient_stays_in_one_partition_and_in_order(spark, tmp_path, ward_dir):
    topic = FolderTopic(spark, str(tmp_path), partitions=3)
    readings = READINGS.read(spark, ward_dir)
    codes = METRIC_CODES.read(spark, ward_dir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish(readings.filter(F.col("taken_at") < at(0)), codes, topic)
        publish(readings.filter(F.col("taken_at") >= at(0)), codes, topic)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    partition_offsets = defaultdict(list)
    sequences = defaultdict(list)
    for row in decode(topic.read()).orderBy("log_offset").collect():
        partition_offsets[row.partition_no].append(row.log_offset)
        sort_key = row.partition_no, row.event_time, row.loinc_code != HEART
        sequences[row.patient_key].append(sort_key)
    assert all(
        offsets == list(range(len(offsets))) for offsets in partition_offsets.values()
    )
    assert all(
        keys == sorted(keys) and keys[0][0] == keys[-1][0]
        for keys in sequences.values()
    )


def test_publish_avoids_reading_existing_messages_and_cleans_up_scratch(
    spark, tmp_path, ward_dir
):
    topic = FolderTopic(spark, str(tmp_path), partitions=1)
    codes = METRIC_CODES.read(spark, ward_dir)
    reading = create_df(spark, READINGS.schema, [(7, "P", at(0), 72, 98)])
    write_rows(tmp_path / "foreign.parquet", MESSAGES, [(40, 0, at(0), "P", None)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())
    assert publish(reading, codes, topic) == 2
    existing_files = set(tmp_path.glob("*.parquet"))
    for file in existing_files:
        file.write_bytes(b"made-up damage that no reader would survive")
    assert publish(reading, codes, topic) == 2
    appended_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    )
    assert collect_sorted_rows(appended_df.select("log_offset")) == [(43,), (44,)]
    assert set(checkpoint_dir.iterdir()) == initial_entries


def test_report_counts_delivered_messages_and_records_error(spark, tmp_path, ward_dir):
    class FailingTopic(FolderTopic):
        def publish(self, df, *args):
            super().publish(df.filter("metric_value > 90"), *args)
            raise OSError("made-up refusal")

    rows = [(1, "P", at(0), 72, 98), (2, "Q", None, 60, None), (3, None, at(1), 99, 97)]
    readings = create_df(spark, READINGS.schema, rows)
    codes = METRIC_CODES.read(spark, ward_dir)
    success, failure = (
        publish_and_confirm(
            readings, codes, topic_cls(spark, str(tmp_path), partitions=1)
        )
        for topic_cls in (FolderTopic, FailingTopic)
    )
    assert (success.topic, success.partitions, success.error) == (
        str(tmp_path),
        {0: 5},
        None,
    )
    assert (failure.partitions, failure.error) == ({0: 3}, "made-up refusal")
    assert collect_sorted_rows(failure.patients) == [
        ("P", 0, 2, 1, 1),
        ("Q", None, 1, 0, 1),
        (None, None, 2, 2, 0),
    ]


def test_status_line_has_fixed_widths(spark):
    rows = [
        (1, "P", at(0), 72, 100),
        (2, "P", at(0.5), 1023, -1),
        (3, "P", at(1), None, 80),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            describe_readings(create_df(spark, READINGS.schema, rows))
        )
    ] == [
        (
            "NORMAL",
            "[KAFKA SENT][NORMAL  ] HR:  72 bpm | SPO2: 100% |"
            " Timestamp: 2026-03-09T00:00:00+00:00",
        ),
        (
            "CRITICAL",
            "[KAFKA SENT][CRITICAL] HR: 1023 bpm | SPO2:  -1% |"
            " Timestamp: 2026-03-09T00:00:00.500000+00:00",
        ),
        ("CRITICAL", None),
    ]


def test_kafka_records_convert_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    record = b"P", observation().encode(), 2, 9, at(1)
    messages_df = from_kafka_records(create_df(spark, schema, [record]))
    assert messages_df.dtypes == create_df(spark, MESSAGES.schema, []).dtypes
    assert collect_sorted_rows(detect_anomalies(messages_df)) == [
        ("a", HEART, 120, at(0))
    ]


def test_kafka_records_are_partitioned_by_key_and_sorted(spark):
    df = spark.range(9000, 0, -1).withColumn(
        "patient_key", (F.col("id") % 5).cast("string")
    )
    records = to_kafka_records(df, F.col("id"), ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    groups = defaultdict(list)
    for key, value, partition_id in records.collect():
        groups[key, partition_id].append(value)
    assert len(groups) == 5 and all(
        values == sorted(values) for values in groups.values()
    )


def test_kafka_options_include_topic_config(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "vitals", {"kafka.security.protocol": "SSL"}
    )
    common = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    source_options = common | {"subscribe": "vitals", "startingOffsets": "latest"}
    assert topic.source_options("latest").items() >= source_options.items()
    assert topic.sink_options().items() >= (common | {"topic": "vitals"}).items()
