"""Bedside observation monitoring on Spark. Options may also be read from a file given as @FILE."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from wardwatch import catalog
from wardwatch.operators.encoders import get_configured_encoder
from wardwatch.plans import (
    assets,
    census,
    detection,
    end_to_end,
    layers,
    publishing,
    questions,
    reembedding,
    retention,
    upkeep,
    vectorize,
)
from wardwatch.session import build_session
from wardwatch.sources import connectors
from wardwatch.sources.collection import (
    UNKNOWN_ENCODER,
    Collection,
    PointSink,
    RemoteCollection,
    collection_spec,
    resolve_collection_alias,
)
from wardwatch.sources.console import print_rows
from wardwatch.sources.datasets import (
    METRIC_CODES,
    POINT_WRITES,
    READINGS,
    SEARCH_REQUESTS,
)
from wardwatch.sources.iceberg import catalog_conf, object_store_conf
from wardwatch.sources.lakehouse import DEFAULT_NAMESPACE, Lakehouse
from wardwatch.sources.topics import FolderTopic, KafkaTopic, Topic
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
from wardwatch.streaming.subscription import LIVE_INTERVAL, Subscription

STREAM_JOBS = {
    "anomalies": anomalies.store_anomalies,
    "traceable-anomalies": partial(
        anomalies.store_anomalies, layout=anomalies.TRACEABLE_ANOMALIES
    ),
    "daily-anomalies": partial(
        anomalies.store_anomalies, layout=anomalies.DAILY_ANOMALIES
    ),
    "unique-anomalies": anomalies.store_unique_anomalies,
    "routes": routing.route_messages,
    "latest-vitals": boards.track_latest_vitals,
    "ward": boards.track_ward,
    "patient-status": boards.track_patient_status,
    "alert-rate": boards.track_alert_rate,
    "incidents": incidents.track_incidents,
    "silences": incidents.track_silences,
    "escalations": alarms.track_escalations,
    "alarms": alarms.track_alarms,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_key_value_option(parser: ArgumentParser, name: str, help_text: str) -> None:
    parser.add_argument(
        name,
        metavar="KEY=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help=help_text,
    )


def _add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a Kafka topic, or a folder without --kafka"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    _add_key_value_option(
        parser, "--kafka-option", "a further option for the Kafka connector"
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where the first run begins; later runs follow the checkpoint (default: latest)",
    )
    parser.add_argument(
        "--interval", default=LIVE_INTERVAL, help="time between batches"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="end when nothing is left to read"
    )


def _add_storage_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder or bucket for the tables"
    )
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument(
        "--checkpoints", help="the checkpoint folder (default: in the warehouse)"
    )
    parser.add_argument(
        "--iceberg-catalog", metavar="NAME", help="use Iceberg, not plain Parquet"
    )
    parser.add_argument(
        "--s3-endpoint", metavar="URL", help="an S3-compatible object store"
    )


def _add_collection_options(parser: ArgumentParser) -> None:
    parser.add_argument("--collection", default=vectorize.COLLECTION.name)


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model-dir", help="an ONNX sentence model (default: hashed words)"
    )


def _add_sink_options(parser: ArgumentParser) -> None:
    _add_collection_options(parser)
    _add_model_options(parser)
    parser.add_argument(
        "--vector-url", help="a vector database (default: a lakehouse table)"
    )


def _add_data_options(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of input data sets")


def _add_publisher_options(parser: ArgumentParser) -> None:
    _add_data_options(parser)
    _add_topic_options(parser)
    parser.add_argument(
        "--log", action="store_true", help="print a status line per reading"
    )


def _add_display_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=10_000, help="print at most so many rows"
    )


def _topic(spark: SparkSession, args: Namespace) -> Topic:
    if not args.kafka:
        return FolderTopic(spark, args.topic)
    return KafkaTopic(spark, args.kafka, args.topic, dict(args.kafka_option))


def _build_subscription(topic: Topic, args: Namespace) -> Subscription:
    return Subscription(topic, args.start, None if args.catch_up else args.interval)


def _lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(
        spark, args.warehouse, args.namespace, args.iceberg_catalog, args.checkpoints
    )


def _open_collection(
    lakehouse: Lakehouse, args: Namespace, id_type: str = "bigint"
) -> Collection:
    spec = catalog.discover_tables().get(args.collection) or collection_spec(
        args.collection, id_type
    )
    return Collection(
        lakehouse, replace(spec, name=resolve_collection_alias(lakehouse, spec.name))
    )


def _build_sink(
    lakehouse: Lakehouse, args: Namespace, id_type: str = "bigint"
) -> PointSink:
    if args.vector_url:
        return RemoteCollection(args.vector_url, args.collection)
    return _open_collection(lakehouse, args, id_type)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish monitor readings as JSON observations, keyed by patient, and confirm delivery."""
    readings = READINGS.read(spark, args.data)
    metric_codes = METRIC_CODES.read(spark, args.data)
    report = publishing.publish_and_confirm(readings, metric_codes, _topic(spark, args))
    if args.report:
        report.patients.write.parquet(args.report)
    if report.error:
        raise SystemExit(f"not all messages reached {report.topic}")
    if args.log:
        publishing.print_status(readings)


def _stream_readings(spark: SparkSession, args: Namespace) -> None:
    """Publish monitor readings as their files arrive."""
    readings = _build_subscription(
        FolderTopic(spark, READINGS.path(args.data), READINGS), args
    )
    metric_codes = METRIC_CODES.read(spark, args.data)
    publish_stream(
        readings, metric_codes, _topic(spark, args), args.checkpoint, args.log
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Print all messages of a topic, decoded, and then the critical ones."""
    detection.show_detection(_topic(spark, args).read())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the observation topic."""
    STREAM_JOBS[args.job](
        _build_subscription(_topic(spark, args), args), _lakehouse(spark, args)
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Check the observation topic against the thresholds in the metric_codes data set."""
    subscription = _build_subscription(_topic(spark, args), args)
    routing.store_alerts(
        subscription, METRIC_CODES.read(spark, args.data), _lakehouse(spark, args)
    )


def _stream_points(spark: SparkSession, args: Namespace) -> None:
    """Embed the anomalies of the observation topic as they arrive."""
    subscription = _build_subscription(_topic(spark, args), args)
    lakehouse = _lakehouse(spark, args)
    sink = _build_sink(lakehouse, args, id_type="string")
    checkpoint = lakehouse.checkpoint(collection_spec(args.collection))
    encoder = get_configured_encoder(spark, args.model_dir)
    points.vectorize_stream(subscription, sink, encoder, checkpoint)


def _stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Match a folder of arriving point writes against the saved searches."""
    subscription = _build_subscription(
        FolderTopic(spark, args.writes, POINT_WRITES), args
    )
    points.store_search_matches(
        subscription, SEARCH_REQUESTS.read(spark, args.data), _lakehouse(spark, args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the anomaly table with missing anomalies from a topic."""
    upkeep.backfill(
        _topic(spark, args).read(), _lakehouse(spark, args).table(anomalies.ANOMALIES)
    )


def _load_archive(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new files from a JSON-lines archive."""
    archive.load_archive(args.archive, _lakehouse(spark, args))


def _build_layers(spark: SparkSession, args: Namespace) -> None:
    """Build the bronze, silver and gold tables from a topic."""
    layers.build_medallion_layers(_topic(spark, args).read(), _lakehouse(spark, args))


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of messages into the daily summary."""
    layers.update_daily_summary(
        _topic(spark, args).read(), args.delivery, _lakehouse(spark, args)
    )


def _vectorize(spark: SparkSession, args: Namespace) -> None:
    """Load an anomaly table into the vector collection."""
    if args.only_missing and args.vector_url:
        raise SystemExit("--only-missing needs the collection to be a lakehouse table")
    lakehouse = _lakehouse(spark, args)
    spec = catalog.discover_tables().get(args.table)
    if spec and lakehouse.holds(spec):
        lakehouse.table(spec)
    table = args.table if "." in args.table else lakehouse.full_name(args.table)
    sink = _build_sink(lakehouse, args)
    encoder = get_configured_encoder(spark, args.model_dir)
    if args.only_missing:
        vectorize.add_missing_points(spark.table(table), sink, encoder)
    else:
        vectorize.load_collection(spark, table, sink, encoder)


def _reembed(spark: SparkSession, args: Namespace) -> None:
    """Re-embed the collection and the saved searches with another encoder."""
    lakehouse = _lakehouse(spark, args)
    encoder = get_configured_encoder(spark, args.model_dir)
    source = _open_collection(lakehouse, args)
    searches = SEARCH_REQUESTS.read(spark, args.data)
    if source.encoder != encoder.name:
        reembedding.reembed(source.name, source.read(), searches, lakehouse, encoder)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh raw messages, anomalies and points, and record the run in asset_lineage."""
    lakehouse = _lakehouse(spark, args)
    encoder = get_configured_encoder(spark, args.model_dir)
    collection = _open_collection(lakehouse, args, id_type="string")
    assets.refresh_assets(_topic(spark, args), lakehouse, collection, encoder)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Archive old anomalies and delete old points."""
    lakehouse = _lakehouse(spark, args)
    spec = catalog.discover_tables()[args.table]
    table = lakehouse.table(spec)
    archive = lakehouse.table(retention.archive_spec(spec))
    retention.expire(table, archive, _open_collection(lakehouse, args), args.keep_from)


def _print_census(spark: SparkSession, args: Namespace) -> None:
    """Print a census of the tables maintained by the ward stream."""
    lakehouse = _lakehouse(spark, args)
    table_names = (
        lakehouse.open(spec).name
        for spec in (anomalies.ANOMALIES, boards.LATEST_VITALS)
    )
    print_rows(census.compute_census(spark, *table_names))


def _apply_writes(spark: SparkSession, args: Namespace) -> None:
    """Merge the point_upserts data set into the vector collection."""
    lakehouse = _lakehouse(spark, args)
    collection = _open_collection(lakehouse, args)
    vectorize.apply_writes(
        POINT_WRITES.read(spark, args.data), collection, lakehouse, args.encoder
    )


def _search_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Print the anomalies most similar to a question. Use the collection's embedding model."""
    request = spark.createDataFrame(
        [(1, args.question)], "request_id bigint, question string"
    )
    encoder = get_configured_encoder(spark, args.model_dir)
    stored_points = _open_collection(_lakehouse(spark, args), args).read_for(
        encoder.name
    )
    hits = questions.answer_questions(request, stored_points, encoder)
    print_rows(hits.orderBy("hit_no").select("score", "observation_id", "context"))


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish readings, stream the critical ones into the anomaly table, and vectorize it."""
    lakehouse = _lakehouse(spark, args)
    end_to_end.run_all_stages(
        READINGS.read(spark, args.data),
        METRIC_CODES.read(spark, args.data),
        _topic(spark, args),
        lakehouse,
        _build_sink(lakehouse, args),
        get_configured_encoder(spark, args.model_dir),
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the current rows of a table."""
    print_rows(
        _lakehouse(spark, args).open(catalog.discover_tables()[args.table]).read(),
        limit=args.rows,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Run only while no job is writing to it."""
    _lakehouse(spark, args).open(catalog.discover_tables()[args.table]).compact()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on a data folder, and print or store its result."""
    result = catalog.discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        print_rows(result, limit=args.rows)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("wardwatch", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting, such as spark.checkpoint.dir"
    )
    parser.set_defaults(kafka=None, iceberg_catalog=None, s3_endpoint=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    def add_table_argument(parser: ArgumentParser) -> None:
        parser.add_argument(
            "table",
            metavar="TABLE",
            choices=catalog.discover_tables(),
            help="%(choices)s",
        )

    stream_options = _add_topic_options, _add_trigger_options, _add_storage_options
    publish_parser = add_command("publish", _publish, _add_publisher_options)
    publish_parser.add_argument(
        "--report", help="a new folder for each patient's deliveries, as Parquet"
    )
    readings_parser = add_command(
        "stream-readings",
        _stream_readings,
        _add_publisher_options,
        _add_trigger_options,
    )
    readings_parser.add_argument(
        "--checkpoint", required=True, help="the folder for the job's progress"
    )
    add_command("detect", _detect, _add_topic_options)
    add_command("stream", _stream, *stream_options).add_argument(
        "job", choices=STREAM_JOBS
    )
    add_command("stream-alerts", _stream_alerts, *stream_options, _add_data_options)
    points_parser = add_command(
        "stream-points", _stream_points, *stream_options, _add_sink_options
    )
    points_parser.set_defaults(collection=points.LIVE_COLLECTION.name)
    matches_parser = add_command(
        "stream-matches", _stream_matches, _add_data_options, *stream_options[1:]
    )
    matches_parser.add_argument(
        "--writes", required=True, help="the folder where point writes arrive"
    )
    add_command("backfill", _backfill, _add_topic_options, _add_storage_options)
    add_command("load-archive", _load_archive, _add_storage_options).add_argument(
        "archive"
    )
    add_command("layers", _build_layers, _add_topic_options, _add_storage_options)
    summarize_parser = add_command(
        "summarize", _summarize, _add_topic_options, _add_storage_options
    )
    summarize_parser.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )
    vectorize_parser = add_command(
        "vectorize", _vectorize, _add_storage_options, _add_sink_options
    )
    vectorize_parser.add_argument(
        "--table", default=anomalies.ANOMALIES.name, help="a short or full name"
    )
    vectorize_parser.add_argument(
        "--only-missing", action="store_true", help="embed only what has no point"
    )
    collection_options = _add_storage_options, _add_collection_options
    writes_parser = add_command(
        "apply-writes", _apply_writes, _add_data_options, *collection_options
    )
    writes_parser.add_argument(
        "--encoder", default=UNKNOWN_ENCODER, help="what made the writes' vectors"
    )
    add_command(
        "ask", _search_anomalies, *collection_options, _add_model_options
    ).add_argument("question")
    add_command(
        "reembed", _reembed, _add_data_options, *collection_options, _add_model_options
    )
    refresh_parser = add_command(
        "refresh", _refresh, _add_topic_options, *collection_options, _add_model_options
    )
    refresh_parser.set_defaults(collection=assets.COLLECTION.name)
    expire_parser = add_command("expire", _expire, *collection_options)
    expire_parser.add_argument(
        "--table", default=anomalies.ANOMALIES.name, help="the anomaly table"
    )
    expire_parser.add_argument(
        "--keep-from",
        required=True,
        type=_parse_timestamp,
        help="a time, by default UTC",
    )
    add_command("census", _print_census, _add_storage_options)
    add_command(
        "run-all",
        _run_all,
        _add_data_options,
        _add_topic_options,
        _add_storage_options,
        _add_sink_options,
    )
    add_command(
        "show", _show, add_table_argument, _add_storage_options, _add_display_options
    )
    add_command("compact", _compact, add_table_argument, _add_storage_options)
    query_parser = add_command(
        "query", _run_query, _add_data_options, _add_display_options
    )
    query_parser.add_argument(
        "name", metavar="NAME", choices=catalog.discover_queries(), help="%(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def build_session_conf(args: Namespace) -> dict[str, str]:
    """Build the Spark config from the storage options and any `--conf` overrides."""
    conf = {}
    if args.iceberg_catalog:
        conf |= catalog_conf(args.iceberg_catalog, args.warehouse)
    if args.s3_endpoint:
        conf |= object_store_conf(args.s3_endpoint)
    return conf | dict(args.conf)


def get_required_connectors(args: Namespace) -> list[connectors.Connector]:
    """Return the connectors required by the source, table and storage options."""
    option_by_connector = {
        connectors.KAFKA: args.kafka,
        connectors.ICEBERG: args.iceberg_catalog,
        connectors.S3: args.s3_endpoint,
    }
    return [connector for connector, option in option_by_connector.items() if option]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, build_session_conf(args))
    connectors.require_connectors(spark, get_required_connectors(args))
    args.run(spark, args)
