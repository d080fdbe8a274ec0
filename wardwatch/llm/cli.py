"""Run one corpus operator from Parquet to Parquet. An output folder must not exist yet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardwatch.llm.decontamination import drop_contaminated
from wardwatch.llm.extraction import extract_main_text
from wardwatch.llm.licenses import scan_licenses
from wardwatch.llm.mixing import MixTarget, mix_sources
from wardwatch.llm.near_duplicates import drop_near_duplicates
from wardwatch.llm.passages import PassageSearchConfig, remove_repeated_passages
from wardwatch.llm.quality import apply_rules
from wardwatch.llm.secrets import redact_secrets
from wardwatch.llm.toxicity import fit_toxicity
from wardwatch.llm.warc import read_archives, write_archives
from wardwatch.session import build_session

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def _parquet_command(operator: Callable[[DataFrame, Arguments], DataFrame]) -> Command:
    def run(spark: SparkSession, args: Arguments) -> None:
        operator(spark.read.parquet(args.input), args).write.parquet(args.output)

    return run


def _command_without_options(operator: Callable[[DataFrame], DataFrame]) -> Command:
    return _parquet_command(lambda df, _: operator(df))


def _write_warc(spark: SparkSession, args: Arguments) -> None:
    write_archives(spark.read.parquet(args.input), args.output)


def _read_warc(spark: SparkSession, args: Arguments) -> None:
    read_archives(spark, args.input).write.parquet(
        args.output, partitionBy="record_type"
    )


@_parquet_command
def _filter_toxic(docs: DataFrame, args: Arguments) -> DataFrame:
    model = fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return model.drop_toxic(docs, args.threshold)


@_parquet_command
def _deduplicate(docs: DataFrame, args: Arguments) -> DataFrame:
    return drop_near_duplicates(docs, args.shingle_words, args.percent)


@_parquet_command
def _passages(docs: DataFrame, args: Arguments) -> DataFrame:
    return remove_repeated_passages(docs, PassageSearchConfig(min_words=args.min_words))


@_parquet_command
def _decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    return drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark))


@_parquet_command
def _mix(docs: DataFrame, args: Arguments) -> DataFrame:
    return mix_sources(
        docs, MixTarget(args.entropy, args.max_epochs, args.budget), args.seed
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m wardwatch.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("archive", _write_warc, "write pages as WARC archives")
    add_command(
        "salvage", _read_warc, "read WARC archives; damaged bytes go to record_type=gap"
    )
    add_command(
        "extract",
        _command_without_options(extract_main_text),
        "extract the main text of pages",
    )
    add_command(
        "quality",
        _command_without_options(apply_rules),
        "judge documents by the quality rules",
    )
    add_command("secrets", _command_without_options(redact_secrets), "mask credentials")
    add_command(
        "licenses",
        _command_without_options(scan_licenses),
        "name the licence of each file",
    )

    toxicity = add_command("toxicity", _filter_toxic, "drop toxic documents")
    toxicity.add_argument(
        "--labels", required=True, help="doc_id and toxic of some documents"
    )
    toxicity.add_argument(
        "--threshold", type=float, default=0.5, help="the least score to drop"
    )

    dedup = add_command(
        "near-duplicates", _deduplicate, "keep one of each group of near copies"
    )
    dedup.add_argument("--shingle-words", type=int, default=5)
    dedup.add_argument(
        "--percent", type=int, default=80, help="the least similarity of a link"
    )

    passages = add_command(
        "passages", _passages, "cut passages that repeat an earlier document"
    )
    passages.add_argument(
        "--min-words", type=int, default=PassageSearchConfig.min_words
    )

    decontaminate = add_command(
        "decontaminate", _decontaminate, "drop documents that hold a benchmark item"
    )
    decontaminate.add_argument(
        "--benchmark", required=True, help="item_id and text of the items"
    )

    mix = add_command("mix", _mix, "repeat small sources and thin out large ones")
    mix.add_argument(
        "--entropy", type=float, default=MixTarget.entropy, help="1 is an even mix"
    )
    mix.add_argument("--max-epochs", type=float, default=MixTarget.max_epochs)
    mix.add_argument(
        "--budget", type=int, help="words in the mix; by default those of the input"
    )
    mix.add_argument("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes NAME=VALUE")
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.run(build_session(args.master, spark_conf), args)
