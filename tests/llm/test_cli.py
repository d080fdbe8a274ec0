"""Tests for the CLI, from page archiving to mixing. The password and corrupt data are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_sorted_rows, write_rows
from wardwatch.llm.cli import build_parser, main
from wardwatch.llm.corpus import DOCUMENTS, PAGES


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, source: str, target: str, *options: str) -> Path:
        paths = [str(tmp_path / source), str(tmp_path / target)]
        args = build_parser().parse_args([command, *paths, *options])
        args.run(spark, args)
        return tmp_path / target

    return run_command


def test_salvage_quarantines_corrupt_bytes_as_gap_records(spark, tmp_path, run):
    write_rows(tmp_path / "pages", PAGES, [(1, "http://a.example/", "<p>text")])
    archives = run("archive", "pages", "archives").glob("*.warc.gz")
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"junk" + b"".join(map(Path.read_bytes, archives))
    )
    entries_dir = run("salvage", "damaged.warc.gz", "entries")
    gap, page = (
        spark.read.parquet(str(entries_dir / f"record_type={record_type}")).first()
        for record_type in ("gap", "response")
    )
    assert (gap.offset, gap.length, page.payload) == (0, 4, b"<p>text")


def test_commands_chain_accept_options_and_refuse_to_overwrite(spark, tmp_path, run):
    write_rows(
        tmp_path / "docs",
        DOCUMENTS,
        [(1, "my password=not-a-real-one", "en", "web", 26)],
    )
    run("secrets", "docs", "masked")
    mixed_df = spark.read.parquet(str(run("mix", "masked", "mixed", "--budget", "4")))
    assert collect_sorted_rows(mixed_df.select("epoch", "text")) == [
        (epoch, "my password=[SECRET]") for epoch in (0, 1)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("secrets", "docs", "masked")


def test_rejects_conf_without_value():
    with pytest.raises(SystemExit):
        main(["--conf", "spark.checkpoint.dir", "secrets", "in", "out"])
