"""Tests for WARC round trips and recovery from corrupt archives. All corruption is synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm import queries
from wardwatch.llm.corpus import PAGES
from wardwatch.llm.warc import (
    GAP_RECORD_TYPE,
    list_captures,
    read_archives,
    write_archives,
)


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha1:{sha1(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def corrupt_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset:][1:]


def read_and_verify_archives(
    spark, archive_dir: Path, archives: dict[str, bytes], **options
) -> dict[str, list]:
    """Return each archive's entries in order, asserting that their byte ranges cover it exactly."""
    for name, content in archives.items():
        (archive_dir / name).write_bytes(content)
    entries_by_archive = {name: [] for name in archives}
    for entry in read_archives(spark, str(archive_dir), **options).collect():
        entries_by_archive[Path(entry.archive).name].append(entry)
    for name, entries in entries_by_archive.items():
        byte_ranges = list(
            dict.fromkeys(
                (entry.offset, entry.offset + entry.length) for entry in entries
            )
        )
        starts, ends = ([byte_range[i] for byte_range in byte_ranges] for i in (0, 1))
        assert [0, *ends] == [*starts, len(archives[name])]
    return entries_by_archive


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    adversarial_html = "é😀\0\r\n\r\nWARC/1.1\r\n"
    large_html = "long " * 3_500_000
    rows = [
        (1, "http://a.example/\r\nWARC-Type: forged", adversarial_html),
        (9, None, adversarial_html),
        (None, "http://a.example/", adversarial_html),
        (2, "u", None),
        (3, "u", ""),
        *[(4, "u", "twice")] * 2,
        (5, "u", large_html),
    ]
    archive_dir = tmp_path / "with space"
    pages = with_conflicting_columns(
        create_df(spark, PAGES.schema, rows), "payload", "original", "record_id"
    )
    write_archives(pages, str(archive_dir), records_per_archive=3)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ") == len(rows)
        and decompressed.count(adversarial_html.encode()) == 1
    )

    entries = read_archives(spark, str(archive_dir))
    revisit_targets = {1: 9, None: 9, 2: 3}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, payload in payloads
    ]
    assert collect_sorted_rows(list_captures(entries).drop("url")) == sorted(
        expected, key=lambda r: repr([*r])
    )
    stored_payloads = (
        entries.filter("record_type != 'revisit'")
        .select("payload")
        .toArrow()["payload"]
    )
    assert set(stored_payloads.to_pylist()) == {payload for _, payload in payloads}


def test_revisits_respect_size_threshold_and_empty_input_writes_no_records(
    spark, tmp_path
):
    pages = create_df(
        spark,
        PAGES.schema,
        [(page_id, "u", "x" * (1 + page_id // 2)) for page_id in range(4)],
    )
    for name, input_df, expected in (
        ("some", pages, [(2, 3)]),
        ("none", pages.limit(0), []),
    ):
        write_archives(input_df, str(tmp_path / name), revisit_from_bytes=2)
        captures = list_captures(read_archives(spark, str(tmp_path / name)))
        assert captures.count() == input_df.count()
        assert (
            collect_sorted_rows(captures.select("page_id", "refers_to").dropna())
            == expected
        )


@pytest.mark.parametrize("stream", [True, False])
def test_reader_skips_only_corrupt_bytes_for_each_fault_type(spark, tmp_path, stream):
    first = make_warc_record(b"first")
    middle = make_warc_record(b"middle " * 9)
    last = make_warc_record(make_warc_record(b"nested"))
    compressed = gzip.compress(middle)
    corrupt_records = {
        "no_version_line": b"\0" * 16_380 + b"\x1f\x8b\x08 WARC/1.1\r\n" * 3000,
        "bad_header": middle.replace(b"Content-Length", b"Content-Loss"),
        "bad_length": middle.replace(b"Length: 63", b"Length: 90"),
        "truncated": middle.replace(b"Length: 63", b"Length: 99999"),
        "bad_digest": corrupt_byte(middle, -9),
        "bad_gzip": corrupt_byte(compressed, -6),
        "too_large": gzip.compress(make_warc_record(b"0" * 10**6)),
    }
    archives = {
        f"{fault}.warc": first + record + gzip.compress(last)
        for fault, record in corrupt_records.items()
    }
    archives |= {
        "cut.warc.gz": gzip.compress(first) + compressed[:-10],
        "whole.warc.gz": gzip.compress(first + middle[9:] + last),
        "empty.warc": b"",
    }
    entries_by_archive = read_and_verify_archives(
        spark, tmp_path, archives, stream=stream, max_record_bytes=1000
    )
    actual = {
        name: [entry.fault or entry.payload for entry in entries]
        for name, entries in entries_by_archive.items()
    }
    for fault, record in corrupt_records.items():
        assert actual[f"{fault}.warc"] == [b"first", fault, make_warc_record(b"nested")]
        assert entries_by_archive[f"{fault}.warc"][1][1:4] == (
            len(first),
            len(record),
            GAP_RECORD_TYPE,
        )
    assert actual["cut.warc.gz"] == [b"first", "truncated"]
    assert actual["whole.warc.gz"] == [
        b"first",
        "no_version_line",
        make_warc_record(b"nested"),
    ]


def test_recovers_all_intact_records_after_random_corruption(spark, tmp_path):
    rng = random.Random(0)
    archives = {}
    intact_blocks = {}
    blocks = [rng.randbytes(rng.choice([10, 40_000])) for _ in range(12)]
    for archive_id in range(40):
        name, encode = [
            (f"{archive_id}.warc", bytes),
            (f"{archive_id}.warc.gz", gzip.compress),
        ][archive_id % 2]
        records, corrupt_indices = [
            encode(make_warc_record(block)) for block in blocks
        ], rng.sample(range(12), 3)
        for i in corrupt_indices:
            offset = rng.randrange(len(records[i]))
            records[i] = rng.choice(
                [corrupt_byte(records[i], offset), records[i][:offset]]
            )
        archives[name] = b"".join(records)
        intact_blocks[name] = {
            block for i, block in enumerate(blocks) if i not in corrupt_indices
        }
    for name, entries in read_and_verify_archives(spark, tmp_path, archives).items():
        recovered = {entry.payload for entry in entries if not entry.fault}
        assert intact_blocks[name] <= recovered <= set(blocks)


def test_query_lists_every_page(spark, sample_dir):
    pages = PAGES.read(spark, sample_dir).collect()
    assert sorted(collect_sorted_rows(queries.warc_round_trip(spark, sample_dir))) == [
        (page_id, len(html.encode()), sha1(html.encode()), "response", None, url)
        for page_id, url, html in sorted(pages)
    ]
