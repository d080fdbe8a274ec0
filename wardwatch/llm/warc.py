"""Write pages as WARC archives and read archives back, recovering from corruption.

The reader validates every record's framing, length and digest, and every gzip member's checksum.
After a failed check it scans forward to the next valid member or version line, and reports the
skipped bytes as a gap. Records and gaps together account for every byte of an archive.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardwatch.llm.corpus import checkpoint_df
from wardwatch.sources.files import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

GAP_RECORD_TYPE = "gap"

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_START_BYTES = len(b"WARC/1.1\r\n")

_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 256 << 10
_ENTRY_BYTES = 1 << 10
_BATCH_BYTES = 8 << 20


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with only the HTTP headers."""
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%s" % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        headers["WARC-Refers-To-Date"] = warc_date
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1" + "".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte that Spark's text writer adds as `lineSep`.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero
    only for records of 16 MiB or more, in which case an empty member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _record_id(*key_cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    hashed = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        hashed, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    records_per_archive: int = 20_000,
    level: int = 3,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `output_dir`.

    The archives are WARC 1.1 files named `*.warc.gz`, with one gzip member per record. Identical
    payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest ID becomes
    the response and the others become revisits. Spark's own writer commits the files, so executor
    failures leave no partial output.

    A null `html` becomes an empty payload, and the header for a null ID or URL is omitted. Control
    characters are stripped from URLs. Duplicate rows are all written, as identical records. Other
    columns are ignored, and empty input produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        pages.select(
            "page_id",
            F.regexp_replace(F.make_valid_utf8("url"), r"\p{Cntrl}", "").alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", _record_id("page_id", "url", "content"))
    )
    identity = F.struct("page_id", "record_id", "url").alias("identity")
    dedup_candidates = records.where(F.length("payload") >= revisit_from_bytes)
    identities = checkpoint_df(dedup_candidates.select("content", identity))
    originals = identities.groupBy("content").agg(
        F.max("identity").alias("original"), F.count("*").alias("copies")
    )
    revisits = (
        identities.join(checkpoint_df(originals.where("copies > 1")), "content")
        .where("identity.record_id != original.record_id")
        .select("identity.record_id", "original")
        .distinct()
    )

    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                _encode_record(page.as_py(), warc_date)
                for page in batch.to_struct_array()
            )
            members = [_gzip_without_trailing_zero(record, level) for record in encoded]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    (
        records.drop("content")
        .join(revisits, "record_id", "left")
        .mapInArrow(encode_gzip_members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive)
        .text(output_dir, compression="none", lineSep="\0")
    )
    for part_file in Location(pages.sparkSession, output_dir).glob("part-*.txt"):
        part_file.move_to(
            part_file.parent / f"{part_file.name.removesuffix('.txt')}.warc.gz"
        )


class _CorruptRecordError(Exception):
    """Raised for an invalid record or gzip member. The message names the failed check."""


def _matches_digest(block: bytes, expected: str) -> bool:
    """Check `block` against a Base32 or hex digest. Unknown algorithms pass unverified."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, block).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") in (actual.hex(), actual_base32)


class _ArchiveReader:
    """Reader for a single archive, backed by a random-access file."""

    def __init__(self, file: pa.NativeFile, max_record_bytes: int):
        self._file = file
        self._size = file.size()
        self._limit = max_record_bytes

    def _read(self, offset: int, length: int) -> bytes:
        return self._file.read_at(min(length, self._size - offset), offset)

    def _record(self, offset: int) -> tuple[dict, int]:
        """Parse the uncompressed record at `offset` and return it with its end offset."""
        head = self._read(offset, _READ_BYTES)
        if not _VERSION_LINE.match(head):
            raise _CorruptRecordError("no_version_line")
        if _BLANK_LINE not in head:
            head = self._read(offset, _MAX_HEADER_BYTES)
        head, terminator, _ = head.partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
            1:
        ]
        fields = [line.partition(":") for line in lines]
        headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        if not (
            terminator
            and length
            and "warc-type" in headers
            and all(f[1] for f in fields)
        ):
            raise _CorruptRecordError("bad_header")
        start = offset + len(head) + len(_BLANK_LINE)
        length = int(length[0])
        end = start + length + len(_BLANK_LINE)
        if end > self._size:
            raise _CorruptRecordError("truncated")
        if self._read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("bad_length")
        if length > self._limit:
            raise _CorruptRecordError("too_large")
        block = self._read(start, length)
        if not _matches_digest(block, headers.get("warc-block-digest", "")):
            raise _CorruptRecordError("bad_digest")
        record = {
            "record_type": headers["warc-type"],
            "headers": headers,
            "payload": block,
        }
        if headers.get("content-type", "").startswith("application/http"):
            record["http_headers"], _, record["payload"] = block.partition(_BLANK_LINE)
        return record | {"payload_digest": digest(record["payload"])}, end

    def _member(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at `offset` and return its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not (compressed := self._read(offset, _READ_BYTES)):
                raise _CorruptRecordError("truncated")
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                raise _CorruptRecordError("bad_gzip") from None
            if len(content) > self._limit + _MAX_HEADER_BYTES:
                raise _CorruptRecordError("too_large")
        return content, offset - len(decompressor.unused_data)

    def _unit(self, offset: int, compressed: bool) -> tuple[list[dict], int]:
        """Return the entries and end offset of the record or gzip member at `offset`."""
        if compressed and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            content, end = self._member(offset)
            member_reader = _ArchiveReader(pa.BufferReader(content), self._limit)
            return list(member_reader.entries(compressed=False)), end
        record, end = self._record(offset)
        return [record], end

    def _next_start(self, offset: int) -> int:
        """Return the first candidate member or record start at or after `offset`, or else EOF."""
        while offset < self._size:
            if match := _RECORD_START_PATTERN.search(
                self._read(offset, _READ_BYTES + _START_BYTES)
            ):
                return offset + match.start()
            offset += _READ_BYTES
        return self._size

    def entries(self, compressed: bool = True) -> Iterator[dict]:
        """Yield records and gaps in file order. Entries in a gzip member share its byte range."""
        offset, gap = 0, None
        while offset < self._size:
            try:
                entries, end = self._unit(offset, compressed)
            except _CorruptRecordError as exc:
                gap = gap or {
                    "record_type": GAP_RECORD_TYPE,
                    "offset": offset,
                    "fault": str(exc),
                }
                offset = self._next_start(offset + 1)
                continue
            if gap:
                yield gap | {"length": offset - gap["offset"]}
            yield from (
                entry | {"offset": offset, "length": end - offset} for entry in entries
            )
            offset, gap = end, None
        if gap:
            yield gap | {"length": self._size - gap["offset"]}


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )
    return filesystem.open_input_file(path)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    stream: bool | None = None,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read all recoverable records from the `*.warc` and `*.warc.gz` files in `input_dir`.

    Each row has the source `archive`, its `offset` and `length` in that file, `record_type`, the
    WARC `headers` keyed by lowercase name, any `http_headers`, the `payload`, and the computed
    `payload_digest`. Rows of type `gap` describe quarantined bytes, with the first failed check in
    `fault`. Records and gzip members over `max_record_bytes` are also quarantined, as `too_large`.

    Archives are read in parallel. With `stream`, the default on mounted file systems, tasks open
    them through PyArrow and read one record at a time. Otherwise Spark loads each archive into
    memory, which works on any storage backend. Empty archives and directories produce no rows.
    """
    if stream is None:
        stream = urlsplit(str(Location(spark, input_dir))).scheme == "file"
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            path = row["path"].as_py()
            buffer = []
            buffered_bytes = 0
            with (
                _open(path) if stream else pa.BufferReader(row["content"].as_buffer())
            ) as file:
                for entry in _ArchiveReader(file, max_record_bytes).entries():
                    buffer.append(entry | {"archive": path})
                    buffered_bytes += len(entry.get("payload", b"")) + _ENTRY_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)

    input_cols = ["path"] if stream else ["path", "content"]
    return files.select(*input_cols).mapInArrow(
        parse_archives, from_arrow_schema(_ENTRY_SCHEMA)
    )


def list_captures(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_archives`.

    The columns are `page_id`, `payload_bytes` and `payload_digest` of the full payload,
    `record_type`, `refers_to` (the page ID of a revisit's original response) and `url`. Values that
    a revisit looks up from its response are null if that response is missing.
    """
    headers = F.col("headers")
    captures = checkpoint_df(
        entries.where(F.col("record_type").isin("response", "revisit")).select(
            headers["warc-page-id"].try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            headers["warc-target-uri"].alias("url"),
            headers["warc-record-id"].alias("record_id"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = (
        captures.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    return captures.join(checkpoint_df(responses), "response_id", "left").select(
        "page_id",
        *(
            F.when(is_revisit, F.col(f"response.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
    )
