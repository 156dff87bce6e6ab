"""WARC archives of web pages: writing with revisit records, and a reader that survives damage.

Pages are written as plain WARC/1.1 files. A response record holds the HTTP headers and the page; of
pages with equal content the later ones become revisit records, which hold the headers alone and
name the record that has the content.

The reader checks each record: version line, header fields, declared length and the blank lines
behind the block, and the digest of the content. After a failed check it searches for the next
version line (or the next gzip member, if the archive is compressed by record) that leads a valid
record, goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from questlog.llm.joins import broadcast_if_small

END = "\r\n\r\n"
RECORDS_PER_FILE = 2000
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_READ_BYTES = 1 << 16
_GZIP = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it: five hex digits make four letters."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
) -> None:
    """Write a record for each page to WARC files in the new folder `path`.

    Of pages with equal content of at least `min_revisit_bytes` bytes, that with the smallest id
    is a response and the others revisit it. A null page is written as an empty one, a null address
    as an empty one, and line breaks in addresses are left out. Rows that repeat both the id and the
    content of a response are responses too. A null id is written as an empty name and ranks last.
    """
    one_line = F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", "")
    records = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
        F.struct(F.col(id_col).isNull(), F.col(id_col)).alias("rank"),
        one_line.alias("url"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    long_enough = F.octet_length("html") >= min_revisit_bytes
    first = (
        records.where(long_enough).groupBy("digest")
        .agg(F.min(F.struct("rank", "name")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    known = records.join(broadcast_if_small(first), "digest", "left")
    again = long_enough & F.col("first").isNotNull() & (F.col("rank") != F.col("first.rank"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    urn = lambda name: F.concat(F.lit("<urn:page:"), name, F.lit(">"))
    revisit = F.concat(
        F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "), urn(F.col("first.name")), F.lit("\r\n")
    )
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("name")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\n"), F.when(again, revisit).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END),
    )
    # Each row and the separator behind it are a record and the blank lines that end it.
    (
        known.select(F.concat(header, block).alias("value"))
        .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


@dataclass
class Record:
    """A record as read, or a gap of bytes that hold no valid record."""

    offset: int
    size: int
    kind: str = "gap"
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    reason: str = ""

    @property
    def payload_bytes(self) -> int | None:
        return int(self.fields["http-length"]) if "http-length" in self.fields else None


class Damaged(ValueError):
    """A record failed a check."""


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    found = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name:
            raise Damaged("header line without a name")
        found[name.strip().lower()] = value.strip()
    return found


def parse_record(data: bytes, at: int) -> Record:
    """The record that starts at `at`; raises Damaged if a check fails."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise Damaged("header without end")
    fields = _fields(data[at:head_end])
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    start = head_end + 4
    end = start + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("block and declared length differ")
    block, kind = data[start:end], fields.get("warc-type", "")
    payload = None
    if kind in ("response", "revisit"):
        http, blank, payload = block.partition(b"\r\n\r\n")
        if not blank:
            raise Damaged("HTTP headers without end")
        fields["http-length"] = _fields(http).get("content-length", str(len(payload)))
        if not fields["http-length"].isdigit():
            raise Damaged("no payload length")
    digest = fields.get("warc-payload-digest", "")
    if kind == "response" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            raise Damaged("digest differs")
    return Record(at, end + 4 - at, kind, fields, payload)


def _parse_member(data: bytes, at: int) -> Iterator[Record]:
    """Records and gaps of the gzip member that starts at `at`; raises Damaged if it has no record.

    The first of them stands for the bytes of the member, the others follow it with size 0.
    """
    member, content, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(data):
            content.append(member.decompress(data[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(data))
    except zlib.error as error:
        raise Damaged(f"gzip member: {error}") from error
    if not member.eof:
        raise Damaged("gzip member without end")
    content, end = b"".join(content), end - len(member.unused_data)
    found = salvage(content)
    first = next(found, None)
    if first is None or first.kind == "gap" and first.size == len(content):
        raise Damaged(first.reason if first else "empty gzip member")
    return _placed(chain([first], found), at, end)


def _placed(found: Iterator[Record], at: int, end: int) -> Iterator[Record]:
    for record in found:
        if record.kind == "gap":
            record.reason += f" ({record.size} bytes from {record.offset} of the gzip member's content)"
        record.offset, record.size = at, end - at
        yield record
        at = end


def _next_start(data: bytes, at: int) -> int:
    """The next place that looks like the start of a record, or the end of the data."""
    version = _VERSION.search(data, at)
    places = [version.start()] if version else []
    member = data.find(_GZIP, at)
    return min(places + [member] * (member >= 0), default=len(data))


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, and a gap for all bytes between them."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            records = _parse_member(data, at) if data.startswith(_GZIP, at) else [parse_record(data, at)]
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            at = _next_start(data, at + 1)
            continue
        if gap is not None:
            yield Record(gap, at - gap, reason=reason)
            gap = None
        for record in records:
            at += record.size  # before the record is handed on, which may place it anew
            yield record
    if gap is not None:
        yield Record(gap, len(data) - gap, reason=reason)


_READ = (
    "archive string, offset bigint, size bigint, kind string, record_id string, url string, "
    "refers_to string, digest string, payload_bytes bigint, payload binary, reason string"
)
_NAMES = [part.split()[0] for part in _READ.split(", ")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"offset": pa.int64(), "size": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    types = [kinds.get(name, pa.string()) for name in _NAMES]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)

    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            rows, waiting = [], 0
            for r in salvage(content.as_py()):
                named = [r.fields.get(f"warc-{n}") for n in ("record-id", "target-uri", "refers-to", "payload-digest")]
                rows.append(
                    (path.as_py(), r.offset, r.size, r.kind, *named, r.payload_bytes, r.payload, r.reason or None)
                )
                waiting += r.size
                if waiting > 8 << 20:
                    yield made(rows)
                    rows, waiting = [], 0
            if rows:
                yield made(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every valid record of the archives in a folder, and every gap (`kind` 'gap').

    A gap gives its `archive`, `offset`, `size` in bytes and `reason`, the check that failed first.
    Records and gaps together cover each archive without overlap. Of several in one gzip member, the
    first has the member's size and the others have size 0. An archive is read by one task and
    must fit into its memory; empty archives give no rows.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(_rows, _READ)


def archived_pages(records: DataFrame, id_kind: str = "bigint") -> DataFrame:
    """Page records by page: id, size and digest of the content, record type and what it revisits."""
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(.*)>$", 1).try_cast(id_kind)
    return records.where("kind in ('response', 'revisit')").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.replace("digest", F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
