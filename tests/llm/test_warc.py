"""Archives read back, whole and damaged."""

import base64
import gzip
import hashlib

import pytest

from questlog.llm.warc import archived_pages, read_archives, salvage, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
# Made-up pages; one holds the text of a record.
INNER = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
PAGES = [
    (5, "http://a", "<p>same</p>"), (2, "http://b\r\nX: y", "<p>same</p>"), (3, None, None), (4, "u", ""),
    (6, "u", "é🙂\r\n\r\n"), (7, "u", INNER), (8, "u", "big " * 50_000), (9, "http://a", "<p>same</p>"),
]


def expected(least=0):
    first, rows = {}, set()
    for i, _, html in sorted(PAGES):
        content = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        again = len(content) >= least and first.setdefault(digest, i) != i
        rows.add((i, len(content), digest, "revisit" if again else "response", first[digest] if again else None))
    return rows


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back(spark, scratch_dir, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA).repartition(3)
    write_archives(pages, f"{scratch_dir}/warc", min_revisit_bytes=least)
    records = read_archives(spark, f"{scratch_dir}/warc").cache()
    assert {tuple(r) for r in archived_pages(records).collect()} == expected(least)
    assert records.where("kind = 'gap'").count() == 0
    payloads = {r.record_id: bytes(r.payload).decode() for r in records.where("kind = 'response'").collect()}
    assert payloads["<urn:page:7>"] == INNER


def test_empty_table_and_null_id(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
    write_archives(spark.createDataFrame([(None, None, None, None)] * 2, SCHEMA), f"{scratch_dir}/null")
    rows = archived_pages(read_archives(spark, f"{scratch_dir}/null")).collect()
    assert [(r.page_id, r.record_type) for r in rows] == [(None, "response")] * 2


def record(name: str, content: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n\r\n" + content
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvages_records_around_damage(pack):
    """Deliberately corrupted archives: a flipped byte, a cut record and foreign bytes in between."""
    parts = [pack(record(str(i), b"text %d " % i * 40)) for i in range(6)]
    flipped = bytearray(parts[1])
    flipped[-20] ^= 1
    data = parts[0] + bytes(flipped) + parts[2] + parts[3][:-30] + parts[4] + b"junk" + parts[5] + parts[0][:50]
    found = list(salvage(data))
    assert [r.fields.get("warc-record-id", r.kind) for r in found] == ["0", "gap", "2", "gap", "4", "gap", "5", "gap"]
    assert [r.size for r in found if r.kind == "gap"] == [len(parts[1]), len(parts[3]) - 30, 4, 50]
    at = 0
    for r in found:
        assert r.offset == at
        at += r.size
    assert at == len(data) and all(r.reason for r in found if r.kind == "gap")


def test_reads_all_records_of_a_single_gzip_member():
    """A deliberately corrupted archive, compressed as a whole."""
    parts = [record(str(i), b"text %d " % i * 40) for i in range(4)]
    data = gzip.compress(parts[0] + parts[1] + b"junk" + parts[2]) + gzip.compress(parts[3])
    found = list(salvage(data))
    assert [r.fields.get("warc-record-id", r.kind) for r in found] == ["0", "1", "gap", "2", "3"]
    assert "4 bytes" in found[2].reason
    assert sum(r.size for r in found) == len(data) == found[-1].offset + found[-1].size
