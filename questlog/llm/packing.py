"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of sequences open. Whole sequences are
cut from long documents at once; what is left of a document goes into the open sequence that it
fills best. When none has room, the fullest is topped up (if the gap is worth a cut) and closed.
The sequences still open at the end of the tasks are merged, so padding does not grow with the
number of tasks.
"""

from __future__ import annotations

import bisect
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from questlog.config import fresh_work_dir

OPEN_SEQUENCES = 64
SMALLEST_CUT = 16
MERGED_TASKS = 32
ROWS_OUT = 4096
_TASK_BITS = 33
_ID_BYTES = 4

#: How byte-level BPE vocabularies of this family cut a text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids by the vocabulary file of a byte-level BPE tokenizer.

    Merging follows the ids of the vocabulary, which gives the tokenizer's own ids at several times
    its speed. Texts that hold one of its special tokens go to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters, words = _byte_letters(), self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[x] for x in w): i for w, i in words.items() if w not in self.special}
        self.merges = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> array:
        """The ids as unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        return array("I", self.merges.encode_ordinary(text))


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer_for(path: str) -> ByteTokenizer:
    """One for each worker process, kept from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


_FIELDS = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("token_ids", pa.binary()),
    ("closed", pa.bool_()),
]
_DDL = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "token_ids binary, closed boolean"
)


class _Packer:
    """Open sequences of one task. A piece is (document, start, length, tokens of it, ids)."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open: list[tuple[int, int, list]] = []  # (room, tie-breaker, pieces), by room
        self.rows: list[tuple] = []
        self.added = 0

    def _close(self, pieces: list, closed: bool = True) -> None:
        offset = 0
        for doc, start, length, total, ids in pieces:
            self.rows.append((doc, start, length, total, self.next_id, offset, ids, closed))
            offset += length
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        total = len(ids) // _ID_BYTES
        cut = lambda a, b: (doc, a, b - a, total, ids[a * _ID_BYTES : b * _ID_BYTES])
        start = total - total % self.size
        for a in range(0, start, self.size):
            self._close([cut(a, a + self.size)])
        while start < total:
            rest = total - start
            at = bisect.bisect_left(self.open, (rest,))
            if at < len(self.open):
                room, _, pieces = self.open.pop(at)
            elif len(self.open) < OPEN_SEQUENCES:
                room, pieces = self.size, []
            else:
                room, _, pieces = self.open.pop(0)
                if room >= SMALLEST_CUT:
                    pieces.append(cut(start, start + room))
                    start += room
                self._close(pieces)
                continue
            pieces.append(cut(start, total))
            start = total
            if room == rest:
                self._close(pieces)
            else:
                self.added += 1
                bisect.insort(self.open, (room - rest, self.added, pieces))

    def finish(self) -> None:
        for _, _, pieces in self.open:
            self._close(pieces, closed=False)

    def take(self, kind: pa.DataType) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * 8
        fields = [("doc", kind), *_FIELDS]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, (_, t) in zip(columns, fields)], [n for n, _ in fields]
        )


def _pack(tokenizer_path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(tokenizer_path)
        packer = _Packer(size, TaskContext.get().partitionId() << _TASK_BITS)
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                ids.append(end_id)
                packer.add(doc.as_py(), ids.tobytes())
                if len(packer.rows) >= ROWS_OUT:
                    yield packer.take(kind)
        packer.finish()
        if packer.rows:
            yield packer.take(kind)

    return run


def _merge(size: int):
    """Fill sequences with the pieces of unfinished ones, one after another."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        kind = table.schema.field("doc").type
        packer = _Packer(size, (1 << 62) + (key[0].as_py() << _TASK_BITS))
        pieces, room = [], size
        names = ("doc", "start", "length", "doc_tokens", "token_ids")
        for doc, start, length, total, ids in zip(*(table[n].to_pylist() for n in names)):
            while length:
                part = min(length, room)
                pieces.append((doc, start, part, total, ids[: part * _ID_BYTES]))
                ids, start = ids[part * _ID_BYTES :], start + part
                length, room = length - part, room - part
                if not room:
                    packer._close(pieces)
                    pieces, room = [], size
        if pieces:
            packer._close(pieces)
        return pa.Table.from_batches([packer.take(kind)])

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of at most `size` tokens.

    A document is its token ids and then `end_id`. The result has one row for each piece: the
    document's id, `start` (tokens of the document before the piece), `length`, `doc_tokens` (of
    the whole document), `sequence_id`, `offset` (place in the sequence, without gaps from 0) and
    `token_ids` (little-endian unsigned 32-bit numbers). Null and empty texts are a single end
    token. Repeated rows are packed each for itself; further columns are ignored. The packed table
    is written once below the session's checkpoint folder, since its unfinished sequences are read
    again for merging.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc"), text_col)
    kind = source.schema["doc"].dataType.simpleString()
    path = fresh_work_dir(spark, "packed") + "/pieces"
    pieces = source.mapInArrow(_pack(tokenizer_path, size, end_id), f"doc {kind}, {_DDL}")
    pieces.write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(pieces.schema).parquet(path)
    task = F.shiftright("sequence_id", _TASK_BITS)
    merged = (
        packed.where("not closed")
        .groupBy(F.floor(task / MERGED_TASKS).cast("bigint").alias("tasks"))
        .applyInArrow(_merge(size), packed.schema)
    )
    return packed.where("closed").union(merged).drop("closed").withColumnRenamed("doc", id_col)
