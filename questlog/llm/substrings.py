"""Removal of repeated passages: every run of `window` words that already occurs earlier.

"Earlier" means in a document with a smaller id, or further left in the same one. Comparing every
window of the corpus would move one hash for each word. Difference-cover anchors need a third of
that: with the cover D = {0, 1, 3, 9} of period 13, any two word positions can be moved right by
the same 0 to 12 words so that both fall on D modulo 13. Two equal windows of 20 words therefore
share an 8-word anchor at such positions.

1. Anchors are hashed at cover positions only and counted in buckets by hash; those that occur
   once cannot lie in a repeated window.
2. Around repeated anchors the match is extended to whole windows: their hashes go to buckets,
   which name every occurrence but the first.
3. The words that these windows cover are cut out.

A passage that a third of all texts share does not fill a task: each task settles repetitions
within its own slice of texts and sends on a single occurrence of each hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from questlog.llm.words import (
    TextSlice,
    Words,
    hash_runs,
    hash_words,
    mix,
    segment_index,
    split_words,
    text_slices,
)

PERIOD = 13
COVER = (0, 1, 3, 9)
_PLACES = "bucket int, hashes binary, keys binary, docs binary, starts binary"
_SCHEMA = pa.schema([("bucket", pa.int32())] + [(c, pa.binary()) for c in ("hashes", "keys", "docs", "starts")])


def _bucket(numbers: np.ndarray, buckets: int) -> np.ndarray:
    high = mix(numbers.view(np.uint64)) >> np.uint64(32)
    return ((high * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def _parcels(bucket, hashes, keys, docs, starts) -> Iterator[pa.RecordBatch]:
    """The places as packed arrays, one row for each bucket."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[0]] - 1)), len(order))
    columns = [pa.array(bucket[order][cuts[:-1]], pa.int32())]
    for x in (hashes, keys, docs, starts):
        x = x[order] if len(x) else x
        packed = [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        columns.append(pa.array(packed, pa.binary()))
    yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)


def _repeats(hashes, docs, starts, but_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which places hold a hash that occurs more than once, and which stand first for theirs.

    With `but_first`, only those repeat that come after another place of the same hash.
    """
    if but_first:
        order = np.lexsort((starts, docs, hashes))
    else:
        order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(at, append=len(order))
    lead = np.repeat(order[at], counts)
    if but_first:
        first = (docs[order] == docs[lead]) & (starts[order] == starts[lead])
        again = ~first
    else:
        first, again = new, np.repeat(counts > 1, counts)
    repeated, leads = np.empty(len(order), bool), np.empty(len(order), bool)
    repeated[order], leads[order] = again, first
    return repeated, leads


_NONE = np.empty(0, np.int64)


def _sent(hashes, keys, docs, starts, buckets: int, but_first: bool) -> Iterator[pa.RecordBatch]:
    """Places to buckets by hash; those already known to repeat to buckets by text, from -1 down."""
    repeated, leads = _repeats(hashes, docs, starts, but_first)
    known = np.flatnonzero(repeated)
    yield from _parcels(-1 - _bucket(keys[known], buckets), _NONE, keys[known], _NONE, starts[known])
    leads = np.flatnonzero(leads)
    bucket = _bucket(hashes[leads], buckets)
    own_docs = docs[leads] if but_first else _NONE
    yield from _parcels(bucket, hashes[leads], keys[leads], own_docs, starts[leads])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _settle(buckets: int, but_first: bool):
    """Of a bucket of hashes, the places that repeat, addressed to buckets by text."""

    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        hashes, keys = _joined(table, "hashes", np.uint64), _joined(table, "keys", np.int64)
        starts = _joined(table, "starts", np.int32)
        docs = _joined(table, "docs", np.int64)
        found = np.flatnonzero(_repeats(hashes, docs, starts, but_first)[0])
        keys, starts = keys[found], starts[found]
        parcels = _parcels(-1 - _bucket(keys, buckets), _NONE, keys, _NONE, starts)
        return pa.Table.from_batches(parcels, _SCHEMA)

    return run


def _by_text(table: pa.Table) -> pa.Table:
    """One row for each text of a bucket, with its places in order."""
    keys, starts = _joined(table, "keys", np.int64), _joined(table, "starts", np.int32)
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    packed = [starts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.table({"key": pa.array(keys[cuts[:-1]]), "starts": pa.array(packed, pa.binary())})


def _repeated_places(places: DataFrame, buckets: int, but_first: bool) -> DataFrame:
    settled = places.groupBy("bucket").applyInArrow(_settle(buckets, but_first), _PLACES)
    return settled.groupBy("bucket").applyInArrow(_by_text, "key bigint, starts binary")


def _rows(batch: pa.RecordBatch, texts: TextSlice, column: int) -> np.ndarray:
    part = batch.column(column).slice(texts.first_row, len(texts))
    return part.to_numpy(zero_copy_only=False)


def _anchors(window: int, buckets: int):
    length = window - PERIOD + 1

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                words = split_words(texts)
                hashes = hash_runs(hash_words(texts, words), length)
                counts = np.maximum(np.diff(words.bounds) - window + PERIOD, 0)
                text = np.repeat(np.arange(len(texts)), counts)
                start = segment_index(counts)
                chosen = np.isin(np.arange(PERIOD), COVER)[start % PERIOD]
                text, start = text[chosen], start[chosen]
                keys = _rows(batch, texts, 0)[text]
                hashes = hashes[words.bounds[text] + start]
                yield from _sent(hashes, keys, keys, start.astype(np.int32), buckets, False)

    return run


def _spread(texts: TextSlice, words: Words, places: list, before: int, after: int) -> np.ndarray:
    """Which words of the slice lie from `before` words left of a place to `after` right of it."""
    edges = np.zeros(len(words.starts) + 1, np.int32)
    for i, packed in enumerate(places):
        if packed:
            at = np.frombuffer(packed, np.int32) + words.bounds[i]
            np.add.at(edges, np.maximum(at - before, words.bounds[i]), 1)
            np.add.at(edges, np.minimum(at + after, words.bounds[i + 1]), -1)
    return np.cumsum(edges[:-1]) > 0


def _windows(window: int, buckets: int):
    """Whole windows around repeated anchors."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                words = split_words(texts)
                hashes = hash_runs(hash_words(texts, words), window)
                places = batch.column(3).slice(texts.first_row, len(texts)).to_pylist()
                near = _spread(texts, words, places, PERIOD - 1, 1)
                text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                at = np.flatnonzero(near)
                at = at[at + window <= words.bounds[text[at] + 1]]
                text, start = text[at], (at - words.bounds[text[at]]).astype(np.int32)
                keys, docs = _rows(batch, texts, 0)[text], _rows(batch, texts, 1)[text]
                yield from _sent(hashes[at], keys, docs, start, buckets, True)

    return run


def _without(window: int):
    """Texts without the words that repeated windows cover."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                words = split_words(texts)
                places = batch.column(3).slice(texts.first_row, len(texts)).to_pylist()
                kept = ~_spread(texts, words, places, 0, window)
                so_far = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
                n_kept, n_words = np.diff(so_far), np.diff(words.bounds)
                ends = words.ends[kept] + 1  # with the white space behind each word
                last = so_far[1:][n_kept > 0] - 1
                ends[last] -= 1
                edges = np.zeros(len(texts.data) + 2, np.int8)
                edges[words.starts[kept]] += 1
                edges[ends] -= 1
                chosen = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
                data = texts.data[chosen]
                data[(data >= 0x09) & (data <= 0x0D)] = 0x20
                offsets = np.concatenate([[0], np.cumsum(chosen)])[texts.offsets]
                text = pa.LargeStringArray.from_buffers(
                    len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(4).slice(texts.first_row, len(texts)),
                        pa.array(n_words),
                        pa.array(n_words - n_kept),
                        text.cast(pa.string()),
                    ],
                    ["doc", "n_words", "n_removed", "text"],
                )

    return run


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Remove each word that lies in a run of `window` words which also starts earlier.

    Returns for each row of `docs` its id, `n_words`, `n_removed` and `text`: the kept words, joined
    by single spaces. Windows are judged on the texts as given, not on what is left of them. Null
    and empty texts have no words and give an empty text. Repeated rows (same id, same text) count
    as one document and get the same result; a null id sorts before all others. Further columns
    are ignored. `id_col` must hold whole numbers and `window` at least 14.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc, text = F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(
        F.xxhash64(doc, text).alias("key"),
        F.coalesce(doc, F.lit(-(1 << 63))).alias("order"),
        text.alias("text"),
        F.col(id_col).alias("doc"),
    )
    anchors = source.mapInArrow(_anchors(window, buckets), _PLACES)
    repeated = _repeated_places(anchors, buckets, False)
    columns = ["key", "order", "text", "starts", "doc"]
    windows = source.join(repeated, "key").select(columns).mapInArrow(_windows(window, buckets), _PLACES)
    later = _repeated_places(windows, buckets, True)
    kind = source.schema["doc"].dataType.simpleString()
    return (
        source.join(later, "key", "left").select(columns)
        .mapInArrow(_without(window), f"doc {kind}, n_words bigint, n_removed bigint, text string")
        .withColumnRenamed("doc", id_col)
    )
