"""Similarity join of documents on their word n-grams (Jaccard similarity of shingle sets).

Texts are lower-cased (A-Z) and cut into words at ASCII white space. A document's set holds its
distinct n-word shingles as 64-bit hashes; a text of fewer words counts as a single shingle.

1. Equal sets become one: a set is named by a hash of its shingles, and every later step handles
   each set once, however many documents share it.
2. Postings (shingle, set) go to buckets by shingle, which count the sets of each shingle. Only
   shingles of two or more sets go on; the others can only come first in the rare-first order.
3. Buckets by set put the shared shingles of a set in rare-first order behind its unshared ones and
   keep the prefix that a partner must touch. Most sets have none left and drop out here.
4. Sets that meet on a prefix shingle are candidates if they pass the length, positional and
   suffix filters; each pair is verified once, on all shared shingles. What remains of a set from a
   shingle on also limits how large a partner can be, so sets are joined by shingle and size: those
   that share a template but can't be similar don't meet.

A group of near copies has about as many links as the square of its size. Since the result is the
grouping, candidates are first compared with the most central set of each prefix shingle, and
only pairs that these links leave in different groups follow. The links found therefore connect
exactly what all links would connect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.llm.components import connected_components
from questlog.llm.joins import text_buckets
from questlog.llm.words import (
    TextSlice,
    hash_runs,
    hash_words,
    mix,
    segment_index,
    split_words,
    text_slices,
)

SUFFIX_PARTS = 16
_POSTINGS = "bucket int, sets binary, sizes binary, counts binary, shingles binary"


def _shingle_sets(texts: TextSlice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (sorted within it), their number, and a hash of the set."""
    words = split_words(texts)
    hashes = hash_words(texts, words, lower=True)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - n + 1, (n_words > 0).astype(np.int64))
    first = np.repeat(words.bounds[:-1], counts) + segment_index(counts)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    shingles = hash_runs(padded, n)[first]
    ends = np.cumsum(counts)
    for i in np.flatnonzero((n_words > 0) & (n_words < n)):
        whole = np.zeros(n, np.uint64)
        whole[: n_words[i]] = hashes[words.bounds[i] : words.bounds[i + 1]]
        shingles[ends[i] - 1] = hash_runs(whole, n)[0]
    for low, high in zip(ends - counts, ends):
        shingles[low:high].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[(ends - counts)[counts > 0]] = True
    bounds = np.concatenate([[0], ends])
    size = np.diff(np.concatenate([[0], np.cumsum(new)])[bounds])
    shingles = shingles[new]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(~shingles))])
    bounds = np.concatenate([[0], np.cumsum(size)])
    names = mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64))
    return shingles, size, names.view(np.int64)


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _blobs(owner, names, sizes, bucket, **values) -> Iterator[pa.RecordBatch]:
    """One row for each bucket: its runs of values with the same owner, as packed arrays."""
    if not len(owner):
        return
    order = np.argsort(bucket, kind="stable")
    owner, bucket = owner[order], bucket[order]
    start = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(bucket, prepend=-1))
    counts = np.diff(start, append=len(owner)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    runs = np.append(np.searchsorted(start, cuts), len(start))
    cuts = np.append(cuts, len(owner))
    names, sizes = names[owner[start]], sizes[owner[start]].astype(np.int32)
    pieces = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
    columns = {
        "bucket": pa.array(bucket[cuts[:-1]], pa.int32()),
        "sets": pieces(names, runs),
        "sizes": pieces(sizes, runs),
        "counts": pieces(counts, runs),
    }
    for name, x in values.items():
        columns[name] = pieces(x[order], cuts)
    yield pa.RecordBatch.from_pydict(columns)


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _named_sets(n: int):
    """(document, size of its set, name of its set) for each text."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                _, sizes, names = _shingle_sets(texts, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), sizes, names],
                    ["doc", "n_shingles", "set"],
                )

    return run


def _postings(n: int, buckets: int):
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(0), 8 << 20):
                shingles, sizes, names = _shingle_sets(texts, n)
                fresh = np.zeros(len(names), bool)
                for i, name in enumerate(names.tolist()):
                    if sizes[i] and name not in seen:
                        seen.add(name)
                        fresh[i] = True
                owner = np.repeat(np.arange(len(names)), sizes)
                kept = fresh[owner]
                shingles, owner = shingles[kept], owner[kept]
                bucket = _bucket_of(shingles, buckets)
                yield from _blobs(owner, names, sizes, bucket, shingles=shingles)

    return run


def _shared(buckets: int):
    """Of a bucket of shingles, those of two or more sets, with the number of their sets."""

    def run(table: pa.Table) -> pa.Table:
        names, sizes = _joined(table, "sets", np.int64), _joined(table, "sizes", np.int32)
        counts = _joined(table, "counts", np.int32)
        shingles = _joined(table, "shingles", np.uint64)
        once = np.zeros(len(names), bool)  # several tasks may have met the same set
        once[np.unique(names, return_index=True)[1]] = True
        kept = np.repeat(once, counts)
        owner, shingles = np.repeat(np.arange(len(names)), counts)[kept], shingles[kept]
        order = np.argsort(shingles)
        start = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
        n_sets = np.diff(start, append=len(order))
        n_sets = np.repeat(n_sets, n_sets)
        at = np.empty(len(order), np.int32)
        at[order] = n_sets
        more = at > 1
        owner, shingles, at = owner[more], shingles[more], at[more]
        bucket = _bucket_of(mix(names.view(np.uint64)), buckets)[owner]
        blobs = list(_blobs(owner, names, sizes, bucket, shingles=shingles, spread=at))
        schema = pa.schema([("bucket", pa.int32())] + [(c, pa.binary()) for c in _SHARED_PARTS])
        return pa.Table.from_batches(blobs, schema)

    return run


_SHARED_PARTS = ("sets", "sizes", "counts", "shingles", "spread")
_PREFIXED = (
    "set bigint, size int, rare int, prefix array<bigint>, shingles array<bigint>, "
    "parts array<int>"
)


def _prefixes(percent: int):
    """Sets whose rare-first prefix reaches shared shingles, with that part of the prefix."""

    def run(table: pa.Table) -> pa.Table:
        names, counts = _joined(table, "sets", np.int64), _joined(table, "counts", np.int32)
        shingles = _joined(table, "shingles", np.uint64)
        spread = _joined(table, "spread", np.int32)
        sets, first, number = np.unique(names, return_index=True, return_inverse=True)
        size = _joined(table, "sizes", np.int32)[first].astype(np.int64)
        number = np.repeat(number, counts)
        order = np.lexsort((shingles, spread, number))
        number, shingles = number[order], shingles[order]
        shared = np.bincount(number, minlength=len(sets))
        rare = size - shared
        prefix = size - -(-size * percent // 100) + 1 - rare
        ends = np.cumsum(shared)
        rows = []
        for i in np.flatnonzero(prefix > 0):
            own = shingles[ends[i] - shared[i] : ends[i]]
            parts = np.bincount((own >> np.uint64(60)).astype(np.int64), minlength=SUFFIX_PARTS)
            own = own.view(np.int64)
            rows.append((sets[i], size[i], rare[i], own[: prefix[i]], own, parts))
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        columns = list(zip(*rows)) or [()] * 6
        return pa.table(
            [pa.array(x, t) for x, t in zip(columns, (*kinds, pa.list_(pa.int32())))],
            ["set", "size", "rare", "prefix", "shingles", "parts"],
        )

    return run


def _filters(percent: int) -> Column:
    """Length, positional and suffix filters of a candidate pair; exact, in whole numbers.

    Two sets are similar only if they share at least percent / (100 + percent) of their summed
    sizes. If the shingle on which they meet is the first they share, what `remains` of either set from
    there on bounds the overlap; so do the sizes of equal parts of the shingle space. Similar sets
    do meet on their first shared shingle, so none is lost.
    """
    need = (F.col("a.size") + F.col("b.size")) * percent
    apart = F.aggregate(
        F.zip_with("a.parts", "b.parts", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x
    )
    return (
        (F.col("a.size") * 100 >= F.col("b.size") * percent)
        & (F.col("b.size") * 100 >= F.col("a.size") * percent)
        & (F.least("a.remains", "b.remains") * (100 + percent) >= need)
        & (apart * (100 + percent) >= need)
    )


def _size_band(size: Column) -> Column:
    """Sizes that differ by less than about 5 % fall into the same or neighbouring bands."""
    return F.floor(F.log(size.cast("double")) / math.log(1.05)).cast("int")


def _smaller_partners(percent: int) -> Column:
    """Size bands of the sets that `a` can be similar to and that are not larger than itself."""
    size = F.col("a.size")
    least = F.ceil(size * percent / 100)
    most = F.least(size, F.floor(F.col("a.remains") * (100 + percent) / percent) - size)
    return F.when(least <= most, F.sequence(_size_band(least), _size_band(most)))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar."""
    shingles = sets.select("set", "size", "shingles")
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (
        pairs.join(shingles.alias("x"), F.col("a") == F.col("x.set"))
        .join(shingles.alias("y"), F.col("b") == F.col("y.set"))
        .where(both * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent)
        .select("a", "b")
    )


def similar_sets(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """Links (a, b) between names of similar sets, enough to connect every group."""
    buckets = text_buckets(docs, text_col)
    postings = docs.select(text_col).mapInArrow(_postings(n, buckets), _POSTINGS)
    shared = postings.groupBy("bucket").applyInArrow(
        _shared(buckets), _POSTINGS + ", spread binary"
    )
    sets = shared.groupBy("bucket").applyInArrow(_prefixes(percent), _PREFIXED).checkpoint()

    slim = sets.select(
        "set", "size", "rare", "parts", F.posexplode("prefix").alias("at", "shingle")
    ).withColumn("remains", F.col("size") - F.col("rare") - F.col("at"))
    member = F.struct("set", "size", "remains", "parts")
    centre = slim.groupBy("shingle").agg(
        F.min(F.struct("rare", "set", "size", "remains", "parts")).alias("b"), F.count("*").alias("n")
    )
    stars = (
        slim.select("shingle", member.alias("a"))
        .join(centre.where("n > 1"), "shingle")
        .where("a.set <> b.set").where(_filters(percent))
        .select(*_pair("a.set", "b.set")).distinct().checkpoint()
    )
    links = _verified(stars, sets, percent).checkpoint()

    groups = connected_components(links)
    slim = slim.join(groups, F.col("set") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    mixed = (
        slim.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high").select("shingle")
    )
    left = slim.join(mixed, "shingle").select(
        "shingle", F.struct("set", "size", "remains", "parts", "component").alias("a")
    )
    smaller = left.select("shingle", F.col("a").alias("b"), _size_band(F.col("a.size")).alias("band"))
    rest = (
        left.withColumn("band", F.explode(_smaller_partners(percent)))
        .join(smaller, ["shingle", "band"])
        .where("a.component <> b.component and (a.size > b.size or a.size = b.size and a.set > b.set)")
        .where(_filters(percent))
        .select(*_pair("a.set", "b.set")).distinct()
        .join(stars, ["a", "b"], "left_anti")  # verified before
    )
    return links.union(_verified(rest, sets, percent))


def ngram_jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of `percent` / 100 or more.

    Returns for each row of `docs` its id, `n_shingles` (size of its set) and `component_id`: the
    smallest id that links reach from it, its own included. Texts without words, empty and null
    texts have no shingles and link with nothing. Rows with a null id keep it and are grouped like
    others. Further columns of `docs` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    named = source.mapInArrow(
        _named_sets(n), f"doc {kind}, n_shingles bigint, set bigint"
    ).checkpoint()
    links = similar_sets(source, "doc", "text", n, percent)
    groups = connected_components(links)
    classes = (
        named.where("n_shingles > 0").groupBy("set")
        .agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
        .join(groups, F.col("set") == F.col("node"), "left")
        .where("copies > 1 or component is not null")
        .select("set", "first", F.coalesce("component", "set").alias("component"))
    )
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = classes.join(lowest, "component").select("set", "component_id")
    return named.join(found, "set", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )
