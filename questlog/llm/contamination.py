"""Search for benchmark items in documents, allowing for a few changed words.

Edit distance is hard to index, Hamming distance is easy. The CGK embedding turns one into the
other: a random walk reads the words of a text, and before each step a random function of the word
just read decides whether to move on or to stay. Texts a few edits apart fall back into step, so
their walks agree in most places. Walks are compared at a few sampled places (bit-sampling LSH);
this is repeated with new walks until an item at the edit limit is found with the target recall.
Short items are searched for as they are.

Every word of a document may start a window of the size of an item. Windows that hold too few
words of the benchmark cannot be within the limit and are left out before the walk. What the walks
propose is verified by exact edit distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from questlog.llm.words import TextSlice, hash_runs, hash_words, mix, split_words, text_slices

ITEMS_AT_ONCE = 20_000
SAMPLED, MEASURED = 3, 200
_FILTER_BITS = 20
_END = np.uint64(0)


def _walk_words(words: np.ndarray, seed: int) -> np.ndarray:
    """64 random bits for each word: those that its walk reads, one for each step in turn."""
    return mix(words ^ mix(np.array([seed + 1], np.uint64)))


def _walk(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int, places: np.ndarray):
    """The words that walks read at `places`; yields (place, words read) as the walks go on.

    Send a mask to go on with some of the walks only.
    """
    at = starts.copy()
    padded = np.append(words, _END)
    step, moves = 0, None
    for place in places:
        while step < place:
            if step % 64 == 0 or moves is None:
                moves = np.append(_walk_words(words, seed * 64 + step // 64), _END)
            bit = (moves[np.minimum(at, len(words))] >> np.uint64(step % 64)) & np.uint64(1)
            at = at + ((at < ends) & (bit > 0))
            step += 1
        read = np.where(at < ends, padded[np.minimum(at, len(words))], _END)
        alive = yield read
        if alive is not None:
            at, ends = at[alive], ends[alive]


def _signatures(words, starts, ends, seed: int, places: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for read in _walk(words, starts, ends, seed, places):
        out = mix(out + read)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray, anchored: bool = False) -> np.ndarray:
    """Edits between the item and the best span of `text` that ends before each place.

    Spans begin anywhere, or at the start of `text` if `anchored`.
    """
    along = np.arange(len(text) + 1)
    row = along if anchored else np.zeros(len(text) + 1, np.int64)
    for word in item:
        change = np.append(row[0] + 1, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(change - along) + along
    return row


@dataclass
class _SizeClass:
    """Items of similar length, with the signatures of their walks."""

    members: np.ndarray
    shortest: int
    longest: int
    edits: int
    walks: list[tuple[int, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]


class ItemIndex:
    """Walks of all items, and the search for them in texts."""

    def __init__(self, ids: pa.Array, texts: pa.Array, max_edits: float, recall: float, min_words: int):
        sliced = next(iter(text_slices(texts, 1 << 60)))
        words = split_words(sliced)
        hashes = hash_words(sliced, words, lower=True)
        length = np.diff(words.bounds)
        self.ids, self.max_edits = ids, max_edits
        self.items = [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.classes: list[_SizeClass] = []
        self.short: list[tuple[int, np.ndarray, np.ndarray]] = []
        for size in np.unique(length[(length > 0) & (length < min_words)]):
            own = np.flatnonzero(length == size)
            runs = np.concatenate([hash_runs(self.items[i], int(size)) for i in own])
            order = np.argsort(runs, kind="stable")
            self.short.append((int(size), runs[order], own[order]))
        rest = np.flatnonzero(length >= min_words)
        for i in rest:
            self.known[self._cell(self.items[i])] = True
        while len(rest):
            shortest = int(length[rest].min())
            own = length[rest] <= shortest * 1.2
            self.classes.append(self._size_class(rest[own], length, recall))
            rest = rest[~own]

    @staticmethod
    def _cell(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def _edits(self, length: int) -> int:
        return int(length * self.max_edits)

    def _size_class(self, members: np.ndarray, length: np.ndarray, recall: float) -> _SizeClass:
        shortest, longest = int(length[members].min()), int(length[members].max())
        words = np.concatenate([self.items[i] for i in members])
        ends = np.cumsum(length[members])
        starts = ends - length[members]
        tried = np.resize(np.arange(len(members)), MEASURED)
        changed = self._changed(members[tried])
        walks, found = [], np.zeros(len(tried), bool)
        while not walks or found.mean() < recall:
            seed = len(walks)
            places = np.sort(np.random.default_rng([shortest, seed]).choice(2 * shortest, SAMPLED, replace=False))
            signatures = _signatures(words, starts, ends, seed, places)
            order = np.argsort(signatures)
            reads = [np.unique(r) for r in _walk(words, starts, ends, seed, places)]
            walks.append((seed, places, reads, signatures[order], members[order]))
            found |= _signatures(*changed, seed, places) == signatures[tried]
        return _SizeClass(members, shortest, longest, self._edits(longest), walks)

    def _changed(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items with as many random edits as are allowed, to measure how often walks agree."""
        draw = np.random.default_rng(len(members))
        out = []
        for i in members:
            words = list(self.items[i])
            for _ in range(self._edits(len(words))):
                at = int(draw.integers(len(words)))
                new = [np.uint64(draw.integers(1, 1 << 62))]
                words[at : at + int(draw.integers(2))] = new if draw.integers(3) else []
            out.append(np.array(words, np.uint64))
        ends = np.cumsum([len(x) for x in out])
        return np.concatenate(out), ends - [len(x) for x in out], ends

    def _proposed(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, item, window starts) wherever walks of a window and an item agree."""
        so_far = np.concatenate([[0], np.cumsum(self.known[self._cell(hashes)])])
        end_of = np.repeat(bounds[1:], np.diff(bounds))
        for group in self.classes:
            window = np.minimum(np.arange(len(hashes)) + group.shortest, end_of)
            enough = so_far[window] - so_far[:-1] >= group.shortest - group.edits
            starts = np.flatnonzero(enough)
            ends = np.minimum(starts + group.longest, end_of[starts])
            pairs = []
            for seed, places, reads, signatures, members in group.walks:
                left, signature = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
                walk = _walk(hashes, starts, ends, seed, places)
                read = next(walk) if len(starts) else None
                for seen in reads if len(starts) else []:
                    alive = seen[np.minimum(np.searchsorted(seen, read), len(seen) - 1)] == read
                    left, signature = left[alive], mix(signature[alive] + read[alive])
                    try:
                        read = walk.send(alive)
                    except StopIteration:
                        break
                low = np.searchsorted(signatures, signature)
                high = np.searchsorted(signatures, signature, "right")
                for at in np.flatnonzero(high > low):
                    pairs += [(int(members[k]), int(starts[left[at]])) for k in range(low[at], high[at])]
            pairs = sorted(set(pairs))
            item_of, start = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ((), ())))
            text = np.searchsorted(bounds, start, "right") - 1
            new = np.flatnonzero(np.diff(item_of, prepend=-1) | np.diff(text, prepend=-1))
            for a, b in zip(new, np.append(new[1:], len(start))):
                yield int(text[a]), int(item_of[a]), start[a:b]

    def _verbatim(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The first place of each short item in each text, as `search` gives it."""
        end_of = np.repeat(bounds[1:], np.diff(bounds))
        for size, runs, members in self.short:
            here = hash_runs(hashes, size)
            low, high = np.searchsorted(runs, here), np.searchsorted(runs, here, "right")
            starts = np.flatnonzero((high > low) & (np.arange(len(here)) + size <= end_of[: len(here)]))
            text = np.searchsorted(bounds, starts, "right") - 1
            for at in np.unique(text * len(runs) + low[starts], return_index=True)[1]:
                start = starts[at]
                for item in members[low[start] : high[start]]:
                    yield int(text[at]), int(item), int(start - bounds[text[at]]), size, 0

    def search(self, texts: TextSlice) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) of the best match of each item in each text."""
        words = split_words(texts)
        hashes = hash_words(texts, words, lower=True)
        yield from self._verbatim(hashes, words.bounds)
        for text, item, starts in self._proposed(hashes, words.bounds):
            own = self.items[item]
            limit, best = self._edits(len(own)), None
            margin = 3 * limit + 2  # walks may also agree from a few words beside the start
            low_bound, high_bound = int(words.bounds[text]), int(words.bounds[text + 1])
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > len(own)) + 1):
                low = max(int(part[0]) - margin, low_bound)
                high = min(int(part[-1]) + len(own) + margin, high_bound)
                row = edit_distance(own, hashes[low:high])
                end = int(row.argmin())
                if row[end] <= limit and (best is None or row[end] < best[2]):
                    back = edit_distance(own[::-1], hashes[low : low + end][::-1], anchored=True)
                    size = int(back.argmin())
                    best = (low + end - size - low_bound, size, int(row[end]))
            if best:
                yield text, item, *best


def _indexes(benchmark: DataFrame, id_col: str, text_col: str, **options) -> Iterator[ItemIndex]:
    """The benchmark in blocks that fit into every task."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)) == block)
        rows = own.toArrow().sort_by([(id_col, "ascending"), (text_col, "ascending")])
        yield ItemIndex(*(column.combine_chunks() for column in rows.columns), **options)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_edits: float = 0.1,
    recall: float = 0.95,
    min_words: int = 8,
) -> DataFrame:
    """Benchmark items that occur in documents with at most `max_edits` edits for each word.

    Returns a row for each pair: the document's id, the item's id, `start` (the passage's first
    word, from 0), `n_words` and `edits`. Case (A-Z) and white space do not matter. Items with fewer
    than `min_words` words are found without edits only. Null and empty texts contain nothing,
    repeated rows are searched each for itself, further columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kinds = source.schema["doc"].dataType, benchmark.schema[item_col].dataType
    schema = "doc {}, item {}, start bigint, n_words bigint, edits bigint".format(
        *(k.simpleString() for k in kinds)
    )

    def searched(index: ItemIndex):
        def run(batches):
            for batch in batches:
                for texts in text_slices(batch.column(1)):
                    hits = list(index.search(texts))
                    if hits:
                        text, item, *rest = zip(*hits)
                        docs_of = batch.column(0).take(pa.array([t + texts.first_row for t in text]))
                        items = index.ids.take(pa.array(item))
                        yield pa.RecordBatch.from_arrays(
                            [docs_of, items, *map(pa.array, rest)],
                            ["doc", "item", "start", "n_words", "edits"],
                        )

        return run

    options = {"max_edits": max_edits, "recall": recall, "min_words": min_words}
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, item_text_col, **options):
        found = found.union(source.mapInArrow(searched(index), schema))
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_edits: float = 0.1,
    recall: float = 0.95,
    min_words: int = 8,
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which no benchmark item is found."""
    at = docs.columns.index(text_col)

    def clean(index: ItemIndex):
        def run(batches):
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                for texts in text_slices(batch.column(at)):
                    for text, *_ in index.search(texts):
                        kept[texts.first_row + text] = False
                yield batch.filter(pa.array(kept))

        return run

    options = {"max_edits": max_edits, "recall": recall, "min_words": min_words}
    for index in _indexes(benchmark, item_col, item_text_col, **options):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
