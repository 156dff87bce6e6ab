"""Scoring of documents by cross-entropy difference between two language models.

One bigram model is counted on target texts, a matched one on all texts: same vocabulary, same
smoothing, and background counts scaled to the size of the target. For each word, the loss under
the target model minus that under the background model says how typical the word is of the target;
a document's score is the mean over its words (lower: closer to the target).

Every word of the corpus belongs to the vocabulary, so neither words nor word pairs fit into a task.
The loss of a text is a sum over its word pairs, in which each pair needs its own counts and those of
its second word alone: what a word adds as the first of the next pair is added with the word itself.
Pairs therefore go to buckets by their second word, which hold all that is needed to count and score
them. Common words are the exception: at most `MOST_COMMON` of them can make up more than that part
of the corpus each; every task knows their counts, and their pairs go to buckets by pair. Common pairs,
bounded in the same way, are counted first and scored where they stand. So no bucket receives more than
a small part of the corpus for a single word or pair, however often it occurs.

A task sums the pairs of each slice of its input by text and numbers the texts, so that a pair travels
once for a slice, with two bytes for each text; the buckets' sums return to the slices, which know the
documents behind the numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.llm.joins import broadcast_if_small
from questlog.llm.words import TextSlice, hash_words, mix, split_words, text_slices

MOST_COMMON = 1 << 16
EDGE, UNKNOWN = np.uint64(0), np.uint64(1)  # the edge stands before and behind each text
IN_SLICE = 1 << 15  # texts of a slice; the bit above marks target texts
#: Pairs of a slice: `words`, each with its number of `pairs`, each with its number of `texts`, each
#: with how often it has the pair (`counts`). Losses: `slices`, each with its number (`counts`) of
#: `texts` and `values`. Texts of a slice: their `keys`, numbers of pairs (`counts`) and losses so far
#: (`values`).
_PARTS = ("slices", "counts", "texts", "values", "keys", "words", "word_pairs", "pairs", "pair_texts")
_SENT = pa.schema([("bucket", pa.int32())] + [(name, pa.binary()) for name in _PARTS])
_PAIRS = ", ".join(["bucket int"] + [f"{name} binary" for name in _PARTS])
_COUNTED_ROWS = 1 << 19
BUCKETS_PER_PARTITION = 2  # a task holds one bucket at a time, so more of them need less memory


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, number in target texts, number in all texts), summed over many texts at a time."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        words, at = np.unique(np.concatenate([w for w, _ in waiting]), return_inverse=True)
        counts = np.zeros((len(words), 2), np.int64)
        np.add.at(counts, at, np.concatenate([c for _, c in waiting]))
        waiting.clear()
        columns = [words.view(np.int64), counts[:, 0], counts[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["word", "target", "all"])

    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = split_words(texts)
            target = batch.column("target").slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
            weight = np.repeat(target.astype(np.int64), np.diff(words.bounds))
            own, at = np.unique(hash_words(texts, words, lower=True), return_inverse=True)
            n_target = np.bincount(at, weight, len(own)).astype(np.int64)
            waiting.append((own, np.stack([n_target, np.bincount(at, minlength=len(own))], 1)))
            if sum(len(w) for w, _ in waiting) > _COUNTED_ROWS:
                yield summed()
    if waiting:
        yield summed()


class Counts:
    """Counts in target texts and in all texts, by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order].astype(float)

    @classmethod
    def of(cls, rows: DataFrame) -> Counts:
        """From the columns `word`, `target` and `all`."""
        rows = rows.toArrow()
        counts = np.stack([rows["target"].to_numpy(), rows["all"].to_numpy()], 1)
        return cls(rows["word"].to_numpy().view(np.uint64), counts)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it is there at all."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


class Models:
    """Both models but for the counts of rare pairs and rare words."""

    def __init__(self, common: Counts, known: np.ndarray | None, totals: np.ndarray, size: int, smoothing: float):
        self.common, self.known, self.totals = common, known, totals
        self.size, self.smoothing = size, smoothing
        self.scale = totals[0] / max(totals[1], 1)
        self.common_pairs = Counts(np.empty(0, np.uint64), np.empty((0, 2)))

    def loss(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Loss difference of a pair's second word, and its part as the first word of the next pair."""
        share = (words + 1) / (self.totals + self.size)
        near = pairs[:, 0] + self.smoothing * share[:, 0]
        far = pairs[:, 1] * self.scale + self.smoothing * share[:, 1]
        before = (words[:, 0] + self.smoothing) / (words[:, 1] * self.scale + self.smoothing)
        return np.log(far / near * before)

    def pairs_of(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all pairs and of their second words, and how many each text has."""
        words = split_words(texts)
        n_words = np.diff(words.bounds)
        hashes = hash_words(texts, words, lower=True)
        if self.known is not None:
            hashes = np.where(np.isin(hashes, self.known), hashes, UNKNOWN)
        line = np.full(len(hashes) + len(texts) + 1, EDGE, np.uint64)
        line[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), n_words) + 1] = hashes
        return mix(mix(line[:-1] + np.uint64(2)) + line[1:]), line[1:], n_words + 1


def _often_in_slices(models: Models):
    """(word, number) of the pairs that make up more than their part of a slice.

    A pair that is common in the corpus is so in some slices, and they miss less than that part of it.
    """

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                pairs, n = np.unique(models.pairs_of(texts)[0], return_counts=True)
                often = n > n.sum() / MOST_COMMON
                yield pa.RecordBatch.from_arrays([pa.array(pairs[often].view(np.int64)), pa.array(n[often])], ["word", "all"])

    return run


def _count_pairs(models: Models, pairs: np.ndarray):
    """(word, number in target texts, number in all texts) of the given pairs, for each task."""
    wanted = Counts(pairs, np.zeros((len(pairs), 2)))

    def run(batches):
        found = np.zeros((len(pairs), 2), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                pair, _, counts = models.pairs_of(texts)
                target = batch.column("target").slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
                at, there = wanted.find(pair)
                at, target = at[there], np.repeat(target, counts)[there]
                found += _summed(at, np.ones(len(at)), target, len(pairs)).astype(np.int64)
        some = np.flatnonzero(found[:, 1])
        columns = [wanted.hashes[some].view(np.int64), *found[some].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["word", "target", "all"])

    return run


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    high = mix(hashes.astype(np.uint64)) >> np.uint64(32)
    return ((high * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def _row(bucket: int, **parts: np.ndarray) -> dict:
    return {"bucket": bucket} | {name: parts[name].tobytes() if name in parts else b"" for name in _PARTS}


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the one before them in some column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _packed(bucket: np.ndarray, word: np.ndarray, pair: np.ndarray, text: np.ndarray, n: np.ndarray):
    """(bucket, its parts of a row) for pairs of texts in order of bucket, word and pair."""
    pairs, end = _starts(bucket, word, pair), len(pair)
    words = pairs[_starts(bucket[pairs], word[pairs])]
    cuts = np.append(_starts(bucket), end)
    for a, b in zip(cuts, cuts[1:]):
        own_pairs = pairs[slice(*np.searchsorted(pairs, [a, b]))]
        own_words = words[slice(*np.searchsorted(words, [a, b]))]
        yield int(bucket[a]), {
            "words": word[own_words],
            "word_pairs": np.diff(np.searchsorted(own_pairs, np.append(own_words, b))).astype(np.uint32),
            "pairs": pair[own_pairs],
            "pair_texts": np.diff(np.append(own_pairs, b)).astype(np.uint32),
            "texts": text[a:b],
            "counts": n[a:b].astype(np.uint32),
        }


def _common_losses(models: Models, at: np.ndarray, word: np.ndarray, text: np.ndarray, n: np.ndarray, texts: int):
    """Summed loss difference of each text over its common pairs, whose words are common too."""
    others = models.common_pairs.counts[at] - np.stack([n * (text >> np.uint16(15)), n], 1)
    loss = models.loss(others, models.common.counts[models.common.find(word)[0]])
    return np.bincount(text & np.uint16(IN_SLICE - 1), n * loss, texts)


def _send_pairs(models: Models, buckets: int):
    """Word pairs to their buckets; the documents of each slice to buckets by slice, from -1 down."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch.column("text"), most_rows=IN_SLICE):
                number += 1
                name = np.array([number], np.int64)
                pair, word, counts = models.pairs_of(texts)
                own = slice(texts.first_row, texts.first_row + len(texts))
                target = batch.column("target").to_numpy(zero_copy_only=False)[own]
                text = np.arange(len(texts), dtype=np.uint16) | target.astype(np.uint16) << np.uint16(15)
                text = np.repeat(text, counts)
                bucket = _bucket(np.where(models.common.find(word)[1], pair, word), buckets)
                order = np.lexsort((pair, word, bucket))
                bucket, word, pair, text = bucket[order], word[order], pair[order], text[order]
                first = _starts(pair, text)
                n = np.diff(np.append(first, len(pair)))
                bucket, word, pair, text = bucket[first], word[first], pair[first], text[first]
                at, common = models.common_pairs.find(pair)
                loss = _common_losses(models, at[common], word[common], text[common], n[common], len(texts))
                rest = (x[~common] for x in (bucket, word, pair, text, n))
                rows = [_row(b, slices=name, **parts) for b, parts in _packed(*rest)]
                keys = batch.column("key").to_numpy()[own]
                home = -1 - int(_bucket(name, buckets)[0])
                rows.append(_row(home, slices=name, counts=counts.astype(np.int32), keys=keys, values=loss))
                yield pa.RecordBatch.from_pylist(rows, _SENT)

    return run


def _summed(at: np.ndarray, n: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, n * target, size), np.bincount(at, n, size)], 1)


def _score_pairs(models: Models, buckets: int):
    """Of a bucket of pairs, the summed loss difference for each text, sent back to its slice.

    The counts of the whole bucket are summed first. Texts are then scored a slice at a time, so that a
    task holds little more than the bucket's distinct words and pairs besides what it was sent.
    """

    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        slices = _joined(table, "slices", np.int64)
        words, word = np.unique(_joined(table, "words", np.uint64), return_inverse=True)
        pairs, pair = np.unique(_joined(table, "pairs", np.uint64), return_inverse=True)
        of_words, of_pairs = np.zeros((len(words), 2)), np.zeros((len(pairs), 2))

        def each_slice():
            """For each slice its texts, how often they have a pair, and where its pairs and words are."""
            first_word = first_pair = 0
            for row in range(len(slices)):
                part = lambda name, kind: np.frombuffer(table[name][row].as_buffer(), kind)
                text = part("texts", np.uint16)
                word_pairs, pair_texts = (part(name, np.uint32).astype(np.int64) for name in ("word_pairs", "pair_texts"))
                own_words = word[first_word : (first_word := first_word + len(word_pairs))]
                own_pairs = pair[first_pair : (first_pair := first_pair + len(pair_texts))]
                n = part("counts", np.uint32).astype(float)
                n = np.stack([n * (text >> np.uint16(15)), n], 1)
                yield text & np.uint16(IN_SLICE - 1), n, own_words, word_pairs, own_pairs, pair_texts

        # A slice has each word and each pair once.
        for _, n, own_words, word_pairs, own_pairs, pair_texts in each_slice():
            n = np.add.reduceat(n, np.cumsum(pair_texts) - pair_texts)
            of_pairs[own_pairs] += n
            of_words[own_words] += np.add.reduceat(n, np.cumsum(word_pairs) - word_pairs)
        # All of a rare word is here; of a common one, only some pairs.
        at, common = models.common.find(words)
        of_words[common] = models.common.counts[at[common]]

        found = []
        for text, n, own_words, word_pairs, own_pairs, pair_texts in each_slice():
            # A document is scored by what the other documents say about its pairs.
            others = np.repeat(of_pairs[own_pairs], pair_texts, 0) - n
            of_own = np.repeat(np.repeat(of_words[own_words], word_pairs, 0), pair_texts, 0)
            loss = np.bincount(text, n[:, 1] * models.loss(others, of_own))
            texts = np.flatnonzero(np.bincount(text))
            found.append((texts.astype(np.uint16), loss[texts].astype(np.float32)))
        rows, home = [], -1 - _bucket(slices, buckets)
        for bucket in np.unique(home):
            back = np.flatnonzero(home == bucket)
            texts, losses = zip(*(found[i] for i in back))
            counts = np.array([len(x) for x in texts], np.int32)
            parts = {"texts": np.concatenate(texts), "values": np.concatenate(losses)}
            rows.append(_row(int(bucket), slices=slices[back], counts=counts, **parts))
        return pa.Table.from_pylist(rows, _SENT)

    return run


def _sum_losses(table: pa.Table) -> pa.Table:
    """Documents of a bucket of slices with their summed losses and number of pairs."""
    rows = table.to_pylist()
    found = {}
    for row in rows:
        if row["keys"]:
            keys, counts = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int32)
            found[row["slices"]] = keys, np.frombuffer(row["values"], np.float64).copy(), counts
    for row in rows:
        if not row["keys"]:
            counts, texts = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["texts"], np.uint16)
            losses, at = np.frombuffer(row["values"], np.float32), 0
            for i, n in enumerate(counts):
                total = found[row["slices"][8 * i : 8 * i + 8]][1]
                total[texts[at : at + n]] += losses[at : at + n]
                at += n
    columns = [np.concatenate(x) for x in zip(*found.values())]
    return pa.table({"key": columns[0], "loss": columns[1], "n": columns[2].astype(np.int64)})


def _fit(marked: DataFrame, vocabulary_size: int | None, smoothing: float) -> Models:
    """Both models, from the columns `text` and `target`."""
    counts = (
        marked.select("text", "target").mapInArrow(_count_words, "word bigint, target bigint, all bigint")
        .groupBy("word").agg(F.sum("target").alias("target"), F.sum("all").alias("all")).checkpoint()
    )
    texts = [x or 0 for x in marked.agg(F.count_if("target"), F.count("*")).first()]
    size, n_target, n_all = counts.agg(F.count("*"), F.sum("target"), F.sum("all")).first()
    totals, known = np.array([n_target or 0, n_all or 0], float), None
    special = [(EDGE, texts)]
    if vocabulary_size is not None and vocabulary_size < size:
        most = Counts.of(counts.orderBy(F.desc("all"), "word").limit(vocabulary_size))
        size, known = vocabulary_size, most.hashes
        special.append((UNKNOWN, totals - most.counts.sum(0)))
    totals += texts
    common = most if known is not None else Counts.of(counts.where(F.col("all") > totals[1] / MOST_COMMON))
    common = Counts(
        np.append(common.hashes, np.array([word for word, _ in special], np.uint64)),
        np.concatenate([common.counts, [n for _, n in special]]),
    )
    models = Models(common, known, totals, size + 2, smoothing)
    often = (
        marked.select("text").mapInArrow(_often_in_slices(models), "word bigint, all bigint")
        .groupBy("word").agg(F.sum("all").alias("all")).where(F.col("all") > totals[1] / MOST_COMMON).toArrow()
    )
    pairs = often["word"].to_numpy().view(np.uint64)
    models.common_pairs = Counts.of(
        marked.select("text", "target").mapInArrow(_count_pairs(models, pairs), "word bigint, target bigint, all bigint")
        .groupBy("word").agg(F.sum("target").alias("target"), F.sum("all").alias("all"))
    )
    return models


def score_by_cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_size: int | None = None,
    smoothing: float = 20.0,
) -> DataFrame:
    """Score all documents by how much better the target's model predicts them.

    `target` lists the ids of the target documents in a column named like `id_col`. Returns for each
    row of `docs` its id, `n_words` and `score`: loss under the target model minus loss under the
    background model, in nats for each word and the end of the text. Null and empty texts are scored
    on their end alone. Rows with the same id and text count once as often as they occur and share
    one score; without any target both models are flat and only the background matters. Further
    columns are ignored. All words count, unless `vocabulary_size` asks for the most frequent ones
    alone; these then go to every task, and the others count as one unknown word.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    chosen = target.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("chosen")).distinct()
    chosen = broadcast_if_small(chosen)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = (
        docs.select(F.col(id_col).alias("doc"), text.alias("text"))
        .join(chosen, F.col("doc") == F.col("chosen"), "left")
        .select("doc", F.xxhash64("doc", "text").alias("key"), "text", F.col("chosen").isNotNull().alias("target"))
    )
    models = _fit(marked, vocabulary_size, smoothing)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    losses = (
        marked.select("key", "text", "target").mapInArrow(_send_pairs(models, buckets), _PAIRS)
        .groupBy("bucket").applyInArrow(_score_pairs(models, buckets), _PAIRS)
        .groupBy("bucket").applyInArrow(_sum_losses, "key bigint, loss double, n bigint")
        .groupBy("key").agg(F.sum("loss").alias("loss"), F.sum("n").alias("n"))
    )
    rows = docs.select(F.col(id_col), F.xxhash64(F.col(id_col), text).alias("key"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    scores = losses.join(copies, "key").select(
        "key",
        (F.col("n") / F.col("copies") - 1).cast("bigint").alias("n_words"),
        (F.col("loss") / F.col("n")).alias("score"),
    )
    return rows.join(scores, "key").select(id_col, "n_words", "score")
