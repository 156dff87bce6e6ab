"""Toxicity classifier by compression distance.

Two zstandard dictionaries are trained: one on ordinary texts, one on what toxic texts say more
often than ordinary ones. Every text is compressed window by window, once with the ordinary
dictionary and once with both. A window that the toxic dictionary makes much shorter holds toxic
wording. How much shorter counts as toxic is calibrated on texts the dictionaries have not seen.

Before compression each word becomes an 8-byte code of its first letters. Inflected forms then share
a code, and a match always covers whole words, so that lengths differ for no other reason.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

CODE_BYTES, WINDOW_WORDS = 8, 16
WORD = re.compile(r"([^\W\d_]{1,4})[^\W\d_]*")
ORDINARY_BYTES, TOXIC_BYTES = 1 << 15, 1 << 12
WINDOWS_AT_ONCE = 1 << 14
#: Starts every window and ends both dictionaries. Its match keeps zstandard from storing a window
#: uncompressed, which would hide small differences in length.
ANCHOR = bytes(range(1, 33))


class _Codes(dict):
    """Codes of word beginnings, computed once for each."""

    def __missing__(self, letters: str) -> bytes:
        if len(self) > 1 << 20:
            self.clear()
        code = self[letters] = hashlib.blake2b(letters.encode("utf-8", "replace"), digest_size=CODE_BYTES).digest()
        return code


_codes = _Codes()


def word_codes(text: str | None) -> list[bytes]:
    """The codes of the words of a text, in order; letters count without case."""
    return [_codes[w] for w in WORD.findall((text or "").lower())]


def _train(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most `size` bytes; too few samples are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=CODE_BYTES, d=CODE_BYTES).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _telling(toxic: list[list[bytes]], ordinary: list[list[bytes]], ratio: float = 5.0) -> set[bytes]:
    """Codes that a toxic text holds at least `ratio` times as often as an ordinary one.

    They need three toxic texts and three different words before them, so that a passage copied from
    text to text does not count.
    """
    held, usual, after = Counter(), Counter(), defaultdict(set)
    for codes in toxic:
        held.update(set(codes))
        for before, code in zip([b"", *codes], codes):
            after[code].add(before)
    for codes in ordinary:
        usual.update(set(codes))
    scale = ratio * len(toxic) / max(len(ordinary), 1)
    return {c for c, n in held.items() if n >= 3 and len(after[c]) >= 3 and n > scale * (usual[c] + 0.5)}


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and weights that turn differences in length into a chance."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
        """Learn from texts with labels 0 or 1. Without texts of both labels the score is constant."""
        coded = [word_codes(t) for t in texts]
        labels = np.asarray(labels, np.float64)
        half = np.arange(len(coded)) % 2
        seen, rows = [], []
        for side in (0, 1):  # lengths to calibrate on come from dictionaries of the other half
            model = cls._dictionaries([c for c, h in zip(coded, half) if h == side], labels[half == side])
            own = [c for c, h in zip(coded, half) if h != side]
            seen.append(model.measure(own))
            rows.append(labels[half != side])
        model = cls._dictionaries(coded, labels)
        model.weights = _logistic(np.concatenate(seen), np.concatenate(rows))
        return model

    @classmethod
    def _dictionaries(cls, coded: list[list[bytes]], labels: np.ndarray) -> ToxicityModel:
        toxic = [c for c, y in zip(coded, labels) if y == 1]
        ordinary = [c for c, y in zip(coded, labels) if y != 1]
        telling = _telling(toxic, ordinary)
        return cls(
            _train([b"".join(c) for c in ordinary if c], ORDINARY_BYTES),
            _train([s for c in toxic if (s := b"".join(x for x in c if x in telling))], TOXIC_BYTES),
            np.zeros(4),
        )

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=4, min_match=7, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            )
            for content in (self.ordinary + ANCHOR, self.toxic + self.ordinary + ANCHOR)
        ]

    def measure(self, coded: list[list[bytes]]) -> np.ndarray:
        """For each text: bytes saved in all windows, in the best one, and the number of windows."""
        usual, both = self._compressors()
        out = np.zeros((len(coded), 3))
        for owners, windows in _windows(coded):
            saved = _lengths(usual, windows) - _lengths(both, windows)
            saved = np.maximum(saved - 1, 0)
            np.add.at(out[:, 0], owners, saved)
            np.maximum.at(out[:, 1], owners, saved)
            np.add.at(out[:, 2], owners, 1)
        return np.log1p(out)

    def score(self, coded: list[list[bytes]]) -> np.ndarray:
        return _chance(self.measure(coded), self.weights)


def _windows(coded: list[list[bytes]]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Windows of up to `WINDOW_WORDS` words with the number of their text, some thousands at a time."""
    owners, windows = [], []
    for i, codes in enumerate(coded):
        for start in range(0, len(codes), WINDOW_WORDS):
            owners.append(i)
            windows.append(ANCHOR + b"".join(codes[start : start + WINDOW_WORDS]))
            if len(windows) == WINDOWS_AT_ONCE:
                yield np.array(owners), windows
                owners, windows = [], []
    if windows:
        yield np.array(owners), windows


def _lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    sizes = np.fromiter(map(len, windows), np.uint64, len(windows))
    segments = np.stack([np.cumsum(sizes) - sizes, sizes], 1)
    joined = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
    return np.fromiter(map(len, compressor.multi_compress_to_buffer(joined, threads=1)), np.int64, len(windows))


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + x @ weights[1:])))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, the constant first.

    Newton's method, each step halved until it lowers the loss: whole steps can overshoot without end
    if the labels are nearly separable.
    """
    share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.5
    weights = np.append(np.log(share / (1 - share)), np.zeros(x.shape[1]))
    if len(np.unique(y)) < 2:
        return weights
    design = np.column_stack([np.ones(len(x)), x])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * y) * (design @ w)).sum() + 0.05 * w @ w

    reached = loss(weights)
    for _ in range(steps):
        chance = _chance(x, weights)
        slope = design.T @ (y - chance) - 0.1 * weights
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights + step) >= reached and np.abs(step).max() > 1e-9:
            step = step / 2
        if loss(weights + step) >= reached:
            break
        weights = weights + step
        reached = loss(weights)
    return weights


def fold(id_column: Column) -> Column:
    """One of four folds for each document, from its id; fold 2 is held out of training."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 4


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_chars: int = 50_000,
) -> ToxicityModel:
    """Fit the model on at most `max_rows` labelled documents, chosen by a hash of their ids.

    Documents of the held-out fold, those of more than `max_chars` characters, null ids and null
    labels are left out, which bounds what reaches the driver.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .where(fold(F.col(id_col)) != 2)
        .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_rows)
    )
    sample = (
        docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
        .where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
        .join(F.broadcast(chosen), "labelled")  # at most max_rows
        .orderBy(F.xxhash64("labelled"), "labelled", "text", "label").limit(max_rows)
        .select("text", "label").toArrow()
    )
    return ToxicityModel.fit(sample["text"].to_pylist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str, score_col: str) -> DataFrame:
    """All columns of `docs` and the chance that the text is toxic, from 0 to 1, as `score_col`.

    Null texts are scored like empty ones, repeated rows alike. A column of that name is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            found = [np.empty(0)]
            for start in range(0, len(batch), 256):
                texts = batch.column(at).slice(start, 256)
                found.append(model.score([word_codes(t.as_py()) for t in texts]))
            yield batch.append_column(score_col, pa.array(np.concatenate(found)))

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*names, f"`{score_col}` double"]))
