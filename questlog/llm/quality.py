"""Quality classifier for texts: a generalised additive model with pairwise interactions.

Each text becomes a few measurements of its form (lengths, symbols, repetition, lines). Boosting
goes round the features in turn and fits a shallow tree to the residuals of one feature at a time;
the trees of a feature add up to a lookup table over its bins. Pairs of features that explain
what is left get tables of their own. Scoring looks up and adds one number for each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from questlog.llm.words import hash_words, split_words, text_slices

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_next", "lone_symbols", "symbol_ends",
    "symbols", "digits", "capitals", "punctuation", "line_words", "short_words", "other_bytes",
    "distinct_lines",
)
BINS, PAIR_BINS = 32, 8

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~"))
_CLASSES = np.stack(
    [
        _SYMBOL,
        np.isin(_BYTES, list(b"0123456789")),
        (_BYTES >= 65) & (_BYTES <= 90),
        np.isin(_BYTES, list(b".,;:!?")),
        _BYTES >= 128,
        _BYTES == 10,
    ],
    1,
).astype(np.float64)


def measure_texts(column: pa.Array) -> np.ndarray:
    """One row of features for each text; a null counts as an empty text."""
    found = [np.empty((0, len(FEATURES)))]
    for texts in text_slices(column):
        words = split_words(texts)
        hashes = hash_words(texts, words)
        n = np.diff(words.bounds)
        length = words.ends - words.starts
        ends_in_symbol = _SYMBOL[texts.data[words.ends - 1]]
        again = np.append(hashes[1:] == hashes[:-1], False)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.bounds])
        classes = np.zeros((len(texts), 256))
        distinct, distinct_lines = np.zeros(len(texts)), np.ones(len(texts))
        for i, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:])):
            if n[i]:
                classes[i] = np.bincount(texts.data[a:b], minlength=256)
                own = np.sort(hashes[words.bounds[i] : words.bounds[i + 1]])
                distinct[i] = 1 + np.count_nonzero(own[1:] != own[:-1])
                lines = texts.data[a:b].tobytes().split(b"\n")
                distinct_lines[i] = len(set(lines)) / len(lines)
        symbols, digits, capitals, punctuation, other, feeds = (classes @ _CLASSES).T
        size, some = np.maximum(np.diff(texts.offsets), 1), np.maximum(n, 1)
        found.append(
            np.stack(
                [
                    np.log1p(n), total(length) / some, distinct / some, total(again) / some,
                    total(ends_in_symbol & (length == 1)) / some, total(ends_in_symbol) / some,
                    symbols / size, digits / size, capitals / size, punctuation / size,
                    n / (feeds + 1), total(length <= 3) / some, other / size, distinct_lines,
                ],
                1,
            )
        )
    return np.concatenate(found)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _split(gain: np.ndarray, weight: np.ndarray) -> int:
    """Where to cut a row of bins in two so that the squared error drops most; 0 for nowhere."""
    g, w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = gain.sum() - g, weight.sum() - w
    score = g * g / (w + 1) + rest_g * rest_g / (rest_w + 1)
    score[(w < 2) | (rest_w < 2)] = -np.inf
    if not len(score) or score.max() <= gain.sum() ** 2 / (weight.sum() + 1):
        return 0
    return int(score.argmax()) + 1


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow regression tree over ordered bins."""
    at = _split(gain, weight) if depth else 0
    if not at:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    return np.concatenate(
        [_tree(gain[:at], weight[:at], depth - 1), _tree(gain[at:], weight[at:], depth - 1)]
    )


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins that cuts rows first and then columns on either side."""
    at = _split(gain.sum(1), weight.sum(1))
    parts = [slice(0, at), slice(at, None)] if at else [slice(None)]
    out = np.empty_like(gain)
    for rows in parts:
        out[rows] = _tree(gain[rows].sum(0), weight[rows].sum(0), 1)
    return out


@dataclass
class AdditiveModel:
    """Lookup tables over the bins of single features and of pairs of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6
    ) -> AdditiveModel:
        """Learn the chance of label 1. Without rows of both labels, the score is constant."""
        share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.5
        model = cls(base=float(np.log(share / (1 - share))))
        if len(np.unique(y)) < 2:
            return model
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        model.edges = [np.unique(np.quantile(column, steps)) for column in x.T]
        bins = model._bins(x)
        coarse = bins * PAIR_BINS // BINS
        model.tables = [np.zeros(BINS) for _ in model.edges]
        score = np.full(len(y), model.base)

        def boost(cells: np.ndarray, size: int, table: np.ndarray, tree) -> None:
            chance = _chance(score)
            gain = np.bincount(cells, y - chance, size).reshape(table.shape)
            weight = np.bincount(cells, chance * (1 - chance), size).reshape(table.shape)
            change = rate * np.clip(tree(gain, weight), -4, 4)
            table += change
            score[:] += change.ravel()[cells]

        for _ in range(rounds):
            for k, table in enumerate(model.tables):
                boost(bins[k], BINS, table, lambda g, w: _tree(g, w, 2))

        def explained(pair: tuple[int, int]) -> float:
            cells, size = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]], PAIR_BINS**2
            chance = _chance(score)
            gain = np.bincount(cells, y - chance, size)
            return float((gain**2 / (np.bincount(cells, chance * (1 - chance), size) + 1)).sum())

        best = sorted(combinations(range(len(bins)), 2), key=explained)[-n_pairs:]
        model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in best}
        for _ in range(rounds // 3):
            for (a, b), table in model.pairs.items():
                boost(coarse[a] * PAIR_BINS + coarse[b], PAIR_BINS**2, table, _pair_tree)
        return model

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            bins = self._bins(x)
            coarse = bins * PAIR_BINS // BINS
            for own, table in zip(bins, self.tables):
                total += table[own]
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return _chance(total)


def fold(id_column: Column) -> Column:
    """One of five folds for each document, from its id; fold 0 is held out of training."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> AdditiveModel:
    """Fit the model on at most `max_rows` labelled documents, chosen by a hash of their ids.

    Documents of the held-out fold, null ids and null labels are left out.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .where(fold(F.col(id_col)) != 0)
        .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_rows)
    )

    def run(batches):
        for batch in batches:
            rows = pa.array(measure_texts(batch.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["label", "features"])

    measured = (
        docs.select(id_col, text_col)
        .join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))  # at most max_rows
        .select("label", text_col)
        .mapInArrow(run, "label int, features array<double>")
        .limit(2 * max_rows)
        .toArrow()
    )
    x = np.array(measured["features"].to_pylist(), np.float64).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, measured["label"].to_numpy().astype(np.float64))


def score_texts(docs: DataFrame, model: AdditiveModel, text_col: str, score_col: str) -> DataFrame:
    """All columns of `docs` and the score of the text, from 0 to 1, as `score_col`.

    Null texts are scored like empty ones. A column of that name is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.append_column(score_col, pa.array(model.score(measure_texts(batch.column(at)))))

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*names, f"`{score_col}` double"]))
