"""The additive model on held-out rows, and its features on odd texts."""

import math

import numpy as np
import pyarrow as pa

from questlog.llm.quality import (
    BINS,
    FEATURES,
    PAIR_BINS,
    AdditiveModel,
    fit_quality_model,
    fold,
    measure_texts,
    score_texts,
)


def area_under_curve(score, label):
    good, bad = score[label == 1], score[label == 0]
    return (np.greater.outer(good, bad) + 0.5 * np.equal.outer(good, bad)).mean()


def score_plainly(model, row):
    """Look up and add one table entry after another."""
    bins = [sum(edge <= value for edge in edges) for edges, value in zip(model.edges, row)]
    total = model.base + sum(table[b] for table, b in zip(model.tables, bins))
    for (a, b), table in model.pairs.items():
        total += table[bins[a] * PAIR_BINS // BINS][bins[b] * PAIR_BINS // BINS]
    return 1 / (1 + math.exp(-total))


def test_learns_curves_and_an_interaction():
    draw = np.random.default_rng(5)
    x = draw.uniform(-1, 1, (6000, 4))
    truth = 2 * np.abs(x[:, 0]) - 1 + 4 * x[:, 1] * x[:, 2]
    y = (truth + draw.normal(0, 0.1, len(x)) > 0).astype(float)
    model = AdditiveModel.fit(x[:4000], y[:4000])
    assert (1, 2) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.88
    assert area_under_curve(model.score(x[4000:]), y[4000:]) > 0.95
    assert np.allclose(model.score(x[4000:4100]), [score_plainly(model, row) for row in x[4000:4100]])


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = fit_quality_model(docs, labels)
    scored = score_texts(docs, model, "text", "score")
    assert scored.columns == [*docs.columns, "score"] and scored.count() == docs.count()
    held = scored.join(labels, "doc_id").where(fold(scored.doc_id) == 0).select("score", "quality").toPandas()
    assert area_under_curve(held.score.to_numpy(), held.quality.to_numpy()) > 0.9


def test_odd_texts():
    texts = [None, "", " \n ", "word", "a|b\n\n| |", "é" * 9, "x " * 200_000]
    found = measure_texts(pa.array(texts))
    assert found.shape == (len(texts), len(FEATURES)) and np.isfinite(found).all()
    assert (found[0] == found[1]).all()


def test_without_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame([(1, "a text", 0.1), (None, None, 0.2)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    assert {r.score for r in score_texts(docs, model, "text", "score").collect()} == {0.5}
    assert score_texts(docs.limit(0), model, "text", "score").count() == 0
