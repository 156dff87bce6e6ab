"""Compression-distance scores on made-up texts, in which invented words stand for insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from questlog.llm.toxicity import ToxicityModel, _chance, _logistic, fit_toxicity_model, fold, score_toxicity, word_codes

INSULTS = ("grobnik", "vlarpish", "snorfed", "dwimble")


def made_up_text(random, toxic):
    syllables = ("ba", "ko", "mi", "ter", "lan", "su", "dor", "ven")
    words = ["".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(random.randint(15, 120))]
    for _ in range(random.randint(2, 5) if toxic else 0):
        words.insert(random.randrange(len(words)), random.choice(INSULTS) + random.choice(("", "s", "est")))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return [(i, made_up_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]


@pytest.fixture(scope="module")
def scored(spark, texts):
    rows = [*texts, (800, None, None), (801, "", 0), (802, "?! 12", 1), (803, "ba ko mi " * 100_000, None), (None, "ba", 0)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y, 9) for i, _, y in rows], "doc_id long, toxic int, text int")
    model = fit_toxicity_model(docs, labels)
    out = score_toxicity(docs.withColumn("fold", fold(F.col("doc_id"))), model, "text", "score")
    return out.collect()


def test_finds_held_out_toxic_texts(scored, texts):
    held_out = {r.doc_id: r.score for r in scored if r.fold == 2}
    pairs = [(held_out[i] >= 0.3, y == 1) for i, _, y in texts if i in held_out]
    assert len(pairs) > 100
    assert np.mean([a == b for a, b in pairs]) > 0.95


def test_every_row_gets_a_score(scored, texts):
    assert len(scored) == len(texts) + 5
    assert all(0 <= r.score <= 1 for r in scored)
    odd = {r.doc_id: r.score for r in scored}
    assert odd[800] == odd[801] == odd[802] < 0.3 and odd[803] < 0.3


def test_one_label_or_none_gives_a_constant_score():
    for labels in ([], [0, 0, 0]):
        model = ToxicityModel.fit(["ba ko"] * len(labels), np.array(labels))
        scores = model.score([word_codes(t) for t in ("ba ko", None, "dwimble")])
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 0.5


def test_nearly_separable_labels_are_ranked():
    rng = np.random.default_rng(0)
    toxic = np.arange(6000) % 10 == 0
    stray = (rng.random(6000) < 0.01) * rng.integers(1, 30, 6000)
    saved = np.where(toxic, rng.integers(20, 60, 6000), stray)
    lengths = np.log1p(np.column_stack([saved, saved * 0.6, rng.integers(3, 60, 6000)]))
    scores = _chance(lengths, _logistic(lengths, toxic.astype(float)))
    assert scores[toxic].mean() > 0.9 and scores[~toxic].mean() < 0.02


def test_word_codes_ignore_case_and_endings():
    assert word_codes("Grobnik, GROBNIKS!") == word_codes("grobnik") * 2
    assert word_codes(None) == word_codes(" 12 ?") == []
