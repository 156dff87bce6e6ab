"""Cross-entropy difference against counting by hand, and on texts of two kinds."""

import random
import re
from collections import Counter
from math import isclose, log

import numpy as np
from pyspark.sql import functions as F

from questlog.llm.language_model import _PAIRS, _fit, _send_pairs, score_by_cross_entropy_difference

SCHEMA = "doc_id long, text string, n long"


def plain(rows, target, smoothing=20.0):
    words = {i: ["<edge>", *re.findall(r"\S+", (t or "").lower()), "<edge>"] for i, t in rows}
    ones, twos = ({0: Counter(), 1: Counter()} for _ in range(2))
    for i, w in words.items():
        for k in {0, 1} if i in target else {1}:
            ones[k].update(w[1:])
            twos[k].update(zip(w, w[1:]))
    size = len(set(ones[1]) | {"<unknown>"})
    total = {k: sum(c.values()) for k, c in ones.items()}
    scale = total[0] / total[1]
    scores = {}
    for i, w in words.items():
        own, loss = Counter(zip(w, w[1:])), 0
        for (a, b), n in own.items():
            share = [(ones[k][b] + 1) / (total[k] + size) for k in (0, 1)]
            near = twos[0][a, b] - (n if i in target else 0) + smoothing * share[0]
            far = (twos[1][a, b] - n) * scale + smoothing * share[1]
            loss += n * (log(far / (ones[1][a] * scale + smoothing)) - log(near / (ones[0][a] + smoothing)))
        scores[i] = (len(w) - 2, loss / (len(w) - 1))
    return scores


def made_up_rows():
    draw = random.Random(4)
    kinds = [[f"a{i}" for i in range(30)] + ["the"] * 9, [f"b{i}" for i in range(30)] + ["the"] * 9]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=draw.randrange(1, 90)))) for i in range(120)]
    return [*rows, (900, None), (901, ""), (902, "only Once")]


def test_matches_counting_by_hand_and_separates_two_kinds(spark):
    rows, target = made_up_rows(), set(range(0, 60, 2))
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*target, 0, None]], "doc_id long")
    found = {r.doc_id: (r.n_words, r.score) for r in score_by_cross_entropy_difference(docs, ids).collect()}
    expected = plain(rows, target)
    assert found.keys() == expected.keys()
    for i, (n, score) in expected.items():
        assert found[i][0] == n and isclose(found[i][1], score, abs_tol=1e-6)  # losses travel in single precision
    assert max(found[i][1] for i in range(60, 120, 2)) < min(found[i][1] for i in range(61, 120, 2))


def test_small_vocabulary_repeated_rows_and_no_target(spark):
    rows = [(1, "a b"), (1, "a b"), (2, None), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_by_cross_entropy_difference(docs, docs.select("doc_id").limit(0), vocabulary_size=1).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 1), (1, 2), (1, 2), (2, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_by_cross_entropy_difference(docs, docs).count() == 0


def test_rare_words_count_however_many_words_there_are(spark):
    """70,000 more frequent words do not keep the rare ones from telling two texts apart."""
    frequent = [(i, " ".join(f"w{i * 700 + k}" for k in range(700)) + " end") for i in range(100)]
    rows = [*frequent, *((1000 + i, text) for i, text in enumerate(t for _, t in frequent))]
    rows += [(5000, "end rare typical"), (5001, "end rare typical"), (5002, "end scarce unusual")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = {5000, *range(50)}
    ids = spark.createDataFrame([(i,) for i in target], "doc_id long")
    found = {r.doc_id: r.score for r in score_by_cross_entropy_difference(docs, ids).collect()}
    expected = plain(rows, target)
    assert all(isclose(found[i], score, abs_tol=1e-6) for i, (_, score) in expected.items())


def test_no_bucket_gathers_a_pair_that_all_texts_hold(spark):
    rows = [(i, f"of the x{i} y{i} of the") for i in range(3000)]
    docs = spark.createDataFrame(rows, "key long, text string").withColumn("target", F.col("key") % 2 == 0)
    sent = docs.repartition(4).mapInArrow(_send_pairs(_fit(docs, None, 20.0), 8), _PAIRS).where("bucket >= 0")
    texts_of_a_pair = [np.frombuffer(r.pair_texts, np.uint32).max() for r in sent.select("pair_texts").collect()]
    assert max(texts_of_a_pair, default=0) <= 1
