"""Removal of repeated passages against a plain comparison of all windows."""

import random
import re

from questlog.llm.substrings import drop_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(rows, window=20):
    """{id: (words, removed, kept text)}; rows are (id, text) without equal ids."""
    first, words = {}, {i: WORD.findall(text or "") for i, text in rows}
    places = [(i, s) for i in words for s in range(len(words[i]) - window + 1)]
    for i, s in sorted(places):
        first.setdefault(tuple(words[i][s : s + window]), (i, s))
    gone = {i: set() for i in words}
    for i, s in places:
        if first[tuple(words[i][s : s + window])] < (i, s):
            gone[i].update(range(s, s + window))
    return {
        i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i]))
        for i, w in words.items()
    }


def result(docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}


def made_up_texts(seed):
    """Random texts that share passages of 15 to 60 words at random places."""
    draw = random.Random(seed)
    text = lambda n: [draw.choice(["a", "b", "é", "Word", "x."]) + str(draw.randrange(40)) for _ in range(n)]
    passages = [text(draw.randrange(15, 60)) for _ in range(6)]
    rows = []
    for i in range(60):
        words = text(draw.randrange(0, 80))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = draw.choice(passages)
        rows.append((i, "".join(w + draw.choice([" ", "\n", " \t ", "\r\n"]) for w in words)))
    return rows


def test_matches_comparison_of_all_windows(spark):
    for seed in (1, 2):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert result(docs) == plain(rows)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, passage), (6, passage + "\n"),
        (7, "same " * 60), (8, f"{passage} and {passage}"), (9, "w0 " * 5000),
    ]
    docs = spark.createDataFrame(
        [(i, t, 0, "x") for i, t in rows], "doc_id long, text string, key int, starts string"
    )
    assert result(docs) == plain(rows)


def test_repeated_rows_get_the_same_result(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, passage), (1, passage), (2, passage), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect()))
    assert found == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == {}
