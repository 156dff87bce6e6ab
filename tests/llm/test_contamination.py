"""Benchmark items hidden in texts, with and without edits."""

import random
import re

import numpy as np
import pyarrow as pa

from questlog.llm.contamination import ItemIndex, drop_contaminated, edit_distance, find_benchmark_items
from questlog.llm.words import text_slices


def plain_distance(item, text):
    """Fewest edits between the item and any span of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edit_distance():
    draw = np.random.default_rng(2)
    for _ in range(50):
        item, text = (draw.integers(0, 4, draw.integers(1, 12)).astype(np.uint64) for _ in range(2))
        assert edit_distance(item, text).min() == plain_distance(item.tolist(), text.tolist())


def made_up_case(spark):
    """Random texts; every third holds an item, with up to a tenth of its words changed."""
    draw = random.Random(8)
    text = lambda n: [draw.choice(["the", "of", "And"]) if draw.random() < 0.4 else f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [(i, text(draw.randrange(12, 60))) for i in range(60)]
    rows, hidden = [], set()
    for i in range(600):
        words = text(draw.randrange(0, 300))
        if i % 3 == 0:
            number, item = draw.choice(items)
            item = list(item)
            for _ in range(draw.randrange(len(item) // 10 + 1)):
                at = draw.randrange(len(item))
                item[at : at + draw.randrange(2)] = draw.choice([[], ["new"]])
            at = draw.randrange(len(words) + 1)
            words[at:at] = [w.upper() if draw.random() < 0.1 else w for w in item]
            hidden.add((i, number))
        rows.append((i, draw.choice([" ", "\n"]).join(words)))
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, item_id int, doc string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    return rows, items, hidden, docs, benchmark


def test_finds_hidden_items(spark):
    rows, items, hidden, docs, benchmark = made_up_case(spark)
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs.repartition(4), benchmark).collect()}
    assert len(hidden & found.keys()) >= 0.95 * len(hidden)
    texts, lowered = dict(rows), {i: [w.lower() for w in t] for i, t in items}
    for (doc, item), r in found.items():
        span = re.findall(r"\S+", texts[doc].lower())[r.start : r.start + r.n_words]
        assert r.edits == plain_distance(lowered[item], re.findall(r"\S+", texts[doc].lower())) <= len(lowered[item]) // 10
        assert abs(len(span) - len(lowered[item])) <= r.edits
    clean = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert clean == set(range(600)) - {doc for doc, _ in found}


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (None, item), (3, item.upper()), (3, item.upper()), (4, "two " * 30_000), (5, "one two")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(1, item), (None, item), (2, None), (3, "one two"), (4, "")], "item_id int, text string")
    found = sorted((r.doc_id or 0, r.item_id or 0, r.edits) for r in find_benchmark_items(docs, benchmark).collect())
    whole = [(0, 0, 0), (0, 1, 0), (3, 0, 0), (3, 0, 0), (3, 1, 0), (3, 1, 0)]
    assert found == sorted([*whole, (0, 3, 0), (3, 3, 0), (3, 3, 0), (5, 3, 0)])  # the short item too
    assert drop_contaminated(docs, benchmark).count() == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_finds_very_long_items_at_the_edit_limit():
    draw = np.random.default_rng(6)
    items = [[f"w{k}" for k in draw.integers(0, 5000, 1000)] for _ in range(20)]
    index = ItemIndex(pa.array(range(20)), pa.array([" ".join(t) for t in items]), 0.1, 0.95, 8)
    texts = []
    for i in range(200):
        text = list(items[i % 20])
        for _ in range(100):
            at = int(draw.integers(len(text)))
            text[at : at + int(draw.integers(2))] = ["new"] if draw.integers(3) else []
        texts.append(" ".join(text))
    found = {(text, item) for part in text_slices(pa.array(texts)) for text, item, *_ in index.search(part)}
    assert sum((i, i % 20) in found for i in range(200)) >= 0.9 * 200
