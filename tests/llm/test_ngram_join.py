"""Groups of similar documents against all pairs."""

import random
import re

import pytest

from questlog.llm import ngram_join
from questlog.llm.components import connected_components
from questlog.llm.ngram_join import ngram_jaccard_join

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain(rows):
    """{id: (size of its set, smallest reachable id)} by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts(seed, n=150):
    """Copies with few or many changed words, so that similarities lie on both sides of 0.8."""
    draw = random.Random(seed)
    word = lambda: f"{draw.choice('aBcÉ')}{draw.randrange(500)}"
    bases = [[word() for _ in range(draw.randrange(3, 150))] for _ in range(12)]
    rows = []
    for i in draw.sample(range(10_000), n):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3, 5])):
            words[draw.randrange(len(words))] = word()
        rows.append((i, draw.choice([" ", "\n "]).join(words)))
    return rows


def result(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_join(docs).collect()}


def test_matches_comparison_of_all_pairs(spark):
    for seed in (1, 2, 3):
        rows = made_up_texts(seed)
        assert result(spark.createDataFrame(rows, SCHEMA).repartition(5)) == plain(rows)


def test_texts_of_one_template_do_not_meet(spark):
    """Made-up texts of one template with words of their own are not similar, and few are compared."""
    draw = random.Random(4)
    template = [f"t{i}" for i in range(100)]
    rows = []
    for i in range(400):
        words = list(template)
        for k, at in enumerate(draw.sample(range(5, 95, 6), 3)):
            words[at] = f"own{i}-{k}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, SCHEMA)
    asked = []

    def counted(pairs, sets, percent, real=ngram_join._verified):
        asked.append(pairs.count())
        return real(pairs, sets, percent)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_join, "_verified", counted)
        assert all(component == i for i, (_, component) in result(docs).items())
    assert sum(asked) < len(rows)


def test_odd_rows(spark):
    rows = [
        (9, None), (8, ""), (7, " \n"), (6, "one two"), (5, "One  two"), (4, "one"), (3, "a b c d e"),
        (2, "a b c d e f"), (1, "w " * 100_000), (0, "W w w w w"),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", size int, component string")
    assert result(docs) == plain(rows)
    repeated = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, None)], SCHEMA)
    found = [(r.doc_id, r.component_id) for r in ngram_jaccard_join(repeated).collect()]
    assert sorted(found, key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert result(spark.createDataFrame([], SCHEMA)) == {}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 300: 200}
