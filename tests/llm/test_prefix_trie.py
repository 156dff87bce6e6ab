"""The trie of conversation beginnings against one built from dictionaries. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from questlog.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def made_up_turns():
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice((1, 2, 3, 5, 8, 21))):
            if turn and rng.random() < 0.15:
                turn = rng.choice((None, turn - 1))  # repeated or missing numbers
            rows.append((conv, turn, rng.choice(("user", "assistant", None)), rng.choice(("yes", "é", None))))
    return rows + [(conv, i, "user", f"t{i // 40}") for conv in (500, 501, 502) for i in range(37 + conv % 3)]


def expected(rows, ids):
    paths = {i: [] for i in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        yield (
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("block_depth", [2, 16])
def test_equals_a_plain_trie(spark, block_depth):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows] + [(None, 0, "user", "lost", 7, "x")], SCHEMA)
    ids = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")
    found = prefix_trie(turns, ids, block_depth).collect()
    want = expected(rows, {r[0] for r in rows} | {900, 901})
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
