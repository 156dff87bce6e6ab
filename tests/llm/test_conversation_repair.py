"""Repairs against a plain search for the cheapest edits. All conversations are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from questlog.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, step int"
SPACE = " \t\n\x0b\x0c\r"


def made_up_turns():
    rng = random.Random(3)
    roles = ("user", "assistant", "user", "assistant", "system", "tool", "", None)
    texts = ("Yes.", "No!", "Why?", "cut off", "", " \t", None, "Dots. ", "ok")
    rows = [
        (conv, rng.choice((None, *range(9))), rng.choice(roles), rng.choice(texts))
        for conv in range(120) for _ in range(rng.randint(1, 9))
    ]
    rows += [(200, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(60) if i % 7]
    return rows


def faults(rows):
    seen = set()
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        if not end:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield "" if end in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows, marks):
    """The cheapest edits of a conversation, alphabetically first: a search over all of them."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in done:
            continue
        done.add((at, last))
        new = due[last]
        heapq.heappush(queue, (cost + 2, audit + "I", at, new, (*out, (names[new], ""))))
        if at == len(rows):
            continue
        (role, text), fault = rows[at], marks[at]
        heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
        if fault in ("", "truncated"):
            extra = fault == "truncated"
            heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, new, (*out, (names[new], text))))
            if role[:1] == new or (role[:1] == "s" and last == ""):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[:1], (*out, (role, text))))


def expected():
    conversations = defaultdict(list)
    for conv, turn, role, text in made_up_turns():
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for conv, turns in conversations.items():
        rows = [t[1:] for t in sorted(turns)]
        marks = list(faults(rows))
        numbers = {t[0] for t in turns} - {-1}
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit, out = cheapest(rows, marks)
        digest = hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (conv, gaps, *counts, illegal, cost, audit, digest)
    yield (300, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("piece", [4, 1024])
def test_equals_a_search_over_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "TURNS_IN_PIECE", piece)
    turns = spark.createDataFrame([(*t, 1) for t in made_up_turns()] + [(None, 1, "user", "x", 1)], SCHEMA)
    ids = spark.createDataFrame([(t[0],) for t in made_up_turns()] + [(300,), (None,)], "conv_id long")
    found = repair.repair_report(turns, ids).collect()
    assert sorted(map(tuple, found)) == sorted(expected())


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "tool", "Well"), (1, 3, "user", "And?")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    steps = repair.repair_conversations(turns).orderBy("position", "step").collect()
    assert [(s.edit, s.role, s.text) for s in steps] == [
        ("K", "user", "Hi."), ("D", None, None), ("D", None, None), ("R", "assistant", "And?")
    ]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty).count() == repair.repair_conversations(empty).count() == 0
