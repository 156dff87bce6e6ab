"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A sound conversation has the role initials `(s?(ua)+)?`: perhaps a system turn, then user and
assistant in turns. Turns may be kept (0), given another role (2), deleted (3) or inserted empty (2);
blank and repeated turns must go, and a cut-off turn that stays costs 1. The cheapest edits are found
with block tables: what it costs to finish from each state is a short vector, which takes few values
once its smallest entry is subtracted. For each value and each block of three turns a table holds the
value before the block. Conversations are read backward by lookup, and only then is each block
expanded to read off its edits, so that ties always fall to the alphabetically first letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.llm.turns import digest_in_order, numbered_turns

#: States: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted turn or one given the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
FINISHED = (0, 4, 2, 0)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
BLOCK = 3
TURNS_IN_PIECE = 1024

#: A turn is a letter: its role initial (x for any other) and its fault.
FAULTS = ("", "truncated", "blank", "duplicate")
TURNS = {chr(97 + 4 * i + j): (role, fault) for i, role in enumerate("suax") for j, fault in enumerate(FAULTS)}


def _before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """What it costs to finish from each state before a turn, given the costs after it."""
    role, fault = TURNS[turn]
    found = []
    for state in range(4):
        ways = [COST[DELETE] + after[state]]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            ways.append(COST[REROLE] + extra + after[DUE[state]])
            if state in AFTER[role]:
                ways.append(extra + after[AFTER[role][state]])
        found.append(min(ways))
    for _ in range(2):  # turns inserted before this one: two reach every state
        found = [min(cost, COST[INSERT] + found[DUE[state]]) for state, cost in enumerate(found)]
    return tuple(found)


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], list[dict[str, int]]]:
    """All cost vectors that occur (smallest entry 0), and for each the vector before every block."""
    plain = lambda v: tuple(x - min(v) for x in v)
    vectors, numbers, tables = [FINISHED], {FINISHED: 0}, []
    while len(tables) < len(vectors):
        table: dict[str, int] = {}
        ends = {"": vectors[len(tables)]}
        for _ in range(BLOCK):
            ends = {turn + block: plain(_before(turn, v)) for block, v in ends.items() for turn in TURNS}
            for block, vector in ends.items():
                if vector not in numbers:
                    numbers[vector] = len(vectors)
                    vectors.append(vector)
                table[block] = numbers[vector]
        tables.append(table)
    return vectors, tables


def _blocks(turns: str) -> list[str]:
    return [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]


def vector_before(turns: str, after: int) -> int:
    """The number of the cost vector before some turns, by table lookup from the last block on."""
    tables = block_tables()[1]
    for block in reversed(_blocks(turns)):
        after = tables[after][block]
    return after


def trace(turns: str, after: int, state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits of some turns, alphabetically first among equals, and the state they end in.

    Gives one text for each turn: insertions before it and then its own edit, each as a letter and the
    initial of the new role (`-` for none). `last` says that the conversation ends there; insertions
    after its last turn follow as one more text.
    """
    due = lambda: "-sua"[DUE[state]]
    vectors, tables = block_tables()
    blocks, borders = _blocks(turns), [after]
    for block in reversed(blocks):
        borders.append(tables[borders[-1]][block])
    edits = []
    for block, border in zip(blocks, reversed(borders[:-1])):
        costs = [vectors[border]]
        for turn in reversed(block):
            costs.append(_before(turn, costs[-1]))
        costs.reverse()
        for turn, now, then in zip(block, costs, costs[1:]):
            role, fault = TURNS[turn]
            own = ""
            while True:
                if now[state] == COST[DELETE] + then[state]:
                    own += DELETE + "-"
                elif now[state] == COST[INSERT] + now[DUE[state]]:
                    own, state = own + INSERT + due(), DUE[state]
                    continue
                elif state in AFTER[role] and now[state] == (fault == "truncated") + then[AFTER[role][state]]:
                    own, state = own + KEEP + "-", AFTER[role][state]
                else:
                    own, state = own + REROLE + due(), DUE[state]
                break
            edits.append(own)
    if last:
        edits.append({SYSTEM: "IuIa", USER: "Ia"}.get(state, ""))
    return edits, state


def mark_turns(turns: DataFrame) -> DataFrame:
    """Numbered turns with the first fault of each: blank, duplicate, truncated or none (empty).

    Blank turns hold no character but white space (space, tab, line and page ends), duplicates repeat
    role and text of an earlier turn, and truncated ones don't end in a full stop, `!` or `?`.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64("text", "role"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(same.orderBy("position")) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    return numbered_turns(turns).withColumn("fault", fault).checkpoint()


def _stream(rows: DataFrame, descending: bool, run: Callable, schema: str) -> DataFrame:
    """Feed each conversation's pieces in order, or in reverse, through `run`."""
    order = F.desc("piece") if descending else F.asc("piece")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, schema)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each piece the cost vector after it. Pieces come last first."""
    current, vector = object(), 0
    for batch in batches:
        after, last = [], []
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            last.append(conv != current)
            if conv != current:
                current, vector = conv, 0
            after.append(vector)
            vector = vector_before(turns, vector)
        yield batch.append_column("after", pa.array(after, pa.int32())).append_column("last", pa.array(last))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each piece its edits and the pairs of neighbouring roles that don't follow each other."""
    current, state, before = object(), START, ""
    for batch in batches:
        edits, costs, illegal = [], [], []
        names = ("conv_id", "turns", "after", "last")
        for conv, turns, after, last in zip(*(batch.column(n).to_pylist() for n in names)):
            if conv != current:
                current, state, before = conv, START, ""
            own, state = trace(turns, after, state, last)
            edits.append(own)
            stays = sum(TURNS[t][1] == "truncated" and "D" not in e for t, e in zip(turns, own))
            costs.append(stays + sum(COST[letter] for letter in "".join(own)[::2]))
            roles = before + "".join(TURNS[t][0] for t in turns)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            before = roles[-1]
        yield (
            batch.drop_columns(["turns", "after", "last"])
            .append_column("edits", pa.array(edits, pa.list_(pa.string())))
            .append_column("cost", pa.array(costs, pa.int64()))
            .append_column("illegal", pa.array(illegal, pa.int64()))
        )


def plan_edits(marked: DataFrame) -> DataFrame:
    """The edits of marked turns: conv_id, piece, edits (see `trace`), cost and illegal.

    A row covers up to `TURNS_IN_PIECE` turns. Only one letter for each turn is gathered by
    conversation, and read a piece at a time.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    pieces = (
        marked.select(
            "conv_id",
            F.floor(F.col("position") / TURNS_IN_PIECE).alias("piece"),
            F.struct("position", F.char(97 + 4 * role + fault).alias("letter")).alias("turn"),
        )
        .groupBy("conv_id", "piece")
        .agg(F.array_join(F.sort_array(F.collect_list("turn")).letter, "").alias("turns"))
    )
    key = f"conv_id {marked.schema['conv_id'].dataType.simpleString()}, piece long"
    borders = _stream(pieces, True, _borders, f"{key}, turns string, after int, last boolean")
    found = f"{key}, edits array<string>, cost long, illegal long"
    return _stream(borders, False, _edits, found).checkpoint()


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """One row for each edit: conv_id, position, step, edit, role and text.

    `position` is that of the turn in question, `step` orders edits at the same place. Deleted turns
    have an edit but null role and text; inserted ones have an empty text.
    """
    placed = edits.select("conv_id", "piece", F.posexplode("edits").alias("at", "own")).select(
        "conv_id", (F.col("piece") * TURNS_IN_PIECE + F.col("at")).alias("position"), "own"
    )
    steps = placed.join(marked, ["conv_id", "position"], "left").select(
        "conv_id", "position", "role", "text",
        F.posexplode(F.regexp_extract_all("own", F.lit("(..)"))).alias("step", "way"),
    )
    edit, given = F.substring("way", 1, 1), F.substring("way", 2, 1)
    return steps.select(
        "conv_id", "position", "step", edit.alias("edit"),
        F.when(given == "u", "user").when(given == "a", "assistant")
        .when(edit == KEEP, F.col("role")).alias("role"),
        F.when(edit == INSERT, "").when(edit != DELETE, F.col("text")).alias("text"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of the conversations in `turns` (conv_id, turn, role, text), edit by edit.

    See `repaired_turns` for the result. Turns are taken in order of their number, those without one
    first, and those of equal number by role and text. Null roles and texts count as empty, rows
    without conv_id are left out and further columns ignored.
    """
    marked = mark_turns(turns)
    return repaired_turns(marked, plan_edits(marked))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, and a fingerprint of its cheapest repair.

    `conversations` (conv_id) also names those that have lost all their turns. Columns: conv_id, `gaps`
    in the turn numbers, counts of `blank`, `duplicate` and `truncated` turns and of `illegal`
    neighbours, the `cost` of the repair, its edits' letters (`audit`) and `repaired_sha256`, over the
    lines `role:text` that result. See `repair_conversations` for odd rows.
    """
    marked = mark_turns(turns)
    edits = plan_edits(marked)
    lines = repaired_turns(marked, edits).where(F.col("edit") != DELETE).select(
        "conv_id", F.struct("position", "step").alias("place"), F.concat("role", F.lit(":"), "text").alias("line")
    )
    counted = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    letters = F.regexp_replace(F.array_join("edits", ""), "(.).", "$1")
    planned = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", letters.alias("own")))).own, "").alias("audit"),
    )
    ids = marked.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select("conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.distinct().join(counted, "conv_id", "left").join(planned, "conv_id", "left")
        .join(digest_in_order(lines, ["conv_id"], "place", "line", "\n", "repaired_sha256"), "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
