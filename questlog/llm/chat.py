"""Formatting of conversations into training windows of a limited number of tokens.

A turn is written as `<|im_start|>ROLE`, a line feed, the text, `<|im_end|>` and a line feed. In
roles and texts every `<|` gets a backslash in between (and `<\\|` one more), so that no text can
pass for a marker and reading gives back exactly what was written.

The tokens before a turn (a prefix sum over its conversation) choose its window, so windows begin
and end with whole turns. A window repeats the system turn and a limited number of tokens of
history from the window before. Only assistant texts that are new in a window are in its loss
mask, so each is a target exactly once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from questlog.config import ensure_checkpoint_dir
from questlog.llm.packing import tokenizer_for

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE = "assistant"
TURNS_IN_CHUNK = 256


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return _escaped(role)


def _unescaped_role(role: Column) -> Column:
    role = F.replace(_unescaped(role), F.lit("\\\\"), F.lit("\\\n"))
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\\n"), F.lit("\\"))


def _count_tokens(tokenizer_path: str):
    def run(batches):
        tokenizer = tokenizer_for(tokenizer_path)
        for batch in batches:
            counts = [len(tokenizer.encode(x.as_py())) for x in batch.column("turn_text")]
            yield batch.append_column("tokens", pa.array(counts, pa.int64()))

    return run


def format_conversations(
    turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256
) -> DataFrame:
    """Format the rows (conv_id, turn, role, text) of `turns` into windows of `budget` tokens.

    Returns one row for each window: `conv_id`, `window` (its order within the conversation),
    `text`, `target_start` (where its new turns begin) and `loss_spans`, pairs of character
    positions (start, end). A turn that alone exceeds the budget keeps a window to itself; history
    is repeated only where it fits. Null roles and texts count as empty. Turns of equal number are
    ordered by role and text, repeated rows are separate turns, rows without conv_id form a
    conversation of their own, and rows without turn number come first. Further columns are ignored.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    head = F.concat(F.lit(OPEN), _escaped_role(F.col("role")), F.lit("\n"))
    body = _escaped(F.col("said"))
    written = turns.select(
        F.struct("conv_id").alias("conv"),
        F.col("turn").alias("at"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("said"),
    ).withColumn("chunk", F.floor(F.coalesce("at", F.lit(-1)) / TURNS_IN_CHUNK))
    written = written.withColumn("turn_text", F.concat(head, body, F.lit(CLOSE)))
    schema = StructType([*written.schema, StructField("tokens", LongType())])
    counted = written.mapInArrow(_count_tokens(tokenizer_path), schema).drop("turn_text").checkpoint()

    # Prefix sums in two steps, so that a very long conversation is spread over chunks of turns.
    chunks = counted.groupBy("conv", "chunk").agg(F.sum("tokens").alias("in_chunk"))
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "conv", "chunk", F.coalesce(F.sum("in_chunk").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("conv", "chunk").orderBy("at", "role", "said")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    started = (
        counted.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(chunks, ["conv", "chunk"])
        .select("conv", (F.col("base") + F.col("before")).alias("start"), "tokens", "role", "said")
        .checkpoint()
    )
    # From here on a turn is known by its start, which no other turn of its conversation has.
    sizes = started.groupBy("conv").agg(
        F.min(F.when(F.col("role") == "system", F.struct("start", "tokens"))).alias("system"),
        F.max("tokens").alias("longest"),
    )
    room = budget - F.coalesce("system.tokens", F.lit(0))
    half = F.greatest(F.lit(1), F.floor(room / 2))
    # Turns that begin within a span fit together, as the last one may reach beyond it. Where a turn is
    # longer than half the room, spans are half the room, and such a turn stands alone.
    span = F.when(F.col("longest") <= half, room - F.col("longest")).otherwise(half)
    placed = started.join(sizes, "conv").withColumn(
        "window", 2 * F.floor(F.col("start") / span) + (F.col("tokens") > half).cast("int")
    ).drop("longest")
    windows = placed.groupBy("conv", "window").agg(
        F.min("start").alias("first"), F.sum("tokens").alias("length"), F.any_value("system").alias("system")
    ).checkpoint()
    following = windows.select(
        "conv",
        F.col("first").alias("ends"),
        F.col("window").alias("into"),
        F.least(F.lit(history), room - F.col("length")).alias("spare"),
    )
    piece = lambda part, target: F.struct(
        F.lit(part).alias("part"), "start", head.alias("head"), body.alias("body"), target.alias("target")
    ).alias("piece")
    repeated = (
        placed.join(
            windows.select("conv", "window", (F.col("first") + F.col("length")).alias("ends")),
            ["conv", "window"],
        )
        .join(following, ["conv", "ends"])
        .where("ends - start <= spare and (system is null or start <> system.start)")
        .select("conv", F.col("into").alias("window"), piece(1, F.lit(False)))
    )
    kept_system = (
        placed.where("start = system.start").select("conv", "start", "role", "said")
        .join(windows.where("first > system.start").select("conv", "window"), "conv")
        .select("conv", "window", piece(0, F.lit(False)))
    )
    pieces = (
        placed.select("conv", "window", piece(2, F.col("role") == TARGET_ROLE))
        .union(repeated).union(kept_system)
        .groupBy("conv", "window").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
    whole = lambda p: F.concat(p.head, p.body, F.lit(CLOSE))
    text = F.array_join(F.transform("pieces", whole), "")
    before_new = F.array_join(F.transform(F.filter("pieces", lambda p: p.part < 2), whole), "")
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as spans)")

    def step(done: Column, p: Column) -> Column:
        start = done.at + F.length(p.head)
        end = start + F.length(p.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(CLOSE)).alias("at"),
            F.when(p.target, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"),
        )

    return pieces.select(
        F.col("conv.conv_id").alias("conv_id"),
        "window",
        text.alias("text"),
        F.length(before_new).alias("target_start"),
        F.aggregate("pieces", empty, step).spans.alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back.

    Each window gives `turns`, its new turns in order as (role, text), and `targets`, the texts
    under its loss mask.
    """
    new = F.expr("substring(text, target_start + 1)")
    turns = F.filter(F.split(new, r"<\|im_start\|>"), lambda x: x != "")
    read = lambda x: F.struct(
        _unescaped_role(F.substring_index(x, "\n", 1)).alias("role"),
        _unescaped(
            F.substring(
                x,
                F.length(F.substring_index(x, "\n", 1)) + 2,
                F.length(x) - F.length(F.substring_index(x, "\n", 1)) - 1 - len(CLOSE),
            )
        ).alias("text"),
    )
    masked = lambda s: _unescaped(F.substring(F.col("text"), s.start + 1, s.end - s.start))
    return windows.select(
        "conv_id",
        "window",
        F.transform(turns, read).alias("turns"),
        F.transform("loss_spans", masked).alias("targets"),
        F.length("text").alias("chars"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Fingerprints of each conversation as read back from its windows.

    `turns_sha256` covers the role and the text of every turn, each followed by a line feed;
    `loss_sha256` all text under the loss mask with nothing in between.
    """
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    parts = read_windows(windows).select(
        F.struct("conv_id").alias("conv"),
        F.size("turns").alias("n"),
        "chars",
        F.struct(
            "window",
            F.array_join(F.transform("turns", line), "").alias("turns"),
            F.array_join("targets", "").alias("loss"),
        ).alias("part"),
    )
    joined = parts.groupBy("conv").agg(
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return joined.select(
        F.col("conv.conv_id").alias("conv_id"),
        "n_turns",
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
