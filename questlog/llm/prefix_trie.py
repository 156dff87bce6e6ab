"""Trie of the turns that conversations begin with, built by halving their depth.

A conversation is a path from the root: one node for each distinct sequence of first turns. Paths are
cut at half their depth. The upper half belongs to one trie; the lower half hangs below the node that
the cut prefix names, and is a trie of its own. Both halves are cut again, all of them at the same
time, until they are a few turns deep. Totals go the other way: a lower trie's totals are grafted onto
the paths above it. So both take as many steps as the depth has binary digits, and no task holds a
whole path or a whole subtree.

The name of a sequence of turns is a pair of 64-bit numbers: the exclusive or of a hash of each turn at
its place. Names of stretches therefore combine to the name of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.llm.turns import digest_in_order, numbered_turns

IDS_IN_PIECE = 1024
NODE = ["depth", "a", "b"]


def _halves(blocks: int) -> list[int]:
    """Sizes of the halves that a depth of so many blocks is cut into, largest first."""
    return [1 << k for k in reversed(range((blocks - 1).bit_length()))]


def _cut(half: int) -> tuple[Window, Column]:
    """The stretches that are cut into halves of `half` blocks, and whether a block is in the upper one."""
    stretch = Window.partitionBy("conv_id", F.floor(F.col("block") / (2 * half)))
    return stretch, F.floor(F.col("block") / half) % 2 == 0


def _name_cut_prefixes(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add the name of all turns before each block, as `above_a` and `above_b`."""
    blocks = blocks.withColumns({"above_a": F.lit(0).cast("long"), "above_b": F.lit(0).cast("long")})
    for half in _halves(n_blocks):
        stretch, upper = _cut(half)
        named = {
            f"above_{x}": F.when(upper, F.col(f"above_{x}")).otherwise(
                F.col(f"above_{x}").bitwiseXOR(F.bit_xor(F.when(upper, F.col(x))).over(stretch))
            )
            for x in "ab"
        }
        blocks = blocks.withColumns(named)
    return blocks


def _graft(blocks: DataFrame, n_blocks: int, totals: list[str]) -> DataFrame:
    """Add to each block what the blocks below it on its path hold in total, as `below_...`."""
    blocks = blocks.withColumns({f"below_{t}": F.lit(0).cast("long") for t in totals})
    for half in reversed(_halves(n_blocks)):
        stretch, upper = _cut(half)
        grafted = {
            f"below_{t}": F.when(
                upper, F.col(f"below_{t}") + F.coalesce(F.sum(F.when(~upper, F.col(t))).over(stretch), F.lit(0))
            ).otherwise(F.col(f"below_{t}"))
            for t in totals
        }
        blocks = blocks.withColumns(grafted)
    return blocks


def _paths(turns: DataFrame, ids: DataFrame, block_depth: int) -> tuple[DataFrame, int]:
    """Every conversation's nodes (conv_id, block, depth, a, b, parent, chars), and the most blocks."""
    depth = F.col("position") + 1
    coded = numbered_turns(turns).select(
        "conv_id",
        depth.alias("depth"),
        F.xxhash64(depth, "role", "text").alias("a"),
        F.xxhash64(F.lit("b"), "text", "role", depth).alias("b"),
        F.length("text").cast("long").alias("chars"),
    )
    zero = F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("chars"))
    blocks = (
        coded.union(roots)
        .groupBy("conv_id", F.floor(F.col("depth") / block_depth).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("nodes"),
            F.bit_xor("a").alias("a"),
            F.bit_xor("b").alias("b"),
        )
        .checkpoint()
    )
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1

    def name(x: str, i: Column) -> Column:
        own = F.slice("nodes", 1, i + 1)
        return F.aggregate(own, F.col(f"above_{x}"), lambda done, t: done.bitwiseXOR(t[x])).alias(x)

    step = lambda t, i: F.struct(
        t.depth.alias("depth"), name("a", i), name("b", i), t.a.alias("own_a"), t.b.alias("own_b"),
        t.chars.alias("chars"),
    )
    paths = (
        _name_cut_prefixes(blocks, n_blocks)
        .select("conv_id", "block", F.inline(F.transform("nodes", step)))
        .withColumn("parent_a", F.col("a").bitwiseXOR(F.col("own_a")))
        .withColumn("parent_b", F.col("b").bitwiseXOR(F.col("own_b")))
        .drop("own_a", "own_b")
    )
    return paths.checkpoint(), n_blocks


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_depth: int = 16) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations.

    `turns` has conv_id, turn, role and text; `conversations` (conv_id) also names those without turns.
    A node is given by `conv_id`, the smallest conversation that begins with it, and its `depth`. The
    other columns are `parent_conv_id`, `n_convs` that begin with it, `n_children`, `n_leaves` of its
    subtree, `saved_tokens` (characters stored once instead of for each conversation, in its
    subtree) and `ends_sha256`, a fingerprint of the conversations that end there.

    Null roles and texts count as empty, null conv_ids are left out, and repeated rows are turns of
    their own. Without any conversation the result is empty. Further columns are ignored.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    paths, n_blocks = _paths(turns, ids.where("conv_id is not null").distinct(), block_depth)
    nodes = (
        paths.groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.any_value("chars").alias("chars"),
            F.any_value("parent_a").alias("parent_a"),
            F.any_value("parent_b").alias("parent_b"),
        )
        .checkpoint()
    )
    children = (
        nodes.where("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()

    # Each node counts once, on the path of its smallest conversation. A subtree then holds what the
    # paths through its top hold from there on.
    held = nodes.select(
        "conv_id",
        "depth",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
    )
    totals = ["saved", "leaves"]
    below = _graft(
        paths.select("conv_id", "block").distinct()
        .join(
            held.groupBy("conv_id", F.floor(F.col("depth") / block_depth).alias("block"))
            .agg(*[F.sum(t).alias(t) for t in totals]),
            ["conv_id", "block"],
            "left",
        )
        .fillna(0, totals),
        n_blocks,
        totals,
    ).drop(*totals)
    onward = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    subtrees = (
        paths.join(held, ["conv_id", "depth"], "left").fillna(0, totals)
        .select("conv_id", "block", *NODE, *[F.sum(t).over(onward).alias(t) for t in totals])
        .join(below, ["conv_id", "block"])
        .groupBy(*NODE)
        .agg(*[F.sum(F.col(t) + F.col(f"below_{t}")).alias(t) for t in totals])
    )
    ends = (
        paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
        .groupBy("end", F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .select("end.*", "piece", "ids")
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return (
        nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
        .join(subtrees, NODE)
        .join(digest_in_order(ends, NODE, "piece", "ids", ",", "ends_sha256"), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
