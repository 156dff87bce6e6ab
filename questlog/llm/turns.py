"""Helpers for tables of conversation turns: numbering, and fingerprints of long ordered texts."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

TURNS_IN_CHUNK = 256


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The columns conv_id, turn, role and text, and `position`: 0, 1, 2, ... in each conversation.

    Null roles and texts become empty; rows without conv_id are left out. Rows without turn number come first; rows of equal number are
    ordered by role and text. Numbers are given within stretches of turns and the stretches' sizes
    added up, so that a very long conversation is spread over tasks.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / TURNS_IN_CHUNK), F.lit(-(1 << 62))).alias("stretch"),
    ).where("conv_id is not null")
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    return (
        rows.withColumn("at", F.row_number().over(within) - 1)
        .join(starts, ["conv_id", "stretch"])
        .select("conv_id", "turn", "role", "text", (F.col("start") + F.col("at")).alias("position"))
    )


def digest_in_order(
    pieces: DataFrame, keys: list[str], order: str, text: str, separator: str, name: str
) -> DataFrame:
    """SHA-256 (lowercase hex) of the texts of each key, joined in order by `separator`.

    The texts are read as a sorted stream, so one key may hold more than a task's memory.
    """
    schema = StructType([*[pieces.schema[k] for k in keys], StructField(name, StringType())])
    ordered = (
        pieces.select(*keys, order, text).repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys, order)
    )
    types = [pa.string() if f.dataType == StringType() else pa.int64() for f in schema]

    def run(batches):
        current, digest, done = None, None, []
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*done), types)], schema.names
        )
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(len(keys))]
            for *key, piece in zip(*columns, batch.column(len(keys) + 1)):
                if key != current:
                    if current is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update((piece.as_py() or "").encode())
            if len(done) > 10_000:
                yield flush()
                done = []
        if current is not None:
            done.append((*current, digest.hexdigest()))
        if done:
            yield flush()

    return ordered.mapInArrow(run, schema)
