"""Sizes that plans depend on: of a side that may be broadcast, and of the buckets a job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir

#: Rows of a few dozen bytes that may go to every task.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Compute `rows` once and mark them for broadcast if there are at most `most_rows`.

    Beyond that a join shuffles both sides as usual.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most_rows else rows


#: Text whose words one task can hold as packed hashes with little memory.
BUCKET_BYTES = 32 << 20


def text_buckets(docs: DataFrame, text_col: str, bytes_each: int = BUCKET_BYTES) -> int:
    """How many hash buckets the words of all texts need, so that a task can load one whole.

    Follows the measured size of the texts; never fewer than the session's shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bytes_each))
