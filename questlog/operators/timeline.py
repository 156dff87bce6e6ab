"""Ordered per-key scans that stay parallel when one key holds a large share of all rows.

A plain `Window.partitionBy(user)` sorts each player's whole history in one task, and adaptive
execution cannot split a window partition. One load-test account alone may send a tenth of all
rows, so instead each key's timeline is cut into time buckets:

1. rows are hash-partitioned by (key, bucket) and scanned inside each bucket;
2. a summary with one row per (key, bucket) keeps each bucket's last (or first) value;
3. a window over that summary, which is at most one row per key and bucket, carries values
   across bucket edges, and is joined back on (key, bucket).

Buckets are slices of time, so ordering by (bucket, *order) equals ordering by *order as long as
the first order column is the time the bucket is cut from.

Only keys with very many rows need this. The others keep their rows in the one bucket `WHOLE`, which
takes no values from elsewhere, so steps 2 and 3 read the split timelines alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The bucket of a key whose timeline is not split. No slice of time has this number.
WHOLE = -(10**15)


def by_bucket(per_key: DataFrame, rows: DataFrame, key: str, bucket: str) -> DataFrame:
    """A table by key with a row for each bucket of its key in `rows`, to be joined by both."""
    split = rows.filter(F.col(bucket) != WHOLE).select(key, bucket).distinct()
    whole = per_key.withColumn(bucket, F.lit(WHOLE))
    return whole.unionByName(split.join(per_key, key).select(*whole.columns)).hint("shuffle_hash")


def previous_non_null(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[str],
    values: Mapping[str, Column],
    first_bucket_default: DataFrame | None = None,
) -> DataFrame:
    """Add, per row, the last non-null value of each expression among the earlier rows of its key.

    `key` must not be null: a key is joined back to its carried values by equality. `df` should
    already be partitioned by (key, bucket); the scan then adds no shuffle of the
    rows, only of the per-bucket summary. `first_bucket_default`, if given, has the column `key`
    and a column for some of the value names; it fills those values where a key has no earlier
    non-null value at all.
    """
    return _scan(df, key, bucket, order, values, first_bucket_default, forward=True)


def next_non_null(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add, per row, the first non-null value of each expression among the later rows of its key."""
    return _scan(df, key, bucket, order, values, None, forward=False)


def _scan(df, key, bucket, order, values, default, forward):
    names = list(values)
    tmp = {n: f"__scan_value_{n}" for n in names}
    staged = df.select("*", *[values[n].alias(tmp[n]) for n in names])

    ordering = [F.col(c) for c in order]
    if forward:
        local_frame = (
            Window.partitionBy(key, bucket)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        pick = F.last
    else:
        local_frame = (
            Window.partitionBy(key, bucket)
            .orderBy(*ordering)
            .rowsBetween(1, Window.unboundedFollowing)
        )
        pick = F.first
    local = staged.select(
        "*", *[pick(tmp[n], ignorenulls=True).over(local_frame).alias(f"__local_{n}") for n in names]
    )

    # One row per (key, bucket): the bucket's last (or first) non-null value of each expression.
    position = F.struct(*ordering)
    edge_by = F.max_by if forward else F.min_by
    summary = staged.filter(F.col(bucket) != WHOLE).groupBy(key, bucket).agg(
        *[
            edge_by(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), position)).alias(tmp[n])
            for n in names
        ]
    )
    if forward:
        across = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    else:
        across = Window.partitionBy(key).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        key,
        bucket,
        *[pick(tmp[n], ignorenulls=True).over(across).alias(f"__carry_{n}") for n in names],
    )
    if default is not None:
        defaults = {n: f"__default_{n}" for n in names if n in default.columns}
        default = default.select(key, *[F.col(n).alias(d) for n, d in defaults.items()])
        carry = carry.join(default, key, "left").select(
            key,
            bucket,
            *[
                F.coalesce(f"__carry_{n}", defaults[n]).alias(f"__carry_{n}")
                if n in defaults
                else F.col(f"__carry_{n}")
                for n in names
            ],
        ).unionByName(
            default.select(
                key,
                F.lit(WHOLE).alias(bucket),
                *[F.col(defaults[n]).alias(f"__carry_{n}") if n in defaults else F.lit(None).alias(f"__carry_{n}") for n in names],
            )
        )
    # A hash join leaves the rows in the order of the scan, so that the next one needn't sort them again.
    joined = local.join(carry.hint("shuffle_hash"), [key, bucket], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(f"__local_{n}", f"__carry_{n}").alias(n) for n in names],
    )
