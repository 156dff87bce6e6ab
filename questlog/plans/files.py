"""How tables lie in files, so that a lookup by key opens few of them.

Sorted tables are cut into ranges of their key: files don't overlap, and each is sorted. Where two keys
are looked up, the rows are cut into a grid of ranges of both, stored in an order that keeps neighbours
in either direction together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog import storage

LEAST_SIDE = 8  # a lookup by either key then reads about an eighth of the rows
CELL = "cell"


def sort_into_files(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Cut rows into ranges of `keys`, one for each file that is written next, and sort each range."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def key_ranges(spark: SparkSession, path: str, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """The files of a stored table that hold rows: file_name, first and last of each key, row_count.

    `by` names partition columns of the table, in which files of the same name may lie.
    """
    stored = spark.read.parquet(path).select(*(by or []), *keys, F.col("_metadata.file_name").alias("file_name"))
    bounds = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("first", F.min), ("last", F.max))]
    return stored.groupBy(*(by or []), "file_name").agg(*bounds, F.count(F.lit(1)).alias("row_count"))


def _interleaved(a: Column, b: Column, bits: int) -> Column:
    """The bits of two numbers in turn: their place along a curve that keeps neighbours together."""
    out = F.lit(0).cast("long")
    for bit in range(bits):
        for number, shift in ((a, 2 * bit), (b, 2 * bit + 1)):
            out = out + F.shiftleft(F.shiftright(number.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")), shift)
    return out


def write_for_lookups(rows: DataFrame, path: str, user: str, date: str, rows_per_file: int = 2_000_000) -> None:
    """Store rows once so that looking up one user or one date both open a small share of the files.

    Users and dates are cut into the same number of ranges with about equally many rows. Each pair of
    ranges is stored by itself. The number grows with the rows, so that files keep their size.
    """
    per_date = rows.groupBy(date).agg(F.count(F.lit(1)).alias("n"))
    total = per_date.agg(F.sum("n")).first()[0] or 1
    side = LEAST_SIDE
    while total > rows_per_file * side * side:
        side *= 2
    # One row for each calendar day: little enough for one task, and to be broadcast.
    before = F.sum("n").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    days = per_date.select(date, F.floor(before * side / total).alias("date_range"))
    cut = (
        rows.repartitionByRange(side, user).withColumn("user_range", F.spark_partition_id())
        .join(F.broadcast(days), date)
        .withColumn(CELL, _interleaved(F.col("user_range"), F.col("date_range"), side.bit_length() - 1))
        .drop("user_range", "date_range")
    )
    storage.note_made(rows.sparkSession, path)
    (
        cut.repartitionByRange(side * side, CELL, user).sortWithinPartitions(CELL, user, date)
        .write.mode("overwrite").partitionBy(CELL).parquet(path)
    )


def lookup_files(spark: SparkSession, path: str, user: str, date: str) -> DataFrame:
    """The files of a table stored for lookups, with their ranges of users and dates."""
    files = key_ranges(spark, path, [user, date], [CELL])
    name = F.concat(F.lit(f"{CELL}="), F.col(CELL), F.lit("/"), F.col("file_name"))
    return files.withColumn("file_name", name).drop(CELL)
