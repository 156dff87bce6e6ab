"""Raw log files: one JSON object a line, in files that may be cut anywhere for reading.

The order of the log is the order of the files by name and of the lines within each. Spark reads a
large file in blocks and says only where each block starts, so line numbers come in two steps: rows are
counted within their block, and the lines of all earlier blocks of the file are added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.schemas import PAYLOAD_FIELDS
from questlog.sources.lines import parse_log_lines

EVENT_KEY = ["event_type", "event_timestamp", "user_id"]


def path_below(folder: str) -> Callable[[Column], Column]:
    """How to name a log file by its path below `folder`."""
    top = f"{folder.rstrip('/')}/"
    return lambda path: F.substring_index(path, top, -1)


def read_raw_lines(
    spark: SparkSession, folder: str, name_of: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Every line of the files below `folder`, parsed: log_file, line_number, reason, line, fields.

    Lines end with a line feed and are numbered from 1, empty and unusable ones included. `reason` says
    why a line is no usable event, and `line` is kept only for those. `name_of` turns a file's path into
    its log_file. The files are read once; the parsed lines are checkpointed, so that numbering sees the
    same blocks as the rows.
    """
    ensure_checkpoint_dir(spark)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = files.select(
        F.monotonically_increasing_id().alias("record_offset"),
        F.struct(
            (name_of or path_below(folder))(path).alias("log_file"),
            F.col("_metadata.file_block_start").alias("start"),
        ).alias("block"),
        F.col("value").alias("line"),
    )
    parsed = parse_log_lines(
        lines.select(
            "record_offset", F.col("block").alias("log_file"), F.lit(None).cast("timestamp").alias("received_at"), "line"
        )
    )
    parsed = parsed.select(
        F.col("log_file.log_file").alias("log_file"),
        F.col("log_file.start").alias("start"),
        F.col("record_offset").alias("row"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "event_type",
        "event_timestamp",
        *PAYLOAD_FIELDS,
    ).checkpoint()
    earlier = Window.partitionBy("log_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parsed.groupBy("log_file", "start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select(
        "log_file", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    # One row for each block: adaptive execution broadcasts them if they are few.
    return parsed.join(blocks, ["log_file", "start"]).select(
        "log_file",
        (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_number"),
        "reason",
        "line",
        "event_type",
        "event_timestamp",
        *PAYLOAD_FIELDS,
    )


def unusable_lines(lines: DataFrame) -> DataFrame:
    """The lines set aside: log_file, line_number, reason, line."""
    return lines.where("reason is not null").select("log_file", "line_number", "reason", "line")


def first_copies(lines: DataFrame) -> DataFrame:
    """The usable events, of those equal in type, time and player only the first in log order."""
    place = ["log_file", "line_number"]
    rest = [f for f in PAYLOAD_FIELDS if f != "user_id"]
    first = lines.where("reason is null").groupBy(*EVENT_KEY).agg(F.min(F.struct(*place, *rest)).alias("first"))
    return first.select("first.*", *EVENT_KEY).select(*place, *EVENT_KEY, *rest)
