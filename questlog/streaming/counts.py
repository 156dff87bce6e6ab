"""Live per-day counts of distinct events and distinct players by event type.

Two state-store deduplications feed one aggregation: distinct (event_type, event_timestamp,
user_id) give the event count and distinct (date, event_type, user_id) the player count. Late
events update their own day; nothing is dropped. Each micro-batch emits the days it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.columns import utc_date
from questlog.sources.lines import parsed_lines
from questlog.streaming.io import latest_versions, read_batches, read_lines_stream, run_until_caught_up, write_batch

SCHEMA = "date date, event_type string, events long, users long"


def daily_count_changes(stream: DataFrame) -> DataFrame:
    events = parsed_lines(stream).withColumn("date", utc_date("event_timestamp"))
    distinct_events = events.dropDuplicates(["event_type", "event_timestamp", "user_id"]).select(
        "date", "event_type", F.lit(1).alias("e"), F.lit(0).alias("u")
    )
    distinct_players = events.dropDuplicates(["date", "event_type", "user_id"]).select(
        "date", "event_type", F.lit(0).alias("e"), F.lit(1).alias("u")
    )
    return (
        distinct_events.unionByName(distinct_players)
        .groupBy("date", "event_type")
        .agg(F.sum("e").cast("long").alias("events"), F.sum("u").cast("long").alias("users"))
    )


def start_daily_counts(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    changes = daily_count_changes(read_lines_stream(spark, lines_path, max_files_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, out_dir, batch_id)
    )
    return run_until_caught_up(writer, checkpoint)


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    rows = read_batches(spark, out_dir, _parse_datatype_string(SCHEMA))
    return latest_versions(rows, ["date", "event_type"])
