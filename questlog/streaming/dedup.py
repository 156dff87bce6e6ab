"""Drop resent events from the live stream.

A streaming aggregation keyed by (event_type, event_timestamp, user_id) keeps, in the state
store, the smallest record offset and the number of copies; each micro-batch emits the keys it
changed. Copies may arrive arbitrarily late, so no watermark evicts keys: the state grows with
the number of distinct events (use the RocksDB state store provider at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.sources.lines import parsed_lines
from questlog.streaming.io import latest_versions, read_batches, read_lines_stream, run_until_caught_up, write_batch

KEY = ["event_type", "event_timestamp", "user_id"]
SCHEMA = "event_type string, event_timestamp long, user_id string, record_offset long, copies long"


def dedup_changes(stream: DataFrame) -> DataFrame:
    return parsed_lines(stream).groupBy(*KEY).agg(
        F.min("record_offset").alias("record_offset"), F.count(F.lit(1)).alias("copies")
    )


def start_dedup(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    changes = dedup_changes(read_lines_stream(spark, lines_path, max_files_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, out_dir, batch_id)
    )
    return run_until_caught_up(writer, checkpoint)


def deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: one row per distinct event with its first offset and copies."""
    from pyspark.sql.types import _parse_datatype_string

    rows = read_batches(spark, out_dir, _parse_datatype_string(SCHEMA))
    return latest_versions(rows, KEY).select(
        "record_offset", "event_type", "event_timestamp", "user_id", "copies"
    )
