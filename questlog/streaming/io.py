"""File-stream source of delivered lines and the per-batch folder sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from questlog import storage
from questlog.schemas import LOG_LINES

BATCH_COLUMN = "batch"


def read_lines_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered lines as a stream. `path` is a folder of Parquet files, or one file."""
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites its own folder."""
    storage.note_made(df.sparkSession, root)
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under `root` with their batch number (empty if none was written)."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    return spark.read.schema(schema).parquet(root).withColumn(
        BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")
    )


def latest_versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (rows carry the `batch` column)."""
    values = [c for c in rows.columns if c not in key and c != BATCH_COLUMN]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now (in as many batches as the source allows), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
