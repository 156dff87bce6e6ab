"""The raw event log.

The log is stored as Parquet with the nested `event_data` payload. Only the columns a job uses
are read: Catalyst prunes nested fields down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.schemas import EVENT_DATA, PAYLOAD_FIELDS


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The event log table (ingest_seq, received_at, event_type, event_timestamp, event_data)."""
    return spark.read.parquet(path)


def flatten_events(log: DataFrame) -> DataFrame:
    """One flat row per log row: the payload fields become top-level columns.

    A null payload gives null fields, so such rows read as having no user.
    """
    payload = F.col("event_data")
    return log.select(
        "ingest_seq",
        "received_at",
        "event_type",
        "event_timestamp",
        *[payload.getField(f).cast(EVENT_DATA[f].dataType).alias(f) for f in PAYLOAD_FIELDS],
    )
