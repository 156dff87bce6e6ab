"""Land delivered lines: parse each micro-batch, append the events to the event log and the
unusable lines, with reasons, to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.schemas import EVENT_LOG
from questlog.sources.lines import PARSED_COLUMNS, parse_log_lines, to_event_log
from questlog.streaming.io import (
    BATCH_COLUMN,
    read_batches,
    read_lines_stream,
    run_until_caught_up,
    write_batch,
)

PARSED_SCHEMA = (
    "record_offset long, log_file string, received_at timestamp, event_type string, "
    "event_timestamp long, user_id string, country string, name string, device_os string, "
    "marketing_campaign string, transaction_amount double, transaction_currency string"
)
QUARANTINE_SCHEMA = "record_offset long, log_file string, reason string, line string"


def ingest_batch(batch: DataFrame, batch_id: int, events_dir: str, quarantine_dir: str) -> None:
    parsed = parse_log_lines(batch).persist()
    try:
        good = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
        write_batch(good, events_dir, batch_id)
        bad = parsed.filter(F.col("reason").isNotNull()).select(
            "record_offset", "log_file", "reason", "line"
        )
        write_batch(bad, quarantine_dir, batch_id)
    finally:
        parsed.unpersist()


def start_ingest(
    spark: SparkSession,
    lines_path: str,
    events_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Parse and land every delivered line that is available now; resumable from `checkpoint`."""
    stream = read_lines_stream(spark, lines_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, events_dir, quarantine_dir)
    )
    return run_until_caught_up(writer, checkpoint)


def ingested_events(spark: SparkSession, events_dir: str, since: int = 0) -> DataFrame:
    """The events landed from batch `since` on, flattened, one row per usable line."""
    rows = read_batches(spark, events_dir, _schema(PARSED_SCHEMA))
    return rows.where(F.col(BATCH_COLUMN) >= since).drop(BATCH_COLUMN)


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_batches(spark, quarantine_dir, _schema(QUARANTINE_SCHEMA)).drop(BATCH_COLUMN)


def appended_event_log(spark: SparkSession, events_dir: str, since: int = 0) -> DataFrame:
    """The events landed from batch `since` on in the event-log layout (ingest_seq = record_offset)."""
    return to_event_log(ingested_events(spark, events_dir, since)).select(
        *[F.col(f.name).cast(f.dataType) for f in EVENT_LOG.fields]
    )


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)
