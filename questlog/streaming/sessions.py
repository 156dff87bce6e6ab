"""Time sessions as logouts stream in, using each player's stored history.

The history is kept in buckets of players. Each micro-batch adds its events to their buckets and times
the sessions of its players again from these buckets, so a late event that changes a logout's
predecessor changes that logout's seconds, and the rest of the log is not read. A batch that runs again
after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog import storage
from questlog.plans.history import PlayerHistory
from questlog.plans.telemetry import Telemetry
from questlog.rules import CORRECTED, Rules
from questlog.sources.lines import parse_log_lines, to_event_log
from questlog.streaming.io import BATCH_COLUMN, read_batches, read_lines_stream, run_until_caught_up, write_batch

SCHEMA = "ingest_seq long, user_id string, date date, seconds long"
TOUCHED_SCHEMA = "user_id string"
STORED = 0  # the batch of the history that holds the log from before the stream


def _ddl(text: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(text)


def session_close_batch(
    batch: DataFrame, batch_id: int, history: PlayerHistory, dirs: dict[str, str], rules: Rules
) -> None:
    number = STORED + 1 + batch_id
    new = to_event_log(parse_log_lines(batch).filter(F.col("reason").isNull()))
    players, buckets = history.append(new, number)
    write_batch(players.select("user_id"), dirs["touched"], batch_id)
    log = history.events(buckets, number)
    log = log.join(players, log["event_data.user_id"] == players["user_id"], "left_semi")
    durations = Telemetry(batch.sparkSession, log, None, rules).session_durations
    delivered = history.events(buckets, number, since=STORED + 1).select("ingest_seq")
    write_batch(durations.join(delivered, "ingest_seq", "left_semi"), dirs["out"], batch_id)


def start_session_close(
    spark: SparkSession,
    lines_path: str,
    base_log: DataFrame,
    dirs: dict[str, str],
    checkpoint: str,
    rules: Rules = CORRECTED,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
):
    """`dirs` names the folders `events` (the bucketed history), `touched` and `out`.

    The stored log is cut into buckets when the stream starts for the first time.
    """
    history = PlayerHistory(spark, dirs["events"], rules=rules, buckets=buckets)
    if not storage.exists(spark, f"{dirs['events']}/_stored"):
        history.append(base_log, STORED)
        storage.put_marker(spark, f"{dirs['events']}/_stored")
    stream = read_lines_stream(spark, lines_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: session_close_batch(df, batch_id, history, dirs, rules)
    )
    return run_until_caught_up(writer, checkpoint)


def closed_sessions(spark: SparkSession, dirs: dict[str, str]) -> DataFrame:
    """Current result: each player's rows from the latest batch that touched the player."""
    touched = read_batches(spark, dirs["touched"], _ddl(TOUCHED_SCHEMA))
    latest = touched.groupBy("user_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = read_batches(spark, dirs["out"], _ddl(SCHEMA))
    return rows.join(latest, ["user_id", BATCH_COLUMN], "left_semi").select(
        "ingest_seq", "user_id", "date", "seconds"
    )
