"""Live logins per country and UTC day, with a lateness limit.

Event time is the client's event_timestamp. A login received more than `lateness` after it
happened is ignored, whichever micro-batch it lands in. So is one that claims to happen well after
its receipt: a single client whose clock runs ahead would otherwise move the watermark and shut out
everybody else. Copies of a login are dropped with state that the watermark clears.

The country comes from the player table and, for players who register while the stream runs, from
their landed registrations. Each batch writes its own counts, which add up to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.columns import utc_date
from questlog.rules import CORRECTED, LOGIN, REGISTRATION, Rules
from questlog.sources.lines import parsed_lines
from questlog.streaming.io import (
    BATCH_COLUMN,
    read_batches,
    read_lines_stream,
    run_until_caught_up,
    write_batch,
)

COUNTS_SCHEMA = "country string, date date, logins long"
PLAYERS_SCHEMA = "user_id string, country string, date date, record_offset long"
CLOCK_AHEAD = "10 minutes"


def _ddl(text: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(text)


def timely_events(stream: DataFrame, lateness: str) -> DataFrame:
    """Logins and registrations of the stream without copies and without impossible times."""
    received, happened = F.col("received_at"), F.col("event_time")
    return (
        parsed_lines(stream)
        .filter(F.col("event_type").isin(LOGIN, REGISTRATION))
        .withColumn("date", utc_date("event_timestamp"))
        .filter(F.col("date").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("event_timestamp"))
        .filter(happened <= received + F.expr(f"INTERVAL {CLOCK_AHEAD}"))
        .filter((F.col("event_type") == REGISTRATION) | (received <= happened + F.expr(f"INTERVAL {lateness}")))
        .withWatermark("event_time", lateness)
        .dropDuplicates(["event_type", "user_id", "event_time"])
    )


def count_batch(
    batch: DataFrame, batch_id: int, gamer: DataFrame, dirs: dict[str, str], rules: Rules
) -> None:
    """Land the batch's registrations, then count its logins by country and day."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        joined_now = batch.filter(
            (F.col("event_type") == REGISTRATION)
            & F.col("device_os").isin(list(rules.device_os))
            & (F.length("country") == 2)
        )
        write_batch(joined_now.select("user_id", "country", "date", "record_offset"), dirs["players"], batch_id)
        landed = read_batches(spark, dirs["players"], _ddl(PLAYERS_SCHEMA)).filter(
            F.col(BATCH_COLUMN) <= batch_id
        )
        first = landed.groupBy("user_id").agg(
            F.min_by("country", F.struct("date", "record_offset")).alias("country")
        )
        known = gamer.select("user_id", "country")
        players = known.unionByName(first.join(known, "user_id", "left_anti"))
        logins = batch.filter(F.col("event_type") == LOGIN).groupBy("user_id", "date").count()
        counts = logins.join(players, "user_id").groupBy("country", "date").agg(F.sum("count").alias("logins"))
        write_batch(counts, dirs["counts"], batch_id)
    finally:
        batch.unpersist()


def _dirs(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("players", "counts")}


def start_country_logins(
    spark: SparkSession,
    lines_path: str,
    gamer: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
    rules: Rules = CORRECTED,
):
    events = timely_events(read_lines_stream(spark, lines_path, max_files_per_trigger), lateness)
    writer = events.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: count_batch(df, batch_id, gamer, _dirs(out_dir), rules)
    )
    return run_until_caught_up(writer, checkpoint)


def country_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, _dirs(out_dir)["counts"], _ddl(COUNTS_SCHEMA))
    return rows.groupBy("country", "date").agg(F.sum("logins").alias("logins"))
