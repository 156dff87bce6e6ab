"""Remove the identity of players who have not been seen for a while.

Their events stay, so that statistics by country don't change, but under a pseudonym and without a
name. A pseudonym is a keyed hash of the old id. The key is drawn for each run, passed to the tasks
inside the function they run, and never stored, so no table links old ids to pseudonyms and nobody can
compute them again. The log and the tables that follow from it are published together: a run that stops
before that starts afresh with a new key, and a finished one is not repeated.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog import storage
from questlog.plans import warehouse
from questlog.plans.telemetry import Telemetry
from questlog.schemas import EVENT_DATA, PAYLOAD_FIELDS

LOG = "event_log"
DONE = "_anonymised"
TABLES = ("gamer", "user_level_stat")


def lapsed_players(log: DataFrame, days: int) -> DataFrame:
    """Ids of the players whose last event was received at least `days` days before the log's last."""
    last = log.groupBy(F.col("event_data.user_id").alias("user_id")).agg(F.max("received_at").alias("last"))
    end = log.agg(F.max("received_at").alias("end"))  # one row
    return (
        last.crossJoin(F.broadcast(end))
        .where(F.col("user_id").isNotNull() & (F.unix_micros("end") - F.unix_micros("last") >= days * 86_400_000_000))
        .select("user_id")
    )


def with_pseudonyms(players: DataFrame, key: bytes) -> DataFrame:
    """Add a `pseudonym` to each user_id: 128 bits of a hash that depends on `key`."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            names = [hmac.new(key, i.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32] for i in ids]
            yield batch.append_column("pseudonym", pa.array([f"anonymous-{n}" for n in names], pa.string()))

    return players.mapInArrow(run, "user_id string, pseudonym string")


def without_identity(log: DataFrame, days: int, key: bytes) -> DataFrame:
    """The log with `anonymised`; on rows of lapsed players user_id is a pseudonym and name is null."""
    known = with_pseudonyms(lapsed_players(log, days), key).withColumnRenamed("user_id", "_lapsed")
    joined = log.join(known, log["event_data.user_id"] == F.col("_lapsed"), "left")
    gone = F.col("pseudonym").isNotNull()
    fields = {f: F.col("event_data").getField(f).cast(EVENT_DATA[f].dataType) for f in PAYLOAD_FIELDS}
    fields["user_id"] = F.coalesce("pseudonym", fields["user_id"])
    fields["name"] = F.when(~gone, fields["name"])
    payload = F.struct(*[value.alias(name) for name, value in fields.items()])
    return joined.select(
        "ingest_seq", "received_at", "event_type", "event_timestamp",
        F.when(F.col("event_data").isNotNull(), payload).alias("event_data"),
        gone.alias("anonymised"),
    )


def anonymise_lapsed_players(spark: SparkSession, log: DataFrame, target: str, days: int = 30) -> DataFrame:
    """Write the log without lapsed players' identity, and `gamer` and `user_level_stat` from it.

    Returns the written log, flat, with `anonymised`. Everything derived is computed from the written
    log, so no intermediate copy holds an old id. The given log itself is its owner's to delete.
    """
    if not storage.exists(spark, f"{target}/{DONE}"):
        warehouse.write_table(without_identity(log, days, secrets.token_bytes(32)), f"{target}/{LOG}")
        stored = spark.read.parquet(f"{target}/{LOG}")
        tables = warehouse.tables_from_days(Telemetry(spark, stored).user_days_once.checkpoint())
        for name in TABLES:
            warehouse.write_sorted(tables[name], target, name)
        storage.put_marker(spark, f"{target}/{DONE}")
    stored = spark.read.parquet(f"{target}/{LOG}")
    return stored.select(
        "ingest_seq", "received_at", "event_type", "event_timestamp", "anonymised",
        *[F.col("event_data").getField(f).alias(f) for f in PAYLOAD_FIELDS],
    )
