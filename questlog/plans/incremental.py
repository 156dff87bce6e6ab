"""Loading new deliveries into the event log and merging them into the stored facts.

Every cleaning rule and per-player window depends only on that player's events, and the one
global input, the data's end day, is recomputed from the user-day table. So a merge recomputes
the user-day rows of the players that have new events (over their whole history), keeps every
other player's rows, and derives all tables from the merged user-day table.

A merge reads the published version of the warehouse and writes the next one beside it (see
`warehouse`); the load keeps its progress in a streaming checkpoint. A rerun or a restart after a
stop at any point therefore gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog import storage
from questlog.config import ensure_checkpoint_dir, store_bucketed
from questlog.operators.cleaning import Cleaning
from questlog.operators.facts import USER_DAY_SCHEMA
from questlog.plans import warehouse
from questlog.plans.telemetry import Telemetry
from questlog.rules import CORRECTED, Rules
from questlog.schemas import EVENT_LOG
from questlog.sources.events import read_event_log
from questlog.streaming.ingest import appended_event_log, start_ingest


class Deliveries:
    """Folders of one event log's delivered part: landed events, quarantine and progress."""

    def __init__(self, work_dir: str) -> None:
        self.events_dir = os.path.join(work_dir, "appended")
        self.quarantine_dir = os.path.join(work_dir, "quarantine")
        self.checkpoint = os.path.join(work_dir, "_progress", "ingest")


def load_event_log_lines(
    spark: SparkSession,
    base_log_path: str,
    lines_path: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land all delivered lines not loaded yet and return the whole event log after the load."""
    d = Deliveries(work_dir)
    start_ingest(spark, lines_path, d.events_dir, d.quarantine_dir, d.checkpoint, max_files_per_trigger)
    return combined_log(spark, base_log_path, work_dir)


def combined_log(spark: SparkSession, base_log_path: str, work_dir: str) -> DataFrame:
    base = read_event_log(spark, base_log_path).select(
        *[F.col(f.name).cast(f.dataType) for f in EVENT_LOG.fields]
    )
    return base.unionByName(appended_event_log(spark, Deliveries(work_dir).events_dir))


def events_of(log: DataFrame, players: DataFrame) -> DataFrame:
    """The log rows of some players (`user_id`).

    Their ids are hashed and the events not sorted, so that a very active player's need not fit in memory.
    """
    return log.join(players.hint("shuffle_hash"), log["event_data.user_id"] == players["user_id"], "left_semi")


def merge_deliveries(
    spark: SparkSession,
    target: str,
    log: DataFrame,
    new_events: DataFrame,
    rates: DataFrame,
    rules: Rules = CORRECTED,
    deliveries: int | None = None,
) -> None:
    """Merge the players of `new_events` into the warehouse at `target`, built from `log` before.

    With `deliveries`, the events must not have been merged before; if the published version has a
    cleaning funnel, the new one gets its own.
    """
    ensure_checkpoint_dir(spark)
    affected = (
        new_events.select(F.col("event_data.user_id").alias("user_id"))
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )
    history = events_of(log, affected)
    if deliveries is not None:  # read again for the funnel, which also counts rows without a player
        history = history.unionByName(new_events.where(F.col("event_data.user_id").isNull())).checkpoint()
    telemetry = Telemetry(spark, history, rates, rules)
    recomputed = telemetry.user_days_once
    version = warehouse.published_version(spark, target)
    days_path = os.path.join(warehouse.current_path(spark, target), warehouse.INTERNAL_USER_DAY)
    stored = spark.read.schema(USER_DAY_SCHEMA).parquet(days_path)
    new_days = stored.join(affected, "user_id", "left_anti").unionByName(recomputed.select(*stored.columns))
    tasks = telemetry.cleaning.tasks
    new_days = store_bucketed(new_days.repartition(tasks, "user_id"), ["user_id"], tasks)
    funnel = None
    recorded = os.path.join(warehouse.current_path(spark, target), warehouse.FUNNEL)
    if deliveries is not None and storage.exists(spark, recorded):
        funnel = _later_funnel(spark.read.parquet(recorded), telemetry.cleaning, new_events)
    warehouse.write_version(spark, target, version + 1, new_days, rules, deliveries, funnel=funnel)


def _later_funnel(recorded: DataFrame, cleaning: Cleaning, new_events: DataFrame) -> DataFrame:
    """The funnel of the whole log after new events, from the one before and their players' history.

    The rules look at each player alone, so all other players' rows pass the same stages as before.
    """
    after = warehouse.log_funnel(cleaning)
    earlier = cleaning.log.join(new_events.select("ingest_seq").hint("shuffle_hash"), "ingest_seq", "left_anti")
    before = warehouse.log_funnel(Cleaning(earlier, cleaning.rules, materialize=True))
    changed = before.select("seq", "stage", (-F.col("rows")).alias("rows"), F.lit(None).alias("last_ingest_seq"))
    return (
        recorded.unionByName(after).unionByName(changed).groupBy("seq", "stage")
        .agg(F.sum("rows").alias("rows"), F.max("last_ingest_seq").alias("last_ingest_seq"))
    )


def build_then_merge(
    spark: SparkSession,
    base_log_path: str,
    rates: DataFrame,
    lines_path: str,
    work_dir: str,
    rules: Rules = CORRECTED,
) -> str:
    """Build the warehouse from the stored log, load the deliveries and merge them in."""
    target = os.path.join(work_dir, "warehouse")
    if not warehouse.is_built(spark, target):
        base = Telemetry(spark, read_event_log(spark, base_log_path), rates, rules)
        warehouse.build_warehouse(spark, base, target)
    log = load_event_log_lines(spark, base_log_path, lines_path, work_dir)
    new_events = appended_event_log(spark, Deliveries(work_dir).events_dir)
    merge_deliveries(spark, target, log, new_events, rates, rules)
    return target


def nightly_update(
    spark: SparkSession,
    base_log_path: str,
    rates: DataFrame,
    lines_path: str,
    work_dir: str,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Take in the deliveries that have arrived, update all stored tables and report the changes.

    The report is stored with the version it describes. A run that stopped after publishing finds
    its deliveries taken in already and returns the stored report; a later run looks only at players of
    the batches landed since. After a reset the tables are built
    from the whole log, with the deliveries taken in before.
    """
    target = os.path.join(work_dir, "warehouse")
    if not warehouse.published_version(spark, target):
        base = Telemetry(spark, read_event_log(spark, base_log_path), rates, rules)
        warehouse.build_warehouse(spark, base, target, record_funnel=True)
    log = load_event_log_lines(spark, base_log_path, lines_path, work_dir)
    events_dir = Deliveries(work_dir).events_dir
    landed = len([n for n in storage.names_in(spark, events_dir) if n.startswith("batch=")])
    stored = os.path.join(warehouse.current_path(spark, target), warehouse.CHANGES)
    known = spark.read.parquet(stored).first()["deliveries"] if storage.exists(spark, stored) else 0
    if not warehouse.is_built(spark, target):
        ensure_checkpoint_dir(spark)
        telemetry = Telemetry(spark, log, rates, rules)
        days = telemetry.user_days_once.checkpoint(eager=True)
        version = warehouse.published_version(spark, target) + 1
        funnel = warehouse.log_funnel(telemetry.cleaning)
        warehouse.write_version(spark, target, version, days, rules, landed, funnel=funnel)
    elif known != landed or not storage.exists(spark, stored):
        new_events = appended_event_log(spark, events_dir, since=known)
        merge_deliveries(spark, target, log, new_events, rates, rules, deliveries=landed)
    path = os.path.join(warehouse.current_path(spark, target), warehouse.CHANGES)
    return spark.read.parquet(path).drop("deliveries")
