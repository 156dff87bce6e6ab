"""Cleaning of the raw event log.

Stages, in order (the order matters):

0. set aside rows without a payload, user_id, event_type or event_timestamp, or with a time that
   no date can hold (a client that counts in nanoseconds);
1. deduplicate: of rows equal in (event_type, event_timestamp, user_id) keep the first in the log;
2. validate values: registrations need an accepted device_os, purchases an accepted amount and
   currency;
3. keep one registration per player: the earliest by UTC day, then the first in the log;
4. drop a player's events dated before that registration's day;
5. walk each player's timeline in (event_timestamp, ingest_seq) order and drop repeated types
   (purchases exempt), purchases outside a login session and logouts straight after registering;
6. keep players whose registration country has exactly two characters.

Each stage labels the rows it removes, so the surviving events, the per-stage funnel and the
per-row rejection audit all come from one plan.

Scale: the log is shuffled once, by player. A very active account is split into (user, day) buckets,
so that it spreads over many tasks. Copies of an event share its bucket, so deduplication and the
sequence rules (see `timeline`) both run inside buckets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.config import ensure_checkpoint_dir, store_bucketed
from questlog.functions.columns import FIRST_SECOND, LAST_SECOND, utc_date, utc_hour_bucket
from questlog.operators.timeline import WHOLE, by_bucket, previous_non_null
from questlog.rules import (
    BOUNDARY_TYPES,
    CORRECTED,
    LOGIN,
    LOGOUT,
    REGISTRATION,
    TRANSACTION,
    Rules,
)
from questlog.schemas import CLEAN_COLUMNS
from questlog.sources.events import flatten_events, read_event_log

TIMELINE_ORDER = ["event_timestamp", "ingest_seq"]
BUCKET = "_bucket"
# Players are counted in this many groups by hash; those of a group are split together.
PLAYER_GROUPS = 65_536
ROWS_PER_TASK = 500_000

# Rejection rules in the order the stages apply them, with the funnel stage each one ends.
REJECTION_RULES = (
    ("incomplete", 2),
    ("duplicate", 3),
    ("bad_device_os", 4),
    ("bad_transaction", 4),
    ("extra_registration", 5),
    ("before_registration", 6),
    ("repeated_type", 7),
    ("out_of_session", 8),
    ("orphan_logout", 9),
    ("bad_country", 10),
)
FUNNEL_STAGES = (
    (1, "input"),
    (2, "complete"),
    (3, "dedup"),
    (4, "valid_values"),
    (5, "first_registration"),
    (6, "after_registration"),
    (7, "repeats"),
    (8, "in_session"),
    (9, "orphan_logouts"),
    (10, "country"),
)


def _is(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def quarantine_reason() -> Column:
    """Why a log row cannot be attributed, first that applies; null for a complete row."""
    return (
        F.when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("event_type").isNull(), "missing_event_type")
        .when(F.col("event_timestamp").isNull(), "missing_event_timestamp")
        .when(
            ~F.col("event_timestamp").between(FIRST_SECOND, LAST_SECOND),
            "impossible_event_timestamp",
        )
    )


def _previous_user_last_type(step4: DataFrame) -> DataFrame:
    """For each player, the type of the last event of the player before it in user_id order.

    Players are cut into ranges of about equal size in that order. The lag runs inside ranges, and
    the first player of a range takes the last type of the nearest earlier range.
    """
    spark = step4.sparkSession
    ensure_checkpoint_dir(spark)
    per_user = step4.groupBy("user_id").agg(
        F.max_by("event_type", F.struct(*TIMELINE_ORDER)).alias("last_type")
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so that both uses below see the same ranges.
    per_user = (
        per_user.repartitionByRange(ranges, "user_id")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    within = per_user.select(
        "user_id",
        "_range",
        F.lag("last_type").over(Window.partitionBy("_range").orderBy("user_id")).alias("_lag"),
    )
    ends = per_user.groupBy("_range").agg(F.max_by("last_type", "user_id").alias("_last"))
    # One row per range.
    earlier = ends.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_from_before"))
    return within.join(F.broadcast(earlier), "_range", "left").select(
        "user_id", F.coalesce("_lag", "_from_before").alias("prev_type")
    )


@dataclass
class Cleaning:
    """The cleaning stages over one event log, built lazily as DataFrames."""

    log: DataFrame
    rules: Rules = CORRECTED
    # Store the deduplicated, bucketed rows once, so that the registration lookup and the
    # timeline scans read them back instead of each re-reading and re-deduplicating the log.
    materialize: bool = False

    @cached_property
    def flat(self) -> DataFrame:
        return flatten_events(self.log)

    @cached_property
    def quarantined(self) -> DataFrame:
        """Rows set aside before cleaning: ingest_seq, reason."""
        return self.flat.select("ingest_seq", quarantine_reason().alias("reason")).filter(
            F.col("reason").isNotNull()
        )

    @cached_property
    def complete(self) -> DataFrame:
        return self.flat.filter(quarantine_reason().isNull()).withColumn(
            "date", utc_date("event_timestamp")
        )

    @staticmethod
    def _player_group() -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(PLAYER_GROUPS)).cast("int")

    @cached_property
    def _counted(self) -> tuple[int, list[int]]:
        """The number of log rows with a player, and the groups of players that have very many."""
        counts = self.flat.groupBy(self._player_group().alias("group")).agg(F.count("user_id").alias("n"))
        busy = F.collect_list(F.when(F.col("n") > self.rules.split_above, F.col("group")))
        rows, groups = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), busy).first()
        return rows, groups

    @property
    def tasks(self) -> int:
        """Tasks, and buckets of stored tables, for the events: more for a larger log, so that each sorts in memory."""
        least = int(self.log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return max(least, -(-self._counted[0] // ROWS_PER_TASK))

    def _bucket(self) -> Column:
        """The time bucket of an event whose player has very many rows, else `WHOLE`."""
        _, busy = self._counted
        slice_of_time = utc_hour_bucket("event_timestamp", self.rules.bucket_seconds)
        # No group is -1. It keeps the bucket a column where nobody is split; a constant would cost a shuffle.
        return F.when(self._player_group().isin([-1, *busy]), slice_of_time).otherwise(F.lit(WHOLE))

    @cached_property
    def deduped(self) -> DataFrame:
        """Stage 1: the first copy in the log of each (event_type, event_timestamp, user_id).

        Hash-partitioned by (user, bucket). This is the only shuffle of whole event rows: the
        registration lookup and the timeline scans reuse it (a stored table keeps it).
        """
        first = F.min(
            F.struct(
                "ingest_seq",
                "received_at",
                "country",
                "name",
                "device_os",
                "marketing_campaign",
                "transaction_amount",
                "transaction_currency",
            )
        )
        # As many tasks as the stored table has buckets: with fewer, each would sort more than fits in memory.
        parts = [self.tasks] if self.materialize else []
        rows = self.complete.withColumn(BUCKET, self._bucket()).repartition(*parts, "user_id", BUCKET)
        grouped = rows.groupBy("user_id", BUCKET, "event_type", "event_timestamp").agg(
            first.alias("_first"), F.count(F.lit(1)).alias("copies")
        )
        return grouped.select(
            F.col("_first.ingest_seq").alias("ingest_seq"),
            "event_type",
            "event_timestamp",
            "user_id",
            BUCKET,
            utc_date("event_timestamp").alias("date"),
            *[
                F.col(f"_first.{c}").alias(c)
                for c in (
                    "received_at",
                    "country",
                    "name",
                    "device_os",
                    "marketing_campaign",
                    "transaction_amount",
                    "transaction_currency",
                )
            ],
            "copies",
        )

    @cached_property
    def value_checked(self) -> DataFrame:
        """Stage 2 labels: bad_device_os, bad_transaction or null."""
        return self.deduped.withColumn("rule", self._value_rule())

    def _value_rule(self) -> Column:
        r = self.rules
        os_ok = F.coalesce(F.col("device_os").isin(list(r.device_os)), F.lit(False))
        tx_ok = F.coalesce(
            F.col("transaction_amount").isin(list(r.amounts))
            & F.col("transaction_currency").isin(list(r.currencies)),
            F.lit(False),
        )
        return F.when(_is(REGISTRATION) & ~os_ok, "bad_device_os").when(
            _is(TRANSACTION) & ~tx_ok, "bad_transaction"
        )

    @cached_property
    def first_registration(self) -> DataFrame:
        """Stage 3: per player, the registration with the earliest day, then log position.

        Read from the bucketed rows, so that a materialized cleaning scans the log only once.
        """
        return self._kept_registrations(self.valid_bucketed)

    @cached_property
    def registrations_only(self) -> Cleaning:
        """The same cleaning over the log's registrations, for jobs that need nothing else.

        The event type is part of what makes two rows copies, so other rows change nothing here.
        """
        return Cleaning(self.log.filter(_is(REGISTRATION)), self.rules)

    @staticmethod
    def _kept_registrations(rows: DataFrame) -> DataFrame:
        regs = rows.filter(_is(REGISTRATION))
        picked = regs.groupBy("user_id").agg(
            F.min(
                F.struct(
                    "date",
                    "ingest_seq",
                    "country",
                    "name",
                    "device_os",
                    "marketing_campaign",
                )
            ).alias("_r"),
            F.count(F.lit(1)).alias("registrations"),
        )
        return picked.select(
            "user_id",
            F.col("_r.ingest_seq").alias("ingest_seq"),
            F.col("_r.date").alias("reg_date"),
            F.col("_r.country").alias("country"),
            F.col("_r.name").alias("name"),
            F.col("_r.device_os").alias("device_os"),
            F.col("_r.marketing_campaign").alias("marketing_campaign"),
            "registrations",
        )

    @cached_property
    def valid_bucketed(self) -> DataFrame:
        """Stage-2 rows, hash-partitioned by (user, bucket)."""
        return self._checked_bucketed.filter(F.col("rule").isNull()).drop("rule")

    @cached_property
    def _checked_bucketed(self) -> DataFrame:
        """The deduplicated events with their stage-2 labels, stored once for the events and the audits."""
        return self._stored(self.value_checked)

    def under(self, rules: Rules) -> Cleaning:
        """The same log under rules that accept the same values. Both read the events stored once."""
        other = replace(self, rules=rules)
        other._checked_bucketed = self._checked_bucketed
        other._counted = self._counted
        return other

    def _stored(self, rows: DataFrame) -> DataFrame:
        return store_bucketed(rows, ["user_id", BUCKET], self.tasks) if self.materialize else rows

    @cached_property
    def registration_checked(self) -> DataFrame:
        """Stages 3 and 4 labels: extra_registration, before_registration or null.

        The kept registration travels with every row of its player; players without one keep
        null registration columns (they are removed at stage 6). It is attached by (user, bucket),
        so the event rows stay where they are and a player with a huge history is spread over its
        buckets rather than sent to one join partition.
        """
        rows = self._with_registration(self.valid_bucketed, self.first_registration)
        return rows.withColumn("rule", self._registration_rule())

    @staticmethod
    def _with_registration(rows: DataFrame, registrations: DataFrame) -> DataFrame:
        kept = registrations.select(
            "user_id",
            F.col("ingest_seq").alias("reg_seq"),
            "reg_date",
            F.col("country").alias("reg_country"),
            F.col("name").alias("reg_name"),
        )
        return rows.join(by_bucket(kept, rows, "user_id", BUCKET), ["user_id", BUCKET], "left")

    @staticmethod
    def _registration_rule() -> Column:
        extra = _is(REGISTRATION) & (F.col("ingest_seq") != F.col("reg_seq"))
        return F.when(extra, "extra_registration").when(
            F.col("date") < F.col("reg_date"), "before_registration"
        )

    @cached_property
    def registered(self) -> DataFrame:
        """Rows left after stage 4, still partitioned by (user, bucket) for the timeline."""
        return self.registration_checked.filter(F.col("rule").isNull()).drop("rule")

    @cached_property
    def with_previous(self) -> DataFrame:
        """Stage-4 rows with prev_type and prev_boundary over the player's timeline."""
        default = None if self.rules.lag_per_user else _previous_user_last_type(self.registered)
        return previous_non_null(
            self.registered, "user_id", BUCKET, TIMELINE_ORDER, self._previous_values(), default
        )

    @staticmethod
    def _previous_values() -> dict[str, Column]:
        return {
            "prev_type": F.col("event_type"),
            "prev_boundary": F.when(F.col("event_type").isin(*BOUNDARY_TYPES), F.col("event_type")),
        }

    @cached_property
    def sequence_checked(self) -> DataFrame:
        """Stage 5 labels: repeated_type, out_of_session, orphan_logout or null."""
        return self.with_previous.withColumn("rule", self._sequence_rule())

    def _sequence_rule(self) -> Column:
        prev_type = F.col("prev_type")
        repeated = ~_is(TRANSACTION) & F.coalesce(F.col("event_type") == prev_type, F.lit(False))
        in_session = F.coalesce(F.col("prev_boundary") == F.lit(LOGIN), F.lit(False))
        out_of_session = _is(TRANSACTION) & ~in_session if self.rules.require_session else F.lit(False)
        orphan = _is(LOGOUT) & F.coalesce(prev_type == F.lit(REGISTRATION), F.lit(False))
        return (
            F.when(repeated, "repeated_type")
            .when(out_of_session, "out_of_session")
            .when(orphan, "orphan_logout")
        )

    @cached_property
    def sequenced(self) -> DataFrame:
        return self.sequence_checked.filter(F.col("rule").isNull()).drop("rule")

    @cached_property
    def country_checked(self) -> DataFrame:
        """Stage 6 labels: bad_country for players without a two-character registration country.

        Under the legacy rules a player's registration can itself be dropped at stage 5 (as a
        repeat of the previous player's last event); such a player has no country at all.
        """
        ok = F.coalesce(F.length("reg_country") == 2, F.lit(False))
        if self.rules.lag_per_user:
            return self.sequenced.withColumn("rule", F.when(~ok, "bad_country"))
        # The sequence rules have left the rows in the order of this window.
        lost = _is(REGISTRATION) & F.col("rule").isNotNull()
        in_bucket = F.max(lost).over(Window.partitionBy("user_id", BUCKET))
        rows = self.sequence_checked.withColumn("_lost", in_bucket).filter(F.col("rule").isNull())
        # Players split into buckets are few, and each has one registration left.
        split = self.sequence_checked.filter((F.col(BUCKET) != WHOLE) & lost)
        split = split.select("user_id", F.lit(True).alias("_lost_elsewhere"))
        ok = ok & ~F.col("_lost") & F.col("_lost_elsewhere").isNull()
        rows = rows.join(F.broadcast(split), "user_id", "left").withColumn("rule", F.when(~ok, "bad_country"))
        return rows.drop("_lost", "_lost_elsewhere")

    @cached_property
    def clean_bucketed(self) -> DataFrame:
        """Surviving events with their receipt and bucket, still partitioned by (user, bucket)."""
        rows = self.country_checked.filter(F.col("rule").isNull())
        return rows.select(
            *[
                F.col("reg_country").alias("country")
                if c == "country"
                else F.col("reg_name").alias("name")
                if c == "name"
                else F.col(c)
                for c in CLEAN_COLUMNS
            ],
            "received_at",
            BUCKET,
        )

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_bucketed.select(*CLEAN_COLUMNS)

    @cached_property
    def clean_registrations(self) -> DataFrame:
        """The registrations among the cleaned events, one for each player.

        Where events are compared within each player only, no sequence rule can drop the one registration
        kept: it repeats no other and is no purchase or logout. Only its country still counts.
        """
        if not self.rules.lag_per_user:
            return self.clean.filter(_is(REGISTRATION))
        kept = self.first_registration.filter(F.length("country") == 2)
        return kept.withColumns({"event_type": F.lit(REGISTRATION), "date": F.col("reg_date")})

    # ---- audits -------------------------------------------------------------------------

    @cached_property
    def labelled(self) -> DataFrame:
        """Every distinct complete event with `copies` and `rule`, the first rule it fails.

        One pass: rows that fail a rule stay, but later rules no longer look at them. Covers the
        rule sets that compare events within each player only.
        """
        if not self.rules.lag_per_user:
            raise ValueError("audits need rules that look at each player alone")
        passed = F.col("rule").isNull()
        rows = self._checked_bucketed
        rows = self._with_registration(rows, self._kept_registrations(rows.filter(passed)))
        rows = rows.withColumn("rule", F.coalesce("rule", self._registration_rule()))
        values = {name: F.when(passed, value) for name, value in self._previous_values().items()}
        rows = previous_non_null(rows, "user_id", BUCKET, TIMELINE_ORDER, values)
        rows = rows.withColumn("rule", F.coalesce("rule", self._sequence_rule()))
        bad_country = F.when(~F.coalesce(F.length("reg_country") == 2, F.lit(False)), "bad_country")
        return rows.withColumn("rule", F.coalesce("rule", bad_country))

    @cached_property
    def rejections(self) -> DataFrame:
        """One row per log row that did not survive: ingest_seq, user_id, event_type, rule."""
        cols = ["ingest_seq", "user_id", "event_type", "rule"]
        incomplete = self.flat.filter(quarantine_reason().isNotNull())
        labelled = self.labelled
        duplicates = self.complete.join(labelled.select("ingest_seq"), "ingest_seq", "left_anti")
        return (
            labelled.filter(F.col("rule").isNotNull()).select(*cols)
            .unionByName(incomplete.withColumn("rule", F.lit("incomplete")).select(*cols))
            .unionByName(duplicates.withColumn("rule", F.lit("duplicate")).select(*cols))
        )

    def funnel(self, spark: SparkSession) -> DataFrame:
        """Rows remaining after each stage: seq, stage, rows (ten rows)."""
        return self._funnel(spark, [])

    def funnel_by_country(self, spark: SparkSession) -> DataFrame:
        """The funnel for each country of the players' kept registrations, null for the others."""
        return self._funnel(spark, ["country"])

    def _funnel(self, spark: SparkSession, by: list[str]) -> DataFrame:
        one = F.count(F.lit(1))
        events = self.labelled.withColumn("country", F.col("reg_country")).groupBy(*by, "rule")
        removed = events.agg(one.alias("events"), F.sum("copies").alias("rows"))
        complete = removed.groupBy(*by).agg(
            F.sum("rows").alias("complete"),
            F.sum("events").alias("distinct"),
            F.map_from_entries(
                F.collect_list(
                    F.when(F.col("rule").isNotNull(), F.struct("rule", "events"))
                )
            ).alias("removed"),
        )
        if by:
            lost = self.flat.filter(quarantine_reason().isNotNull()).groupBy("user_id").agg(one.alias("n"))
            players = self.registrations_only.first_registration.select("user_id", "country")
            lost = lost.join(players, "user_id", "left").groupBy("country").agg(F.sum("n").alias("incomplete"))
            same = complete["country"].eqNullSafe(lost["country"])
            counted = complete.join(lost, same, "full").select(
                F.coalesce(complete["country"], lost["country"]).alias("country"),
                "complete", "distinct", "removed", "incomplete",
            )
        else:
            # Counting all rows reads no column of the log.
            counted = complete.crossJoin(self.log.agg(one.alias("total"))).withColumn(
                "incomplete", F.col("total") - F.coalesce("complete", F.lit(0))
            )
        left = F.coalesce("complete", F.lit(0)) + F.coalesce("incomplete", F.lit(0))
        stages = []
        for seq, stage in FUNNEL_STAGES:
            if stage == "complete":
                left = F.coalesce("complete", F.lit(0))
            elif stage == "dedup":
                left = F.coalesce("distinct", F.lit(0))
            for rule, ends in REJECTION_RULES:
                if ends == seq and rule not in ("incomplete", "duplicate"):
                    left = left - F.coalesce(F.col("removed")[rule], F.lit(0))
            stages.append(
                F.struct(
                    F.lit(seq).alias("seq"), F.lit(stage).alias("stage"), left.cast("long").alias("rows")
                )
            )
        return counted.select(*by, F.inline(F.array(*stages)))


def cleaning_for(spark: SparkSession, events_path: str, rules: Rules = CORRECTED) -> Cleaning:
    return Cleaning(read_event_log(spark, events_path), rules)


def clean_events(log: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """The surviving events with each player's registration country and name."""
    return Cleaning(log, rules).clean
