"""`Telemetry` ties one event log and one rate list to every derived table.

The cleaned events are computed when a property first needs them and kept in the checkpoint folder,
because most tables read them more than once; with `materialize=False` everything stays one lazy
plan. Properties are cached as Python objects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from questlog.operators import analytics, dimensions, facts, sessions
from questlog.config import store_bucketed
from questlog.operators.cleaning import BUCKET, Cleaning
from questlog.rules import CORRECTED, Rules
from questlog.schemas import CLEAN_COLUMNS
from questlog.sources.events import read_event_log
from questlog.sources.rates import read_exchange_rates


class Telemetry:
    def __init__(
        self,
        spark: SparkSession,
        log: DataFrame,
        rates: DataFrame | None = None,
        rules: Rules = CORRECTED,
        materialize: bool = True,
    ) -> None:
        self.spark = spark
        self.log = log
        self._rates = rates
        self.rules = rules
        self.materialize = materialize

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        events_path: str,
        rates_path: str | None = None,
        rules: Rules = CORRECTED,
    ) -> "Telemetry":
        log = read_event_log(spark, events_path)
        rates = read_exchange_rates(spark, rates_path) if rates_path else None
        return cls(spark, log, rates, rules)

    @property
    def rates(self) -> DataFrame:
        if self._rates is None:
            raise ValueError("this job needs the exchange-rate list")
        return self._rates

    @cached_property
    def cleaning(self) -> Cleaning:
        return Cleaning(self.log, self.rules, materialize=self.materialize)

    def under(self, rules: Rules) -> Telemetry:
        """The same tables under rules that accept the same values (see `Cleaning.under`)."""
        other = Telemetry(self.spark, self.log, self._rates, rules, self.materialize)
        other.cleaning = self.cleaning.under(rules)
        return other

    @cached_property
    def clean_bucketed(self) -> DataFrame:
        """Cleaned events with their time bucket, partitioned by (user, bucket).

        Sessions, both facts, the dimensions and the analytics all read this table, so by
        default it is stored once as Parquet in the cluster's checkpoint folder: every later branch
        of a plan reads the columns it needs instead of re-running the cleaning, and a lost executor
        does not send the job back to the raw log. The table keeps the (user, bucket) partitioning,
        so the per-player scans after it add no shuffle.
        """
        rows = self.cleaning.clean_bucketed
        if not self.materialize:
            return rows
        return store_bucketed(rows, ["user_id", BUCKET], self.cleaning.tasks)

    @property
    def clean(self) -> DataFrame:
        return self.clean_bucketed.select(*CLEAN_COLUMNS)

    @property
    def clean_once(self) -> DataFrame:
        """The cleaned events for a job that reads them a single time, not stored in between."""
        return self.cleaning.clean

    @cached_property
    def session_durations(self) -> DataFrame:
        return sessions.session_durations(self.clean_bucketed)

    @cached_property
    def session_times(self) -> DataFrame:
        return sessions.session_times(self.clean_bucketed)

    @cached_property
    def transactions_usd(self) -> DataFrame:
        return facts.transactions_usd(self.clean, self.rates, self.rules)

    @cached_property
    def user_sessions(self) -> DataFrame:
        return sessions.user_sessions(facts.with_usd(self.clean_bucketed, self.rates, self.rules))

    @cached_property
    def user_days(self) -> DataFrame:
        """Internal user-day table; without a rate list its revenue column is left null.

        Stored once by player, since facts, reports and models read it several times.
        """
        if not self.materialize:
            return self.user_days_once
        tasks = self.cleaning.tasks
        return store_bucketed(self.user_days_once.repartition(tasks, "user_id"), ["user_id"], tasks)

    @property
    def user_days_once(self) -> DataFrame:
        """The user-day table for a job that reads it a single time, not stored in between.

        The cleaned events are not stored for it either, unless another table has needed them before.
        """
        stored = "clean_bucketed" in self.__dict__
        return self.days_of(self.clean_bucketed if stored else self.cleaning.clean_bucketed, self.rules, self._rates)

    @staticmethod
    def days_of(clean_bucketed: DataFrame, rules: Rules, rates: DataFrame | None = None) -> DataFrame:
        """The user-day table of some cleaned events; without rates its revenue column is null."""
        if rates is None:
            rates = clean_bucketed.sparkSession.createDataFrame(
                [], "currency string, rate_to_usd decimal(18,8)"
            )
        return facts.user_days(clean_bucketed, rates, rules)

    @cached_property
    def user_level_stat(self) -> DataFrame:
        return facts.user_level_stat_from_days(self.user_days, self.rules)

    @cached_property
    def game_level_stat(self) -> DataFrame:
        return facts.game_level_stat_from_days(self.user_days_once, self.rules)

    @cached_property
    def players(self) -> DataFrame:
        """One row per cleaned player with the kept registration's day and payload."""
        return analytics.players(self.cleaning.clean_registrations)

    @cached_property
    def lifetime_value(self) -> DataFrame:
        return analytics.user_lifetime_value(self.user_days)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return analytics.daily_kpis(self.user_days)

    @cached_property
    def dim_gamer(self) -> DataFrame:
        return dimensions.dim_gamer(self.clean)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dimensions.dim_country(self.clean)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.clean)
