"""Answers to statistics requests from a stored warehouse, without touching the event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import stats
from questlog.plans.warehouse import read_warehouse

ANSWER_COLUMNS = (
    "user_id",
    "name",
    "country",
    "date",
    "number_of_logins",
    "session_num",
    "time_spent",
    "last_login",
    "inactive_days",
    "active_users",
    "total_revenue_usd",
    "paid_users",
    "avg_session_num",
    "avg_time_spent",
)
#: The parameters of each statistic; a request names exactly these.
PARAMETERS = {
    "user_stat_on_date": ("user_id", "date"),
    "user_stat_all_time": ("user_id",),
    "game_stat_country_date": ("country", "date"),
    "game_stat_by_country": ("country",),
    "game_stat_by_date": ("date",),
    "game_stat_total": (),
}


class StoredStatistics:
    """The six statistics over the published tables of a warehouse."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.tables = read_warehouse(spark, target)
        self.users, self.gamer = self.tables["user_level_stat"], self.tables["gamer"]
        self.game = self.tables["game_level_stat"]

    def user(self, user_id: str) -> DataFrame:
        return stats.user_stat_all_time(self.users, self.gamer, user_id)

    def user_on_date(self, user_id: str, date: str) -> DataFrame:
        return stats.user_stat_on_date(self.users, self.gamer, user_id, date)

    def total(self) -> DataFrame:
        return stats.game_stat_total(self.game)

    def country(self, country: str) -> DataFrame:
        return stats.game_stat_by_country(self.game, country)

    def date(self, date: str) -> DataFrame:
        return stats.game_stat_by_date(self.game, date)

    def country_on_date(self, country: str, date: str) -> DataFrame:
        return stats.game_stat_country_date(self.game, country, date)

    def all_answers(self) -> DataFrame:
        """Every row that any of the six statistics can return, with its `statistic`."""
        metrics = stats.headline_aggregates()
        profile = self.users.join(self.gamer, "user_id", "left").drop("inactive_days")
        parts = {
            "user_stat_on_date": profile,
            "user_stat_all_time": stats.rollup_user_stats(self.users, self.gamer),
            "game_stat_country_date": self.game,
            "game_stat_by_country": self.game.groupBy("country").agg(*metrics),
            "game_stat_by_date": self.game.groupBy("date").agg(*metrics),
            "game_stat_total": self.total(),
        }
        rows = []
        for name, df in parts.items():
            kept = [c for c in ANSWER_COLUMNS if c in df.columns]
            asked = [
                (F.col(k) if k in PARAMETERS[name] else F.lit(None)).alias(f"asked_{k}")
                for k in ("user_id", "country", "date")
            ]
            rows.append(df.select(F.lit(name).alias("statistic"), *asked, *kept))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Answer requests (request_id, user_id, country, date), with null for what is not asked.

        A request asks for the statistic that takes just its parameters. `found` tells whether that
        statistic has a row for them; if not, all columns after it are null.
        """
        asks = {k: F.col(k).isNotNull() for k in ("user_id", "country", "date")}
        statistic = F.lit("game_stat_total")
        for name, parameters in reversed(PARAMETERS.items()):
            if parameters:
                wanted = [asks[k] for k in parameters]
                statistic = F.when(reduce(lambda a, b: a & b, wanted), name).otherwise(statistic)
        asked = requests.select(
            "request_id", statistic.alias("statistic"), *[F.col(k).alias(f"asked_{k}") for k in asks]
        )
        answers = self.all_answers().withColumn("found", F.lit(True))
        of_player = F.col("asked_user_id").isNotNull()
        # The game's answers are one row for each country and day at most, and many requests ask for the same one:
        # they are sent to the requests. Players' answers are hashed, so that requests are not sorted.
        return self._matched(asked.filter(of_player), answers.filter(of_player).hint("shuffle_hash")).unionByName(
            self._matched(asked.filter(~of_player), F.broadcast(answers.filter(~of_player)))
        )

    @staticmethod
    def _matched(asked: DataFrame, answers: DataFrame) -> DataFrame:
        # Nulls stand for "any" on both sides, so they are joined as equal.
        keys = ["statistic", "asked_user_id", "asked_country", "asked_date"]
        asked, answers = asked.alias("asked"), answers.alias("answer")
        same = [F.col(f"asked.{k}").eqNullSafe(F.col(f"answer.{k}")) for k in keys]
        return asked.join(answers, same, "left").select(
            "request_id",
            "asked.statistic",
            F.coalesce("found", F.lit(False)).alias("found"),
            *ANSWER_COLUMNS,
        )


def requests_from_events(events: DataFrame) -> DataFrame:
    """Derive requests from events: who logs in asks for the day, who logs out for all time.

    Registrations ask for their country (and day, if they came through a campaign), purchases for
    their day, and all other events for the totals.
    """
    kind = F.col("event_type")
    campaign = F.col("marketing_campaign").isNotNull()
    dated = kind.isin("login", "transaction") | ((kind == "registration") & campaign)
    return events.select(
        F.col("ingest_seq").alias("request_id"),
        F.when(kind.isin("login", "logout"), F.col("user_id")).alias("user_id"),
        F.when(kind == "registration", F.col("country")).alias("country"),
        F.when(dated, F.col("date")).alias("date"),
    )
