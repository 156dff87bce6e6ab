"""Queries over the stored facts: one player's statistics, and the six headline game metrics
at any grain (total, per country, per date, per country and date, or all grains at once).

Across days `active_users` adds daily counts, so it counts player-days. Rolled-up averages are
ratios of summed sums to summed counts, unrounded, and null when no player contributed.
Parameters are bound as literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))


def headline_aggregates() -> list[Column]:
    """The six headline metrics as aggregates over game_level_stat rows."""
    return [
        F.sum("number_of_logins").cast("long").alias("number_of_logins"),
        F.sum("active_users").cast("long").alias("active_users"),
        F.sum("total_revenue_usd").cast("double").alias("total_revenue_usd"),
        F.sum("paid_users").cast("long").alias("paid_users"),
        _ratio("session_sum", "session_users_count").alias("avg_session_num"),
        _ratio("time_spent_sum", "time_spent_users_count").alias("avg_time_spent"),
    ]


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def game_stat_total(game: DataFrame) -> DataFrame:
    """Exactly one row over all countries and dates (a row of nulls on an empty fact)."""
    return game.agg(*headline_aggregates())


def game_stat_by_country(game: DataFrame, country: str) -> DataFrame:
    """One country's totals over all dates; no row if the country has none."""
    return (
        game.filter(F.col("country") == F.lit(country))
        .groupBy("country")
        .agg(*headline_aggregates())
    )


def game_stat_by_date(game: DataFrame, date: str | dt.date) -> DataFrame:
    """One day's totals over all countries; no row if the day has none."""
    return game.filter(F.col("date") == _as_date(date)).groupBy("date").agg(*headline_aggregates())


def game_stat_country_date(game: DataFrame, country: str, date: str | dt.date) -> DataFrame:
    """The stored row of one country and day, with its rounded averages."""
    return game.filter((F.col("country") == F.lit(country)) & (F.col("date") == _as_date(date)))


def game_stat_cube(game: DataFrame) -> DataFrame:
    """The headline metrics per country and date, per country, per date and overall at once."""
    cubed = game.cube("country", "date").agg(
        F.grouping_id("country", "date").alias("_gid"), *headline_aggregates()
    )
    grain = (
        F.when(F.col("_gid") == 0, "country_date")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 2, "date")
        .otherwise("total")
    )
    return cubed.select(
        grain.alias("grain"),
        "country",
        "date",
        "number_of_logins",
        "active_users",
        "total_revenue_usd",
        "paid_users",
        "avg_session_num",
        "avg_time_spent",
    )


def rollup_user_stats(user_stat: DataFrame, gamer: DataFrame) -> DataFrame:
    """All-time totals for every player, with the profile; aggregated before joining."""
    totals = user_stat.groupBy("user_id").agg(
        F.sum("number_of_logins").cast("long").alias("number_of_logins"),
        F.sum("session_num").cast("long").alias("session_num"),
        F.sum("time_spent").cast("long").alias("time_spent"),
        F.max("inactive_days").alias("inactive_days"),
    )
    return totals.join(gamer, "user_id", "left").select(
        "user_id",
        "name",
        "country",
        "number_of_logins",
        "session_num",
        "time_spent",
        "inactive_days",
    )


def user_stat_all_time(user_stat: DataFrame, gamer: DataFrame, user_id: str) -> DataFrame:
    """One player's all-time totals; no row for a player without statistics."""
    mine = user_stat.filter(F.col("user_id") == F.lit(user_id))
    return rollup_user_stats(mine, gamer.filter(F.col("user_id") == F.lit(user_id)))


def user_stat_on_date(
    user_stat: DataFrame, gamer: DataFrame, user_id: str, date: str | dt.date
) -> DataFrame:
    """One player's statistics on one day, with the profile; no row for a day without events."""
    row = user_stat.filter((F.col("user_id") == F.lit(user_id)) & (F.col("date") == _as_date(date)))
    return row.join(gamer.filter(F.col("user_id") == F.lit(user_id)), "user_id", "left").select(
        "user_id",
        "name",
        "country",
        "date",
        "number_of_logins",
        "session_num",
        "time_spent",
        "last_login",
    )
