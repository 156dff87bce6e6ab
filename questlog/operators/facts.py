"""The daily facts: per player and day (`user_level_stat`) and per country and day
(`game_level_stat`), plus purchases converted to US dollars.

Both facts come from one internal user-day table that also carries the player's country and
name, the day's revenue and campaign registrations. The country-day step then only shuffles
partial sums of user-days, and per-player windows run over at most one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.columns import SECONDS_PER_DAY, amount_decimal, round_half_even
from questlog.operators.cleaning import BUCKET
from questlog.operators.sessions import amount_usd, with_session_start
from questlog.rules import CORRECTED, LOGIN, LOGOUT, REGISTRATION, TRANSACTION, USD, Rules
from questlog.schemas import GAME_LEVEL_STAT_COLUMNS, USER_LEVEL_STAT_COLUMNS
from questlog.sources.rates import usable_rates


def _is(name: str):
    return F.col("event_type") == F.lit(name)


def campaign_registration():
    """A registration acquired through a campaign: campaign neither null nor exactly ''."""
    campaign = F.col("marketing_campaign")
    return _is(REGISTRATION) & campaign.isNotNull() & (campaign != F.lit(""))


def with_usd(events: DataFrame, rates: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Add `amount_usd_dec`, the exact USD value of a purchase (null without a rate).

    USD amounts stay as they are; other currencies are multiplied by their rate. The rate list is
    cut to the accepted currencies first, so the broadcast side has a fixed bound.
    """
    small = usable_rates(rates, rules).select(
        F.col("currency").alias("_rate_currency"), F.col("rate_to_usd").alias("_rate")
    )
    joined = events.join(
        F.broadcast(small),
        _is(TRANSACTION) & (F.col("transaction_currency") == F.col("_rate_currency")),
        "left",
    )
    amount = amount_decimal(F.col("transaction_amount"))
    usd = F.when(
        _is(TRANSACTION),
        F.when(F.col("transaction_currency") == F.lit(USD), amount).otherwise(amount * F.col("_rate")),
    )
    return joined.withColumn("amount_usd_dec", usd).drop("_rate_currency", "_rate")


def transactions_usd(clean: DataFrame, rates: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Every cleaned purchase: amount and currency as sent, amount_usd as double."""
    tx = clean.filter(_is(TRANSACTION))
    return with_usd(tx, rates, rules).select(
        "ingest_seq",
        "user_id",
        "country",
        "date",
        F.col("transaction_amount").alias("amount"),
        F.col("transaction_currency").alias("currency"),
        amount_usd().alias("amount_usd"),
    )


USER_DAY_SCHEMA = (
    "user_id string, date date, country string, name string, number_of_logins long, "
    "session_num long, time_spent long, revenue_usd_dec decimal(38,10), purchases long, "
    "paid_users long, registrations long"
)
USER_DAY_COUNTS = (
    "number_of_logins",
    "session_num",
    "time_spent",
    "revenue_usd_dec",
    "purchases",
    "paid_users",
    "registrations",
)


def user_days(clean_bucketed: DataFrame, rates: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """One row per player and day with any cleaned event, with everything both facts need."""
    timed = with_usd(with_session_start(clean_bucketed), rates, rules)
    # Country and name are the same on all events of a player. Buckets of whole days never split a
    # day; as a key they let each task sum up the events it has, without a shuffle.
    bucket = [BUCKET] if rules.bucket_seconds % SECONDS_PER_DAY == 0 else []
    return timed.groupBy("user_id", *bucket, "date", "country", "name").agg(
        F.count_if(_is(LOGIN)).alias("number_of_logins"),
        F.count_if(_is(LOGOUT)).alias("session_num"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("time_spent"),
        F.sum("amount_usd_dec").alias("revenue_usd_dec"),
        F.count_if(_is(TRANSACTION)).alias("purchases"),
        F.count_if(campaign_registration()).alias("paid_users"),
        F.count_if(_is(REGISTRATION)).alias("registrations"),
    ).select("user_id", "date", "country", "name", *USER_DAY_COUNTS)


def user_level_stat_from_days(
    days: DataFrame, rules: Rules = CORRECTED, all_dates: DataFrame | None = None
) -> DataFrame:
    """The per-player daily fact from the user-day table.

    `all_dates` has the dates of all players' events in `date`, if `days` holds only some players.

    last_login: days since the player's previous day with a login, on days with a login, else 0.
    inactive_days: days from the player's last logout to the latest day of all cleaned events.
    """
    earlier = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("user_id")
    login_day = F.when(F.col("number_of_logins") > 0, F.col("date"))
    previous_login_day = F.last(login_day, ignorenulls=True).over(earlier)
    last_login = F.when(
        (F.col("number_of_logins") > 0) & previous_login_day.isNotNull(),
        F.datediff("date", previous_login_day),
    ).otherwise(F.lit(0))
    last_logout_day = F.max(F.when(F.col("session_num") > 0, F.col("date"))).over(whole)
    # One row: the latest day of any cleaned event.
    end = (days if all_dates is None else all_dates).agg(F.max("date").alias("_end_date"))
    stat = days.crossJoin(F.broadcast(end)).select(
        "user_id",
        "date",
        "name",
        F.col("number_of_logins").cast("long").alias("number_of_logins"),
        last_login.cast("long").alias("last_login"),
        F.col("session_num").cast("long").alias("session_num"),
        F.col("time_spent").cast("long").alias("time_spent"),
        F.datediff("_end_date", last_logout_day).cast("double").alias("inactive_days"),
    )
    if not rules.keep_unnamed_users:
        stat = stat.filter(F.col("name").isNotNull())
    return stat.select(*USER_LEVEL_STAT_COLUMNS)


def game_level_stat_from_days(days: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """The per-country daily fact from the user-day table (one partial-sum shuffle)."""
    if rules.keep_unnamed_users:
        sessions = F.col("session_num")
        seconds = F.col("time_spent")
    else:
        named = F.col("name").isNotNull()
        sessions = F.when(named, F.col("session_num")).otherwise(F.lit(0))
        seconds = F.when(named, F.col("time_spent")).otherwise(F.lit(0))
    grouped = days.groupBy("country", "date").agg(
        F.sum("number_of_logins").alias("number_of_logins"),
        F.count_if(F.col("number_of_logins") > 0).alias("active_users"),
        F.sum("revenue_usd_dec").alias("_revenue"),
        F.sum("paid_users").alias("paid_users"),
        F.sum(sessions).alias("session_sum"),
        F.count_if(sessions > 0).alias("session_users_count"),
        F.sum(seconds).alias("time_spent_sum"),
        F.count_if(seconds > 0).alias("time_spent_users_count"),
    )
    if not rules.keep_days_without_login:
        grouped = grouped.filter(F.col("number_of_logins") > 0)

    def rounded_mean(total: str, users: str):
        mean = F.try_divide(F.col(total).cast("double"), F.col(users).cast("double"))
        return F.coalesce(round_half_even(mean, 3), F.lit(0.0))

    out = grouped.select(
        "country",
        "date",
        F.col("number_of_logins").cast("long").alias("number_of_logins"),
        F.col("active_users").cast("long").alias("active_users"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue_usd"),
        F.col("paid_users").cast("long").alias("paid_users"),
        rounded_mean("session_sum", "session_users_count").alias("avg_session_num"),
        F.col("session_sum").cast("long").alias("session_sum"),
        F.col("session_users_count").cast("long").alias("session_users_count"),
        rounded_mean("time_spent_sum", "time_spent_users_count").alias("avg_time_spent"),
        F.col("time_spent_sum").cast("long").alias("time_spent_sum"),
        F.col("time_spent_users_count").cast("long").alias("time_spent_users_count"),
    )
    return out.select(*GAME_LEVEL_STAT_COLUMNS)
