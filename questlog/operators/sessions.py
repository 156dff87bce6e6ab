"""Sessions: a logout closes a session opened by the player's preceding login or logout.

All of a session's time goes to its logout's day; a second logout is timed from the first; a
logout with nothing before it is a session of 0 seconds; a login never closed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.operators.cleaning import BUCKET, TIMELINE_ORDER
from questlog.operators.timeline import next_non_null, previous_non_null
from questlog.rules import LOGIN, LOGOUT, TRANSACTION, USD


def amount_usd() -> Column:
    """A converted purchase's amount: dollars as sent, other currencies from the exact decimal."""
    return F.when(F.col("transaction_currency") == F.lit(USD), F.col("transaction_amount")).otherwise(
        F.col("amount_usd_dec").cast("double")
    )


def with_session_start(clean_bucketed: DataFrame) -> DataFrame:
    """Add `start_ts` and `start_seq` (the preceding login or logout) and `seconds` on logouts.

    Expects the cleaned events still partitioned by (user, bucket), as the cleaning leaves them.
    """
    boundary = F.when(
        F.col("event_type").isin(LOGIN, LOGOUT), F.struct(*[F.col(c) for c in TIMELINE_ORDER])
    )
    scanned = previous_non_null(
        clean_bucketed, "user_id", BUCKET, TIMELINE_ORDER, {"_opener": boundary}
    )
    is_logout = F.col("event_type") == F.lit(LOGOUT)
    start_ts = F.when(is_logout, F.col("_opener.event_timestamp"))
    return scanned.select(
        *[F.col(c) for c in clean_bucketed.columns],
        start_ts.alias("start_ts"),
        F.when(is_logout, F.col("_opener.ingest_seq")).alias("start_seq"),
        F.when(is_logout, F.coalesce(F.col("event_timestamp") - start_ts, F.lit(0)))
        .cast("long")
        .alias("seconds"),
    )


def session_durations(clean_bucketed: DataFrame) -> DataFrame:
    """One row per logout: ingest_seq, user_id, date, seconds."""
    return (
        with_session_start(clean_bucketed)
        .filter(F.col("event_type") == F.lit(LOGOUT))
        .select("ingest_seq", "user_id", "date", "seconds")
    )


def session_times(clean_bucketed: DataFrame) -> DataFrame:
    """One row per session (logout): session_id, user_id, country, date, start_ts, end_ts, seconds."""
    logouts = with_session_start(clean_bucketed).filter(F.col("event_type") == F.lit(LOGOUT))
    return logouts.select(
        F.col("ingest_seq").alias("session_id"),
        "user_id",
        "country",
        "date",
        "start_ts",
        F.col("event_timestamp").alias("end_ts"),
        "seconds",
    )


def user_sessions(priced: DataFrame) -> DataFrame:
    """One row per session (logout) with its start, length and the purchases inside it.

    `priced` has the cleaned events with their amounts in US dollars. A purchase belongs to the
    session of the next login or logout after it, if that is a logout: the purchase then lies after
    the logout's predecessor and before the logout.
    """
    boundary = F.when(
        F.col("event_type").isin(LOGIN, LOGOUT),
        F.struct(F.col("ingest_seq").alias("seq"), F.col("event_type").alias("type")),
    )
    ahead = next_non_null(priced, "user_id", BUCKET, TIMELINE_ORDER, {"_closer": boundary})
    purchases = (
        ahead.filter((F.col("event_type") == F.lit(TRANSACTION)) & (F.col("_closer.type") == F.lit(LOGOUT)))
        .groupBy("user_id", F.col("_closer.seq").alias("session_id"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount_usd()).alias("revenue_usd"))
    )
    return session_times(priced).join(purchases, ["user_id", "session_id"], "left").select(
        "session_id",
        "user_id",
        "date",
        "start_ts",
        "end_ts",
        "seconds",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue_usd", F.lit(0.0)).cast("double").alias("revenue_usd"),
    )
