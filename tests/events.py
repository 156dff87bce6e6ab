"""Build small event logs for tests. All players, names and values here are made up."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from questlog.schemas import EVENT_LOG


def epoch(day: int, clock: str, month: int = 1, year: int = 2024) -> int:
    parts = [int(p) for p in clock.split(":")]
    hour, minute = parts[0], parts[1]
    second = parts[2] if len(parts) > 2 else 0
    return calendar.timegm(dt.datetime(year, month, day, hour, minute, second).timetuple())


def payload(user, country=None, name=None, os=None, campaign=None, amount=None, currency=None):
    return (user, country, name, os, campaign, amount, currency)


def reg(user, country, name, os, campaign=None):
    return ("registration", payload(user, country, name, os, campaign))


def tx(user, amount, currency):
    return ("transaction", payload(user, amount=amount, currency=currency))


def ev(kind, user):
    return (kind, payload(user))


def event_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (ingest_seq, day, "HH:MM[:SS]", (event_type, payload)) in January 2024."""
    data = []
    for seq, day, clock, (kind, body) in rows:
        ts = epoch(day, clock)
        received = dt.datetime.fromtimestamp(ts + 1, tz=dt.timezone.utc)
        data.append((seq, received, kind, ts, body))
    return spark.createDataFrame(data, EVENT_LOG)


def rates(spark: SparkSession, pairs=(("USD", "1"), ("EUR", "1.3"))) -> DataFrame:
    return spark.createDataFrame(list(pairs), "currency string, rate_to_usd string")
