"""Players' way through the game: conversion steps, lifetimes, and reach over any period.

None of them gathers one player's events: steps advance within time buckets and only the state at a
bucket's edge is carried on, and reach follows from counts by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.columns import SECONDS_PER_DAY
from questlog.operators.cleaning import BUCKET, TIMELINE_ORDER
from questlog.operators.timeline import previous_non_null
from questlog.rules import LOGIN, REGISTRATION, TRANSACTION

STEPS = (REGISTRATION, LOGIN, TRANSACTION)
LAPSED_DAYS = 14


def step_times(clean_bucketed: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """When each player first reached each of the steps in order: user_id, step_1, step_2, ...

    An event reaches a step if an earlier one has reached the step before. Each step is one scan of the
    time buckets, which passes on whether the step before was reached by a bucket's end.
    """
    rows = clean_bucketed.select("user_id", BUCKET, *TIMELINE_ORDER, "event_type", "marketing_campaign")
    rows = rows.where(F.col("event_type").isin(*steps))
    reached = F.col("event_type") == steps[0]
    names = ["step_1"]
    rows = rows.withColumn("step_1", reached)
    for number, step in enumerate(steps[1:], 2):
        before = {"_before": F.when(F.col(f"step_{number - 1}"), True)}
        rows = previous_non_null(rows, "user_id", BUCKET, TIMELINE_ORDER, before)
        names.append(f"step_{number}")
        rows = rows.withColumn(names[-1], (F.col("event_type") == step) & F.col("_before").isNotNull()).drop("_before")
    first = [F.min(F.when(F.col(n), F.col("event_timestamp"))).alias(n) for n in names]
    campaign = F.max(F.when(F.col("step_1"), F.col("marketing_campaign"))).alias("campaign")
    return rows.groupBy("user_id").agg(campaign, *first).where("step_1 is not null")


def campaign_conversion_funnel(clean_bucketed: DataFrame, days: int = 7) -> DataFrame:
    """Players of each campaign who register, log in and then buy within `days` days, and how fast.

    `median_seconds` is the smallest time since registration that at least half of the players of a
    step needed at most.
    """
    times = step_times(clean_bucketed)
    since = [F.col(f"step_{n}") - F.col("step_1") for n in range(1, len(STEPS) + 1)]
    in_time = [F.when(s <= days * SECONDS_PER_DAY, s) for s in since]
    reached = F.array(*[F.struct(F.lit(n).alias("step"), s.alias("seconds")) for n, s in enumerate(in_time, 1)])
    # At most one row for each campaign, step and second of the period.
    counted = (
        times.select("campaign", F.inline(reached)).groupBy("campaign", "step", "seconds").agg(F.count("*").alias("n"))
    )
    n = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy("campaign", "step")
    upto = F.sum(n).over(group.orderBy("seconds"))
    ranked = counted.withColumn("half", (2 * upto >= F.sum(n).over(group)) & F.col("seconds").isNotNull())
    steps = ranked.groupBy("campaign", "step").agg(
        F.sum(n).alias("players"), F.min(F.when(F.col("half"), F.col("seconds"))).alias("median_seconds")
    )
    registered = F.max(F.when(F.col("step") == 1, F.col("players"))).over(Window.partitionBy("campaign"))
    return steps.select("campaign", "step", "players", (F.col("players") / registered).alias("share"), "median_seconds")


def player_lifetime_curves(inactive: DataFrame, players: DataFrame) -> DataFrame:
    """Share of each campaign's players still playing after each day (the product-limit estimate).

    A lifetime runs from registration to the last logout. It has ended if the player has been away for
    two weeks; others are open and count as long as they have lasted.
    """
    lifetimes = inactive.where("last_logout_date is not null").join(players, "user_id").select(
        F.col("marketing_campaign").alias("campaign"),
        F.datediff("last_logout_date", "reg_date").alias("day"),
        (F.col("inactive_days") >= LAPSED_DAYS).alias("over"),
    )
    # From here on at most one row for each campaign and day.
    counted = lifetimes.groupBy("campaign", "day").agg(F.count("*").alias("n"), F.count_if("over").alias("ended"))
    later = Window.partitionBy("campaign").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    previous = F.coalesce(F.lag("day").over(Window.partitionBy("campaign").orderBy("day")), F.lit(-1))
    filled = counted.withColumns({"at_risk": F.coalesce(F.sum("n").over(later), F.lit(0)) + F.col("n"), "previous": previous})
    filled = filled.select(
        "campaign", F.explode(F.sequence(F.col("previous") + 1, "day")).alias("each"), "day", "at_risk", "ended"
    )
    ended = F.when(F.col("each") == F.col("day"), F.col("ended")).otherwise(0)
    daily = filled.select("campaign", F.col("each").alias("day"), "at_risk", ended.cast("long").alias("ended"))
    upto = Window.partitionBy("campaign").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(upto))


def daily_reach(days: DataFrame) -> DataFrame:
    """One small summary for each country and day: players logging in, by their login day before.

    Columns: country, date and `players`, pairs of the previous login day (null for none) and a count.
    Every country has a summary for every day of the data.
    """
    logins = days.where("number_of_logins > 0").select("user_id", "country", "date")
    before = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    counted = logins.withColumn("before", before).groupBy("country", "date", "before").agg(F.count("*").alias("n"))
    summaries = counted.groupBy("country", "date").agg(F.collect_list(F.struct("before", "n")).alias("players"))
    # Both sides are bounded: by the country codes and by the calendar.
    every = days.select("country").distinct().crossJoin(days.select("date").distinct())
    return every.join(summaries, ["country", "date"], "left").withColumn(
        "players", F.coalesce("players", F.array().cast(summaries.schema["players"].dataType))
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct players who logged in between any two days, by country and overall (null), exactly.

    Within a period a player counts on the first login day, the one whose login day before lies
    ahead of the period. So the count for all periods that start on a day is a running sum.
    """
    dates = summaries.select("date").distinct()
    numbered = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("i"))  # one row a day
    starts = numbered.select(F.col("date").alias("before"), (F.col("i") + 1).alias("from"))
    held = summaries.select("country", "date", F.inline("players")).join(F.broadcast(starts), "before", "left")
    by_country = held.groupBy("country", "date", F.coalesce("from", F.lit(1)).alias("first")).agg(F.sum("n").alias("n"))
    overall = by_country.groupBy("date", "first").agg(F.sum("n").alias("n"))
    counts = by_country.unionByName(overall.withColumn("country", F.lit(None).cast("string")))

    countries = summaries.select("country").distinct()
    countries = countries.union(countries.sparkSession.createDataFrame([(None,)], "country string"))
    last = numbered.select(F.col("date").alias("last_date"), F.col("i").alias("last"))
    first = numbered.select(F.col("date").alias("first_date"), F.col("i").alias("first"))
    periods = countries.crossJoin(first.join(last, F.col("first") <= F.col("last")))  # as many rows as the result
    same = [periods["country"].eqNullSafe(counts["country"]), periods["last_date"] == counts["date"], periods["first"] == counts["first"]]
    cells = periods.join(counts, reduce(Column.__and__, same), "left").select(
        periods["country"], "first_date", "last_date", F.coalesce("n", F.lit(0)).alias("n")
    )
    arriving = F.sum("n").over(Window.partitionBy("country", "last_date").orderBy("first_date"))
    reached = F.sum("arriving").over(Window.partitionBy("country", "first_date").orderBy("last_date"))
    return cells.withColumn("arriving", arriving).select(
        "country", "first_date", "last_date", reached.cast("double").alias("active_users")
    )
