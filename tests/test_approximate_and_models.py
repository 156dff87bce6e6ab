"""Approximate queries stay within their error bounds; models beat chance on held-out players."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from questlog import catalog
from questlog.operators import models


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_dau_within_two_percent(spark, folder):
    exact = {r["date"]: r["dau"] for r in catalog.rolling_active_users(spark, folder).collect()}
    approx = {r["date"]: r["dau_estimate"] for r in catalog.approx_daily_active_users(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for day, dau in exact.items():
        assert abs(approx[day] - dau) <= 0.02 * dau, day


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    sessions = catalog.user_sessions(spark, folder).filter(F.col("start_ts").isNotNull())
    gamer = catalog.dim_gamer(spark, folder)
    lengths = {}
    for r in sessions.join(gamer, "user_id").select("country", "seconds").collect():
        lengths.setdefault(r["country"], []).append(r["seconds"])
    for row in catalog.approx_session_length_quantiles(spark, folder).collect():
        values = sorted(lengths[row["country"]])
        n = len(values)
        assert row["sessions"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, -(-int(p * 100) * n // 100))
            lo = sum(v < row[col] for v in values) + 1
            hi = sum(v <= row[col] for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (row["country"], col)


def test_churn_model_auc_on_later_registrations(spark, folder):
    scored = catalog.churn_prediction(spark, folder)
    players = catalog.telemetry(spark, folder).players.select("user_id", "reg_date")
    joined = scored.join(players, "user_id")
    dates = sorted(r[0] for r in joined.select("reg_date").distinct().collect())
    split = dates[(len(dates) + 1) // 2 - 1]
    held_out = joined.filter(F.col("reg_date") > F.lit(split)).withColumn("y", F.col("label").cast("double"))
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(held_out)
    assert auc >= 0.65


def test_segments_and_forecast_shapes(spark, folder):
    segments = catalog.player_segments(spark, folder)
    assert segments.count() == catalog.dim_gamer(spark, folder).count()
    assert segments.select("segment").distinct().count() >= 2
    forecast = catalog.revenue_forecast(spark, folder)
    countries = catalog.game_level_stat(spark, folder).select("country").distinct().count()
    assert forecast.count() == 14 * countries
    assert forecast.filter(F.col("forecast_revenue_usd") < 0).count() == 0


def test_payer_model_leaves_out_players_who_bought_at_once(spark, folder):
    t = catalog.telemetry(spark, folder)
    bought_at_once = t.user_days.join(t.players.select("user_id", "reg_date"), "user_id").filter(
        (F.col("date") == F.col("reg_date")) & (F.col("purchases") > 0)
    )
    assert catalog.payer_propensity(spark, folder).join(bought_at_once, "user_id", "left_semi").count() == 0


def test_payer_model_ranks_later_registrations(spark):
    """Made-up players: those who log in often on their first day tend to buy two days later."""
    draw, start = random.Random(6), dt.date(2025, 1, 1)
    players, days = [], []
    for i in range(600):
        joined, busy = start + dt.timedelta(days=i % 20), draw.random() < 0.5
        players.append((f"p{i}", joined, "iOS", None))
        logins = draw.randrange(4, 9) if busy else draw.randrange(1, 5)
        days.append((f"p{i}", joined, logins, logins, 60 * logins, 0))
        if draw.random() < (0.8 if busy else 0.1):
            days.append((f"p{i}", joined + dt.timedelta(days=2), 1, 1, 60, 1))
    days.append(("end", start + dt.timedelta(days=60), 1, 1, 1, 0))
    scored = models.payer_propensity(
        spark.createDataFrame(
            days, "user_id string, date date, number_of_logins long, session_num long, time_spent long, purchases long"
        ),
        spark.createDataFrame(players, "user_id string, reg_date date, device_os string, marketing_campaign string"),
    )
    later = scored.filter(F.col("reg_date") >= F.lit(start + dt.timedelta(days=10)))
    later = later.withColumn("y", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(later)
    assert auc >= 0.75


def test_forecast_against_held_back_days(spark, folder):
    """The forecast of the last two weeks gets their total about right."""
    game = catalog.game_level_stat(spark, folder).select("country", "date", "total_revenue_usd").cache()
    cut = game.agg(F.date_sub(F.max("date"), 14)).first()[0]
    known, held = game.filter(F.col("date") <= F.lit(cut)), game.filter(F.col("date") > F.lit(cut))
    forecast = models.revenue_forecast(known)
    assert forecast.agg(F.min("date")).first()[0] > cut
    actual = held.agg(F.sum("total_revenue_usd")).first()[0]
    expected = forecast.agg(F.sum("forecast_revenue_usd")).first()[0]
    assert abs(expected - actual) <= 0.35 * actual


@pytest.mark.parametrize("days, trained", [(1, 1), (2, 1), (5, 2), (48, 24)])
def test_training_uses_the_first_half_of_the_days(spark, days, trained):
    players = spark.range(days).selectExpr("id as user_id", "date_add(date'2024-01-01', int(id)) as reg_date")
    marked = models._train_half(players).where("train").collect()
    assert sorted(r.user_id for r in marked) == list(range(trained))
