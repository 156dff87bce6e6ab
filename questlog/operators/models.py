"""Predictive queries on Spark MLlib: churn, first-purchase propensity, behaviour segments and
a revenue forecast.

Features are aggregates of the user-day table (one row per player and day), so building them is
a grouped aggregation; model fitting runs distributed (L-BFGS for logistic regression, k-means||
for clustering). Each model is trained on the earlier half of the registration days and scores
every eligible player, so held-out quality can be measured on the later half.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.config import ensure_checkpoint_dir

FIRST_WEEK = 7
CHURN_HORIZON = 21


def _offset() -> Column:
    return F.datediff("date", "reg_date")


def _first_days_features(days: DataFrame, players: DataFrame, first_days: int) -> DataFrame:
    """Per player, activity over the first `first_days` days from the registration day."""
    joined = days.join(players.select("user_id", "reg_date"), "user_id")
    early = joined.filter((_offset() >= 0) & (_offset() < first_days))
    return early.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.sum("number_of_logins").cast("double").alias("logins"),
        F.sum("session_num").cast("double").alias("sessions"),
        F.log1p(F.sum("time_spent").cast("double")).alias("log_time"),
        F.sum("purchases").cast("double").alias("purchases"),
        F.max(_offset()).cast("double").alias("last_offset"),
        F.sum(F.when(_offset() == 0, F.col("number_of_logins")).otherwise(0)).cast("double").alias("day0_logins"),
        F.sum(F.when(_offset() >= first_days - 3, 1).otherwise(0)).cast("double").alias("late_days"),
    )


def _train_half(eligible: DataFrame) -> DataFrame:
    """Mark players registered on the earlier half of the eligible registration days.

    A day in the middle belongs to the later half; a single day is trained on.
    """
    dates = eligible.select("reg_date").distinct()
    # One row per registration day.
    ranked = dates.select(
        "reg_date",
        F.row_number().over(Window.orderBy("reg_date")).alias("_day"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"),
    )
    return eligible.join(ranked, "reg_date").withColumn(
        "train", (2 * F.col("_day") <= F.col("_days")) | (F.col("_day") == 1)
    ).drop("_day", "_days")


def _classifier(features: list[str], categorical: list[str]) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical]
    )
    assembler = VectorAssembler(
        inputCols=features + [f"{c}_vec" for c in categorical], outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def _fit_and_score(frame: DataFrame, features: list[str], categorical: list[str]) -> DataFrame:
    ensure_checkpoint_dir(frame.sparkSession)
    # Each stage of the model reads the players anew.
    filled = frame.fillna(0.0, subset=features).fillna("none", subset=categorical).checkpoint()
    train = filled.filter(F.col("train") & F.col("label").isNotNull()).withColumn(
        "y", F.col("label").cast("double")
    )
    fitted = _classifier(features, categorical).fit(train)
    scored = fitted.transform(filled.withColumn("y", F.coalesce(F.col("label").cast("double"), F.lit(0.0))))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def churn_prediction(days: DataFrame, players: DataFrame) -> DataFrame:
    """Probability that a player returns on days 7-20 after registering, from days 0-6.

    Eligible: registered at least 21 days before the end of the data. label: any event on days
    7-20.
    """
    end = days.agg(F.max("date").alias("_end"))
    eligible = players.crossJoin(F.broadcast(end)).filter(
        F.datediff("_end", "reg_date") >= CHURN_HORIZON
    )
    returned = (
        days.join(eligible.select("user_id", "reg_date"), "user_id")
        .filter((_offset() >= FIRST_WEEK) & (_offset() < CHURN_HORIZON))
        .select("user_id")
        .distinct()
        .withColumn("label", F.lit(True))
    )
    frame = (
        _train_half(eligible.select("user_id", "reg_date", "device_os", "marketing_campaign"))
        .join(_first_days_features(days, players, FIRST_WEEK), "user_id", "left")
        .join(returned, "user_id", "left")
        .withColumn("label", F.coalesce("label", F.lit(False)))
        .withColumn("campaign", F.when(F.col("marketing_campaign").isNull() | (F.col("marketing_campaign") == ""), "none").otherwise("campaign"))
    )
    features = ["active_days", "logins", "sessions", "log_time", "purchases", "last_offset", "day0_logins", "late_days"]
    scored = _fit_and_score(frame, features, ["device_os", "campaign"])
    return scored.select("user_id", "probability", "label")


def payer_propensity(days: DataFrame, players: DataFrame, window_days: int = 7) -> DataFrame:
    """Probability that a new player makes a first purchase on one of the `window_days` days after
    the registration day, from that day's activity and the profile.

    Players who bought on the registration day itself are left out: what they do after the purchase
    would give the answer away. Players registered at most `window_days` before the end of the
    data are scored but have no label yet.
    """
    end = days.agg(F.max("date").alias("_end"))
    frame = players.crossJoin(F.broadcast(end)).select(
        "user_id",
        "reg_date",
        "device_os",
        F.when(F.col("marketing_campaign").isNull() | (F.col("marketing_campaign") == ""), "none")
        .otherwise("campaign")
        .alias("campaign"),
        (F.datediff("_end", "reg_date") > window_days).alias("_complete"),
    )
    joined = days.join(players.select("user_id", "reg_date"), "user_id")
    bought = (
        joined.filter((_offset() >= 1) & (_offset() <= window_days) & (F.col("purchases") > 0))
        .select("user_id")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    at_once = joined.filter((_offset() == 0) & (F.col("purchases") > 0)).select("user_id")
    day0 = joined.filter(_offset() == 0).groupBy("user_id").agg(
        F.sum("number_of_logins").cast("double").alias("day0_logins"),
        F.sum("session_num").cast("double").alias("day0_sessions"),
        F.log1p(F.sum("time_spent").cast("double")).alias("day0_log_time"),
    )
    frame = (
        frame.join(at_once, "user_id", "left_anti")
        .join(day0, "user_id", "left")
        .join(bought, "user_id", "left")
        .withColumn(
            "label",
            F.when(F.col("_complete"), F.coalesce("_bought", F.lit(False))),
        )
    )
    frame = _train_half(frame)
    features = ["day0_logins", "day0_sessions", "day0_log_time"]
    scored = _fit_and_score(frame, features, ["device_os", "campaign"])
    return scored.select("user_id", "reg_date", "probability", "label")


def player_segments(ltv: DataFrame, days: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments by k-means over activity, session and spending features."""
    sessions = days.groupBy("user_id").agg(
        F.sum("session_num").cast("double").alias("sessions"),
        F.sum("time_spent").cast("double").alias("time_spent"),
    )
    frame = ltv.join(sessions, "user_id").select(
        "user_id",
        F.log1p("active_days").alias("f_active"),
        F.log1p("sessions").alias("f_sessions"),
        F.log1p(F.col("time_spent") / F.greatest(F.col("sessions"), F.lit(1.0))).alias("f_length"),
        F.log1p("revenue_usd").alias("f_revenue"),
        F.log1p("purchases").alias("f_purchases"),
        "active_days",
        "sessions",
        "time_spent",
        "revenue_usd",
    )
    ensure_checkpoint_dir(frame.sparkSession)
    frame = frame.checkpoint()  # read by the scaler, the clustering and the result
    features = ["f_active", "f_sessions", "f_length", "f_revenue", "f_purchases"]
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(frame)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50).fit(scaled)
    return model.transform(scaled).select(
        "user_id",
        F.col("segment").cast("int"),
        F.col("active_days").cast("long"),
        F.col("sessions").cast("long"),
        F.col("time_spent").cast("long"),
        "revenue_usd",
    )


def revenue_forecast(game: DataFrame, horizon: int = 14, weeks: int = 4) -> DataFrame:
    """Daily revenue per country for the `horizon` days after the data, seasonal by weekday:
    the mean revenue of the same weekday over the last `weeks` weeks (days without revenue
    count as 0)."""
    end = game.agg(F.max("date").alias("_end"))
    countries = game.select("country").distinct()
    targets = countries.crossJoin(F.broadcast(end)).select(
        "country",
        F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("date"),
        "_end",
    )
    history = game.select("country", F.col("date").alias("h_date"), "total_revenue_usd")
    joined = targets.join(history, "country").filter(
        (F.datediff("_end", "h_date") < weeks * 7)
        & (F.pmod(F.datediff("date", "h_date"), F.lit(7)) == 0)
    )
    sums = joined.groupBy("country", "date").agg(F.sum("total_revenue_usd").alias("_sum"))
    return targets.join(sums, ["country", "date"], "left").select(
        "country",
        "date",
        (F.coalesce("_sum", F.lit(0.0)) / F.lit(float(weeks))).alias("forecast_revenue_usd"),
    )
