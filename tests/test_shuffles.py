"""Whole event rows are shuffled once, and what is read several times is computed once."""

from questlog.operators import models
from questlog.operators.cleaning import BUCKET, Cleaning
from questlog.plans.incremental import events_of
from questlog.plans.telemetry import Telemetry
from questlog.rules import AS_CODED
from tests.events import ev, event_log, reg


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small_log(spark):
    kinds = [reg("a", "DE", "Ana", "iOS"), ev("login", "a"), ev("logout", "a"), ev("logout", "a")]
    return event_log(spark, [(i, 1, f"10:{min(i, 2):02d}", kind) for i, kind in enumerate(kinds)])


def test_events_are_deduplicated_and_bucketed_by_one_shuffle(spark):
    rows = Cleaning(small_log(spark)).valid_bucketed
    assert plan(rows).count("Exchange hashpartitioning") == 1
    assert sorted((r.ingest_seq, r.copies) for r in rows.collect()) == [(0, 1), (1, 1), (2, 2)]


def test_player_fact_reads_stored_days(spark):
    stat = Telemetry(spark, small_log(spark)).user_level_stat
    assert "event_type" not in plan(stat)
    assert [(r.user_id, r.number_of_logins, r.session_num) for r in stat.collect()] == [("a", 1, 1)]


def test_segments_come_from_stored_players(spark):
    players = [(f"p{i}", i % 7 + 1, float(i % 5), i % 3) for i in range(40)]
    ltv = spark.createDataFrame(players, "user_id string, active_days long, revenue_usd double, purchases long")
    days = spark.createDataFrame([(p[0], p[1], 60 * p[1]) for p in players], "user_id string, session_num long, time_spent long")
    segments = models.player_segments(ltv, days)
    assert "Join" not in plan(segments)
    assert segments.count() == 40


def test_events_of_merged_players_are_not_sorted(spark):
    players = spark.createDataFrame([("a",), ("b",)], "user_id string")
    rows = events_of(small_log(spark), players)
    assert "ShuffledHashJoin" in plan(rows) and "Sort " not in plan(rows)
    assert sorted(r.ingest_seq for r in rows.collect()) == [0, 1, 2, 3]


def test_funnel_and_facts_read_the_events_stored_once(spark):
    cleaning = Telemetry(spark, small_log(spark)).cleaning
    assert set(cleaning.labelled.inputFiles()) == set(cleaning.valid_bucketed.inputFiles())


def test_a_larger_log_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("questlog.operators.cleaning.ROWS_PER_TASK", 1)
    rows = [(0, 1, "09:00", reg("a", "DE", "Ana", "iOS"))] + [(i, i, "10:00", ev("login", "a")) for i in range(1, 16)]
    telemetry = Telemetry(spark, event_log(spark, rows))
    for rows, keys in ((telemetry.cleaning.valid_bucketed, ["user_id", BUCKET]), (telemetry.user_days, ["user_id"])):
        counted = rows.groupBy(*keys).count()  # one task for each bucket, without a shuffle
        assert "Exchange" not in plan(counted) and counted.rdd.getNumPartitions() == 16


def test_models_read_events_stored_once_and_unsorted(spark):
    telemetry = Telemetry(spark, small_log(spark))
    assert [(r.user_id, r.country) for r in telemetry.players.collect()] == [("a", "DE")]
    assert telemetry.user_days.count() == 1
    assert "clean_bucketed" not in vars(telemetry)


def test_legacy_rules_store_the_events_once(spark):
    cleaning = Telemetry(spark, small_log(spark), rules=AS_CODED).cleaning
    assert set(cleaning.clean_bucketed.inputFiles()) == set(cleaning.valid_bucketed.inputFiles())
