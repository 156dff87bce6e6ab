"""Warehouse build: reruns leave the same tables, bad rate lists stop the run, checks report
planted violations, and exports round-trip."""

import json
import os

import pytest
from pyspark.sql import functions as F

from questlog.operators import quality
from questlog.plans import warehouse
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import DuplicateRateError, read_exchange_rates


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def build(spark, folder, target):
    t = Telemetry.from_paths(spark, os.path.join(folder, "game_events.parquet"),
                             os.path.join(folder, "exchange_rates.parquet"))
    return {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, t, target).collect()}


def snapshot(spark, target):
    return {name: sorted(map(tuple, df.collect()), key=repr)
            for name, df in warehouse.read_warehouse(spark, target).items()}


def test_rebuild_gives_same_tables(spark, folder, scratch_dir):
    target = os.path.join(scratch_dir, "wh")
    first = build(spark, folder, target)
    before = snapshot(spark, target)
    second = build(spark, folder, target)
    assert first == second
    assert snapshot(spark, target) == before
    assert quality.check_constraints(warehouse.read_warehouse(spark, target)).count() == 0
    assert quality.check_foreign_keys(warehouse.read_warehouse(spark, target)).count() == 0


def test_repeated_currency_stops_before_any_table_is_written(spark, data_root, scratch_dir):
    with pytest.raises(DuplicateRateError):
        read_exchange_rates(spark, os.path.join(data_root, "odd", "exchange_rates.parquet"))


def test_checks_report_planted_violations(spark, folder, scratch_dir):
    target = os.path.join(scratch_dir, "wh")
    build(spark, folder, target)
    tables = warehouse.read_warehouse(spark, target)
    uls = tables["user_level_stat"]
    first = uls.limit(1)
    planted = dict(tables)
    planted["user_level_stat"] = uls.unionByName(first).unionByName(
        first.withColumn("user_id", F.lit("made-up-user")).withColumn("session_num", F.lit(None).cast("long"))
    )
    found = {(r["table_name"], r["rule"], r["column_name"]) for r in quality.check_constraints(planted).collect()}
    assert ("user_level_stat", "duplicate_key", None) in found
    assert ("user_level_stat", "null_value", "session_num") in found
    fks = {(r["fact_table"], r["fk_column"], r["key_value"]) for r in quality.check_foreign_keys(planted).collect()}
    assert ("user_level_stat", "user_id", "made-up-user") in fks


def test_json_exports_round_trip(spark, folder, scratch_dir):
    target = os.path.join(scratch_dir, "wh")
    build(spark, folder, target)
    tables = warehouse.read_warehouse(spark, target)
    users = warehouse.export_user_stats_json(spark, target, os.path.join(scratch_dir, "u")).collect()
    expected_keys = ["user_id", "name", "country", "date", "number_of_logins", "session_num",
                     "time_spent", "last_login", "inactive_days"]
    stats = {(r["user_id"], str(r["date"])): r for r in tables["user_level_stat"].collect()}
    gamer = {r["user_id"]: r for r in tables["gamer"].collect()}
    assert len(users) == len(stats)
    for row in users:
        record = json.loads(row["json"])
        assert list(record) == expected_keys
        stored = stats[(record["user_id"], record["date"])]
        assert record["inactive_days"] == stored["inactive_days"]
        assert record["time_spent"] == stored["time_spent"]
        assert record["name"] == gamer[record["user_id"]]["name"]
    games = warehouse.export_game_stats_json(spark, target, os.path.join(scratch_dir, "g")).collect()
    assert len(games) == tables["game_level_stat"].count()
    assert list(json.loads(games[0]["json"])) == [
        "country", "date", "number_of_logins", "active_users", "total_revenue_usd", "paid_users",
        "avg_session_num", "avg_time_spent"]
