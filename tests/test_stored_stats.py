"""Requests answered from the stored warehouse against the same statistics asked one by one."""

import pytest
from pyspark.sql import functions as F

from questlog.plans import warehouse
from questlog.plans.incremental import nightly_update
from questlog.plans.stored_stats import ANSWER_COLUMNS, StoredStatistics
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import parse_exchange_rates
from tests.events import event_log, rates
from tests.test_golden import GOLDEN

REQUESTS = [
    (1, "a", None, "2024-01-01"), (2, "a", None, "2024-01-02"), (3, "a", None, None), (4, "A", None, None),
    (5, None, "DE", "2024-01-01"), (6, None, "DE", None), (7, None, "XX", None), (8, None, None, "2024-01-04"),
    (9, None, None, None), (10, "a", None, None), (11, None, None, "2020-01-01"),
]


@pytest.fixture()
def target(spark, scratch_dir):
    log = event_log(spark, GOLDEN)
    warehouse.build_warehouse(spark, Telemetry(spark, log, parse_exchange_rates(rates(spark))), scratch_dir)
    return scratch_dir


def test_answers_match_single_questions(spark, target):
    stored = StoredStatistics(spark, target)
    requests = spark.createDataFrame(REQUESTS, "request_id long, user_id string, country string, date string")
    answers = stored.answer(requests.withColumn("date", F.to_date("date"))).collect()
    assert len(answers) == len(REQUESTS)
    single = {
        "user_stat_on_date": lambda u, c, d: stored.user_on_date(u, d),
        "user_stat_all_time": lambda u, c, d: stored.user(u),
        "game_stat_country_date": lambda u, c, d: stored.country_on_date(c, d),
        "game_stat_by_country": lambda u, c, d: stored.country(c),
        "game_stat_by_date": lambda u, c, d: stored.date(d),
        "game_stat_total": lambda u, c, d: stored.total(),
    }
    asked = {r[0]: r[1:] for r in REQUESTS}
    for answer in answers:
        rows = single[answer.statistic](*asked[answer.request_id]).collect()
        assert answer.found == bool(rows)
        values = rows[0].asDict() if rows else {}
        assert {c: answer[c] for c in ANSWER_COLUMNS} == {c: values.get(c) for c in ANSWER_COLUMNS}
    assert {a.request_id for a in answers if not a.found} == {2, 4, 7, 11}


def test_requests_are_not_sorted(spark, target):
    requests = spark.createDataFrame(REQUESTS, "request_id long, user_id string, country string, date string")
    answers = StoredStatistics(spark, target).answer(requests.withColumn("date", F.to_date("date")))
    joins = answers._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in joins and "BroadcastHashJoin" in joins


def test_reset_leaves_empty_typed_tables(spark, target):
    before = {n: df.schema for n, df in warehouse.read_warehouse(spark, target).items()}
    held = {r.table_name: r.row_count for r in warehouse.written_counts(spark, target).collect()}
    report = {r.table_name: r for r in warehouse.reset_warehouse(spark, target).collect()}
    assert {n: r.rows_removed for n, r in report.items()} == held
    assert report["time"]["columns"] == ["day date"]
    for name, df in warehouse.read_warehouse(spark, target).items():
        assert df.count() == 0 and df.schema == before[name]


def test_nightly_update_reports_once(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    usd = parse_exchange_rates(spark.read.parquet(f"{folder}/exchange_rates.parquet"))
    run = lambda: nightly_update(
        spark, f"{folder}/game_events.parquet", usd, f"{folder}/event_log_lines.parquet", scratch_dir
    )
    first = sorted(map(tuple, run().collect()))
    assert sum(r[1] for r in first) > 0
    version = warehouse.published_version(spark, f"{scratch_dir}/warehouse")
    assert sorted(map(tuple, run().collect())) == first  # as after a stop behind the last step
    assert warehouse.published_version(spark, f"{scratch_dir}/warehouse") == version
