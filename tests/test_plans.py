"""Physical plans keep the work distributed: no Python evaluation in the hot path, no window or
exchange that gathers event rows into one partition, and one explicit repartition of event rows
by (user, bucket) in the cleaning."""

import os
import re

import pytest

from questlog.plans.telemetry import Telemetry
from questlog.sources.events import read_event_log
from questlog.sources.rates import read_exchange_rates


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    log = read_event_log(spark, os.path.join(folder, "game_events.parquet"))
    rates = read_exchange_rates(spark, os.path.join(folder, "exchange_rates.parquet"))
    return Telemetry(spark, log, rates, materialize=False)


def test_no_python_evaluation(lazy):
    for df in (lazy.clean, lazy.user_level_stat, lazy.game_level_stat, lazy.user_sessions):
        plan = physical(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_never_gathers_rows_in_one_partition(lazy):
    plan = physical(lazy.cleaning.clean)
    assert "SinglePartition" not in plan


def test_one_repartition_of_event_rows_by_user_and_bucket(lazy):
    plan = physical(lazy.cleaning.clean)
    explicit = re.findall(r"Exchange hashpartitioning\(([^)]*)\), REPARTITION_BY_COL", plan)
    keys = {tuple(k.split("#")[0] for k in part.split(", ")[:2]) for part in explicit}
    assert keys == {("user_id", "_bucket")}


def test_only_the_end_day_is_a_global_aggregate(lazy):
    plan = physical(lazy.user_level_stat)
    # The latest day of the data is one value: its partial maxima meet in one partition.
    assert plan.count("Exchange SinglePartition") == 1


def test_rates_broadcast_is_cut_to_accepted_currencies(lazy):
    plan = physical(lazy.transactions_usd)
    assert "BroadcastExchange" in plan
    assert re.search(r"currency#\d+ IN \((EUR,USD|USD,EUR)\)", plan)
