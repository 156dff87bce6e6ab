"""A reset empties the warehouse, and the next update builds it from the whole log again."""

import os

import pytest

from questlog.plans import incremental, warehouse
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import read_exchange_rates
from tests.test_restart import tables


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = lambda name: os.path.join(folder, f"{name}.parquet")
    return path("game_events"), read_exchange_rates(spark, path("exchange_rates")), path("event_log_lines")


def test_update_after_reset_equals_a_full_build(spark, inputs, scratch_dir):
    events, rates, lines = inputs
    target = f"{scratch_dir}/warehouse"
    incremental.nightly_update(spark, events, rates, lines, scratch_dir).collect()
    log = incremental.combined_log(spark, events, scratch_dir)
    warehouse.build_warehouse(spark, Telemetry(spark, log, rates), f"{scratch_dir}/full")
    whole = tables(spark, f"{scratch_dir}/full")
    assert tables(spark, target) == whole

    report = warehouse.reset_warehouse(spark, target).collect()
    assert {r.table_name: r.rows_removed for r in report} == {k: len(v) for k, v in whole.items()}
    assert not any(tables(spark, target).values())
    assert not os.path.exists(f"{target}/version-000001/user_level_stat")  # written by this process

    update = incremental.nightly_update(spark, events, rates, lines, scratch_dir).collect()
    assert tables(spark, target) == whole
    assert {r.table_name: r.rows_added for r in update} == {k: len(v) for k, v in whole.items()}
    assert all(r.rows_changed == r.rows_removed == 0 for r in update)


def test_reset_keeps_tables_of_other_processes(spark, inputs, scratch_dir, monkeypatch):
    events, rates, _ = inputs
    warehouse.build_warehouse(spark, Telemetry(spark, spark.read.parquet(events), rates), scratch_dir)
    monkeypatch.setattr("questlog.storage._made", set())
    warehouse.reset_warehouse(spark, scratch_dir)
    assert os.path.exists(f"{scratch_dir}/version-000001/user_level_stat")
    assert not warehouse.is_built(spark, scratch_dir)
