"""Warehouse builds and merges that stop at any write and run again give the tables of a rebuild."""

import pytest

from questlog.plans import warehouse
from questlog.plans.incremental import merge_deliveries
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import parse_exchange_rates
from tests.events import event_log, rates
from tests.test_golden import GOLDEN

WRITES = len(warehouse.TABLES) + 2  # the user-day table and the marker as well


class Stopped(RuntimeError):
    """The job was stopped on purpose."""


def tables(spark, target):
    return {name: sorted(map(tuple, df.collect()), key=repr)
            for name, df in warehouse.read_warehouse(spark, target).items()}


def stop_before_write(monkeypatch, number):
    """Make the next job stop before its `number`-th write (the marker is the last one)."""
    done = []

    def counted(real):
        def run(*args, **options):
            done.append(1)
            if len(done) == number:
                raise Stopped
            return real(*args, **options)
        return run

    monkeypatch.setattr(warehouse, "write_table", counted(warehouse.write_table))
    monkeypatch.setattr(warehouse, "publish", counted(warehouse.publish))


@pytest.fixture(scope="module")
def case(spark):
    """A log whose last third arrives later, the rates, and the tables of a full build."""
    late = [r for r in GOLDEN if r[0] % 3 == 0]
    parts = event_log(spark, [r for r in GOLDEN if r not in late]), event_log(spark, late)
    return *parts, parts[0].unionByName(parts[1]), parse_exchange_rates(rates(spark))


def test_stopped_merge_runs_again(spark, case, scratch_dir, monkeypatch):
    old, new, log, usd = case
    warehouse.build_warehouse(spark, Telemetry(spark, log, usd), f"{scratch_dir}/full")
    expected = tables(spark, f"{scratch_dir}/full")
    target = f"{scratch_dir}/merged"
    warehouse.build_warehouse(spark, Telemetry(spark, old, usd), target)
    before = tables(spark, target)
    assert before != expected
    for number in range(1, WRITES + 1):
        with monkeypatch.context() as patch:
            stop_before_write(patch, number)
            with pytest.raises(Stopped):
                merge_deliveries(spark, target, log, new, usd)
        assert tables(spark, target) == before  # readers never see a part of the new version
    merge_deliveries(spark, target, log, new, usd)
    assert tables(spark, target) == expected
    merge_deliveries(spark, target, log, new, usd)
    assert tables(spark, target) == expected


def test_stopped_build_publishes_nothing(spark, case, scratch_dir, monkeypatch):
    _, _, log, usd = case
    with monkeypatch.context() as patch:
        stop_before_write(patch, WRITES)
        with pytest.raises(Stopped):
            warehouse.build_warehouse(spark, Telemetry(spark, log, usd), scratch_dir)
    with pytest.raises(warehouse.NoWarehouseError):
        warehouse.read_warehouse(spark, scratch_dir)
    assert warehouse.build_warehouse(spark, Telemetry(spark, log, usd), scratch_dir).count() == 5
