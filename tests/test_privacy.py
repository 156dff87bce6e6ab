"""Lapsed players lose id and name in every stored table, and nothing else changes."""

import os

import pytest
from pyspark.sql import functions as F

from questlog import catalog
from questlog.plans import privacy, warehouse
from questlog.plans.telemetry import Telemetry
from questlog.sources.events import flatten_events
from tests.test_restart import Stopped


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_identity_of_lapsed_players_changes(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    log = catalog.load_event_log_lines(spark, folder)
    old = {r.ingest_seq: r.asDict() for r in flatten_events(log).collect()}
    new = {r.ingest_seq: r.asDict() for r in catalog.anonymise_lapsed_players(spark, folder).collect()}
    assert set(old) == set(new)
    end, last = max(r["received_at"] for r in old.values()), {}
    for row in old.values():
        last[row["user_id"]] = max(last.get(row["user_id"], row["received_at"]), row["received_at"])
    pseudonyms = {}
    for seq, row in new.items():
        was, anonymised = old[seq], row.pop("anonymised")
        assert anonymised == (was["user_id"] is not None and (end - last[was["user_id"]]).total_seconds() >= 30 * 86400)
        if anonymised:
            assert row["name"] is None
            assert pseudonyms.setdefault(was["user_id"], row["user_id"]) == row["user_id"]
            was = was | {"name": None, "user_id": row["user_id"]}
        assert row == was
    assert pseudonyms and len(set(pseudonyms.values())) == len(pseudonyms)
    assert not set(pseudonyms.values()) & {r["user_id"] for r in old.values()}


def test_stopped_run_leaves_one_pseudonym_and_no_old_id(spark, data_root, scratch_dir, monkeypatch):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "game_events.parquet"))
    real = warehouse.write_table
    for number in (1, 2, 3):
        done = []

        def stopping(*args, **options):
            done.append(1)
            real(*args, **options)
            if len(done) == number:
                raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(warehouse, "write_table", stopping)
            with pytest.raises(Stopped):
                privacy.anonymise_lapsed_players(spark, log, scratch_dir)
    rows = privacy.anonymise_lapsed_players(spark, log, scratch_dir)
    again = privacy.anonymise_lapsed_players(spark, log, scratch_dir)
    assert rows.exceptAll(again).isEmpty()
    ids = {r.user_id for r in rows.where("anonymised").select("user_id").distinct().collect()}
    gamer = spark.read.parquet(f"{scratch_dir}/gamer")
    kept = {r.user_id for r in gamer.collect()}
    assert kept & ids and gamer.where(F.col("user_id").isin(*ids) & F.col("name").isNotNull()).isEmpty()
    stat = spark.read.parquet(f"{scratch_dir}/user_level_stat")
    assert {r.user_id for r in stat.select("user_id").distinct().collect()} == kept
    lapsed = {r.user_id for r in privacy.lapsed_players(log, 30).collect()}
    assert len(lapsed) == len(ids) and not kept & lapsed

    stored = spark.read.parquet(f"{scratch_dir}/{privacy.LOG}").drop("anonymised")
    by_country = [Telemetry(spark, rows).game_level_stat for rows in (log, stored)]
    assert by_country[0].exceptAll(by_country[1]).isEmpty() and by_country[1].exceptAll(by_country[0]).isEmpty()
