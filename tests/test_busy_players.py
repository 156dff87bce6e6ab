"""Only the timelines of very active players are split over tasks; results are the same either way."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from questlog.operators.cleaning import BUCKET, Cleaning
from questlog.operators.timeline import WHOLE
from questlog.plans.telemetry import Telemetry
from questlog.rules import AS_CODED, CORRECTED
from tests.events import ev, event_log, reg


def two_players(spark):
    rows = [(0, 1, "09:00", reg("busy", "DE", "Ana", "iOS")), (1, 1, "09:00", reg("calm", "FR", "Bo", "Web"))]
    for day in range(1, 9):
        rows.append((10 * day, day, "23:50", ev("login", "busy")))
        rows.append((10 * day + 1, day + 1, "00:10", ev("logout", "busy")))
    rows += [(200, 2, "23:00", ev("login", "calm")), (201, 3, "01:00", ev("logout", "calm"))]
    return event_log(spark, rows)


def test_only_busy_players_are_split(spark):
    rows = Cleaning(two_players(spark), replace(CORRECTED, split_above=10)).deduped
    buckets = {r.user_id: r.n for r in rows.groupBy("user_id").agg(F.countDistinct(BUCKET).alias("n")).collect()}
    assert buckets == {"busy": 9, "calm": 1}
    assert {r[BUCKET] for r in rows.where("user_id = 'calm'").collect()} == {WHOLE}


def test_both_rule_sets_read_the_events_stored_once(spark):
    coded = Telemetry(spark, two_players(spark), None, AS_CODED)
    corrected = coded.under(CORRECTED)
    assert corrected.cleaning.valid_bucketed.inputFiles() == coded.cleaning.valid_bucketed.inputFiles()
    want = Telemetry(spark, two_players(spark)).game_level_stat
    assert sorted(map(tuple, corrected.game_level_stat.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("rules", [CORRECTED, AS_CODED], ids=["corrected", "as-coded"])
def test_facts_do_not_depend_on_the_split(spark, rules):
    log = two_players(spark)
    facts = [
        sorted(map(tuple, Telemetry(spark, log, None, replace(rules, split_above=n)).user_level_stat.collect()))
        for n in (0, 10, 1000)
    ]
    assert len(facts[0]) == 9 + 3  # days with events of either player
    assert facts[0] == facts[1] == facts[2]
