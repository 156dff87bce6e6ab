"""The bucketed per-key scan equals a plain whole-history window, on random timelines."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from questlog.functions.columns import utc_hour_bucket
from questlog.operators.timeline import next_non_null, previous_non_null


@pytest.mark.parametrize("seed, width", [(1, 60), (2, 600), (3, 7)])
def test_scan_matches_plain_window(spark, seed, width):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = rng.choice(["hot"] * 6 + ["k1", "k2", "k3", "", "K1"])
        ts = rng.randint(0, 5000)
        value = rng.choice([None, None, "a", "b", "c"])
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k string, ts long, seq long, v string")
    df = df.withColumn("b", utc_hour_bucket("ts", width)).repartition("k", "b")
    got = previous_non_null(df, "k", "b", ["ts", "seq"], {"prev": F.col("v")})
    got = next_non_null(got, "k", "b", ["ts", "seq"], {"next": F.col("v")})
    before = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(1, Window.unboundedFollowing)
    want = df.select(
        "seq",
        F.last("v", ignorenulls=True).over(before).alias("prev"),
        F.first("v", ignorenulls=True).over(after).alias("next"),
    )
    got_rows = sorted(tuple(r) for r in got.select("seq", "prev", "next").collect())
    want_rows = sorted(tuple(r) for r in want.collect())
    assert got_rows == want_rows


def test_results_do_not_depend_on_partitions_or_bucket_width(spark, data_root):
    import os

    from questlog.plans.telemetry import Telemetry
    from questlog.rules import Rules
    from questlog.sources.events import read_event_log

    folder = os.path.join(data_root, "sf0.001")
    log = read_event_log(spark, os.path.join(folder, "game_events.parquet"))
    base = Telemetry(spark, log, None, Rules()).user_level_stat
    narrow = Telemetry(spark, log.repartition(3), None, Rules(bucket_seconds=300)).user_level_stat
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, narrow.collect()))
