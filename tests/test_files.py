"""File layout: ranges that don't overlap, and lookups that read a small share of the rows."""

import os
from collections import defaultdict

import pytest

from questlog import catalog


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sorted_files_hold_the_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    files = defaultdict(list)
    for row in catalog.sorted_warehouse_tables(spark, folder).collect():
        assert row.row_count > 0 and (row.date is None) == (row.table_name != "user_level_stat")
        files[row.table_name, row.date].append((row.first_key, row.last_key, row.row_count))
    keys = defaultdict(list)
    for name, rows in (
        ("gamer", catalog.dim_gamer(spark, folder).select("user_id")),
        ("country", catalog.dim_country(spark, folder).select("name")),
        ("time", catalog.dim_time(spark, folder).select("day")),
    ):
        keys[name, None] = [str(r[0]) for r in rows.collect()]
    for row in catalog.user_level_stat(spark, folder).collect():
        keys["user_level_stat", row.date].append(row.user_id)
    assert set(files) == set(keys)
    for table, ranges in files.items():
        ranges.sort()
        assert all(a[1].encode() < b[0].encode() for a, b in zip(ranges, ranges[1:]))
        assert (ranges[0][0], ranges[-1][1]) == (min(keys[table]), max(keys[table]))
        assert sum(r[2] for r in ranges) == len(keys[table])


def test_both_lookups_read_a_small_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    files = catalog.stat_lookup_files(spark, folder).collect()
    stat = catalog.user_level_stat(spark, folder).select("user_id", "date").collect()
    total = len(stat)
    assert sum(f.row_count for f in files) == total and len({f.file_name for f in files}) == len(files)
    for first, last, values in (
        ("first_user_id", "last_user_id", {r.user_id for r in stat}),
        ("first_date", "last_date", {r.date for r in stat}),
    ):
        read = sum(f.row_count for v in values for f in files if f[first] <= v <= f[last])
        assert read / len(values) / total < 0.2
