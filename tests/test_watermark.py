"""Live country logins ignore logins that arrive after the lateness limit has passed their day."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from questlog.streaming import logins
from tests.events import epoch

LINES = pa.schema(
    [
        ("record_offset", pa.int64()),
        ("log_file", pa.string()),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("line", pa.string()),
    ]
)


def delivery(folder, name, first_offset, stamps, received=None):
    # Made-up players and clients.
    rows = []
    for i, (user, ts) in enumerate(stamps):
        line = json.dumps({"event_type": "login", "event_timestamp": ts, "event_data": {"user_id": user}})
        arrival = received if received is not None else ts
        rows.append((first_offset + i, name, dt.datetime.fromtimestamp(arrival, tz=dt.timezone.utc), line))
    table = pa.Table.from_pylist(
        [dict(zip(LINES.names, r)) for r in rows], schema=LINES
    )
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    # The file stream picks up deliveries in the order they arrived (modification time).
    arrived = 1_700_000_000 + first_offset
    os.utime(path, (arrived, arrived))


def test_late_login_after_watermark_is_ignored(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    delivery(source, "a", 0, [("u1", epoch(1, "10:00")), ("u2", epoch(1, "11:00"))])
    delivery(source, "b", 10, [("u1", epoch(4, "10:00"))])
    delivery(source, "c", 20, [("u2", epoch(1, "12:00")), ("u1", epoch(4, "12:00"))], received=epoch(4, "12:00"))
    gamer = spark.createDataFrame([("u1", "DE"), ("u2", "FR")], "user_id string, country string")
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    logins.start_country_logins(spark, str(source), gamer, out, progress, lateness="1 day", max_files_per_trigger=1)
    got = {(r["country"], str(r["date"])): r["logins"] for r in logins.country_logins(spark, out).collect()}
    assert got == {("DE", "2024-01-01"): 1, ("FR", "2024-01-01"): 1, ("DE", "2024-01-04"): 2}


def test_copies_fast_clocks_and_new_players(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    ten = epoch(4, "10:00")
    delivery(source, "a", 0, [("u1", ten), ("u1", ten), ("u1", ten + 60)])
    delivery(source, "b", 10, [("u1", epoch(25, "10:00"))], received=ten)  # a clock three weeks ahead
    delivery(source, "c", 20, [("u1", ten), ("u1", ten + 120), ("new", ten + 120)], received=ten + 200)
    joined = {"event_type": "registration", "event_timestamp": ten + 300,
              "event_data": {"user_id": "new", "country": "FR", "device_os": "iOS"}}
    row = (30, "d", dt.datetime.fromtimestamp(ten + 301, tz=dt.timezone.utc), json.dumps(joined))
    pq.write_table(pa.Table.from_pylist([dict(zip(LINES.names, row))], schema=LINES), source / "d.parquet")
    os.utime(source / "d.parquet", (1_700_000_030, 1_700_000_030))
    delivery(source, "e", 40, [("new", ten + 400)])
    gamer = spark.createDataFrame([("u1", "DE")], "user_id string, country string")
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    for _ in range(2):  # the second run finds nothing new
        logins.start_country_logins(spark, str(source), gamer, out, progress, max_files_per_trigger=1)
    got = {(r["country"], str(r["date"])): r["logins"] for r in logins.country_logins(spark, out).collect()}
    assert got == {("DE", "2024-01-04"): 3, ("FR", "2024-01-04"): 1}
