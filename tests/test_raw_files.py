"""Raw log files read in blocks of different size. All files and events are made up."""

import json

import pytest

from questlog.sources.raw_files import first_copies, read_raw_lines, unusable_lines


def made_up_files():
    """Path and lines of a few files, with copies of events within and across files."""
    event = lambda n, name: json.dumps({
        "event_type": "login", "event_timestamp": 1_700_000_000 + n,
        "event_data": {"user_id": f"player-{n % 5}", "name": name},
    })
    lines = [event(n % 170, f"näme {n}") if n % 7 else ("", "{broken", "é" * 40, "\r")[n // 7 % 4] for n in range(900)]
    return {"b/late+1.jsonl": lines[:500], "a/first file.jsonl": lines[500:899], "a/one.jsonl": lines[899:], "c/none.jsonl": []}


@pytest.mark.parametrize("block", ["64b", "1k", "128m"])
def test_numbers_do_not_depend_on_blocks(spark, tmp_path, block):
    expected, kept = [], {}
    for name, lines in sorted(made_up_files().items()):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        for number, line in enumerate(lines, 1):
            usable = line.startswith('{"event')
            expected.append((name, number, None if usable else line))
            if usable:
                event = json.loads(line)
                kept.setdefault((event["event_timestamp"], event["event_data"]["user_id"]),
                                (name, number, event["event_data"]["name"]))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "16b")
        lines = read_raw_lines(spark, str(tmp_path))
        found = lines.select("log_file", "line_number", "line").collect()
        first = first_copies(lines).select("log_file", "line_number", "name").collect()
        reasons = {(r.line, r.reason) for r in unusable_lines(lines).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, first)) == sorted(kept.values())
    assert reasons == {("", "empty"), ("{broken", "not_json"), ("é" * 40, "not_json"), ("\r", "not_json")}


def test_no_files(spark, tmp_path):
    (tmp_path / "empty.jsonl").write_bytes(b"")
    assert first_copies(read_raw_lines(spark, str(tmp_path))).count() == 0
