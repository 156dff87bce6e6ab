"""A 29-event log that trips every cleaning rule, with expected facts under both rule sets."""

import datetime as dt

import pytest

from questlog import AS_CODED, CORRECTED
from questlog.operators import stats
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import parse_exchange_rates
from tests.events import ev, event_log, rates, reg, tx

GOLDEN = [
    (1, 1, "10:00", reg("a", "DE", "Ana", "iOS", "ads")),
    (2, 1, "10:01", ev("login", "a")),
    (3, 1, "10:01", ev("login", "a")),  # resent copy
    (4, 1, "10:02", tx("a", 1.99, "EUR")),
    (5, 1, "10:03", tx("a", 0.99, "USD")),
    (6, 1, "10:04", tx("a", 3.50, "USD")),  # amount not accepted
    (7, 1, "10:05", tx("a", 0.99, "GBP")),  # currency not accepted
    (8, 1, "10:11", ev("logout", "a")),
    (9, 1, "10:12", tx("a", 4.99, "USD")),  # after the logout
    (10, 1, "10:13", tx("a", 9.99, "USD")),
    (11, 3, "23:50", ev("login", "a")),
    (12, 3, "23:55", ev("login", "a")),  # repeated type
    (13, 4, "00:10", ev("logout", "a")),
    (14, 2, "09:00", reg("a", "FR", "Ana", "Web")),  # second registration
    (15, 1, "08:00", ev("login", "b")),  # before the registration day
    (16, 2, "09:00", reg("b", "FR", "Bo", "Web", "")),
    (17, 2, "09:01", ev("logout", "b")),  # logout straight after registering
    (18, 2, "09:02", ev("login", "b")),
    (19, 1, "12:00", reg("c", "US", "Cy", "Android")),
    (20, 1, "13:00", reg("d", "DE", "Di", "Web", "ads")),
    (21, 1, "13:01", ev("login", "d")),
    (22, 1, "13:06", ev("logout", "d")),
    (23, 1, "14:00", reg("e", "DE", "Ed", "Symbian")),
    (24, 1, "14:01", ev("login", "e")),
    (25, 1, "15:00", reg("f", "DEU", "Fi", "Web")),
    (26, 1, "15:01", ev("login", "f")),
    (27, 1, "16:00", reg("g", "DE", None, "iOS")),
    (28, 1, "16:01", ev("login", "g")),
    (29, 1, "16:03", ev("logout", "g")),
]


def jan(day):
    return dt.date(2024, 1, day)


USER_DAYS_BOTH = {
    ("a", jan(1)): (1, 0, 1, 600, 0.0),
    ("a", jan(3)): (1, 2, 0, 0, 0.0),
    ("a", jan(4)): (0, 0, 1, 1200, 0.0),
    ("b", jan(2)): (1, 0, 0, 0, None),
    ("c", jan(1)): (0, 0, 0, 0, None),
}
USER_DAYS_CORRECTED_ONLY = {
    ("d", jan(1)): (1, 0, 1, 300, 3.0),
    ("g", jan(1)): (1, 0, 1, 120, 3.0),
}

# country, day -> logins, active, revenue, paid, (avg, sum, users) sessions, (avg, sum, users) time
GAME_CORRECTED = {
    ("DE", jan(1)): (3, 3, 3.577, 2, 1.0, 3, 3, 340.0, 1020, 3),
    ("DE", jan(3)): (1, 1, 0.0, 0, 0.0, 0, 0, 0.0, 0, 0),
    ("DE", jan(4)): (0, 0, 0.0, 0, 1.0, 1, 1, 1200.0, 1200, 1),
    ("FR", jan(2)): (1, 1, 0.0, 0, 0.0, 0, 0, 0.0, 0, 0),
    ("US", jan(1)): (0, 0, 0.0, 0, 0.0, 0, 0, 0.0, 0, 0),
}
GAME_AS_CODED = {
    ("DE", jan(1)): (2, 2, 18.557, 1, 1.0, 1, 1, 600.0, 600, 1),
    ("DE", jan(3)): (1, 1, 0.0, 0, 0.0, 0, 0, 0.0, 0, 0),
    ("FR", jan(2)): (1, 1, 0.0, 0, 0.0, 0, 0, 0.0, 0, 0),
}


@pytest.fixture(scope="module")
def golden(spark):
    log = event_log(spark, GOLDEN)
    rate_list = parse_exchange_rates(rates(spark))
    return {
        "corrected": Telemetry(spark, log, rate_list, CORRECTED),
        "as_coded": Telemetry(spark, log, rate_list, AS_CODED),
    }


def _by_key(df, key):
    rows = df.collect()
    return {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in rows}


def test_surviving_events(golden):
    assert golden["corrected"].clean.count() == 16
    assert golden["as_coded"].clean.count() == 15


def test_user_level_stat_corrected(golden):
    got = _by_key(golden["corrected"].user_level_stat, ["user_id", "date"])
    assert got == {**USER_DAYS_BOTH, **USER_DAYS_CORRECTED_ONLY}


def test_user_level_stat_as_coded(golden):
    got = _by_key(golden["as_coded"].user_level_stat, ["user_id", "date"])
    assert got == USER_DAYS_BOTH


@pytest.mark.parametrize("preset, expected", [("corrected", GAME_CORRECTED), ("as_coded", GAME_AS_CODED)])
def test_game_level_stat(golden, preset, expected):
    got = _by_key(golden[preset].game_level_stat, ["country", "date"])
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row), key


@pytest.mark.parametrize(
    "preset, expected",
    [("corrected", (5, 5, 3.577, 2, 1.0, 555.0)), ("as_coded", (4, 4, 18.557, 1, 1.0, 600.0))],
)
def test_game_stat_total(golden, preset, expected):
    row = stats.game_stat_total(golden[preset].game_level_stat).first()
    assert tuple(row) == pytest.approx(expected)


def test_funnel_never_grows_and_ends_at_clean(spark, golden):
    rows = golden["corrected"].cleaning.funnel(spark).orderBy("seq").collect()
    counts = [r["rows"] for r in rows]
    assert counts[0] == 29 and counts[-1] == 16
    assert all(a >= b for a, b in zip(counts, counts[1:]))


def test_rejection_rules(golden):
    rules = {r["ingest_seq"]: r["rule"] for r in golden["corrected"].cleaning.rejections.collect()}
    assert rules == {
        3: "duplicate",
        6: "bad_transaction",
        7: "bad_transaction",
        9: "out_of_session",
        10: "out_of_session",
        12: "repeated_type",
        14: "extra_registration",
        15: "before_registration",
        17: "orphan_logout",
        23: "bad_device_os",
        24: "bad_country",
        25: "bad_country",
        26: "bad_country",
    }


def test_as_coded_drops_registration_after_previous_players_registration(golden):
    kept = {r["ingest_seq"] for r in golden["as_coded"].clean.collect()}
    assert 20 not in kept and 21 not in kept and 22 not in kept
    assert {9, 10} <= kept
