"""Edge cases of the cleaning and the facts, each on a tiny made-up log."""

import pytest
from pyspark.sql import functions as F

from questlog import CORRECTED
from questlog.operators import stats
from questlog.plans.telemetry import Telemetry
from questlog.sources.rates import DuplicateRateError, check_unique_currencies, parse_exchange_rates
from tests.events import ev, event_log, rates, reg, tx


def run(spark, rows, rate_pairs=(("USD", "1"), ("EUR", "1.3"))):
    return Telemetry(spark, event_log(spark, rows), parse_exchange_rates(rates(spark, rate_pairs)), CORRECTED)


def kept(t):
    return sorted(r["ingest_seq"] for r in t.clean.collect())


def test_invalid_first_copy_takes_valid_copy_with_it(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:02", tx("u", 3.5, "USD")),
        (4, 1, "10:02", tx("u", 0.99, "USD")),
    ])
    assert kept(t) == [1, 2]


def test_login_earlier_on_registration_day_is_kept(spark):
    t = run(spark, [(1, 1, "09:00", ev("login", "u")), (2, 1, "10:00", reg("u", "DE", "U", "Web"))])
    assert kept(t) == [1, 2]


def test_same_day_registrations_first_in_log_wins(spark):
    t = run(spark, [
        (1, 1, "18:00", reg("u", "FR", "Later", "Web")),
        (2, 1, "08:00", reg("u", "DE", "Earlier", "Web")),
    ])
    rows = t.clean.collect()
    assert [(r["ingest_seq"], r["country"], r["name"]) for r in rows] == [(1, "FR", "Later")]


def test_bad_os_then_valid_registration_keeps_player_from_second(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "ios")),
        (2, 2, "10:00", reg("u", "DE", "U", "iOS")),
        (3, 1, "11:00", ev("login", "u")),
        (4, 2, "11:00", ev("login", "u")),
    ])
    assert kept(t) == [2, 4]


def test_bad_country_then_valid_registration_drops_player(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DEU", "U", "Web")),
        (2, 2, "10:00", reg("u", "DE", "U", "Web")),
        (3, 2, "11:00", ev("login", "u")),
    ])
    assert kept(t) == []


def test_second_logout_timed_from_first(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:05", ev("logout", "u")),
        (4, 1, "10:06", tx("u", 0.99, "USD")),
        (5, 1, "10:09", ev("logout", "u")),
    ])
    secs = {r["ingest_seq"]: r["seconds"] for r in t.session_durations.collect()}
    assert secs == {3: 240, 5: 240}
    row = t.user_level_stat.first()
    assert (row["session_num"], row["time_spent"]) == (2, 480)


def test_logout_without_opener_is_zero_second_session(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", tx("u", 0.99, "USD")),
        (3, 1, "10:05", ev("logout", "u")),
    ])
    game = t.game_level_stat.first()
    assert (game["session_sum"], game["session_users_count"]) == (1, 1)
    assert (game["time_spent_sum"], game["time_spent_users_count"], game["avg_time_spent"]) == (0, 0, 0.0)


def test_active_users_add_up_player_days(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:02", ev("logout", "u")),
        (4, 2, "10:01", ev("login", "u")),
    ])
    assert stats.game_stat_total(t.game_level_stat).first()["active_users"] == 2


def test_missing_rate_adds_nothing(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:02", tx("u", 1.99, "EUR")),
        (4, 1, "10:03", tx("u", 0.99, "USD")),
    ], rate_pairs=(("USD", "1"), ("EUR", None)))
    assert t.game_level_stat.first()["total_revenue_usd"] == pytest.approx(0.99)
    amounts = {r["currency"]: r["amount_usd"] for r in t.transactions_usd.collect()}
    assert amounts == {"EUR": None, "USD": 0.99}


def test_repeated_currency_is_refused(spark):
    with pytest.raises(DuplicateRateError):
        check_unique_currencies(parse_exchange_rates(rates(spark, (("EUR", "1.3"), ("EUR", "1.1")))))


def test_login_and_logout_in_one_second_follow_log_order(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:05", ev("logout", "u")),
        (4, 1, "10:05", ev("login", "u")),
    ])
    assert kept(t) == [1, 2, 3, 4]


def test_user_parameter_with_quote_is_data(spark):
    t = run(spark, [(1, 1, "10:00", reg("o'brien", "IE", "O", "Web")), (2, 1, "10:01", ev("login", "o'brien"))])
    got = stats.user_stat_all_time(t.user_level_stat, t.dim_gamer, "o'brien").collect()
    assert [(r["user_id"], r["number_of_logins"]) for r in got] == [("o'brien", 1)]
    assert stats.user_stat_all_time(t.user_level_stat, t.dim_gamer, "x' OR '1'='1").count() == 0


def test_off_list_amount_and_os_case_are_dropped(spark):
    t = run(spark, [
        (1, 1, "10:00", reg("u", "DE", "U", "Web")),
        (2, 1, "10:01", ev("login", "u")),
        (3, 1, "10:02", tx("u", 0.991, "USD")),
        (4, 1, "10:00", reg("v", "DE", "V", "ios")),
    ])
    assert kept(t) == [1, 2]


def test_blank_campaign_counts_as_paid(spark):
    t = run(spark, [(1, 1, "10:00", reg("u", "DE", "U", "Web", " ")), (2, 1, "10:00", reg("v", "DE", "V", "Web", ""))])
    assert t.game_level_stat.first()["paid_users"] == 1


def test_average_rounds_half_to_even(spark):
    rows = []
    seq = 0
    for i in range(16):
        user = f"p{i}"
        for kind, clock in (("registration", "10:00"), ("login", "10:01"), ("logout", "10:02")):
            seq += 1
            rows.append((seq, 1, clock, reg(user, "DE", "P", "Web") if kind == "registration" else ev(kind, user)))
    seq += 1
    rows.append((seq, 1, "10:03", ev("login", "p0")))
    seq += 1
    rows.append((seq, 1, "10:04", ev("logout", "p0")))
    game = run(spark, rows).game_level_stat.first()
    assert (game["session_sum"], game["session_users_count"], game["avg_session_num"]) == (17, 16, 1.062)


def test_empty_log(spark):
    t = run(spark, [])
    total = stats.game_stat_total(t.game_level_stat).collect()
    assert len(total) == 1 and all(v is None for v in total[0])
    assert stats.game_stat_by_country(t.game_level_stat, "DE").count() == 0
    assert t.user_level_stat.count() == 0


def test_rows_without_user_or_type_are_set_aside(spark):
    log = event_log(spark, [(1, 1, "10:00", reg("u", "DE", "U", "Web")), (2, 1, "10:01", ev("login", None))])
    log = log.unionByName(log.limit(1).select(F.lit(3).cast("long").alias("ingest_seq"), "received_at",
                                              F.lit(None).cast("string").alias("event_type"), "event_timestamp", "event_data"))
    t = Telemetry(spark, log, None, CORRECTED)
    reasons = {r["ingest_seq"]: r["reason"] for r in t.cleaning.quarantined.collect()}
    assert reasons == {2: "missing_user_id", 3: "missing_event_type"}
