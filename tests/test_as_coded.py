"""The legacy comparison across players, with ids that share a long prefix."""

from questlog import AS_CODED
from questlog.operators.cleaning import Cleaning
from tests.events import ev, event_log, reg


def test_previous_player_over_several_ranges(spark):
    users = [f"a-long-common-prefix-{i:03d}" for i in range(40)]
    rows, seq = [], 0
    for i, user in enumerate(users):
        kinds = [reg(user, "DE", "n", "iOS"), ev("login", user), ev("logout", user)][: 1 + i % 3]
        for minute, event in enumerate(kinds):
            seq += 1
            rows.append((seq, 1, f"10:{minute:02d}", event))
    cleaning = Cleaning(event_log(spark, rows).repartition(5), AS_CODED)
    first = cleaning.with_previous.filter("event_type = 'registration'").orderBy("user_id").collect()
    last_types = [("registration", "login", "logout")[i % 3] for i in range(40)]
    assert [r.prev_type for r in first] == [None, *last_types[:-1]]
