"""Cleaning rules and the two rule presets.

`CORRECTED` is the default: it applies the cleaning rules as they are meant. `AS_CODED` is the
legacy rule set, kept so that results can be compared with tables built under it:

- `lag_per_user=False`: the "previous event" of a player's first event is the last event of the
  player before it in user_id order, so a player can lose an event to another player's history.
- `require_session=False`: purchases are never dropped for lying outside a session.
- `keep_days_without_login=False`: the per-country fact only has rows for days with a login.
- `keep_unnamed_users=False`: players whose registration has no name get no per-player rows and
  are missing from the session figures of the per-country fact.
"""

from __future__ import annotations

from dataclasses import dataclass

# Accepted values, compared exactly (case and spaces count).
ACCEPTED_DEVICE_OS = ("Web", "iOS", "Android")
ACCEPTED_AMOUNTS = (0.99, 1.99, 2.99, 4.99, 9.99)
USD = "USD"
ACCEPTED_CURRENCIES = ("EUR", USD)

# Event types with a meaning; any other type passes validation unchanged.
REGISTRATION = "registration"
LOGIN = "login"
LOGOUT = "logout"
TRANSACTION = "transaction"
BOUNDARY_TYPES = (LOGIN, LOGOUT, REGISTRATION)


@dataclass(frozen=True)
class Rules:
    device_os: tuple[str, ...] = ACCEPTED_DEVICE_OS
    amounts: tuple[float, ...] = ACCEPTED_AMOUNTS
    currencies: tuple[str, ...] = ACCEPTED_CURRENCIES
    lag_per_user: bool = True
    require_session: bool = True
    keep_days_without_login: bool = True
    keep_unnamed_users: bool = True
    # Width of the time buckets that split one player's timeline across tasks. With whole days a
    # player's day lies in one task, so that daily figures need no further shuffle.
    bucket_seconds: int = 86400
    # Only players with more log rows than this are split.
    split_above: int = 100_000


CORRECTED = Rules()
AS_CODED = Rules(
    lag_per_user=False,
    require_session=False,
    keep_days_without_login=False,
    keep_unnamed_users=False,
)
