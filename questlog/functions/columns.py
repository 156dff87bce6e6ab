"""Scalar column helpers.

Days are derived from epoch seconds arithmetically, so results do not depend on the session
time zone. Money is validated as double and only then widened to an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# From the start of year 1 to the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
# Exact money types: amounts have two places, rates eight.
AMOUNT_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(18,8)"


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar day of a Unix time in seconds; null for a time that no date can hold."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    possible = seconds.between(FIRST_SECOND, LAST_SECOND)
    return F.when(possible, F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int")))


def utc_hour_bucket(seconds: Column | str, width: int = 3600) -> Column:
    """Index of the `width`-second slice of time a Unix time falls in (monotone in time)."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(seconds / F.lit(width)).cast("long")


def round_half_even(x: Column, places: int = 3) -> Column:
    """Round to `places` decimals, ties to even, on the scaled double (as NumPy rounds)."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def amount_decimal(amount: Column) -> Column:
    """An already validated amount as an exact decimal."""
    return amount.cast(AMOUNT_TYPE)
