"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from questlog.functions.columns import (
    amount_decimal,
    round_half_even,
    utc_date,
    utc_hour_bucket,
)

__all__ = ["amount_decimal", "round_half_even", "utc_date", "utc_hour_bucket"]
