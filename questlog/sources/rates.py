"""The exchange-rate list: one USD rate per currency, kept by hand as decimal text.

Rates are read as exact decimals. A list that names a currency twice is refused, since joining
it would multiply purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.columns import RATE_TYPE
from questlog.rules import Rules


class DuplicateRateError(ValueError):
    """The rate list names at least one currency more than once."""


def parse_exchange_rates(raw: DataFrame) -> DataFrame:
    """currency unchanged; rate_to_usd as decimal(18,8), null for null or non-numeric text."""
    rate = F.col("rate_to_usd").cast("string").try_cast(RATE_TYPE)
    return raw.select(F.col("currency"), rate.alias("rate_to_usd"))


def check_unique_currencies(rates: DataFrame) -> None:
    """Fail if any currency occurs twice. Runs one small aggregation over the list."""
    repeated = rates.groupBy("currency").count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        names = ", ".join(repr(r["currency"]) for r in repeated)
        raise DuplicateRateError(f"exchange rates list a currency more than once: {names}")


def read_exchange_rates(spark: SparkSession, path: str) -> DataFrame:
    """The validated rate list; raises DuplicateRateError before returning a repeated currency."""
    rates = parse_exchange_rates(spark.read.parquet(path))
    check_unique_currencies(rates)
    return rates


def usable_rates(rates: DataFrame, rules: Rules) -> DataFrame:
    """Rates of the accepted purchase currencies only.

    After the uniqueness check this holds at most one row per accepted currency, a bound fixed
    by the rules, so joins may broadcast it whatever the size of the list.
    """
    return rates.filter(F.col("currency").isin(list(rules.currencies)))
