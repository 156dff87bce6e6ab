"""Data-quality checks of the star schema: keys, required values, code lengths, foreign keys.

Parquet tables cannot enforce primary keys or NOT NULL, so these checks run as jobs before a
warehouse is replaced and on demand afterwards. Each violation is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_KEYS = {
    "gamer": ["user_id"],
    "country": ["name"],
    "time": ["day"],
    "user_level_stat": ["user_id", "date"],
    "game_level_stat": ["country", "date"],
}
REQUIRED_COUNTERS = {
    "user_level_stat": ["number_of_logins", "last_login", "session_num", "time_spent"],
    "game_level_stat": [
        "number_of_logins",
        "active_users",
        "total_revenue_usd",
        "paid_users",
        "avg_session_num",
        "session_sum",
        "session_users_count",
        "avg_time_spent",
        "time_spent_sum",
        "time_spent_users_count",
    ],
}
CODE_COLUMNS = {"gamer": "country", "country": "name"}
FOREIGN_KEYS = (
    ("user_level_stat", "user_id", "gamer", "user_id"),
    ("user_level_stat", "date", "time", "day"),
    ("game_level_stat", "country", "country", "name"),
    ("game_level_stat", "date", "time", "day"),
)


def key_text(columns: list[str]) -> Column:
    """A key as text, parts joined by '|' (dates as YYYY-MM-DD)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rule (duplicate_key, null_value, bad_length), key_value, column_name."""
    parts = []
    for table, keys in TABLE_KEYS.items():
        df = tables[table]
        parts.append(
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit("duplicate_key").alias("rule"),
                key_text(keys).alias("key_value"),
                F.lit(None).cast("string").alias("column_name"),
            )
        )
    for table, columns in REQUIRED_COUNTERS.items():
        df = tables[table]
        keys = TABLE_KEYS[table]
        for column in columns:
            parts.append(
                df.filter(F.col(column).isNull()).select(
                    F.lit(table).alias("table_name"),
                    F.lit("null_value").alias("rule"),
                    key_text(keys).alias("key_value"),
                    F.lit(column).alias("column_name"),
                )
            )
    for table, column in CODE_COLUMNS.items():
        df = tables[table]
        parts.append(
            df.filter(~F.coalesce(F.length(column) == 2, F.lit(False))).select(
                F.lit(table).alias("table_name"),
                F.lit("bad_length").alias("rule"),
                key_text(TABLE_KEYS[table]).alias("key_value"),
                F.lit(column).alias("column_name"),
            )
        )
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """fact_table, fk_column, key_value, row_key for each fact row missing from a dimension."""
    parts = []
    for fact, column, dim, dim_key in FOREIGN_KEYS:
        keys = tables[dim].select(F.col(dim_key).alias(column))
        missing = tables[fact].join(keys, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(fact).alias("fact_table"),
                F.lit(column).alias("fk_column"),
                F.col(column).cast("string").alias("key_value"),
                key_text(TABLE_KEYS[fact]).alias("row_key"),
            )
        )
    return _union(parts)
