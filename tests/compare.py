"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from questlog.sqlref import reference_sql

INPUT_TABLES = ("game_events", "exchange_rates", "event_log_lines")


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (float, pd.Timestamp)) and pd.isna(value):
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dict):
        return tuple(_normalise(v) for v in value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.date() if value == value.normalize() else value.to_pydatetime()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_normalise(v) for v in value.tolist())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normalise(v) for v in row) for row in frame[columns].itertuples(index=False)]


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the DuckDB statement hold the same multiset of rows."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    columns = spark_df.columns
    # Instants compare as epoch microseconds, whatever the session time zone.
    stamps = [f.name for f in spark_df.schema.fields if isinstance(f.dataType, TimestampType)]
    got = spark_df.select(
        *[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in columns]
    ).toPandas()
    want = duckdb_result(sql, folder)
    for c in stamps:
        if c in want.columns:
            utc = pd.to_datetime(want[c], utc=True).dt.tz_localize(None)
            want[c] = [None if pd.isna(v) else (v - pd.Timestamp(0)) // pd.Timedelta(microseconds=1) for v in utc]
    assert list(want.columns) == columns, (list(want.columns), columns)
    got_rows = sorted(rows_of(got, columns), key=repr)
    want_rows = sorted(rows_of(want, columns), key=repr)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert all(_same(a, b, rel) for a, b in zip(g, w)), (g, w)
    return len(got_rows)


def assert_matches_reference(spark_df, name: str, folder: str, rel: float = 1e-9) -> int:
    return assert_same_rows(spark_df, reference_sql(name), folder, rel)
