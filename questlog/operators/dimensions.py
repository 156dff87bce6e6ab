"""The three dimensions of the star schema, derived from cleaned events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_gamer(clean: DataFrame) -> DataFrame:
    """One row per cleaned player: user_id, name and country of the kept registration."""
    return clean.groupBy("user_id").agg(
        F.any_value("name").alias("name"), F.any_value("country").alias("country")
    )


def dim_country(clean: DataFrame) -> DataFrame:
    """Distinct country codes of cleaned players, compared exactly."""
    return clean.select(F.col("country").alias("name")).distinct()


def dim_time(clean: DataFrame) -> DataFrame:
    """Distinct UTC days with a cleaned event; days without events are not filled in."""
    return clean.select(F.col("date").alias("day")).distinct()
