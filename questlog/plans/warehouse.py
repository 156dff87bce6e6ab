"""The batch job that builds the star schema, and readers and exports of a built warehouse.

Layout of a warehouse folder: one folder `version-N/` for each version, and in `_published/` an
empty marker file for each version that is complete. A version holds `gamer/`, `country/`, `time/`
(dimensions), `user_level_stat/` and `game_level_stat/` (facts, partitioned by date), and
`user_day/`, the internal user-day table both facts derive from, kept so that later loads can
merge into the facts.

Readers take the latest published version, so they see all tables old or all new. A build or
merge that stops midway leaves no marker: run again, it starts from the same published version
and writes the same new one. Older versions stay until their owner deletes them; a reset also drops
the tables that the running process has written itself.

The cleaned user-day table is stored once by player in the cluster's checkpoint folder, so that checks
and all writes reuse it without shuffling it and a lost executor does not send the job back to the raw
log.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog import storage
from questlog.config import ensure_checkpoint_dir
from questlog.operators import facts, quality
from questlog.operators.cleaning import Cleaning
from questlog.plans.files import key_ranges, sort_into_files
from questlog.plans.telemetry import Telemetry
from questlog.rules import CORRECTED, Rules

DIMENSIONS = ("gamer", "country", "time")
FACTS = ("user_level_stat", "game_level_stat")
TABLES = DIMENSIONS + FACTS
INTERNAL_USER_DAY = "user_day"
QUARANTINE = "quarantine"
CHANGES = "changes"
FUNNEL = "funnel"
RESET = "-reset"  # ends the marker of a version that a reset has emptied
PUBLISHED = "_published"


class WarehouseCheckError(RuntimeError):
    """The tables about to be written break a key, not-null or length rule."""


class MissingKeyError(WarehouseCheckError):
    """A fact about to be written names a player, country or date that its dimension lacks."""


class NoWarehouseError(FileNotFoundError):
    """Nothing has been published in a warehouse folder yet."""


def _published(spark: SparkSession, target: str) -> str:
    """The marker of the latest complete version; empty if there is none."""
    return max(storage.names_in(spark, f"{target}/{PUBLISHED}"), default="")


def published_version(spark: SparkSession, target: str) -> int:
    """The number of the latest complete version of a warehouse; 0 if there is none."""
    return int(_published(spark, target).removesuffix(RESET) or 0)


def is_built(spark: SparkSession, target: str) -> bool:
    """Whether the published tables hold the event log; not so before the first build or after a reset."""
    marker = _published(spark, target)
    return bool(marker) and not marker.endswith(RESET)


def version_path(target: str, version: int) -> str:
    return f"{target}/version-{version:06d}"


def current_path(spark: SparkSession, target: str) -> str:
    """The folder that holds the tables readers should see."""
    version = published_version(spark, target)
    if not version:
        raise NoWarehouseError(f"no published warehouse in {target}")
    return version_path(target, version)


def publish(spark: SparkSession, target: str, version: int, emptied: bool = False) -> None:
    """Switch readers to a version whose tables are all written."""
    storage.put_marker(spark, f"{target}/{PUBLISHED}/{version:06d}{RESET if emptied else ''}")


def dimensions_from_days(days: DataFrame) -> dict[str, DataFrame]:
    return {
        "gamer": days.groupBy("user_id").agg(
            F.any_value("name").alias("name"), F.any_value("country").alias("country")
        ),
        "country": days.select(F.col("country").alias("name")).distinct(),
        "time": days.select(F.col("date").alias("day")).distinct(),
    }


def tables_from_days(days: DataFrame, rules: Rules = CORRECTED) -> dict[str, DataFrame]:
    out = dimensions_from_days(days)
    out["user_level_stat"] = facts.user_level_stat_from_days(days, rules)
    out["game_level_stat"] = facts.game_level_stat_from_days(days, rules)
    return out


def check_before_write(tables: dict[str, DataFrame]) -> None:
    """Refuse to write facts with repeated keys, null counters or keys that a dimension lacks."""
    findings = quality.check_constraints(tables).filter(F.col("rule") != "bad_length")
    bad = findings.limit(5).collect()
    if bad:
        raise WarehouseCheckError(f"warehouse checks failed: {[r.asDict() for r in bad]}")
    missing = quality.check_foreign_keys(tables).limit(5).collect()
    if missing:
        raise MissingKeyError(f"facts without dimension row: {[r.asDict() for r in missing]}")


#: What the files of a table are sorted by. A fact's files each hold one date.
SORTED_BY = {
    "gamer": ["user_id"],
    "country": ["name"],
    "time": ["day"],
    "user_level_stat": ["date", "user_id"],
    "game_level_stat": ["date", "country"],
    INTERNAL_USER_DAY: ["date", "user_id"],
}


def write_table(
    df: DataFrame, path: str, sorted_by: list[str] | None = None, partition_by: str | None = None
) -> None:
    """Write a table, replacing what a stopped run may have left there.

    With `sorted_by`, files hold ranges of these columns that don't overlap, so a lookup by key opens
    few of them. A partitioned table must be sorted by its partition column first.
    """
    if sorted_by:
        df = sort_into_files(df, sorted_by)
    storage.note_made(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, folder: str, name: str) -> None:
    """Write one of the warehouse's tables, sorted and partitioned as documented."""
    by = SORTED_BY[name]
    write_table(df, os.path.join(folder, name), by, "date" if by[0] == "date" else None)


def write_sorted_tables(days: DataFrame, folder: str, rules: Rules = CORRECTED) -> DataFrame:
    """Store the dimensions and the player fact sorted by key, and list their files.

    Columns: table_name, date (of a fact's file), file_name, first_key, last_key, row_count.
    """
    tables = tables_from_days(days, rules)
    listed = []
    for name in (*DIMENSIONS, "user_level_stat"):
        write_sorted(tables[name], folder, name)
        *date, key = SORTED_BY[name]
        files = key_ranges(days.sparkSession, os.path.join(folder, name), [key], date)
        listed.append(
            files.select(
                F.lit(name).alias("table_name"),
                (F.col("date") if date else F.lit(None)).cast("date").alias("date"),
                "file_name",
                F.col(f"first_{key}").cast("string").alias("first_key"),
                F.col(f"last_{key}").cast("string").alias("last_key"),
                "row_count",
            )
        )
    return reduce(DataFrame.union, listed)


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write set-aside rows with their reasons to a quarantine table and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.parquet(path)


TABLE_SCHEMAS = {
    "gamer": "user_id string, name string, country string",
    "country": "name string",
    "time": "day date",
    "user_level_stat": (
        "user_id string, date date, number_of_logins long, last_login long, session_num long, "
        "time_spent long, inactive_days double"
    ),
    "game_level_stat": (
        "country string, date date, number_of_logins long, active_users long, "
        "total_revenue_usd double, paid_users long, avg_session_num double, session_sum long, "
        "session_users_count long, avg_time_spent double, time_spent_sum long, "
        "time_spent_users_count long"
    ),
}
TABLE_COLUMNS = {
    name: [column.split()[0] for column in schema.split(", ")] for name, schema in TABLE_SCHEMAS.items()
}


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The five tables of the published version, columns in their documented order."""
    return read_version(spark, current_path(spark, target))


def read_version(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(os.path.join(path, name))
        .select(*TABLE_COLUMNS[name])
        for name in TABLES
    }


def log_funnel(cleaning: Cleaning) -> DataFrame:
    """The cleaning funnel of a log (seq, stage, rows) with the last position in it, last_ingest_seq."""
    end = cleaning.log.agg(F.max("ingest_seq").alias("last_ingest_seq"))  # one row
    return cleaning.funnel(cleaning.log.sparkSession).crossJoin(F.broadcast(end))


def version_funnels(spark: SparkSession, target: str) -> DataFrame:
    """The funnels recorded with the published versions: version, seq, stage, rows, last_ingest_seq."""
    out = spark.createDataFrame([], "version int, seq int, stage string, rows long, last_ingest_seq long")
    for version in range(1, published_version(spark, target) + 1):
        path = os.path.join(version_path(target, version), FUNNEL)
        if storage.exists(spark, path):
            out = out.union(spark.read.parquet(path).select(F.lit(version), *out.columns[1:]))
    return out


def build_warehouse(
    spark: SparkSession,
    telemetry: Telemetry,
    target: str,
    record_funnel: bool = False,
) -> DataFrame:
    """Clean, compute both facts and the dimensions, check them and write the five tables.

    `record_funnel` keeps the log's cleaning funnel with the version (see `version_funnels`).
    Returns one row per written table with the number of rows stored in it.
    """
    telemetry.rates  # the rate list was validated when it was read; fail here if it is missing
    ensure_checkpoint_dir(spark)
    version = published_version(spark, target) + 1
    write_table(telemetry.cleaning.quarantined, os.path.join(version_path(target, version), QUARANTINE))
    funnel = log_funnel(telemetry.cleaning) if record_funnel else None
    days = telemetry.user_days  # stored by player, as the player fact, its dimension and the checks read it
    write_version(spark, target, version, days, telemetry.rules, funnel=funnel)
    return written_counts(spark, target)


def write_version(
    spark: SparkSession,
    target: str,
    version: int,
    days: DataFrame,
    rules: Rules = CORRECTED,
    deliveries: int | None = None,
    emptied: bool = False,
    funnel: DataFrame | None = None,
) -> None:
    """Derive all tables from the user-day table, check them, write them and publish the version.

    With `deliveries`, the number of delivered batches the version takes in, the version also keeps
    a report of what changed against the one before. `emptied` says that a reset asked for it;
    a `funnel` is stored with the version.
    """
    tables = tables_from_days(days, rules)
    for name in FACTS:
        tables[name] = tables[name].checkpoint(eager=True)
    check_before_write(tables)
    path = version_path(target, version)
    for name, table in {INTERNAL_USER_DAY: days, **tables}.items():
        write_sorted(table, path, name)
    if funnel is not None:
        write_table(funnel.coalesce(1), os.path.join(path, FUNNEL))  # ten rows
    if deliveries is not None:
        report = changed_rows(read_warehouse(spark, target), read_version(spark, path))
        write_table(report.withColumn("deliveries", F.lit(deliveries)), os.path.join(path, CHANGES))
    publish(spark, target, version, emptied)


TABLE_KEYS = {
    "gamer": ["user_id"],
    "country": ["name"],
    "time": ["day"],
    "user_level_stat": ["user_id", "date"],
    "game_level_stat": ["country", "date"],
}


def changed_rows(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """For each table, the rows added, removed and changed between two versions, and its rows now."""
    parts = []
    for name, keys in TABLE_KEYS.items():
        before, after = (
            tables[name].select(*keys, F.struct(*TABLE_COLUMNS[name]).alias(side))
            for tables, side in ((old, "before"), (new, "after"))
        )
        both = before.join(after, keys, "full")
        had, has = F.col("before").isNotNull(), F.col("after").isNotNull()
        parts.append(
            both.agg(
                F.count_if(~had).alias("rows_added"),
                F.count_if(~has).alias("rows_removed"),
                F.count_if(had & has & ~F.col("before").eqNullSafe(F.col("after"))).alias("rows_changed"),
                F.count_if(has).alias("row_count"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, parts)


def reset_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Replace the warehouse by empty typed tables, and report what each table held before.

    The tables before are dropped, facts first, if this process has written them; those of earlier
    runs stay on disk, unpublished, until their owner deletes them. Works on a folder without a
    warehouse as well. Returns table_name, rows_removed, row_count (0) and the typed columns.
    """
    before = published_version(spark, target)
    held = {r[0]: r[1] for r in written_counts(spark, target).collect()} if before else {}
    empty = spark.createDataFrame([], facts.USER_DAY_SCHEMA)
    write_version(spark, target, before + 1, empty, emptied=True)
    for version in range(1, before + 1):
        for name in (*FACTS, INTERNAL_USER_DAY, *DIMENSIONS):
            storage.drop_made(spark, os.path.join(version_path(target, version), name))
    rows = [
        (name, held.get(name, 0), 0, sorted(f"{f.name} {f.dataType.simpleString()}" for f in df.schema))
        for name, df in read_warehouse(spark, target).items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_removed long, row_count long, columns array<string>"
    )


def written_counts(spark: SparkSession, target: str) -> DataFrame:
    stored = read_warehouse(spark, target)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in stored.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_user_stats_json(spark: SparkSession, target: str, out_dir: str) -> DataFrame:
    """Write per-player daily statistics as JSON lines with a fixed key order; read them back."""
    stored = read_warehouse(spark, target)
    rows = stored["user_level_stat"].join(stored["gamer"], "user_id", "left")
    record = F.struct(
        "user_id",
        "name",
        "country",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "number_of_logins",
        "session_num",
        "time_spent",
        "last_login",
        "inactive_days",
    )
    rows.select(F.to_json(record, {"ignoreNullFields": "false"}).alias("value")).write.mode(
        "overwrite"
    ).text(out_dir)
    back = spark.read.text(out_dir)
    return back.select(
        F.get_json_object("value", "$.user_id").alias("user_id"),
        F.to_date(F.get_json_object("value", "$.date")).alias("date"),
        F.col("value").alias("json"),
    )


def export_game_stats_json(spark: SparkSession, target: str, out_dir: str) -> DataFrame:
    """Write per-country daily statistics as JSON lines with a fixed key order; read them back."""
    stored = read_warehouse(spark, target)
    record = F.struct(
        "country",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "number_of_logins",
        "active_users",
        "total_revenue_usd",
        "paid_users",
        "avg_session_num",
        "avg_time_spent",
    )
    stored["game_level_stat"].select(
        F.to_json(record, {"ignoreNullFields": "false"}).alias("value")
    ).write.mode("overwrite").text(out_dir)
    back = spark.read.text(out_dir)
    return back.select(
        F.get_json_object("value", "$.country").alias("country"),
        F.to_date(F.get_json_object("value", "$.date")).alias("date"),
        F.col("value").alias("json"),
    )
