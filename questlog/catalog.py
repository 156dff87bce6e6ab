"""Every query of the library as a function of (spark, folder).

`folder` holds the input tables as Parquet, one per table: `game_events.parquet` (the raw
event log), `exchange_rates.parquet` (USD rates as decimal text) and `event_log_lines.parquet`
(raw JSON-lines deliveries not yet loaded). Each function returns a DataFrame; the cleaned events, and
the tables and files that some of them write, are computed when it is called.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog import storage
from questlog.config import fresh_work_dir
from questlog.operators import analytics, daily, dimensions, facts, journeys, models, quality, reports, stats
from questlog.plans import files, incremental, privacy, warehouse
from questlog.plans.history import PlayerHistory, catch_up
from questlog.plans.stored_stats import StoredStatistics, requests_from_events
from questlog.plans.telemetry import Telemetry
from questlog.rules import AS_CODED, CORRECTED, Rules
from questlog.sources import events, lines
from questlog.streaming import counts as stream_counts
from questlog.streaming import dedup as stream_dedup
from questlog.streaming import ingest
from questlog.streaming import logins as stream_logins
from questlog.streaming import sessions as stream_sessions
from questlog.sources import rates as rate_source

# Parameters of the single-key queries when none are given: the busiest country, a day in the
# middle of the data and the load-test account.
DEFAULT_COUNTRY = "DE"
DEFAULT_DATE = "2025-04-01"
DEFAULT_USER = "5e1f0c2a-9b7d-4c3e-8a41-0d6b2f7c9e13"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def telemetry(
    spark: SparkSession, folder: str, rules: Rules = CORRECTED, with_rates: bool = True
) -> Telemetry:
    return Telemetry.from_paths(
        spark,
        table_path(folder, "game_events"),
        table_path(folder, "exchange_rates") if with_rates else None,
        rules,
    )


# ---- sources --------------------------------------------------------------------------------


def read_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate list as exact decimals; fails on a currency listed twice."""
    return rate_source.read_exchange_rates(spark, table_path(folder, "exchange_rates"))


# ---- cleaning -------------------------------------------------------------------------------


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving events with each player's registration country and name."""
    return telemetry(spark, folder, with_rates=False).clean_once


def clean_events_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning under the legacy rule set (cross-player lag, purchases unchecked)."""
    return telemetry(spark, folder, AS_CODED, with_rates=False).clean


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """First copy of each (event_type, event_timestamp, user_id) and its number of copies."""
    deduped = telemetry(spark, folder, with_rates=False).cleaning.deduped
    return deduped.select("ingest_seq", "event_type", "event_timestamp", "user_id", "copies")


def first_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's kept registration among those with an accepted device."""
    return telemetry(spark, folder, with_rates=False).cleaning.registrations_only.first_registration


def previous_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """For rows left before the sequence rules: the player's previous type and boundary."""
    rows = telemetry(spark, folder, with_rates=False).cleaning.with_previous
    return rows.select("ingest_seq", "user_id", "event_type", "prev_type", "prev_boundary")


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows remaining after each of the ten cleaning stages."""
    return telemetry(spark, folder, with_rates=False).cleaning.funnel(spark)


def funnel_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning funnel for each registration country, to see which markets send dirty data."""
    return telemetry(spark, folder, with_rates=False).cleaning.funnel_by_country(spark)


def cleaning_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped log row with the first rule that dropped it."""
    return telemetry(spark, folder, with_rates=False).cleaning.rejections


# ---- facts ----------------------------------------------------------------------------------


def user_level_stat(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder, with_rates=False).user_level_stat


def user_level_stat_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder, AS_CODED, with_rates=False).user_level_stat


def game_level_stat(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder).game_level_stat


def game_level_stat_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder, AS_CODED).game_level_stat


def transactions_usd(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder).transactions_usd


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder, with_rates=False).session_durations


def dim_gamer(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_gamer(telemetry(spark, folder, with_rates=False).clean_once)


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_country(telemetry(spark, folder, with_rates=False).clean_once)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_time(telemetry(spark, folder, with_rates=False).clean_once)


# ---- statistics queries ---------------------------------------------------------------------


def game_stat_total(spark: SparkSession, folder: str) -> DataFrame:
    return stats.game_stat_total(telemetry(spark, folder).game_level_stat)


def game_stat_by_country(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return stats.game_stat_by_country(telemetry(spark, folder).game_level_stat, country)


def game_stat_by_date(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    return stats.game_stat_by_date(telemetry(spark, folder).game_level_stat, date)


def game_stat_country_date(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, date: str = DEFAULT_DATE
) -> DataFrame:
    return stats.game_stat_country_date(telemetry(spark, folder).game_level_stat, country, date)


def game_stat_cube(spark: SparkSession, folder: str) -> DataFrame:
    return stats.game_stat_cube(telemetry(spark, folder).game_level_stat)


def rollup_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return stats.rollup_user_stats(t.user_level_stat, t.dim_gamer)


def user_stat_all_time(spark: SparkSession, folder: str, user_id: str = DEFAULT_USER) -> DataFrame:
    """One player's totals. Only the end of the data needs the other players' events."""
    t = telemetry(spark, folder, with_rates=False)
    mine = t.clean_bucketed.filter(F.col("user_id") == user_id)
    days = Telemetry.days_of(mine, t.rules)
    stat = facts.user_level_stat_from_days(days, t.rules, all_dates=t.clean)
    return stats.user_stat_all_time(stat, dimensions.dim_gamer(mine), user_id)


def user_stat_on_date(
    spark: SparkSession, folder: str, user_id: str = DEFAULT_USER, date: str = DEFAULT_DATE
) -> DataFrame:
    """One player's day. All rules look at each player alone, so only their events are read."""
    log = events.read_event_log(spark, table_path(folder, "game_events"))
    t = Telemetry(spark, log.filter(F.col("event_data.user_id") == user_id), materialize=False)
    return stats.user_stat_on_date(t.user_level_stat, t.dim_gamer, user_id, date)


# ---- daily components -----------------------------------------------------------------------


def user_daily_logins(spark: SparkSession, folder: str) -> DataFrame:
    return daily.user_daily_logins(telemetry(spark, folder, with_rates=False).user_days_once)


def user_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return daily.user_daily_sessions(telemetry(spark, folder, with_rates=False).user_days_once)


def country_daily_logins(spark: SparkSession, folder: str) -> DataFrame:
    return daily.country_daily_logins(telemetry(spark, folder, with_rates=False).user_days_once)


def daily_revenue_usd(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_revenue_usd(telemetry(spark, folder).user_days_once)


def daily_campaign_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_campaign_registrations(telemetry(spark, folder, with_rates=False).user_days_once)


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_session_stats(telemetry(spark, folder, with_rates=False).game_level_stat)


def login_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return daily.login_gap_days(t.user_level_stat, t.user_days)


def dataset_end_date(spark: SparkSession, folder: str) -> DataFrame:
    return daily.dataset_end_date(telemetry(spark, folder, with_rates=False).user_days_once)


def user_inactive_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily.user_inactive_days(telemetry(spark, folder, with_rates=False).user_days)


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return daily.reconcile_facts(t.user_level_stat, t.dim_gamer, t.game_level_stat)


# ---- raw-log reports ------------------------------------------------------------------------


def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invalid_value_report(telemetry(spark, folder, with_rates=False).cleaning.complete)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_event_report(telemetry(spark, folder, with_rates=False).cleaning.complete)


def registration_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    c = telemetry(spark, folder, with_rates=False).cleaning.registrations_only
    return reports.registration_conflicts(c.deduped, c.first_registration)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrival_report(telemetry(spark, folder, with_rates=False).cleaning.flat)


def heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_users(telemetry(spark, folder, with_rates=False).cleaning.flat)


def orphan_user_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_user_events(telemetry(spark, folder, with_rates=False).cleaning.registered)


# ---- analytics ------------------------------------------------------------------------------


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_active_users(telemetry(spark, folder, with_rates=False).user_days)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_active_users(telemetry(spark, folder, with_rates=False).clean_once)


def user_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder).lifetime_value


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_spenders(telemetry(spark, folder).lifetime_value)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_concentration(telemetry(spark, folder).lifetime_value)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return analytics.campaign_performance(t.players, t.user_days)


def revenue_by_device_os(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return analytics.revenue_by_device_os(t.transactions_usd, t.players)


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_currency(telemetry(spark, folder).transactions_usd)


def first_purchase_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return analytics.first_purchase_latency(t.clean, t.players)


def login_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.login_hour_heatmap(telemetry(spark, folder, with_rates=False).clean_once)


def new_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_users_by_country(telemetry(spark, folder, with_rates=False).players)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder).daily_kpis


def daily_kpi_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_kpi_anomalies(telemetry(spark, folder).daily_kpis)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return analytics.retention_cohorts(t.user_days, t.players)


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return analytics.churned_users(daily.user_inactive_days(t.user_days), t.dim_gamer)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry(spark, folder).user_sessions


def session_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.session_length_percentiles(telemetry(spark, folder, with_rates=False).session_times)


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_session_length_quantiles(
        telemetry(spark, folder, with_rates=False).session_times
    )


def concurrent_users_peak(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.concurrent_users_peak(telemetry(spark, folder, with_rates=False).session_times)


# ---- raw deliveries -------------------------------------------------------------------------


def parse_event_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed events of the raw JSON-lines deliveries, flattened."""
    return lines.parsed_lines(lines.read_log_lines(spark, table_path(folder, "event_log_lines")))


def quarantine_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable raw lines with the reason, written to a quarantine table and read back."""
    corrupt = lines.corrupt_lines(lines.read_log_lines(spark, table_path(folder, "event_log_lines")))
    return warehouse.write_quarantine(corrupt, fresh_work_dir(spark, "corrupt-lines"))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows without payload, user, type or timestamp, written to a quarantine table."""
    bad = telemetry(spark, folder, with_rates=False).cleaning.quarantined
    return warehouse.write_quarantine(bad, fresh_work_dir(spark, "bad-events"))


# ---- warehouse ------------------------------------------------------------------------------


def _built(spark: SparkSession, folder: str) -> str:
    target = fresh_work_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, telemetry(spark, folder), target)
    return target


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five-table star schema into a fresh folder; rows stored per table."""
    target = fresh_work_dir(spark, "warehouse")
    return warehouse.build_warehouse(spark, telemetry(spark, folder), target)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_constraints(warehouse.read_warehouse(spark, _built(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(warehouse.read_warehouse(spark, _built(spark, folder)))


def export_user_stats_json(spark: SparkSession, folder: str) -> DataFrame:
    target = _built(spark, folder)
    return warehouse.export_user_stats_json(spark, target, fresh_work_dir(spark, "user-stats-json"))


def export_game_stats_json(spark: SparkSession, folder: str) -> DataFrame:
    target = _built(spark, folder)
    return warehouse.export_game_stats_json(spark, target, fresh_work_dir(spark, "game-stats-json"))


# ---- loads, merges and streams over the delivered lines --------------------------------------


def load_event_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The event log after landing every usable delivered line exactly once."""
    work = fresh_work_dir(spark, "event-log-load")
    return incremental.load_event_log_lines(
        spark, table_path(folder, "game_events"), table_path(folder, "event_log_lines"), work
    )


def _merged_warehouse(spark: SparkSession, folder: str) -> str:
    work = fresh_work_dir(spark, "incremental-merge")
    rates = rate_source.read_exchange_rates(spark, table_path(folder, "exchange_rates"))
    return incremental.build_then_merge(
        spark, table_path(folder, "game_events"), rates, table_path(folder, "event_log_lines"), work
    )


def incremental_merge_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The per-player daily fact after merging the deliveries into a warehouse built before."""
    return warehouse.read_warehouse(spark, _merged_warehouse(spark, folder))["user_level_stat"]


def incremental_merge_game_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The per-country daily fact after merging the deliveries into a warehouse built before."""
    return warehouse.read_warehouse(spark, _merged_warehouse(spark, folder))["game_level_stat"]


def streaming_ingest_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines into an events table and a quarantine; the landed events."""
    work = fresh_work_dir(spark, "stream-ingest")
    d = incremental.Deliveries(work)
    ingest.start_ingest(spark, table_path(folder, "event_log_lines"), d.events_dir, d.quarantine_dir, d.checkpoint)
    return ingest.ingested_events(spark, d.events_dir)


def streaming_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-dedup")
    out = os.path.join(work, "out")
    stream_dedup.start_dedup(spark, table_path(folder, "event_log_lines"), out, os.path.join(work, "_progress"))
    return stream_dedup.deduplicated(spark, out)


def streaming_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-counts")
    out = os.path.join(work, "out")
    stream_counts.start_daily_counts(
        spark, table_path(folder, "event_log_lines"), out, os.path.join(work, "_progress")
    )
    return stream_counts.daily_counts(spark, out)


def streaming_session_close(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-sessions")
    dirs = {name: os.path.join(work, name) for name in ("events", "touched", "out")}
    base = incremental.read_event_log(spark, table_path(folder, "game_events"))
    stream_sessions.start_session_close(
        spark, table_path(folder, "event_log_lines"), base, dirs, os.path.join(work, "_progress")
    )
    return stream_sessions.closed_sessions(spark, dirs)


def streaming_watermarked_country_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Live logins per country and day over the deliveries, ignoring logins over a day late."""
    work = fresh_work_dir(spark, "stream-logins")
    out = os.path.join(work, "out")
    gamer = telemetry(spark, folder, with_rates=False).dim_gamer
    stream_logins.start_country_logins(
        spark, table_path(folder, "event_log_lines"), gamer, out, os.path.join(work, "_progress")
    )
    return stream_logins.country_logins(spark, out)


# ---- models ---------------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder, with_rates=False)
    return models.churn_prediction(t.user_days, t.players)


def payer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return models.payer_propensity(t.user_days, t.players)


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return models.player_segments(t.lifetime_value, t.user_days)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.revenue_forecast(telemetry(spark, folder).game_level_stat)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and cumulative revenue per player of each registration cohort, by day offset."""
    t = telemetry(spark, folder)
    return analytics.cohort_revenue(t.user_days, t.players)


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per country and length band."""
    return analytics.session_length_histogram(telemetry(spark, folder, with_rates=False).session_times)


def reactivated_users(spark: SparkSession, folder: str) -> DataFrame:
    """Players who come back after at least 14 inactive days, with the day of each return."""
    return analytics.reactivated_users(telemetry(spark, folder, with_rates=False).user_days)


def daily_figures_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """How complete a day's active players and revenue are after 0 to 10 days of late arrivals."""
    t = telemetry(spark, folder)
    return analytics.daily_figures_maturity(facts.with_usd(t.clean_bucketed, t.rates, t.rules))


def migration_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Daily country figures that change from the legacy rules to the corrected ones."""
    coded = telemetry(spark, folder, AS_CODED)
    return analytics.fact_differences(coded.game_level_stat, coded.under(CORRECTED).game_level_stat)


# ---- the stored warehouse -------------------------------------------------------------------


def nightly_warehouse_update(spark: SparkSession, folder: str) -> DataFrame:
    """Take in new deliveries, update all five stored tables and report what changed in each."""
    rates = rate_source.read_exchange_rates(spark, table_path(folder, "exchange_rates"))
    return incremental.nightly_update(
        spark,
        table_path(folder, "game_events"),
        rates,
        table_path(folder, "event_log_lines"),
        fresh_work_dir(spark, "nightly-update"),
    )


def warehouse_version_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning funnels recorded with a first build and the nightly update after it."""
    rates = rate_source.read_exchange_rates(spark, table_path(folder, "exchange_rates"))
    work = fresh_work_dir(spark, "version-funnels")
    incremental.nightly_update(
        spark, table_path(folder, "game_events"), rates, table_path(folder, "event_log_lines"), work
    )
    return warehouse.version_funnels(spark, f"{work}/warehouse")


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Empty a stored warehouse and report what each table held."""
    return warehouse.reset_warehouse(spark, _built(spark, folder))


def answer_stat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer a statistics request for each attributable event from the stored warehouse."""
    stored = StoredStatistics(spark, _built(spark, folder))
    complete = telemetry(spark, folder, with_rates=False).cleaning.complete
    return stored.answer(requests_from_events(complete))


# ---- file layout ----------------------------------------------------------------------------


def sorted_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dimensions and the player fact sorted by key; their files with key ranges."""
    days = telemetry(spark, folder, with_rates=False).user_days_once.checkpoint()
    return warehouse.write_sorted_tables(days, fresh_work_dir(spark, "sorted-tables"))


def stat_lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the player fact for lookups by player and by date; its files with both ranges."""
    path = f"{fresh_work_dir(spark, 'stat-lookups')}/user_level_stat"
    stat = telemetry(spark, folder, with_rates=False).user_level_stat.checkpoint()
    files.write_for_lookups(stat, path, "user_id", "date")
    return files.lookup_files(spark, path, "user_id", "date")


# ---- privacy --------------------------------------------------------------------------------


def anonymise_lapsed_players(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """The event log with the deliveries, without the identity of players unseen for `days` days."""
    work = fresh_work_dir(spark, "anonymise")
    log = incremental.load_event_log_lines(
        spark, table_path(folder, "game_events"), table_path(folder, "event_log_lines"), work
    )
    anonymised = privacy.anonymise_lapsed_players(spark, log, f"{work}/anonymised", days)
    landed = incremental.Deliveries(work)
    for path in (landed.events_dir, landed.quarantine_dir):  # they still hold the old ids
        storage.drop_made(spark, path)
    return anonymised


def daily_delivery_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Take in a backlog of deliveries day by day into the bucketed history; what each day changed."""
    history = PlayerHistory(spark, fresh_work_dir(spark, "player-history"), buckets=16)
    received = lines.read_log_lines(spark, table_path(folder, "event_log_lines"))
    log = events.read_event_log(spark, table_path(folder, "game_events"))
    return catch_up(history, log, lines.parse_log_lines(received))


# ---- journeys -------------------------------------------------------------------------------


def campaign_conversion_funnel(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Players of each campaign from registration to login to purchase within `days` days."""
    return journeys.campaign_conversion_funnel(telemetry(spark, folder, with_rates=False).clean_bucketed, days)


def player_lifetime_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How long players of each campaign keep playing."""
    t = telemetry(spark, folder, with_rates=False)
    return journeys.player_lifetime_curves(daily.user_inactive_days(t.user_days), t.players)


def player_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active players of every country in every period, from stored daily summaries."""
    path = f"{fresh_work_dir(spark, 'daily-reach')}/summaries"
    summaries = journeys.daily_reach(telemetry(spark, folder, with_rates=False).user_days)
    warehouse.write_table(summaries, path, ["date", "country"])
    return journeys.reach_by_period(spark.read.parquet(path))
