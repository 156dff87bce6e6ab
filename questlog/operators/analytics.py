"""Product analytics over the cleaned events and the user-day table.

Scale notes:
- Sliding-window distinct counts (weekly, monthly actives) use a difference array: each
  user-day opens an interval of days on which the player counts, ending at the player's next
  active day or when the window runs out, so intervals of one player never overlap. Only
  per-day deltas are then summed in date order, one row per calendar day.
- Concurrency uses per-second deltas, a running sum inside each day (at most 86,400 rows) and
  a per-day carry for sessions open at midnight.
- Percentiles group equal values first and scan the distinct values of each country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.functions.columns import SECONDS_PER_DAY, utc_date
from questlog.rules import LOGIN, REGISTRATION, TRANSACTION

ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def _is(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def players(clean: DataFrame) -> DataFrame:
    """One row per cleaned player from the kept registration (which survives the cleaning)."""
    return clean.filter(_is(REGISTRATION)).select(
        "user_id",
        F.col("date").alias("reg_date"),
        "country",
        "name",
        "device_os",
        "marketing_campaign",
    )


def rolling_active_users(days: DataFrame) -> DataFrame:
    """Daily, weekly (7 days) and monthly (30 days) active players per day with events."""
    nxt = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = days.select("date", nxt.alias("_next"))
    # Each user-day opens an interval for each window and closes it again: one pass, summed by day.
    changes = []
    for name, width in ACTIVITY_WINDOWS.items():
        stop = F.least(F.date_add("date", width), F.coalesce("_next", F.date_add("date", width)))
        for day, by in ((F.col("date"), 1), (stop, -1)):
            steps = [F.lit(by if k == name else 0).alias(k) for k in ACTIVITY_WINDOWS]
            changes.append(F.struct(day.alias("d"), *steps))
    per_day = spans.select(F.inline(F.array(*changes))).groupBy("d").agg(
        *[F.sum(k).alias(k) for k in ACTIVITY_WINDOWS]
    )
    # One row per calendar day with a change: the running sums need no partitioning.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select(
        "d", *[F.sum(k).over(running).alias(k) for k in ACTIVITY_WINDOWS]
    )
    active_days = days.select(F.col("date").alias("d")).distinct()
    out = totals.join(active_days, "d", "left_semi")
    return out.select(
        F.col("d").alias("date"),
        F.col("dau").cast("long"),
        F.col("wau").cast("long"),
        F.col("mau").cast("long"),
        F.try_divide(F.col("dau").cast("double"), F.col("mau").cast("double")).alias("stickiness"),
    )


def approx_daily_active_users(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct players per day (HyperLogLog++, relative standard deviation `rsd`).

    Works on the events themselves, so that only sketches are shuffled.
    """
    return clean.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate")
    )


def user_lifetime_value(days: DataFrame) -> DataFrame:
    """Per player: revenue in USD, purchases, active days, first and last active day."""
    return days.groupBy("user_id").agg(
        F.any_value("country").alias("country"),
        F.coalesce(F.sum("revenue_usd_dec").cast("double"), F.lit(0.0)).alias("revenue_usd"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_spenders(ltv: DataFrame, n: int = 100) -> DataFrame:
    """The `n` players with the highest revenue, ties by user_id; each task keeps only `n` rows."""
    top = (
        ltv.filter(F.col("revenue_usd") > 0)
        .orderBy(F.col("revenue_usd").desc(), F.col("user_id").asc())
        .limit(n)
    )
    # At most n rows here.
    rank = F.row_number().over(Window.orderBy(F.col("revenue_usd").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "country", "revenue_usd")


# Revenue bands per factor e: band = floor(ln(revenue) * BANDS_PER_E). Bands are 0.1% wide, so
# their number is bounded by the range of revenues, not by the number of buyers.
BANDS_PER_E = 1000
TOP_FRACTIONS = (("top1_share", 0.01), ("top10_share", 0.10))


def revenue_concentration(ltv: DataFrame) -> DataFrame:
    """Share of revenue from the top 1% and top 10% of buyers (ceil of the buyer count).

    The top-k sum is the revenue above the k-th largest value plus the copies of that value the
    top k still need, so ties do not matter. Buyers are grouped by exact revenue, the values into
    narrow logarithmic bands, and running totals are carried from band to band; exact values are
    ordered only inside the one band that holds the k-th largest buyer.
    """
    buyers = ltv.filter(F.col("revenue_usd") > 0).select(F.col("revenue_usd").alias("r"))
    totals = buyers.agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("r").alias("total_revenue_usd")
    )
    values = (
        buyers.groupBy("r")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("band", F.floor(F.log(F.col("r")) * F.lit(BANDS_PER_E)).cast("long"))
    )
    bands = values.groupBy("band").agg(
        F.sum("c").alias("bc"), F.sum(F.col("r") * F.col("c")).alias("bs")
    )
    # One row per band (bounded, see above): totals of all higher bands.
    higher = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "band",
        "bc",
        F.coalesce(F.sum("bc").over(higher), F.lit(0)).alias("above_n"),
        F.coalesce(F.sum("bs").over(higher), F.lit(0.0)).alias("above_s"),
    )
    fractions = ltv.sparkSession.createDataFrame(list(TOP_FRACTIONS), "name string, f double")
    wanted = fractions.crossJoin(F.broadcast(totals)).select(
        "name", F.ceil(F.col("buyers") * F.col("f")).alias("k")
    )
    # The band holding the k-th largest buyer, for each fraction (two rows).
    target = wanted.join(bands, (F.col("above_n") < F.col("k")) & (F.col("k") <= F.col("above_n") + F.col("bc")))
    inside = values.join(F.broadcast(target.select("name", "k", "band", "above_n", "above_s")), "band")
    within = Window.partitionBy("name").orderBy(F.col("r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = inside.select(
        "name",
        "k",
        "r",
        "c",
        "above_n",
        "above_s",
        (F.col("above_n") + F.coalesce(F.sum("c").over(within), F.lit(0))).alias("before_n"),
        (F.col("above_s") + F.coalesce(F.sum(F.col("r") * F.col("c")).over(within), F.lit(0.0))).alias("before_s"),
    )
    holds_k = (F.col("before_n") < F.col("k")) & (F.col("k") <= F.col("before_n") + F.col("c"))
    sums = ranked.filter(holds_k).select(
        "name", (F.col("before_s") + (F.col("k") - F.col("before_n")) * F.col("r")).alias("top_sum")
    )
    shares = sums.groupBy().pivot("name", [n for n, _ in TOP_FRACTIONS]).agg(F.first("top_sum"))
    return totals.crossJoin(shares).select(
        F.col("buyers").cast("long"),
        F.coalesce(F.col("total_revenue_usd"), F.lit(0.0)).alias("total_revenue_usd"),
        *[F.try_divide(F.col(n), F.col("total_revenue_usd")).alias(n) for n, _ in TOP_FRACTIONS],
    )


def campaign_performance(player_rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per campaign (as sent; null is its own group): sign-ups, buyers, revenue, day-7 return."""
    per_user = days.join(player_rows.select("user_id", "reg_date"), "user_id").groupBy("user_id").agg(
        F.max(F.col("purchases") > 0).alias("_buyer"),
        F.sum("revenue_usd_dec").alias("_revenue"),
        F.max(F.col("date") == F.date_add("reg_date", 7)).alias("_d7"),
    )
    joined = player_rows.select("user_id", F.col("marketing_campaign").alias("campaign")).join(
        per_user, "user_id", "left"
    )
    return joined.groupBy("campaign").agg(
        F.count(F.lit(1)).cast("long").alias("registrations"),
        F.count_if(F.coalesce("_buyer", F.lit(False))).cast("long").alias("buyers"),
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("revenue_usd"),
        F.count_if(F.coalesce("_d7", F.lit(False))).cast("long").alias("d7_retained"),
    )


def revenue_by_device_os(tx_usd: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Revenue, buyers and purchases per registration platform and day."""
    bought = tx_usd.groupBy("user_id", "date").agg(
        F.sum("amount_usd").alias("amount_usd"), F.count(F.lit(1)).alias("transactions")
    )
    joined = bought.join(player_rows.select("user_id", "device_os"), "user_id")
    return joined.groupBy("device_os", "date").agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("transactions").cast("long").alias("transactions"),
    )


def revenue_by_currency(tx_usd: DataFrame) -> DataFrame:
    """Per day and currency: purchases, original amount and USD amount (null without a rate)."""
    return tx_usd.groupBy("date", "currency").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.sum("amount_usd").alias("amount_usd"),
    )


def first_purchase_latency(clean: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Per buyer: registration day, first purchase time and day, and the days between."""
    first = clean.filter(_is(TRANSACTION)).groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_purchase_ts")
    )
    return first.join(player_rows.select("user_id", "reg_date"), "user_id").select(
        "user_id",
        "reg_date",
        "first_purchase_ts",
        utc_date("first_purchase_ts").alias("first_purchase_date"),
        F.datediff(utc_date("first_purchase_ts"), "reg_date").cast("int").alias("days_to_first_purchase"),
    )


def login_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Logins and distinct players by ISO weekday (1 Monday) and UTC hour."""
    logins = clean.filter(_is(LOGIN)).select(
        (F.weekday("date") + 1).cast("int").alias("weekday"),
        (F.pmod(F.col("event_timestamp"), F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour"),
        "user_id",
    )
    return logins.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("logins"),
        F.count_distinct("user_id").cast("long").alias("users"),
    )


def new_users_by_country(player_rows: DataFrame) -> DataFrame:
    """Kept registrations per country and day, and how many came through a campaign."""
    campaign = F.col("marketing_campaign")
    return player_rows.groupBy("country", F.col("reg_date").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("new_users"),
        F.count_if(campaign.isNotNull() & (campaign != F.lit(""))).cast("long").alias("from_campaign"),
    )


def daily_kpis(days: DataFrame) -> DataFrame:
    """Game-wide daily dashboard from the user-day table."""
    kpis = days.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("dau"),
        F.sum("registrations").cast("long").alias("new_users"),
        F.count_if(F.col("purchases") > 0).cast("long").alias("buyers"),
        F.coalesce(F.sum("revenue_usd_dec").cast("double"), F.lit(0.0)).alias("revenue_usd"),
        F.sum("session_num").cast("long").alias("sessions"),
    )
    return kpis.withColumn(
        "arpdau", F.try_divide(F.col("revenue_usd"), F.col("dau").cast("double"))
    )


def daily_kpi_anomalies(kpis: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose active players deviate by more than `threshold` standard deviations from the
    seven previous calendar days (only days that have all seven)."""
    # One row per day: a range frame over day numbers needs no partitioning.
    day_no = F.unix_date("date")
    week = Window.orderBy(day_no).rangeBetween(-7, -1)
    staged = kpis.select(
        "date",
        "dau",
        F.count(F.lit(1)).over(week).alias("_n"),
        F.avg("dau").over(week).alias("baseline"),
        F.stddev_pop("dau").over(week).alias("sd"),
    ).filter(F.col("_n") == 7)
    z = F.when(F.col("sd") != 0, (F.col("dau") - F.col("baseline")) / F.col("sd"))
    return staged.select(
        "date",
        "dau",
        "baseline",
        "sd",
        z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("anomaly"),
    )


def retention_cohorts(days: DataFrame, player_rows: DataFrame, horizon: int = 28) -> DataFrame:
    """Of players registering on a day, how many are active N days later (0..horizon)."""
    end = days.agg(F.max("date").alias("_end"))
    cohorts = player_rows.groupBy(F.col("reg_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = (
        days.select("user_id", "date")
        .join(player_rows.select("user_id", "reg_date"), "user_id")
        .select(F.col("reg_date").alias("cohort_date"), F.datediff("date", "reg_date").alias("day_offset"))
        .filter((F.col("day_offset") >= 0) & (F.col("day_offset") <= horizon))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = cohorts.crossJoin(F.broadcast(end)).select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset"),
        "_end",
    ).filter(F.date_add("cohort_date", F.col("day_offset")) <= F.col("_end"))
    out = grid.join(active, ["cohort_date", "day_offset"], "left")
    return out.select(
        "cohort_date",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("rate"),
    )


def churned_users(inactive: DataFrame, gamer: DataFrame, min_days: int = 14) -> DataFrame:
    """Players inactive for at least `min_days` since their last logout."""
    return (
        inactive.filter(F.col("inactive_days") >= min_days)
        .join(gamer.select("user_id", "country"), "user_id", "left")
        .select("user_id", "country", "last_logout_date", "inactive_days")
    )


def _sessions_with_start(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("start_ts").isNotNull())


def session_length_percentiles(sessions: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of session seconds per country.

    Equal lengths are counted first, so each country's scan runs over its distinct lengths.
    """
    rows = _sessions_with_start(sessions)
    hist = rows.groupBy("country", "seconds").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("country").orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("country", "seconds", F.sum("n").over(upto).alias("cum"))
    totals = hist.groupBy("country").agg(F.sum("n").alias("sessions"))
    staged = cum.join(totals, "country")

    def nearest_rank(p: int) -> Column:
        rank = F.ceil(F.col("sessions") * F.lit(p) / F.lit(100))
        return F.min(F.when(F.col("cum") >= rank, F.col("seconds")))

    return staged.groupBy("country").agg(
        F.first("sessions").cast("long").alias("sessions"),
        nearest_rank(50).cast("long").alias("p50"),
        nearest_rank(90).cast("long").alias("p90"),
        nearest_rank(99).cast("long").alias("p99"),
    )


def approx_session_length_quantiles(
    sessions: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error about 1/accuracy)."""
    rows = _sessions_with_start(sessions)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "country",
        F.col("sessions").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def concurrent_users_peak(sessions: DataFrame) -> DataFrame:
    """Per UTC day, the most sessions open at one second ([start, end)) and the earliest such
    second; sessions spanning midnight count on every day they touch."""
    timed = sessions.filter(F.col("start_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    change = lambda at, by: F.struct(F.col(at).alias("t"), F.lit(by).alias("v"))
    ensure_checkpoint_dir(sessions.sparkSession)
    # One row per second with a change; read by every step below.
    deltas = (
        timed.select(F.inline(F.array(change("start_ts", 1), change("end_ts", -1))))
        .groupBy("t")
        .agg(F.sum("v").alias("v"))
        .withColumn("day", F.floor(F.col("t") / SECONDS_PER_DAY).cast("long"))
        .checkpoint()
    )
    per_day = deltas.groupBy("day").agg(F.sum("v").alias("day_delta"))
    # Calendar days from the first to the last change, so that days fully inside a session
    # (with no change of their own) are present; one row per day.
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = calendar.join(per_day, "day", "left").select(
        "day", F.coalesce(F.sum("day_delta").over(before), F.lit(0)).alias("open_at_midnight")
    )
    within = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.select("day", "t", F.sum("v").over(within).alias("local"))
    at_changes = running.join(carry, "day").select(
        "day", "t", (F.col("open_at_midnight") + F.col("local")).alias("open")
    )
    # The count at midnight itself, unless a change at that very second already gives it.
    at_midnight = carry.select(
        "day", (F.col("day") * SECONDS_PER_DAY).alias("t"), F.col("open_at_midnight").alias("open")
    ).join(deltas.select("day", "t"), ["day", "t"], "left_anti")
    points = at_changes.unionByName(at_midnight)
    best = points.groupBy("day").agg(
        F.max("open").alias("peak"),
        F.min_by("t", F.struct(-F.col("open"), F.col("t"))).alias("peak_at"),
    )
    return best.filter(F.col("peak") > 0).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        F.col("peak").cast("long").alias("peak_sessions"),
        F.col("peak_at").cast("long").alias("peak_at"),
    )


def cohort_revenue(days: DataFrame, player_rows: DataFrame, horizon: int = 28) -> DataFrame:
    """Revenue per registration cohort and day offset (0..horizon), with the cumulative revenue
    per cohort member (ARPU curve). Offsets after the end of the data are left out."""
    end = days.agg(F.max("date").alias("_end"))
    cohorts = player_rows.groupBy(F.col("reg_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    spend = (
        days.filter(F.col("purchases") > 0)
        .join(player_rows.select("user_id", "reg_date"), "user_id")
        .select(
            F.col("reg_date").alias("cohort_date"),
            F.datediff("date", "reg_date").alias("day_offset"),
            "revenue_usd_dec",
        )
        .filter((F.col("day_offset") >= 0) & (F.col("day_offset") <= horizon))
        .groupBy("cohort_date", "day_offset")
        .agg(F.sum("revenue_usd_dec").alias("_revenue"))
    )
    grid = cohorts.crossJoin(F.broadcast(end)).select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset"),
        "_end",
    ).filter(F.date_add("cohort_date", F.col("day_offset")) <= F.col("_end"))
    # At most horizon + 1 rows per cohort.
    upto = Window.partitionBy("cohort_date").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(spend, ["cohort_date", "day_offset"], "left").withColumn(
        "_revenue", F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0))
    )
    return joined.select(
        "cohort_date",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("_revenue").alias("revenue_usd"),
        F.sum("_revenue").over(upto).alias("cumulative_revenue_usd"),
        (F.sum("_revenue").over(upto) / F.col("cohort_size")).alias("cumulative_arpu"),
    )


#: Session length bands and the seconds at which each ends (itself included).
LENGTH_BANDS = (
    ("under_1m", 59),
    ("1m_10m", 599),
    ("10m_60m", 3599),
    ("1h_6h", 21600),
    ("over_6h", None),
)


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions of known length per country and length band, with zeros for empty bands."""
    rows = _sessions_with_start(sessions)
    counts, low = [], -1
    for band, high in LENGTH_BANDS:
        inside = F.col("seconds") > low
        inside = inside if high is None else inside & (F.col("seconds") <= high)
        counts.append(F.count_if(inside).alias(band))
        low = high
    bands = [F.struct(F.lit(b).alias("band"), F.col(b).alias("sessions")) for b, _ in LENGTH_BANDS]
    return rows.groupBy("country").agg(*counts).select("country", F.inline(F.array(*bands)))


def reactivated_users(days: DataFrame, least_days: int = 14) -> DataFrame:
    """Each return of a player after at least `least_days` days without an event."""
    earlier = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    gap = F.datediff("date", "last_active_date").cast("long")
    return (
        days.select("user_id", "date", "country", earlier.alias("last_active_date"))
        .withColumn("inactive_days", gap)
        .filter(F.col("inactive_days") >= least_days)
    )


def daily_figures_maturity(priced: DataFrame, last_lag: int = 10) -> DataFrame:
    """Each day's active players and revenue as known `lag_days` after it, and their final share.

    `priced` has the cleaned events with receipt times and amounts in US dollars. An event counts from
    the lag at which its UTC day of receipt is reached.
    """
    received = utc_date(F.unix_seconds("received_at"))
    events = priced.withColumn("lag", F.greatest(F.datediff(received, "date"), F.lit(0)))
    per_user = events.groupBy("date", "user_id").agg(
        F.min(F.when(_is(LOGIN), F.col("lag"))).alias("login_lag"),
        *[
            F.sum(F.when(F.col("lag") <= lag, F.col("amount_usd_dec"))).alias(f"revenue_{lag}")
            for lag in range(last_lag + 1)
        ],
        F.sum("amount_usd_dec").alias("revenue"),
    )
    total = lambda name: F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name)
    per_day = per_user.groupBy("date").agg(
        *[F.count_if(F.col("login_lag") <= lag).alias(f"users_{lag}") for lag in range(last_lag + 1)],
        F.count("login_lag").alias("users"),
        *[total(f"revenue_{lag}") for lag in range(last_lag + 1)],
        total("revenue"),
    )
    rows = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.col(f"users_{lag}").alias("active_users"),
            F.col(f"revenue_{lag}").alias("revenue_usd"),
            F.try_divide(F.col(f"users_{lag}").cast("double"), F.col("users").cast("double")).alias("active_share"),
            F.try_divide(F.col(f"revenue_{lag}"), F.col("revenue")).alias("revenue_share"),
        )
        for lag in range(last_lag + 1)
    ]
    return per_day.select("date", F.inline(F.array(*rows)))


def fact_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each figure of a country's day that differs between two versions of the country fact."""
    metrics = [c for c in new.columns if c not in ("country", "date")]
    sides = [
        df.select("country", "date", F.struct(*[F.col(m).cast("double").alias(m) for m in metrics]).alias(side))
        for df, side in ((old, "as_coded"), (new, "corrected"))
    ]
    figures = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"as_coded.{m}").alias("as_coded"),
            F.col(f"corrected.{m}").alias("corrected"),
        )
        for m in metrics
    ]
    zero = F.lit(0.0)
    return (
        sides[0].join(sides[1], ["country", "date"], "full")
        .select("country", "date", F.inline(F.array(*figures)))
        .filter(~F.col("as_coded").eqNullSafe(F.col("corrected")))
        .withColumn("difference", F.coalesce("corrected", zero) - F.coalesce("as_coded", zero))
    )
