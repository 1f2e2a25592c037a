"""Sales: qualified bookings, move-ins, the daily sales table and its reports,
lead conversion and board metrics derived from weekly bookings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, MONEY, WIDE, change_pct, money0, pct, q, sql_list
from ..functions.periods import add_months, d, month_end, month_of, month_spine, month_start, monday_of
from ..functions.ranking import p80_rank, pick_by_rank

# Deal stages that are not real bookings (compared trimmed and lower-cased).
EXCLUDED_STAGES = ["cancel", "prospect", "enquiry", "estimate sent", "quoted by sales"]


def qualify_deals(deals: DataFrame, excluded: Sequence[str] = EXCLUDED_STAGES) -> DataFrame:
    """Keep real bookings: drop cancelled and pre-sale stages; a NULL stage is kept."""
    return deals.where(f"stage IS NULL OR lower(trim(stage)) NOT IN ({sql_list(excluded)})")


def _owner(c: str = "owner", blank_is_unknown: bool = True) -> str:
    if blank_is_unknown:
        return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"
    return f"coalesce({c}, 'Unknown')"


def bookings_monthly(qualified: DataFrame, as_of: dt.date) -> DataFrame:
    """Qualified bookings per creation month and owner, with the month's totals.

    Area is each deal's area truncated toward zero to a whole number.
    """
    per_owner = (qualified.where(f"to_date(created_at) <= {d(as_of)}")
                 .groupBy(E(f"{month_of('created_at')} AS month"), E(f"{_owner()} AS owner"))
                 .agg(E("count(1) AS bookings"), E("CAST(coalesce(sum(CAST(area AS bigint)), 0) AS bigint) AS area")))
    return per_owner.selectExpr(
        "month", "owner", "bookings", "area",
        "sum(bookings) OVER (PARTITION BY month) AS month_bookings",
        "sum(area) OVER (PARTITION BY month) AS month_area")


def entering_monthly(qualified: DataFrame, start: dt.date, as_of: dt.date, ahead: int = 3) -> DataFrame:
    """Qualified deals by move-in month, from ``start`` to ``ahead`` months after as_of."""
    last = add_months(month_start(as_of), ahead)
    agg = (qualified.where(f"move_in >= {d(month_start(start))} AND move_in < {d(add_months(last, 1))}")
           .groupBy(E("trunc(move_in, 'month') AS month"))
           .agg(E("count(1) AS entering"), E("coalesce(sum(CAST(area AS bigint)), 0) AS area")))
    return month_spine(qualified.sparkSession, start, last).join(agg, "month", "left").selectExpr(
        "month", "CAST(coalesce(entering, 0) AS bigint) AS entering", "CAST(coalesce(area, 0) AS bigint) AS area")


def sales_agents(roster: DataFrame, team: str = "Sales") -> DataFrame:
    return roster.where(f"team = {q(team)}").selectExpr("agent").distinct()


def bookings_weekly(qualified: DataFrame, core_owners: DataFrame) -> DataFrame:
    """Qualified bookings per Monday week (UTC): total, core team and everyone else."""
    core = core_owners.selectExpr("agent AS owner", "true AS is_core").distinct()
    return (qualified.select("owner", "created_at").join(core, "owner", "left")
            .groupBy(E(f"{monday_of('created_at')} AS week"))
            .agg(E("count(1) AS total"), E("count_if(is_core) AS core"))
            .selectExpr("week", "total", "core", "total - core AS other"))


def sales_daily(qualified: DataFrame) -> DataFrame:
    """Per creation day and owner: bookings, area, add-ons, forecast and mergeable partial sums.

    ``price_sum``/``price_n`` and ``tenure_sum``/``tenure_n`` are stored as sums
    and counts, so means over any span are merged exactly later.
    """
    forecast = "CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL THEN tenure_weeks * weekly_price * 1.2 END"
    return (qualified.groupBy(E("to_date(created_at) AS day"), E(f"{_owner(blank_is_unknown=False)} AS owner"))
            .agg(E("count(1) AS bookings"),
                 E(f"CAST(coalesce(sum(area), 0) AS {MONEY}) AS area"),
                 E("count_if(took_addon = true) AS addons"),
                 E(f"CAST(coalesce(round(sum({forecast}), 2), 0) AS {MONEY}) AS forecast"),
                 E(f"CAST(coalesce(sum(weekly_price), 0) AS {MONEY}) AS price_sum"),
                 E("count(weekly_price) AS price_n"),
                 E(f"CAST(coalesce(sum(tenure_weeks), 0) AS {MONEY}) AS tenure_sum"),
                 E("count(tenure_weeks) AS tenure_n")))


def sales_pace(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Month totals, sellers and forecast per booking; the as_of month projected to month end."""
    cur = month_start(as_of)
    scale = f"/ {as_of.day} * {month_end(cur).day}"
    return (daily.where(f"day <= {d(as_of)}")
            .groupBy(E("trunc(day, 'month') AS month"))
            .agg(E("CAST(sum(bookings) AS bigint) AS bookings"),
                 E("count(DISTINCT CASE WHEN bookings > 0 THEN owner END) AS sellers"),
                 E(f"CAST(sum(forecast) AS {MONEY}) AS forecast"))
            .selectExpr("month", "bookings", "sellers", "forecast",
                        f"CAST(round(CAST(forecast AS {WIDE}) / bookings, 2) AS double) AS forecast_per_booking",
                        f"CAST(CASE WHEN month = {d(cur)} THEN round(CAST(bookings AS {WIDE}) {scale}, 0) "
                        f"ELSE bookings END AS bigint) AS projected_bookings",
                        f"CAST(CASE WHEN month = {d(cur)} THEN round(CAST(forecast AS {WIDE}) {scale}, 0) "
                        f"ELSE round(forecast, 0) END AS bigint) AS projected_forecast"))


def sales_day_matrix(daily: DataFrame, month: dt.date, as_of: dt.date) -> DataFrame:
    """Bookings for every day of the month up to as_of and every owner who booked in the month, with totals.

    Owners get one row per day by exploding a date sequence, then ``cube``
    adds the per-day, per-owner and grand totals.
    """
    first = month_start(month)
    last = min(as_of, month_end(first))
    scoped = daily.where(f"day BETWEEN {d(first)} AND {d(last)}")
    owners = daily.where(f"day BETWEEN {d(first)} AND {d(month_end(first))}").groupBy("owner").agg(E("sum(bookings) AS n")).where("n > 0").select("owner")
    grid = owners.selectExpr("owner", f"explode(sequence({d(first)}, {d(last)})) AS day")
    filled = grid.join(scoped.select("day", "owner", "bookings"), ["day", "owner"], "left")
    return (filled.cube("day", "owner").agg(E("CAST(coalesce(sum(bookings), 0) AS bigint) AS bookings"),
                                           E("grouping(owner) AS g_owner"))
            .selectExpr("day", "CASE WHEN g_owner = 1 THEN 'Total' ELSE owner END AS owner", "bookings"))


def sales_leaderboard(daily: DataFrame) -> DataFrame:
    """Monthly seller ranking by bookings, with a Team row that is a ratio of sums."""
    agg = (daily.withColumn("month", E("trunc(day, 'month')")).rollup("month", "owner")
           .agg(E("sum(bookings) AS bookings"), E("sum(area) AS area"), E("sum(addons) AS addons"),
                E("sum(price_sum) AS price_sum"), E("sum(price_n) AS price_n"),
                E("sum(tenure_sum) AS tenure_sum"), E("sum(tenure_n) AS tenure_n"),
                E("grouping(month) AS g_month"), E("grouping(owner) AS g_owner"))
           .where("g_month = 0"))
    return agg.selectExpr(
        "month", "CASE WHEN g_owner = 1 THEN 'Team' ELSE owner END AS owner",
        "CAST(bookings AS bigint) AS bookings",
        "CAST(round(CAST(area AS decimal(38,6)) / bookings, 1) AS double) AS area_per_booking",
        f"CASE WHEN price_n = 0 THEN NULL ELSE CAST(round(CAST(price_sum AS {WIDE}) / price_n, 2) AS double) END AS mean_price",
        f"CASE WHEN tenure_n = 0 THEN NULL ELSE CAST(round(CAST(tenure_sum AS {WIDE}) / tenure_n, 1) AS double) END AS mean_tenure",
        f"{pct('addons', 'bookings', 1)} AS addon_pct",
        "CASE WHEN g_owner = 1 THEN NULL ELSE CAST(dense_rank() OVER (PARTITION BY month, g_owner "
        "ORDER BY bookings DESC) AS int) END AS rank")


def dirty_months(deals: DataFrame, start: dt.date, as_of: dt.date, ahead: int = 3,
                 lookback_days: int = 2) -> DataFrame:
    """Months to recompute after recent deal edits.

    Deals modified in the ``lookback_days`` before the end of as_of touch
    their creation month (up to the as_of month) and move-in month (up to
    ``ahead`` months after it). The as_of month is always dirty, and so are
    the next ``ahead`` months for move-ins.
    """
    end = f"CAST({d(as_of + dt.timedelta(days=1))} AS timestamp)"
    changed = deals.where(f"modified_at >= {end} - INTERVAL {lookback_days * 24} HOURS AND modified_at < {end}")
    cur = month_start(as_of)
    created_hi, move_hi = d(cur), d(add_months(cur, ahead))
    touched = changed.selectExpr(
        f"inline(array(named_struct('month', {month_of('created_at')}, 'kind', 'created'), "
        f"named_struct('month', trunc(move_in, 'month'), 'kind', 'move_in')))")
    touched = touched.where(
        f"month >= {d(month_start(start))} AND ((kind = 'created' AND month <= {created_hi}) OR "
        f"(kind = 'move_in' AND month <= {move_hi}))")
    always = deals.sparkSession.range(1).selectExpr(
        f"inline(array(named_struct('month', {d(cur)}, 'kind', 'created'), "
        + ", ".join(f"named_struct('month', {d(add_months(cur, k))}, 'kind', 'move_in')" for k in range(ahead + 1))
        + "))")
    return touched.unionByName(always).distinct()


def heat_scale(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Scale positive values to 0-1 between the smallest and the 80th-percentile value.

    Over all positive values sorted ascending (repeats kept), ``lo`` is the
    smallest and ``hi`` the value at zero-based rank floor(0.8 (n - 1)).
    heat = (value - lo) / (hi - lo), clamped to [0, 1]; 1 when hi = lo; NULL
    for values that are not positive. The pick runs on a histogram of values.
    """
    positive = df.where(f"{value} > 0").selectExpr(f"{value} AS v", "1 AS g")
    hi_df = pick_by_rank(positive, ["g"], "v", p80_rank, "hi")
    lo = positive.agg(E("min(v)")).scalar()
    hi = hi_df.agg(E("max(hi)")).scalar()
    return df.select(*keys, E(value).alias("_v")).withColumns({"_lo": lo, "_hi": hi}).selectExpr(
        *keys,
        "CASE WHEN _v IS NULL OR _v <= 0 THEN NULL WHEN _hi = _lo THEN 1.0 "
        "ELSE CAST(least(greatest((_v - _lo) / (_hi - _lo), 0), 1) AS double) END AS heat")


def lead_conversion(leads: DataFrame, qualified: DataFrame, reps: DataFrame) -> DataFrame:
    """Bookings over leads per UTC creation month and rep, with Other and Team rows.

    Reps are matched by exact owner name. Every rep appears in every month
    with a lead or booking; Other gathers everyone else, NULL owners included.
    """
    rep_names = reps.selectExpr("agent AS owner", "agent AS rep").distinct()
    events = (leads.selectExpr(f"{month_of('created_at')} AS month", "owner", "1 AS is_lead")
              .unionByName(qualified.selectExpr(f"{month_of('created_at')} AS month", "owner", "0 AS is_lead")))
    counted = (events.join(rep_names, "owner", "left")
               .groupBy("month", E("coalesce(rep, 'Other') AS rep"))
               .agg(E("count_if(is_lead = 1) AS leads"), E("count_if(is_lead = 0) AS bookings")))
    rep_list = reps.agg(E("array_sort(collect_set(agent)) AS reps")).scalar()
    months = events.select("month").distinct()
    grid = months.withColumn("_reps", rep_list).selectExpr(
        "month", "explode(array_union(coalesce(_reps, array()), array('Other'))) AS rep")
    filled = grid.join(counted, ["month", "rep"], "left").selectExpr(
        "month", "rep", "coalesce(leads, 0) AS leads", "coalesce(bookings, 0) AS bookings")
    team = filled.groupBy("month").agg(E("'Team' AS rep"), E("sum(leads) AS leads"), E("sum(bookings) AS bookings"))
    return filled.unionByName(team).selectExpr(
        "month", "rep", "CAST(leads AS bigint) AS leads", "CAST(bookings AS bigint) AS bookings",
        f"{pct('bookings', 'leads', 1)} AS conversion_pct")


def web_lead_conversion(cohorts: DataFrame, min_leads: int = 5) -> DataFrame:
    """Converted over leads per month and owner; owners under ``min_leads`` fold into Other.

    ``cohorts`` holds (month, owner, leads, converted). Other counts the
    owners it folds; Team covers everyone.
    """
    labelled = cohorts.selectExpr(
        "month", f"CASE WHEN leads >= {min_leads} THEN owner ELSE 'Other' END AS owner", "leads", "converted")
    rows = labelled.groupBy("month", "owner").agg(
        E("count(1) AS owners"), E("sum(leads) AS leads"), E("sum(converted) AS converted"))
    team = cohorts.groupBy("month").agg(E("'Team' AS owner"), E("count(1) AS owners"),
                                        E("sum(leads) AS leads"), E("sum(converted) AS converted"))
    return rows.unionByName(team).selectExpr(
        "month", "owner", "CAST(owners AS bigint) AS owners", "CAST(leads AS bigint) AS leads",
        "CAST(converted AS bigint) AS converted", f"{pct('converted', 'leads', 1)} AS conversion_pct")


def web_lead_cohorts(leads: DataFrame, source: str = "web", won_stage: str = "Won") -> DataFrame:
    """Web leads and conversions per UTC creation month and owner."""
    return (leads.where(f"source = {q(source)}")
            .groupBy(E(f"{month_of('created_at')} AS month"), E("coalesce(owner, 'Unknown') AS owner"))
            .agg(E("count(1) AS leads"), E(f"count_if(stage = {q(won_stage)}) AS converted")))


def metric_wow(series: DataFrame, period: str = "week", value: str = "value",
               lower_is_better: bool = False, step_days: int = 7) -> DataFrame:
    """Change against the period exactly ``step_days`` earlier, labelled good, bad or flat."""
    prev = series.selectExpr(f"date_add({period}, {step_days}) AS {period}", f"{value} AS prev")
    good, bad = ("bad", "good") if lower_is_better else ("good", "bad")
    return series.select(period, value).join(prev, period, "left").selectExpr(
        period, value, "prev", f"{change_pct(value, 'prev')} AS change_pct").selectExpr(
        "*", f"CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 0 THEN '{good}' "
             f"WHEN change_pct < 0 THEN '{bad}' ELSE 'flat' END AS label")


def metric_vs_mean(series: DataFrame, period: str = "week", value: str = "value",
                   lower_is_better: bool = False, high: float = 1.08, low: float = 0.93) -> DataFrame:
    """Ratio of each value to the series' mean: green above ``high``, red below ``low``."""
    above, below = ("red", "green") if lower_is_better else ("green", "red")
    stats = series.agg(E(f"avg(CAST({value} AS {WIDE})) AS m"), E(f"count({value}) AS n"))
    mean, n = stats.select("m").scalar(), stats.select("n").scalar()
    return series.select(period, value).withColumns({"_m": mean, "_n": n}).selectExpr(
        period, value,
        f"CASE WHEN _n < 2 OR _m IS NULL OR _m = 0 THEN NULL ELSE CAST({value} / _m AS double) END AS ratio"
    ).selectExpr("*", f"CASE WHEN ratio IS NULL THEN NULL WHEN ratio > {high} THEN '{above}' "
                      f"WHEN ratio < {low} THEN '{below}' ELSE 'amber' END AS colour")


def store_occupancy_monthly(qualified: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Deals in store, their floor area and weekly rent at each month end, per supplier and in all.

    A deal is in store from its move-in until its redelivery; one that has moved
    out without a redelivery date is left out. Each deal adds one change when it
    comes and one when it goes; changes are summed per supplier and month and
    accumulated, so no deal is repeated for every month of its stay.
    """
    first = f"greatest(trunc(move_in, 'month'), {d(month_start(start))})"
    stays = qualified.where("move_in IS NOT NULL AND (redelivery IS NOT NULL OR "
                            "coalesce(lower(trim(stage)), '') <> 'moved out')").selectExpr(
        "explode(array(coalesce(supplier, 'Unknown'), 'All')) AS supplier", f"{first} AS first_month",
        "trunc(redelivery, 'month') AS gone_month", f"CASE WHEN area > 0 THEN area ELSE 0 END AS area",
        f"{money0('weekly_price')} AS rent")
    counted = "(gone_month IS NULL OR gone_month > first_month)"
    changes = stays.selectExpr("supplier", "area", "rent", "inline(array("
                               f"struct(CASE WHEN {counted} THEN first_month END AS month, 1 AS sign), "
                               f"struct(CASE WHEN {counted} THEN gone_month END AS month, -1 AS sign)))")
    per_month = changes.groupBy("supplier", "month").agg(
        E("sum(sign) AS deals"), E("sum(sign * area) AS area"), E("sum(sign * rent) AS rent"))
    grid = per_month.select("supplier").distinct().crossJoin(month_spine(qualified.sparkSession, start, end))
    so_far = "OVER (PARTITION BY supplier ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    levels = grid.join(per_month, ["supplier", "month"], "left").selectExpr(
        "month", "supplier", f"CAST(sum(coalesce(deals, 0)) {so_far} AS bigint) AS deals",
        f"CAST(sum(coalesce(area, 0)) {so_far} AS {MONEY}) AS area",
        f"CAST(sum(coalesce(rent, 0)) {so_far} AS {MONEY}) AS weekly_rent")
    return levels.selectExpr(
        "*", f"CAST(area - lag(area) OVER (PARTITION BY supplier ORDER BY month) AS {MONEY}) AS area_change")
