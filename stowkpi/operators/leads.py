"""Leads and dials: attribution of outbound calls to leads, business-hours speed
to first dial, dial performance, weekly lead counts and the latest pipeline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, digits_only, pct, q, sql_list
from ..functions.periods import LONDON, business_hours_between, d, local_wall, monday_of, month_of, saturday_of
from .common import map_roster

OUTBOUND_CALL_TYPES = ["Outbound", "Manual"]


def scoped_leads(leads: DataFrame, pipeline: str, start: dt.date, end: dt.date) -> DataFrame:
    """Leads of a pipeline created from ``start`` to ``end`` inclusive (UTC days)."""
    return leads.where(
        f"pipeline = {q(pipeline)} AND created_at >= CAST({d(start)} AS timestamp) "
        f"AND created_at < CAST({d(end + dt.timedelta(days=1))} AS timestamp)")


def outbound_calls(tasks: DataFrame, roster: DataFrame, before: dt.datetime | dt.date) -> DataFrame:
    """Outbound voice calls with the caller's roster agent and the dialled digits."""
    bound = d(before) if isinstance(before, dt.date) and not isinstance(before, dt.datetime) else f"'{before}'"
    calls = tasks.where(f"channel = 'voice' AND task_type IN ({sql_list(OUTBOUND_CALL_TYPES)}) "
                        f"AND ts < CAST({bound} AS timestamp)")
    return map_roster(calls, roster).selectExpr("task_id", "agent", f"{digits_only('to_number')} AS phone_key", "ts")


def attribute_calls(leads: DataFrame, calls: DataFrame, chunk: str = "month") -> DataFrame:
    """Backward as-of join: each call belongs to the newest lead at or before it with
    the same agent (lead owner) and phone digits; count dials and the first dial per lead.

    Calls equal in agent, phone and time count once; an empty phone never
    matches. Both sides are unioned and scanned in time order per (agent,
    phone), carrying the last lead forward, so the cost is linear in rows. To
    split a hot (agent, phone) key across tasks the scan is segmented by
    ``chunk`` periods: each segment is scanned on its own and seeded with the
    last lead of the segments before it, taken from a per-segment summary.
    """
    lead_side = leads.selectExpr("lead_id", "owner AS agent", f"{digits_only('phone')} AS phone_key",
                                 "created_at AS t").where("phone_key IS NOT NULL AND agent IS NOT NULL")
    call_side = calls.where("phone_key IS NOT NULL").select("agent", "phone_key", "ts").distinct() \
        .selectExpr("agent", "phone_key", "ts AS t")
    seg = f"date_trunc('{chunk}', t)"
    events = (lead_side.selectExpr("agent", "phone_key", "t", "0 AS kind", "lead_id")
              .unionByName(call_side.selectExpr("agent", "phone_key", "t", "1 AS kind", "CAST(NULL AS bigint) AS lead_id"))
              .withColumn("seg", E(seg)))
    in_seg = events.selectExpr(
        "agent", "phone_key", "seg", "t", "kind",
        "last(lead_id, true) OVER (PARTITION BY agent, phone_key, seg ORDER BY t, kind, lead_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg_lead").where("kind = 1")
    seg_last = (lead_side.groupBy("agent", "phone_key", E(f"{seg} AS seg"))
                .agg(E("max_by(lead_id, struct(t, lead_id)) AS last_lead")))
    call_segs = call_side.select("agent", "phone_key", E(f"{seg} AS seg")).distinct()
    segs = call_segs.join(seg_last, ["agent", "phone_key", "seg"], "full_outer")
    carry = segs.selectExpr(
        "agent", "phone_key", "seg",
        "last(last_lead, true) OVER (PARTITION BY agent, phone_key ORDER BY seg "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried")
    owned = (in_seg.join(carry, ["agent", "phone_key", "seg"], "left")
             .selectExpr("coalesce(seg_lead, carried) AS lead_id", "t").where("lead_id IS NOT NULL"))
    per_lead = owned.groupBy("lead_id").agg(E("count(1) AS dials"), E("min(t) AS first_dial_at"))
    return leads.select("lead_id", "owner", "created_at").join(per_lead, "lead_id", "left").selectExpr(
        "lead_id", "owner", "created_at", "CAST(coalesce(dials, 0) AS bigint) AS dials", "first_dial_at")


def business_time_to_call(attributed: DataFrame, zone: str = LONDON, clamp_end: bool = False) -> DataFrame:
    """Business hours (Mon-Fri 08:00-18:00 local, no holidays) from creation to first dial."""
    return attributed.selectExpr(
        "*", f"{business_hours_between(local_wall('created_at', zone), local_wall('first_dial_at', zone), clamp_end=clamp_end)} AS business_hours")


def dial_performance(timed: DataFrame, zone: str = LONDON) -> DataFrame:
    """Per local creation month, by agent and for the team: leads, dials, reach and speed."""
    agg = (timed.selectExpr("*", f"trunc(to_date({local_wall('created_at', zone)}), 'month') AS month",
                            "owner AS agent").rollup("month", "agent")
           .agg(E("count(1) AS leads"), E("sum(dials) AS dials"), E("count_if(dials > 0) AS leads_called"),
                E("avg(CASE WHEN dials > 0 THEN business_hours END) AS mean_h"),
                E("grouping(month) AS g_month"), E("grouping(agent) AS g_agent"))
           .where("g_month = 0"))
    return agg.selectExpr(
        "month", "CASE WHEN g_agent = 1 THEN 'Team' ELSE agent END AS agent",
        "CAST(leads AS bigint) AS leads", "CAST(dials AS bigint) AS dials",
        "CAST(round(CAST(dials AS decimal(38,6)) / leads, 2) AS double) AS dials_per_lead",
        "CAST(leads_called AS bigint) AS leads_called",
        f"{pct('leads_called', 'leads', 1)} AS reach_pct",
        "CAST(round(CAST(mean_h AS decimal(38,6)), 2) AS double) AS mean_hours_to_dial")


CALENDARS = {
    "sat_london": lambda c: saturday_of(local_wall(c, LONDON)),
    "mon_utc": lambda c: monday_of(c),
}


def leads_weekly(leads: DataFrame, agents: DataFrame, pipeline: str = "Storage Sales",
                 new_stage: str = "New") -> DataFrame:
    """Weekly leads and untouched leads per rostered agent (zero-filled), Other and Team.

    Two calendars: ``sat_london`` weeks start Saturday 00:00 London time and
    ``mon_utc`` weeks start Monday 00:00 UTC.
    """
    weeks = ", ".join(f"named_struct('calendar', '{name}', 'week', {rule('created_at')})"
                      for name, rule in CALENDARS.items())
    rows = (leads.where(f"pipeline = {q(pipeline)}")
            .selectExpr("owner", "stage", f"inline(array({weeks}))"))
    names = agents.selectExpr("agent AS owner", "agent").distinct()
    counted = (rows.join(names, "owner", "left")
               .groupBy("calendar", "week", E("coalesce(agent, 'Other') AS agent"))
               .agg(E("count(1) AS leads"), E(f"count_if(stage = {q(new_stage)}) AS untouched")))
    agent_list = agents.agg(E("array_sort(collect_set(agent)) AS a")).scalar()
    grid = (rows.select("calendar", "week").distinct().withColumn("_a", agent_list)
            .selectExpr("calendar", "week", "explode(array_union(coalesce(_a, array()), array('Other'))) AS agent"))
    filled = grid.join(counted, ["calendar", "week", "agent"], "left").selectExpr(
        "calendar", "week", "agent", "coalesce(leads, 0) AS leads", "coalesce(untouched, 0) AS untouched")
    team = filled.groupBy("calendar", "week").agg(E("'Team' AS agent"), E("sum(leads) AS leads"),
                                                  E("sum(untouched) AS untouched"))
    return filled.unionByName(team).selectExpr(
        "calendar", "week", "agent", "CAST(leads AS bigint) AS leads", "CAST(untouched AS bigint) AS untouched",
        f"{pct('untouched', 'leads', 1)} AS untouched_pct")


def latest_pipeline(events: DataFrame, target: str, since: dt.datetime | dt.date,
                    key: str = "lead_id", pipeline: str = "pipeline", ts: str = "created_at",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keys whose most recent non-NULL pipeline assignment since ``since`` is ``target``.

    A grouped ``max_by`` per key, so a key with many assignment events is
    reduced on the map side.
    """
    since_sql = d(since) if not isinstance(since, dt.datetime) else f"'{since.isoformat()}'"
    extra = "".join(f", {c}" for c in keep)
    latest = (events.where(f"{pipeline} IS NOT NULL AND {ts} >= CAST({since_sql} AS timestamp)")
              .groupBy(key)
              .agg(E(f"max_by(struct({pipeline}, {ts}{extra}), struct({ts}, {pipeline})) AS last")))
    return latest.where(f"last.{pipeline} = {q(target)}").selectExpr(
        key, f"last.{pipeline} AS {pipeline}", f"last.{ts} AS assigned_at", *[f"last.{c} AS {c}" for c in keep])


def caller_key(phone: str) -> str:
    """The last 10 digits of a phone number, the same with and without a country code; NULL if it has fewer."""
    digits = f"regexp_replace({phone}, '[^0-9]', '')"
    return f"CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END"


def booked_leads(leads: DataFrame, deals: DataFrame, chunk: str = "month") -> DataFrame:
    """(deal_id, lead_id, source, lead_at, booked_at): the latest lead with a booking's phone at or before it.

    Leads and bookings of a phone are scanned in time order, month by month, and
    each month starts from the last lead of the months before. A busy number is
    so split over tasks, and no lead is paired with all its bookings.
    """
    lead_side = (leads.selectExpr(f"{caller_key('phone')} AS phone_key", "created_at AS t", "lead_id", "source")
                 .where("phone_key IS NOT NULL AND t IS NOT NULL").groupBy("phone_key", "t")
                 .agg(E("min_by(struct(lead_id, source, t AS lead_at), lead_id) AS lead")))
    deal_side = deals.selectExpr(f"{caller_key('phone')} AS phone_key", "created_at AS t", "deal_id") \
        .where("phone_key IS NOT NULL AND t IS NOT NULL")
    part = f"date_trunc('{chunk}', t)"
    scanned = lead_side.selectExpr("phone_key", "t", "lead", "CAST(NULL AS bigint) AS deal_id", "0 AS is_deal").unionByName(
        deal_side.selectExpr("phone_key", "t", "CAST(NULL AS struct<lead_id:bigint,source:string,lead_at:timestamp>) AS lead",
                             "deal_id", "1 AS is_deal")).selectExpr("*", f"{part} AS part")
    within = scanned.selectExpr(
        "phone_key", "part", "t", "deal_id", "is_deal", "last(lead, true) OVER (PARTITION BY phone_key, part "
        "ORDER BY t, is_deal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lead").where("is_deal = 1")
    earlier = scanned.groupBy("phone_key", "part").agg(E("max_by(lead, t) FILTER (WHERE is_deal = 0) AS newest")).selectExpr(
        "phone_key", "part", "last(newest, true) OVER (PARTITION BY phone_key ORDER BY part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried")
    return within.join(earlier, ["phone_key", "part"]).selectExpr("deal_id", "coalesce(lead, carried) AS lead", "t") \
        .where("lead IS NOT NULL").selectExpr("deal_id", "lead.lead_id", "lead.source", "lead.lead_at", "t AS booked_at")


def lead_booking_cohorts(leads: DataFrame, pairs: DataFrame) -> DataFrame:
    """Leads, conversions and days to the first booking per month and source of the lead."""
    per_lead = pairs.groupBy("lead_id", E(f"{month_of('lead_at')} AS month"), "source").agg(
        E("count(1) AS bookings"), E("min(unix_micros(booked_at) - unix_micros(lead_at)) AS wait"))
    won = per_lead.groupBy("month", "source").agg(
        E("count(1) AS converted"), E("sum(bookings) AS bookings"), E("sum(CAST(wait AS decimal(20,0))) AS wait"))
    all_leads = leads.groupBy(E(f"{month_of('created_at')} AS month"), "source").agg(E("count(1) AS leads"))
    same = E("l.month <=> w.month AND l.source <=> w.source")
    return all_leads.alias("l").join(won.alias("w"), same, "left").selectExpr(
        "l.month", "l.source", "leads", "coalesce(converted, 0) AS converted",
        f"{pct('coalesce(converted, 0)', 'leads', 1)} AS conversion_pct", "coalesce(bookings, 0) AS bookings",
        "CAST(round(wait / CAST(converted * 86400000000 AS decimal(20,0)), 2) AS double) AS mean_days")


RESPONSE_BANDS = [("under_1", 1), ("under_4", 4), ("under_10", 10)]


def lead_response_conversion(timed: DataFrame, pairs: DataFrame, months: DataFrame) -> DataFrame:
    """How often leads book, by the business hours until their first dial, per month of creation.

    A first dial after the lead's first booking can't have led to it and doesn't
    count. Every month has all five bands, empty ones too.
    """
    booked = pairs.groupBy("lead_id").agg(E("min(booked_at) AS booked_at"))
    hours = "CASE WHEN first_dial_at > booked_at THEN NULL ELSE business_hours END"
    whens = " ".join(f"WHEN hours < {most} THEN '{name}'" for name, most in RESPONSE_BANDS)
    counted = (timed.join(booked, "lead_id", "left").selectExpr(f"{month_of('created_at')} AS month", "booked_at", f"{hours} AS hours")
               .selectExpr("month", "booked_at", f"CASE WHEN hours IS NULL THEN 'never' {whens} ELSE 'over' END AS band")
               .groupBy("month", "band").agg(E("count(1) AS leads"), E("count(booked_at) AS converted")))
    bands = months.selectExpr("month", f"explode(array({sql_list([name for name, _ in RESPONSE_BANDS])}, 'over', 'never')) AS band")
    return bands.join(counted, ["month", "band"], "left").selectExpr(
        "month", "band", "coalesce(leads, 0L) AS leads", "coalesce(converted, 0L) AS converted",
        "sum(leads) OVER (PARTITION BY month) AS total").selectExpr(
        "month", "band", "leads", f"{pct('leads', 'total', 1)} AS share_pct", "converted", f"{pct('converted', 'leads', 1)} AS conversion_pct")


def _pipeline_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join neighbouring rows of the same pipeline, in order of valid_from within ``keys``."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    marked = rows.selectExpr("*", f"CASE WHEN pipeline = lag(pipeline) {window} THEN 0 ELSE 1 END AS starts")
    return (marked.selectExpr("*", f"sum(starts) {window} AS run").groupBy(*keys, "run", "pipeline")
            .agg(E("min(valid_from) AS valid_from"), E("sum(leads) AS leads")).drop("run"))


def lead_pipeline_history(leads: DataFrame) -> DataFrame:
    """The periods that each caller spent in each pipeline, from their successive leads.

    Runs are joined within each month first, so that a busy number reaches the
    step over its whole history with few rows.
    """
    counted = (leads.selectExpr(f"{caller_key('phone')} AS phone_key", "created_at AS valid_from", "lead_id", "pipeline")
               .where("phone_key IS NOT NULL AND pipeline IS NOT NULL AND valid_from IS NOT NULL")
               .groupBy("phone_key", "valid_from").agg(E("max_by(pipeline, lead_id) AS pipeline"), E("CAST(1 AS bigint) AS leads")))
    monthly = _pipeline_runs(counted.withColumn("month", E(month_of("valid_from"))), ["phone_key", "month"]).drop("month")
    return _pipeline_runs(monthly, ["phone_key"]).selectExpr(
        "phone_key", "pipeline", "valid_from",
        "lead(valid_from) OVER (PARTITION BY phone_key ORDER BY valid_from) AS valid_to", "leads").selectExpr(
        "phone_key", "pipeline", "valid_from", "valid_to", "valid_to IS NULL AS is_current", "leads")
