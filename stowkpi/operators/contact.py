"""Contact centre: voice, chat and presence per day and agent, survey scores,
CSAT and NPS, and KPI bands.

Raw worker names are resolved to roster agents by key joins
(``common.map_roster``); events arrive with exact repeats, removed by
``distinct_events``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, band, pct, q, sql_list
from ..functions.periods import d, hhmm, monday_of
from .common import map_roster

# Presence states and their output columns.
STATES = [("Available", "available_s"), ("Admin", "admin_s"), ("Offline", "offline_s"),
          ("Break", "break_s"), ("Lunch", "lunch_s"), ("Outbound", "outbound_s"),
          ("Ticketing", "ticketing_s"), ("Live Chat", "live_chat_s"), ("Personal", "personal_s"),
          ("System Issue", "system_issue_s")]
LOGIN_STATES = ["Available", "Admin"]
LOGOUT_STATE = "Offline"
CHAT_OUTBOUND_TYPES = ["outbound", "outbound_campaign"]
CHAT_INBOUND_TYPES = ["inbound"]


def distinct_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop exact repeats of an event (same event_id), keeping ``columns``.

    Rows equal in event_id are whole copies, so a plain ``distinct`` over the
    needed columns (event_id among them) is the same as keeping one row per
    id; it is a hash aggregate with map-side combining, where a keyed
    ``dropDuplicates`` would keep ``first`` of each string column and fall back
    to a sort-based aggregate.
    """
    return events.select(*columns).distinct()


def in_days(col: str, start: dt.date | None, end: dt.date | None) -> str:
    """Instants whose UTC date is in [start, end]; no bound when a side is None."""
    parts = []
    if start is not None:
        parts.append(f"{col} >= CAST({d(start)} AS timestamp)")
    if end is not None:
        parts.append(f"{col} < CAST({d(end + dt.timedelta(days=1))} AS timestamp)")
    return " AND ".join(parts) or "true"


def voice_daily(tasks: DataFrame, roster: DataFrame, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """Per UTC day and agent: inbound and outbound (incl. manual) dialled, answered,
    talk and handle time, inbound answer % and total talk. An absent direction is NULL."""
    voice = map_roster(tasks.where(f"channel = 'voice' AND {in_days('ts', start, end)}"), roster)
    aggs = [E("min(roster_team) AS team")]
    for prefix, types in (("in", "('Inbound')"), ("out", "('Outbound', 'Manual')")):
        cond = f"task_type IN {types}"
        aggs += [E(f"count_if({cond}) AS {prefix}_n")]
        aggs += [E(f"coalesce(sum(CASE WHEN {cond} THEN {m} END), 0) AS {prefix}_{m}") for m in ("dialled", "answered", "talk_s")]
    agg = voice.groupBy(E("to_date(ts) AS day"), "agent").agg(*aggs)
    cols = ["day", "agent", "team"]
    for p in ("in", "out"):
        for m in ("dialled", "answered", "talk_s"):
            cols.append(f"CAST(CASE WHEN {p}_n > 0 THEN {p}_{m} END AS bigint) AS {p}_{m}")
        cols.append(f"CAST(CASE WHEN {p}_n > 0 AND {p}_answered > 0 THEN round({p}_talk_s / {p}_answered) END AS bigint) AS {p}_aht")
    out = agg.selectExpr(*cols)
    return out.selectExpr(
        "day", "agent", "team", "in_dialled", "in_answered", "in_talk_s", "in_aht",
        "out_dialled", "out_answered", "out_talk_s", "out_aht",
        f"{pct('in_answered', 'in_dialled', 1)} AS answer_pct",
        "CAST(coalesce(in_talk_s, 0) + coalesce(out_talk_s, 0) AS bigint) AS total_talk_s")


def chat_daily(tasks: DataFrame, roster: DataFrame, outbound_types: Sequence[str] = CHAT_OUTBOUND_TYPES,
               inbound_types: Sequence[str] = CHAT_INBOUND_TYPES, start: dt.date | None = None,
               end: dt.date | None = None) -> DataFrame:
    """Per UTC day and agent: chat tasks and talk by direction, inbound wait,
    first response and wrap means (over rows, whole seconds)."""
    chats = map_roster(tasks.where(f"channel = 'whatsapp' AND {in_days('ts', start, end)}"), roster)
    inb, outb = f"task_type IN ({sql_list(inbound_types)})", f"task_type IN ({sql_list(outbound_types)})"
    mean = lambda c: E(f"CAST(round(avg(CASE WHEN {inb} THEN {c} END)) AS bigint) AS mean_{c}")
    return chats.groupBy(E("to_date(ts) AS day"), "agent").agg(
        E(f"count(DISTINCT CASE WHEN {inb} THEN task_id END) AS in_tasks"),
        E(f"count(DISTINCT CASE WHEN {outb} THEN task_id END) AS out_tasks"),
        E(f"CAST(coalesce(sum(CASE WHEN {inb} THEN talk_s END), 0) AS bigint) AS in_talk_s"),
        E(f"CAST(coalesce(sum(CASE WHEN {outb} THEN talk_s END), 0) AS bigint) AS out_talk_s"),
        mean("wait_s"), mean("first_response_s"), mean("wrap_s"))


def chat_engagement(messages: DataFrame, roster: DataFrame) -> DataFrame:
    """Per UTC day and agent: conversations opened, messages sent, opened
    conversations with a later customer message, and reply %.

    A customer message is one whose author is set and maps to no roster agent.
    Messages without a timestamp are left out.
    """
    msgs = map_roster(messages.where("ts IS NOT NULL"), roster, "author", how="left")
    replied = (msgs.groupBy("conversation_id")
               .agg(E("bool_or(idx > 0 AND author IS NOT NULL AND agent IS NULL) AS got_reply")))
    openers = (msgs.where("idx = 0 AND agent IS NOT NULL")
               .selectExpr("conversation_id", "to_date(ts) AS day", "agent")
               .join(replied, "conversation_id", "left")
               .groupBy("day", "agent")
               .agg(E("count(DISTINCT conversation_id) AS opened"),
                    E("count(DISTINCT CASE WHEN got_reply THEN conversation_id END) AS replied")))
    sent = (msgs.where("agent IS NOT NULL").groupBy(E("to_date(ts) AS day"), "agent")
            .agg(E("count(1) AS sent")))
    return openers.join(sent, ["day", "agent"], "left").selectExpr(
        "day", "agent", "CAST(opened AS bigint) AS opened", "CAST(coalesce(sent, 0) AS bigint) AS sent",
        "CAST(replied AS bigint) AS replied", f"{pct('replied', 'opened', 1)} AS reply_pct")


def agent_activity_daily(events: DataFrame, roster: DataFrame, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Seconds per presence state per UTC day and agent, with first login and
    last logout as London ``HH:mm``. Exact repeats of an event count once."""
    updates = distinct_events(events.where(f"event_type = 'worker.activity.update' AND {in_days('ts', start, end)}"),
                              ["event_id", "ts", "worker", "activity", "prev_activity", "prev_activity_s"])
    mapped = map_roster(updates, roster)
    aggs = [E(f"CAST(coalesce(sum(CASE WHEN prev_activity = '{s}' THEN prev_activity_s END), 0) AS bigint) AS {c}")
            for s, c in STATES]
    aggs += [E(f"min(CASE WHEN activity IN ({sql_list(LOGIN_STATES)}) THEN ts END) AS _login"),
             E(f"max(CASE WHEN activity = '{LOGOUT_STATE}' THEN ts END) AS _logout")]
    agg = mapped.groupBy(E("to_date(ts) AS day"), "agent").agg(*aggs)
    return agg.selectExpr("day", "agent", *[c for _, c in STATES],
                          f"{hhmm('_login')} AS first_login", f"{hhmm('_logout')} AS last_logout")


WORKING_STATES = ["Available", "Admin", "Outbound", "Ticketing", "Live Chat"]


def staffing_hourly(events: DataFrame, tasks: DataFrame, roster: DataFrame) -> DataFrame:
    """Agents' working seconds in every UTC hour beside the inbound calls of that hour.

    A presence event closes the period that its agent spent in the previous state;
    the period is dealt out over the hours that it touches. Exact repeats of an
    event count once. Calls count whoever they went to. Hours with neither are left out.
    """
    updates = distinct_events(events.where(f"event_type = 'worker.activity.update' AND prev_activity IN ({sql_list(WORKING_STATES)}) "
                                           "AND prev_activity_s > 0"), ["event_id", "ts", "worker", "prev_activity", "prev_activity_s"])
    periods = map_roster(updates, roster).selectExpr("agent", "prev_activity", "unix_seconds(ts) AS until", "unix_seconds(ts) - prev_activity_s AS since")
    hours = periods.selectExpr("*", "explode(sequence(since - pmod(since, 3600), until - 1, 3600L)) AS at")
    seconds = "least(until, at + 3600) - greatest(since, at)"
    presence = hours.groupBy("at").agg(
        E("count(DISTINCT agent) AS agents"), E(f"sum({seconds}) FILTER (WHERE prev_activity = 'Available') AS available_s"),
        E(f"sum({seconds}) AS working_s"))
    calls = tasks.where("channel = 'voice' AND task_type = 'Inbound'").groupBy(E("unix_seconds(date_trunc('hour', ts)) AS at")).agg(
        E("sum(coalesce(dialled, 0)) AS calls"), E("sum(coalesce(answered, 0)) AS answered"))
    whole = [f"coalesce({c}, 0L) AS {c}" for c in ("agents", "available_s", "working_s", "calls", "answered")]
    return presence.join(calls, "at", "full_outer").selectExpr("timestamp_seconds(at) AS hour", *whole) \
        .selectExpr("*", f"{pct('answered', 'calls', 1)} AS answer_pct")


SCORE_EXPR = """CASE
  WHEN trim(answer) RLIKE '^[0-9]' THEN try_cast(regexp_extract(trim(answer), '^([0-9]+)', 1) AS int)
  WHEN lower(trim(answer)) LIKE 'one%' THEN 1
  WHEN lower(trim(answer)) LIKE 'two%' THEN 2
  WHEN lower(trim(answer)) LIKE 'three%' THEN 3
  WHEN lower(trim(answer)) LIKE 'four%' THEN 4
  WHEN lower(trim(answer)) LIKE 'five%' THEN 5
  END"""


def parse_survey_scores(events: DataFrame) -> DataFrame:
    """Score of each survey answer: leading digits, or a leading number word one to five.
    One row per survey event; exact repeats count once."""
    return distinct_events(events.where("event_type = 'survey.response'"), ["event_id", "answer"]).selectExpr(
        "*", f"{SCORE_EXPR} AS score")


def survey_scores_per_call(events: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Per trimmed customer call id: the highest valid (1-5) interaction and resolution scores."""
    # The highest score per call is the same with or without exact repeats,
    # so the events are not de-duplicated first.
    scored = events.where(f"event_type = 'survey.response' AND {in_days('ts', start, end)}").selectExpr(
        "customer_call_id", "survey_type", f"{SCORE_EXPR} AS score")
    return (scored.where("score BETWEEN 1 AND 5")
            .groupBy(E("trim(customer_call_id) AS call_key"))
            .agg(E("max(CASE WHEN lower(survey_type) = 'interaction' THEN score END) AS interaction"),
                 E("max(CASE WHEN lower(survey_type) = 'resolution' THEN score END) AS resolution")))


def completed_tasks(events: DataFrame, roster: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Completed tasks with their agent. Exact repeats are kept: every caller
    reduces them to distinct calls, which makes the repeats harmless."""
    done = events.where(f"event_type = 'task.completed' AND {in_days('ts', start, end)}").select("call_id", "ts", "worker")
    return map_roster(done, roster).selectExpr("trim(call_id) AS call_key", "ts", "agent")


def csat_weekly(events: DataFrame, roster: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per Monday week and agent: tasks, survey responses, response %, mean CSAT
    (2 dp) and the share of resolution scores that are 4 or 5.

    Surveys are reduced to one row per call before the join, which fixes the
    grain and keeps the join side small.
    """
    surveys = survey_scores_per_call(events, start, end)
    tasks = (completed_tasks(events, roster, start, end)
             .selectExpr(f"{monday_of('ts')} AS week", "agent", "call_key").distinct())
    joined = tasks.join(surveys, "call_key", "left")
    return joined.groupBy("week", "agent").agg(
        E("count(DISTINCT call_key) AS tasks"), E("count(interaction) AS responses"),
        E("avg(interaction) AS _mean"), E("count(resolution) AS _res_n"),
        E("count_if(resolution >= 4) AS _res_hit")).selectExpr(
        "week", "agent", "tasks", "responses", f"{pct('responses', 'tasks', 1)} AS response_pct",
        "CAST(round(CAST(_mean AS decimal(38,6)), 2) AS double) AS mean_csat",
        f"{pct('_res_hit', '_res_n', 1)} AS resolution_pct")


def nps_weekly(feedback: DataFrame, jobs: DataFrame) -> DataFrame:
    """Weekly net promoter score for collections, redeliveries and combined.

    Per listing, the earliest date and the lowest score over complete answers
    (taken separately); a listing's type is its greatest event type. Both
    sides are reduced per listing before they are joined.
    """
    per_listing = (feedback.where("feedback_date IS NOT NULL AND nps IS NOT NULL")
                   .groupBy("listing_id").agg(E("min(feedback_date) AS day"), E("min(nps) AS score")))
    types = jobs.groupBy("listing_id").agg(E("max(lower(trim(event_type))) AS type"))
    joined = per_listing.join(types, "listing_id").selectExpr(
        f"{monday_of('day')} AS week", "score",
        "explode(array_distinct(array('combined', CASE WHEN type IN ('collection', 'redelivery') THEN type END))) AS type")
    agg = (joined.where("type IS NOT NULL").groupBy("week", "type")
           .agg(E("count(1) AS responses"), E("count_if(score = 100) AS promoters"),
                E("count_if(score = 0) AS passives"), E("count_if(score = -100) AS detractors")))
    return agg.selectExpr("week", "type", "responses", "promoters", "passives", "detractors",
                          "CAST(round(CAST(promoters - detractors AS decimal(38,6)) * 100 / responses, 0) AS int) AS nps")


# KPI bands: (kpi, good, middle, higher_is_better).
KPI_BANDS = {
    "answer_pct": (80, 65, True),
    "chat_reply_pct": (30, 15, True),
    "mean_csat": (4.25, 3.75, True),
    "resolution_pct": (80, 65, True),
    "nps": (50, 20, True),
    "untouched_pct": (5, 15, False),
    "hours_to_dial": (2, 8, False),
    "dials_per_lead": (3, 1.5, True),
    "reach_pct": (80, 50, True),
    "approval_pct": (80, 50, True),
    "recovered_pct": (40, 20, True),
    "collected_pct": (98, 90, True),
}


def grade_kpis(metrics: DataFrame, bands: dict[str, tuple[float, float, bool]] = KPI_BANDS) -> DataFrame:
    """Label (period, agent, kpi, value) rows with good, middle or poor; NULL gets none.

    For lower-is-better KPIs a value under the first bound is good and under
    the second middle (hours to first dial use "at most" bounds).
    """
    whens = []
    for kpi, (good, middle, higher) in bands.items():
        if kpi == "hours_to_dial":
            expr = (f"CASE WHEN value IS NULL THEN NULL WHEN value <= {good} THEN 'good' "
                    f"WHEN value <= {middle} THEN 'middle' ELSE 'poor' END")
        else:
            expr = band("value", good, middle, higher)
        whens.append(f"WHEN kpi = '{kpi}' THEN {expr}")
    return metrics.selectExpr("*", f"CASE {' '.join(whens)} END AS band")


def service_windows(tasks: DataFrame, roster: DataFrame, windows: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Calls and chats per named window and agent, and for the whole team.

    Only the days that some window needs are read. They are summed per day and
    agent once, and the windows are made of these sums.
    """
    spans = " OR ".join(f"(ts >= CAST({d(lo)} AS timestamp) AND ts < CAST({d(hi + dt.timedelta(days=1))} AS timestamp))"
                        for lo, hi in windows.values())
    voice = "CASE WHEN channel = 'voice' AND task_type IN ({0}) THEN {1} END"
    daily = map_roster(tasks.where(spans), roster).groupBy(E("to_date(ts) AS day"), "agent").agg(
        E(f"sum({voice.format(q('Inbound'), 'dialled')}) AS in_dialled"),
        E(f"sum({voice.format(q('Inbound'), 'answered')}) AS in_answered"),
        E(f"sum({voice.format(sql_list(['Outbound', 'Manual']), 'dialled')}) AS out_dialled"),
        E("count_if(channel = 'whatsapp') AS chats"))
    named = ", ".join(f"struct({q(name)} AS window, {d(lo)} AS first_day, {d(hi)} AS last_day)" for name, (lo, hi) in windows.items())
    rows = daily.selectExpr("*", f"explode(filter(array({named}), w -> day BETWEEN w.first_day AND w.last_day)) AS w") \
        .selectExpr("w.*", "day", "explode(array(agent, 'Team')) AS agent", "in_dialled", "in_answered", "out_dialled", "chats")
    sums = rows.groupBy("window", "first_day", "last_day", "agent").agg(
        E("count(DISTINCT day) AS days"), *[E(f"coalesce(sum({c}), 0) AS {c}") for c in ("in_dialled", "in_answered", "out_dialled", "chats")])
    return sums.selectExpr("window", "first_day", "last_day", "agent", "days", "in_dialled", "in_answered",
                           f"{pct('in_answered', 'in_dialled', 1)} AS answer_pct", "out_dialled", "chats")
