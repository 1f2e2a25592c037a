"""Helpdesk runs: scoring, the dashboard feed and its reports, the daily KPI job,
text views, the triage run and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.exprs import E
from ..functions.periods import ts
from ..operators import helpdesk as hd
from ..operators import triage as tr
from ..session import new_work_path
from ..sinks.documents import nest, write_report_json
from ..sinks.tables import append_snapshot, read_kpi_table, upsert_table, write_table
from ..sources.tables import read_table
from .calendar import HELPDESK_DAY, TRIAGE_AS_OF


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _scored(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.score_tickets(_t(spark, tables_dir, "tickets"), as_of)


def _feed(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.dashboard_feed(_scored(spark, tables_dir, as_of), as_of)


def snapshot_day(as_of: dt.datetime) -> dt.date:
    """The day a snapshot taken at ``as_of`` reports on: the last whole day."""
    return (as_of - dt.timedelta(microseconds=1)).date()


def score_tickets(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return _scored(spark, tables_dir, as_of).select("ticket_id", "score", "severity", "keywords")


def enrich_sla(spark, tables_dir) -> DataFrame:
    return hd.enrich_sla(_t(spark, tables_dir, "tickets")).select(
        "ticket_id", "frt_h", "res_h", "responded", "fr_breach", "res_breach")


def backlog_snapshot(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.backlog_snapshot(_feed(spark, tables_dir, as_of), snapshot_day(as_of))


def backlog_ageing(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.backlog_ageing(_feed(spark, tables_dir, as_of))


def backlog_by_owner(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.backlog_by_owner(_feed(spark, tables_dir, as_of))


def backlog_breakdown(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.backlog_breakdown(_feed(spark, tables_dir, as_of))


def first_response_sla(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.first_response_sla(_feed(spark, tables_dir, as_of))


def worklist(spark, tables_dir, as_of=TRIAGE_AS_OF, view: str = "default") -> DataFrame:
    return hd.worklist(_feed(spark, tables_dir, as_of), view)


def assign_least_loaded(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return tr.assign_least_loaded(_feed(spark, tables_dir, as_of), _t(spark, tables_dir, "roster"), ts(as_of))


def _judged(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    scored = _scored(spark, tables_dir, as_of)
    judged = tr.score_stakes(tr.judged_tickets(scored, _t(spark, tables_dir, "judgements")))
    return judged.join(scored.select("ticket_id", "created_at", "responder"), "ticket_id")


def assign_round_robin(spark, tables_dir, as_of=TRIAGE_AS_OF, cap: int = 20) -> DataFrame:
    return tr.assign_round_robin(_judged(spark, tables_dir, as_of), _t(spark, tables_dir, "roster"), cap)


def audit_assignments(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    plan = assign_least_loaded(spark, tables_dir, as_of)
    return tr.audit_assignments(plan, _t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "roster"))


def score_stakes(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return _judged(spark, tables_dir, as_of).select("ticket_id", "rag", "reason", "stakes")


def plan_ticket_actions(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    judged = tr.judged_tickets(_scored(spark, tables_dir, as_of), _t(spark, tables_dir, "judgements"))
    return tr.plan_ticket_actions(judged, _t(spark, tables_dir, "tickets"))


def retag_tickets(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return tr.retag_tickets(_t(spark, tables_dir, "tickets"), plan_ticket_actions(spark, tables_dir, as_of))


def compose_notes(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return tr.compose_notes(plan_ticket_actions(spark, tables_dir, as_of))


def _with_last(spark, tables_dir) -> DataFrame:
    tickets = _t(spark, tables_dir, "tickets")
    last = hd.last_message(tickets, _t(spark, tables_dir, "ticket_messages")).selectExpr("ticket_id", "text AS last_msg")
    return tickets.select("ticket_id", "subject").join(last, "ticket_id", "left")


def tag_theme(spark, tables_dir) -> DataFrame:
    rows = _with_last(spark, tables_dir).selectExpr("*", "CAST(NULL AS string) AS reason")
    return tr.tag_theme(rows).select("ticket_id", "theme")


def tag_partner(spark, tables_dir) -> DataFrame:
    return tr.tag_partner(_with_last(spark, tables_dir)).select("ticket_id", "partner")


def ticket_kpis_daily(spark, tables_dir, day: dt.date = HELPDESK_DAY) -> DataFrame:
    """The day's KPIs, also written as a document to a fresh folder."""
    return run_ticket_kpis_daily(spark, tables_dir, new_work_path(spark, "ticket-kpis"), day)


def run_ticket_kpis_daily(spark: SparkSession, tables_dir: str, root: str, day: dt.date) -> DataFrame:
    """Daily job: write one document per day with the overall figures, queues and agents.
    Unknown SLA stays NULL in the document."""
    kpis = hd.ticket_kpis_daily(_t(spark, tables_dir, "tickets"), day)
    doc = nest(kpis.selectExpr("*", f"DATE'{day.isoformat()}' AS day"), ["day"], ["dimension", "name"], "groups")
    write_report_json({day.isoformat(): doc}, root)
    return kpis


def ticket_reply_quality(spark, tables_dir, day: dt.date = HELPDESK_DAY) -> DataFrame:
    return hd.ticket_reply_quality(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"), day)


def ticket_thread(spark, tables_dir) -> DataFrame:
    return hd.ticket_thread(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"))


def last_message(spark, tables_dir) -> DataFrame:
    return hd.last_message(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"))


def clean_message_html(spark, tables_dir) -> DataFrame:
    return hd.clean_message_html(_t(spark, tables_dir, "ticket_messages"))


def backlog_by_theme(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    last = hd.last_message(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"))
    return tr.backlog_by_theme(_feed(spark, tables_dir, as_of), _t(spark, tables_dir, "judgements"), last)


def run_triage_apply(spark: SparkSession, judgements: DataFrame, tickets: DataFrame, root: str) -> DataFrame:
    """Apply job: write the open tickets' tags, closures and notes as an action table,
    merge all judged tickets into the feed, and write the run's counts. Resolved
    tickets stay in the feed, marked as such. Returns the run's rows."""
    write_table(tr.applied_judgements(judgements, tickets), f"{root}/run")
    applied = read_kpi_table(spark, f"{root}/run")
    write_table(applied.where("is_open").select("ticket_id", "tags", "closed", "note"), f"{root}/actions")
    rows = applied.drop("is_open")
    upsert_table(spark, f"{root}/feed", rows, ["ticket_id"])
    totals = applied.agg(E("count_if(NOT resolved) AS open"), E("count_if(closed) AS closed"),
                         E("count_if(is_open AND action = 'flag') AS bounced"), E("count_if(NOT is_open) AS skipped"))
    write_report_json({"severity": applied.groupBy("severity").count(), "lane": applied.groupBy("lane").count(),
                       "totals": totals}, f"{root}/summary")
    return rows


def triage_apply_run(spark, tables_dir) -> DataFrame:
    return run_triage_apply(spark, _t(spark, tables_dir, "judgements"), _t(spark, tables_dir, "tickets"),
                            new_work_path(spark, "triage-apply"))


def done_candidates(spark, tables_dir) -> DataFrame:
    return hd.done_candidates(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"))


def triage_candidates(spark, tables_dir, as_of=TRIAGE_AS_OF, k: int = 50) -> DataFrame:
    return hd.triage_candidates(_scored(spark, tables_dir, as_of), _t(spark, tables_dir, "tickets"),
                                _t(spark, tables_dir, "ticket_messages"), k)


def notes_backfill_queue(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return hd.notes_backfill_queue(_scored(spark, tables_dir, as_of), _t(spark, tables_dir, "ticket_messages"), as_of)


FEED_COLUMNS = ["ticket_id", "queue", "subject", "severity", "lane", "owner", "responder", "tags", "created_at",
                "updated_at", "first_responded_at", "resolved_at", "fr_escalated", "escalated", "wait_h", "is_blue"]


def run_triage_dashboard(spark: SparkSession, tables_dir: str, root: str, as_of: dt.datetime) -> DataFrame:
    """Dashboard job: merge this run's feed into the stored feed by ticket id (new row
    replacing old), enrich SLA fields after the merge, replace the day's row in
    the snapshot history and write the dashboard document. Returns the day's row."""
    delta = _feed(spark, tables_dir, as_of).select(*FEED_COLUMNS)
    feed_path = f"{root}/feed"
    from ..sinks.tables import table_exists

    if table_exists(spark, feed_path):
        merged = tr.merge_feed(read_kpi_table(spark, feed_path, delta.schema), delta,
                               still_open=_scored(spark, tables_dir, as_of))
    else:
        merged = delta
    write_table(merged.checkpoint(eager=True) if table_exists(spark, feed_path) else merged, feed_path)
    feed = hd.enrich_sla(read_kpi_table(spark, feed_path, delta.schema))
    day = snapshot_day(as_of)
    append_snapshot(spark, f"{root}/history", hd.backlog_snapshot(feed, day))
    write_report_json({"ageing": hd.backlog_ageing(feed), "owners": hd.backlog_by_owner(feed),
                       "breakdown": hd.backlog_breakdown(feed), "sla": hd.first_response_sla(feed)},
                      f"{root}/dashboard")
    history = read_kpi_table(spark, f"{root}/history", hd.backlog_snapshot(feed, day).schema)
    return history.where(f"snapshot_date = DATE'{day.isoformat()}'")


def triage_dashboard_refresh(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    return run_triage_dashboard(spark, tables_dir, new_work_path(spark, "dashboard"), as_of)


def backlog_trend(spark, tables_dir, as_of=TRIAGE_AS_OF, days: int = 60) -> DataFrame:
    """Daily snapshots rebuilt from ticket history (open at each day's end), then the trend.

    A ticket counts as open on each day from its creation until the day it was
    resolved or closed; it is red on a day when it has priority 4 or its due
    time has passed by that day's end. Each ticket contributes a few changes
    (opening and leaving the backlog, turning red), which are summed per day
    and accumulated over the day spine, so the work is linear in tickets.
    """
    tickets = _t(spark, tables_dir, "tickets")
    end = as_of.date()
    lo, hi = f"DATE'{(end - dt.timedelta(days=days)).isoformat()}'", f"DATE'{(end - dt.timedelta(days=1)).isoformat()}'"
    done = "to_date(coalesce(resolved_at, closed_at))"
    spans = tickets.selectExpr(
        f"greatest(to_date(created_at), {lo}) AS first_d",
        # Open at a day's end unless resolved or closed before it ends.
        f"least(coalesce(date_sub({done}, 1), {hi}), {hi}) AS last_d",
        f"CASE WHEN priority = 4 THEN greatest(to_date(created_at), {lo}) WHEN due_by IS NULL THEN NULL "
        f"ELSE greatest(to_date(due_by), to_date(created_at), {lo}) END AS red_d"
    ).where("first_d <= last_d")
    changes = spans.selectExpr(
        "inline(array(named_struct('day', first_d, 'open', 1, 'red', 0), "
        "named_struct('day', date_add(last_d, 1), 'open', -1, 'red', 0), "
        "named_struct('day', CASE WHEN red_d <= last_d THEN red_d END, 'open', 0, 'red', 1), "
        "named_struct('day', CASE WHEN red_d <= last_d THEN date_add(last_d, 1) END, 'open', 0, 'red', -1)))"
    ).where("day IS NOT NULL")
    per_day = changes.groupBy("day").agg(E("sum(open) AS open"), E("sum(red) AS red"))
    spine = spark.range(1).selectExpr(f"explode(sequence({lo}, {hi})) AS day")
    running = "OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    history = spine.join(per_day, "day", "left").selectExpr(
        "day AS snapshot_date", f"CAST(sum(coalesce(open, 0)) {running} AS bigint) AS open",
        f"CAST(sum(coalesce(red, 0)) {running} AS bigint) AS red").where("open > 0")
    return hd.backlog_trend(history, days)


def run_ticket_triage(spark: SparkSession, tickets: DataFrame, messages: DataFrame, roster: DataFrame,
                      root: str, as_of: dt.datetime, judgements: DataFrame | None = None,
                      k: int | None = None) -> DataFrame:
    """One triage run.

    Score open tickets, pick the review candidates (all untagged ones, or the top ``k``), take judgements for them
    (the newest of each ticket in the reviewing model's table; without one, the
    rule severity stands in), plan close, note and bounce actions, compute the new tag
    lists and notes, assign unowned tickets to the least-loaded queue member,
    and merge this run's rows into the dashboard feed by ticket id. Every
    hand-off is a table under ``root``. Returns the run summary.
    """
    scored = hd.score_tickets(tickets, as_of)
    candidates = hd.triage_candidates(scored, tickets, messages, k)
    reviewed = scored.join(candidates.select("ticket_id"), "ticket_id", "left_semi")
    judged = tr.rule_judgements(reviewed) if judgements is None else tr.judged_tickets(reviewed, judgements)
    actions = tr.plan_ticket_actions(judged, tickets)
    write_table(actions, f"{root}/actions")
    actions = read_kpi_table(spark, f"{root}/actions")
    write_table(tr.retag_tickets(tickets, actions), f"{root}/tags")
    write_table(tr.compose_notes(actions), f"{root}/notes")
    feed = hd.dashboard_feed(scored, as_of)
    plan = tr.assign_least_loaded(feed, roster, ts(as_of))
    write_table(plan, f"{root}/assignments")
    plan = read_kpi_table(spark, f"{root}/assignments")
    delta = feed.select(*FEED_COLUMNS)
    feed_path = f"{root}/feed"
    from ..sinks.tables import table_exists

    if table_exists(spark, feed_path):
        merged = tr.merge_feed(read_kpi_table(spark, feed_path, delta.schema), delta, plan, still_open=scored).checkpoint(eager=True)
    else:
        merged = tr.merge_feed(delta.limit(0), delta, plan)
    write_table(merged, feed_path)
    summary = hd.triage_run_summary(actions)
    write_table(summary, f"{root}/summary")
    return read_kpi_table(spark, f"{root}/summary", summary.schema)


def ticket_triage_run(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    """Run one triage pass into a fresh folder and return its summary."""
    return run_ticket_triage(spark, _t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_messages"),
                             _t(spark, tables_dir, "roster"), new_work_path(spark, "triage"), as_of,
                             _t(spark, tables_dir, "judgements"))


def escalations(spark, tables_dir, as_of=TRIAGE_AS_OF, k: int = 12) -> DataFrame:
    """Red tickets with high stakes in their reasons, highest first: the top ``k``
    and how many more remain, for the team's daily digest."""
    return tr.escalations(_judged(spark, tables_dir, as_of), k=k)


def triage_run_summary(spark, tables_dir, as_of=TRIAGE_AS_OF) -> DataFrame:
    """Tickets per severity and per lane in today's planned actions, with the
    numbers to be closed, bounced and skipped."""
    return hd.triage_run_summary(plan_ticket_actions(spark, tables_dir, as_of))
