"""Contact-centre and commission runs, including the daily and weekly jobs that
upsert their tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.periods import daily_window
from ..operators import commission as cm
from ..operators import contact as ct
from ..operators import reports
from ..operators.common import map_roster
from ..session import new_work_path
from ..sinks.documents import write_report_json
from ..sinks.tables import read_kpi_table, upsert_table, write_table
from ..sources.tables import read_table
from .calendar import AS_OF, CSAT_WINDOW, REPORT_START, SERVICE_RUN_DATE


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def map_roster_run(spark, tables_dir) -> DataFrame:
    """Contact tasks whose worker maps to a roster agent."""
    return map_roster(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster")).selectExpr(
        "task_id", "worker", "agent", "roster_team AS team")


def run_voice_daily(spark: SparkSession, tables_dir: str, target: str, start: dt.date | None,
                    end: dt.date | None) -> None:
    """Daily voice job: read the call facts of the run's days (None: no bound) and upsert by (day, agent)."""
    rows = ct.voice_daily(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster"), start, end)
    upsert_table(spark, target, rows, ["day", "agent"])


def run_voice_daily_default(spark: SparkSession, tables_dir: str, target: str, run_date: dt.date) -> None:
    """The scheduled run: yesterday, or Friday to Sunday on a Monday."""
    start, end = daily_window(run_date)
    run_voice_daily(spark, tables_dir, target, start, end)


def voice_daily(spark, tables_dir, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Backfill the voice table over the whole extract and read it back."""
    target = new_work_path(spark, "voice")
    run_voice_daily(spark, tables_dir, target, start, end)
    schema = ct.voice_daily(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster")).schema
    return read_kpi_table(spark, target, schema)


def chat_daily(spark, tables_dir, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    target = new_work_path(spark, "chat")
    rows = ct.chat_daily(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster"), start=start, end=end)
    upsert_table(spark, target, rows, ["day", "agent"])
    return read_kpi_table(spark, target, rows.schema)


def chat_engagement(spark, tables_dir) -> DataFrame:
    return ct.chat_engagement(_t(spark, tables_dir, "chat_messages"), _t(spark, tables_dir, "roster"))


def agent_activity_daily(spark, tables_dir) -> DataFrame:
    return ct.agent_activity_daily(_t(spark, tables_dir, "telephony_events"), _t(spark, tables_dir, "roster"))


def parse_survey_scores(spark, tables_dir) -> DataFrame:
    return ct.parse_survey_scores(_t(spark, tables_dir, "telephony_events")).select("event_id", "answer", "score")


def csat_weekly(spark, tables_dir, window=CSAT_WINDOW) -> DataFrame:
    target = new_work_path(spark, "csat")
    rows = ct.csat_weekly(_t(spark, tables_dir, "telephony_events"), _t(spark, tables_dir, "roster"), *window)
    upsert_table(spark, target, rows, ["week", "agent"])
    return read_kpi_table(spark, target, rows.schema)


def nps_weekly(spark, tables_dir) -> DataFrame:
    return ct.nps_weekly(_t(spark, tables_dir, "feedback"), _t(spark, tables_dir, "transport_jobs"))


def grade_kpis(spark, tables_dir, window=CSAT_WINDOW) -> DataFrame:
    """Answer % of the daily voice table and CSAT figures of the weekly table, banded."""
    roster = _t(spark, tables_dir, "roster")
    voice = ct.voice_daily(_t(spark, tables_dir, "contact_tasks"), roster).selectExpr(
        "day AS period", "agent", "'answer_pct' AS kpi", "answer_pct AS value")
    csat = ct.csat_weekly(_t(spark, tables_dir, "telephony_events"), roster, *window).selectExpr(
        "week AS period", "agent", "inline(array(named_struct('kpi', 'mean_csat', 'value', mean_csat), "
        "named_struct('kpi', 'resolution_pct', 'value', resolution_pct)))")
    return ct.grade_kpis(voice.unionByName(csat))


def _inputs(spark, tables_dir) -> DataFrame:
    return cm.commission_inputs(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "telephony_events"),
                                _t(spark, tables_dir, "roster"))


def commission_inputs(spark, tables_dir) -> DataFrame:
    return _inputs(spark, tables_dir)


def score_commission(spark, tables_dir) -> DataFrame:
    return cm.score_commission(_inputs(spark, tables_dir)).select(
        "month", "agent", "productivity", "quality", "score", "bonus")


def commission_summary(spark, tables_dir) -> DataFrame:
    return cm.commission_summary(cm.score_commission(_inputs(spark, tables_dir)))


def run_commission_backrun(spark: SparkSession, tables_dir: str, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly commission job: write the per-agent inputs, the scores and bonuses, and
    the summary document; return the scores of the months from ``start`` to ``end``."""
    inputs = _inputs(spark, tables_dir).where(
        f"month BETWEEN DATE'{start.replace(day=1).isoformat()}' AND DATE'{end.replace(day=1).isoformat()}'")
    write_table(inputs, f"{root}/inputs", ["month"])
    stored = read_kpi_table(spark, f"{root}/inputs", inputs.schema)
    scores = cm.score_commission(stored)
    write_table(scores, f"{root}/scores", ["month"])
    stored_scores = read_kpi_table(spark, f"{root}/scores", scores.schema)
    write_report_json({"summary": cm.commission_summary(stored_scores)}, f"{root}/report")
    return stored_scores.select("month", "agent", "score", "bonus")


def commission_backrun(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return run_commission_backrun(spark, tables_dir, new_work_path(spark, "commission"), start, end)


def voice_month_view(spark, tables_dir, as_of: dt.date = AS_OF, team: str | None = None) -> DataFrame:
    """The voice dashboard's default view: the month holding ``as_of`` (else the
    latest month with data), optionally one team, newest day first, with the
    number of days that have data."""
    from ..operators.reports import slice_report

    rows = ct.voice_daily(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster"))
    return slice_report(rows, "day", as_of, team=team)


def service_windows_report(spark, tables_dir, run_date: dt.date = SERVICE_RUN_DATE) -> DataFrame:
    """The last working days, the month so far, four weeks and three months, as of a run date."""
    windows = {"yesterday": reports.named_window("yesterday", run_date), "month": reports.named_window("month_to_date", run_date),
               "last_4_weeks": reports.named_window("weeks_mon", run_date, 4), "last_3_months": reports.named_window("months", run_date, 3)}
    return ct.service_windows(_t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster"), windows)


def staffing_hourly(spark, tables_dir) -> DataFrame:
    return ct.staffing_hourly(_t(spark, tables_dir, "telephony_events"), _t(spark, tables_dir, "contact_tasks"), _t(spark, tables_dir, "roster"))


EVENT_COLUMNS = ["event_id", "ts", "ingested_at", "event_type", "worker", "team", "task_id"]


def scan_window(spark, tables_dir, start=dt.datetime(2026, 6, 1), end=dt.datetime(2026, 6, 8), columns=EVENT_COLUMNS) -> DataFrame:
    """The contact-centre events of one week, as the weekly reports read them."""
    return reports.scan_window(_t(spark, tables_dir, "telephony_events"), "ts", start, end, columns)
