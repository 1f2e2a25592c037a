"""Sales and lead runs: bookings, the daily sales table and its reports, lead
conversion, dials and matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import identities
from ..operators import leads as ld
from ..operators import matching as mt
from ..operators import sales as sl
from ..functions.periods import LONDON, local_wall, month_spine
from ..session import new_work_path
from ..sinks.tables import append_snapshot, read_kpi_table, replace_window, upsert_table, write_table
from ..sources.tables import read_table
from .calendar import AS_OF, DIALS_WINDOW, MTD_ANCHOR, REPORT_START, SALES_REFRESH_START

SALES_TEAM = "Sales"
LEAD_PIPELINE = "Storage Sales"


def _qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sl.qualify_deals(read_table(spark, tables_dir, "deals"))


def qualify_deals(spark, tables_dir) -> DataFrame:
    return _qualified(spark, tables_dir).select("deal_id", "stage", "owner", "created_at", "move_in", "area")


def bookings_monthly(spark, tables_dir, as_of: dt.date = AS_OF) -> DataFrame:
    return sl.bookings_monthly(_qualified(spark, tables_dir), as_of)


def entering_monthly(spark, tables_dir, start: dt.date = REPORT_START, as_of: dt.date = AS_OF) -> DataFrame:
    return sl.entering_monthly(_qualified(spark, tables_dir), start, as_of)


def _weekly(spark, tables_dir) -> DataFrame:
    core = sl.sales_agents(read_table(spark, tables_dir, "roster"), SALES_TEAM)
    return sl.bookings_weekly(_qualified(spark, tables_dir), core)


def bookings_weekly(spark, tables_dir) -> DataFrame:
    return _weekly(spark, tables_dir)


def metric_wow(spark, tables_dir) -> DataFrame:
    return sl.metric_wow(_weekly(spark, tables_dir).selectExpr("week", "total AS value"))


def metric_vs_mean(spark, tables_dir) -> DataFrame:
    return sl.metric_vs_mean(_weekly(spark, tables_dir).selectExpr("week", "total AS value"))


def sales_daily(spark, tables_dir) -> DataFrame:
    return sl.sales_daily(_qualified(spark, tables_dir))


def sales_pace(spark, tables_dir, as_of: dt.date = MTD_ANCHOR) -> DataFrame:
    return sl.sales_pace(sl.sales_daily(_qualified(spark, tables_dir)), as_of)


def sales_day_matrix(spark, tables_dir, month: dt.date = MTD_ANCHOR, as_of: dt.date = MTD_ANCHOR) -> DataFrame:
    return sl.sales_day_matrix(sl.sales_daily(_qualified(spark, tables_dir)), month, as_of)


def sales_leaderboard(spark, tables_dir) -> DataFrame:
    return sl.sales_leaderboard(sl.sales_daily(_qualified(spark, tables_dir)))


def heat_scale(spark, tables_dir) -> DataFrame:
    return sl.heat_scale(sl.sales_daily(_qualified(spark, tables_dir)), "bookings", ["day", "owner"])


def dirty_months(spark, tables_dir, start: dt.date = REPORT_START, as_of: dt.date = AS_OF) -> DataFrame:
    return sl.dirty_months(read_table(spark, tables_dir, "deals"), start, as_of)


DAILY_COLUMNS = ["day", "owner", "bookings", "area", "addons", "forecast"]


def run_sales_performance_refresh(spark: SparkSession, deals: DataFrame, target: str, start: dt.date) -> None:
    """Daily job: read deals modified (or created) since ``start``, delete the daily
    rows from ``start`` on, insert the recomputed ones; the table is partitioned by day."""
    recent = deals.where(f"modified_at >= CAST(DATE'{start.isoformat()}' AS timestamp) OR "
                         f"created_at >= CAST(DATE'{start.isoformat()}' AS timestamp)")
    rows = sl.sales_daily(sl.qualify_deals(recent)).where(f"day >= DATE'{start.isoformat()}'").select(*DAILY_COLUMNS)
    replace_window(spark, target, rows, start, "day", partition_by=["day"])


def sales_performance_refresh(spark, tables_dir, start: dt.date = SALES_REFRESH_START) -> DataFrame:
    """Load the daily table over all deals, then run the daily replace from ``start``."""
    target = new_work_path(spark, "sales-daily")
    deals = read_table(spark, tables_dir, "deals")
    full = sl.sales_daily(sl.qualify_deals(deals)).select(*DAILY_COLUMNS)
    upsert_table(spark, target, full, ["day", "owner"], partition_by=["day"])
    run_sales_performance_refresh(spark, deals, target, start)
    return read_kpi_table(spark, target, full.schema)


def lead_conversion(spark, tables_dir) -> DataFrame:
    reps = sl.sales_agents(read_table(spark, tables_dir, "roster"), SALES_TEAM)
    return sl.lead_conversion(read_table(spark, tables_dir, "leads"), _qualified(spark, tables_dir), reps)


def web_lead_conversion(spark, tables_dir, min_leads: int = 5) -> DataFrame:
    return sl.web_lead_conversion(sl.web_lead_cohorts(read_table(spark, tables_dir, "leads")), min_leads)


def latest_lead_funnel(spark, tables_dir, start: dt.date = REPORT_START, pipeline: str = LEAD_PIPELINE) -> DataFrame:
    """Leads whose most recent pipeline assignment, from a month before ``start``, is the target."""
    since = dt.date(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
    return ld.latest_pipeline(read_table(spark, tables_dir, "leads"), pipeline, since, keep=["owner", "stage"])


def leads_weekly(spark, tables_dir) -> DataFrame:
    agents = sl.sales_agents(read_table(spark, tables_dir, "roster"), SALES_TEAM)
    return ld.leads_weekly(read_table(spark, tables_dir, "leads"), agents, LEAD_PIPELINE)


def _attributed(spark, tables_dir, window: tuple[dt.date, dt.date], follow_days: int = 21) -> DataFrame:
    start, end = window
    leads = ld.scoped_leads(read_table(spark, tables_dir, "leads"), LEAD_PIPELINE, start, end)
    calls = ld.outbound_calls(read_table(spark, tables_dir, "contact_tasks"), read_table(spark, tables_dir, "roster"),
                              end + dt.timedelta(days=follow_days + 1))
    return ld.attribute_calls(leads, calls)


def attribute_calls(spark, tables_dir, window=DIALS_WINDOW) -> DataFrame:
    return _attributed(spark, tables_dir, window)


def business_time_to_call(spark, tables_dir, window=DIALS_WINDOW) -> DataFrame:
    return ld.business_time_to_call(_attributed(spark, tables_dir, window)).select("lead_id", "business_hours")


def dial_performance(spark, tables_dir, window=DIALS_WINDOW) -> DataFrame:
    return ld.dial_performance(ld.business_time_to_call(_attributed(spark, tables_dir, window)))


OPEN_END = dt.date(9999, 1, 1)


def run_dial_performance_refresh(spark: SparkSession, tables_dir: str, target: str, start: dt.date,
                                 end: dt.date) -> None:
    """Monthly dial job: attribute, time and aggregate the leads created from ``start`` to
    ``end`` (local days), then replace those months in the table (partitioned by month,
    so other months stay).

    Later leads are read too, since they take over calls to the same number. So a
    rerun of one month gives what a run over all months would.
    """
    leads = ld.scoped_leads(read_table(spark, tables_dir, "leads"), LEAD_PIPELINE, start - dt.timedelta(days=1), OPEN_END)
    calls = ld.outbound_calls(read_table(spark, tables_dir, "contact_tasks"), read_table(spark, tables_dir, "roster"), OPEN_END)
    wanted = ld.attribute_calls(leads, calls).where(
        f"to_date({local_wall('created_at', LONDON)}) BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}'")
    rows = ld.dial_performance(ld.business_time_to_call(wanted))
    append_snapshot(spark, target, rows, "month")


def dial_performance_refresh(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    target = new_work_path(spark, "dials")
    run_dial_performance_refresh(spark, tables_dir, target, start, end)
    return read_kpi_table(spark, target, dial_performance(spark, tables_dir, (start, end)).schema)


def normalise_contacts(spark, tables_dir) -> DataFrame:
    return mt.normalise_contacts(read_table(spark, tables_dir, "deals"))


SUPPLIERS = ["Kestrel Park", "Harbour Yard"]


def supplier_deals(spark, tables_dir, suppliers=SUPPLIERS, active_only: bool = True) -> DataFrame:
    return mt.supplier_deals(read_table(spark, tables_dir, "deals"), suppliers, active_only).select(
        "deal_id", "supplier", "stage", "contact_name")


def store_occupancy_monthly(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return sl.store_occupancy_monthly(_qualified(spark, tables_dir), start, end)


def lead_pipeline_history(spark, tables_dir) -> DataFrame:
    return ld.lead_pipeline_history(read_table(spark, tables_dir, "leads"))


def run_lead_booking_cohorts(spark: SparkSession, leads: DataFrame, qualified: DataFrame, root: str) -> DataFrame:
    """Cohort job: write the pairs of lead and booking, and from them the cohort table by month."""
    write_table(ld.booked_leads(leads, qualified), f"{root}/pairs")
    cohorts = ld.lead_booking_cohorts(leads, read_kpi_table(spark, f"{root}/pairs"))
    write_table(cohorts, f"{root}/cohorts", partition_by=["month"])
    return read_kpi_table(spark, f"{root}/cohorts", cohorts.schema).select(*cohorts.columns)


def lead_booking_cohorts(spark, tables_dir) -> DataFrame:
    return run_lead_booking_cohorts(spark, read_table(spark, tables_dir, "leads"), _qualified(spark, tables_dir),
                                    new_work_path(spark, "lead_cohorts"))


def lead_response_conversion(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    leads = read_table(spark, tables_dir, "leads")
    calls = ld.outbound_calls(read_table(spark, tables_dir, "contact_tasks"), read_table(spark, tables_dir, "roster"), end + dt.timedelta(days=1))
    timed = ld.business_time_to_call(ld.attribute_calls(ld.scoped_leads(leads, LEAD_PIPELINE, start, end), calls))
    return ld.lead_response_conversion(timed, ld.booked_leads(leads, _qualified(spark, tables_dir)), month_spine(spark, start, end))


def customer_identities(spark, tables_dir) -> DataFrame:
    return identities.customer_identities(*[read_table(spark, tables_dir, name) for name in ("deals", "leads", "match_requests")])


def match_customers(spark, tables_dir) -> DataFrame:
    return mt.match_customers(read_table(spark, tables_dir, "match_requests"), read_table(spark, tables_dir, "deals"))


def match_by_name(spark, tables_dir) -> DataFrame:
    return mt.match_by_name(read_table(spark, tables_dir, "match_requests").where("name IS NOT NULL"), read_table(spark, tables_dir, "deals"))
