"""Revenue and bookings runs: the monthly table, fees, add-ons, year-on-year
views, transport, the nightly refresh and the incremental bookings job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.exprs import MONEY, E
from ..functions.periods import add_months, d, month_of, month_spine, month_start
from ..operators import revenue as rv
from ..operators import sales as sl
from ..operators.receivables import current_invoices
from ..session import new_work_path
from ..sinks.tables import read_kpi_table, upsert_table
from ..sources.tables import read_table
from .calendar import AS_OF, MTD_ANCHOR, REPORT_START, WEEK_CURRENT, WEEK_PRIOR


def _with_sums(invoices: DataFrame, *sums: str) -> DataFrame:
    """Current invoices with sums of their lines, made before the extract is reduced."""
    return current_invoices(rv.line_sums(invoices, sums), sums)


def _invoices(spark: SparkSession, tables_dir: str, *sums: str) -> DataFrame:
    invoices = read_table(spark, tables_dir, "invoices")
    return _with_sums(invoices, *sums) if sums else current_invoices(invoices)


def _qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sl.qualify_deals(read_table(spark, tables_dir, "deals"))


def revenue_monthly(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.revenue_monthly(_invoices(spark, tables_dir), start, end)


def customers_monthly_approx(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.customers_monthly_approx(_invoices(spark, tables_dir), start, end)


def space_flow_monthly(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.space_flow_monthly(_qualified(spark, tables_dir), start, end)


def fees_monthly(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.fees_monthly(_invoices(spark, tables_dir, "fees"), start, end)


def promo_cost_monthly(spark, tables_dir) -> DataFrame:
    return rv.promo_cost_monthly(_invoices(spark, tables_dir, "promo_cost"))


def addon_monthly(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.addon_monthly(_qualified(spark, tables_dir), _invoices(spark, tables_dir, "addon_gross"), start, end)


def mtd_yoy(spark, tables_dir, anchor: dt.date = MTD_ANCHOR) -> DataFrame:
    return rv.mtd_yoy(_invoices(spark, tables_dir), anchor)


def daily_revenue_yoy(spark, tables_dir, anchor: dt.date = MTD_ANCHOR) -> DataFrame:
    return rv.daily_revenue_yoy(_invoices(spark, tables_dir), anchor)


def weekly_yoy(spark, tables_dir, current=WEEK_CURRENT, prior=WEEK_PRIOR) -> DataFrame:
    return rv.weekly_yoy(_invoices(spark, tables_dir), read_table(spark, tables_dir, "transport_jobs"), current, prior)


def customer_retention(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.customer_retention(_invoices(spark, tables_dir), start, end)


def transport_by_period(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.transport_by_period(read_table(spark, tables_dir, "transport_jobs"), start, end)


def monthly_financials(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    monthly = rv.revenue_monthly(_invoices(spark, tables_dir), start, end)
    transport = rv.transport_by_period(read_table(spark, tables_dir, "transport_jobs"), start, end)
    return rv.monthly_financials(monthly, transport)


def metric_yoy(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return rv.metric_yoy(rv.revenue_monthly(_invoices(spark, tables_dir), start, end).select("month", "revenue"))


def monthly_table(invoices: DataFrame, deals: DataFrame, jobs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The monthly revenue, space, fee and transport table, one row per month."""
    cur = _with_sums(invoices, "fees")
    qualified = sl.qualify_deals(deals)
    money = rv.revenue_monthly(cur, start, end)
    space = rv.space_flow_monthly(qualified, start, end)
    fees = (rv.fees_monthly(cur, start, end).groupBy("month").pivot("fee", [n for n, _ in rv.FEE_RULES])
            .agg({"amount": "sum"}))
    fees = fees.toDF("month", *[f"{n.replace(' ', '_')}_amount" for n, _ in rv.FEE_RULES])
    transport = rv.monthly_financials(money, rv.transport_by_period(jobs, start, end)).select(
        "month", "collection_net", "redelivery_net", "transport_net")
    return (money.join(space, "month").join(fees, "month", "left").join(transport, "month")
            .orderBy("month"))


def run_monthly_revenue_refresh(spark: SparkSession, tables_dir: str, target: str, start: dt.date,
                                end: dt.date) -> DataFrame:
    """Nightly job: recompute the months from ``start`` and upsert them by month."""
    table = monthly_table(read_table(spark, tables_dir, "invoices"), read_table(spark, tables_dir, "deals"),
                          read_table(spark, tables_dir, "transport_jobs"), start, end)
    upsert_table(spark, target, table, ["month"])
    return read_kpi_table(spark, target, table.schema)


def monthly_revenue_refresh(spark, tables_dir, start: dt.date = REPORT_START, end: dt.date = AS_OF) -> DataFrame:
    return run_monthly_revenue_refresh(spark, tables_dir, new_work_path(spark, "monthly"), start, end)


BOOKINGS_SCHEMA = ("month date, booked bigint, booked_area bigint, entering bigint, entering_area bigint, "
                   "addon_deals bigint, addon_revenue decimal(18,2)")


def bookings_months(deals: DataFrame, invoices: DataFrame, months: DataFrame, start: dt.date,
                    as_of: dt.date, ahead: int = 3) -> DataFrame:
    """Bookings, move-ins and add-ons recomputed in full for the given months."""
    qualified = sl.qualify_deals(deals)
    cur = _with_sums(invoices, "addon_gross")
    booked = (sl.bookings_monthly(qualified, as_of).groupBy("month")
              .agg(E("sum(bookings) AS booked"), E("sum(area) AS booked_area")))
    entering = sl.entering_monthly(qualified, start, as_of, ahead).toDF("month", "entering", "entering_area")
    addons = rv.addon_monthly(qualified, cur, start, as_of).select("month", "addon_deals", "addon_revenue")
    return (months.join(booked, "month", "left").join(entering, "month", "left").join(addons, "month", "left")
            .selectExpr("month", "CAST(coalesce(booked, 0) AS bigint) AS booked",
                        "CAST(coalesce(booked_area, 0) AS bigint) AS booked_area",
                        "CAST(coalesce(entering, 0) AS bigint) AS entering",
                        "CAST(coalesce(entering_area, 0) AS bigint) AS entering_area",
                        "CAST(coalesce(addon_deals, 0) AS bigint) AS addon_deals",
                        f"CAST(coalesce(addon_revenue, 0) AS {MONEY}) AS addon_revenue"))


def run_bookings_refresh(spark: SparkSession, deals: DataFrame, invoices: DataFrame, target: str,
                         start: dt.date, as_of: dt.date, ahead: int = 3) -> bool:
    """Incremental job: months touched by recent deal edits are recomputed in full and
    upserted by month. An empty change set leaves the table unchanged."""
    dirty = [row.month for row in sl.dirty_months(deals, start, as_of, ahead).select("month").distinct().collect()]
    months = ", ".join(d(month) for month in dirty)
    booked_or_moved = deals.where(f"{month_of('created_at')} IN ({months}) OR trunc(move_in, 'month') IN ({months})")
    # All versions of the invoices that have one in these months: the newest may have another date.
    touched = invoices.where(f"trunc(invoice_date, 'month') IN ({months})").select("invoice_id").distinct()
    versions = invoices.join(touched, "invoice_id", "left_semi")
    changed = bookings_months(booked_or_moved, versions, spark.createDataFrame([(month,) for month in dirty], "month date"), start, as_of, ahead)
    return upsert_table(spark, target, changed, ["month"])


def bookings_refresh(spark, tables_dir, start: dt.date = REPORT_START, as_of: dt.date = AS_OF,
                     ahead: int = 3) -> DataFrame:
    """Build the table once over every month, then run the incremental job on top."""
    target = new_work_path(spark, "bookings")
    deals, invoices = read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "invoices")
    every = month_spine(spark, start, add_months(month_start(as_of), ahead))
    upsert_table(spark, target, bookings_months(deals, invoices, every, start, as_of, ahead), ["month"])
    run_bookings_refresh(spark, deals, invoices, target, start, as_of, ahead)
    return read_kpi_table(spark, target, spark.createDataFrame([], BOOKINGS_SCHEMA).schema)
