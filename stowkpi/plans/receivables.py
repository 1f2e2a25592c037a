"""Receivables runs: the debt report and its parts, from an invoice extract folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import sql_array
from ..operators import receivables as rc
from ..operators import reports
from ..session import new_work_path
from ..sinks import documents
from ..sinks.documents import nest
from ..sinks.tables import append_snapshot, read_kpi_table
from ..sources.tables import read_table
from .calendar import AS_OF


def _base(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return rc.receivables_base(read_table(spark, tables_dir, "invoices"), as_of)


def dedupe_invoice_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = rc.current_invoices(read_table(spark, tables_dir, "invoices"), ["line_items"])
    return inv


def classify_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = rc.current_invoices(read_table(spark, tables_dir, "invoices"))
    return rc.classify_invoices(inv).select("invoice_id", "class", "amount_paid")


def age_invoices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    inv = rc.current_invoices(read_table(spark, tables_dir, "invoices"))
    return rc.age_invoices(inv, as_of).select(
        "invoice_id", "days_to_pay", "bucket", "days_overdue", "months_old", "age_class")


def collection_curve(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     months: int = 6) -> DataFrame:
    return rc.collection_curve(_base(spark, tables_dir, as_of), as_of, months)


def cohort_outstanding(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                       months: int = 12) -> DataFrame:
    return rc.cohort_outstanding(_base(spark, tables_dir, as_of), as_of, months)


def debt_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rc.debt_summary(_base(spark, tables_dir, as_of))


def debt_age_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rc.debt_age_segments(_base(spark, tables_dir, as_of))


def customer_risk_tiers(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rc.customer_risk_tiers(_base(spark, tables_dir, as_of))


def overdue_recovery(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     months: int = 6) -> DataFrame:
    return rc.overdue_recovery(_base(spark, tables_dir, as_of), as_of, months)


def check_completeness(spark: SparkSession, tables_dir: str, min_paid: int = 1) -> DataFrame:
    inv = rc.current_invoices(read_table(spark, tables_dir, "invoices"))
    return rc.check_completeness(rc.classify_invoices(inv), min_paid)


class IncompleteExtract(RuntimeError):
    """The extract holds fewer paid invoices than the publishing floor."""


def run_receivables_report(spark: SparkSession, invoices: DataFrame, as_of: dt.date,
                           report_path: str, history_path: str, min_paid: int = 1) -> DataFrame:
    """The daily receivables run.

    Reduce the extracts to current invoices, refuse to publish below the
    paid-invoice floor (raising before anything is written), write the report
    document (curve, cohorts, summary, segments, tiers, recovery) and replace
    today's row in the overdue snapshot history. Returns today's snapshot row.
    """
    base = rc.receivables_base(invoices, as_of).persist()
    try:
        paid = base.where("class = 'paid'").count()
        if paid < min_paid:
            raise IncompleteExtract(f"{paid} paid invoices, below the floor of {min_paid}")
        curve = rc.collection_curve(base, as_of).withColumn(
            "bucket_no", F.expr(f"array_position({sql_array(rc.BUCKETS)}, bucket)"))
        curve = nest(curve, ["month", "uncollected_pct", "is_current"], ["bucket_no"], "buckets")
        documents.write_report_json({
            "curve": curve,
            "cohorts": rc.cohort_outstanding(base, as_of),
            "summary": rc.debt_summary(base),
            "segments": rc.debt_age_segments(base),
            "tiers": rc.customer_risk_tiers(base),
            "recovery": rc.overdue_recovery(base, as_of),
        }, report_path)
        snapshot = rc.overdue_snapshot(base, as_of)
        append_snapshot(spark, history_path, snapshot)
    finally:
        base.unpersist()
    history = read_kpi_table(spark, history_path, snapshot.schema)
    return history.where(F.col("snapshot_date") == F.lit(as_of))


def receivables_daily_report(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                             min_paid: int = 1) -> DataFrame:
    """Run the daily report into fresh report and history folders; return today's row."""
    root = new_work_path(spark, "receivables")
    invoices = read_table(spark, tables_dir, "invoices")
    return run_receivables_report(spark, invoices, as_of, f"{root}/report", f"{root}/history", min_paid)


CURVE_DOCUMENT = ("month date, uncollected_pct double, is_current boolean, "
                  "buckets array<struct<bucket_no:int, bucket:string, paid:decimal(18,2), cumulative_pct:double>>")


def write_report_json(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the debt report document and read its collection-curve section back.

    The curve nests each cohort month's twelve buckets in bucket order; the
    section is read back with its declared schema, as a dashboard would.
    """
    from ..sources.landed import read_report_json

    root = new_work_path(spark, "report")
    base = _base(spark, tables_dir, as_of)
    curve = rc.collection_curve(base, as_of).withColumn(
        "bucket_no", F.expr(f"CAST(array_position({sql_array(rc.BUCKETS)}, bucket) AS int)"))
    documents.write_report_json({"curve": nest(curve, ["month", "uncollected_pct", "is_current"], ["bucket_no"], "buckets"),
                       "summary": rc.debt_summary(base)}, root)
    return read_report_json(spark, documents.section_path(root, "curve"), CURVE_DOCUMENT)


def debt_history_change(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """The last ``days`` days of outstanding debt rebuilt from the extract, each day
    compared with the latest day at least a week older (change and change %)."""
    base = _base(spark, tables_dir, as_of)
    history = rc.overdue_history(base, as_of - dt.timedelta(days=days - 1), as_of)
    return rc.snapshot_change(history)


def approval_outcomes(spark, tables_dir) -> DataFrame:
    return reports.approval_outcomes(read_table(spark, tables_dir, "approvals"))
