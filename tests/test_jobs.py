"""Scheduled jobs against the queries they publish, and laws of single queries."""

from __future__ import annotations

from stowkpi.plans import contact, helpdesk, receivables, revenue, sales, transcripts
from stowkpi.sinks.tables import read_kpi_table

from .compare import spark_rows


def test_dedupe_keeps_one_row_per_invoice(spark, sf01):
    out = receivables.dedupe_invoice_extracts(spark, sf01)
    raw = spark.read.parquet(f"{sf01}/invoices.parquet")
    assert out.count() == out.select("invoice_id").distinct().count() == raw.select("invoice_id").distinct().count()


def test_approximate_customers_within_five_percent(spark, sf01):
    exact = {r.month: r.customers for r in revenue.revenue_monthly(spark, sf01).collect()}
    for r in revenue.customers_monthly_approx(spark, sf01).collect():
        if exact[r.month] == 0:
            assert r.customers == 0
        else:
            assert abs(r.customers - exact[r.month]) <= 0.05 * exact[r.month]


def test_call_grading_job_equals_mention_rate(spark, sf01):
    assert spark_rows(transcripts.call_grading_weekly(spark, sf01)) == \
        spark_rows(transcripts.mention_rate_weekly(spark, sf01))


def test_commission_backrun_equals_scores(spark, sf01):
    scores = contact.score_commission(spark, sf01).select("month", "agent", "score", "bonus")
    assert spark_rows(contact.commission_backrun(spark, sf01)) == spark_rows(scores)


def test_dashboard_refresh_equals_snapshot(spark, sf01):
    assert spark_rows(helpdesk.triage_dashboard_refresh(spark, sf01)) == \
        spark_rows(helpdesk.backlog_snapshot(spark, sf01))


def test_dial_refresh_equals_full_dial_performance(spark, sf01):
    import datetime as dt

    full = sales.dial_performance(spark, sf01, window=(dt.date(2025, 1, 1), dt.date(2026, 6, 30)))
    assert spark_rows(sales.dial_performance_refresh(spark, sf01)) == spark_rows(full)


def test_sales_refresh_on_empty_table_equals_sales_daily(spark, sf01):
    daily = sales.sales_daily(spark, sf01).select("day", "owner", "bookings", "area", "addons", "forecast")
    assert spark_rows(sales.sales_performance_refresh(spark, sf01)) == spark_rows(daily)


def test_receivables_run_twice_keeps_one_row(spark, sf01):
    import datetime as dt

    from stowkpi.session import new_work_path
    from stowkpi.sources.tables import read_table

    root = new_work_path(spark, "receivables-test")
    invoices = read_table(spark, sf01, "invoices")
    as_of = dt.date(2026, 6, 30)
    first = receivables.run_receivables_report(spark, invoices, as_of, f"{root}/r", f"{root}/h").count()
    again = receivables.run_receivables_report(spark, invoices, as_of, f"{root}/r", f"{root}/h").count()
    assert first == again == 1
    assert read_kpi_table(spark, f"{root}/h").count() == 1


def test_receivables_run_refuses_below_floor(spark, sf01):
    import datetime as dt

    import pytest

    from stowkpi.session import new_work_path
    from stowkpi.sources.tables import read_table

    root = new_work_path(spark, "receivables-floor")
    with pytest.raises(receivables.IncompleteExtract):
        receivables.run_receivables_report(spark, read_table(spark, sf01, "invoices"), dt.date(2026, 6, 30),
                                           f"{root}/r", f"{root}/h", min_paid=10 ** 9)


def test_backlog_trend_equals_day_by_day_count(spark, sf01):
    import datetime as dt

    end = dt.date(2026, 7, 1)
    days = [end - dt.timedelta(days=k) for k in range(60, 0, -1)]
    rows = spark.read.parquet(f"{sf01}/tickets.parquet").select(
        "created_at", "resolved_at", "closed_at", "priority", "due_by").collect()
    expected = {}
    for day in days:
        day_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        open_, red = 0, 0
        for r in rows:
            done = r.resolved_at or r.closed_at
            if r.created_at < day_end and (done is None or done >= day_end):
                open_ += 1
                red += r.priority == 4 or (r.due_by is not None and r.due_by < day_end)
        if open_:
            expected[day] = (open_, red)
    got = {r.snapshot_date: (r.open, r.red) for r in helpdesk.backlog_trend(spark, sf01).collect()}
    assert got == expected


def test_sales_refresh_removes_a_cancelled_day(spark, sf01):
    import datetime as dt

    from pyspark.sql import functions as F

    from stowkpi.operators import sales as sl
    from stowkpi.session import new_work_path
    from stowkpi.sources.tables import read_table

    start = dt.date(2026, 6, 1)
    deals = read_table(spark, sf01, "deals")
    target = new_work_path(spark, "sales-refresh-test")
    sales.run_sales_performance_refresh(spark, deals, target, dt.date(2000, 1, 1))
    daily = sl.sales_daily(sl.qualify_deals(deals))
    lonely = daily.where(f"day >= DATE'{start}' AND bookings = 1").orderBy("day", "owner").first()
    victim = (sl.qualify_deals(deals).where(F.to_date("created_at") == F.lit(lonely.day))
              .where(F.coalesce(F.col("owner"), F.lit("Unknown")) == lonely.owner).first().deal_id)
    # The cancellation below is made up for the test.
    edited = deals.withColumn("stage", F.when(F.col("deal_id") == victim, F.lit("Cancel")).otherwise(F.col("stage")))
    sales.run_sales_performance_refresh(spark, edited, target, start)
    after = {(r.day, r.owner): r.bookings for r in read_kpi_table(spark, target).collect()}
    before = {(r.day, r.owner): r.bookings for r in daily.collect()}
    assert (lonely.day, lonely.owner) not in after
    del before[(lonely.day, lonely.owner)]
    assert after == before


def test_upsert_twice_changes_nothing(spark, sf01):
    from stowkpi.session import new_work_path
    from stowkpi.sinks.tables import upsert_table

    rows = sales.sales_daily(spark, sf01)
    target = new_work_path(spark, "upsert-test")
    upsert_table(spark, target, rows, ["day", "owner"], partition_by=["day"])
    once = spark_rows(read_kpi_table(spark, target, rows.schema))
    upsert_table(spark, target, rows, ["day", "owner"], partition_by=["day"])
    assert spark_rows(read_kpi_table(spark, target, rows.schema)) == once == spark_rows(rows)
    assert upsert_table(spark, target, rows.limit(0), ["day", "owner"], partition_by=["day"]) is False
    assert spark_rows(read_kpi_table(spark, target, rows.schema)) == once


def test_report_document_nests_the_curve(spark, sf01):
    doc = {r.month: r for r in receivables.write_report_json(spark, sf01).collect()}
    flat = receivables.collection_curve(spark, sf01).collect()
    assert len(doc) == len({r.month for r in flat})
    for r in flat:
        item = doc[r.month].buckets
        assert [b.bucket for b in item] == ["<1", "1-5", "6-10", "11-15", "16-20", "21-25", "26-30", "31-35",
                                            "36-40", "41-45", "46-51", ">51"]
        match = next(b for b in item if b.bucket == r.bucket)
        assert match.paid == r.paid and match.cumulative_pct == r.cumulative_pct


def test_unlabelled_lines_are_the_rest_of_eligible_calls(spark, sf01):
    eligible = {r.call_id for r in transcripts.eligible_calls(spark, sf01).collect()}
    labelled = {(r.call_id, r.starts_at) for r in transcripts.keyword_context(spark, sf01).collect()}
    lines = spark.read.parquet(f"{sf01}/transcript_lines.parquet").select("line_id", "call_id", "starts_at").collect()
    expected = {r.line_id for r in lines if r.call_id in eligible and (r.call_id, r.starts_at) not in labelled}
    assert {r.line_id for r in transcripts.unlabelled_lines(spark, sf01).collect()} == expected


def test_monthly_refresh_table_equals_its_parts(spark, sf01):
    table = {r.month: r for r in revenue.monthly_revenue_refresh(spark, sf01).collect()}
    for r in revenue.revenue_monthly(spark, sf01).collect():
        assert (table[r.month].revenue, table[r.month].paid_revenue) == (r.revenue, r.paid_revenue)
    for r in revenue.space_flow_monthly(spark, sf01).collect():
        assert (table[r.month].booked, table[r.month].entering_area) == (r.booked, r.entering_area)
    for r in revenue.monthly_financials(spark, sf01).collect():
        assert table[r.month].transport_net == r.transport_net


def test_triage_run_summary_counts_actions(spark, sf01):
    summary = {(r.dimension, r.value): r for r in helpdesk.ticket_triage_run(spark, sf01).collect()}
    total = summary[("all", "all")]
    by_severity = [r for (dim, _), r in summary.items() if dim == "severity"]
    assert sum(r.tickets for r in by_severity) == total.tickets
    assert total.tickets <= 50
