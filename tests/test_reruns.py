"""Jobs that run again, tables that grow: later runs must agree with one run over everything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stowkpi.functions.ranking import global_positions, positions_within
from stowkpi.operators import contact, helpdesk, sales, triage
from stowkpi.plans import sales as sales_plans
from stowkpi.sinks.tables import read_kpi_table, upsert_table, write_table
from stowkpi.sources.tables import table_path


def test_positions_have_no_gap_or_repeat_on_a_large_table(spark):
    rows = spark.range(1_200_000, numPartitions=6).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 3).alias("grp"), F.repeat(F.lit("x"), 40).alias("extra"))
    ranked = global_positions(rows, [F.col("key")], partitions=5)
    found = ranked.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (1_200_000, 1_200_000, 1, 1_200_000)
    within = positions_within(rows, ["grp"], [F.col("key")]).groupBy("grp") \
        .agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).collect()
    assert {tuple(row)[1:] for row in within} == {(400_000, 400_000, 1, 400_000)}


def test_upsert_keeps_columns_that_the_update_lacks(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k int, v int, note string"), path)
    upsert_table(spark, path, spark.createDataFrame([(2, 21, True), (3, 30, False)], "k int, v int, new boolean"), ["k"])
    rows = {tuple(row) for row in read_kpi_table(spark, path).select("k", "v", "note", "new").collect()}
    assert rows == {(1, 10, "a", None), (2, 21, "b", True), (3, 30, None, False)}


def test_feed_drops_tickets_closed_since(spark):
    feed = spark.createDataFrame([(1, "Unassigned"), (2, "Ann"), (3, "Bob")], "ticket_id long, owner string")
    new = spark.createDataFrame([(3, "Cy"), (4, "Unassigned")], "ticket_id long, owner string")
    still_open = spark.createDataFrame([(2,), (3,), (4,)], "ticket_id long")
    merged = triage.merge_feed(feed, new, still_open=still_open)
    assert {tuple(row) for row in merged.collect()} == {(2, "Ann"), (3, "Cy"), (4, "Unassigned")}


def test_one_month_of_dials_again_equals_the_full_run(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    for name in ("contact_tasks", "roster"):
        spark.read.parquet(table_path(sf001, name)).write.parquet(table_path(tables, name))
    leads = spark.read.parquet(table_path(sf001, "leads"))
    # A lead made up for the test: in May by London time, in April by UTC.
    edge = leads.limit(1).withColumn("created_at", F.lit(dt.datetime(2026, 4, 30, 23, 30))) \
        .withColumn("lead_id", F.lit(-1).cast("long")).withColumn("pipeline", F.lit(sales_plans.LEAD_PIPELINE))
    leads.unionByName(edge).write.parquet(table_path(tables, "leads"))
    target = str(tmp_path / "dials")
    sales_plans.run_dial_performance_refresh(spark, tables, target, dt.date(2026, 1, 1), dt.date(2026, 6, 30))
    whole = {tuple(row) for row in read_kpi_table(spark, target).collect()}
    sales_plans.run_dial_performance_refresh(spark, tables, target, dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    assert {tuple(row) for row in read_kpi_table(spark, target).collect()} == whole


def test_matrix_lists_owners_who_booked_after_the_last_day_shown(spark):
    daily = spark.createDataFrame([(dt.date(2026, 6, 2), "Ann", 1), (dt.date(2026, 6, 25), "Bob", 2)],
                                  "day date, owner string, bookings long")
    rows = sales.sales_day_matrix(daily, dt.date(2026, 6, 1), dt.date(2026, 6, 20)).collect()
    assert {row.owner: row.bookings for row in rows if row.day is None} == {"Ann": 1, "Bob": 0, "Total": 1}


def test_replies_without_a_time_do_not_count(spark):
    roster = spark.createDataFrame([("ann", "exact", "Ann", "T", 1)], "raw_name string, match string, agent string, team string, position int")
    messages = spark.createDataFrame(
        [(1, 1, 0, "ann", dt.datetime(2026, 1, 1)), (2, 1, 1, "whatsapp:1", None),
         (3, 2, 0, "ann", dt.datetime(2026, 1, 1)), (4, 2, 1, "whatsapp:2", dt.datetime(2026, 1, 2))],
        "message_id long, conversation_id long, idx int, author string, ts timestamp")
    row = contact.chat_engagement(messages, roster).first()
    assert (row.opened, row.sent, row.replied) == (2, 2, 1)


def test_entities_are_decoded_once(spark):
    bodies = ["&#38;lt;b&gt; &amp;#65; &#x41;&nbsp;&bogus; &#1114112;", "a & b"]
    frame = spark.createDataFrame(list(enumerate(bodies)), "message_id int, body_html string")
    found = {row.message_id: row.excerpt for row in helpdesk.clean_message_html(frame).collect()}
    assert found == {0: "&lt;b> &#65; A &bogus; &#1114112;", 1: "a & b"}


def test_bookings_of_dirty_months_equal_a_full_run(spark, sf01, tmp_path):
    from stowkpi.plans import revenue
    from stowkpi.sources.tables import read_table

    deals, invoices = read_table(spark, sf01, "deals"), read_table(spark, sf01, "invoices")
    # Made up for the test: the newest version of some invoices of June has a date in July.
    moved = invoices.where("invoice_date >= DATE'2026-06-01' AND invoice_id % 3 = 0").withColumn("updated_at", F.lit(dt.datetime(2027, 1, 1))) \
        .withColumn("invoice_date", F.lit(dt.date(2026, 7, 3)))
    start, end = dt.date(2025, 1, 1), dt.date(2026, 6, 30)
    target = str(tmp_path / "bookings")
    revenue.run_bookings_refresh(spark, deals, invoices.unionByName(moved), target, start, end)
    found = {row.month: tuple(row) for row in read_kpi_table(spark, target).collect()}
    months = spark.createDataFrame([(month,) for month in found], "month date")
    whole = revenue.bookings_months(deals, invoices.unionByName(moved), months, start, end)
    assert found == {row.month: tuple(row) for row in whole.collect()} and len(found) > 3
