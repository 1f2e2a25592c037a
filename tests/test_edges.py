"""Hand-computed edge cases of class, bucket, score and time rules.

Every row below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stowkpi.functions.periods import business_hours_between
from stowkpi.operators import commission, contact, receivables
from stowkpi.sources import landed

D = Decimal


def test_invoice_classes_and_amount_paid(spark):
    rows = [
        (1, "Draft", None, D("10"), D("10")), (2, " VOID ", dt.date(2026, 1, 2), D("5"), D("0")),
        (3, "sent", None, D("0"), D("0")), (4, "sent", None, None, None), (5, "sent", None, D("7"), D("0")),
        (6, "sent", None, D("7"), D("7")), (7, "paid", dt.date(2026, 1, 9), D("8"), D("0")),
        (8, "partially_paid", dt.date(2026, 1, 9), D("8"), D("3")), (9, "paid", dt.date(2026, 1, 9), None, None),
    ]
    df = spark.createDataFrame(rows, "invoice_id bigint, status string, last_payment_date date, "
                                     "total decimal(18,2), balance decimal(18,2)")
    got = {r.invoice_id: (r["class"], r.amount_paid) for r in receivables.classify_invoices(df).collect()}
    assert got == {1: ("exclude", D("0.00")), 2: ("exclude", D("0.00")), 3: ("promo", D("0.00")),
                   4: ("promo", D("0.00")), 5: ("write_off", D("0.00")), 6: ("overdue", D("0.00")),
                   7: ("paid", D("8.00")), 8: ("partial", D("5.00")), 9: ("paid", D("0.00"))}


def test_payment_buckets_and_age_classes(spark):
    base = dt.date(2026, 1, 1)
    days = [None, -3, 0, 1, 5, 6, 45, 46, 51, 52]
    rows = [(i, base, None if n is None else base + dt.timedelta(days=n)) for i, n in enumerate(days)]
    rows.append((99, None, base))
    df = spark.createDataFrame(rows, "invoice_id bigint, invoice_date date, last_payment_date date")
    got = {r.invoice_id: (r.days_to_pay, r.bucket, r.days_overdue, r.months_old, r.age_class)
           for r in receivables.age_invoices(df, dt.date(2026, 6, 30)).collect()}
    assert [got[i][:2] for i in range(len(days))] == [
        (None, "<1"), (0, "<1"), (0, "<1"), (1, "1-5"), (5, "1-5"), (6, "6-10"), (45, "41-45"),
        (46, "46-51"), (51, "46-51"), (52, ">51")]
    assert got[0][2:] == (179, 5, "at_risk")
    assert got[99][1:] == ("<1", 0, None, None)


def test_survey_answers(spark):
    answers = [" Five ", "5 stars", "10", "great", "", None, "three-ish", "4"]
    df = spark.createDataFrame([(i, "survey.response", a) for i, a in enumerate(answers)],
                               "event_id bigint, event_type string, answer string")
    got = {r.event_id: r.score for r in contact.parse_survey_scores(df).collect()}
    assert [got[i] for i in range(len(answers))] == [5, 5, 10, None, None, None, 3, 4]


def test_business_hours(spark):
    cases = [
        ("2026-05-02 10:00:00", "2026-05-04 09:00:00", 1.0),    # Saturday lead, Monday 09:00 dial
        ("2026-05-01 17:00:00", "2026-05-04 09:00:00", 2.0),    # Friday 17:00 stays, 1 h + 1 h
        ("2026-05-04 07:00:00", "2026-05-04 07:30:00", 0.0),    # dial before the moved start
        ("2026-05-04 10:00:00", "2026-05-06 07:00:00", 17.0),   # 8 h + 10 h - 1 h (early dial)
        ("2026-05-04 19:00:00", "2026-05-05 12:00:00", 4.0),    # after hours moves to next 08:00
        ("2026-05-04 10:00:00", None, None),
    ]
    df = spark.createDataFrame(cases, "s string, e string, want double")
    expr = business_hours_between("CAST(s AS timestamp_ntz)", "CAST(e AS timestamp_ntz)")
    for r in df.selectExpr(f"{expr} AS got", "want").collect():
        assert r.got == r.want


def test_commission_scheme(spark):
    rows = [  # answer %, wcph, availability %, csat, csat_n, resolution %, resolution_n
        ("a", 90.0, 3.5, 80.0, 4.7, 10, 90.0, 10),
        ("b", 89.9, 3.49, 79.9, 4.69, 9, 89.9, 10),
        ("c", None, 5.0, 69.9, None, 0, None, 0),
        ("d", 75.0, 1.0, 0.0, 3.0, 12, 40.0, 12),
    ]
    df = spark.createDataFrame(rows, "agent string, answer_pct double, wcph double, availability_pct double, "
                                     "mean_csat double, csat_n bigint, resolution_pct double, resolution_n bigint")
    got = {r.agent: (r.productivity, r.quality, r.score, r.bonus) for r in commission.score_commission(df).collect()}
    assert got["a"] == (1.4, 1.2, 130.0, 7150.0)
    assert got["b"][0] == 1.2 and got["b"][1] == 1.1
    assert got["c"] == (0.0, None, 0.0, 0.0)
    assert got["d"][0] == 0.0 and abs(got["d"][1] - 0.3) < 1e-9


def test_html_entities_decode_in_one_pass(spark):
    from stowkpi.operators import helpdesk

    bodies = [  # made up for the test
        (1, "<p>Tom &amp; Jerry&nbsp;&lt;3</p>"),
        (2, "&amp;lt; stays escaped once, &#39;quoted&#39; &#x41;&#66;"),
        (3, "emoji &#128512; and bad &#99999999; and &#xD800;"),
        (4, "x" * 600),
    ]
    df = spark.createDataFrame(bodies, "message_id bigint, body_html string")
    got = {r.message_id: r.excerpt for r in helpdesk.clean_message_html(df).collect()}
    assert got[1] == "Tom & Jerry <3"
    assert got[2] == "&lt; stays escaped once, 'quoted' AB"
    assert got[3] == "emoji \U0001F600 and bad &#99999999; and &#xD800;"
    assert got[4] == "x" * 550 + "…"


def test_qa_penalty(spark):
    scores = spark.createDataFrame([("2026-01-01", "a", 5500.0), ("2026-01-01", "b", 5500.0), ("2026-01-01", "c", 4000.0)],
                                   "month string, agent string, bonus double")
    issues = spark.createDataFrame([("2026-01-01", "a", 1, 0, 0), ("2026-01-01", "b", 2, 2, 2),
                                    ("2026-01-01", "b", 0, 1, 0)],  # made up for the test
                                   "month string, agent string, minor int, moderate int, serious int")
    got = {r.agent: (r.qa_points, r.modifier_pct, r.final_bonus)
           for r in commission.apply_qa_penalty(scores, issues).collect()}
    assert got["a"] == (9.5, -2.5, 5362.5)      # 10 - 0.5 points, -(100 - 95) / 2 %
    assert got["b"] == (2.0, -20.0, 4400.0)     # 10 - 1 - 3 - 4 points, capped at -20 %
    assert got["c"] == (10.0, 0.0, 4000.0)      # no findings keeps the bonus


def test_weekly_sheets_are_read_to_their_last_week(spark, tmp_path):
    week0 = dt.date(2022, 1, 3)
    (tmp_path / "board.csv").write_text("Sales,Storage,,Bookings," + ",".join(map(str, range(130))) + "\n")
    cells = landed.read_weekly_sheets(spark, str(tmp_path), week0, ["Bookings"], week0 + dt.timedelta(weeks=119))
    assert {(row.week - week0).days // 7: row.raw for row in cells.collect()} == {week: str(week) for week in range(120)}
    assert landed.read_weekly_sheets(spark, str(tmp_path), week0, ["Bookings"], week0 - dt.timedelta(days=1)).count() == 0
