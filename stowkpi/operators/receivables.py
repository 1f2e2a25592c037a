"""Receivables: invoice classes, ageing, collection curves and debt reports.

Every report starts from the current invoice set: one row per invoice, the
latest extract version (``current_invoices``), classified by
``classify_invoices`` and aged by ``age_invoices``. Each report is a single
grouped pass over that set; periods without invoices come from a spine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, MONEY, WIDE, money0, norm_lower, pct, sql_array, sql_list
from ..functions.periods import add_months, d, label_spine, month_of, month_spine, month_start
from .common import latest_per_key

CLASSES = ["exclude", "promo", "write_off", "overdue", "partial", "paid"]
EXCLUDED_STATUSES = ["draft", "open", "void"]
# Days-to-pay buckets, in order.
BUCKETS = ["<1", "1-5", "6-10", "11-15", "16-20", "21-25", "26-30", "31-35", "36-40", "41-45", "46-51", ">51"]
AGE_CLASSES = ["active", "at_risk", "bad_debt"]
TIERS = ["red", "amber", "green"]


HEADER_COLUMNS = ["invoice_id", "invoice_number", "customer_id", "customer_name", "contact_name", "status",
                  "invoice_date", "last_payment_date", "total", "balance", "promotion", "updated_at"]


def current_invoices(invoices: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per invoice_id: the extract row with the greatest ``updated_at``.

    Only the header columns and those in ``more`` are carried: the reduction
    keeps whole rows in one struct, which would otherwise stop the scan from
    pruning the line-item arrays that most reports never read.
    """
    cols = [c for c in invoices.columns if c in HEADER_COLUMNS or c in more]
    return latest_per_key(invoices.select(*cols), "invoice_id", "updated_at")


CLASS_EXPR = f"""CASE
  WHEN {norm_lower('status')} IN ({sql_list(EXCLUDED_STATUSES)}) THEN 'exclude'
  WHEN last_payment_date IS NULL AND {money0('total')} = 0 AND {money0('balance')} = 0 THEN 'promo'
  WHEN last_payment_date IS NULL AND {money0('total')} > 0 AND {money0('balance')} = 0 THEN 'write_off'
  WHEN last_payment_date IS NULL THEN 'overdue'
  WHEN {money0('balance')} = 0 THEN 'paid'
  ELSE 'partial' END"""


def classify_invoices(invoices: DataFrame) -> DataFrame:
    """Add ``class`` and ``amount_paid``.

    First match wins: status draft, open or void is ``exclude``. Without a
    payment date: ``promo`` when total and balance are 0, ``write_off`` when
    total > 0 and balance is 0, else ``overdue``. With one: ``paid`` when the
    balance is 0, else ``partial``. Missing amounts count as 0. The amount paid
    is the total for ``paid``, total minus balance for ``partial``, else 0.
    """
    return invoices.withColumn("class", E(CLASS_EXPR)).withColumn("amount_paid", E(
        f"CAST(CASE class WHEN 'paid' THEN {money0('total')} "
        f"WHEN 'partial' THEN {money0('total')} - {money0('balance')} ELSE 0 END AS {MONEY})"))


def bucket_expr(days: str) -> str:
    whens = " ".join(f"WHEN {days} <= {5 * i} THEN '{BUCKETS[i]}'" for i in range(1, 10))
    return f"CASE WHEN {days} IS NULL OR {days} < 1 THEN '<1' {whens} WHEN {days} <= 51 THEN '46-51' ELSE '>51' END"


def age_class_expr(months_old: str) -> str:
    return (f"CASE WHEN {months_old} IS NULL THEN NULL WHEN {months_old} < 4 THEN 'active' "
            f"WHEN {months_old} < 6 THEN 'at_risk' ELSE 'bad_debt' END")


def months_old_expr(as_of: dt.date, day: str) -> str:
    """12 x (year difference) + (month difference); no day-of-month rounding."""
    return f"CAST(({as_of.year} - year({day})) * 12 + ({as_of.month} - month({day})) AS int)"


def age_invoices(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Add days_to_pay, bucket, bucket_no, days_overdue, months_old and age_class."""
    aged = invoices.selectExpr(
        "*",
        "CAST(CASE WHEN last_payment_date IS NOT NULL AND invoice_date IS NOT NULL THEN "
        "greatest(datediff(last_payment_date, invoice_date), 0) END AS int) AS days_to_pay",
        f"CAST(CASE WHEN invoice_date IS NULL THEN 0 ELSE greatest(datediff({d(as_of)}, "
        f"date_add(invoice_date, 1)), 0) END AS int) AS days_overdue",
        f"{months_old_expr(as_of, 'invoice_date')} AS months_old")
    return aged.selectExpr(
        "*", f"{bucket_expr('days_to_pay')} AS bucket",
        f"CAST(array_position({sql_array(BUCKETS)}, {bucket_expr('days_to_pay')}) AS int) AS bucket_no",
        f"{age_class_expr('months_old')} AS age_class")


def receivables_base(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Current invoices, classified and aged: the input of every receivables report."""
    return age_invoices(classify_invoices(current_invoices(invoices)), as_of)


def month_window(months: int, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The first days of the first and last of ``months`` calendar months ending with as_of's."""
    last = month_start(as_of)
    return add_months(last, -(months - 1)), last


def in_months(col: str, first: dt.date, last: dt.date) -> str:
    return f"{col} >= {d(first)} AND {col} < {d(add_months(last, 1))}"


def collection_curve(base: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Per invoice month and days-to-pay bucket: paid and its cumulative share.

    ``cumulative_pct`` is the running sum of paid over the buckets as % of the
    month's non-excluded invoice totals (2 dp; 0 when that sum is 0). The
    uncollected share is 100 minus the month's unrounded final cumulative
    share. Every month of the window has its 12 bucket rows.
    """
    spark = base.sparkSession
    first, last = month_window(months, as_of)
    per_bucket = (base.where(in_months("invoice_date", first, last))
                  .groupBy(E(f"{month_of('invoice_date')} AS month"), "bucket_no")
                  .agg(E(f"sum(CASE WHEN class <> 'exclude' THEN {money0('total')} END) AS base_part"),
                       E("sum(CASE WHEN class IN ('paid', 'partial') THEN amount_paid END) AS paid")))
    spine = month_spine(spark, first, last).selectExpr(
        "month", f"posexplode({sql_array(BUCKETS)}) AS (bucket_idx, bucket)").selectExpr(
        "month", "bucket", "CAST(bucket_idx + 1 AS int) AS bucket_no")
    joined = spine.join(per_bucket, ["month", "bucket_no"], "left")
    share = f"CAST({{x}} AS {WIDE}) * 100 / base"
    return joined.selectExpr(
        "month", "bucket", "bucket_no", "CAST(coalesce(paid, 0) AS decimal(28,2)) AS paid",
        "CAST(coalesce(sum(base_part) OVER (PARTITION BY month), 0) AS decimal(28,2)) AS base",
    ).selectExpr(
        "month", "bucket", "paid", "base",
        "sum(paid) OVER (PARTITION BY month ORDER BY bucket_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum",
        "sum(paid) OVER (PARTITION BY month) AS final",
    ).selectExpr(
        "month", "bucket", f"CAST(paid AS {MONEY}) AS paid",
        f"CASE WHEN base = 0 THEN 0.0 ELSE CAST(round({share.format(x='cum')}, 2) AS double) END AS cumulative_pct",
        f"CASE WHEN base = 0 THEN 0.0 ELSE CAST(round(100 - {share.format(x='final')}, 2) AS double) END AS uncollected_pct",
        f"month = {d(month_start(as_of))} AS is_current")


def cohort_outstanding(base: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Per invoice month (classes exclude and promo left out): invoiced, collected,
    collected late, outstanding and written off, their rates and the cohort's age."""
    spark = base.sparkSession
    first, last = month_window(months, as_of)
    agg = (base.where(f"{in_months('invoice_date', first, last)} AND class NOT IN ('exclude', 'promo')")
           .groupBy(E(f"{month_of('invoice_date')} AS month"))
           .agg(E(f"sum({money0('total')}) AS invoiced"), E("sum(amount_paid) AS collected"),
                E("sum(CASE WHEN days_to_pay >= 1 THEN amount_paid END) AS collected_late"),
                E(f"sum(CASE WHEN class IN ('overdue', 'partial') THEN {money0('balance')} END) AS outstanding"),
                E(f"sum(CASE WHEN class = 'write_off' THEN {money0('total')} END) AS written_off")))
    money_cols = ["invoiced", "collected", "collected_late", "outstanding", "written_off"]
    out = month_spine(spark, first, last).join(agg, "month", "left").selectExpr(
        "month", *[f"CAST(coalesce({c}, 0) AS {MONEY}) AS {c}" for c in money_cols])
    return out.selectExpr(
        "month", *money_cols,
        f"{pct('collected', 'invoiced', 1, 0.0)} AS collected_pct",
        f"{pct('collected_late', 'collected', 1, 0.0)} AS late_pct",
        f"{months_old_expr(as_of, 'month')} AS months_old",
        f"{age_class_expr(months_old_expr(as_of, 'month'))} AS age_class",
        f"month = {d(month_start(as_of))} AS is_current")


def debt_summary(base: DataFrame) -> DataFrame:
    """Headline debt over class ``overdue`` (part-paid invoices are not included)."""
    return base.where("class = 'overdue'").agg(
        E(f"CAST(coalesce(sum({money0('balance')}), 0) AS {MONEY}) AS total_due"),
        E("count(1) AS overdue_count"),
        E("CAST(coalesce(round(avg(CAST(days_overdue AS decimal(20,0))), 1), 0) AS double) AS mean_days_overdue"),
        E("CAST(coalesce(max(days_overdue), 0) AS int) AS max_days_overdue"),
        E("count(DISTINCT nullif(trim(customer_name), '')) AS customers"))


def debt_age_segments(base: DataFrame) -> DataFrame:
    """Outstanding balance of dated overdue and partial invoices per age class."""
    agg = (base.where("class IN ('overdue', 'partial') AND invoice_date IS NOT NULL")
           .groupBy("age_class")
           .agg(E(f"sum({money0('balance')}) AS balance"), E("count(1) AS invoices")))
    out = label_spine(base.sparkSession, AGE_CLASSES, "age_class").join(agg, "age_class", "left").selectExpr(
        "age_class", f"CAST(coalesce(balance, 0) AS {MONEY}) AS balance",
        "CAST(coalesce(invoices, 0) AS bigint) AS invoices")
    return out.selectExpr("*", f"CAST(sum(balance) OVER () AS {MONEY}) AS total").selectExpr(
        "age_class", "balance", "invoices", "total", f"{pct('balance', 'total', 1, 0.0)} AS share_pct")


CUSTOMER_EXPR = """trim(CASE
  WHEN customer_name IS NOT NULL AND customer_name <> '' THEN customer_name
  WHEN contact_name IS NOT NULL AND contact_name <> '' THEN contact_name
  ELSE 'Unknown' END)"""


def customer_risk_tiers(base: DataFrame, red_invoices: int = 5, amber_invoices: int = 3,
                        red_days: int = 28) -> DataFrame:
    """Debtor customers (overdue and partial invoices) per red, amber and green tier.

    The customer is the name, else the contact, else Unknown. Red: ``red_invoices``
    or more invoices, or any more than ``red_days`` overdue; amber:
    ``amber_invoices`` or more; else green. Two grouped passes; a customer
    with a third of the invoices is still one partially aggregated key.
    """
    debtors = (base.where("class IN ('overdue', 'partial')")
               .groupBy(E(f"{CUSTOMER_EXPR} AS customer"))
               .agg(E("count(1) AS n"), E("max(days_overdue) AS worst")))
    tier = (f"CASE WHEN n >= {red_invoices} OR worst > {red_days} THEN 'red' "
            f"WHEN n >= {amber_invoices} THEN 'amber' ELSE 'green' END")
    counts = debtors.groupBy(E(f"{tier} AS tier")).agg(E("count(1) AS customers"))
    out = label_spine(base.sparkSession, TIERS, "tier").join(counts, "tier", "left").selectExpr(
        "tier", "CAST(coalesce(customers, 0) AS bigint) AS customers")
    return out.selectExpr("tier", "customers", "sum(customers) OVER () AS all_customers").selectExpr(
        "tier", "customers", f"{pct('customers', 'all_customers', 1, 0.0)} AS share_pct")


def overdue_recovery(base: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Per payment month: paid, recovered late (1+ days to pay), on time and recovered %."""
    first, last = month_window(months, as_of)
    agg = (base.where(f"class IN ('paid', 'partial') AND {in_months('last_payment_date', first, last)}")
           .groupBy(E(f"{month_of('last_payment_date')} AS month"))
           .agg(E("sum(amount_paid) AS paid"),
                E("sum(CASE WHEN days_to_pay >= 1 THEN amount_paid END) AS recovered")))
    out = month_spine(base.sparkSession, first, last).join(agg, "month", "left").selectExpr(
        "month", f"CAST(coalesce(paid, 0) AS {MONEY}) AS paid",
        f"CAST(coalesce(recovered, 0) AS {MONEY}) AS recovered")
    return out.selectExpr(
        "month", "paid", "recovered", f"CAST(paid - recovered AS {MONEY}) AS on_time",
        f"{pct('recovered', 'paid', 1, 0.0)} AS recovered_pct",
        f"month = {d(month_start(as_of))} AS is_current")


def class_counts(classified: DataFrame) -> DataFrame:
    """Invoices per class, every class present."""
    counts = classified.groupBy("class").agg(E("count(1) AS invoices"))
    return label_spine(classified.sparkSession, CLASSES, "class").join(counts, "class", "left").selectExpr(
        "class", "CAST(coalesce(invoices, 0) AS bigint) AS invoices")


def check_completeness(classified: DataFrame, min_paid: int = 1) -> DataFrame:
    """Invoices per class with ``publish``: whether paid invoices reach ``min_paid``."""
    return class_counts(classified).selectExpr(
        "class", "invoices",
        f"coalesce(max(CASE WHEN class = 'paid' THEN invoices END) OVER (), 0) >= {min_paid} AS publish")


def overdue_snapshot(classified: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's row of the debt history."""
    return classified.agg(
        E(f"CAST(coalesce(sum(CASE WHEN class = 'overdue' THEN {money0('balance')} END), 0) AS {MONEY}) AS overdue_balance"),
        E("count_if(class = 'overdue') AS overdue_count"),
        E(f"CAST(coalesce(sum(CASE WHEN class = 'partial' THEN {money0('balance')} END), 0) AS {MONEY}) AS partial_balance"),
        E("count_if(class = 'paid') AS paid_count"),
        E("count_if(class = 'exclude') AS excluded_count"),
    ).selectExpr(f"{d(as_of)} AS snapshot_date", "*")


def overdue_history(classified: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily overdue snapshots rebuilt from one extract, for ``first_day`` to ``last_day``.

    An invoice that is not excluded counts as outstanding on each day from
    its invoice date until the day before its payment (open invoices to the
    end): at its total while a later payment was still to come, else at its
    current balance. Each invoice contributes two changes, its amount joining
    on its first day in the window and leaving the day after its last, so the
    work is linear in invoices whatever the window; the per-day changes are
    summed (partially, before the shuffle) and accumulated over the day spine.
    Days with nothing outstanding are left out.
    """
    lo, hi = d(first_day), d(last_day)
    spans = classified.where("class <> 'exclude' AND invoice_date IS NOT NULL").selectExpr(
        f"greatest(invoice_date, {lo}) AS first_d",
        f"least(coalesce(date_sub(last_payment_date, 1), {hi}), {hi}) AS last_d",
        f"CASE WHEN last_payment_date IS NOT NULL THEN {money0('total')} ELSE {money0('balance')} END AS owed")
    changes = spans.where("first_d <= last_d").selectExpr(
        "inline(array(named_struct('day', first_d, 'amount', owed, 'n', 1), "
        "named_struct('day', date_add(last_d, 1), 'amount', -owed, 'n', -1)))")
    per_day = changes.groupBy("day").agg(E("sum(amount) AS amount"), E("sum(n) AS n"))
    spine = classified.sparkSession.range(1).selectExpr(f"explode(sequence({lo}, {hi})) AS day")
    running = "OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    history = spine.join(per_day, "day", "left").selectExpr(
        "day AS snapshot_date",
        f"CAST(sum(coalesce(amount, 0)) {running} AS {MONEY}) AS overdue_balance",
        f"CAST(sum(coalesce(n, 0)) {running} AS bigint) AS overdue_count")
    return history.where("overdue_count > 0")


def snapshot_change(history: DataFrame, days: int = 7, value: str = "overdue_balance",
                    date_col: str = "snapshot_date") -> DataFrame:
    """Compare each snapshot with the latest one at least ``days`` older.

    Adds the change, the change in percent (1 dp) and the date compared; all
    NULL when there is no such snapshot or its value is 0. The history holds
    one row per day, so its window is small.
    """
    prior = (f"last(struct({date_col} AS d, {value} AS v), true) OVER (ORDER BY unix_date({date_col}) "
             f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING)")
    ok = "(prior IS NOT NULL AND prior.v <> 0)"
    return history.selectExpr("*", f"{prior} AS prior").selectExpr(
        *history.columns,
        f"CASE WHEN {ok} THEN {value} - prior.v END AS change",
        f"CASE WHEN {ok} THEN CAST(round(CAST({value} - prior.v AS {WIDE}) * 100 / abs(prior.v), 1) AS double) END AS change_pct",
        f"CASE WHEN {ok} THEN prior.d END AS compared_to")
