"""Revenue: monthly revenue and space, fees, add-ons, year-on-year comparisons,
transport and the monthly financials table.

Inputs are current invoices (``receivables.current_invoices``), qualified
deals (``sales.qualify_deals``) and transport jobs. Every report is one
grouped pass; months without data come from a month spine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, MONEY, WIDE, change_pct, money0, pct, q, sql_array
from ..functions.periods import add_months, d, label_spine, month_end, month_of, month_spine, month_start

# Fee types and the phrase that identifies each in a line's name and description.
FEE_RULES: list[tuple[str, str]] = [
    ("collection fee", "collection"),
    ("redelivery fee", "redelivery"),
    ("late fee", "late payment"),
    ("packing", "packing"),
]
ADDON_PRODUCT = "Storage Protection"
VAT = "1.2"


def _zero_fill(spine: DataFrame, agg: DataFrame, key: Sequence[str], counts: Sequence[str] = (),
               amounts: Sequence[str] = (), doubles: Sequence[str] = ()) -> DataFrame:
    out = spine.join(agg, list(key), "left")
    return out.selectExpr(
        *key, *[f"CAST(coalesce({c}, 0) AS bigint) AS {c}" for c in counts],
        *[f"CAST(coalesce({c}, 0) AS {MONEY}) AS {c}" for c in amounts],
        *[f"CAST(coalesce({c}, 0) AS double) AS {c}" for c in doubles],
        *[c for c in out.columns if c not in set(key) | set(counts) | set(amounts) | set(doubles)])


def revenue_monthly(invoices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly revenue by invoice month, plus paid revenue by payment month.

    Every status counts. By invoice month: revenue, invoices, distinct
    non-empty customers, promo share, write-offs. By payment month: paid
    count and revenue at the full total. Each invoice is exploded into its
    two date roles so both sides come from one grouped pass.
    """
    roles = invoices.selectExpr(
        "customer_id", "total", "balance", "last_payment_date",
        f"explode(array(named_struct('role', 'inv', 'month', {month_of('invoice_date')}), "
        f"named_struct('role', 'pay', 'month', {month_of('last_payment_date')}))) AS r")
    lo, hi = d(month_start(start)), d(month_start(end))
    agg = (roles.where(f"r.month BETWEEN {lo} AND {hi}")
           .groupBy(E("r.month AS month"))
           .agg(E(f"sum(CASE WHEN r.role = 'inv' THEN {money0('total')} END) AS revenue"),
                E("count_if(r.role = 'inv') AS invoices"),
                E("count(DISTINCT CASE WHEN r.role = 'inv' THEN nullif(customer_id, '') END) AS customers"),
                E(f"count_if(r.role = 'inv' AND last_payment_date IS NULL AND {money0('total')} = 0 "
                  f"AND {money0('balance')} = 0) AS promos"),
                E(f"count_if(r.role = 'inv' AND last_payment_date IS NULL AND {money0('total')} > 0 "
                  f"AND {money0('balance')} = 0) AS write_off_count"),
                E(f"sum(CASE WHEN r.role = 'inv' AND last_payment_date IS NULL AND {money0('total')} > 0 "
                  f"AND {money0('balance')} = 0 THEN {money0('total')} END) AS write_off_value"),
                E("count_if(r.role = 'pay') AS paid_count"),
                E(f"sum(CASE WHEN r.role = 'pay' THEN {money0('total')} END) AS paid_revenue")))
    spark = invoices.sparkSession
    out = _zero_fill(month_spine(spark, start, end), agg, ["month"],
                     counts=["invoices", "customers", "promos", "write_off_count", "paid_count"],
                     amounts=["revenue", "write_off_value", "paid_revenue"])
    return out.selectExpr("month", "revenue", "invoices", "customers",
                          f"{pct('promos', 'invoices', 1)} AS promo_pct", "write_off_count",
                          "write_off_value", "paid_count", "paid_revenue")


def customers_monthly_approx(invoices: DataFrame, start: dt.date, end: dt.date,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per invoice month (HyperLogLog++).

    For extracts where an exact distinct count per month is too costly: the
    sketch is merged across partitions, so no month's customers are ever
    gathered in one place. ``rsd`` is the relative standard deviation.
    """
    agg = (invoices.where(f"invoice_date >= {d(month_start(start))} AND invoice_date < {d(add_months(month_start(end), 1))}")
           .groupBy(E(f"{month_of('invoice_date')} AS month"))
           .agg(E(f"approx_count_distinct(nullif(customer_id, ''), {rsd}) AS customers")))
    return _zero_fill(month_spine(invoices.sparkSession, start, end), agg, ["month"], counts=["customers"])


def space_flow_monthly(deals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Qualified deals booked, entering and exiting per month, by count and positive area."""
    roles = deals.selectExpr(
        "CASE WHEN area > 0 THEN area END AS pos_area",
        f"explode(array(named_struct('role', 'booked', 'month', {month_of('created_at')}), "
        f"named_struct('role', 'entering', 'month', trunc(move_in, 'month')), "
        f"named_struct('role', 'exiting', 'month', trunc(redelivery, 'month')))) AS r")
    lo, hi = d(month_start(start)), d(month_start(end))
    aggs = []
    for role in ("booked", "entering", "exiting"):
        aggs += [E(f"count_if(r.role = '{role}') AS {role}"),
                 E(f"sum(CASE WHEN r.role = '{role}' THEN pos_area END) AS {role}_area")]
    agg = roles.where(f"r.month BETWEEN {lo} AND {hi}").groupBy(E("r.month AS month")).agg(*aggs)
    out = month_spine(deals.sparkSession, start, end).join(agg, "month", "left")
    area = lambda c: f"CAST(round(coalesce({c}, 0), 1) AS double)"
    return out.selectExpr(
        "month", "CAST(coalesce(booked, 0) AS bigint) AS booked", f"{area('booked_area')} AS booked_area",
        "CAST(coalesce(entering, 0) AS bigint) AS entering", f"{area('entering_area')} AS entering_area",
        "CAST(coalesce(exiting, 0) AS bigint) AS exiting", f"{area('exiting_area')} AS exiting_area",
        f"CAST(round(coalesce(entering_area, 0), 1) - round(coalesce(exiting_area, 0), 1) AS double) AS net_area")


def _line_text(line: str) -> str:
    return f"lower(concat(coalesce({line}.name, ''), ' ', coalesce({line}.description, '')))"


def _sum_lines(lines: str, amount: str, kind: str) -> str:
    return f"aggregate({lines}, CAST(0 AS {kind}), (acc, l) -> CAST(acc + {amount} AS {kind}))"


def line_sums(invoices: DataFrame, wanted: Sequence[str], fee_rules: Sequence[tuple[str, str]] = FEE_RULES,
              product: str = ADDON_PRODUCT) -> DataFrame:
    """Replace the line items of every extract row by the sums that a report needs of them.

    Do this before the extract is reduced to current invoices: the sums are a few
    numbers, while line items would go through the shuffle whole. ``wanted`` names
    any of

    - fees: lines and amount per fee type. A line matches a fee when its lower-cased
      name and description contain the fee's phrase; one line can match several;
    - promo_cost: (list rate - charged rate) x quantity where the list rate is
      higher; a quantity of 0 or NULL counts as 1;
    - addon_gross: the add-on's revenue (case and spaces matter).
    """
    fees = []
    for _, phrase in fee_rules:
        hits = f"filter(line_items, l -> contains({_line_text('l')}, {q(phrase)}))"
        fees.append(f"named_struct('lines', size({hits}), 'amount', {_sum_lines(hits, 'coalesce(l.item_total, 0)', 'decimal(28,2)')})")
    discount = ("CASE WHEN l.rate IS NOT NULL AND l.list_rate IS NOT NULL AND l.list_rate > l.rate "
                "THEN (l.list_rate - l.rate) * CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 1 ELSE l.quantity END ELSE 0 END")
    addon = f"filter(line_items, l -> l.name = {q(product)} OR ((l.name IS NULL OR l.name = '') AND l.description = {q(product)}))"
    sums = {"fees": f"array({', '.join(fees)})", "promo_cost": _sum_lines("line_items", discount, "decimal(38,4)"),
            "addon_gross": _sum_lines(addon, "coalesce(l.item_total, 0)", "decimal(28,2)")}
    known = invoices.withColumn("line_items", E("coalesce(line_items, array())"))
    return known.selectExpr(*[c for c in invoices.columns if c != "line_items"], *[f"{sums[name]} AS {name}" for name in wanted])


def fees_monthly(invoices: DataFrame, start: dt.date, end: dt.date,
                 fee_rules: Sequence[tuple[str, str]] = FEE_RULES) -> DataFrame:
    """Count and sum of fee lines per invoice month and fee type, from invoices with ``fees`` (see ``line_sums``).

    Every month with at least one invoice has a row per fee.
    """
    names = sql_array([name for name, _ in fee_rules])
    return (invoices.where(f"invoice_date >= {d(month_start(start))} AND invoice_date < {d(add_months(month_start(end), 1))}")
            .selectExpr(f"{month_of('invoice_date')} AS month", "posexplode(fees) AS (place, fee)")
            .groupBy("month", "place").agg(E("CAST(sum(fee.lines) AS bigint) AS lines"), E(f"CAST(sum(fee.amount) AS {MONEY}) AS amount"))
            .selectExpr("month", f"get({names}, place) AS fee", "lines", "amount"))


def promo_cost_monthly(invoices: DataFrame) -> DataFrame:
    """Discount given on promotional invoices per invoice month, from invoices with ``promo_cost`` (see ``line_sums``)."""
    return (invoices.where("promotion = true AND invoice_date IS NOT NULL")
            .groupBy(E(f"{month_of('invoice_date')} AS month"))
            .agg(E("count(1) AS promo_invoices"), E(f"CAST(round(sum(promo_cost), 2) AS {MONEY}) AS promo_cost")))


def addon_monthly(qualified: DataFrame, invoices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add-on uptake of qualified deals per creation month beside its line revenue net of VAT,
    from invoices with ``addon_gross`` (see ``line_sums``)."""
    lo, hi = d(month_start(start)), d(add_months(month_start(end), 1))
    deals = (qualified.where(f"created_at >= CAST({lo} AS timestamp) AND created_at < CAST({hi} AS timestamp)")
             .groupBy(E(f"{month_of('created_at')} AS month"))
             .agg(E("count(1) AS deals"), E("count_if(took_addon = true) AS addon_deals")))
    revenue = (invoices.where(f"invoice_date >= {lo} AND invoice_date < {hi}")
               .groupBy(E(f"{month_of('invoice_date')} AS month"))
               .agg(E("sum(addon_gross) AS gross")))
    out = month_spine(qualified.sparkSession, start, end).join(deals, "month", "left").join(revenue, "month", "left")
    return out.selectExpr(
        "month", "CAST(coalesce(deals, 0) AS bigint) AS deals",
        "CAST(coalesce(addon_deals, 0) AS bigint) AS addon_deals",
        f"{pct('addon_deals', 'deals', 1)} AS addon_pct",
        f"CAST(round(coalesce(gross, 0) / {VAT}, 2) AS {MONEY}) AS addon_revenue")


def mtd_yoy(invoices: DataFrame, anchor: dt.date) -> DataFrame:
    """Month to date against the same days last year and last year's full month.

    Measures: invoiced (by invoice date), paid (by payment date) and distinct
    customers (by invoice date). The forecast scales the actual to the whole
    month; a 29 February anchor compares with 28 February.
    """
    first = month_start(anchor)
    prior_anchor = add_months(anchor, -12)
    prior_first = month_start(prior_anchor)
    prior_last = month_end(prior_first)
    elapsed = anchor.day
    days_in_month = month_end(first).day

    def span(c: str, a: dt.date, b: dt.date) -> str:
        return f"{c} BETWEEN {d(a)} AND {d(b)}"

    spans = {"actual": (first, anchor), "prior_mtd": (prior_first, prior_anchor), "prior_full": (prior_first, prior_last)}
    aggs = []
    for name, (a, b) in spans.items():
        aggs += [E(f"sum(CASE WHEN {span('invoice_date', a, b)} THEN {money0('total')} END) AS invoiced_{name}"),
                 E(f"sum(CASE WHEN {span('last_payment_date', a, b)} THEN {money0('total')} END) AS paid_{name}"),
                 E(f"count(DISTINCT CASE WHEN {span('invoice_date', a, b)} THEN nullif(customer_id, '') END) AS customers_{name}")]
    scoped = invoices.where(f"{span('invoice_date', prior_first, anchor)} OR {span('last_payment_date', prior_first, anchor)}")
    wide = scoped.agg(*aggs)
    rows = ", ".join(
        f"named_struct('measure', '{m}', 'actual', CAST(coalesce({m}_actual, 0) AS double), "
        f"'prior_mtd', CAST(coalesce({m}_prior_mtd, 0) AS double), 'prior_full', CAST(coalesce({m}_prior_full, 0) AS double))"
        for m in ("invoiced", "paid", "customers"))
    long = wide.selectExpr(f"inline(array({rows}))")
    forecast = (f"CASE WHEN measure = 'customers' THEN CAST(round(CAST(actual AS {WIDE}) / {elapsed} * {days_in_month}, 0) AS double) "
                f"ELSE CAST(round(CAST(actual AS {WIDE}) / {elapsed} * {days_in_month}, 2) AS double) END")
    return long.selectExpr("measure", "actual", "prior_mtd", "prior_full",
                           f"{change_pct('actual', 'prior_mtd')} AS mtd_change_pct",
                           f"{forecast} AS forecast").selectExpr(
        "*", f"{change_pct('forecast', 'prior_full')} AS forecast_change_pct")


def daily_revenue_yoy(invoices: DataFrame, anchor: dt.date) -> DataFrame:
    """Invoiced revenue for each day number of the anchor's month, this year and last.

    Days run to the longer of the two months. This year's days after the
    anchor, and days a month does not have, are 0.
    """
    first = month_start(anchor)
    prior_first = add_months(first, -12)
    n_days = max(month_end(first).day, month_end(prior_first).day)
    agg = (invoices.where(f"(invoice_date BETWEEN {d(first)} AND {d(anchor)}) OR "
                          f"(invoice_date BETWEEN {d(prior_first)} AND {d(month_end(prior_first))})")
           .groupBy(E("day(invoice_date) AS day"))
           .agg(E(f"sum(CASE WHEN invoice_date >= {d(first)} THEN {money0('total')} END) AS this_year"),
                E(f"sum(CASE WHEN invoice_date < {d(first)} THEN {money0('total')} END) AS last_year")))
    spine = invoices.sparkSession.range(1).selectExpr(f"explode(sequence(1, {n_days})) AS day")
    this_len = month_end(first).day
    return spine.join(agg, "day", "left").selectExpr(
        "day",
        f"CASE WHEN day <= {this_len} THEN date_format(make_date({first.year}, {first.month}, day), 'EEEE') END AS weekday",
        f"CAST(coalesce(this_year, 0) AS {MONEY}) AS this_year",
        f"CAST(coalesce(last_year, 0) AS {MONEY}) AS last_year")


def weekly_yoy(invoices: DataFrame, jobs: DataFrame, current: tuple[dt.date, dt.date],
               prior: tuple[dt.date, dt.date]) -> DataFrame:
    """A week against last year's week: invoiced, paid, transport fees, invoices and promos."""
    def period(c: str) -> str:
        return (f"CASE WHEN {c} BETWEEN {d(current[0])} AND {d(current[1])} THEN 'current' "
                f"WHEN {c} BETWEEN {d(prior[0])} AND {d(prior[1])} THEN 'prior' END")
    inv = (invoices.selectExpr(f"{period('invoice_date')} AS period", "total", "last_payment_date", "promotion")
           .where("period IS NOT NULL")
           .groupBy("period")
           .agg(E(f"sum({money0('total')}) AS invoiced"),
                E(f"sum(CASE WHEN last_payment_date IS NOT NULL THEN {money0('total')} END) AS paid"),
                E("count(1) AS invoices"), E("count_if(promotion = true) AS promos")))
    fees = (jobs.selectExpr(f"{period('pickup_date')} AS period", "fee").where("period IS NOT NULL")
            .groupBy("period").agg(E(f"sum({money0('fee')}) AS transport_fee")))
    spark = invoices.sparkSession
    both = label_spine(spark, ["current", "prior"], "period").join(inv, "period", "left").join(fees, "period", "left")
    measures = ["invoiced", "paid", "transport_fee", "invoices", "promos"]
    wide = both.agg(*[E(f"CAST(coalesce(max(CASE WHEN period = '{p}' THEN {m} END), 0) AS double) AS {m}_{p}")
                      for m in measures for p in ("current", "prior")])
    rows = ", ".join(f"named_struct('measure', '{m}', 'current', {m}_current, 'prior', {m}_prior)" for m in measures)
    return wide.selectExpr(f"inline(array({rows}))").selectExpr(
        "measure", "current", "prior", f"{change_pct('current', 'prior')} AS change_pct")


JOB_TYPES = ["collection", "redelivery"]


def transport_by_period(jobs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Collections and redeliveries per pick-up month: fee, jobs and completed jobs."""
    lo, hi = d(month_start(start)), d(add_months(month_start(end), 1))
    agg = (jobs.selectExpr("lower(trim(event_type)) AS job_type", "pickup_date", "fee", "deal_stage")
           .where(f"job_type IN ('collection', 'redelivery') AND pickup_date >= {lo} AND pickup_date < {hi}")
           .groupBy(E("trunc(pickup_date, 'month') AS month"), "job_type")
           .agg(E(f"sum({money0('fee')}) AS fee"), E("count(1) AS jobs"),
                E("count_if(deal_stage IS NOT NULL AND lower(deal_stage) <> 'cancelled') AS completed")))
    spine = month_spine(jobs.sparkSession, start, end).selectExpr("month", f"explode({sql_array(JOB_TYPES)}) AS job_type")
    return spine.join(agg, ["month", "job_type"], "left").selectExpr(
        "month", "job_type", f"CAST(coalesce(fee, 0) AS {MONEY}) AS fee",
        "CAST(coalesce(jobs, 0) AS bigint) AS jobs", "CAST(coalesce(completed, 0) AS bigint) AS completed")


def monthly_financials(monthly: DataFrame, transport: DataFrame) -> DataFrame:
    """Month table net of VAT; each part is rounded to 2 dp before adding."""
    fees = transport.groupBy("month").agg(
        E("sum(CASE WHEN job_type = 'collection' THEN fee END) AS collection_fee"),
        E("sum(CASE WHEN job_type = 'redelivery' THEN fee END) AS redelivery_fee"))
    net = lambda c: f"CAST(round({c} / {VAT}, 2) AS {MONEY})"
    out = monthly.join(fees, "month", "left").selectExpr(
        "month", f"{net('revenue')} AS invoiced_net", f"{net('paid_revenue')} AS paid_net",
        f"{net('collection_fee')} AS collection_net", f"{net('redelivery_fee')} AS redelivery_net")
    return out.selectExpr(
        "*", f"CAST(collection_net + redelivery_net AS {MONEY}) AS transport_net").selectExpr(
        "*", f"CAST(invoiced_net + transport_net AS {MONEY}) AS invoiced_total",
        f"CAST(paid_net + transport_net AS {MONEY}) AS paid_total")


def metric_yoy(series: DataFrame, value: str = "revenue", period: str = "month") -> DataFrame:
    """Change against the same month a year earlier; NULL outside the series or on 0."""
    prior = series.selectExpr(f"add_months({period}, 12) AS {period}", f"{value} AS prior")
    return series.select(period, value).join(prior, period, "left").selectExpr(
        period, value, "prior", f"{change_pct(value, 'prior')} AS change_pct")


def customer_retention(invoices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Of the customers first invoiced in a month, those invoiced in each month after, with revenue.

    Drafts, void invoices and totals of 0 or less don't count. Invoices are
    first summed per customer and month, so a customer brings at most one row a
    month to the step that finds their first one.
    """
    monthly = (invoices.where(f"coalesce(status, '') NOT IN ('draft', 'void') AND total > 0 AND customer_id <> '' "
                              f"AND invoice_date BETWEEN {d(start)} AND {d(end)}")
               .groupBy("customer_id", E(f"{month_of('invoice_date')} AS month")).agg(E("sum(total) AS revenue")))
    seen = monthly.selectExpr("month", "revenue", "min(month) OVER (PARTITION BY customer_id) AS cohort")
    active = (seen.groupBy("cohort", E("CAST(months_between(month, cohort) AS int) AS age"))
              .agg(E("count(1) AS active"), E("sum(revenue) AS revenue")))
    ages = active.where("age = 0").selectExpr(
        "cohort", "active AS customers",
        f"explode(sequence(0, CAST(months_between({d(month_start(end))}, cohort) AS int))) AS age")
    return ages.join(active, ["cohort", "age"], "left").selectExpr(
        "cohort", "age", "customers", "coalesce(active, 0) AS active",
        f"{pct('coalesce(active, 0)', 'customers', 1)} AS retention_pct",
        f"CAST(coalesce(revenue, 0) AS {MONEY}) AS revenue")
