"""Report-level helpers: supplier approval outcomes, report slicing, the latest
periods of a report, reads of a range of time, times written as text and named windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import E, pct, q
from ..functions.periods import LONDON, add_months, d, daily_window, local_wall, month_start

OUTCOMES = ["approved", "manual", "rejected"]


def approval_outcomes(outcomes: DataFrame, month: str | None = None,
                      supplier_names: DataFrame | None = None) -> DataFrame:
    """Supplier invoices approved, sent to manual review and rejected, with whole
    percents, overall, per month and per supplier.

    ``outcomes`` holds (id, processed_at, month, supplier, outcome). With
    ``month`` only that month is counted. Suppliers are ranked by volume
    (ties by name); the display name is the one in ``supplier_names``
    (supplier, name) if any, else the supplier slug.
    """
    rows = outcomes.selectExpr("id", "month", "lower(trim(supplier)) AS supplier", "lower(trim(outcome)) AS outcome")
    if month is not None:
        rows = rows.where(f"month = {q(month)}")
    grouped = rows.groupingSets(
        [[], ["month"], ["supplier"]], "month", "supplier").agg(
        E("count(1) AS invoices"), E("count_if(outcome = 'approved') AS approved"),
        E("count_if(outcome = 'manual') AS manual"), E("count_if(outcome = 'rejected') AS rejected"),
        E("grouping_id(month, supplier) AS g"))
    out = grouped.selectExpr(
        "CASE g WHEN 3 THEN 'all' WHEN 1 THEN 'month' ELSE 'supplier' END AS dimension",
        "CASE g WHEN 3 THEN 'all' WHEN 1 THEN month ELSE supplier END AS value",
        "CAST(invoices AS bigint) AS invoices", "CAST(approved AS bigint) AS approved",
        "CAST(manual AS bigint) AS manual", "CAST(rejected AS bigint) AS rejected",
        f"CAST({pct('approved', 'invoices', 0)} AS int) AS approved_pct",
        f"CAST({pct('manual', 'invoices', 0)} AS int) AS manual_pct",
        f"CAST({pct('rejected', 'invoices', 0)} AS int) AS rejected_pct")
    if supplier_names is not None:
        names = supplier_names.selectExpr("supplier AS value", "name", "'supplier' AS dimension")
        out = out.join(names, ["dimension", "value"], "left")
    else:
        out = out.selectExpr("*", "CAST(NULL AS string) AS name")
    return out.selectExpr(
        "dimension", "value", "CASE WHEN dimension = 'supplier' THEN coalesce(name, value) ELSE value END AS label",
        "invoices", "approved", "manual", "rejected", "approved_pct", "manual_pct", "rejected_pct",
        "CASE WHEN dimension = 'supplier' THEN CAST(row_number() OVER (PARTITION BY dimension "
        "ORDER BY invoices DESC, value) AS int) END AS supplier_rank")


def slice_report(report: DataFrame, period_col: str, as_of: dt.date, period: str | None = None,
                 team: str | None = None, by: str = "month", agent_col: str = "agent") -> DataFrame:
    """Keep one month (or year) of a daily report and, optionally, one team.

    The default month is the one holding ``as_of`` if the report has rows in
    it, else the latest month with rows. Adds ``days_with_data`` (distinct
    days kept) and orders newest first, then by agent.
    """
    unit = "year" if by == "year" else "month"
    labelled = report.selectExpr("*", f"trunc({period_col}, '{unit}') AS _slice")
    if period is not None:
        chosen = f"DATE'{period}'"
        picked = labelled.where(f"_slice = trunc({chosen}, '{unit}')")
    else:
        current = f"trunc({d(as_of)}, '{unit}')"
        pick = labelled.agg(E(f"coalesce(max(CASE WHEN _slice = {current} THEN _slice END), max(_slice))"))
        picked = labelled.where(F.col("_slice") == pick.scalar())
    if team is not None:
        picked = picked.where(f"team = {q(team)}")
    days = picked.agg(E(f"count(DISTINCT {period_col})"))
    return (picked.withColumn("days_with_data", days.scalar()).drop("_slice")
            .orderBy(E(f"{period_col} DESC"), E(agent_col)))


def last_n_periods(report: DataFrame, period_col: str, n: int) -> DataFrame:
    """All rows of the latest ``n`` distinct periods; ``n = 0`` keeps everything.

    The distinct periods of a report are few (weeks or months), so ranking
    them needs no partitioned window; the rows are then kept by a semi join.
    """
    if n <= 0:
        return report
    latest = (report.select(period_col).distinct()
              .selectExpr(period_col, f"dense_rank() OVER (ORDER BY {period_col} DESC) AS _r")
              .where(f"_r <= {n}").select(period_col))
    return report.join(latest, period_col, "left_semi")


def scan_window(source: DataFrame, time_col: str, start: dt.datetime | dt.date, end: dt.datetime | dt.date,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a fact table in the half-open range [start, end) of ``time_col``,
    with lower-cased column names. The range filter is on the raw column, so it
    reaches the Parquet scan as a pushed filter."""
    def lit(v):
        return f"TIMESTAMP'{v.isoformat(sep=' ')}'" if isinstance(v, dt.datetime) else f"CAST({d(v)} AS timestamp)"
    rows = source.where(f"{time_col} >= {lit(start)} AND {time_col} < {lit(end)}")
    keep = columns or rows.columns
    return rows.select(*[E(f"`{c}`").alias(c.lower()) for c in keep])


def normalise_times(df: DataFrame, date_cols: Sequence[str] = (), instant_cols: Sequence[str] = (),
                    zone: str = LONDON, as_of: dt.datetime | None = None) -> DataFrame:
    """Parse text dates (ISO or day-first, white space around them aside) and ISO instants; NULL if they are no real date.

    Each date column ``c`` gets ``c_date``; each instant column gets
    ``c_ts``, ``c_local`` (wall clock in ``zone``), ``c_ms`` (epoch
    milliseconds) and, with ``as_of``, ``c_age_h`` (hours elapsed).
    """
    out = ["*"]
    for c in date_cols:
        out.append(f"coalesce(try_to_date(trim({c}), 'yyyy-MM-dd'), try_to_date(trim({c}), 'dd/MM/yyyy')) AS {c}_date")
    for c in instant_cols:
        parsed = (f"coalesce(try_to_timestamp({c}, \"yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX\"), "
                  f"try_to_timestamp({c}, \"yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'\"), "
                  f"try_to_timestamp({c}, 'yyyy-MM-dd HH:mm:ss'))")
        out += [f"{parsed} AS {c}_ts", f"{local_wall(parsed, zone)} AS {c}_local", f"unix_millis({parsed}) AS {c}_ms"]
        if as_of is not None:
            out.append(f"(unix_micros(TIMESTAMP'{as_of.isoformat(sep=' ')}') - unix_micros({parsed})) / 3600e6 AS {c}_age_h")
    return df.selectExpr(*out)


def named_window(window: str, run_date: dt.date, n: int = 1) -> tuple[dt.date, dt.date]:
    """First and last day of a report window.

    Windows: ``yesterday`` (Friday to Sunday when the run is on a Monday),
    ``month_to_date`` (the month up to yesterday), ``weeks_mon`` and
    ``weeks_sat`` (the last ``n`` complete weeks), ``months`` (the last ``n``
    complete months).
    """
    yesterday = run_date - dt.timedelta(days=1)
    if window == "yesterday":
        return daily_window(run_date)
    if window == "month_to_date":
        return yesterday.replace(day=1), yesterday
    if window in ("weeks_mon", "weeks_sat"):
        this_week = run_date - dt.timedelta(days=(run_date.weekday() - 5 * (window == "weeks_sat")) % 7)
        return this_week - dt.timedelta(days=7 * n), this_week - dt.timedelta(days=1)
    if window == "months":
        first = month_start(run_date)
        return add_months(first, -n), first - dt.timedelta(days=1)
    raise ValueError(f"unknown window {window!r}")
