"""Metric boards: typed cells, board formats, the wide weekly table, board patches
and hand-entered values with computed fallbacks.

A board is a long table (section, metric, period, value); pivots happen only
on export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, sql_list
from ..functions.periods import d

BLANKS = ["", "-", "–", "—", "n/a", "na", "#n/a", "#div/0!", "#value!", "#ref!", "#name?", "#num!", "#null!"]


def clean_cell(raw: str, kind: str) -> str:
    """Typed value of raw sheet text as a double; NULL for blanks, dashes, errors and bad text.

    ``kind``: money drops currency signs, commas and spaces (2 dp); percent
    drops ``%`` and stays on a 0-100 scale (2 dp); integer truncates; number
    rounds to 2 dp.
    """
    t = f"lower(trim({raw}))"
    blank = f"({raw} IS NULL OR {t} IN ({sql_list(BLANKS)}) OR startswith({t}, '#'))"
    money = f"try_cast(regexp_replace({raw}, '[£$€,\\\\s]', '') AS decimal(38,6))"
    percent = f"try_cast(regexp_replace({raw}, '[%,\\\\s]', '') AS decimal(38,6))"
    number = f"try_cast(regexp_replace({raw}, '[,\\\\s]', '') AS decimal(38,6))"
    value = {
        "money": f"round({money}, 2)",
        "percent": f"round({percent}, 2)",
        "integer": f"CAST(CAST({number} AS bigint) AS decimal(38,6))",
        "number": f"round({number}, 2)",
    }
    whens = " ".join(f"WHEN {kind} = '{k}' THEN {v}" for k, v in value.items())
    return f"CASE WHEN {blank} THEN NULL ELSE CAST(CASE {whens} END AS double) END"


def clean_numeric_cells(cells: DataFrame, raw: str = "raw", kind: str = "kind") -> DataFrame:
    """Add ``value``: the cell typed by its kind (money, percent, integer, number)."""
    return cells.selectExpr("*", f"{clean_cell(raw, kind)} AS value")


def infer_kind(raw: str) -> str:
    return (f"CASE WHEN contains({raw}, '£') OR contains({raw}, '$') THEN 'money' "
            f"WHEN endswith(trim({raw}), '%') THEN 'percent' ELSE 'number' END")


def normalise_board_cells(board: DataFrame, period: str = "week") -> DataFrame:
    """Infer each metric's format from its first non-empty cell and rewrite its cells in it.

    Numeric cells are rewritten as ``£1,234.50``, ``12.3%`` or ``1,234.5``;
    text that is not numeric is kept with white space collapsed.
    """
    first = (board.where("raw IS NOT NULL AND trim(raw) <> ''")
             .groupBy("metric").agg(E(f"min_by(raw, {period}) AS _first"))
             .selectExpr("metric", f"{infer_kind('_first')} AS kind"))
    kind = "coalesce(kind, 'number')"
    typed = board.join(first, "metric", "left").selectExpr("*", f"{clean_cell('raw', kind)} AS _v")
    shown = ("CASE WHEN _v IS NULL THEN nullif(regexp_replace(trim(raw), '\\\\s+', ' '), '') "
             "WHEN kind = 'money' THEN concat('£', format_number(_v, 2)) "
             "WHEN kind = 'percent' THEN concat(format_number(_v, 1), '%') "
             "ELSE regexp_replace(format_number(_v, 2), '\\\\.?0+$', '') END")
    return typed.selectExpr(*board.columns, "kind", f"{shown} AS cell", "_v AS value")


def weekly_kpi_wide(cells: DataFrame, metrics: Sequence[str], period: str = "week") -> DataFrame:
    """One typed row per week with a column per listed metric; weeks with no value at all are dropped."""
    wide = cells.where(f"metric IN ({sql_list(metrics)})").groupBy(period).pivot("metric", list(metrics)).agg(
        E("max(value)"))
    any_value = " OR ".join(f"`{m}` IS NOT NULL" for m in metrics)
    return wide.where(any_value)


def patch_board(board: DataFrame, patch: DataFrame, overwrite: bool = False,
                contiguous: bool = True) -> tuple[DataFrame, DataFrame]:
    """Write (metric, week, value) cells into a board (section, metric, week, raw).

    Only blank cells are filled unless ``overwrite``. A new week adds a blank
    for every metric; with ``contiguous`` it must be the board's last week
    plus 7 days, else its cells are reported ``missing``. Each patch cell is
    reported ``applied``, ``skipped`` (already filled), ``missing`` (no such
    metric or week) or ``ambiguous`` (the name matches several rows).
    Returns (new board, report).
    """
    rows = board.groupBy("metric").agg(E("count(DISTINCT section) AS n_rows"))
    last_week = board.agg(E("max(week)")).scalar()
    weeks = board.select("week").distinct().withColumn("_known", E("true"))
    new_weeks = patch.select("week").distinct().join(weeks, "week", "left_anti").withColumn("_last", last_week)
    ok_new = new_weeks.where("week = date_add(_last, 7)" if contiguous else "true").select("week")
    metrics = board.select("section", "metric").distinct()
    added = metrics.withColumn("_w", ok_new.agg(E("collect_list(week)")).scalar()).selectExpr(
        "section", "metric", "explode(coalesce(_w, array())) AS week", "CAST(NULL AS string) AS raw")
    grown = board.unionByName(added)
    p = patch.selectExpr("metric", "week", "CAST(value AS string) AS new_raw")
    cells = grown.selectExpr("metric", "week", "raw", "true AS _has")
    fate = (p.join(rows, "metric", "left").join(cells, ["metric", "week"], "left")
            .groupBy("metric", "week", "new_raw", "n_rows")
            .agg(E("max(_has) AS has_row"), E("max(raw) AS old_raw")))
    filled = "false" if overwrite else "(old_raw IS NOT NULL AND trim(old_raw) <> '')"
    report = fate.selectExpr(
        "metric", "week", "new_raw AS value",
        f"CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows > 1 THEN 'ambiguous' "
        f"WHEN has_row IS NULL THEN 'missing' WHEN {filled} THEN 'skipped' ELSE 'applied' END AS status")
    applied = report.where("status = 'applied'").select("metric", "week", E("value AS _new"))
    new_board = grown.join(applied, ["metric", "week"], "left").selectExpr(
        "section", "metric", "week", "coalesce(_new, raw) AS raw")
    return new_board, report


def fill_from_fallback(manual: DataFrame, computed: DataFrame, spine: DataFrame, last_complete: dt.date) -> DataFrame:
    """Per metric and month, the hand-entered value, else the computed one.

    Zero is a value. Months after ``last_complete`` are NULL. ``spine`` holds
    every (metric, month) to report.
    """
    m = manual.selectExpr("metric", "month", "value AS manual")
    c = computed.selectExpr("metric", "month", "value AS computed")
    return spine.join(m, ["metric", "month"], "left").join(c, ["metric", "month"], "left").selectExpr(
        "metric", "month",
        f"CASE WHEN month > {d(last_complete)} THEN NULL ELSE coalesce(manual, computed) END AS value",
        f"CASE WHEN month > {d(last_complete)} THEN NULL WHEN manual IS NOT NULL THEN 'manual' "
        f"WHEN computed IS NOT NULL THEN 'computed' END AS source")


def _board_entries(boards: DataFrame) -> DataFrame:
    return boards.selectExpr("board_id", "site", "weeks", "posexplode(metrics) AS (place, m)").selectExpr(
        "board_id", "place + 1 AS entry", "site", "m.section", "m.metric", "m.values AS cells", "weeks")


def board_cells(boards: DataFrame) -> DataFrame:
    """Stored boards as one row per metric entry and week, values paired with weeks by position.

    Blanks, dashes and spreadsheet errors are NULL cells. Money, percent and plain
    numbers also get a typed value.
    """
    rows = _board_entries(boards).selectExpr("*", "posexplode(weeks) AS (place, week)").selectExpr(
        "board_id", "entry", "place + 1 AS week_no", "site", "section", "metric", "week", "trim(get(cells, place)) AS raw")
    cells = rows.selectExpr("*", "CASE WHEN raw NOT IN ('', '—') AND NOT startswith(raw, '#') THEN raw END AS cell")
    number = "translate(cell, '£%,', '')"
    return cells.drop("raw").selectExpr(
        "*", f"CASE WHEN {number} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN try_cast({number} AS decimal(18,2)) END AS value")


def surplus_values(boards: DataFrame) -> DataFrame:
    """Values beyond a board's last week, with their board, entry and place."""
    return _board_entries(boards).selectExpr("board_id", "entry", "coalesce(cardinality(weeks), 0) AS n_weeks",
                                             "posexplode(cells) AS (place, value)") \
        .where("place >= n_weeks").selectExpr("board_id", "entry", "place + 1 AS place", "value")
