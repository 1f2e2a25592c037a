"""Readers for landed files: API response pages, report JSON, and spreadsheet
exports of the weekly and monthly boards.

Every reader declares its schema; row order inside a file is recovered from
the file's text (``posexplode`` over its lines), never from arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.exprs import E, sql_list
from ..functions.periods import d


def ingest_json_pages(spark: SparkSession, path: str, record_schema: str, records_key: str | None) -> DataFrame:
    """One typed row per record of landed API pages, with its page file and position.

    ``records_key`` names the array holding the records (``invoices``,
    ``data``, ``results``); ``None`` reads pages that are a bare array.
    """
    if records_key is None:
        raw = (spark.read.text(path, wholetext=True)
               .selectExpr("_metadata.file_path AS page", f"from_json(value, 'array<{record_schema}>') AS records"))
    else:
        raw = (spark.read.schema(f"{records_key} array<{record_schema}>").option("multiLine", True).json(path)
               .selectExpr("_metadata.file_path AS page", f"{records_key} AS records"))
    return raw.selectExpr("page", "posexplode(records) AS (position, r)").selectExpr("page", "position", "r.*")


def read_report_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored JSON-lines report rows with a declared schema."""
    return spark.read.schema(schema).json(path)


def board_rows(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Rows of CSV exports with their file and row number; ``width`` text columns c0..."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    return (spark.read.text(path, wholetext=True)
            .selectExpr("_metadata.file_path AS file", "posexplode(split(value, '\\r?\\n')) AS (row_no, line)")
            .where("trim(line) <> ''")
            .selectExpr("file", "row_no", f"from_csv(line, '{schema}') AS r"))


def read_weekly_sheets(spark: SparkSession, path: str, week0: dt.date, metrics: Sequence[str],
                       as_of: dt.date, weeks: int | None = None) -> DataFrame:
    """Weekly board exports to (section, metric, week, raw).

    Columns: category, team, owner, metric, then one column per week from
    ``week0``. Future weeks and unlisted metrics are dropped; of a repeated
    metric the last row wins; short rows give blank cells. All weeks up to
    ``as_of`` are read unless ``weeks`` asks for fewer.
    """
    if weeks is None:
        weeks = max((as_of - week0).days // 7 + 1, 1)
    rows = board_rows(spark, path, 4 + weeks)
    cells = ", ".join(f"named_struct('i', {i}, 'raw', r.c{4 + i})" for i in range(weeks))
    long = rows.where(f"trim(r.c3) IN ({sql_list(metrics)})").selectExpr(
        "file", "row_no", "trim(r.c0) AS section", "trim(r.c3) AS metric", f"inline(array({cells}))")
    dated = long.selectExpr("file", "row_no", "section", "metric", f"date_add({d(week0)}, 7 * i) AS week",
                            "coalesce(raw, '') AS raw").where(f"week <= {d(as_of)}")
    return (dated.groupBy("metric", "week")
            .agg(E("max_by(struct(section, raw), struct(file, row_no)) AS last"))
            .selectExpr("last.section AS section", "metric", "week", "last.raw AS raw"))


def read_monthly_sheets(spark: SparkSession, path: str, layout: Sequence[tuple[str, int, int, int]],
                        first_year: int, years: int, row_offset: int = 2, col_offset: int = 1) -> DataFrame:
    """Monthly sheets of stacked 12-month blocks to (metric, month, raw).

    ``layout`` holds (metric, anchor row, row offset, column offset) per
    block; a block's 12 month rows start ``row offset`` rows below its anchor
    and hold one column per year from ``column offset``. Blocks with their
    own offsets say so in the layout; ``row_offset``/``col_offset`` are the
    usual values.
    """
    width = col_offset + years + 4
    rows = board_rows(spark, path, width + 4)
    blocks = ", ".join(
        f"named_struct('metric', '{m}', 'first_row', {a + (ro if ro is not None else row_offset)}, "
        f"'col', {co if co is not None else col_offset})" for m, a, ro, co in layout)
    spec = spark.range(1).selectExpr(f"inline(array({blocks}))")
    cells = ", ".join(f"named_struct('y', {y}, 'raw', r.c{col_offset + y})" for y in range(years))
    long = rows.selectExpr("row_no", f"inline(array({cells}))")
    joined = long.join(spec, E("row_no BETWEEN first_row AND first_row + 11"))
    return joined.selectExpr(
        "metric", f"add_months(make_date({first_year} + y, 1, 1), CAST(row_no - first_row AS int)) AS month", "raw")
