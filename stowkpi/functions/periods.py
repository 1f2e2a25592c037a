"""Calendar helpers: period labels, spines of periods, local time and business hours.

Spines are generated with ``sequence`` + ``explode`` from a one-row frame, so
they are tiny, exact and need no join to produce. Period labels are SQL
expression fragments (see ``functions.exprs``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .exprs import sql_array

LONDON = "Europe/London"


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(value: dt.date | str) -> dt.date:
    return as_date(value).replace(day=1)


def add_months(value: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic with the day clamped to the month's end."""
    y, m = divmod(value.month - 1 + n, 12)
    year, month = value.year + y, m + 1
    nxt = dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(value.day, last))


def month_end(value: dt.date) -> dt.date:
    return add_months(month_start(value), 1) - dt.timedelta(days=1)


def d(value: dt.date) -> str:
    """A SQL date literal."""
    return f"DATE'{value.isoformat()}'"


def ts(value: dt.datetime) -> str:
    """A SQL timestamp literal (UTC)."""
    return f"TIMESTAMP'{value.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}+00:00'"


def month_of(c: str) -> str:
    """First day of the month of a date or instant (UTC)."""
    return f"trunc(to_date({c}), 'month')"


def monday_of(c: str) -> str:
    """The Monday on or before a date (or the UTC date of an instant)."""
    return f"date_sub(next_day(to_date({c}), 'Mon'), 7)"


def saturday_of(c: str) -> str:
    return f"date_sub(next_day(to_date({c}), 'Sat'), 7)"


def local_wall(c: str, zone: str = LONDON) -> str:
    """Wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    return f"convert_timezone('UTC', '{zone}', CAST({c} AS timestamp_ntz))"


def hhmm(c: str, zone: str = LONDON) -> str:
    return f"date_format({local_wall(c, zone)}, 'HH:mm')"


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "month") -> DataFrame:
    """One row per month from ``start``'s month to ``end``'s month, inclusive."""
    return spark.range(1).selectExpr(
        f"explode(sequence({d(month_start(start))}, {d(month_start(end))}, interval 1 month)) AS {name}")


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    return spark.range(1).selectExpr(f"explode(sequence({d(start)}, {d(end)})) AS {name}")


def week_spine(spark: SparkSession, first_week: dt.date, last_week: dt.date, name: str = "week") -> DataFrame:
    return spark.range(1).selectExpr(
        f"explode(sequence({d(first_week)}, {d(last_week)}, interval 7 days)) AS {name}")


def label_spine(spark: SparkSession, labels: Sequence[str], name: str) -> DataFrame:
    return spark.range(1).selectExpr(f"explode({sql_array(labels)}) AS {name}")


def weekday_index(day: str) -> str:
    """Weekdays in [1970-01-05, day).

    With ``n`` the days since Monday 1970-01-05, W = 5 * (n div 7) + min(n mod 7, 5).
    """
    n = f"datediff({day}, DATE'1970-01-05')"
    return f"(5 * floor({n} / 7) + least(pmod({n}, 7), 5))"


def weekdays_strictly_between(a: str, b: str) -> str:
    return f"greatest({weekday_index(b)} - {weekday_index(f'date_add({a}, 1)')}, 0)"


def business_hours_between(start_wall: str, end_wall: str, open_hour: int = 8,
                           close_hour: int = 18, clamp_end: bool = False) -> str:
    """Business hours from a start to an end, both local wall-clock timestamps.

    The start moves forward to the next business moment (Monday to Friday,
    between the opening and the closing hour). An end at or before it gives
    0; an end on the start's day gives the difference; otherwise the rest of
    the start's day, plus a full business day per weekday strictly between,
    plus the end's time of day after opening. The end is not clamped unless
    ``clamp_end``, so an end before opening time can give a negative figure.
    """
    o, c = open_hour * 3600, close_hour * 3600
    s = f"CAST({start_wall} AS timestamp_ntz)"
    e = f"CAST({end_wall} AS timestamp_ntz)"
    s_day = f"to_date({s})"
    s_sec = f"((unix_micros(CAST({s} AS timestamp)) - unix_micros(CAST({s_day} AS timestamp))) / 1e6)"
    weekday = f"(dayofweek({s_day}) BETWEEN 2 AND 6)"
    nxt = f"date_add({s_day}, 1)"
    next_weekday = (f"CASE dayofweek({nxt}) WHEN 7 THEN date_add({nxt}, 2) "
                    f"WHEN 1 THEN date_add({nxt}, 1) ELSE {nxt} END")
    start_day = f"(CASE WHEN {weekday} AND {s_sec} < {c} THEN {s_day} ELSE {next_weekday} END)"
    start_sec = f"(CASE WHEN {weekday} AND {s_sec} >= {o} AND {s_sec} < {c} THEN {s_sec} ELSE {o} END)"
    start_at = f"(unix_micros(CAST({start_day} AS timestamp)) / 1e6 + {start_sec})"
    e_day = f"to_date({e})"
    e_sec = f"((unix_micros(CAST({e} AS timestamp)) - unix_micros(CAST({e_day} AS timestamp))) / 1e6)"
    end_at = f"(unix_micros(CAST({e} AS timestamp)) / 1e6)"
    end_tod = f"least(greatest({e_sec}, {o}), {c})" if clamp_end else e_sec
    later = (f"(({c} - {start_sec}) + {c - o} * {weekdays_strictly_between(start_day, e_day)} "
             f"+ ({end_tod} - {o}))")
    return (f"CAST(CASE WHEN {e} IS NULL OR {s} IS NULL THEN NULL WHEN {end_at} <= {start_at} THEN 0 "
            f"WHEN {e_day} = {start_day} THEN {end_at} - {start_at} ELSE {later} END AS double) / 3600.0")


def daily_window(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """The default days of a daily run: yesterday, or Friday to Sunday on a Monday."""
    yesterday = run_date - dt.timedelta(days=1)
    if run_date.weekday() == 0:
        return run_date - dt.timedelta(days=3), yesterday
    return yesterday, yesterday
