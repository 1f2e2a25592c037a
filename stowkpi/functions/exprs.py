"""SQL expression fragments shared by the operators.

Operators state their column logic as Spark SQL expression text and hand it
to ``F.expr`` / ``selectExpr``: Catalyst compiles it exactly like the
equivalent ``pyspark.sql.functions`` calls, and one expression costs one call
into the JVM however long its CASE ladder is.

Money is summed as decimals and rounded half away from zero. Ratios are
computed in decimal arithmetic and only turned into doubles at the end, so a
percentage such as 12.25 rounds the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE = "decimal(38,6)"

E = F.expr


def q(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Sequence[str]) -> str:
    return ", ".join(q(v) for v in values)


def sql_array(values: Sequence[str]) -> str:
    return f"array({sql_list(values)})"


def money0(c: str) -> str:
    """A money expression with NULL read as 0."""
    return f"coalesce({c}, CAST(0 AS {MONEY}))"


def round_to(c: str, dp: int) -> str:
    return f"CAST(round(CAST({c} AS {WIDE}), {dp}) AS double)"


def ratio(num: str, den: str, dp: int | None = None, scale: int = 1,
          when_zero: str | float | None = None) -> str:
    """``num / den * scale`` rounded to ``dp``; ``when_zero`` when den is 0 or NULL.

    Rounded ratios are computed in decimals, so ties round half up exactly;
    unrounded ones in doubles, so no decimal scale truncates them.
    """
    if dp is None:
        value = f"CAST({num} AS double) * {scale} / CAST({den} AS double)"
    else:
        value = f"round(CAST({num} AS {WIDE}) * {scale} / CAST({den} AS {WIDE}), {dp})"
    zero = "NULL" if when_zero is None else str(when_zero)
    return f"CASE WHEN {den} IS NULL OR {den} = 0 THEN CAST({zero} AS double) ELSE CAST({value} AS double) END"


def pct(num: str, den: str, dp: int | None = 1, when_zero: str | float | None = None) -> str:
    """Percentage ``num / den x 100`` rounded to ``dp`` places."""
    return ratio(num, den, dp, 100, when_zero)


def change_pct(now: str, prior: str, dp: int = 1) -> str:
    """``(now - prior) / abs(prior) x 100``; NULL when prior is NULL or 0."""
    return (f"CASE WHEN {prior} IS NULL OR {prior} = 0 THEN CAST(NULL AS double) ELSE "
            f"CAST(round((CAST({now} AS {WIDE}) - CAST({prior} AS {WIDE})) * 100 / "
            f"abs(CAST({prior} AS {WIDE})), {dp}) AS double) END")


def ladder(value: str, steps: Sequence[tuple[float, float]], default: float = 0.0) -> str:
    """The result of the first step whose threshold ``value`` meets (``>=``)."""
    whens = " ".join(f"WHEN {value} >= {t} THEN {r}" for t, r in steps)
    return f"CASE {whens} ELSE {default} END"


def band(value: str, good: float, middle: float, higher_is_better: bool = True) -> str:
    """good / middle / poor label; NULL for a NULL value."""
    op = ">=" if higher_is_better else "<"
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} {op} {good} THEN 'good' "
            f"WHEN {value} {op} {middle} THEN 'middle' ELSE 'poor' END")


def norm_lower(c: str) -> str:
    return f"lower(trim({c}))"


def hours_between(start: str, end: str) -> str:
    """Exact hours from ``start`` to ``end`` (instants), as a double."""
    return f"CAST(unix_micros({end}) - unix_micros({start}) AS double) / 3600000000.0"


def hours_between_rounded(start: str, end: str, dp: int) -> str:
    """Hours from ``start`` to ``end`` rounded half up to ``dp`` places.

    The microsecond difference is a decimal(18,0), so the division keeps 11
    places and the final rounding is not thrown off by an earlier one.
    """
    return (f"CAST(round(CAST(unix_micros({end}) - unix_micros({start}) AS decimal(18,0)) "
            f"/ CAST(3600000000 AS decimal(10,0)), {dp}) AS double)")


def contains_any(text: str, phrases: Sequence[str]) -> str:
    if not phrases:
        return "false"
    return "(" + " OR ".join(f"contains({text}, {q(p)})" for p in phrases) + ")"


def digits_only(c: str) -> str:
    """Digits of the text in order; NULL if there are none."""
    return f"nullif(regexp_replace({c}, '[^0-9]', ''), '')"


def cols(*exprs: str) -> list[Column]:
    return [E(x) for x in exprs]
