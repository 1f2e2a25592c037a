"""Operators shared by several domains: latest-row reduction, unions by priority
and mapping of raw worker names to roster agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import E


def latest_per_key(df: DataFrame, key: str, order: str | Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` value(s).

    A grouped ``max_by`` rather than a window: the reduction is partially
    aggregated on the map side, so a key with many versions never lands whole
    on one task.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    order_cols = [order] if isinstance(order, str) else list(order)
    ordering = order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    reduced = (df.where(f"{key} IS NOT NULL").groupBy(key)
               .agg(E(f"max_by(struct({', '.join(rest)}), {ordering}) AS _row")))
    return reduced.selectExpr(*[c if c == key else f"_row.{c} AS {c}" for c in cols])


def union_first_wins(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Union extracts in priority order and keep the first row per key.

    ``key`` is a SQL expression (invoices use their number, else their id);
    rows whose key is NULL are dropped. Within one extract the earlier row of
    a key wins, by its position in the extract.
    """
    cols = frames[0].columns
    tagged = None
    for rank, frame in enumerate(frames):
        part = frame.selectExpr("*", f"{rank} AS _source", "monotonically_increasing_id() AS _pos")
        tagged = part if tagged is None else tagged.unionByName(part)
    best = (tagged.withColumn("_key", E(key)).where("_key IS NOT NULL").groupBy("_key")
            .agg(E(f"min_by(struct({', '.join(cols)}), struct(_source, _pos)) AS _row")))
    return best.selectExpr(*[f"_row.{c} AS {c}" for c in cols])


def map_roster(facts: DataFrame, roster: DataFrame, name_col: str = "worker",
               how: str = "inner") -> DataFrame:
    """Add ``agent`` and ``roster_team`` to facts whose raw name maps; drop the rest.

    A name maps when it equals an exact raw name or begins with a prefix raw
    name; case and spaces count. With ``how='left'`` unmatched rows are kept with
    a NULL agent. Of several matching roster rows the lowest ``position`` wins.
    Facts may be a stream.

    Each row is looked up by its whole name and by its first characters, once for
    every length that a prefix name has. All lookups are equality joins with the
    same keyed roster, so Spark builds it once and ships it to the tasks while it
    is small. Only the distinct lengths are read beforehand.
    """
    prefixes = roster.where("match = 'prefix' AND raw_name IS NOT NULL")
    lengths = sorted(r.n for r in prefixes.selectExpr("length(raw_name) AS n").distinct().collect())
    keyed = roster.groupBy(E("concat(CASE WHEN match = 'prefix' THEN 'P:' ELSE 'E:' END, raw_name) AS k")).agg(
        E("min(named_struct('position', position, 'agent', agent, 'team', team)) AS v"))
    keys = [F.concat(F.lit("E:"), F.col(name_col)), *[F.concat(F.lit("P:"), F.substring(name_col, 1, n)) for n in lengths]]
    matched = facts
    for i, key in enumerate(keys):
        entry = keyed.select(F.col("k").alias(f"_key{i}"), F.col("v").alias(f"_entry{i}"))
        matched = matched.join(entry, key == F.col(f"_key{i}"), "left").drop(f"_key{i}")
    entries = [f"_entry{i}" for i in range(len(keys))]
    matched = matched.withColumn("_roster", F.array_min(F.array(*entries))).drop(*entries)
    if how == "inner":
        matched = matched.where("_roster IS NOT NULL")
    return matched.selectExpr("*", "_roster.agent AS agent", "_roster.team AS roster_team").drop("_roster")
