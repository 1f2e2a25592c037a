"""Exact ranks without funnelling a whole group through one task.

- ``global_positions`` numbers rows 1..n in a total order: range-partition and
  sort once, keep that result, then add the sizes of the ranges before it (a
  table with one row per partition) to each row's place in its range.
- ``pick_by_rank`` returns, per group, the value at a zero-based rank of the
  sorted values (the report's p90, median and p80 picks, which interpolate
  nothing). It counts values in ranges over many tasks and sorts only the range
  that holds the rank.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint) = 1, 2, ... following ``order`` (which must end in a unique key).

    Range boundaries come from a sample that differs each time the plan runs. So
    the sorted rows are written to the shared checkpoint folder once, and both a
    row's place and the sizes of the ranges are taken from there.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    # The id holds the partition in its upper 31 bits and the row's place there in the lower 33.
    numbered = placed.select(*df.columns, F.shiftright("_place", 33).alias("_range"),
                             (F.col("_place").bitwiseAND((1 << 33) - 1) + 1).alias("_local"))
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def positions_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Add ``name`` (bigint) = 1, 2, ... within each group following ``order`` (which must
    end in a unique key).

    The rows are numbered in one global order (group, then ``order``) by
    ``global_positions``, which spreads a large group over many range
    partitions, and each group's first position is subtracted. Unlike a
    window partitioned by the group, no group has to fit one task.
    """
    groups = [F.col(c) for c in group_cols]
    numbered = global_positions(df, [*groups, *order], "_global")
    # Each group's offset is the number of rows in the groups before it, from a
    # count per group of the input (one row per group), not from the numbered rows.
    offsets = (df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
               .select(*group_cols, F.coalesce(F.sum("_n").over(
                   Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    return (numbered.join(offsets, list(group_cols))
            .withColumn(name, F.col("_global") - F.col("_before"))
            .drop("_global", "_before"))


PIVOTS = 64    # ranges per group and narrowing step


def _range_of_rank(hist: DataFrame, value_col: str, rank_of_n: Callable[[Column], Column]) -> DataFrame:
    """Per ``_group``, the value range (``_lo`` to ``_hi``) that holds the wanted rank.

    ``hist`` has one row per group and value with its count ``_k``. Approximate
    quantiles cut a group's distinct values into ranges of about the same size;
    what is returned about the range comes from exact counts: its bounds, the
    number of values ``_before`` it and the rank ``_target``. So the quantiles
    decide only how small the range is, never the result.
    """
    cuts = F.array(*[F.lit(i / PIVOTS) for i in range(1, PIVOTS)])
    pivots = hist.groupBy("_group").agg(F.percentile_approx(value_col, cuts, 1000).alias("_pivots"))
    ranges = (hist.join(pivots, "_group")
              .withColumn("_range", F.size(F.filter("_pivots", lambda pivot: pivot < F.col(value_col))))
              .groupBy("_group", "_range")
              .agg(F.sum("_k").alias("_k"), F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi")))
    # At most PIVOTS rows per group from here on.
    group = Window.partitionBy("_group")
    ranges = (ranges.withColumn("_before", F.sum("_k").over(group.orderBy("_range")) - F.col("_k"))
              .withColumn("_target", rank_of_n(F.sum("_k").over(group))))
    return (ranges.where("_before <= _target AND _target < _before + _k")
            .select("_group", "_lo", "_hi", "_before", "_target"))


def pick_by_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 rank_of_n: Callable[[Column], Column], name: str) -> DataFrame:
    """Per group, the value at zero-based rank ``rank_of_n(n)`` of its sorted non-NULL values.

    Only the range of values around the rank is sorted, so no task meets all
    values of a large group.
    """
    hist = (df.where(F.col(value_col).isNotNull()).groupBy(F.struct(*group_cols).alias("_group"), value_col)
            .agg(F.count(F.lit(1)).alias("_k")))
    near = (hist.join(_range_of_rank(hist, value_col, rank_of_n), "_group")
            .where(F.col(value_col).between(F.col("_lo"), F.col("_hi"))))
    upto = F.col("_before") + F.sum("_k").over(Window.partitionBy("_group").orderBy(value_col))
    hit = near.withColumn("_upto", upto).where("_upto - _k <= _target AND _target < _upto")
    return hit.select("_group.*", F.col(value_col).alias(name))


def p90_rank(n: Column) -> Column:
    """min(floor(0.9 n), n - 1)."""
    return F.least(F.floor(n * 9 / 10), n - 1)


def median_rank(n: Column) -> Column:
    """floor(n / 2)."""
    return F.floor(n / 2)


def p80_rank(n: Column) -> Column:
    """floor(0.8 (n - 1))."""
    return F.floor((n - 1) * 8 / 10)
