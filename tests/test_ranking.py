"""Values at a rank, picked without sorting whole groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stowkpi.functions import ranking


def test_rank_picks_equal_sorted_lists(spark):
    draw = random.Random(5)
    groups = {"large": [draw.gauss(0, 50) for _ in range(5000)], "ties": [float(draw.randrange(3)) for _ in range(999)],
              "one": [7.5], "two": [2.0, 1.0], "skewed": [0.0] * 900 + [10.0 ** n for n in range(100)],
              None: [draw.random() for _ in range(130)]}
    rows = [(name, "x", value) for name, values in groups.items() for value in values] + [("empty", "x", None), ("one", "x", None)]
    df = spark.createDataFrame(rows, "name string, kind string, value double").repartition(7)
    places = {ranking.p90_rank: lambda n: min(n * 9 // 10, n - 1), ranking.median_rank: lambda n: n // 2,
              ranking.p80_rank: lambda n: (n - 1) * 8 // 10}
    for rank, place in places.items():
        picked = ranking.pick_by_rank(df, ["kind", "name"], "value", rank, "picked")
        assert picked.columns == ["kind", "name", "picked"]
        expected = {name: sorted(values)[place(len(values))] for name, values in groups.items()}
        assert {r["name"]: r.picked for r in picked.collect()} == expected


def test_only_a_small_range_is_sorted(spark):
    hist = spark.range(100_000).select(F.struct(F.lit("all").alias("name")).alias("_group"), F.pow("id", 3.0).alias("v"), F.lit(1).alias("_k"))
    [found] = ranking._range_of_rank(hist, "v", ranking.p90_rank).collect()
    assert found._target == 90_000
    assert hist.where(F.col("v").between(found._lo, found._hi)).count() < 100_000 / 64 * 1.5
