"""Writers that die at any point: the table is the old or the new one, and the next run gives an undisturbed run's result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stowkpi.sinks import tables
from stowkpi.sinks.tables import append_batch, append_snapshot, read_kpi_table, replace_window, table_exists, upsert_table, write_table


class Killed(Exception):
    pass


def killed(*_):
    raise Killed


def rows(frame):
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("partition_by", [None, ["k"]])
def test_a_write_that_dies_leaves_the_old_table(spark, tmp_path, monkeypatch, partition_by):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    update = spark.createDataFrame([(2, "new"), (3, "c")], "k int, v string")
    publish = tables._publish
    monkeypatch.setattr(tables, "_publish", killed)
    with pytest.raises(Killed):
        upsert_table(spark, path, first, ["k"], partition_by=partition_by)
    assert not table_exists(spark, path)
    monkeypatch.setattr(tables, "_publish", publish)
    upsert_table(spark, path, first, ["k"], partition_by=partition_by)
    monkeypatch.setattr(tables, "_publish", killed)
    with pytest.raises(Killed):
        upsert_table(spark, path, update, ["k"], partition_by=partition_by)
    assert rows(read_kpi_table(spark, path).select("k", "v")) == [(1, "a"), (2, "b")]
    monkeypatch.setattr(tables, "_publish", publish)
    upsert_table(spark, path, update, ["k"], partition_by=partition_by)
    assert rows(read_kpi_table(spark, path).select("k", "v")) == [(1, "a"), (2, "new"), (3, "c")]


def test_a_task_that_fails_during_the_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(10), path)
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_table(broken, path)
    assert read_kpi_table(spark, path).count() == 10


def test_only_touched_partitions_are_written(spark, tmp_path):
    path = str(tmp_path / "days")
    day = dt.date(2026, 6, 1)
    daily = spark.range(10).select(F.date_add(F.lit(day), F.col("id").cast("int")).alias("day"), F.col("id").alias("n"))
    write_table(daily, path, ["day"])

    def origins():
        return {row.day: row.file.split("write=")[1][:12] for row in read_kpi_table(spark, path).select("day", F.input_file_name().alias("file")).collect()}
    before = origins()
    # From the sixth day on, only the seventh has rows now.
    replace_window(spark, path, daily.where("n = 7").withColumn("n", F.lit(70).cast("long")), dt.date(2026, 6, 6), "day", ["day"])
    after = origins()
    assert sorted(after) == [dt.date(2026, 6, n) for n in (1, 2, 3, 4, 5, 8)]
    assert all(after[own] == before[own] for own in list(after) if own.day < 6) and after[dt.date(2026, 6, 8)] != before[dt.date(2026, 6, 8)]
    append_snapshot(spark, path, daily.where("n = 0").withColumn("n", F.lit(-1).cast("long")), "day")
    assert rows(read_kpi_table(spark, path).select("n")) == [(-1,), (1,), (2,), (3,), (4,), (70,)]
    replace_window(spark, path, daily.limit(0), day, "day", ["day"])
    assert read_kpi_table(spark, path).count() == 0 and set(read_kpi_table(spark, path).columns) == {"day", "n"}


def test_a_plain_folder_becomes_a_table_with_versions(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.partitionBy("k").parquet(path)
    upsert_table(spark, path, spark.createDataFrame([(2, "new")], "k int, v string"), ["k"], partition_by=["k"])
    assert rows(read_kpi_table(spark, path).select("k", "v")) == [(1, "a"), (2, "new")]


def test_a_repeated_batch_is_added_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    first, second = (spark.createDataFrame([(n, f"d{n % 2}")], "n int, day string") for n in (1, 3))
    append_batch(first.limit(0), path, 0, ["day"])
    assert not table_exists(spark, path)
    append_batch(first, path, 1, ["day"])
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", killed)
        with pytest.raises(Killed):
            append_batch(second, path, 2, ["day"])
    assert rows(read_kpi_table(spark, path)) == [(1, "d1")]
    for batch in (2, 2):
        append_batch(second, path, batch, ["day"])
    append_batch(first, path, 1, ["day"])
    assert rows(read_kpi_table(spark, path)) == [(1, "d1"), (3, "d1")]
