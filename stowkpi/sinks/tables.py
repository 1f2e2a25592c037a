"""Idempotent writers for KPI tables stored as Parquet folders.

A table is a folder. Every write puts its rows into a folder of their own,
``write=<id>``, beside the earlier ones, and then publishes a version: a small
file under ``_versions`` that lists the folders (of a partitioned table, the
partitions) which make up the table from now on. Readers take the newest version.
So a job that dies at any point leaves the old table or the new one, a reader
never meets a half-written one, and partitions that an update doesn't touch are
carried over without being rewritten.

Writers assume one writer per table. Folders that no version lists any more stay
until the owner of the storage expires them, as with checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpoint_dir

VERSIONS = "_versions"


def _storage(spark: SparkSession, path: str):
    """The file system of a path, and how to name paths in it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, make = _storage(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(make(path))) if fs.exists(make(path)) else []


def _newest(spark: SparkSession, path: str) -> int:
    """The number of the newest version; 0 if the folder has none."""
    return max((int(name) for name in _names(spark, f"{path}/{VERSIONS}") if name.isdigit()), default=0)


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The folders of the newest version, relative to the table's."""
    fs, make = _storage(spark, path)
    stream = fs.open(make(f"{path}/{VERSIONS}/{_newest(spark, path)}"))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Make these folders the table. The renaming is the one step that counts."""
    fs, make = _storage(spark, path)
    number = _newest(spark, path) + 1
    draft = make(f"{path}/{VERSIONS}/.{number}-{uuid.uuid4().hex[:8]}")
    stream = fs.create(draft)
    stream.write(bytearray("\n".join(parts).encode()))
    stream.close()
    if not fs.rename(draft, make(f"{path}/{VERSIONS}/{number}")):
        raise RuntimeError(f"another writer has published version {number} of {path}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is at ``path``: one with versions, or a plain Parquet folder with committed files."""
    names = _names(spark, path)
    return _newest(spark, path) > 0 or "_SUCCESS" in names or any(not name.startswith(("_", ".", "write=")) for name in names)


def read_kpi_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of a table, or a plain Parquet folder."""
    if _newest(spark, path):
        parts = _parts(spark, path)
        # Writes may differ in their columns.
        writes = len({part.partition("/")[0] for part in parts})
        df = spark.read.option("basePath", path).option("mergeSchema", writes > 1).parquet(*[f"{path}/{part}" for part in parts]).drop("write")
    else:
        df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def _balanced(df: DataFrame, partition_by: Sequence[str]) -> Iterator[DataFrame]:
    """The rows clustered by partition value, so each table partition gets few files.

    As a rebalance, adaptive execution splits a value that holds too many rows
    across tasks and merges small ones. Streams turn that off for their session,
    and Spark would ignore the hint, so it is on while the rows are written.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield df.hint("rebalance", *partition_by)
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def _write(df: DataFrame, path: str, partition_by: Sequence[str] | None, keep: Callable[[str], bool] | None = None) -> None:
    """Write rows and publish them, together with the partitions there that ``keep`` accepts by name.

    A partition that the rows have takes the place of the old one.
    """
    spark = df.sparkSession
    name = f"write={uuid.uuid4().hex[:12]}"
    if not partition_by:
        df.write.parquet(f"{path}/{name}")
        _publish(spark, path, [name])
        return
    with _balanced(df, partition_by) as rows:
        rows.write.partitionBy(*partition_by).parquet(f"{path}/{name}")
    levels = [""]
    for _ in partition_by:
        levels = [f"{level}/{own}" for level in levels for own in _names(spark, f"{path}/{name}{level}") if "=" in own]
    old = {part.partition("/")[2]: part for part in _parts(spark, path)} if keep and _newest(spark, path) else {}
    new = {level[1:]: name + level for level in levels}
    parts = {own: part for own, part in old.items() if own and keep(own)} | new
    if not parts:  # an empty file keeps the columns
        df.limit(0).coalesce(1).write.mode("append").parquet(f"{path}/{name}")
    _publish(spark, path, list(parts.values()) or [name])


def _stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a whole table."""
    _write(df, path, partition_by)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None,
                 partition_by: Sequence[str] | None = None) -> bool:
    """Insert new keys and update matched ones; other columns keep their value.

    ``update_cols`` defaults to every non-key column of ``updates``. Columns that
    only the table has stay, NULL in new rows; columns that only the update has
    are added, NULL in rows it doesn't touch. The update is computed once. An
    empty one changes nothing. Of a partitioned table, only the partitions that
    the update has are rewritten. Returns whether anything was written.
    """
    updates = _stable(updates)
    if updates.isEmpty():
        return False
    update_cols = [c for c in (update_cols or updates.columns) if c not in keys]
    if not table_exists(spark, path):
        _write(updates, path, partition_by)
        return True
    stored = read_kpi_table(spark, path)
    types = {f.name: f.dataType for f in updates.schema.fields}
    existing = stored.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in stored.columns],
                             *[F.lit(None).cast(types[c]).alias(c) for c in types if c not in stored.columns])
    cols = [*updates.columns, *[c for c in stored.columns if c not in types]]
    carried = bool(partition_by) and _newest(spark, path) > 0
    if carried:
        touched = updates.select(*partition_by).distinct()
        existing = existing.join(touched, list(partition_by), "left_semi")
    e, u = existing.alias("e"), updates.withColumn("_new", F.lit(True)).alias("u")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    joined = e.join(u, cond, "full_outer")
    out = []
    for c in cols:
        if c not in types:
            out.append(F.col(f"e.{c}").alias(c))
        elif c in keys:
            out.append(F.coalesce(F.col(f"e.{c}"), F.col(f"u.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("u._new"), F.col(f"u.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"e.{keys[0]}").isNotNull() | F.col("u._new").isNull(),
                              F.col(f"e.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
    _write(joined.select(*out), path, partition_by, (lambda _: True) if carried else None)
    return True


def replace_window(spark: SparkSession, path: str, rows: DataFrame, start, day_col: str = "day",
                   partition_by: Sequence[str] | None = None) -> None:
    """Delete every row with ``day_col >= start``, then insert ``rows`` from then on.

    A day whose rows are all gone disappears. If the table is partitioned by the
    day alone, the earlier days are carried over as they are; else their rows are
    written again.
    """
    new_rows = rows.where(F.col(day_col) >= F.lit(start))
    if not table_exists(spark, path):
        _write(rows, path, partition_by)
    elif list(partition_by or ()) == [day_col] and _newest(spark, path):
        # Dates are written year first, so their order is that of their names.
        _write(new_rows, path, partition_by, lambda part: part < f"{day_col}={start}")
    else:
        kept = read_kpi_table(spark, path, rows.schema).where(F.col(day_col) < F.lit(start))
        _write(kept.unionByName(new_rows), path, partition_by)


def append_snapshot(spark: SparkSession, path: str, snapshot: DataFrame,
                    date_col: str = "snapshot_date") -> None:
    """Add dated snapshot rows, replacing any earlier rows for those dates."""
    _write(snapshot, path, [date_col], lambda _: True)


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of a stream's micro-batch, once.

    A batch that the table has already is left out, so a stream may repeat its
    last batch after a crash. Files are split and merged by size. A partitioned
    table isn't created before it has rows.
    """
    spark = df.sparkSession
    parts = _parts(spark, path) if _newest(spark, path) else []
    own = f"write=batch{batch_id}-"
    if any(part.startswith(own) for part in parts):
        return
    name = own + uuid.uuid4().hex[:12]
    with _balanced(df, partition_by) as rows:
        rows.write.partitionBy(*partition_by).parquet(f"{path}/{name}")
    if not partition_by or any("=" in entry for entry in _names(spark, f"{path}/{name}")):
        _publish(spark, path, [*parts, name])
