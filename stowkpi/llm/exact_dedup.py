"""Exact duplicates by content sort.

Sampled splitters range-partition the normalised texts, an external sort places
equal texts next to each other, and comparing neighbours in full finds the runs
of equal texts. Only DataFrame functions run; no text passes through Python.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import shuffle_partitions

PREFIX_CHARS = 32
SAMPLES_PER_PARTITION = 200
HEAVY_SAMPLES = 50


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Without other letters, lower() does the same several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def mark_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "min") -> DataFrame:
    """One row per input row: ``doc`` (the whole row) and what became of it.

    ``keep_id`` is the smallest (or, with ``keep="max"``, largest) key among the
    rows of equal text, ``group_size`` their number, ``kept`` marks the one that
    stays, ``text_sha256`` is the digest of the normalised text. Null texts equal
    empty ones. Null keys lose to any other. Of repeated rows with the winning
    key, exactly one stays.

    Texts that hold a large share of the rows would overfill one range. They
    show in the sample of the splitters; their rows are spread by key over all
    ranges, and their totals come from a grouped aggregate that combines before
    its shuffle. There are at most a few such texts per partition, whatever the
    size of the table, so these totals are small enough to broadcast.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be min or max, not {keep!r}")
    best = F.min if keep == "min" else F.max
    parts = shuffle_partitions(docs)
    rows = docs.select(F.struct("*").alias("doc"))
    key_col, raw = F.col(f"doc.`{key}`"), F.col(f"doc.`{text}`")

    share = min(1.0, SAMPLES_PER_PARTITION * parts / max(1, docs.count()))
    heavy = rows.sample(share, seed=11).groupBy(F.xxhash64(ascii_lower(raw)).alias("content")) \
        .count().where(F.col("count") >= HEAVY_SAMPLES).select("content")
    totals = rows.withColumn("normal", ascii_lower(raw)).withColumn("content", F.xxhash64("normal")) \
        .join(F.broadcast(heavy), "content", "left_semi") \
        .groupBy("content", F.coalesce(F.sha2("normal", 256), F.lit("")).alias("digest")) \
        .agg(best(key_col).alias("heavy_id"), F.count("*").alias("heavy_size"))

    normal = ascii_lower(raw)
    keyed = rows.select("doc", F.left(normal, F.lit(PREFIX_CHARS)).alias("prefix"), F.xxhash64(normal).alias("content"))
    spread = keyed.join(F.broadcast(heavy.withColumnRenamed("content", "heavy")), F.col("content") == F.col("heavy"), "left") \
        .select("doc", "prefix", "content",
                F.when(F.col("heavy").isNotNull(), F.pmod(F.xxhash64(key_col), F.lit(4 * parts))).otherwise(0).alias("slice"))
    ranged = spread.repartitionByRange("prefix", "content", "slice").withColumn("normal", ascii_lower(raw))

    run = Window.partitionBy("prefix", "content", "slice", "normal")
    order = key_col.asc_nulls_last() if keep == "min" else key_col.desc_nulls_last()
    marked = ranged.select(
        "doc", "content", F.sha2("normal", 256).alias("text_sha256"),
        F.row_number().over(run.orderBy(order)).alias("place"),
        best(key_col).over(run).alias("run_id"), F.count("*").over(run).alias("run_size"))
    found = marked.join(F.broadcast(totals.withColumnRenamed("content", "heavy")),
                        (F.col("content") == F.col("heavy")) & (F.col("text_sha256") == F.col("digest")), "left")
    keep_id = F.when(F.col("heavy_size").isNull(), F.col("run_id")).otherwise(F.col("heavy_id"))
    return found.select(
        "doc", keep_id.alias("keep_id"), F.coalesce("heavy_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("run_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "min") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    return mark_duplicates(docs, text, key, keep).where("kept").select("doc.*")
