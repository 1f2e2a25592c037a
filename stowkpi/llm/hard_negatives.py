"""Hard negatives: rows of other labels that score nearly as well as a positive.

Scores are inner products. Rows are compared column by column, the way BOND scans
them: each anchor reads the dimensions in the order of its own magnitudes, largest
first. What the unread dimensions can still add lies between two sums of their
minima and maxima. These bounds drop rows that can't get into any result, until
few enough are left to finish their scores exactly.

All rows are split into parts and the anchors into shares; each pair of a part and
a share is one group of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_positions
from .work import materialise, shuffle_partitions

STEP = 8
MOST_ROWS = 1 << 16
LEAST_ROWS = 1 << 11


def scan(columns: np.ndarray, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (places, scores) that hold the best ``k`` of ``wanted`` in every window, perhaps with some others.

    ``columns`` has a row per dimension. A window holds the scores from ``low`` to
    ``high``. Ties at the end of a window's best are all kept.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ranges = np.sort(np.stack((columns.min(axis=1), columns.max(axis=1))) * anchor, axis=0)[:, order]
    # What the dimensions from a place in the order on can add: at least, at most.
    rest = np.concatenate((np.cumsum(ranges[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))), axis=1)
    rows = np.flatnonzero(wanted)
    scores = np.zeros(len(rows))
    for start in range(0, len(order), STEP):
        own = order[start:start + STEP]
        scores += anchor[own] @ columns[own][:, rows]
        least, most = scores + rest[0, min(start + STEP, len(order))], scores + rest[1, min(start + STEP, len(order))]
        alive = np.zeros(len(rows), dtype=bool)
        for bottom, top in zip(low, high):
            certain = least[(least >= bottom) & (most <= top)]
            if len(certain) > k:
                bottom = max(bottom, np.partition(certain, -k)[-k])
            alive |= (most >= bottom) & (least <= top)
        if not alive.all():
            rows, scores = rows[alive], scores[alive]
    return rows, scores


def _matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """One column per vector, components rounded down to multiples of 1 / scale and given as whole numbers."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat.reshape(len(vectors), -1) * scale).T


def _best(rows: pa.Table, anchors: pa.Table, scale: float, k: int, same_label: bool) -> pa.Table:
    """Per anchor and window, the best ``k`` rows of a part that have the anchor's label, or another."""
    found: list[list[np.ndarray]] = [[], [], [], []]
    if rows.num_rows and anchors.num_rows:
        columns = np.ascontiguousarray(_matrix(rows.column("vector"), scale))
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        queries = _matrix(anchors.column("query"), scale).T
        bounds = [np.array(anchors.column(name).to_pylist(), dtype=np.float64) for name in ("low", "high")]
        for place, (own, label) in enumerate(zip(anchors.column("anchor").to_pylist(), anchors.column("own_label").to_pylist())):
            wanted = (labels == label) & (ids != own) if same_label else labels != label
            low, high = bounds[0][place], bounds[1][place]
            at, scores = scan(columns, queries[place], wanted, low, high, k)
            for window, (bottom, top) in enumerate(zip(low, high)):
                within = np.flatnonzero((scores >= bottom) & (scores <= top))
                within = within[np.lexsort((ids[at[within]], -scores[within]))[:k]]
                for column, values in zip(found, (np.full(len(within), own), np.full(len(within), window), ids[at[within]], scores[within])):
                    column.append(values)
    arrays = [pa.array(np.concatenate([np.zeros(0), *column]).astype(np.int64) if column else np.zeros(0, np.int64)) for column in found]
    return pa.table(dict(zip(("anchor_id", "window", "found_id", "score"), arrays)))


def _finite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only vectors whose components are all there and finite."""
    for batch in batches:
        vectors = batch.column("vector")
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        lengths = np.diff(vectors.offsets.to_numpy())
        odd = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=~np.isfinite(flat), minlength=len(lengths))
        yield batch.filter(pa.array((odd == 0) & (lengths > 0)))


def _search(rows: DataFrame, anchors: DataFrame, first: str, last: str, scale: float, k: int, same_label: bool) -> DataFrame:
    """Best rows per anchor and window over the parts from ``first`` to ``last``, ranked from 1."""
    shares = max(1, -(-anchors.count() // MOST_ROWS))
    sent = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("query"), "low", "high", F.explode(F.sequence(first, last)).alias("to"),
                          F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("for"))
    spread = rows.select("id", "label", "vector", "part", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    found = spread.groupBy("part", "share").cogroup(sent.groupBy("to", "for")).applyInArrow(
        partial(_best, scale=scale, k=k, same_label=same_label), "anchor_id long, window long, found_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: str, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, low: float = 0.3, high: float = 0.9, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a bit lower.

    Anchors are the rows that meet the SQL condition ``anchors``. Components are
    rounded down to multiples of 1 / ``scale``, so scores are whole numbers. An
    anchor's positives are its ``positives`` best other rows of the same label;
    the negatives of one are the best ``negatives`` rows of other labels whose
    score is ``low`` to ``high`` times the positive's. Equal scores are ordered by
    id. With fewer rows than that, all are returned.

    Rows take no part if their id, label or vector is null or empty, or a component
    is null or not finite. Vectors must have one length. Rows that repeat an id count
    one by one as positives and negatives, but an anchor's id is searched for once, with
    its smallest label and vector. Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    given = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                        F.col(f"`{vector}`").alias("vector"), F.expr(anchors).alias("is_anchor")) \
        .where("id is not null and label is not null and vector is not null")
    usable = given.mapInArrow(_finite, given.schema)
    # In the order of labels, most parts hold one label, and a label's rows lie in few parts.
    placed = global_positions(usable, [F.col("label"), F.col("id")], "place")
    total = placed.count()
    parts = max(1, -(-total // MOST_ROWS), min(shuffle_partitions(rows), total // LEAST_ROWS))
    dealt = materialise(placed.select("id", "label", "vector", "is_anchor", F.expr(f"int((place - 1) * {parts} div {max(total, 1)})").alias("part")), "vectors")
    own = dealt.groupBy("label").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    anchored = dealt.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")

    everything = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    queries = anchored.join(own, "label").withColumns(dict(zip(("low", "high"), everything)))
    positive = materialise(_search(dealt, queries, "first", "last", scale, positives, same_label=True)
                           .select("anchor_id", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Bounds of whole scores; a negative positive has none.
    percent_low, percent_high = round(100 * low), round(100 * high)
    windows = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.ceil(F.col("positive_score") * percent_low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * percent_high / 100).cast("double").alias("high")))).alias("windows"))
    queries = anchored.join(windows, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"),
        F.lit(0).alias("first"), F.lit(parts - 1).alias("last"))
    negative = _search(dealt, queries, "first", "last", scale, negatives, same_label=False) \
        .select("anchor_id", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positive.join(negative, ["anchor_id", "place"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
