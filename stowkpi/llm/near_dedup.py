"""Near duplicates by min-max hashing, confirmed on full shingle sets.

Every hash function yields two values of a document's signature, the minimum
and the maximum over its shingles, so half as many functions are evaluated as
with minima alone. Groups of values (bands) put similar documents into common
buckets; within a bucket all pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from .words import mix, shingles, slices, texts_of, word_hashes
from .work import materialise

BAND_ROWS = 5
BANDS = 28
BLOCK_ROWS = 256
BLOCK_SHINGLES = 400_000
UNIVERSE_COLUMNS = 4096

_factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, BANDS * BAND_ROWS // 2, dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)
_places = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, BAND_ROWS, dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)


def band_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(documents, BANDS) hashes of the bands of the min-max signatures.

    Documents must have a shingle each. Half of the bands hold minima and half
    maxima, so no band holds both values of one function.
    """
    starts = offsets[:-1]
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for number, factor in enumerate(_factors):
        values = (hashes * factor) >> np.uint64(32)
        band, place = divmod(number, BAND_ROWS)
        bands[:, band] += np.minimum.reduceat(values, starts) * _places[place]
        bands[:, BANDS // 2 + band] += np.maximum.reduceat(values, starts) * _places[place]
    return mix(bands + np.arange(BANDS, dtype=np.uint64))


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = shingles(*word_hashes(texts_of(part, "text")), width)
                some = np.flatnonzero(np.diff(offsets))
                sizes = np.zeros(part.num_rows, dtype=np.int64)
                content = np.zeros((part.num_rows, 2), dtype=np.int64)
                bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
                if len(some):
                    bands[some] = band_hashes(found, np.append(offsets[some], offsets[-1]))
                for row in some.tolist():
                    own = np.unique(found[offsets[row]:offsets[row + 1]])
                    sizes[row] = len(own)
                    content[row] = own.sum().view(np.int64), mix(own).sum().view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sizes), pa.array(content[:, 0]), pa.array(content[:, 1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def linked(texts: list[bytes], width: int, percent: int) -> np.ndarray:
    """For each text, the place of the first text it is connected with by links among these.

    Two texts are linked when 100 * common >= percent * united shingles.
    """
    found, offsets = shingles(*word_hashes(texts), width)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((owner, found))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=len(texts))
    # Only shingles of two or more texts add to what texts have in common.
    _, column, count = np.unique(found, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    owner = owner[shared]
    common = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, UNIVERSE_COLUMNS):
        low, high = np.searchsorted(column, (start, start + UNIVERSE_COLUMNS))
        present = np.zeros((len(texts), min(UNIVERSE_COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links &= (sizes[:, None] > 0) & (sizes[None, :] > 0)
    first = np.arange(len(texts))
    while True:
        least = np.where(links, first[None, :], len(texts)).min(axis=1, initial=len(texts))
        least = np.minimum(first, least)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, texts = None, [], []

        def links() -> tuple[list[int], list[int]]:
            first = linked(texts, width, percent).tolist() if len(texts) > 1 else []
            pairs = [(ids[row], ids[to]) for row, to in enumerate(first) if row != to]
            return [pair[0] for pair in pairs], [pair[1] for pair in pairs]

        for batch in batches:
            nodes, others = [], []
            keys = zip(*(batch.column(name).to_pylist() for name in ("bucket", "low", "high")))
            for key, row, text in zip(keys, batch.column("id").to_pylist(), batch.column("text")):
                if key != group:
                    more = links()
                    nodes += more[0]
                    others += more[1]
                    group, ids, texts = key, [], []
                ids.append(row)
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64())],
                                             names=["node", "other"])
        nodes, others = links()
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64())],
                                         names=["node", "other"])
    return confirm


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of near duplicates: one row (doc_id, n_shingles, component_id, kept) per input row.

    ``width`` words make a shingle; documents link when their sets of distinct
    shingles have a Jaccard similarity of ``percent`` / 100 or more, compared in
    whole numbers. ``component_id`` is the smallest id reachable over links;
    the document with that id is kept. Null or empty texts and texts without
    words have no shingles and stand alone. A row without an id stands alone
    and is kept. Rows that repeat an id share one result each.

    Equal sets are first reduced to one representative, so large groups of
    copies cost one row. A bucket with many or long members is cut into blocks
    and every pair of blocks is compared on its own: no group meets in one task
    and no pair of documents is written out, only links that span what belongs
    together. A pair at the threshold of 0.8 shares no bucket, and so may be
    missed, in about one case of 70,000; at 0.85 in one of ten million.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.coalesce(f"`{text}`", F.lit("")).alias("text"))
    sketches = materialise(rows.select("id", "text").mapInArrow(
        _sketch(width), "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    equal = materialise(filled.groupBy(*sets).agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")), "sets")

    # Buckets with the same members are compared once.
    members = equal.select("first", "n_shingles", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("total"), F.min("first").alias("least"),
        F.expr("bit_xor(xxhash64(first))").alias("who"), F.expr("bit_xor(xxhash64(first, 1))").alias("who_else")) \
        .where("size > 1")
    buckets = buckets.groupBy("size", "total", "least", "who", "who_else").agg(F.min("band").alias("band")) \
        .select("band", F.ceil(F.greatest(F.col("size") / BLOCK_ROWS, F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    placed = members.join(buckets, "band").select("first", "band", "blocks", own.alias("block")) \
        .select("first", "band", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")) \
        .select(F.col("first").alias("id"), F.col("band").alias("bucket"),
                F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    once = rows.join(placed.select("id").distinct(), "id", "left_semi")
    links = placed.join(once, "id").repartition("bucket", "low", "high") \
        .sortWithinPartitions("bucket", "low", "high", "id") \
        .mapInArrow(_confirm(width, percent), "node long, other long")

    groups = connected_components(links)
    named = equal.join(groups, equal["first"] == groups["node"], "left") \
        .select(*sets, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.select("id", *sets).join(named, sets, "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` without the near duplicates of documents that stay."""
    dropped = near_duplicates(docs, text, key, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, docs[key] == dropped["doc_id"], "left_anti")
