"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths). A piece goes to the open sequence that it fits best under
all three, judged by the vector of what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_tokens import WordTokens, as_bytes, encode

BLOCK_PIECES = 30_000


def best_fit(lengths: np.ndarray, tokens: int, documents: int | None = None, attention: int | None = None,
             weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; the longest pieces are placed first.

    Capacities that are None follow from ``tokens``: as many documents, and the
    cost of one piece that fills the sequence. They still count in the choice. With ``rule="norm"`` a piece goes where
    the weighted norm of the capacities left over, as shares of the whole, is
    smallest; with ``"dot"`` where the weighted dot product of its demand and
    the capacities left is largest. Equal choices go to the oldest sequence. No
    piece may be longer than ``tokens`` or cost more than ``attention``.
    """
    whole = np.array([tokens, documents or tokens, attention or tokens * tokens], dtype=np.float64)
    weight = np.array(weights, dtype=np.float64)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((1024, 3))
    name = np.empty(1024, np.int64)
    open_count = made = 0
    shortest = lengths.min(initial=tokens)
    for piece in order.tolist():
        length = float(lengths[piece])
        need = np.array([length, 1.0, length * length])
        if (need > whole).any():
            raise ValueError(f"a piece of {length:.0f} tokens exceeds a sequence's capacity")
        rest = left[:open_count] - need
        fits = np.flatnonzero((rest[:, 0] >= 0) & (rest[:, 1] >= 0) & (rest[:, 2] >= 0))
        if len(fits):
            if rule == "norm":
                score = ((rest[fits] / whole) ** 2) @ weight
            else:
                score = -(left[fits] / whole) @ (weight * need / whole)
            at = int(fits[np.argmin(score)])
        else:
            if open_count == len(left):
                left, name = np.concatenate((left, np.empty_like(left))), np.concatenate((name, np.empty_like(name)))
            at, open_count = open_count, open_count + 1
            left[at], name[at] = whole, made
            made += 1
        sequence[piece], offset[piece] = name[at], tokens - int(left[at, 0])
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] < 1:
            # Nothing fits any more: close it, and keep the others in order of age.
            left[at:open_count - 1] = left[at + 1:open_count]
            name[at:open_count - 1] = name[at + 1:open_count]
            open_count -= 1
    return sequence, offset


def tokenised_pieces(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id",
                     tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's ids followed by ``end_id``.

    Documents of more than ``tokens`` ids are cut; only the last piece may be
    shorter. The checksum is of the ids as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTokens(shared.value, as_bytes)
        for batch in batches:
            rows, numbers, lengths, checksums = [], [], [], []
            for row, ids in enumerate(encode(table, batch.column(1))):
                ids += end
                for number, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    rows.append(row)
                    numbers.append(number)
                    lengths.append(len(part) // 4)
                    checksums.append(zlib.crc32(part))
            piece = np.array(numbers, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * tokens),
                 pa.array(lengths, pa.int64()), pa.array(checksums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    own = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return own.mapInArrow(cut, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, tokens: int = 4096, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm") -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with their sequence_id and offset.

    Pieces are dealt out by hash and packed in blocks of at most BLOCK_PIECES, so
    a task needs the same memory for any input; each block leaves at most a few
    sequences part empty. Blocks depend on the pieces alone, so a repeated task
    packs them the same way. Repeated ids and null ids are packed like others.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        held, rows = [], 0

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal first
            lengths = table.column("length").to_numpy()
            sequence, offset = best_fit(lengths, tokens, documents, attention, weights, rule)
            out = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += int(sequence.max(initial=-1)) + 1
            return out.combine_chunks().to_batches()[0]

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            while rows >= BLOCK_PIECES:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, BLOCK_PIECES))
                held, rows = table.slice(BLOCK_PIECES).to_batches(), rows - BLOCK_PIECES
        if rows:
            yield block(pa.Table.from_batches(held))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return pieces.repartition(F.xxhash64("doc_id", "piece")) \
        .sortWithinPartitions(F.xxhash64("piece", "doc_id"), "doc_id", "piece", "length") \
        .mapInArrow(packed, f"{schema}, sequence_id long, offset long")
