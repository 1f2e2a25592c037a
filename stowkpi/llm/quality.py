"""Text quality by a factorisation machine.

The features of a document are the shares of its hashed words, statistics of its
structure, and any numeric metadata columns. Besides a weight for each feature,
the model has a low-rank term for each pair of features; by the sum-of-squares
identity all pairs together cost no more than the features themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .words import slices, texts_of, word_hashes

WORD_BITS = 10
RANK = 8
SAMPLE_ROWS = 8_000
EPOCHS = 30

#: Kinds of bytes whose shares are features: each ASCII sign that is no letter or digit has its own.
_SIGNS = [code for code in range(33, 127) if not chr(code).isalnum()]
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[_SIGNS] = np.arange(1, len(_SIGNS) + 1)
for _place, _range in enumerate((range(48, 58), range(65, 91), range(97, 123), (32,), (10, 13), range(128, 256))):
    _KINDS[list(_range)] = len(_SIGNS) + 1 + _place
N_KINDS = len(_SIGNS) + 7
N_STRUCTURE = N_KINDS + 4


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: root shares of hashed words, then structure statistics, all about 0 to 1."""
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    bucket = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    words = np.bincount((owner << WORD_BITS) + bucket, minlength=len(texts) << WORD_BITS).reshape(len(texts), -1)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    kinds = np.bincount(np.repeat(np.arange(len(texts)) * N_KINDS, sizes) + _KINDS[data],
                        minlength=len(texts) * N_KINDS).reshape(len(texts), -1)
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][fresh], minlength=len(texts))
    lines = [text.split(b"\n") for text in texts]
    some, long = np.maximum(counts, 1), np.maximum(sizes, 1)
    return np.hstack((
        np.sqrt(words / some[:, None]), np.sqrt(kinds / long[:, None]),
        np.stack((distinct / some, np.array([len(set(own)) / len(own) for own in lines]),
                  np.log1p(sizes) / 12, np.minimum(long / some / 20, 2)), axis=1))).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Bias, linear part and all pairs: half of (sum of v x) squared less the sum of (v x) squared."""
        together = rows @ self.factors
        return self.bias + rows @ self.linear + 0.5 * ((together ** 2).sum(axis=1) - (rows ** 2 @ self.factors ** 2).sum(axis=1))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> FactorisationMachine:
    """Minimise the logistic loss with Adam steps over shuffled batches.

    With one class only, or no rows, the model scores the share of label 1
    (0.5 without rows).
    """
    random = np.random.default_rng(seed)
    width = rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    values = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(width, np.float32),
              random.normal(0, 0.02, (width, RANK)).astype(np.float32)]
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(float(values[0][0]), values[1], 0 * values[2])
    first, second, step = [0 * v for v in values], [0 * v for v in values], 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), 128):
            own = order[start:start + 128]
            x, y = rows[own], labels[own]
            model = FactorisationMachine(float(values[0][0]), values[1], values[2])
            error = (model.score(x) - y).astype(np.float32) / len(own)
            slopes = [np.array([error.sum()]), x.T @ error + 1e-5 * values[1],
                      x.T @ (error[:, None] * (x @ values[2])) - values[2] * ((x ** 2).T @ error)[:, None] + 1e-5 * values[2]]
            step += 1
            rate = 0.02 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for value, slope, mean, square in zip(values, slopes, first, second):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * mean / (np.sqrt(square) + 1e-7)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def _metadata(columns: list[pa.Array]) -> np.ndarray:
    return np.stack([np.nan_to_num(column.cast(pa.float64()).to_numpy(zero_copy_only=False)) for column in columns], axis=1)


class QualityClassifier:
    """A trained model as a column function."""

    def __init__(self, model: FactorisationMachine, metadata: tuple[str, ...] = ()):
        self.model, self.metadata = model, metadata

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
              metadata: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> QualityClassifier:
        """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

        The bound keeps the training rows small enough for one machine, whatever
        the size of the corpus. Labels other than 0 and 1, null ids and labelled
        ids without a document are left out; a repeated label counts once.
        ``metadata`` names numeric columns, scaled to about 0 to 1, that join the
        features; null counts as 0.
        """
        chosen = labels.where(F.col(f"`{label}`").isin(0, 1) & F.col(f"`{key}`").isNotNull()) \
            .groupBy(F.col(f"`{key}`").alias("id")).agg(F.max(f"`{label}`").cast("int").alias("label")) \
            .orderBy(F.xxhash64("id"), "id").limit(sample_rows)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found = features(texts_of(part, "text")).astype(np.float16)
                    yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found], pa.binary()), part.column("label"),
                                                      *part.columns[2:]], names=["row", "label", *metadata])

        own = docs.select(F.col(f"`{key}`").alias("own_id"), F.col(f"`{text}`").alias("own_text"),
                          *[F.col(f"`{name}`").cast("double").alias(f"own_{place}") for place, name in enumerate(metadata)])
        picked = own.join(F.broadcast(chosen), F.col("own_id") == F.col("id")).select(
            F.col("own_text").alias("text"), "label", *[F.col(f"own_{place}").alias(name) for place, name in enumerate(metadata)])
        schema = "row binary, label int" + "".join(f", `{name}` double" for name in metadata)
        table = picked.mapInArrow(rows, schema).toArrow()
        found = np.frombuffer(b"".join(table.column("row").to_pylist()), np.float16).astype(np.float32)
        found = found.reshape(table.num_rows, (1 << WORD_BITS) + N_STRUCTURE)
        if metadata:
            found = np.hstack((found, _metadata([table.column(name).combine_chunks() for name in metadata]).astype(np.float32)))
        # The order of collected rows varies from run to run; the model must not.
        order = np.lexsort((found @ np.arange(1, found.shape[1] + 1, dtype=np.float32), table.column("label").to_numpy()))
        return cls(fit(found[order], table.column("label").to_numpy()[order].astype(np.float32)), metadata)

    def score(self, text: Column, *metadata: Column) -> Column:
        """How likely a text's label is 1 (0 to 1). Null counts as empty, which is scored like any other."""
        model = self.model
        if len(metadata) != len(self.metadata):
            raise ValueError(f"the model needs these metadata columns: {self.metadata}")

        @arrow_udf("double")
        def scored(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for texts, _, *more in columns:
                scores, done = [np.empty(0)], 0
                for part in slices(pa.record_batch([texts], names=["text"]), "text"):
                    found = features(texts_of(part, "text"))
                    if more:
                        own = [column.slice(done, part.num_rows) for column in more]
                        found = np.hstack((found, _metadata(own).astype(np.float32)))
                    scores.append(model.score(found).astype(np.float64))
                    done += part.num_rows
                yield pa.array(np.concatenate(scores))
        return scored(text, F.lit(0), *metadata) if metadata else scored(text, F.lit(0))
