"""Toxicity by weak supervision.

Many voters look at a text: word lists by theme, lists mined from labelled texts,
patterns, and whoever labelled it. None is trusted. A generative model estimates
how often each fires on toxic and on other texts, and how far voters repeat each
other, and so turns the votes into posterior labels. A linear classifier learns
these from the words of the texts, and then scores the corpus by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .words import bare_word_hashes, slices, texts_of, word_hashes
from .work import materialise

SAMPLE_ROWS = 8_000
MOST_WORDS = 2_000
MINED_LISTS = 4
#: How surely a word must go with a label to count: the likelihood ratio statistic.
LEAST_EVIDENCE = 22.0

LEXICONS = {
    "wits": "idiot idiots moron morons stupid dumb imbecile dimwit brainless fool fools",
    "worth": "worthless loser losers useless trash garbage scum vermin lowlife",
    "disgust": "disgusting pathetic repulsive revolting vile filthy",
    "mockery": "clown clowns laughable freak weirdo crybaby",
    "German": "dummkopf trottel vollidiot abschaum versager widerlich wertlos",
    "French": "idiote crétin abruti débile ordure minable dégoûtant",
    "Spanish": "idiota imbécil estúpido basura inútil asqueroso payaso",
}
_INSULTS = "|".join(sorted({word for words in LEXICONS.values() for word in words.split()}))
PATTERNS = {
    "addressed": rf"\b(?:you|your|du|ihr|tu|vous|eres)\b[^.!?\n]{{0,40}}\b(?:{_INSULTS})\b",
    "stressed": rf"\b(?:{_INSULTS})\b ?(?:!|\?!)",
    "repeated": rf"\b({_INSULTS})\b.{{0,200}}\b\1\b",
    "shouted": r"(?:\b[A-ZÀ-Þ]{3,}\b\W+){4}",
}


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row's hidden label is 1, from a 0/1 column per voter.

    Starts from the beliefs ``start`` and alternates between the voters' rates
    under either label and the beliefs. Voters that agree beyond what the label
    explains say the same thing twice: a voter's say is divided by its total
    correlation with all voters, itself included.
    """
    belief = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        rates = [(votes.T @ own + 0.5) / (own.sum() + 1) for own in (belief, 1 - belief)]
        rest = votes - belief[:, None] * rates[0] - (1 - belief)[:, None] * rates[1]
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        together = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        np.fill_diagonal(together, 1)
        say = 1 / np.where(together > 0.1, together, 0).sum(axis=0)
        share = (belief.sum() + 1) / (len(belief) + 2)
        odds = np.log(share / (1 - share)) + votes @ (say * np.log(rates[0] / rates[1])) \
            + (1 - votes) @ (say * np.log((1 - rates[0]) / (1 - rates[1])))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(rows: np.ndarray, beliefs: np.ndarray, steps: int = 400, penalty: float = 3e-4) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the logistic loss against ``beliefs``, by accelerated gradient steps."""
    rows = np.hstack((np.ones((len(rows), 1)), rows)).astype(np.float64)
    weights = ahead = np.zeros(rows.shape[1])
    rate = 4 / max(np.linalg.norm(rows.T @ rows / len(rows), 2), 1e-9)
    for step in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - beliefs) / len(rows) + penalty * np.append(0, ahead[1:])
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return float(weights[0]), weights[1:]


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without signs around them, and the text that each belongs to."""
    offsets = word_hashes(texts)[1]
    return bare_word_hashes(texts), np.repeat(np.arange(len(texts)), np.diff(offsets))


def _list_hashes(words: str) -> np.ndarray:
    return np.unique(bare_word_hashes([words.encode()]))


class WordFeatures:
    """Whether a text has each known word, and any word of each list."""

    def __init__(self, words: np.ndarray, lists: list[np.ndarray]):
        self.words = np.unique(np.concatenate((words, *lists)))
        self.columns = len(self.words) + len(lists)
        self.in_list = np.stack([np.isin(self.words, own) for own in lists], axis=1)

    def rows(self, texts: list[bytes]) -> np.ndarray:
        found, owner = _hashes(texts)
        place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        known = self.words[place] == found
        has = np.zeros((len(texts), len(self.words)), dtype=np.float32)
        has[owner[known], place[known]] = 1
        return np.hstack((has, has @ self.in_list > 0)).astype(np.float32)


def _word_evidence(sample: DataFrame) -> list[np.ndarray]:
    """Words that mostly stand in texts of label 1, and other telling words, surest first: at most MOST_WORDS in all."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owner = _hashes(texts_of(part, "text"))
                both = np.unique(np.stack((owner.astype(np.uint64), found), axis=1), axis=0)
                labels = part.column("label").to_numpy()[both[:, 0].astype(np.int64)]
                yield pa.record_batch([pa.array(both[:, 1].astype(np.int64)), pa.array(labels)], names=["word", "label"])

    total = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    if not 0 < total["ones"] < total["n"]:
        return [np.zeros(0, np.uint64)] * 2
    share = F.lit(total["ones"] / total["n"])
    one, n = F.col("ones"), F.col("n")

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, 2 * count * F.log(count / (n * expected))).otherwise(0.0)
    counted = sample.mapInArrow(words, "word long, label int").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    sure = counted.withColumn("evidence", part(one, share) + part(n - one, 1 - share)).where(F.col("evidence") >= LEAST_EVIDENCE) \
        .withColumn("toxic", 2 * one > n).orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).toPandas()
    return [sure["word"][sure["toxic"] == side].to_numpy(dtype=np.int64).astype(np.uint64) for side in (True, False)]


class ToxicityClassifier:
    """A trained model as a column function."""

    def __init__(self, features: WordFeatures, bias: float, weights: np.ndarray):
        self.features, self.bias, self.weights = features, bias, weights

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
              sample_rows: int = SAMPLE_ROWS) -> ToxicityClassifier:
        """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

        Labels other than 0 and 1, null ids, and labelled ids without a document
        are left out. A repeated label counts once, and so does a repeated text,
        with its highest label. Without labelled documents, or with one label only,
        word lists and patterns alone decide.
        """
        chosen = labels.where(F.col(f"`{label}`").isin(0, 1) & F.col(f"`{key}`").isNotNull()) \
            .groupBy(F.col(f"`{key}`").alias("labelled_id")).agg(F.max(f"`{label}`").cast("int").alias("label")) \
            .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_rows)
        texts = docs.select(F.col(f"`{key}`").alias("own_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
        sample = materialise(texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled_id"))
                             .groupBy("text").agg(F.max("label").alias("label")), "toxicity-sample")
        toxic, others = _word_evidence(sample)
        lists = [_list_hashes(words) for words in LEXICONS.values()]
        features = WordFeatures(np.concatenate((toxic, others)), [*lists, toxic])
        mined = [np.isin(features.words, toxic[place::MINED_LISTS]) for place in range(MINED_LISTS)]
        patterns = [re.compile(pattern, re.DOTALL if name == "shouted" else re.DOTALL | re.IGNORECASE) for name, pattern in PATTERNS.items()]

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    own = texts_of(part, "text")
                    found = features.rows(own)
                    votes = np.stack([*[found[:, :len(features.words)] @ words > 0 for words in mined],
                                      *[[bool(pattern.search(one.decode())) for one in own] for pattern in patterns]], axis=1)
                    packed = np.packbits(np.hstack((found > 0, votes)), axis=1)
                    yield pa.record_batch([pa.array([row.tobytes() for row in packed], pa.binary()), part.column("label")], names=["bits", "label"])

        table = sample.mapInArrow(rows, "bits binary, label int").toArrow()
        bits = np.frombuffer(b"".join(sorted(bytes([one]) + own for own, one in zip(*(table.column(n).to_pylist() for n in ("bits", "label"))))), np.uint8)
        width = features.columns + MINED_LISTS + len(patterns)
        bits = bits.reshape(table.num_rows, 1 + -(-width // 8))
        known, found = bits[:, 0].astype(float), np.unpackbits(bits[:, 1:], axis=1)[:, :width].astype(float)
        votes = np.hstack((found[:, len(features.words):], known[:, None]))
        listed = votes[:, :len(lists) + 1].any(axis=1)
        beliefs = posterior_labels(votes, 0.5 * known + 0.5 * listed) if len(votes) else np.zeros(0)
        # Each listed word alone makes a toxic text, and no word a harmless one: else words that no labelled text has would count nothing.
        listed_words = np.flatnonzero(features.in_list[:, :len(lists)].any(axis=1))
        examples = np.hstack((np.eye(len(features.words))[listed_words], features.in_list[listed_words]))
        bias, weights = fit_linear(np.vstack((found[:, :features.columns], examples, np.zeros_like(examples))),
                                   np.concatenate((beliefs, np.ones(len(examples)), np.zeros(len(examples)))))
        return cls(features, bias, weights)

    def score(self, text: Column) -> Column:
        """How likely a text is toxic (0 to 1). Null counts as empty, which is scored like any other."""
        features, bias, weights = self.features, self.bias, self.weights

        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                margins = [np.zeros(0)]
                for part in slices(pa.record_batch([batch], names=["text"]), "text"):
                    margins.append(bias + features.rows(texts_of(part, "text")) @ weights)
                yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30))))
        return arrow_udf(scored, "double")(text)
