"""Alignment of the tokens that two tokenizers make of the same texts.

Both token streams cover the same bytes, so they are aligned by the byte offsets
at which tokens end. Where both end, a group closes. Most groups are one token
to one token: while that holds, the two lists of ends are equal at a constant
shift, and whole stretches are skipped by comparing ever longer slices. Only
irregular groups are walked token by token.

Neither tokenizer joins what stands on the two sides of a single space, so words
are tokenised and aligned once per block of documents. A block also counts how
often it links each pair of ids; Spark adds these counts up over the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .word_tokens import BYTE_SIGNS, PRINTABLE
from .words import slices
from .work import materialise

#: Text bytes of the documents that share a table of words.
BLOCK_BYTES = 8 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
SPACE_MARK = "▁"

#: How byte-level tokenizers cut texts before they merge bytes.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
_SIGN_BYTES = {sign: byte for byte, sign in BYTE_SIGNS.items()} | {byte: byte for byte in PRINTABLE}


class Vocabulary:
    """Bytes and written ids of all entries."""

    def __init__(self, entries: list[bytes], sign: str):
        self.bytes = entries
        self.lengths = np.array([len(entry) for entry in entries])
        #: Each id as it stands within a group's ids, and as the last of them.
        self.written = np.array([f"{i}{after}" for after in ("," + sign) for i in range(len(entries))], dtype=object)


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer from its JSON definition. Words get a space in front."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        self.general = Tokenizer.from_str(definition)
        self.general.encode_special_tokens = True
        self.general.no_truncation()
        self.general.no_padding()
        entries = {i: bytes(_SIGN_BYTES.get(ord(sign), 0) for sign in entry)
                   for entry, i in self.general.get_vocab(with_added_tokens=True).items()}
        super().__init__([entries.get(i, b"") for i in range(max(entries) + 1)], "|")
        ranks = {entry: i for entry, i in sorted((own, i) for i, own in entries.items())}
        self.plain = tiktoken.Encoding("plain", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids per word. Words with white space inside take the general way, which is slower but knows no limit to it."""
        encode = self.plain.encode_ordinary
        return [encode(" " + word) if [word] == word.split() else self.general.encode(" " + word, add_special_tokens=False).ids
                for word in words]


class PieceVocabulary(Vocabulary):
    """A sentence-piece tokenizer from its model file's content. It puts a space in front of words itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("this tokenizer has pieces that span a space, so words can't be tokenised apart")
        super().__init__([bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                          for i, piece in enumerate(pieces)], ";")

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


@lru_cache(maxsize=1)
def _vocabularies(definition: str, model: bytes) -> tuple[ByteLevelVocabulary, PieceVocabulary]:
    return ByteLevelVocabulary(definition), PieceVocabulary(model)


def irregular_groups(ends_a: list[int], ends_b: list[int]) -> np.ndarray:
    """(first A, end A, first B, end B) of every group that isn't one token to one token.

    Both lists rise and have the same last value.
    """
    groups, a, b, step = [], 0, 0, 1
    while a < len(ends_a):
        if ends_a[a:a + step] == ends_b[b:b + step]:
            a, b, step = a + step, b + step, 2 * step
        elif step > 1:
            step //= 2
        else:
            first_a, first_b = a, b
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            a, b = a + 1, b + 1
            groups.append((first_a, a, first_b, b))
    return np.array(groups, dtype=np.int64).reshape(-1, 4)


def _closing(count: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which tokens are the last of their group, given the range of each irregular group."""
    within = np.zeros(count + 1, dtype=np.int64)
    within[first] += 1
    within[end - 1] -= 1
    return np.cumsum(within[:-1]) == 0


class BlockTable:
    """The words of a block of documents, each tokenised and aligned when first met."""

    def __init__(self, first: ByteLevelVocabulary, second: PieceVocabulary):
        self.sides = first, second
        self.numbers: dict[str, int] = {}
        self.loose: set[str] = set()  # words that a space was cut from although it had white space beside it
        self.groups: list[str | None] = []  # None: the tokens' bytes aren't those of the word
        self.sizes: list[np.ndarray] = []
        self.links: list[np.ndarray] = []
        self.used: list[np.ndarray] = []

    def add(self, words: list[str]) -> None:
        found = [side.encode(words) for side in self.sides]
        bounds = [np.cumsum([len(own) for own in ids]) for ids in found]
        tokens = [np.fromiter(chain.from_iterable(ids), np.int64, int(end[-1])) for ids, end in zip(found, bounds)]
        text = "".join([" " + word for word in words]).encode()
        faithful = [b"".join(map(side.bytes.__getitem__, own.tolist())) == text for side, own in zip(self.sides, tokens)]
        if all(faithful):
            sizes, groups = self._align(tokens, bounds)
        elif len(words) > 1:
            for part in (words[:len(words) // 2], words[len(words) // 2:]):
                self.add(part)
            return
        else:
            sizes, groups = np.zeros((1, 4), dtype=np.int64), [None]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.sizes.append(sizes.astype(np.int32))
        self.groups += groups

    def _align(self, tokens: list[np.ndarray], bounds: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """Counts per word (A tokens, B tokens, groups, links) and its groups as text; keeps the links."""
        ends = [np.cumsum(side.lengths[own]) for side, own in zip(self.sides, tokens)]
        odd = irregular_groups(ends[0].tolist(), ends[1].tolist())
        last = [_closing(len(own), odd[:, 2 * side], odd[:, 2 * side + 1]) for side, own in enumerate(tokens)]
        closed = [np.flatnonzero(own) for own in last]
        group = [np.cumsum(own) - own for own in last]
        group_bounds = group[0][bounds[0] - 1] + 1

        # Every stretch between two ends, of whichever side, lies in one token of each side: a link.
        new = np.ones(len(ends[1]), dtype=bool)
        new[closed[1]] = False
        cuts = np.sort(np.concatenate((ends[0], ends[1][new])), kind="stable")
        linked = [np.searchsorted(own, cuts) for own in ends]
        self.links.append(tokens[0][linked[0]] << 32 | tokens[1][linked[1]])
        link_bounds = np.searchsorted(cuts, ends[0][bounds[0] - 1]) + 1

        # A group is written as its A ids, a bar and its B ids.
        texts = np.empty(len(tokens[0]) + len(tokens[1]), dtype=object)
        texts[np.arange(len(tokens[0])) + np.concatenate(([0], closed[1] + 1))[group[0]]] = \
            self.sides[0].written[tokens[0] + len(self.sides[0].bytes) * last[0]]
        texts[np.arange(len(tokens[1])) + closed[0][group[1]] + 1] = self.sides[1].written[tokens[1] + len(self.sides[1].bytes) * last[1]]
        texts = texts.tolist()
        text_bounds = [0, *(bounds[0] + bounds[1]).tolist()]
        counts = [np.diff(own, prepend=0) for own in (*bounds, group_bounds, link_bounds)]
        return np.stack(counts, axis=1), ["".join(texts[start:end])[:-1] for start, end in zip(text_bounds, text_bounds[1:])]

    def read(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Groups and word numbers per text. Neither, if some tokens' bytes aren't those of the text."""
        split = [text.split(" ") if text else [] for text in texts]
        self.loose.update([word for word in set().union(*split) if not word or word[0].isspace() or word[-1].isspace()])
        if self.loose:
            # A space next to other white space may share a token with it; only spaces between other signs are safe cuts.
            split = [words if self.loose.isdisjoint(words) else _WORD_BORDER.split(text) for text, words in zip(texts, split)]
        new = [word for word in set().union(*split) if word not in self.numbers]
        if new:
            self.add(new)
        for words in split:
            numbers = list(map(self.numbers.__getitem__, words))
            groups = list(map(self.groups.__getitem__, numbers))
            if None in groups:
                numbers, groups = [], []
            self.used.append(np.array(numbers, dtype=np.uint32))
            yield ";".join(groups), self.used[-1]

    def summary(self) -> dict:
        """What the block adds to the corpus-wide counts, and what it takes to apply them to its documents."""
        sizes = np.concatenate([np.zeros((0, 4), np.int32), *self.sizes])
        times = np.bincount(np.concatenate([np.zeros(0, np.uint32), *self.used]), minlength=len(sizes))
        pairs, place = np.unique(np.concatenate([np.zeros(0, np.int64), *self.links]), return_inverse=True)
        counts = np.bincount(place, weights=np.repeat(times, sizes[:, 3]), minlength=len(pairs)).astype(np.int64)
        return {"sizes": sizes.tobytes(), "links": place.astype(np.uint32).tobytes(), "pairs": pairs, "counts": counts}


def _blocks(batches: Iterator[pa.RecordBatch], tokenizers, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row per document and, after those of a block, a row with the block's summary."""
    vocabularies = _vocabularies(*tokenizers.value)
    block, held, table = TaskContext.get().partitionId() << 32, 0, BlockTable(*vocabularies)

    def batch(rows: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[own.name], own.type) if own.name in columns else pa.nulls(rows, own.type)
                                for own in schema], schema=schema)

    def summary() -> pa.RecordBatch:
        return batch(1, block=[block], **{name: [value] for name, value in table.summary().items()})

    for texts in batches:
        for part in slices(texts, "text"):
            keys, own = part.column("key"), part.column("text").to_pylist()
            groups, numbers = zip(*table.read(own))
            yield batch(len(own), block=[block] * len(own), key=keys, groups=groups, words=[one.tobytes() for one in numbers])
            held += part.column("text").nbytes
            if held >= BLOCK_BYTES:
                yield summary()
                block, held, table = block + 1, 0, BlockTable(*vocabularies)
    if held:
        yield summary()


def _apply_counts(block: pa.Table, values: pa.Table) -> pa.Table:
    """The counts of a block's documents, from the corpus-wide values of its pairs of ids."""
    is_document = block.column("sizes").is_null()
    own = block.filter(block.column("sizes").is_valid()).to_pylist()[0]
    documents = block.filter(is_document)
    sizes = np.frombuffer(own["sizes"], np.int32).reshape(-1, 4).astype(np.int64)
    links = np.frombuffer(own["links"], np.uint32)
    word = np.repeat(np.arange(len(sizes)), sizes[:, 3])
    of_words = [*sizes.T]
    for name in ("best", "total"):
        of_pair = np.zeros(values.num_rows, dtype=np.int64)
        of_pair[values.column("place").to_numpy()] = values.column(name).to_numpy()
        sums = np.concatenate(([0], np.cumsum(of_pair[links])))
        bounds = np.searchsorted(word, np.arange(len(sizes) + 1))
        of_words.append(sums[bounds[1:]] - sums[bounds[:-1]])
    numbers = [np.frombuffer(one, np.uint32) for one in documents.column("words").to_pylist()]
    used = np.concatenate([np.zeros(0, np.uint32), *numbers])
    bounds = np.concatenate(([0], np.cumsum([len(one) for one in numbers]))).astype(np.int64)
    counts = {}
    for name, of_word in zip(COUNTS, of_words):
        sums = np.concatenate(([0], np.cumsum(of_word[used])))
        counts[name] = pa.array(sums[bounds[1:]] - sums[bounds[:-1]], pa.int64())
    return pa.table({"key": documents.column("key"), **counts, "groups": documents.column("groups")})


def align_tokens(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text",
                 groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """How the tokens of two tokenizers match, per document.

    ``definition`` is the JSON of a byte-level tokenizer (A), ``model`` the content
    of a sentence-piece model (B). Both read a space and then the text.

    Returns ``key`` and

    - n_a, n_b: tokens of A and B;
    - n_groups: groups, cut wherever tokens of both end;
    - n_links: pairs of an A and a B token that share bytes. In the whole corpus,
      each pair of ids is linked a certain number of times, its count;
    - n_best: links whose count is the highest that their B id has with any A id;
    - count_sum: the sum of the links' counts;
    - groups: the ids of every group, as ``a1,a2|b1;a3|b2,b3``. This is far longer than
      the text; ``groups`` may shorten it before it is stored, to a digest say.

    Null and empty texts, and texts that B doesn't give back byte for byte, have no
    tokens: their counts are 0 and their groups empty. Repeated and null keys are
    kept; other columns are ignored.
    """
    tokenizers = docs.sparkSession.sparkContext.broadcast((definition, model))
    _vocabularies(definition, model)  # fails here, not in a task, if a tokenizer doesn't suit
    schema = pa.schema([("key", pa.string()), ("block", pa.int64()), ("groups", pa.string()), ("words", pa.binary()),
                        ("sizes", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    found = docs.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
        partial(_blocks, tokenizers=tokenizers, schema=schema),
        "key string, block long, groups string, words binary, sizes binary, links binary, pairs array<long>, counts array<long>")
    found = materialise(found.withColumn("groups", groups(F.col("groups"))), "alignment")

    pairs = found.where("sizes is not null").select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")) \
        .select("of_block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("count"))
    of_second = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = pairs.groupBy("pair").agg(F.sum("count").alias("total")) \
        .withColumn("best", (F.col("total") == F.max("total").over(of_second)).cast("long"))
    values = pairs.join(totals, "pair").select("of_block", "place", "total", "best")
    kind = found.schema["groups"].dataType.simpleString()
    counted = found.select("key", "block", "groups", "words", "sizes", "links").groupBy("block") \
        .cogroup(values.groupBy("of_block")).applyInArrow(
            _apply_counts, "key string, " + "".join(f"{name} long, " for name in COUNTS) + f"groups {kind}")
    return counted.select(F.col("key").cast(docs.schema[key].dataType).alias(key), *COUNTS, "groups")
