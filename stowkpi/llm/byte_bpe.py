"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash finds the rank of a pre-token that is in the vocabulary
as a whole. Other pre-tokens are merged pair by pair: their bytes form a linked
list, and a heap yields the pair with the lowest rank.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from .words import runs

KEYS_PER_BUCKET = 3
SIGNS = ".,;:!?"
_SHIFT, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Room for the table of words, the old one apart, and for one word in it.
TABLE_BYTES, LONG_WORD = 60 << 20, 1 << 12
#: What a word takes in a table besides its own bytes and those of its ids.
ENTRY_BYTES = 64

#: White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space as the split pattern cuts it.
_OTHER_SPACE = re.compile(f"[{_SPACE}]".replace("\t-\r ", "\t\v-\r"))
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PerfectHash:
    """Places n distinct byte strings on 0 .. n - 1 without a collision or a gap.

    Keys fall into small buckets. Each bucket, the fullest first, gets the first
    shift that sends all its keys to free places; a bucket of one key is simply
    given a free place, written as a negative shift.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // KEYS_PER_BUCKET)
        self.shifts = [0] * self.buckets
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for key in keys:
            found = xxhash.xxh3_64_intdigest(key)
            members[found % self.buckets].append(found)
        free = bytearray(b"\1") * self.size
        order = sorted(range(self.buckets), key=lambda bucket: -len(members[bucket]))
        for bucket in order:
            if len(members[bucket]) < 2:
                break
            shift = 0
            while True:
                places = {self._place(found, shift) for found in members[bucket]}
                if len(places) == len(members[bucket]) and all(free[place] for place in places):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for place in places:
                free[place] = 0
        left = (place for place in range(self.size) if free[place])
        for bucket in order:
            if len(members[bucket]) == 1:
                self.shifts[bucket] = -1 - next(left)

    def _place(self, found: int, shift: int) -> int:
        return ((found ^ shift * _SHIFT) * _SPREAD >> 24 & 0xFFFFFFFFFF) % self.size

    def __call__(self, key: bytes) -> int:
        """The place of a key; some place for any other string."""
        found = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[found % self.buckets]
        return self._place(found, shift) if shift >= 0 else -1 - shift


class Vocabulary:
    """Ranks of byte strings, the split pattern, and the texts' way to ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.find = PerfectHash(list(ranks))
        self.placed: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.placed[self.find(token)] = token, rank
        self.pairs = {tuple(token): rank for token, rank in ranks.items() if len(token) == 2}
        self.bytes = [ranks[bytes([byte])] for byte in range(256)]
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.split = regex.compile(pattern)

    def rank(self, piece: bytes) -> int | None:
        token, rank = self.placed[self.find(piece)]
        return rank if token == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary as a whole.

        A part that starts at i ends before after[i] and has the id ids[i]. The
        heap holds the pairs of neighbours that can merge, as a rank and a start
        in one number; pairs[i] is the entry that holds for the part at i now.
        """
        size, rank_of = len(piece), self.ranks.get
        ids, after, before = [self.bytes[byte] for byte in piece], [*range(1, size + 1), 0], list(range(-1, size))
        width = size.bit_length()
        starts = (1 << width) - 1
        pairs = [-1 if rank is None else rank << width | left
                 for left, rank in enumerate(map(self.pairs.get, zip(piece, piece[1:])))]
        pairs.append(-1)
        heap = [entry for entry in pairs if entry >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & starts
            if pairs[left] != entry:
                continue
            middle = after[left]
            end = after[middle]
            ids[left], after[left], before[end], pairs[left], pairs[middle] = entry >> width, end, left, -1, -1
            if end < size and (rank := rank_of(piece[left:after[end]])) is not None:
                pairs[left] = rank << width | left
                heappush(heap, pairs[left])
            if left:
                first = before[left]
                rank = rank_of(piece[first:end])
                pairs[first] = -1 if rank is None else rank << width | first
                if rank is not None:
                    heappush(heap, pairs[first])
        parts, at = [], 0
        while at < size:
            parts.append(ids[at])
            at = after[at]
        return parts

    def pack(self, piece: str) -> bytes:
        """Ids of a pre-token as packed 32-bit integers."""
        data = piece.encode()
        rank = self.rank(data)
        return array("i", self.merge(data) if rank is None else [rank]).tobytes()

    def encode(self, text: str, words: KnownWords) -> bytes:
        """Ids as packed 32-bit integers. What ``words`` holds isn't looked up again.

        Text with single spaces and line ends between its words, the usual case,
        is cut at these; a space belongs to the word after it.
        """
        if text[:1] in ("", " ", "\n") or text[-1] in " \n" or any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) \
                or _OTHER_SPACE.search(text):
            return b"".join([words.bare.get(chunk) or words.learn(self, chunk) for chunk in _CHUNKS.findall(text)])
        parts, after_space = [], words.after_space
        for line in text.split("\n"):
            first, *others = line.split(" ")
            parts.append(words.bare.get(first) or words.learn(self, first))
            parts += [after_space.get(word) or words.learn(self, word, " ") for word in others]
            parts.append(words.bare.get("\n") or words.learn(self, "\n"))
        return b"".join(parts[:-1])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids: the tokens of all lists in a row, cut where a list ends."""
        found = self.tokens.take(ids.flatten())
        starts = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1, 4 * found.offset) if len(found) else np.zeros(1, np.int32)
        ends = starts[np.cumsum([0, *pc.fill_null(ids.value_lengths(), 0).to_pylist()])]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2] or pa.py_buffer(b"")])


class KnownWords:
    """Packed ids of the words met so far, within a limit of bytes.

    When the tables are full, their words become the old ones, and move back
    when they are met again. So frequent words stay.
    """

    def __init__(self):
        self.bare: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.tables = self.bare, self.after_space, self.pieces
        self.old: tuple[dict[str, bytes], ...] = {}, {}, {}
        self.held = 0

    def _keep(self, table: dict[str, bytes], word: str, ids: bytes) -> None:
        size = ENTRY_BYTES + getsizeof(word) + getsizeof(ids)
        if size > LONG_WORD:
            return
        if self.held + size > TABLE_BYTES:
            # Emptied in place, as callers go on reading them.
            self.old = tuple(map(dict, self.tables))
            for full in self.tables:
                full.clear()
            self.held = 0
        table[word] = ids
        self.held += size

    def _piece(self, vocabulary: Vocabulary, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            found = self.old[2].get(piece) or vocabulary.pack(piece)
            self._keep(self.pieces, piece, found)
        return found

    def learn(self, vocabulary: Vocabulary, word: str, space: str = "") -> bytes:
        """Look a word up by its pre-tokens, and remember it."""
        table, old = (self.after_space, self.old[1]) if space else (self.bare, self.old[0])
        found = old.get(word)
        if found is None:
            body, sign = (word[:-1], word[-1]) if word[-1] in SIGNS else (word, "")
            if not body.isalpha() or max(body) > "\xff":
                found = b"".join([self._piece(vocabulary, piece) for piece in vocabulary.split.findall(space + word)])
            elif sign:
                found = (table.get(body) or self.learn(vocabulary, body, space)) + self._piece(vocabulary, sign)
            else:
                found = vocabulary.pack(space + word)
        self._keep(table, word, found)
        return found


@lru_cache(maxsize=1)
def known_words(vocabulary: Vocabulary) -> KnownWords:
    """The words that this worker process has met with a vocabulary, over all its tasks."""
    return KnownWords()


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Column functions of one vocabulary. Its tables, fixed in size, are broadcast.

    ``pattern`` must keep white space apart from words except for one space
    before a word, as the usual patterns of this kind do.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str):
        shared = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

        @arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words = known_words(shared.value)
            for batch in texts:
                for start, end in runs(pc.binary_length(batch)):
                    packed = [shared.value.encode(text or "", words) for text in batch[start:end].to_pylist()]
                    ends = np.cumsum([0, *map(len, packed)]) // 4
                    ids = np.frombuffer(b"".join(packed), dtype=np.int32)
                    yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

        @arrow_udf("binary")
        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in ids:
                for start, end in runs(pc.list_value_length(batch)):
                    yield shared.value.decode(batch[start:end])

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>) of a text; null counts as empty, which has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null ids give no bytes."""
        return self._decode(ids)
