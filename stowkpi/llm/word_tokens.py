"""Token counts and ids for tokenizers that drop white space.

Such a tokenizer treats each word by itself, and the signs around a word apart
from it. So a task tokenises a word when it first meets it, and then looks it up
while its table has room.
"""

from __future__ import annotations

import os
import struct
from codecs import charmap_decode
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from .words import runs

#: Room for the table of words, and about what a word takes besides its own bytes and its value's.
TABLE_BYTES = 60 << 20
WORD_BYTES = 160
#: Texts are cut into words in runs of about this size, which a processor's cache holds.
CUT_BYTES = 1 << 17
#: Signs that are tokens apart from the letters and digits beside them. An apostrophe may belong to "it's".
SIGNS = punctuation.replace("'", "")

#: Byte-level vocabularies write bytes that aren't printable as the signs from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + place for place, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}
_BYTE_TEXT = "".join(chr(BYTE_SIGNS.get(byte, byte)) for byte in range(256))

_LETTER, _SIGN = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[byte for byte in range(128) if chr(byte).isalnum()]] = _LETTER
_KINDS[list(SIGNS.encode())] = _SIGN


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTokens(dict[bytes, int | bytes]):
    """The tokens of words, each worked out when first looked up.

    ``value`` says what is kept of a word's ids: their number, or the ids as bytes.
    The table is limited in bytes: when it is full, its words become the old ones,
    and move back when they are met again. So frequent words stay.

    Make one per task, so that its table is freed with the task.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], int | bytes]):
        super().__init__()
        self.tokenizer = _tokenizer(definition)
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.value = value
        self.old: dict[bytes, int | bytes] = {}
        self.held = 0

    def __missing__(self, word: bytes) -> int | bytes:
        found = self.old.get(word)
        if found is None:
            found = self._tokenise(word)
        if self.held > TABLE_BYTES:
            # Emptied in place, as callers go on reading it.
            self.old = dict(self)
            self.clear()
            self.held = 0
        self[word] = found
        self.held += WORD_BYTES + len(word) + (len(found) if isinstance(found, bytes) else 0)
        return found

    def _tokenise(self, word: bytes) -> int | bytes:
        """Letters of Latin-1 come straight from the merges; the tokenizer's general way takes several times longer."""
        text = word.decode()
        if not text.isalpha() or not (word.isascii() or max(text) <= "\xff"):
            return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)
        lower = text.lower()
        if lower != text:
            return self[lower.encode()]
        return self.value([token.id for token in self.merge(charmap_decode(word, "strict", _BYTE_TEXT)[0])])

    def words(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The words of each text, and the signs around them apart; null counts as empty.

        Few texts are cut at a time, so that few words are held at once.
        """
        texts = pc.fill_null(texts, "").cast(pa.binary())
        for start, end in runs(pc.binary_length(texts), CUT_BYTES):
            own = texts[start:end].to_pylist()
            data = b" ".join(own) + b" "
            ends = np.cumsum([0, *[len(text) + 1 for text in own]])
            lower = data.lower()
            # A special token is one token with its signs.
            if not any(token in lower for token in self.special):
                cuts = sign_bounds(data)
                data = np.insert(np.frombuffer(data, np.uint8), cuts, ord(" ")).tobytes()
                ends += np.searchsorted(cuts, ends)
            for begin, stop in pairwise(ends.tolist()):
                yield data[begin:stop].split()


def sign_bounds(data: bytes) -> np.ndarray:
    """Where letters or digits of Latin-1 in UTF-8 meet one of SIGNS."""
    codes = np.frombuffer(data, np.uint8)
    kinds = _KINDS[codes]
    accented = np.flatnonzero(codes == 0xC3)
    accented = accented[(codes[accented + 1] & 0xDF) != 0x97]  # the signs for times and divided by
    kinds[accented] = kinds[accented + 1] = _LETTER
    return np.flatnonzero(kinds[:-1] + kinds[1:] == _LETTER + _SIGN) + 1


def check(definition: str) -> None:
    """Fail unless words, and plain letters within them, can be tokenised apart."""
    def ids(text: str) -> list[int]:
        return _tokenizer(definition).encode(text, add_special_tokens=False).ids
    if ids(" One  two\n") != ids("One") + ids("two"):
        raise ValueError("this tokenizer keeps white space, so words can't be tokenised apart")
    if any(ids(f"Fox7{sign}é{sign}{sign}fox") != ids("Fox7") + ids(sign) + ids("é") + ids(sign * 2) + ids("fox") for sign in SIGNS):
        raise ValueError("this tokenizer joins signs with the letters beside them")
    table = WordTokens(definition, as_bytes)
    if any(table[word.encode()] != as_bytes(ids(word)) for word in ("Zebra", "QUICKLYBROWN", "Éßñàü", "µÞ")):
        raise ValueError("this tokenizer doesn't treat plain letters as one lower-case unit")


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count(tokens: WordTokens, texts: pa.Array) -> Iterator[int]:
    """Tokens per text: pieces per distinct word times the word's frequency, summed."""
    for words in tokens.words(texts):
        yield sum([tokens[word] * times for word, times in Counter(words).items()])


def encode(tokens: WordTokens, texts: pa.Array) -> Iterator[bytes]:
    """Ids per text as little-endian unsigned 32-bit integers."""
    for words in tokens.words(texts):
        yield b"".join(map(tokens.__getitem__, words))


def read_definition(path: str) -> str:
    """A tokenizer's definition file, once it is known to suit."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    check(definition)
    return definition


def token_counter(spark: SparkSession, definition: str):
    """A column function: the number of tokens of a text; null counts as empty.

    No special tokens are added; strings of special tokens within a text count
    as such, which is the tokenizer's default.
    """
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = WordTokens(shared.value, len)
        for batch in texts:
            yield pa.array(count(tokens, batch), pa.int64())

    def counted(text: Column) -> Column:
        return counts(text)
    return counted
