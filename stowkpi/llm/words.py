"""Hashes of the words and word shingles of whole text columns.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; the letters A-Z count as a-z. All documents of
an Arrow batch are hashed together with numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_random = np.random.Generator(np.random.PCG64(20240229))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BYTE_CODE[list(SPACES)] = 0
_SPACE, _SIGN, _LETTER = range(3)
_BYTE_CLASS = np.full(256, _SIGN, dtype=np.uint8)
_BYTE_CLASS[list(SPACES)] = _SPACE
_BYTE_CLASS[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = _LETTER
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo 2 ** 64; kept for the usual length."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if count <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def runs(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into runs of at most SLICE_ROWS rows that add up to at most ``limit``, or one row."""
    start, held = 0, 0
    for row, size in enumerate(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).tolist()):
        if row - start == SLICE_ROWS or held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes, or one row."""
    for start, end in runs(pc.binary_length(batch.column(column)), limit):
        yield batch.slice(start, end - start)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the place of its first word (one more at the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    hashes = np.empty(len(starts), dtype=np.uint64)
    done, word = 0, 0
    while word < len(starts):
        # A piece ends at white space, so that long texts need little memory.
        end = min(int(starts[word]) + SLICE_BYTES, len(data))
        end += int(np.argmax(space[end - 1:]))
        done = int(starts[word])
        last = int(np.searchsorted(starts, end))
        own = starts[word:last] - done
        coded = _BYTE_CODE[data[done:end]] * _power(_BASE, end - done)
        hashes[word:last] = np.add.reduceat(coded, own) * _power(_INVERSE, end - done)[own]
        word = last
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))
    return mix(hashes), np.searchsorted(starts, begins)


def bare_word_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of the same words as word_hashes, without the signs before and after their letters and digits.

    Signs are those of ASCII, Latin-1 and general punctuation. Words of signs
    alone stay as they are.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    kinds = _BYTE_CLASS[data]
    latin = np.flatnonzero(data == 0xC2)
    latin = latin[data[latin + 1] >= 0x80]
    kinds[latin] = kinds[latin + 1] = _SIGN
    general = np.flatnonzero(data == 0xE2)
    general = general[(data[general + 1] & 0xFE) == 0x80]
    general = general[data[general + 2] >= 0x80]
    kinds[general] = kinds[general + 1] = kinds[general + 2] = _SIGN
    cuts = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1))
    run = kinds[cuts]
    around = np.concatenate(([_SPACE], run[:-1])) + np.concatenate((run[1:], [_SPACE]))
    outer = (run == _SIGN) & (around == _SPACE + _LETTER)
    blank = np.repeat(outer, np.diff(np.append(cuts, len(data))))
    return word_hashes([np.where(blank, np.uint8(SPACES[0]), data).tobytes()])[0]


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, repeats included.

    A text with fewer words has one shingle of all its words; one without words
    has none. Returns the hashes and the offsets of each text's share.
    """
    counts = np.diff(offsets)
    own = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(own)))
    total = int(bounds[-1])
    first = np.arange(total) - np.repeat(bounds[:-1], own) + np.repeat(offsets[:-1], own)
    size = np.repeat(np.minimum(counts, width), own)
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    out = size.astype(np.uint64)
    for place in range(width):
        part = padded[first + place] * _PLACE[place]
        out = out + (part if place == 0 else np.where(size > place, part, np.uint64(0)))
    return mix(out), bounds


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(batch.column(column), "").cast(pa.binary()).to_pylist()
