"""Array views of whole text columns: bytes, words and shingles of many documents at once.

A word is a run of characters other than space and U+0009 to U+000D, and A-Z
count as a-z. The functions work on the UTF-8 bytes of an Arrow column, a few
megabytes at a time, so memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CHUNK_BYTES = 2 << 20

# The same word rule for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_VALUE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {}


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` or a function in it uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(table := _powers.get(name, np.zeros(0, np.uint64))) < n:
        steps = np.full(1 << int(n).bit_length(), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return table


@dataclass
class Chunk:
    """Consecutive documents of a batch: rows first to last, their bytes, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def chunks(text: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole documents of about `limit` bytes; null counts as empty."""
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a chunk, and the number of words before each document (rows + 1 values)."""
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[chunk.data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(chunk.data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, chunk.offsets)


def word_hashes(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from prefix sums of a polynomial over the bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(chunk.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[chunk.data] * power_table("up", _BASE, len(chunk.data))[:len(chunk.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table("down", _INVERSE, len(chunk.data))[starts])


def shingle_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of a chunk in text order, and where each document's begin (rows + 1 values).

    A shingle is five consecutive words; a document with fewer words has its whole
    word sequence as its one shingle, and one without words has none.
    """
    starts, ends, before = word_spans(chunk)
    words = word_hashes(chunk, starts, ends)
    total = np.zeros(len(words), np.uint64)
    for place in range(SHINGLE_WORDS):
        total[:max(0, len(words) - place)] += words[place:] * _PLACE_VALUE[place]
    counts = np.diff(before)
    owner = np.repeat(np.arange(chunk.rows), counts)
    keep = before[owner + 1] - np.arange(len(words)) >= SHINGLE_WORDS
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        a, b = before[row], before[row + 1]
        total[a] = np.sum(words[a:b] * _PLACE_VALUE[:b - a], dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=chunk.rows))]).astype(np.int64)


def shingle_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    for chunk in chunks(text):
        hashes, bounds = shingle_hashes(chunk)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])
