"""Words, shingles and windows of many texts at once, as 64-bit hashes.

Word hashing runs over the UTF-8 bytes of an Arrow string column with numpy,
so no Python object is made per word.  A word is a maximal run of bytes other
than the space and the control characters 9 to 13, the same as the pattern
``[^\\x20\\x09-\\x0D]+``.  Equal words hash equally wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text and rows handled at once; they bound the memory of a task.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048
_BLOCK = 1 << 18

_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for i below ``count``."""
    inverse = pow(base, -1, 1 << 64)
    both = []
    for b in (base, inverse):
        steps = np.full(count, b, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BYTE_HASH = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Byte translation that reads A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] = np.arange(97, 123)


@dataclass
class Words:
    """The words of a slice of texts, in order; byte positions are relative to ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    count: np.ndarray  # words of each text

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.count) - self.count

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.count)), self.count)

    @property
    def place(self) -> np.ndarray:
        """Position of each word in its text."""
        return np.arange(len(self.hash)) - np.repeat(self.first, self.count)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column with about ``max_bytes`` of text and ``max_rows`` rows, one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    lo = 0
    while lo < len(sizes):
        done = total[lo - 1] if lo else 0
        hi = min(max(int(np.searchsorted(total, done + max_bytes, "right")), lo + 1), lo + max_rows)
        yield lo, hi
        lo = hi


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(column: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Split and hash the words of a string column; ``fold`` translates its bytes first."""
    data, bounds = string_bytes(column)
    data = data if fold is None else fold[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(column), np.int64))
    inside = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    closes[lasts] = inside[lasts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    count = np.diff(np.searchsorted(start, bounds))
    return Words(data, start, end, _word_hashes(data, start, end), count)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, by differences of running sums, block by block."""
    out = np.zeros(len(start), np.uint64)
    lo = 0
    power, inverse = _powers(_BASE, min(_BLOCK, len(data)))
    while lo < len(start):
        at = start[lo]
        hi = max(int(np.searchsorted(end, at + _BLOCK, "right")), lo + 1)
        size = int(end[hi - 1] - at)
        if size > len(power):  # one word longer than a block
            power, inverse = _powers(_BASE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_HASH[data[at:at + size]] * power[:size], out=sums[1:])
        s = start[lo:hi] - at
        out[lo:hi] = (sums[end[lo:hi] - at] - sums[s]) * inverse[s]
        lo = hi
    return mix(out)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, repeats included, and how many each text has.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    total = len(w.hash)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(w.count), np.int64)
    left = np.repeat(w.first + w.count, w.count) - np.arange(total)  # words from here to the end
    kept = np.flatnonzero((left >= size) | (w.place == 0))
    out = np.zeros(len(kept), np.uint64)
    factor = 1
    left = left[kept]
    for j in range(size):
        at = np.minimum(kept + j, total - 1)
        out += np.where(left > j, w.hash[at], np.uint64(0)) * np.uint64(factor)
        factor = factor * _WORD_BASE % (1 << 64)
    number = np.where(w.count >= size, w.count - size + 1, np.minimum(w.count, 1))
    return mix(out), number


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every full run of ``size`` words and the index of its first word."""
    total = len(w.hash)
    if total < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    power, inverse = _powers(_WORD_BASE, total)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(w.hash * power, out=sums[1:])
    left = np.repeat(w.first + w.count, w.count) - np.arange(total)
    at = np.flatnonzero(left >= size)
    return mix((sums[at + size] - sums[at]) * inverse[at]), at


def word_hash(*text: str) -> np.ndarray:
    """Hashes of single words, as ``words`` gives them."""
    return words(pa.array(text)).hash


class RunHashes:
    """Hashes of runs of consecutive words of any size, after one pass over the words."""

    def __init__(self, w: Words):
        power, self._inverse = _powers(_WORD_BASE, max(len(w.hash), 1))
        self._sums = np.zeros(len(w.hash) + 1, np.uint64)
        np.cumsum(w.hash * power[:len(w.hash)], out=self._sums[1:])

    def __call__(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each index on."""
        return mix((self._sums[at + size] - self._sums[at]) * self._inverse[at])
