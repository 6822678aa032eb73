"""Document fingerprints: one-permutation MinHash in packed low-order bits.

Every shingle of a text is hashed once; the top bits of its hash name a bin,
and each bin keeps its smallest hash.  An empty bin borrows from a filled one
found by probes that depend on the bin alone, so two texts borrow alike.  Four
low-order bits per bin are stored.  Bins agree by chance once in sixteen, and
the likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm import words as W

BINS = 512
BITS = 4
SHINGLE = 5


def _probe(bins: np.ndarray, attempt: int) -> np.ndarray:
    return (W.mix(bins.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)


def _fingerprints(column: pa.Array, size: int) -> list[str]:
    """A hexadecimal digit per bin for each text; empty for a text without words."""
    hashes, number = W.shingles(W.words(column, W.LOWER), size)
    texts = len(column)
    text = np.repeat(np.arange(texts), number)
    top = np.iinfo(np.uint64).max
    least = np.full(texts * BINS, top, np.uint64)
    np.minimum.at(least, text * BINS + (hashes >> np.uint64(55)).astype(np.int64), hashes)
    filled = (least != top).reshape(texts, BINS)
    least = least.reshape(texts, BINS)
    row, empty = np.nonzero(~filled & (number > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        lender = _probe(empty, attempt)
        found = filled[row, lender]
        least[row[found], empty[found]] = least[row[found], lender[found]]
        row, empty = row[~found], empty[~found]
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[(W.mix(least) & np.uint64(15)).astype(np.int64)]
    return [digits[i].tobytes().decode() if number[i] else "" for i in range(texts)]


def fingerprint(size: int = SHINGLE):
    """Column function from text to its fingerprint of shingles of ``size`` words, A-Z read as a-z.

    Equal texts have equal fingerprints.  A text with fewer words is one
    shingle; a null text or one without words gets the empty fingerprint.
    """

    @F.arrow_udf("string")
    def of(text: pa.Array) -> pa.Array:
        return pa.array([f for lo, hi in W.slices(text) for f in _fingerprints(text[lo:hi], size)], pa.string())

    return of


def _likeness(a: str | None, b: str | None) -> float:
    if not a or not b:
        return float(not a and not b)
    agree = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    chance = 2.0 ** -BITS
    return float(max(0.0, (agree - chance) / (1 - chance)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints; empty ones equal each other."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare(a, b)
