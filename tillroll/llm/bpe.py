"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pieces.  A piece that is a token itself is resolved by
one probe of a minimal perfect hash over the vocabulary; any other piece is
merged from its bytes, kept as a linked list, with a heap of the mergeable
neighbours.  The tables are built once from a rank file and travel with the
column functions; their size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces kept for reuse in a task, and the longest piece kept.
MEMO_PIECES = 500_000
MEMO_CHARS = 40
_ANY = regex.compile(PATTERN)
# The same pattern for texts of Latin letters up to U+024F, with the classes
# written out: the built-in engine splits such texts in less than half the time.
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", " \t-\r\x85\xa0"
_LATIN = re.compile(rf" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BEYOND_LATIN = re.compile("[^\0-\u024f]").search


class PerfectHash:
    """Maps each of n distinct byte strings to its own slot among n (hash and displace).

    Keys fall into buckets; for each bucket of several keys a displacement is
    searched that sends them all to free slots, the largest buckets first.
    Buckets of one key then name one of the slots left over.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.shift = array("q", bytes(8 * self.buckets))
        groups: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            groups.setdefault(h % self.buckets, []).append(i)
        self.keys: list[bytes | None] = [None] * self.size
        by_size = sorted(groups.items(), key=lambda g: -len(g[1]))
        alone = [(b, members[0]) for b, members in by_size if len(members) == 1]
        for b, members in by_size[:len(by_size) - len(alone)]:
            d = 0
            while True:
                slots = {self._slot(hashes[i], d) for i in members}
                if len(slots) == len(members) and all(self.keys[s] is None for s in slots):
                    break
                d += 1
            self.shift[b] = d
            for i in members:
                self.keys[self._slot(hashes[i], d)] = keys[i]
        free = (s for s, k in enumerate(self.keys) if k is None)
        for (b, i), s in zip(alone, free):
            self.shift[b] = -s - 1
            self.keys[s] = keys[i]

    def _slot(self, h: int, d: int) -> int:
        return ((h >> 20) + d * ((h & 0xFFFFF) | 1)) % self.size

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not among the keys."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        s = -d - 1 if d < 0 else self._slot(h, d)
        return s if self.keys[s] == key else -1


class Tokenizer:
    """A byte-level BPE vocabulary: token bytes with their ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: piece for piece, rank in ranks.items()}
        self.whole = PerfectHash(list(ranks))
        self.slot_id = [ranks[k] for k in self.whole.keys]
        self.pairs = [ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece: its own if it is a token, else those its bytes merge to."""
        slot = self.whole.find(piece)
        return [self.slot_id[slot]] if slot >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until none is a token.

        A heap entry packs the rank, the start and the end of a possible merge into one number.
        """
        rank = self.ranks.get
        size = len(piece)
        bits = size.bit_length()
        low = (1 << bits) - 1
        after = list(range(1, size + 2))  # where the part that starts here ends; 0: no part starts here
        before = list(range(-1, size))  # where the part in front of it starts
        pairs = self.pairs
        heap = [(((r << bits) | i) << bits) | (i + 2)
                for i, (a, b) in enumerate(zip(piece, piece[1:])) if (r := pairs[a << 8 | b]) >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            end = entry & low
            i = (entry >> bits) & low
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two parts has grown or gone since
            after[middle] = 0
            after[i] = end
            before[end] = i
            if end < size:
                to = after[end]
                if (r := rank(piece[i:to])) is not None:
                    heappush(heap, (((r << bits) | i) << bits) | to)
            if i:
                start = before[i]
                if (r := rank(piece[start:end])) is not None:
                    heappush(heap, (((r << bits) | start) << bits) | end)
        ids, i = [], 0
        while i < size:
            ids.append(rank(piece[i:after[i]]))
            i = after[i]
        return ids


class _Memo(dict):
    """Packed ids by piece, filled on demand; emptied when full, so its memory is bounded."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.tokenizer.piece_ids(piece.encode())).tobytes()
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded one by one."""
    return (_ANY if _BEYOND_LATIN(text) else _LATIN).findall(text)


def iterate_pieces(text: str, start: int) -> Iterator[str]:
    """The parts from the boundary at ``start`` on, one at a time."""
    return (m.group() for m in _ANY.finditer(text, start))


class Shipped:
    """A tokenizer as plain bytes, unpacked once by each worker process and then shared by its tasks."""

    _unpacked: dict[bytes, Tokenizer] = {}

    def __init__(self, tokenizer: Tokenizer):
        self.data = pickle.dumps(tokenizer)
        self.digest = hashlib.sha256(self.data).digest()

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer in this process; others are let go."""
        known = Shipped._unpacked
        if self.digest not in known:
            known.clear()
            known[self.digest] = pickle.loads(self.data)
        return known[self.digest]

    def new_memo(self) -> _Memo:
        """A memo for one task, so that idle workers don't hold on to its memory."""
        return _Memo(self.tokenizer)


def encoder(tokenizer: Tokenizer):
    """Column function from text to its token ids; null counts as empty, without ids."""
    shipped = Shipped(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed_ids = shipped.new_memo().__getitem__
        for text in texts:
            packed = [b"".join(map(packed_ids, pieces(t))) if t else b""
                      for lo, hi in slices(text) for t in text[lo:hi].to_pylist()]
            bounds = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=bounds[1:])
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode


def decoder(tokenizer: Tokenizer):
    """Column function from token ids to the bytes they stand for; null gives no bytes."""
    shipped = Shipped(tokenizer)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = shipped.tokenizer.token.__getitem__
        return pa.array([b"".join(map(token, i.values.to_numpy().tolist())) if i.is_valid else b""
                         for i in ids], pa.binary())

    return decode


def token_ids_digest(ids: str | Column) -> Column:
    """SHA-256 of the ids in decimal, joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)


def token_digests(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report the digests of both.

    ``ranks`` is the vocabulary's rank file; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.from_file(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", encoder(tokenizer)("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          token_ids_digest("ids").alias("ids_sha256"),
                          F.sha2(decoder(tokenizer)("ids"), 256).alias("decoded_sha256"))
