"""Token counts that follow edits without encoding the whole text again.

A text is cut into blocks of encoded pieces; a segment tree over the blocks
sums their characters and tokens.  An edit is located by descending the tree,
only the blocks it touches are split and encoded again, together with as much
context as the split can look at, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import bpe
from tillroll.llm.words import slices

BLOCK_PIECES = 32
# Where a piece ends is decided by at most so many characters from its start, or by the one after its end.
LOOK_AHEAD = 3


class TokenTree:
    """Characters and tokens of a text's blocks, summed over a binary tree."""

    def __init__(self, text: str, packed_ids: Mapping[str, bytes], blocks: Sequence[tuple[int, int]] | None = None):
        """``packed_ids`` has four bytes per token of a piece.  ``blocks`` are (characters, tokens) as ``blocks`` gives them; without, the text is encoded."""
        self.text = text
        self.count = lambda piece: len(packed_ids[piece]) // 4
        self.encoded = 0  # characters encoded so far
        leaves = list(blocks) if blocks is not None else self._encode_all()
        self.leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        self.chars = [0] * (2 * self.leaves)
        self.tokens = [0] * (2 * self.leaves)
        for i, (chars, tokens) in enumerate(leaves):
            self.chars[self.leaves + i], self.tokens[self.leaves + i] = chars, tokens
        for i in range(self.leaves - 1, 0, -1):
            self._add_up(i)

    def _encode_all(self) -> list[tuple[int, int]]:
        pieces = bpe.pieces(self.text)
        self.encoded += len(self.text)
        return [(sum(map(len, run)), sum(map(self.count, run)))
                for run in (pieces[i:i + BLOCK_PIECES] for i in range(0, len(pieces), BLOCK_PIECES))]

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        i = self.leaves + leaf
        self.chars[i], self.tokens[i] = chars, tokens
        while i := i // 2:
            self._add_up(i)

    def _find(self, place: int) -> tuple[int, int]:
        """The block that holds the character at ``place`` and where it starts; the last one at the end."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if place - start >= self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.leaves, start

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def blocks(self) -> list[tuple[int, int]]:
        return [b for b in zip(self.chars[self.leaves:], self.tokens[self.leaves:]) if b[0]]

    def edit(self, start: int, end: int, replacement: str) -> int:
        """Replace the characters from ``start`` to before ``end`` and return the new number of tokens.

        Positions outside the text are moved to its ends.
        """
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first, at = self._find(max(start - LOOK_AHEAD, 0))
        shift = len(replacement) - (end - start)
        self.text = self.text[:start] + replacement + self.text[end:]
        last, stop = first, at + self.chars[self.leaves + first]
        place, tokens = at, 0
        for piece in bpe.iterate_pieces(self.text, at):
            # From a common boundary behind the edit on, old and new pieces are the same.
            while stop + shift < place and last + 1 < self.leaves:
                last += 1
                stop += self.chars[self.leaves + last]
            if stop >= end and stop + shift == place and place > at:
                break
            place += len(piece)
            tokens += self.count(piece)
        else:
            last = self.leaves - 1
        self.encoded += place - at
        for leaf in range(first + 1, last + 1):
            if self.chars[self.leaves + leaf]:
                self._set(leaf, 0, 0)
        self._set(first, place - at, tokens)
        return self.total


def token_blocks(tokenizer: bpe.Tokenizer):
    """Column function from text to its blocks, to be stored beside it; their tokens add up to the text's."""
    shipped = bpe.Shipped(tokenizer)

    @F.arrow_udf("array<struct<chars:int,tokens:int>>")
    def build(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = shipped.new_memo()
        kind = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
        for text in texts:
            yield pa.array([[{"chars": c, "tokens": t} for c, t in TokenTree(x or "", memo).blocks]
                            for lo, hi in slices(text) for x in text[lo:hi].to_pylist()], kind)

    return build


def recount(tokenizer: bpe.Tokenizer):
    """Column function from text, its stored blocks and its edits to (text, n_tokens, n_encoded).

    Edits are structs of start, end and replacement, applied in order; a null
    replacement deletes.  Without edits the stored counts are added up.
    ``n_encoded`` is how many characters had to be encoded.
    """
    shipped = bpe.Shipped(tokenizer)

    @F.arrow_udf("struct<text:string,n_tokens:bigint,n_encoded:bigint>")
    def apply(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        memo = shipped.new_memo()
        for text, blocks, edits in columns:
            out = []
            for lo, hi in slices(text):
                for t, b, changes in zip(*(c[lo:hi].to_pylist() for c in (text, blocks, edits))):
                    tree = TokenTree(t or "", memo, None if b is None else [(x["chars"], x["tokens"]) for x in b])
                    for e in changes or ():
                        tree.edit(e["start"], e["end"], e["replacement"] or "")
                    out.append((tree.text, tree.total, tree.encoded))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
                (pa.string(), pa.int64(), pa.int64()))], ["text", "n_tokens", "n_encoded"])

    return apply
