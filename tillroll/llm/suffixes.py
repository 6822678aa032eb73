"""Remove byte strings that occur before, by a depth-limited radix sort of all suffixes.

Only the first ``size`` bytes of a suffix count, so equal groups of the sorted
suffixes are exactly the repeated windows.  Digits are read most significant
first, and a suffix alone in its bucket drops out at once.

The most significant digit of a window isn't its beginning but its anchor: the
bytes inside it with the smallest hash.  Equal windows have equal anchors at
the same distance, so the order still brings them together, and neighbouring
windows share their anchor, so the first passes sort some thirty times fewer
entries than there are windows:

1. All anchors are sorted by their bytes, then by the whole stretch that their
   windows cover.  An anchor alone with its bytes has no repeated window; of
   equal stretches, all but the first repeat entirely.
2. What is left are first stretches that share an anchor with others, as at the
   ends of a passage or around an edit.  Their windows are sorted by their
   bytes, eight at a time, until groups are single or all bytes are read.

The first passes are a distributed sort by range, which spreads a passage that
very many texts share over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.sources.workspace import reliable_checkpoint

SIZE = 100
#: Windows of one anchor, at most.
REACH = 61
#: Bytes of a text searched at once; longer texts are cut into overlapping parts.
PART_BYTES = 2 << 20
#: Stretches with the same anchor that are sorted in one task.
CROWD = 4096
CROWDS = 10_000

# A place packs a window's start, the number of windows from there on and a mark of the text.
_COUNT_BITS, _MARK_BITS = 7, 23
_PLACE_MARK = (1 << _MARK_BITS) - 1
_PLACE_COUNT = (1 << _COUNT_BITS) - 1


def _place(start: np.ndarray, count: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return (start << (_COUNT_BITS + _MARK_BITS)) | (count << _MARK_BITS) | mark


def _start(place: np.ndarray) -> np.ndarray:
    return place >> (_COUNT_BITS + _MARK_BITS)


def _count(place: np.ndarray) -> np.ndarray:
    return (place >> _MARK_BITS) & _PLACE_COUNT


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return W._powers(W._BASE, PART_BYTES + (1 << 16))


def _anchors(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, stretch hash, start, windows) of each run of windows with the same anchor."""
    none = np.zeros(0, np.int64)
    reach = min(REACH, size)
    short = size - reach + 1
    if len(data) < size:
        return none, none, none, none
    power, inverse = _powers() if len(data) <= len(_powers()[0]) else W._powers(W._BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(W.BYTE_HASH[data] * power[:len(data)], out=sums[1:])
    grams = W.mix((sums[short:] - sums[:-short]) * inverse[:len(sums) - short])
    # The smallest hash, leftmost among equals, by its upper half and its place.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    at = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= size)
    if not len(at):
        return none, none, none, none
    anchor = (np.minimum(least[at], least[at + reach - span]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)))
    start, number, anchor = at[heads], np.diff(np.append(heads, len(at))), anchor[heads]
    end = start + number - 1 + size
    shape = W.mix(((anchor - start) * 256 + number).astype(np.uint64) + np.uint64(1))
    stretch = W.mix((sums[end] - sums[start]) * inverse[start] + shape)
    return grams[anchor].view(np.int64), stretch.view(np.int64), start, number


def _all_anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, marks = batch.column("text"), batch.column("id"), batch.column("mark").to_numpy()
            for lo, hi in W.slices(texts, PART_BYTES):
                data, bounds = W.string_bytes(texts[lo:hi])
                step = PART_BYTES if hi == lo + 1 else max(len(data), 1)
                for first in range(0, len(data), step):
                    part = data[first:first + step + size - 1]
                    edges = bounds if step >= len(data) else np.array([0, len(part)])
                    anchor, stretch, start, number = _anchors(part, edges, size)
                    row = np.searchsorted(edges, start, "right") - 1
                    place = _place(start - edges[row] + first, number, marks[lo + row])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(stretch), ids.take(pa.array(lo + row)), pa.array(place)],
                        ["anchor", "stretch", "id", "place"])
    return run


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the sorted anchors of one partition.

    ``open`` is false for stretches that repeat the one before them and true
    for first ones among several of an anchor.  What the neighbouring
    partitions hold is unknown, so the first and the last anchor stay open.
    """
    last = None  # the row before
    shared = None  # the anchor at hand, once it is known to be open
    single = np.zeros((4, 0), np.int64)  # its only stretch so far, if it isn't

    def rows(table: np.ndarray, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(table[2]), pa.array(table[3]), pa.array(table[0]),
                                           pa.array(np.full(table.shape[1], is_open))], ["id", "place", "anchor", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch.column(c).to_numpy() for c in ("anchor", "stretch", "id", "place")])
        if last is None:
            shared, last = table[0, 0], table[:, :1] - 1
        before = np.concatenate([last, table[:, :-1]], axis=1)
        last = table[:, -1:]
        equal = table == before
        again = equal[0] & equal[1]
        yield rows(table[:, again & ~(equal[2] & equal[3])], False)
        firsts = np.concatenate([single, table[:, ~again]], axis=1)
        if not firsts.shape[1]:
            continue
        group = np.cumsum(np.append(False, firsts[0, 1:] != firsts[0, :-1]))
        several = (np.bincount(group)[group] > 1) | (firsts[0] == shared)
        yield rows(firsts[:, several], True)
        single = firsts[:, -1:] if not several[-1] else single[:, :0]
        shared = firsts[0, -1] if several[-1] else None
    yield rows(single, True)


def _stretches(size: int, crowded: np.ndarray):
    """The bytes of open stretches; those of crowded anchors window by window, each under its own hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, mark = batch.column("text")[i].as_buffer(), batch.column("mark")[i].as_py()
                marked = batch.column("open")[i].values
                place, anchor = marked.field("place").to_numpy(), marked.field("anchor").to_numpy()
                own = (place & _PLACE_MARK) == mark
                place, anchor = place[own], anchor[own]
                many = np.isin(anchor, crowded)
                if many.any():
                    number = _count(place[many])
                    start = np.repeat(_start(place[many]) - np.cumsum(number) + number, number) + np.arange(number.sum())
                    place = np.concatenate([place[~many], _place(start, np.ones_like(start), np.full_like(start, mark))])
                    anchor = np.append(anchor[~many], np.zeros(len(start), np.int64))
                start = _start(place)
                parts = [text[s:e].to_pybytes() for s, e in zip(start.tolist(), (start + _count(place) - 1 + size).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.full(len(place), batch.column("id")[i].as_py())), pa.array(place),
                     pa.array(parts, pa.binary())], ["anchor", "id", "place", "bytes"])
    return run


def _repeats(bucket: np.ndarray, place: np.ndarray, stretch: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, window) of all windows that an earlier row of the same bucket has too, by a radix sort of their bytes."""
    data, begins = W.string_bytes(stretch.cast(pa.large_binary()).view(pa.large_string()))
    number = _count(place)
    row = np.repeat(np.arange(len(place)), number)
    window = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    at, group = begins[row] + window, bucket[row]
    left = np.arange(len(row))
    for depth in [*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]:
        digit = data[(at[left] + depth)[:, None] + np.arange(8)].view(np.uint64).ravel()
        order = np.lexsort((digit, group))  # stable: earlier rows stay first
        left, group, digit = left[order], group[order], digit[order]
        new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))[:len(left)]
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group] > 1 if len(group) else new
        left, group = left[several], group[several]
    late = left[np.append(False, group[1:] == group[:-1])[:len(left)]]
    late.sort()
    return row[late], window[late]


def _second_pass(size: int):
    """Repeated windows among stretches that come sorted by (bucket, id, place), as places."""
    def settle(rows: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        ids, place = rows.column("id").to_numpy(), rows.column("place").to_numpy()
        bucket = rows.column("bucket").to_numpy()
        row, window = _repeats(bucket, place, rows.column("bytes").combine_chunks(), size)
        heads = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1))[:len(row)])
        number = np.diff(np.append(heads, len(row)))
        at = row[heads]
        found = _place(_start(place[at]) + window[heads], number, place[at] & _PLACE_MARK)
        whole = np.bincount(row, minlength=len(place)) == _count(place)
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(found)], ["id", "place"]), ~whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            same = np.append(False, np.logical_and.reduce(
                [(c := held.column(n).to_numpy())[1:] == c[:-1] for n in ("bucket", "id", "place")]))[:held.num_rows]
            held = held.filter(pa.array(~same))  # repeated rows of the input are one
            bucket = held.column("bucket").to_numpy()
            done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if done:
                yield settle(held.slice(0, done))[0]
                held = held.slice(done)
            if held.num_rows > 2 * CROWD:  # keep only what later rows can still repeat
                found, needed = settle(held)
                yield found
                held = held.filter(pa.array(needed))
        if held is not None and held.num_rows:
            yield settle(held)[0]
    return run


def _cut(size: int):
    """Column function from (text, mark, places) to the number of removed bytes and spans, and what is left."""
    @F.arrow_udf("struct<removed:bigint,spans:bigint,kept:binary>")
    def cut(text: pa.Array, mark: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, m, p in zip(text, mark, places):
            place = p.values.to_numpy() if p.is_valid else np.zeros(0, np.int64)
            place = place[(place & _PLACE_MARK) == m.as_py()]
            if not len(place):
                out.append((0, 0, None))
                continue
            data = np.frombuffer(t.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, _start(place), 1)
            np.add.at(change, _start(place) + _count(place) - 1 + size, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), spans, data[~gone].tobytes()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))], ["removed", "spans", "kept"])

    return cut


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) per row of ``docs``.

    Every byte goes that is covered by a string of ``size`` bytes (16 to 160)
    which also starts earlier: in a text with a smaller key, or further left in
    the same text.  Strings are judged on the input and never cross texts.
    ``n_spans`` counts the stretches removed, and ``kept`` is binary, as a cut
    can split a character.  Null texts count as empty.  Keys are integers; a row with a
    null key is left whole and makes no other text a repeat.  Equal rows are one
    text and share the result; of different texts with one key, the string that
    starts further left is the earlier one.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    known = source.where("id IS NOT NULL")
    mark = F.pmod(F.xxhash64("text"), F.lit(_PLACE_MARK + 1)).alias("mark")
    order = ["anchor", "stretch", "id", "place"]
    settled = (known.select("id", "text", mark).mapInArrow(_all_anchors(size), "anchor long, stretch long, id long, place long")
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(_first_pass, "id long, place long, anchor long, open boolean"))
    marked = reliable_checkpoint(settled.groupBy("id").agg(
        F.collect_list(F.when(~F.col("open"), F.col("place"))).alias("closed"),
        F.collect_list(F.when(F.col("open"), F.struct("place", "anchor"))).alias("open")))

    stretches = marked.select(F.explode("open.anchor").alias("anchor")).groupBy("anchor").count()
    total = marked.agg(F.sum(F.size("open"))).first()[0] or 0
    crowded = stretches.where(F.col("count") > max(CROWD, total / CROWDS)).select("anchor").toArrow()  # at most CROWDS
    # Both joins need the texts by key: merge joins share one shuffle of them.
    opened = marked.where("size(open) > 0").select("id", "open")
    judged = (known.join(opened.hint("merge"), "id").select("id", F.col("text").cast("binary").alias("text"), mark, "open")
              .mapInArrow(_stretches(size, crowded.column(0).to_numpy()), "anchor long, id long, place long, bytes binary")
              .select(F.when(F.col("anchor") == 0, F.xxhash64("bytes")).otherwise(F.col("anchor")).alias("bucket"), "id", "place", "bytes")
              .repartition("bucket").sortWithinPartitions("bucket", "id", "place")
              .mapInArrow(_second_pass(size), "id long, place long")
              .groupBy("id").agg(F.collect_list("place").alias("late")))
    none = F.array().cast("array<bigint>")
    places = F.concat(F.coalesce("closed", none), F.coalesce("late", none))
    joined = (known.join(marked.select("id", "closed").hint("merge"), "id", "left").join(judged.hint("merge"), "id", "left")
              .select("id", "text", F.when(F.size(places) > 0, places).alias("places")))
    touched = F.when(F.col("places").isNotNull(), F.col("text")).cast("binary")
    cut = joined.select("id", "text", _cut(size)(touched, mark, "places").alias("cut")).unionByName(
        source.where("id IS NULL").withColumn("cut", F.lit(None).cast("struct<removed:bigint,spans:bigint,kept:binary>")))
    zero = F.lit(0).cast("long")
    return cut.select(F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
                      F.coalesce("cut.removed", zero).alias("n_removed"), F.coalesce("cut.spans", zero).alias("n_spans"),
                      F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document once the 100-byte strings that occur before are gone."""
    left = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
