"""Remove passages that an earlier document already has.

A window is a run of 50 words.  Every window has an anchor, the smallest hash
of the 8-word runs inside it; equal windows have equal anchors, and
neighbouring windows mostly share one, so anchors are some twenty times fewer.
First, each partition counts its anchors in a count-min sketch; the partition
sketches are added up.  The sketch never counts too low, so a window whose
anchor it counts once is unique.  The second pass groups only the other windows
exactly, by their hash, and finds the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.sources.workspace import reliable_checkpoint

WINDOW = 50
ANCHOR = 8
#: Counters in each of the sketch's two rows.  What is sent to the executors
#: is one bit per counter.  More anchors than counters only weaken the filter.
COUNTERS = 1 << 27
SEGMENT = 1 << 20


def _anchors(w: W.Words, at: np.ndarray, size: int) -> np.ndarray:
    """The anchor of each window that starts at one of ``at``."""
    short = min(ANCHOR, size)
    runs, where = W.windows(w, short)
    least = np.full(len(w.hash), np.iinfo(np.uint64).max, np.uint64)
    least[where] = runs
    span, reach = 1, size - short + 1  # minimum over `reach` neighbours by doubling
    while 2 * span <= reach:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[at], least[at + reach - span])


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The counter of each anchor in both rows of the sketch, numbered through."""
    second = W.mix(anchors + np.uint64(0x632BE59BD9B4E019))
    width = np.uint64(COUNTERS)
    return np.stack([anchors % width, second % width + width]).astype(np.int64)


def _partition_sketch(size: int):
    """The non-zero counters of one partition; an anchor counts once for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for lo, hi in W.slices(batch.column("text")):
                w = W.words(batch.column("text")[lo:hi])
                _, at = W.windows(w, size)
                if len(at):
                    anchors, text = _anchors(w, at, size), w.text[at]
                    new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))
                    pair = np.unique(np.stack([anchors[new], text[new].astype(np.uint64)]), axis=1)
                    cells.append(_cells(pair[0]).ravel())
            if cells:
                cell, number = np.unique(np.concatenate(cells), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(number)], ["cell", "number"])
    return run


def _pack(cells: pa.Table) -> pa.Table:
    """One segment of the sketch as bits: 1 where a counter is 2 or more."""
    cell = cells.column("cell").to_numpy()
    bits = np.zeros(SEGMENT, bool)
    bits[cell % SEGMENT] = True
    return pa.table({"segment": [int(cell[0] // SEGMENT)], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def repeated_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """Bits of the merged sketch: which counters reach 2."""
    counters = (docs.select("text").mapInArrow(_partition_sketch(size), "cell long, number long")
                .groupBy("cell").agg(F.sum("number").alias("number")).where("number > 1").select("cell"))
    packed = counters.groupBy(F.floor(F.col("cell") / SEGMENT)).applyInArrow(_pack, "segment long, bits binary")
    bits = np.zeros(2 * COUNTERS // 8, np.uint8)
    for row in packed.toLocalIterator():
        at = row["segment"] * SEGMENT // 8
        bits[at:at + SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _candidates(bits, size: int):
    """Windows whose anchor the sketch counts more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bits.value
        for batch in batches:
            for lo, hi in W.slices(batch.column("text")):
                w = W.words(batch.column("text")[lo:hi])
                hashes, at = W.windows(w, size)
                if not len(at):
                    continue
                cells = _cells(_anchors(w, at, size))
                often = ((table[cells >> 3] >> (7 - (cells & 7))) & 1).all(axis=0)
                at = at[often]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[often].view(np.int64)), batch.column("id")[lo:hi].take(pa.array(w.text[at])),
                     pa.array(w.place[at].astype(np.int32))], ["window", "id", "place"])
    return run


def _keep(text: str | None, places: list[int] | None, size: int) -> tuple[int, int, str]:
    words = (text or "").encode().split()  # bytes split at exactly the separators of words
    total = len(words)
    if places:
        change = np.zeros(total + 1, np.int64)
        start = np.array(places)
        np.add.at(change, start, 1)
        np.add.at(change, start + size, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return total, total - len(words), b" ".join(words).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """(key, n_words, n_removed, kept) per row of ``docs``.

    ``kept`` has the words, joined by one space, that no repeated window
    covers: one of ``size`` words that also starts in a row with a smaller
    key.  Windows are judged on the input.  Null texts count as empty.  Keys
    are expected to be unique integers; a row with a null key is left whole
    and makes no other row's window a repeat.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = source.where("id IS NOT NULL AND text IS NOT NULL")
    bits = docs.sparkSession.sparkContext.broadcast(repeated_anchors(known, size))
    windows = known.mapInArrow(_candidates(bits, size), "window long, id long, place int")
    first = reliable_checkpoint(windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                                .where("first < last").select("window", "first"))
    places = reliable_checkpoint(windows.join(first, "window").where("id > first").groupBy("id").agg(F.collect_list("place").alias("places")))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def keep(text: pa.Array, places: pa.Array) -> pa.Array:
        rows = [_keep(t, p, size) for t, p in zip(text.to_pylist(), places.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept"])

    return (source.join(places, "id", "left").select(F.col("id").alias(key), keep("text", "places").alias("_kept"))
            .select(key, "_kept.*"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document once the 50-word passages of earlier documents are gone."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
