"""Find periodic runs of words in a text, such as a line or a phrase repeated over and over.

A run of period q and at least 2q words matches itself shifted by q over at
least q words, and a run of ``least`` words over at least half of them.  So
every run has a k-gram of that guaranteed overlap that occurs again q words on.
The k-grams of a text are indexed, pairs of occurrences in the same text name a
diagonal (a start and a lag), and the match is extended along it both ways.
For each lag the furthest word covered so far is kept, so a match that is
already known isn't extended again.

Longer lags guarantee longer overlaps and are sought with longer k-grams.  A
k-gram that occurs again within half its length is periodic itself; of such a
cluster only the last place starts a pair.  Every run still has a pair, and the
pairs stay in proportion to the text, however repetitive it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W

#: Fewest words of a run.
LEAST = 12
# Bytes of text searched at once.
TEXT_BYTES = 1 << 19


def _repeated(gram: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose k-gram occurs more than once, by k-gram and place, and a number for each k-gram."""
    order = np.argsort(gram, kind="stable")
    gram, at = gram[order], at[order]
    new = np.append(True, gram[1:] != gram[:-1])[:len(gram)]
    group = np.cumsum(new) - 1
    several = np.bincount(group)[group] > 1
    return at[several], group[several]


def _seeds(w: W.Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place) of matching k-grams, at least one on the diagonal of every run."""
    hashes, total = W.RunHashes(w), len(w.hash)
    text = w.text
    end = np.repeat(w.first + w.count, w.count)
    size = (least + 1) // 2
    at = np.flatnonzero(end - np.arange(total) >= size)
    gram = W.mix(hashes(at, size) + text[at].astype(np.uint64))
    lags, places = [], []
    dense = W.mix(np.arange(total, dtype=np.uint64) + np.uint64(1 << 63))  # all different where no k-gram starts
    dense[at] = gram
    for lag in range(1, min(2 * size, total)):
        match = dense[:-lag] == dense[lag:]
        match[1:] &= ~match[:-1]
        found = np.flatnonzero(match)
        lags.append(np.full(len(found), lag))
        places.append(found)
    at, group = _repeated(gram, at)
    while len(at):
        place = group * total + at  # ascending
        isolated = np.append((group[1:] != group[:-1]) | (2 * np.diff(at) > size), True)
        starts = np.flatnonzero(isolated)
        low = np.searchsorted(place, place[starts] + 2 * size)
        high = np.searchsorted(place, np.minimum(place[starts] + 4 * size, (group[starts] + 1) * total))
        number = np.maximum(high - low, 0)
        left = np.repeat(starts, number)
        right = np.arange(len(left)) + np.repeat(low - (np.cumsum(number) - number), number)
        lags.append(at[right] - at[left])
        places.append(at[left])
        size *= 2
        at = np.sort(at[end[at] - at >= size])
        at, group = _repeated(W.mix(hashes(at, size) + text[at].astype(np.uint64)), at)
    return np.concatenate([np.zeros(0, np.int64), *lags]), np.concatenate([np.zeros(0, np.int64), *places])


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of ``a`` equal those of ``b``."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        stop = min(done + step, size)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, 2 * step
    return size


def find_runs(w: W.Words, least: int = LEAST) -> np.ndarray:
    """Rows (text, start, length, period) of all periodic runs, by text, start and period.

    A run is a stretch of at least ``least`` words, and twice its smallest
    period, that no neighbouring word extends.  ``start`` counts in its text.
    """
    first, text = w.first, w.text
    lags, places = _seeds(w, least)
    order = np.lexsort((places, lags))
    found, last_lag, covered = [], 0, 0
    for lag, i in zip(lags[order].tolist(), places[order].tolist()):
        if lag != last_lag:
            last_lag, covered = lag, 0
        if i < covered:
            continue
        low = int(first[text[i]])
        high = low + int(w.count[text[i]])
        begin = i - _reach(w.hash[low:i][::-1], w.hash[low + lag:i + lag][::-1])
        covered = i + _reach(w.hash[i:high - lag], w.hash[i + lag:high])
        length = covered - begin + lag
        if length >= max(least, 2 * lag):
            found.append((begin, length, lag))
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.array(sorted(found), np.int64)
    # The same stretch also repeats at multiples of its period.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    at = text[runs[:, 0]]
    return np.column_stack([at, runs[:, 0] - first[at], runs[:, 1:]])


def _collapsed(text: str | None, runs: np.ndarray) -> str:
    """The words of a text joined by one space, each run cut to its first period."""
    words = (text or "").encode().split()  # bytes split at exactly the separators of words
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(least: int = LEAST):
    """Column function from text to (runs, collapsed).

    ``runs`` lists (start, length, period) in words, by start and period; see
    ``find_runs``.  ``collapsed`` has the text's words joined by one space,
    without those that any run holds after its first period.  A null text is
    read as empty: no runs, an empty string.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(text: pa.Array) -> pa.Array:
        lists, kept = [], []
        for lo, hi in W.slices(text, TEXT_BYTES):
            runs = find_runs(W.words(text[lo:hi]), least)
            cuts = np.searchsorted(runs[:, 0], np.arange(hi - lo + 1))
            for t, a, b in zip(text[lo:hi], cuts, cuts[1:]):
                lists.append([{"start": s, "length": n, "period": p} for _, s, n, p in runs[a:b].tolist()])
                kept.append(_collapsed(t.as_py(), runs[a:b]))
        return pa.StructArray.from_arrays([pa.array(lists, kind), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return search


def longest_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """(key, runs, collapsed, n_runs, start, length, period, exponent_milli) per row of ``docs``.

    The longest run is described, of equal ones the first and then the one
    with the smallest period; without runs these four are null.
    ``exponent_milli`` is how many times the period fits, in thousandths.
    Each row is judged alone, so null and repeated keys are fine, and other
    columns are left out.
    """
    searched = docs.select(F.col(key).alias(key), periodic_runs(least)(F.col(text)).alias("found")).select(key, "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = best["length"], -best["col2"], -best["col3"]
    return searched.select(key, "runs", "collapsed", F.size("runs").cast("long").alias("n_runs"), start.alias("start"),
                           length.alias("length"), period.alias("period"),
                           F.floor(1000 * length / period).alias("exponent_milli"))
