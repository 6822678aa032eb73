"""Language identification with interpolated Kneser-Ney character models.

One model per language, learned from a bounded sample of labelled texts.  The
models of all languages share sorted arrays of n-gram hashes: one search finds
an n-gram's probability in every language.  A text gets the language with the
lowest cross-entropy per character; one that is unlike all texts seen in that
language is marked as rejected, at a limit taken from held-back texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.sources.workspace import reliable_checkpoint

ORDER = 4
DISCOUNT = 0.75
# Bytes of text scored at once.
TEXT_BYTES = 1 << 19
UNKNOWN = 1e-5  # share of a character never seen
#: Labelled texts per language used for learning, about so many.
SAMPLE_ROWS = 600
NO_LANGUAGE = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x30000)] + [False])


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as numbers, runs of anything else as 32, and how many each text has.

    Every text begins with a 32.
    """
    code = np.frombuffer("\n".join(["", *(t.lower().replace("\n", " ") for t in texts)]).encode("utf-32-le"), np.uint32)
    first = code == 10
    letter = _letters()[np.minimum(code, 0x30000)]
    kept = letter | first
    kept[1:] |= letter[:-1]
    counts = np.diff(np.append(np.flatnonzero(first[kept]), np.count_nonzero(kept)))
    return np.where(letter, code, 32)[kept].astype(np.uint64), counts


def _hashes(characters: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ORDER characters ending at each position; the start is padded with 32."""
    out, h = [], np.zeros(len(characters), np.uint64)
    for k in range(ORDER):
        back = np.concatenate([np.full(min(k, len(characters)), 32, np.uint64), characters[:max(len(characters) - k, 0)]])
        h = h + back * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
        out.append(W.mix(h))
    return out


def _contexts(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the 0 to ORDER - 1 characters in front of each position."""
    start = _hashes(np.full(1, 32, np.uint64))
    return [np.zeros_like(hashes[0]), *(np.concatenate([first, h[:-1]]) for first, h in zip(start, hashes[:-1]))]


def _rows_hash(grams: np.ndarray) -> np.ndarray:
    """Hash of each row of characters, as ``_hashes`` gives it for that run."""
    h = np.zeros(len(grams), np.uint64)
    for k in range(grams.shape[1]):
        h += grams[:, -1 - k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
    return W.mix(h)


class LanguageModels:
    """Character models of several languages over common sorted hash arrays.

    ``counts`` maps each language to its n-grams of ORDER characters, one row
    each, and how often they occur.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.grams: list[np.ndarray] = []  # sorted hashes of seen n-grams, by length
        self.logs: list[np.ndarray] = []  # their log probability in each language
        self.contexts: list[np.ndarray] = []
        self.backoff: list[np.ndarray] = []  # log weight of the shorter model after a context
        self.limit = np.full(len(self.languages), np.inf)
        self.sharpness = 1.0
        levels = {name: self._levels(*counts[name]) for name in self.languages}
        for k in range(1, ORDER + 1 if counts else 1):
            self._add_length([levels[name][k - 1] for name in self.languages])

    @staticmethod
    def _levels(grams: np.ndarray, number: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """N-grams of each length; the shorter count the distinct characters in front of them."""
        out = [(grams, number.astype(float))]
        for _ in range(ORDER - 1):
            grams, before = np.unique(out[0][0][:, 1:], axis=0, return_counts=True)
            out.insert(0, (grams, before.astype(float)))
        return out

    def _add_length(self, seen: list[tuple[np.ndarray, np.ndarray]]) -> None:
        rows = np.concatenate([g for g, _ in seen])
        table, at = np.unique(_rows_hash(rows), return_index=True)
        rows = rows[at]
        context_table, place = np.unique(_rows_hash(rows[:, :-1]), return_inverse=True)
        shape = (len(context_table), len(seen))
        total, kinds, direct = np.zeros(shape), np.zeros(shape), np.zeros((len(table), len(seen)))
        for i, (grams, number) in enumerate(seen):
            direct[np.searchsorted(table, _rows_hash(grams)), i] = number
            np.add.at(total[:, i], place, direct[:, i])
            np.add.at(kinds[:, i], place, direct[:, i] > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        starts = range(rows.shape[1] - 1, 0, -1)
        shorter = np.exp(self._lookup([_rows_hash(rows[:, k:]) for k in starts], [_rows_hash(rows[:, k:-1]) for k in starts],
                                      rows.shape[1] - 1, len(rows)))
        share = np.maximum(direct - DISCOUNT, 0) / np.maximum(total, 1)[place] + weight[place] * shorter
        self.grams.append(table)
        self.logs.append(np.log(share).astype(np.float32))
        self.contexts.append(context_table)
        self.backoff.append(np.log(weight).astype(np.float32))

    def _lookup(self, hashes: list[np.ndarray], contexts: list[np.ndarray], length: int, size: int) -> np.ndarray:
        """Log probability of each n-gram in every language.

        ``hashes`` has its endings by length and ``contexts`` what is left of
        them without the last character.  An unseen n-gram has the weight that
        its context leaves to the shorter model.
        """
        if not length:
            return np.full((size, len(self.languages)), np.log(UNKNOWN), np.float32)
        table, wanted = self.grams[length - 1], hashes[length - 1]
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        out = self.logs[length - 1][at]
        missing = np.flatnonzero(table[at] != wanted)
        if len(missing):
            known, context = self.contexts[length - 1], contexts[length - 1][missing]
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            weight = np.where((known[at] == context)[:, None], self.backoff[length - 1][at], np.float32(0))
            out[missing] = weight + self._lookup([h[missing] for h in hashes[:length - 1]],
                                                 [c[missing] for c in contexts[:length - 1]], length - 1, len(missing))
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in every language, and the number of characters."""
        characters, counts = _characters(texts)
        hashes = _hashes(characters)
        logs = self._lookup(hashes, _contexts(hashes), ORDER, len(characters))
        sums = np.add.reduceat(logs, np.cumsum(counts) - counts, axis=0, dtype=np.float64)
        return -sums / counts[:, None], counts

    def calibrate(self, entropy: np.ndarray, truth: np.ndarray) -> None:
        """Set the score's sharpness and each language's limit from held-back texts."""
        for i in range(len(self.languages)):
            if len(own := entropy[truth == i, i]):
                self.limit[i] = own.max() + 0.25 * own.std() + 0.05
        if len(truth):
            trials = [(np.log(self._scores(entropy, s)[np.arange(len(truth)), truth] + 1e-9).mean(), -s, s)
                      for s in 2.0 ** np.arange(-2, 8)]
            self.sharpness = float(max(trials)[2])

    @staticmethod
    def _scores(entropy: np.ndarray, sharpness: float) -> np.ndarray:
        odds = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """(language, score, rejected) of each text."""
        if not self.languages:
            return [(NO_LANGUAGE, 0.0, True)] * len(texts)
        entropy, counts = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        score = self._scores(entropy, self.sharpness)[np.arange(len(texts)), best]
        far = entropy[np.arange(len(texts)), best] > self.limit[best]
        return [(self.languages[b], float(s), bool(f)) if n > 1 else (NO_LANGUAGE, 0.0, True)
                for b, s, f, n in zip(best, score, far, counts)]


def _count_grams(batches):
    """Per batch and language: each n-gram as a string with its count."""
    for batch in batches:
        texts, names = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
        for name in np.unique(names):
            characters, _ = _characters([t for t, n in zip(texts, names) if n == name])
            padded = np.concatenate([np.full(ORDER - 1, 32, np.uint64), characters])
            _, at, number = np.unique(_hashes(characters)[-1], return_index=True, return_counts=True)
            grams = padded[at[:, None] + np.arange(ORDER)].astype(np.uint32)
            flat = grams.tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(name)] * len(at)), pa.array([flat[i:i + ORDER] for i in range(0, len(flat), ORDER)]),
                 pa.array(number)], ["lang", "gram", "number"])


def learn_languages(labelled: DataFrame, key: str = "doc_id", rows: int = SAMPLE_ROWS) -> LanguageModels:
    """Models of every non-null ``lang`` from the ``text`` of about ``rows`` rows each, chosen by a hash of ``key``.

    ``lang`` has as many values as there are languages, so their counts and
    the sample's n-grams are small.  A fifth of the sample is held back for calibration.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows / n))])[F.col("lang")]
    place = F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = reliable_checkpoint(labelled.where(place < share)
                                 .select("lang", "text", (place > 0.8 * share).alias("_held")))
    counted = (sample.where("NOT _held").select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, number long")
               .groupBy("lang", "gram").agg(F.sum("number").alias("number")).toArrow())
    names = np.array(counted.column("lang").to_pylist())
    grams = np.frombuffer("".join(counted.column("gram").to_pylist()).encode("utf-32-le"), np.uint32)
    grams = grams.reshape(-1, ORDER).astype(np.uint64)
    number = counted.column("number").to_numpy()
    models = LanguageModels({str(n): (grams[names == n], number[names == n]) for n in np.unique(names)})

    @F.arrow_udf("array<double>")
    def entropy(text: pa.Array) -> pa.Array:
        return pa.array([row.tolist() for lo, hi in W.slices(text, TEXT_BYTES)
                         for row in models.cross_entropy(text[lo:hi].to_pylist())[0]], pa.list_(pa.float64()))

    held = sample.where("_held").select("lang", entropy("text").alias("e")).collect()
    held = [r for r in held if r["lang"] in models.languages]
    models.calibrate(np.array([r["e"] for r in held]).reshape(len(held), -1),
                     np.array([models.languages.index(r["lang"]) for r in held], np.int64))
    return models


def language_of(models: LanguageModels):
    """Column function from text to (lang, score, rejected); a text without letters is ``und`` and rejected."""

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def identify(text: pa.Array) -> pa.Array:
        found = [r for lo, hi in W.slices(text, TEXT_BYTES) for r in models.identify([t or "" for t in text[lo:hi].to_pylist()])]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "rejected"])

    return identify


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of the labels, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_of(learn_languages(docs.where(~held_out)))("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
