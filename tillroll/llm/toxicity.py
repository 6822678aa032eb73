"""Toxicity scores from gradient-boosted trees over dense text features.

Features: densities of a plain and of a learned lexicon, lexicon words near a
second-person pronoun, capitals, punctuation, and lexicon words that show only
once digits and signs are read as the letters they stand for.  Isotonic
regression on held-back rows turns the trees' margin into a probability.
Training takes a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.sources.workspace import reliable_checkpoint

#: Labelled rows used for training, at most about so many.
TRAINING_ROWS = 6_000
LEARNED_WORDS = 150
NEAR = 4
# Common insults, in English, German, French and Spanish.
INSULTS = ("clown disgusting dumb filthy fool garbage hate idiot jerk loser moron pathetic scum stupid trash ugly "
           "worthless abschaum dumm idioten versager widerlich connard débile imbécile nul ordure basura "
           "estúpido idiota imbécil inútil").split()
SECOND_PERSON = "you your yours yourself you're du dich dir dein deine tu toi ton ta vous votre ti usted ustedes".split()

# Letters stay (A-Z as a-z), other ASCII signs separate words.
LETTERS = W.LOWER.copy()
LETTERS[[i for i in range(128) if not chr(i).isalpha() and chr(i) != "'"]] = 32
# Also digits and signs that stand for letters become those letters.
DISGUISED = LETTERS.copy()
for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}.items():
    DISGUISED[ord(sign)] = ord(letter)

FEATURES = ("insults", "learned", "near_you", "disguised", "second_person", "capitals", "exclamations", "signs",
            "length")


def _in(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which hashes occur in a sorted table."""
    if not len(table):
        return np.zeros(len(hashes), bool)
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes


def _features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for an empty one."""
    insults, you = np.sort(W.word_hash(*INSULTS)), np.sort(W.word_hash(*SECOND_PERSON))
    plain = W.words(column, LETTERS)
    lexicon = np.union1d(insults, learned)
    texts = len(column)

    def per_text(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[flags], minlength=texts).astype(float)

    def rate(flags: np.ndarray) -> np.ndarray:
        return per_text(flags, text) / np.maximum(plain.count, 1)

    text = plain.text
    hit, addressed = _in(plain.hash, lexicon), _in(plain.hash, you)
    near = np.zeros(len(hit), bool)
    for k in range(1, NEAR + 1):
        same = text[k:] == text[:-k]
        near[k:] |= addressed[:-k] & same
        near[:-k] |= addressed[k:] & same
    read = W.words(column, DISGUISED)
    hidden = np.maximum(per_text(_in(read.hash, lexicon), read.text) - per_text(hit, text), 0)

    data, bounds = W.string_bytes(column)
    size = np.maximum(np.diff(bounds), 1)

    def byte_rate(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / size

    return np.column_stack([
        rate(_in(plain.hash, insults)), rate(_in(plain.hash, learned)), rate(hit & near),
        hidden / np.maximum(plain.count, 1), rate(addressed), byte_rate((data >= 65) & (data <= 90)),
        byte_rate(data == 33), byte_rate((data > 32) & (data < 48)), np.log1p(plain.count)])


def feature_column(learned: np.ndarray):
    """Column function from text to its features as an array."""

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        rows = [_features(text[lo:hi], learned) for lo, hi in W.slices(text)]
        table = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
        bounds = pa.array(np.arange(len(text) + 1, dtype=np.int32) * len(FEATURES))
        return pa.ListArray.from_arrays(bounds, pa.array(table.ravel()))

    return features


def _word_labels(batches):
    """Per batch: each distinct word with the number of texts and of toxic texts that hold it."""
    for batch in batches:
        w = W.words(batch.column("text"), LETTERS)
        toxic = batch.column("_toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        pairs = np.unique(np.column_stack([w.hash.view(np.int64), w.text]), axis=0)
        word, at = np.unique(pairs[:, 0], return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(word), pa.array(np.bincount(at, minlength=len(word)).astype(np.int64)),
             pa.array(np.bincount(at, toxic[pairs[:, 1]], len(word)).astype(np.int64))], ["word", "texts", "toxic"])


def learn_lexicon(rows: DataFrame, size: int = LEARNED_WORDS) -> np.ndarray:
    """Sorted hashes of the words most typical of toxic texts, ``size`` at most."""
    counts = rows.mapInArrow(_word_labels, "word long, texts long, toxic long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    share = rows.agg(F.avg("_toxic")).first()[0] or 0.0
    surplus = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share) + 1)
    best = (counts.where((F.col("toxic") >= 5) & (F.col("toxic") >= F.col("texts") * 0.5) & (surplus > 5))
            .orderBy(surplus.desc(), "word").limit(size).select("word").collect())
    return np.sort(np.array([r["word"] for r in best], np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``toxicity``, the calibrated probability (0 to 1) that a text is toxic.

    ``labelled`` has ``key`` and ``toxic`` (0 or 1; null rows are left out) of
    texts in ``docs``; about ``rows`` of them, chosen by a hash of the key,
    train the model.  Without labels of both kinds the density of insults
    alone gives the score.  Null and empty texts are scored like any other.
    """
    spark = docs.sparkSession
    known = labelled.where(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.max("toxic").cast("double").alias("_toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = known.withColumn("_place", place).where(F.col("_place") < share)
    # About `rows` pairs of a key and a label: small enough to send everywhere.
    sample = reliable_checkpoint(docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
                                 .join(F.broadcast(chosen), key)
                                 .select("text", "_toxic", (F.col("_place") > 0.7 * share).alias("_held")))
    kinds = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    if len(kinds) < 2:
        density = feature_column(np.zeros(0, np.uint64))(text)[0]
        return docs.withColumn("toxicity", F.least(F.lit(1.0), density * 100))

    learned = learn_lexicon(sample.where("NOT _held"))
    features = feature_column(learned)
    ready = reliable_checkpoint(sample.select(array_to_vector(features("text")).alias("_features"), "_toxic", "_held")
                                .coalesce(spark.sparkContext.defaultParallelism))
    trees = GBTClassifier(featuresCol="_features", labelCol="_toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1,
                          predictionCol="_predicted").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    model = trees.fit(ready.where("NOT _held"))
    margin = vector_to_array("_probability")[1]
    held = model.transform(ready).where("_held").withColumn("_margin", margin)
    if held.select("_toxic").distinct().count() < 2:  # too few rows to hold some back
        held = model.transform(ready).withColumn("_margin", margin)
    calibrate = IsotonicRegression(featuresCol="_margin", labelCol="_toxic", predictionCol="toxicity").fit(held)
    scored = model.transform(docs.drop("toxicity").withColumn("_features", array_to_vector(features(text))))
    scored = calibrate.transform(scored.withColumn("_margin", margin))
    return scored.drop("_features", "_raw", "_probability", "_predicted", "_margin")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
