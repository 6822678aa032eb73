"""Mix sources of documents to target weights by systematic sampling.

A source's documents are laid in a row, each as long as its expected number
of copies; one random offset per source places marks one unit apart, and a
document is taken once for every mark inside it.  The row is sorted by size
class, so every stretch of marks sees all sizes and the words taken stay
within about one large document of the target.

The row's prefix sums come in two steps: counts per stratum (source, size
class, hash salt), summed over the strata of a source, and a row number within
the stratum.  A source or a size that holds most rows is thereby spread over
many tasks, and only small strata are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.sources.workspace import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, source: str, size: str, *, weights: Sequence[float] = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(_source, _source_size, _source_rows, _target) per source of ``docs``.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` times all sizes by them.  A target ends at ``most`` times its
    source's size; what is over goes to the other sources by weight until no
    target is above.  That level is found in closed form: in the order in which
    sources fill up, a source is full if the level reached there would fill it.
    """
    totals = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(size).alias("_source_size"), F.count("*").alias("_source_rows"))
    turn = F.row_number().over(W.orderBy(F.col("_source").asc_nulls_last())) - 1
    weighted = (totals.withColumn("_weight", F.element_at(
                    F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
                .withColumn("_full", F.col("_source_size") * F.lit(float(most)))
                .withColumn("_fills_at", F.col("_full") / F.col("_weight")))
    filling = W.orderBy("_fills_at", F.col("_source").asc_nulls_last())
    earlier = F.coalesce(F.sum("_full").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("_weight").over(filling.rowsBetween(W.currentRow, W.unboundedFollowing))
    everything = F.sum("_source_size").over(W.partitionBy())
    levels = weighted.withColumn("_level", (everything * F.lit(float(share)) - earlier) / later)
    level = F.max(F.when(F.col("_level") < F.col("_fills_at"), F.col("_level"))).over(W.partitionBy())
    return levels.select("_source", "_source_size", "_source_rows",
                         F.least("_full", F.coalesce(level * F.col("_weight"), "_full")).alias("_target"))


def mix_sources(docs: DataFrame, size: str, source: str = "source", *, weights: Sequence[float] = WEIGHTS,
                share: float = 1.5, most: float = 2.0, seed: int = 20240601) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``size`` names a column of non-negative sizes (null: 0).  No row is taken
    more than ``most`` times, rounded up.  Rows without size are sampled like
    the others and add nothing.  A null source is a source of its own.  The
    same rows and seed give the same copies whatever the partitioning; fully
    equal rows are interchangeable.  Columns named ``source_size``, ``target``
    or ``copies`` are replaced; names beginning with ``_`` are reserved.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn(size, F.coalesce(size, F.lit(0)))
    targets = reliable_checkpoint(source_targets(docs, source, size, weights=weights, share=share, most=most))
    largest = targets.agg(F.max("_source_rows")).first()[0] or 0
    salts = max(64, int(largest ** 0.5 / 4))

    stratum = ["_key", "_is_null", "_class", "_salt"]
    keyed = (docs.withColumn("_key", F.coalesce(source, F.lit(""))).withColumn("_is_null", F.col(source).isNull())
             .withColumn("_class", F.floor(F.log2(F.col(size) + 1) * 4).cast("int"))
             .withColumn("_hash", F.xxhash64(F.lit(seed), *docs.columns))
             .withColumn("_salt", F.pmod("_hash", F.lit(salts))))
    strata = keyed.groupBy(*stratum).agg(F.count("*").alias("_rows"))
    row = W.partitionBy("_key", "_is_null").orderBy("_class", "_salt")
    before = F.coalesce(F.sum("_rows").over(row.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rates = targets.select(F.coalesce("_source", F.lit("")).alias("_key"), F.col("_source").isNull().alias("_is_null"),
                           F.col("_source_size").alias("source_size"), F.col("_target").alias("target"))
    placed = strata.withColumn("_before", before).drop("_rows").join(rates, ["_key", "_is_null"])

    number = F.row_number().over(W.partitionBy(*stratum).orderBy("_hash"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_key", "_is_null"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    end = F.col("_before") + F.col("_number")
    return (keyed.withColumn("_number", number).join(placed, stratum)
            .withColumn("copies", F.floor(rate * end + offset) - F.floor(rate * (end - 1) + offset))
            .select(*docs.columns, "source_size", "target", "copies"))


def mixed_word_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sized, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
