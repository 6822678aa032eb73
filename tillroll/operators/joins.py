"""Joins of a large fact table to a dimension.

Strategies, chosen by a size check:

* a dimension with a proven small row count is broadcast, so the fact table
  is never shuffled;
* a larger dimension is joined by a shuffle.  By default Spark's adaptive
  skew handling splits an oversized join partition into several tasks at
  run time, at no extra cost.  When hot keys are known (or requested to be
  found from a sample), fact rows of those keys are spread over several
  salt values and only the matching dimension rows are copied once per
  salt, so no single task receives a hot key's rows whatever the
  partition sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import bounded_rows
from tillroll.sources.workspace import reliable_checkpoint

# A dimension with at most this many rows is broadcast.
BROADCAST_ROWS = 2_000_000
# A key is hot when a sample shows it on at least this share of fact rows.
HOT_SHARE = 0.01
# Number of salt values a hot key is spread over.
SALT_BUCKETS = 32
SAMPLE_FRACTION = 0.001


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE,
             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Keys that hold at least ``share`` of a sample of ``fact``.

    The key column is read once: sampled counts per key are checkpointed and
    the sample size is summed from them.  At most ``1 / share`` keys can
    qualify, so the result has a proven size bound and may be broadcast.
    """
    counts = reliable_checkpoint(fact.select(key).sample(fraction=fraction, seed=seed).groupBy(key).count())
    sampled_rows = counts.agg(F.sum("count")).first()[0] or 0
    return (counts.where(F.col(key).isNotNull() & (F.col("count") >= F.lit(max(sampled_rows * share, 1.0))))
            .select(key))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, *,
                   broadcast_rows: int = BROADCAST_ROWS, salt_hot_keys: bool = False,
                   hot: DataFrame | None = None, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner equi-join of ``fact`` to ``dim`` on ``key`` with bag semantics.

    Null keys and keys missing from ``dim`` drop out; a key listed n times in
    ``dim`` yields each matching fact row n times.  A dimension above
    ``broadcast_rows`` is joined by shuffle; pass known ``hot`` keys, or
    ``salt_hot_keys=True`` to find them from a sample, to salt them.
    """
    if bounded_rows(dim, broadcast_rows):
        return fact.join(F.broadcast(dim), key, "inner")
    if hot is not None or salt_hot_keys:
        return salted_join(fact, dim, key, salt_buckets=salt_buckets, hot=hot)
    return fact.join(dim, key, "inner")


def salted_join(fact: DataFrame, dim: DataFrame, key: str, *, salt_buckets: int = SALT_BUCKETS,
                share: float = HOT_SHARE, hot: DataFrame | None = None,
                fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Shuffle join that spreads hot keys of ``fact`` over ``salt_buckets`` tasks.

    ``hot`` is a small table of hot key values; when absent it is found from
    a sample of ``fact``.
    """
    if hot is None:
        hot = hot_keys(fact, key, share, fraction=fraction)
    hot = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    # The salt is a hash of the row's own values, so a recomputed task puts
    # every row under the same salt again.
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salt_buckets)))
                               .otherwise(F.lit(0)))
                   .drop("_hot"))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(salts))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], "inner").drop("_salt")
