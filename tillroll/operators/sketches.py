"""Approximate aggregates for dashboards over the full history.

* distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which are
  exact for small groups and within about 1% at lgK = 14;
* quantiles use Spark's ``percentile_approx`` (a mergeable quantile
  summary combined map-side);
* heavy hitters use Misra-Gries summaries: every task keeps at most k
  counters, so the shuffle is k rows per task whatever the data size, and
  each estimate is low by at most rows / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.sources.workspace import reliable_checkpoint

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per non-null ``group``."""
    return (df.where(F.col(group).isNotNull())
            .groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias("distinct_products")))


def revenue_quantiles(lines: DataFrame, group: str, quantiles=(0.5, 0.9, 0.99),
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of non-null revenue per group."""
    valued = lines.where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), list(quantiles), accuracy)
    out = valued.groupBy(group).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(group, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries_summary(key: str, k: int):
    """The per-task summary function handed to ``mapInPandas``.

    Built as a closure with its own imports, so it is shipped to the Python
    workers by value and does not need this package installed there.
    """

    def reduce_counters(counts, k):
        # Keep the k largest counters, each lowered by the (k+1)-th largest.
        if len(counts) <= k:
            return counts
        top = counts.nlargest(k + 1)
        reduced = top.iloc[:k] - top.iloc[-1]
        return reduced[reduced > 0]

    def summarize(batches):
        import pandas as pd

        counters = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            rows += len(b)
            counters = counters.add(b[key].dropna().value_counts(), fill_value=0).astype("int64")
            if len(counters) > 8 * k:
                counters = reduce_counters(counters, k)
        counters = reduce_counters(counters, k)
        yield pd.DataFrame({key: pd.Series(counters.index, dtype=object), "counter": counters.values,
                            "part_rows": 0, "is_total": False})
        # The task's row count travels as one marker row.
        yield pd.DataFrame({key: pd.Series([None], dtype=object), "counter": [0], "part_rows": [rows],
                            "is_total": [True]})

    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of rows, with estimated counts.

    Every key with count >= share x rows is returned; no key with count below
    (share - error) x rows is; estimates are low by at most error x rows.
    """
    k = int(1.0 / error)
    key_type = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, counter bigint, part_rows bigint, is_total boolean"
    summarize = _misra_gries_summary(key, k)

    summaries = df.select(key).mapInPandas(summarize, schema)
    # The merged summaries are at most k rows per task; checkpointing them
    # keeps the data scan to a single pass while the row total is read.
    merged = reliable_checkpoint(
        summaries.groupBy(key, "is_total").agg(F.sum("counter").alias("est_lines"),
                                               F.sum("part_rows").alias("_rows")))
    n = merged.where("is_total").agg(F.sum("_rows")).first()[0] or 0
    threshold = max((share - error) * n, 1)
    return (merged.where(~F.col("is_total") & (F.col("est_lines") >= F.lit(threshold)))
            .select(key, F.col("est_lines").cast("bigint")))


def category_line_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line joined to its product listings, with its revenue (all dates)."""
    from tillroll.operators.joins import join_dimension

    lines = order_lines.select("product_id", line_revenue("quantity", "price").alias("revenue"))
    listings = products.select("product_id", "category_id")
    return join_dimension(lines, listings, "product_id", salt_hot_keys=True)
