"""The sales star: order lines joined to products and regions.

Every trailing-window report starts from the same line selection:

* keep lines whose ``order_date`` is on or after ``as_of`` minus ``months``
  calendar months (no upper bound; null dates drop);
* value each line (``functions.money.line_revenue``);
* inner-join ``product_id`` to products and ``region_id`` to regions.  Null
  or unmatched keys drop out; a product listed n times contributes each of
  its lines n times, once under each listing's category.

Reports that only need totals do not join line by line.  They first total
the lines per (product_id, region_id) -- Spark combines these partial sums
map-side, so a product holding a tenth of all lines becomes one row per
region before any shuffle -- and only then join the much smaller partial
totals to products and regions.  Summing partial totals once per product
listing gives exactly the bag semantics of the line-level join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, trailing_cutoff
from tillroll.functions.money import (exact_line_revenue, line_revenue, mean_of_total,
                                      revenue_overflows, total)
from tillroll.operators.joins import join_dimension
from tillroll.operators.ranking import rank_within_group, top_k_per_group

# Regions never grow past a few dozen rows; anything bigger is joined by shuffle.
REGION_BROADCAST_ROWS = 10_000


def trailing_lines(order_lines: DataFrame, as_of: _dt.date, months: int = 12) -> DataFrame:
    """Order lines in the trailing window, with their revenue."""
    return (order_lines
            .where(F.col("order_date") >= trailing_cutoff(as_of, months))
            .withColumn("revenue", line_revenue("quantity", "price")))


def valued_lines(order_lines: DataFrame) -> DataFrame:
    """All order lines with their revenue (no date filter)."""
    return order_lines.withColumn("revenue", line_revenue("quantity", "price"))


def product_listings(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id")


def region_keys(regions: DataFrame) -> DataFrame:
    return regions.select("region_id")


def join_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join to the region dimension; it adds no column but drops unknown regions."""
    return join_dimension(df, region_keys(regions), "region_id", broadcast_rows=REGION_BROADCAST_ROWS)


def star_lines(lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per (order line, matching product listing) in a known region."""
    joined = join_dimension(lines, product_listings(products), "product_id", salt_hot_keys=True)
    joined = join_regions(joined, regions)
    return joined.select("order_id", "product_id", "category_id", "region_id", "order_date", "revenue")


def partial_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue sum, count of valued lines and count of lines per ``keys``."""
    return lines.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("valued_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def category_totals(lines: DataFrame, products: DataFrame, regions: DataFrame,
                    extra_keys: list[str] | None = None) -> DataFrame:
    """Totals per (region_id, category_id[, extra keys]) with bag join semantics.

    Columns: region_id, category_id, *extra_keys, total_revenue (null when no
    line has a revenue), valued_lines, lines (joined rows, repeats counted).
    """
    extra = list(extra_keys or [])
    partial = partial_totals(lines, ["product_id", "region_id", *extra])
    partial = join_regions(partial, regions)
    joined = partial.join(product_listings(products), "product_id", "inner")
    return joined.groupBy("region_id", "category_id", *extra).agg(
        total(F.sum("revenue_sum")).alias("total_revenue"),
        F.sum("valued_lines").alias("valued_lines"),
        F.sum("lines").alias("lines"),
    )


def with_average(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_order_value", mean_of_total("total_revenue", "valued_lines"))


RESULT_COLUMNS = ["region_id", "category_id", "total_revenue", "avg_order_value", "category_rank"]


def category_revenue(lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Every category in every region with its total, per-line average and rank."""
    ranked = rank_within_group(with_average(category_totals(lines, products, regions)),
                               "region_id", "total_revenue", "category_rank")
    return ranked.select(*RESULT_COLUMNS)


def top_categories(lines: DataFrame, products: DataFrame, regions: DataFrame, k: int = 3) -> DataFrame:
    """Categories ranked ``<= k`` by revenue in each region, ties kept."""
    ranked = top_k_per_group(with_average(category_totals(lines, products, regions)),
                             "region_id", "total_revenue", "category_rank", k)
    return ranked.select(*RESULT_COLUMNS)


def monthly_category_revenue(order_lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and joined line count per region, category and calendar month."""
    lines = (valued_lines(order_lines).where(F.col("order_date").isNotNull())
             .withColumn("month", month_start("order_date")))
    totals = category_totals(lines, products, regions, extra_keys=["month"])
    return totals.select("region_id", "category_id", "month", "total_revenue", "lines")


def category_share_trend(order_lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Each category's monthly revenue and its share of its region's revenue that month.

    The share window is partitioned by (region, month), so it holds at most
    one row per category.
    """
    monthly = monthly_category_revenue(order_lines, products, regions)
    region_month = F.sum("total_revenue").over(Window.partitionBy("region_id", "month"))
    share = F.when(region_month != 0, F.col("total_revenue").cast("double") / region_month.cast("double"))
    return monthly.select("region_id", "month", "category_id", "total_revenue", share.alias("share"))


def region_revenue_share(lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's revenue and its share of the revenue of all regions.

    The region totals are at most one row per region, so the grand total is
    a window over that small result.
    """
    per_region = (category_totals(lines, products, regions)
                  .groupBy("region_id").agg(total(F.sum("total_revenue")).alias("total_revenue")))
    grand = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_revenue").cast("double") / grand.cast("double"))
    return per_region.select("region_id", "total_revenue", share.alias("share"))


def top_products(lines: DataFrame, regions: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products per region, ties kept; products are not joined."""
    totals = (join_regions(partial_totals(lines, ["product_id", "region_id"]), regions)
              .groupBy("region_id", "product_id")
              .agg(total(F.sum("revenue_sum")).alias("total_revenue")))
    ranked = top_k_per_group(totals, "region_id", "total_revenue", "product_rank", k)
    return ranked.select("region_id", "product_id", "total_revenue", "product_rank")


def order_value_by_region(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per order in each region.

    Lines are first totalled per (region, order) -- the shuffle is spread over
    orders, not regions -- and then counted per region.
    """
    per_order = (join_regions(lines.select("region_id", "order_id", "revenue"), regions)
                 .groupBy("region_id", "order_id").agg(F.sum("revenue").alias("revenue_sum")))
    per_region = per_order.groupBy("region_id").agg(
        F.count("order_id").alias("orders"),
        total(F.sum("revenue_sum")).alias("total_revenue"),
    )
    return per_region.withColumn(
        "avg_order_revenue",
        F.when(F.col("orders") > 0, F.col("total_revenue").cast("double") / F.col("orders")),
    )


def revenue_overflow_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines whose exact revenue does not fit the revenue type."""
    return (order_lines
            .where(revenue_overflows("quantity", "price"))
            .select("order_id", "product_id", "quantity", "price",
                    exact_line_revenue("quantity", "price").alias("exact_revenue")))


def join_key_accounting(order_lines: DataFrame, dimension: DataFrame, name: str, key: str) -> DataFrame:
    """How an inner join of order lines to one dimension loses and multiplies rows.

    Both sides are first reduced to one row per key (line count, listing
    count), so a hot key is a single row before the shuffle; a full outer
    join of the two small per-key tables then feeds one aggregate.
    """
    listings = (dimension.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_listings")))
    per_key = order_lines.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    joined = per_key.join(listings, key, "full_outer")
    lines = F.coalesce(F.col("_lines"), F.lit(0))
    matched = F.col("_listings").isNotNull()
    return joined.agg(
        F.lit(name).alias("dimension"),
        F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~matched, lines)), F.lit(0)).cast("bigint").alias("unmatched_lines"),
        F.count_if(F.col("_listings") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(matched, lines * (F.col("_listings") - 1))), F.lit(0))
        .cast("bigint").alias("extra_rows"),
    )
