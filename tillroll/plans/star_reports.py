"""Jobs over the sales star: order_lines, products and regions.

Each job reads its inputs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and returns a lazy DataFrame; nothing is collected.  ``as_of`` defaults to
today, so a scheduled run always reports the trailing window ending now.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import resolve_as_of
from tillroll.operators import star
from tillroll.sources.tables import read_input, read_inputs

STAR_TABLES = ("order_lines", "products", "regions")


def _star(spark: SparkSession, data_dir: str):
    return read_inputs(spark, data_dir, *STAR_TABLES)


def top_categories_by_region(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                             months: int = 12, k: int = 3) -> DataFrame:
    """Top ``k`` categories by revenue in each region over the trailing ``months``."""
    lines, products, regions = _star(spark, data_dir)
    return star.top_categories(star.trailing_lines(lines, resolve_as_of(as_of), months), products, regions, k)


def category_revenue(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                     months: int = 12) -> DataFrame:
    """Every category of every region in the trailing window, ranked, without the top-k cut."""
    lines, products, regions = _star(spark, data_dir)
    return star.category_revenue(star.trailing_lines(lines, resolve_as_of(as_of), months), products, regions)


def star_line_revenue(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                      months: int = 12) -> DataFrame:
    """Each trailing-window line joined to its product listings and region, with its revenue."""
    lines, products, regions = _star(spark, data_dir)
    return star.star_lines(star.trailing_lines(lines, resolve_as_of(as_of), months), products, regions)


def revenue_overflow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose revenue does not fit DECIMAL(10,2) and is therefore nulled."""
    return star.revenue_overflow_lines(read_input(spark, data_dir, "order_lines"))


def check_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the star joins lose to missing keys or multiply through repeated keys."""
    lines, products, regions = _star(spark, data_dir)
    return (star.join_key_accounting(lines.select("product_id"), products, "products", "product_id")
            .unionByName(star.join_key_accounting(lines.select("region_id"), regions, "regions", "region_id")))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per region and category over the whole history."""
    lines, products, regions = _star(spark, data_dir)
    return star.monthly_category_revenue(lines, products, regions)


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of each category and its share of its region's revenue that month."""
    lines, products, regions = _star(spark, data_dir)
    return star.category_share_trend(lines, products, regions)


def region_revenue_share(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                         months: int = 12) -> DataFrame:
    """Each region's trailing-window revenue and its share of all regions."""
    lines, products, regions = _star(spark, data_dir)
    return star.region_revenue_share(star.trailing_lines(lines, resolve_as_of(as_of), months), products, regions)


def top_products_by_region(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                           months: int = 12, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products per region in the trailing window, ties kept."""
    lines = read_input(spark, data_dir, "order_lines")
    regions = read_input(spark, data_dir, "regions")
    return star.top_products(star.trailing_lines(lines, resolve_as_of(as_of), months), regions, k)


def order_value_by_region(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                          months: int = 12) -> DataFrame:
    """Distinct orders, revenue and revenue per order in each region."""
    lines = read_input(spark, data_dir, "order_lines")
    regions = read_input(spark, data_dir, "regions")
    return star.order_value_by_region(star.trailing_lines(lines, resolve_as_of(as_of), months), regions)


def preview_top_categories(spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None,
                           months: int = 12, k: int = 3, n: int = 20) -> DataFrame:
    """First ``n`` rows of the top categories in display order (region, rank, category)."""
    top = top_categories_by_region(spark, data_dir, as_of, months, k)
    return top.orderBy(F.col("region_id").asc_nulls_first(), F.col("category_rank").asc_nulls_first(),
                       F.col("category_id").asc_nulls_first()).limit(int(n))


def table_row_counts(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """Row count of each input table of a top-categories run, in one result."""
    counts = [read_input(spark, data_dir, t).agg(F.lit(t).alias("table_name"),
                                                  F.count(F.lit(1)).alias("row_count"))
              for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
