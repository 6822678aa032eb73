"""Data-quality, sketch and sampling jobs over the order lines and customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import identity, quality, sketches
from tillroll.sources.tables import read_input

INPUT_TABLES = ("order_lines", "products", "regions", "product_sales", "shop_customers", "shop_orders",
                "transaction_feed", "control_log", "revenue_versions")


def late_arriving_lines(spark: SparkSession, data_dir: str, allowed_days: int = 1) -> DataFrame:
    """Per load day: lines, lines later than allowed after their order date, and the worst delay."""
    return quality.late_arriving_lines(read_input(spark, data_dir, "order_lines"), allowed_days)


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once, with their number of copies."""
    return quality.duplicate_order_lines(read_input(spark, data_dir, "order_lines"))


def daily_revenue_with_lateness(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Daily revenue per region from lines that arrived within the allowed lateness."""
    return quality.daily_revenue_with_lateness(read_input(spark, data_dir, "order_lines"),
                                               read_input(spark, data_dir, "regions"), lateness_days)


def approx_distinct_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products sold per region over the whole history."""
    lines = read_input(spark, data_dir, "order_lines")
    return sketches.approx_distinct_per_group(lines, "region_id", "product_id")


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue per category."""
    lines = sketches.category_line_revenue(read_input(spark, data_dir, "order_lines"),
                                           read_input(spark, data_dir, "products"))
    return sketches.revenue_quantiles(lines, "category_id")


def approx_heavy_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with estimated line counts."""
    return sketches.heavy_hitters(read_input(spark, data_dir, "order_lines"), "product_id", share)


def sample_order_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of order lines.

    A row is drawn by a hash of the seed, its file and its place there, so
    the sample does not depend on how files are split into tasks.
    """
    lines = read_input(spark, data_dir, "order_lines")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return lines.where(draw < F.lit(int(fraction * (1 << 40)))).select(*lines.columns)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records grouped into people by shared ids and emails."""
    return identity.identity_clusters(read_input(spark, data_dir, "shop_customers"))


def profile_tables(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = INPUT_TABLES) -> DataFrame:
    """Rows, nulls, distinct values and the most frequent value's rows for every column of the input tables."""
    profiles = [quality.column_profile(read_input(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
                for t in tables]
    return reduce(DataFrame.unionByName, profiles)
