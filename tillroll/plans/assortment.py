"""Jobs about products and their prices over all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment
from tillroll.sources import sinks
from tillroll.sources.tables import read_input, read_inputs
from tillroll.sources.workspace import Workspace, reliable_checkpoint


def price_error_impact(spark: SparkSession, data_dir: str, factor: int = assortment.SUSPECT_FACTOR,
                       review_table: str | None = None) -> DataFrame:
    """How mistaken unit prices distort the revenue ranking of categories.

    Each suspect order line is written to ``review_table`` with its product's usual price.
    """
    lines, products, regions = read_inputs(spark, data_dir, "order_lines", "products", "regions")
    prices = reliable_checkpoint(assortment.usual_prices(lines, factor))
    sinks.overwrite_table(assortment.suspect_lines(lines, prices),
                          review_table or Workspace(spark, "price_review").table("suspect_order_lines"))
    return assortment.price_error_impact(lines, products, regions, prices)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's class by its part in total revenue, mistaken prices left out."""
    lines = read_input(spark, data_dir, "order_lines")
    return assortment.product_classes(lines, reliable_checkpoint(assortment.usual_prices(lines)))


def product_affinity(spark: SparkSession, data_dir: str, min_orders: int = 20) -> DataFrame:
    """Products bought together in the same order, and how much more often than chance."""
    return assortment.bought_together(read_input(spark, data_dir, "order_lines"), min_orders)
