"""Sample tables generated from formulas on a row index, for trying the jobs.

Rows are generated with ``spark.range`` and column expressions, so the
generation itself is distributed; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sample_star_tables(spark: SparkSession, lines: int = 100, products: int = 10, regions: int = 5,
                       today: _dt.date | None = None) -> dict[str, DataFrame]:
    """Order lines, products and regions of the sample star.

    Line i (1-based) is order i for product ``i % 10 + 1`` in region
    ``i % 5 + 1``, quantity ``i % 10 + 1``, unit price ``i % 100 + 10``, dated
    ``(3 i) % 365`` days before ``today``.  Product i is in category
    ``i % 5 + 1``.
    """
    today = today or _dt.date.today()
    i = F.col("id")
    order_lines = spark.range(1, lines + 1).select(
        i.alias("order_id"),
        (i % products + 1).alias("product_id"),
        (i % regions + 1).alias("region_id"),
        (i % 10 + 1).cast("int").alias("quantity"),
        (i % 100 + 10).cast("decimal(10,2)").alias("price"),
        F.date_sub(F.lit(today), ((3 * i) % 365).cast("int")).alias("order_date"),
        F.lit(_dt.datetime.combine(today, _dt.time())).cast("timestamp").alias("loaded_at"),
    )
    product_rows = spark.range(1, products + 1).select(
        i.alias("product_id"), (i % 5 + 1).alias("category_id"),
        F.concat(F.lit("Product_"), i.cast("string")).alias("product_name"))
    region_rows = spark.range(1, regions + 1).select(
        i.alias("region_id"), F.concat(F.lit("Region_"), i.cast("string")).alias("region_name"))
    return {"order_lines": order_lines, "products": product_rows, "regions": region_rows}


def sample_product_sales(spark: SparkSession, rows: int = 1000, products: int = 100,
                         first_day: _dt.date = _dt.date(2023, 1, 1)) -> DataFrame:
    """Product sales: row i sells ``100 + i % 500`` of ``PROD_<i % 100>`` on ``first_day + i % 365``."""
    i = F.col("id")
    return spark.range(0, rows).select(
        F.concat(F.lit("PROD_"), (i % products).cast("string")).alias("product_id"),
        (100 + i % 500).cast("float").alias("sales"),
        F.date_add(F.lit(first_day), (i % 365).cast("int")).alias("sale_date"))


def write_samples(tables: dict[str, DataFrame], data_dir: str) -> str:
    """Write sample tables as ``<data_dir>/<name>.parquet`` so the jobs can read them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return data_dir
