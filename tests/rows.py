"""Small hand-built inputs for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

ORDER_LINES_SCHEMA = ("order_id bigint, product_id bigint, region_id bigint, quantity int, "
                      "price decimal(10,2), order_date date, loaded_at timestamp")
PRODUCTS_SCHEMA = "product_id bigint, category_id bigint, product_name string"
REGIONS_SCHEMA = "region_id bigint, region_name string"
SALES_SCHEMA = "product_id string, sales float, sale_date date"


def d(s: str) -> _dt.date:
    return _dt.date.fromisoformat(s)


def ts(s: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(s)


def line(order_id, product_id, region_id, quantity, price, order_date, loaded_at="2024-06-01T00:00:00"):
    return (order_id, product_id, region_id, quantity,
            None if price is None else Decimal(price),
            None if order_date is None else d(order_date),
            ts(loaded_at))


def write_tables(spark, folder: str, **tables) -> str:
    """Write each (rows, schema) pair as ``<folder>/<name>.parquet``; returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
