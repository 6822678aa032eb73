"""Comparing a Spark result with a DuckDB reference result as bags of rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ("order_lines", "products", "regions", "product_sales", "shop_customers", "shop_orders",
          "transaction_feed", "control_log", "revenue_versions")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, f"{decimal.Decimal(v):.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (_dt.datetime, _dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def assert_same_bag(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck_rows(data_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs reference {len(expected)}"
    def key(row):
        return tuple(_norm(v) for v in row)

    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n spark     {a}\n reference {e}"
