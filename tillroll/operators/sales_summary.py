"""Product sales summaries over a date range.

Rows count when ``sale_date`` lies between the two dates, both ends
included; null dates never count and a reversed range selects nothing.
Product codes are grouped exactly as stored (case and spaces matter, null
is its own group).  Totals are doubles and are never narrowed back to the
single precision of the stored amounts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import canonical_code


def exact_sum_sql(c: str) -> str:
    """SQL for the sum of a float or double column, returned as a double.

    Amounts below 1e10 are summed as exact decimals and converted once, so a
    total does not depend on how rows are split across tasks: recomputing the
    same summary (on a retry, or from an exported copy) gives the same bits.
    A group that holds NaN, an infinity or a larger amount, or whose exact sum
    leaves the decimal's range, is summed in doubles.
    """
    value = f"CAST({c} AS DOUBLE)"
    exact = f"TRY_SUM(CASE WHEN abs({value}) < 1e10 THEN CAST({value} AS DECIMAL(38,18)) END)"
    return (f"CASE WHEN COALESCE(BOOL_AND(abs({value}) < 1e10), TRUE) THEN COALESCE(CAST({exact} AS DOUBLE), SUM({value})) "
            f"ELSE SUM({value}) END")


def exact_sum(c: str) -> Column:
    """``exact_sum_sql`` as a column."""
    return F.expr(exact_sum_sql(c))


def in_range(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    return sales.where(F.col("sale_date").between(F.lit(start), F.lit(end)))


def product_totals(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per product code with the sum of its non-null sales (null when all are null)."""
    return (in_range(sales, start, end)
            .groupBy("product_id")
            .agg(exact_sum("sales").alias("total_sales")))


def non_null_totals(totals: DataFrame) -> DataFrame:
    """The totals copied to the detail table: same grain, null totals removed."""
    return totals.where(F.col("total_sales").isNotNull())


def bound_product_totals(spark: SparkSession, view: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Product totals written as SQL with the dates bound as parameters, never pasted in."""
    return spark.sql(
        f"SELECT product_id, {exact_sum_sql('sales')} AS total_sales "
        f"FROM {view} "
        "WHERE sale_date BETWEEN :start_date AND :end_date GROUP BY product_id",
        args={"start_date": start, "end_date": end},
    )


def range_row_count(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows of the range and whether it is empty, as one row."""
    n = F.count_if(F.col("sale_date").between(F.lit(start), F.lit(end)))
    return sales.agg(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        n.cast("bigint").alias("rows_in_range"),
        (n == 0).alias("empty"),
    )


def code_variants(sales: DataFrame) -> DataFrame:
    """Canonical codes stored under two or more distinct spellings.

    Rows are first counted per stored spelling (a hot code becomes one row
    per spelling before the shuffle), then grouped by canonical code.
    """
    per_spelling = (sales.where(F.col("product_id").isNotNull())
                    .groupBy("product_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_spelling.groupBy(canonical_code("product_id").alias("canonical_code"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
            .where(F.col("spellings") >= 2))
