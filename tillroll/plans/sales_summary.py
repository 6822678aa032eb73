"""Product sales summary jobs over ``product_sales``.

``process_sales_data`` is the scheduled job: it totals every product's
sales in a date range and appends the totals to ``summary_table`` and the
non-null totals to ``detailed_sales_summary``.  Both tables only grow; a
rerun appends again.  The other jobs are the read-only and checking parts
of the same work.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import parse_date_param
from tillroll.operators import sales_summary as ss
from tillroll.sources import sinks
from tillroll.sources.tables import read_input
from tillroll.sources.workspace import Workspace, reliable_checkpoint

# The range reported when a job is run without one: the 2023 business year.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2023-12-31"
SUMMARY_SCHEMA = "product_id string, total_sales double"


def _dates(start_date, end_date) -> tuple[_dt.date, _dt.date]:
    return parse_date_param(start_date, "start_date"), parse_date_param(end_date, "end_date")


def product_sales_totals(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Total sales per product code in the range, both ends included; writes nothing."""
    start, end = _dates(start_date, end_date)
    return ss.product_totals(read_input(spark, data_dir, "product_sales"), start, end)


def product_sales_detail(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """The range's product totals without null totals, as copied to the detail table."""
    return ss.non_null_totals(product_sales_totals(spark, data_dir, start_date, end_date))


def check_range_not_empty(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """One row telling whether the requested range selects any sales rows."""
    start, end = _dates(start_date, end_date)
    return ss.range_row_count(read_input(spark, data_dir, "product_sales"), start, end)


def product_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes stored in several spellings that differ only by case or spaces."""
    return ss.code_variants(read_input(spark, data_dir, "product_sales"))


def append_range_totals(spark: SparkSession, sales: DataFrame, target: str, start_date, end_date) -> DataFrame:
    """Append one range's product totals to ``target`` using bound query parameters.

    Dates are validated before anything is written; the totals are computed
    by SQL whose dates are bound values.  Returns the appended rows.
    """
    start, end = _dates(start_date, end_date)
    sinks.ensure_table(spark, target, SUMMARY_SCHEMA)
    view = f"sales_range_{uuid.uuid4().hex[:12]}"
    sales.createOrReplaceTempView(view)
    try:
        totals = ss.bound_product_totals(spark, view, start, end)
        sinks.append_table(totals, target)
    finally:
        spark.catalog.dropTempView(view)
    return totals


def parameterized_summary_append(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                 end_date=DEFAULT_END, target: str | None = None) -> DataFrame:
    """Append a range's totals to a summary table and return the whole table afterwards."""
    sales = read_input(spark, data_dir, "product_sales")
    if target is None:
        target = Workspace(spark, "summary").table("summary_table")
    append_range_totals(spark, sales, target, start_date, end_date)
    return spark.table(target)


def run_process_sales_data(spark: SparkSession, sales: DataFrame, start_date, end_date, *,
                           summary_table: str, detail_table: str) -> DataFrame:
    """Total each product's sales in the range and append to the summary and detail tables.

    Both dates are validated before any write.  The totals are computed once
    and checkpointed to the shared folder, so both appends and the returned
    rows read the same result without rescanning the sales.  The temporary
    view is dropped even when a write fails; the caller's session keeps
    running.  Returns the rows appended to the summary.
    """
    start, end = _dates(start_date, end_date)
    sinks.ensure_table(spark, summary_table, SUMMARY_SCHEMA)
    sinks.ensure_table(spark, detail_table, SUMMARY_SCHEMA)
    view = f"product_totals_{uuid.uuid4().hex[:12]}"
    totals = reliable_checkpoint(ss.product_totals(sales, start, end))
    totals.createOrReplaceTempView(view)
    try:
        sinks.append_table(spark.table(view), summary_table)
        sinks.append_table(ss.non_null_totals(spark.table(view)), detail_table)
    finally:
        spark.catalog.dropTempView(view)
    return totals


def process_sales_data(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                       *, workspace: Workspace | None = None) -> DataFrame:
    """The scheduled summary job; tables live in ``workspace`` (a fresh one by default)."""
    ws = workspace or Workspace(spark, "sales_summary")
    sales = read_input(spark, data_dir, "product_sales")
    return run_process_sales_data(spark, sales, start_date, end_date,
                                  summary_table=ws.table("summary_table"),
                                  detail_table=ws.table("detailed_sales_summary"))
