"""Catalog jobs: staging tables, compact writes and table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.star_reports import star_line_revenue
from tillroll.sources import sinks
from tillroll.sources.tables import read_input, scan_table
from tillroll.sources.workspace import Workspace

# Rows per output file when compacting a table: about 150 MB of order lines.
MAX_RECORDS_PER_FILE = 5_000_000


def publish_inputs(spark: SparkSession, data_dir: str, names: tuple[str, ...], ws: Workspace) -> dict[str, str]:
    """Store input tables as catalog tables of ``ws``; returns their qualified names."""
    out = {}
    for name in names:
        sinks.overwrite_table(read_input(spark, data_dir, name), ws.table(name))
        out[name] = ws.table(name)
    return out


def stage_table(spark: SparkSession, data_dir: str, as_of=None, months: int = 12,
                *, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the staging table of filtered and joined lines from scratch; return it read back."""
    ws = workspace or Workspace(spark, "staging")
    return sinks.stage_table(spark, star_line_revenue(spark, data_dir, as_of, months), ws.table("stg_sales_filtered"))


def file_layout(table_df: DataFrame) -> DataFrame:
    """Rows, data files and most rows in one file of a stored table."""
    per_file = table_df.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    return per_file.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("files"),
                        F.max("_n").cast("bigint").alias("max_file_rows"))


def compact_write(spark: SparkSession, data_dir: str, max_records_per_file: int = MAX_RECORDS_PER_FILE,
                  *, workspace: Workspace | None = None) -> DataFrame:
    """Write order_lines to a new table with bounded files and report its file layout."""
    ws = workspace or Workspace(spark, "compact")
    table = ws.table("order_lines_compact")
    sinks.compact_write(read_input(spark, data_dir, "order_lines"), table, max_records_per_file)
    return file_layout(spark.table(table))


def scan_published_table(spark: SparkSession, data_dir: str, table: str = "products") -> DataFrame:
    """Publish an input to the catalog and read it back by name."""
    ws = Workspace(spark, "scan")
    publish_inputs(spark, data_dir, (table,), ws)
    return scan_table(spark, ws.table(table))
