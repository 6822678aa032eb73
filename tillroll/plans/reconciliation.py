"""Reconciliation jobs: compare versions of the top-categories history and
validate a recomputed sales summary against its source.

Versions are snapshots of ``revenue_versions`` selected by run id.  When no
run ids are given, the jobs compare the newest stored run (``left``) with
the run stored before it (``right``).
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date_param
from tillroll.operators import reconcile as rc
from tillroll.operators import sales_summary as ss
from tillroll.operators.audit import RESULT_COLUMNS
from tillroll.plans.audited import _latest_run_ids
from tillroll.plans.sales_summary import DEFAULT_END, DEFAULT_START
from tillroll.plans.star_reports import top_categories_by_region
from tillroll.sources import sinks
from tillroll.sources.tables import read_input, register_parquet_view
from tillroll.sources.workspace import Workspace, reliable_checkpoint

KEY = ["region_id", "category_id"]


class ValidationFailed(AssertionError):
    """A validation report did not pass; the report has been saved before raising."""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "revenue_versions")


def _runs(history: DataFrame, left_run: str | None, right_run: str | None) -> tuple[str, str]:
    if left_run is None or right_run is None:
        newest = _latest_run_ids(history, 2)
        left_run = left_run or newest[0]
        right_run = right_run or newest[-1]
    return left_run, right_run


def version(history: DataFrame, run_id: str) -> DataFrame:
    """A run's stored rows projected to the five result columns, repeats kept."""
    return history.where(F.col("run_id") == F.lit(run_id)).select(*RESULT_COLUMNS)


def _sides(spark, data_dir, left_run, right_run):
    history = _history(spark, data_dir)
    left_run, right_run = _runs(history, left_run, right_run)
    return version(history, left_run), version(history, right_run)


def recon_row_count(spark: SparkSession, data_dir: str, left_run: str | None = None,
                    right_run: str | None = None) -> DataFrame:
    """Row counts of two versions and whether they match."""
    return rc.row_counts(*_sides(spark, data_dir, left_run, right_run))


def recon_schema(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Column names of the stored history against a freshly computed top-categories result."""
    return rc.schema_comparison(_history(spark, data_dir), top_categories_by_region(spark, data_dir, as_of))


def recon_types(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Column types of the stored history against a freshly computed result."""
    return rc.type_comparison(_history(spark, data_dir), top_categories_by_region(spark, data_dir, as_of))


def recon_data_match(spark: SparkSession, data_dir: str, left_run: str | None = None,
                     right_run: str | None = None) -> DataFrame:
    """Whether two versions hold the same bag of rows (null when the counts differ)."""
    return rc.data_match(*_sides(spark, data_dir, left_run, right_run))


def recon_differences(spark: SparkSession, data_dir: str, left_run: str | None = None,
                      right_run: str | None = None) -> DataFrame:
    """Every row occurring more often on one side, with the side and the surplus."""
    return rc.differences(*_sides(spark, data_dir, left_run, right_run))


def recon_keyed_differences(spark: SparkSession, data_dir: str, left_run: str | None = None,
                            right_run: str | None = None, rel_tol: float = 0.0) -> DataFrame:
    """Added, removed and changed rows of two versions paired on (region_id, category_id)."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    diff = rc.keyed_differences(left, right, KEY, compare=["total_revenue", "avg_order_value"],
                                rel_tol=rel_tol, exact=["category_rank"])
    return diff.select(*KEY, "kind", "left_total_revenue", "right_total_revenue",
                       F.col("left_category_rank").alias("left_rank"),
                       F.col("right_category_rank").alias("right_rank"))


def verdicts_for(history: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """One PASS / FAIL / ERROR row per (table_name, left_run, right_run)."""
    out = None
    for name, left_run, right_run in pairs:
        try:
            stats = reliable_checkpoint(rc.bag_stats(version(history, left_run), version(history, right_run)))
        except (PySparkException, Py4JJavaError):  # a side that cannot be read is reported, not raised
            stats = None
        v = rc.verdict(name, stats, schema_match=True)
        out = v if out is None else out.unionByName(v)
    return out


def _default_pairs(history: DataFrame) -> list[tuple[str, str, str]]:
    newest = _latest_run_ids(history, 2)
    return [("latest_vs_previous", newest[0], newest[-1]), ("latest_vs_itself", newest[0], newest[0])]


def recon_verdicts(spark: SparkSession, data_dir: str,
                   pairs: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Verdict of each compared pair from the count, schema and data checks."""
    history = _history(spark, data_dir)
    return verdicts_for(history, pairs or _default_pairs(history))


def differing_rows(history: DataFrame, pair: tuple[str, str, str], most: int = 10) -> list[dict]:
    """The first ``most`` differing rows of a pair by key, each with its side and how often it is in surplus."""
    _, left, right = pair
    diff = rc.differences(version(history, left), version(history, right))
    first = diff.orderBy(*KEY, *[c for c in diff.columns if c not in KEY]).limit(most)
    return [row.asDict() for row in first.collect()]


def save_report(report: DataFrame, path: str, details: list[tuple[str, int | None, str]] = ()) -> None:
    """Save a report as JSON; ``details`` add each failed pair's number of differing rows and examples."""
    known = report.sparkSession.createDataFrame(list(details), "table_name string, differences long, examples string")
    report.join(F.broadcast(known), "table_name", "left").coalesce(1).write.mode("overwrite").json(path)


def validation_report(verdicts: DataFrame, path: str, *, fail_on_mismatch: bool = True,
                      details: list[tuple[str, int | None, str]] = ()) -> DataFrame:
    """Build the report, save it as JSON, and by default end as failed unless every pair passed."""
    report = reliable_checkpoint(rc.report(verdicts))
    save_report(report, path, details)
    if fail_on_mismatch and not report.where(F.col("check") == "overall").first()["overall_pass"]:
        raise ValidationFailed(f"validation failed; report saved to {path}")
    return report


def recon_report(spark: SparkSession, data_dir: str, pairs: list[tuple[str, str, str]] | None = None,
                 path: str | None = None, *, fail_on_mismatch: bool = False) -> DataFrame:
    """Validation report over the same pairs as ``recon_verdicts``, saved as JSON with examples.

    A scheduled job passes ``fail_on_mismatch`` to end as failed once a report
    that does not pass is saved.
    """
    history = _history(spark, data_dir)
    pairs = pairs or _default_pairs(history)
    verdicts = reliable_checkpoint(verdicts_for(history, pairs))
    failed = {r["table_name"]: r["differences"] for r in verdicts.where(F.col("match_status") == rc.FAIL).collect()}
    details = [(pair[0], failed[pair[0]], json.dumps(differing_rows(history, pair), default=str))
               for pair in pairs if pair[0] in failed]
    return validation_report(verdicts, path or Workspace(spark, "recon_report").path("validation_report"),
                             fail_on_mismatch=fail_on_mismatch, details=details)


def recon_numeric_stats(spark: SparkSession, data_dir: str, left_run: str | None = None,
                        right_run: str | None = None) -> DataFrame:
    """Count, min, max, sum and average of each numeric result column, side by side."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return rc.numeric_stats(left, right, ["total_revenue", "avg_order_value", "category_rank"])


def recon_distribution(spark: SparkSession, data_dir: str, left_run: str | None = None,
                       right_run: str | None = None, column: str = "category_id") -> DataFrame:
    """Count of each distinct value of ``column`` in both versions."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return rc.distribution(left, right, column)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as Parquet to ``target/<name>`` and report the path and rows written."""
    rows = []
    for name, df in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        sinks.export_parquet(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint")


def export_tables_parquet(spark: SparkSession, data_dir: str,
                          tables: tuple[str, ...] = ("product_sales", "shop_customers", "shop_orders"),
                          target: str | None = None) -> DataFrame:
    """Export the listed tables to Parquet folders under ``target``."""
    target = target or Workspace(spark, "export").path("parquet")
    return export_tables(spark, {t: read_input(spark, data_dir, t) for t in tables}, target)


def reconcile_sales_summary(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                            export_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Export the sales, recompute the summary from the export and the source, and compare.

    The export is registered as a named view and the summary is computed
    from it with the same code as from the source table.  The validation
    report is saved as JSON and the job fails unless the summary passes.
    """
    start, end = parse_date_param(start_date, "start_date"), parse_date_param(end_date, "end_date")
    ws = Workspace(spark, "reconcile")
    export_path = export_path or ws.path("product_sales")
    report_path = report_path or ws.path("validation_report")
    source = read_input(spark, data_dir, "product_sales")
    sinks.export_parquet(source, export_path)
    view = f"exported_product_sales_{uuid.uuid4().hex[:12]}"
    register_parquet_view(spark, export_path, view)
    try:
        expected = ss.product_totals(source, start, end)
        try:
            actual = ss.product_totals(spark.table(view), start, end)
            schema_match = set(expected.columns) == set(actual.columns)
            stats = rc.bag_stats(expected, actual.select(*expected.columns)) if schema_match else \
                rc.row_counts(expected, actual).withColumn("differences", F.lit(None).cast("bigint"))
            verdicts = reliable_checkpoint(rc.verdict("summary_table", stats, schema_match))
        except Exception:  # a side that cannot be computed is an ERROR verdict
            verdicts = rc.verdict("summary_table", None, False)
        validation_report(verdicts, report_path)
    finally:
        spark.catalog.dropTempView(view)
    return verdicts
