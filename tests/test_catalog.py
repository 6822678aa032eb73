"""Catalog jobs and sinks: scans, overwrites, schema evolution, staging and compact files."""

from __future__ import annotations

import pytest

from tillroll.plans import catalog_jobs, star_reports
from tillroll.sources import sinks
from tillroll.sources.tables import MissingTableError, read_input, scan_table
from tillroll.sources.workspace import Workspace


def test_missing_table_is_an_error_naming_it(spark):
    with pytest.raises(MissingTableError, match="no_such_table"):
        scan_table(spark, "default.no_such_table")


def test_scan_returns_the_stored_bag(spark, sf001):
    products = read_input(spark, sf001, "products")
    scanned = catalog_jobs.scan_published_table(spark, sf001, "products")
    assert scanned.schema == products.schema
    assert scanned.exceptAll(products).count() == 0 and products.exceptAll(scanned).count() == 0


def test_overwrite_replaces_data_and_schema(spark, sf001):
    target = Workspace(spark, "test_overwrite").table("t")
    sinks.overwrite_table(read_input(spark, sf001, "products"), target)
    for _ in range(2):
        sinks.overwrite_table(read_input(spark, sf001, "regions"), target)
    assert spark.table(target).columns == ["region_id", "region_name"]
    assert spark.table(target).count() == read_input(spark, sf001, "regions").count()


def test_append_adds_new_columns_and_rejects_type_conflicts(spark):
    target = Workspace(spark, "test_evolve").table("t")
    sinks.overwrite_table(spark.createDataFrame([(1, "a")], "id int, v string"), target)
    sinks.append_evolve_schema(spark, spark.createDataFrame([(2, "b", 9.5)], "id int, v string, extra double"), target)
    rows = sorted(tuple(r) for r in spark.table(target).collect())
    assert rows == [(1, "a", None), (2, "b", 9.5)]
    with pytest.raises(sinks.SchemaConflictError, match="extra"):
        sinks.append_evolve_schema(spark, spark.createDataFrame([(3, "c", "x")], "id int, v string, extra string"),
                                   target)


def test_stage_table_rebuilds_instead_of_appending(spark, sf001):
    ws = Workspace(spark, "test_stage")
    catalog_jobs.stage_table(spark, sf001, as_of="2024-12-31", workspace=ws)
    staged = catalog_jobs.stage_table(spark, sf001, as_of="2024-12-31", workspace=ws)
    expected = star_reports.star_line_revenue(spark, sf001, as_of="2024-12-31")
    assert staged.count() == expected.count()
    assert staged.exceptAll(expected).count() == 0


def test_compact_write_bounds_file_sizes_and_keeps_rows(spark, sf001):
    ws = Workspace(spark, "test_compact")
    layout = catalog_jobs.compact_write(spark, sf001, max_records_per_file=10_000, workspace=ws).first()
    source = read_input(spark, sf001, "order_lines")
    assert layout.rows == source.count() and layout.max_file_rows <= 10_000
    assert layout.files <= layout.rows // 10_000 + 8
    stored = spark.table(ws.table("order_lines_compact"))
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_table_row_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in star_reports.table_row_counts(spark, sf001).collect()}
    assert counts["order_lines"] == read_input(spark, sf001, "order_lines").count()
    assert set(counts) == {"order_lines", "products", "regions"}


def test_preview_is_sorted_and_limited(spark, sf001):
    rows = star_reports.preview_top_categories(spark, sf001, as_of="2024-12-31", n=5).collect()
    keys = [(r.region_id, r.category_rank, r.category_id) for r in rows]
    assert len(rows) == 5 and keys == sorted(keys)
