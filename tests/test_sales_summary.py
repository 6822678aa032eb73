"""The product sales summary: the specified cases run on real DataFrames, without mocks."""

from __future__ import annotations

import tempfile

import pytest

from tests.rows import SALES_SCHEMA, d, write_tables
from tillroll.functions.dates import BadDateError
from tillroll.plans import sales_summary
from tillroll.sources.workspace import Workspace

BASIC = [("P001", 100.0, "2023-01-15"), ("P002", 200.0, "2023-01-16"), ("P001", 150.0, "2023-01-17"),
         ("P003", 300.0, "2023-01-18"), ("P002", 250.0, "2023-01-19"), ("P001", 75.0, "2023-01-20")]


def sales_folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="sales-")
    typed = [(p, s, None if day is None else d(day)) for p, s, day in rows]
    return write_tables(spark, folder, product_sales=(typed, SALES_SCHEMA))


def totals(df):
    return {r.product_id: r.total_sales for r in df.collect()}


def test_basic_range_gives_the_expected_totals(spark):
    folder = sales_folder(spark, BASIC)
    got = totals(sales_summary.product_sales_totals(spark, folder, "2023-01-15", "2023-01-20"))
    assert got == {"P001": 325.0, "P002": 450.0, "P003": 300.0}


def test_fractions_add_up(spark):
    folder = sales_folder(spark, [("P001", 100.50, "2023-01-15"), ("P001", 200.25, "2023-01-16")])
    assert totals(sales_summary.product_sales_totals(spark, folder, "2023-01-15", "2023-01-20")) == {"P001": 300.75}


def test_null_totals_stay_in_the_summary_and_leave_the_detail(spark):
    folder = sales_folder(spark, [("P001", 100.0, "2023-01-15"), ("P002", None, "2023-01-16"),
                                  ("P001", 150.0, "2023-01-17"), ("P003", None, "2023-01-18")])
    ws = Workspace(spark, "test_sales")
    appended = totals(sales_summary.process_sales_data(spark, folder, "2023-01-15", "2023-01-20", workspace=ws))
    assert appended == {"P001": 250.0, "P002": None, "P003": None}
    assert totals(spark.table(ws.table("detailed_sales_summary"))) == {"P001": 250.0}


@pytest.mark.parametrize("start,end,expected", [
    ("2023-01-15", "2023-01-15", {"P001": 100.0}),
    ("2025-01-01", "2025-01-31", {}),
    ("2023-01-31", "2023-01-01", {}),
])
def test_one_day_future_and_reversed_ranges(spark, start, end, expected):
    folder = sales_folder(spark, BASIC)
    assert totals(sales_summary.product_sales_totals(spark, folder, start, end)) == expected


def test_empty_input_gives_no_rows_and_no_error(spark):
    folder = sales_folder(spark, [])
    assert sales_summary.process_sales_data(spark, folder, "2023-01-01", "2023-12-31").count() == 0


def test_codes_are_grouped_exactly_as_stored(spark):
    folder = sales_folder(spark, [("P017", 1.0, "2023-01-15"), ("p017", 2.0, "2023-01-15"),
                                  ("P017 ", 4.0, "2023-01-15"), (None, 8.0, "2023-01-15")])
    assert totals(sales_summary.product_sales_totals(spark, folder, "2023-01-01", "2023-01-31")) == {
        "P017": 1.0, "p017": 2.0, "P017 ": 4.0, None: 8.0}
    variants = sales_summary.product_code_variants(spark, folder).collect()
    assert [(r.canonical_code, r.spellings, r.rows) for r in variants] == [("P017", 3, 3)]


@pytest.mark.parametrize("bad", ["invalid-date", "2023-02-30", "2023-1-5", "2023-01-01' OR '1'='1"])
def test_malformed_dates_raise_before_anything_is_written(spark, bad):
    folder = sales_folder(spark, BASIC)
    ws = Workspace(spark, "test_bad")
    with pytest.raises(BadDateError, match="date"):
        sales_summary.process_sales_data(spark, folder, bad, "2023-01-20", workspace=ws)
    assert not spark.catalog.tableExists(f"{ws.database}.summary_table")


def test_reruns_append_again(spark):
    folder = sales_folder(spark, BASIC)
    ws = Workspace(spark, "test_rerun")
    for _ in range(2):
        sales_summary.process_sales_data(spark, folder, "2023-01-15", "2023-01-20", workspace=ws)
    assert spark.table(ws.table("summary_table")).count() == 6
    assert spark.table(ws.table("detailed_sales_summary")).count() == 6


def test_parameterized_append_keeps_earlier_rows_and_binds_values(spark):
    folder = sales_folder(spark, BASIC)
    target = Workspace(spark, "test_append").table("summary")
    sales_summary.parameterized_summary_append(spark, folder, "2023-01-15", "2023-01-16", target=target)
    after = sales_summary.parameterized_summary_append(spark, folder, "2023-01-17", "2023-01-20", target=target)
    assert sorted((r.product_id, r.total_sales) for r in after.collect()) == [
        ("P001", 100.0), ("P001", 225.0), ("P002", 200.0), ("P002", 250.0), ("P003", 300.0)]
    with pytest.raises(BadDateError):
        sales_summary.parameterized_summary_append(spark, folder, "2023-01-01' OR '1'='1", "2023-01-20",
                                                   target=target)


def test_range_check_reports_empty_ranges(spark):
    folder = sales_folder(spark, BASIC)
    row = sales_summary.check_range_not_empty(spark, folder, "2023-01-31", "2023-01-01").first()
    assert row.rows_in_range == 0 and row.empty
    row = sales_summary.check_range_not_empty(spark, folder, "2023-01-15", "2023-01-16").first()
    assert row.rows_in_range == 2 and not row.empty


def test_totals_do_not_depend_on_partitioning(spark, sf001):
    from tillroll.operators.sales_summary import product_totals
    from tillroll.sources.tables import read_input

    sales = read_input(spark, sf001, "product_sales")
    a = product_totals(sales, d("2022-01-01"), d("2024-12-31"))
    b = product_totals(sales.repartition(7, "sale_date"), d("2022-01-01"), d("2024-12-31"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generated_sales_totals(spark):
    from tillroll.sources.samples import sample_product_sales, write_samples

    folder = write_samples({"product_sales": sample_product_sales(spark)}, tempfile.mkdtemp(prefix="sales-"))
    got = totals(sales_summary.product_sales_totals(spark, folder, "2023-01-01", "2023-12-31"))
    assert len(got) == 100
    assert all(got[f"PROD_{k}"] == 3000 + 10 * k for k in range(100))
    assert sum(got.values()) == 349_500


def test_summary_over_a_million_rows_is_fast(spark):
    import time

    from tillroll.sources.samples import sample_product_sales, write_samples

    folder = write_samples({"product_sales": sample_product_sales(spark, rows=1_200_000)},
                           tempfile.mkdtemp(prefix="sales-"))
    start = time.perf_counter()
    appended = sales_summary.process_sales_data(spark, folder, "2022-01-01", "2026-12-31")
    assert appended.count() == 100
    assert time.perf_counter() - start < 300


def test_totals_of_odd_amounts(spark):
    import datetime as dt
    import math

    from tillroll.operators import sales_summary as ss

    day = dt.date(2023, 5, 1)
    rows = [("nan", math.nan, day), ("nan", 1.0, day), ("huge", 1e21, day), ("huge", 1.0, day),
            ("plain", 0.1, day), ("plain", 0.2, day), ("null", None, day), ("endless", math.inf, day)]
    sales = spark.createDataFrame(rows, "product_id string, sales double, sale_date date")
    got = {r.product_id: r.total_sales for r in ss.product_totals(sales, day, day).collect()}
    assert math.isnan(got["nan"]) and got["huge"] == 1e21 and got["plain"] == 0.3
    assert got["null"] is None and got["endless"] == math.inf
    sales.createOrReplaceTempView("odd_amounts")
    bound = {r.product_id: r.total_sales for r in ss.bound_product_totals(spark, "odd_amounts", day, day).collect()}
    assert math.isnan(bound.pop("nan")) and bound == {k: v for k, v in got.items() if k != "nan"}
