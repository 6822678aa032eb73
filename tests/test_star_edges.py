"""Edge cases of the sales star: ranking ties, the window cut-off, joins and overflow."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA, REGIONS_SCHEMA, line, write_tables
from tillroll.operators import star
from tillroll.operators.joins import hot_keys, join_dimension, salted_join
from tillroll.plans import star_reports
from tillroll.sources.samples import sample_star_tables, write_samples

AS_OF = "2024-12-31"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="star-")


def test_window_keeps_cutoff_day_and_future_drops_day_before_and_null(spark, folder):
    rows = [line(1, 1, 1, 1, "1.00", "2023-12-31"), line(2, 1, 1, 1, "2.00", "2023-12-30"),
            line(3, 1, 1, 1, "4.00", "2026-05-01"), line(4, 1, 1, 1, "8.00", None)]
    write_tables(spark, folder, order_lines=(rows, ORDER_LINES_SCHEMA),
                 products=([(1, 7, "p")], PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    got = star_reports.star_line_revenue(spark, folder, as_of=AS_OF).select("order_id").collect()
    assert sorted(r.order_id for r in got) == [1, 3]


def test_joins_drop_unknown_and_null_keys_and_multiply_repeated_products(spark, folder):
    rows = [line(1, 1, 1, 1, "10.00", "2024-06-01"),     # product listed twice
            line(2, 2, 9, 1, "10.00", "2024-06-01"),     # unknown region
            line(3, None, 1, 1, "10.00", "2024-06-01")]  # null product
    products = [(1, 7, "a"), (1, 8, "a again"), (2, 7, "b")]
    write_tables(spark, folder, order_lines=(rows, ORDER_LINES_SCHEMA),
                 products=(products, PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    lines = star_reports.star_line_revenue(spark, folder, as_of=AS_OF).collect()
    assert sorted((r.order_id, r.category_id) for r in lines) == [(1, 7), (1, 8)]
    counts = {r.dimension: r for r in star_reports.check_join_counts(spark, folder).collect()}
    assert counts["products"].unmatched_lines == 1 and counts["products"].extra_rows == 1
    assert counts["products"].duplicate_keys == 1
    assert counts["regions"].unmatched_lines == 1
    joined = 3 - counts["products"].unmatched_lines + counts["products"].extra_rows
    assert joined == 3


def test_overflowing_line_is_null_and_reported(spark, folder):
    rows = [line(1, 1, 1, 2, "50000000.00", "2024-06-01"), line(2, 1, 1, 1, "10.00", "2024-06-02"),
            line(3, 1, 1, 3, "30.00", "2024-06-03")]
    write_tables(spark, folder, order_lines=(rows, ORDER_LINES_SCHEMA),
                 products=([(1, 7, "p")], PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    top = star_reports.top_categories_by_region(spark, folder, as_of=AS_OF).collect()
    assert top[0].total_revenue == Decimal("100.00")
    assert top[0].avg_order_value == Decimal("50.000000")
    over = star_reports.revenue_overflow_lines(spark, folder).collect()
    assert [(r.order_id, r.exact_revenue) for r in over] == [(1, Decimal("100000000.00"))]


def test_totals_wider_than_line_revenue_are_kept(spark, folder):
    rows = [line(1, 1, 1, 1, "60000000.00", "2024-06-01"), line(2, 1, 1, 1, "60000000.00", "2024-06-02")]
    write_tables(spark, folder, order_lines=(rows, ORDER_LINES_SCHEMA),
                 products=([(1, 7, "p")], PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    top = star_reports.top_categories_by_region(spark, folder, as_of=AS_OF).collect()
    assert top[0].total_revenue == Decimal("120000000.00")


def test_average_is_per_line_and_rounded_half_up(spark, folder):
    rows = [line(1, 1, 1, 1, "0.01", "2024-06-01"), line(1, 1, 1, 1, "0.01", "2024-06-01"),
            line(1, 1, 1, 1, "0.00", "2024-06-01")]
    write_tables(spark, folder, order_lines=(rows, ORDER_LINES_SCHEMA),
                 products=([(1, 7, "p")], PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    top = star_reports.top_categories_by_region(spark, folder, as_of=AS_OF).collect()
    # 0.02 / 3 = 0.0066666... rounds half up to 0.006667
    assert top[0].avg_order_value == Decimal("0.006667")


def test_average_matches_spark_avg_on_real_lines(spark, sf001):
    from tillroll.functions.dates import resolve_as_of
    from tillroll.sources.tables import read_inputs

    lines, products, regions = read_inputs(spark, sf001, "order_lines", "products", "regions")
    trailing = star.trailing_lines(lines, resolve_as_of(AS_OF), 12)
    ours = star.category_revenue(trailing, products, regions).select("region_id", "category_id", "avg_order_value")
    direct = (star.star_lines(trailing, products, regions).groupBy("region_id", "category_id")
              .agg(F.avg("revenue").alias("avg_order_value")))
    assert ours.exceptAll(direct).count() == 0 and direct.exceptAll(ours).count() == 0


def test_salted_join_equals_plain_join(spark, sf001):
    from tillroll.sources.tables import read_inputs

    lines, products = read_inputs(spark, sf001, "order_lines", "products")
    facts = lines.select("order_id", "product_id", "quantity")
    dim = products.select("product_id", "category_id")
    salted = salted_join(facts, dim, "product_id", salt_buckets=8, fraction=0.5)
    hot = {r.product_id for r in hot_keys(facts, "product_id", 0.05, fraction=0.5).collect()}
    assert 17 in hot
    plain = facts.join(dim, "product_id")
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    for forced in (join_dimension(facts, dim, "product_id", broadcast_rows=0),
                   join_dimension(facts, dim, "product_id", broadcast_rows=0, salt_hot_keys=True)):
        assert forced.count() == plain.count()


def test_golden_sample_star(spark, folder):
    write_samples(sample_star_tables(spark), folder)
    got = sorted((r.region_id, r.category_id, r.total_revenue, float(r.avg_order_value), r.category_rank)
                 for r in star_reports.top_categories_by_region(spark, folder).collect())
    assert got == [(1, 2, Decimal("4150.00"), 207.5, 1), (2, 3, Decimal("5390.00"), 269.5, 1),
                   (3, 4, Decimal("6670.00"), 333.5, 1), (4, 5, Decimal("7990.00"), 399.5, 1),
                   (5, 1, Decimal("9350.00"), 467.5, 1)]


def test_plan_pushes_filters_limits_windows_and_stays_in_the_jvm(spark, sf001):
    df = star_reports.top_categories_by_region(spark, sf001, as_of=AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "GreaterThanOrEqual(order_date" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_lines_are_totalled_per_product_and_region_before_any_join(spark, sf001):
    df = star_reports.category_revenue(spark, sf001, as_of=AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    first_join = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    partial = plan.rfind("partial_sum")
    assert partial > first_join  # the plan string lists the scan-side partial aggregate below the joins
    assert "keys=[product_id" in plan


def test_top_products_limit_runs_before_the_shuffle(spark, sf001):
    df = star_reports.top_products_by_region(spark, sf001, as_of=AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit below the exchange and a final one


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    from tillroll.functions.dates import resolve_as_of
    from tillroll.sources.tables import read_inputs

    lines, products, regions = read_inputs(spark, sf001, "order_lines", "products", "regions")
    trailing = star.trailing_lines(lines, resolve_as_of(AS_OF), 12)
    base = star.category_revenue(trailing, products, regions)
    moved = star.category_revenue(trailing.repartition(parts), products.repartition(parts), regions)
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
