"""Sketches, sampling, identity clusters and quality reports against brute-force answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from tests.rows import ORDER_LINES_SCHEMA, line
from tillroll.functions.money import line_revenue
from tillroll.operators import spreading
from tillroll.operators.quality import duplicate_order_lines
from tillroll.plans import quality
from tillroll.sources.tables import read_input


FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


@FOLDERS
def test_distinct_product_estimates_are_close(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    lines = read_input(spark, sf001, "order_lines")
    exact = {r.region_id: r.n for r in lines.where("region_id IS NOT NULL").groupBy("region_id")
             .agg(F.countDistinct("product_id").alias("n")).collect()}
    est = {r.region_id: r.distinct_products for r in quality.approx_distinct_products_per_region(spark, sf001).collect()}
    assert set(est) == set(exact)
    for region, n in exact.items():
        if n < 100:
            assert est[region] == n
        else:
            assert abs(est[region] - n) <= 0.05 * n


@FOLDERS
def test_quantile_estimates_are_within_one_percent_of_rank(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = {r.category_id: r for r in quality.approx_line_revenue_quantiles(spark, sf001).collect()}
    lines = read_input(spark, sf001, "order_lines").select("product_id", line_revenue().alias("revenue"))
    joined = lines.join(read_input(spark, sf001, "products").select("product_id", "category_id"), "product_id")
    per_cat = {}
    for r in joined.where("revenue IS NOT NULL").select("category_id", "revenue").collect():
        per_cat.setdefault(r.category_id, []).append(float(r.revenue))
    assert set(per_cat) == set(got)
    for cat, values in per_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q)


@FOLDERS
def test_heavy_products_match_exact_counts(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    lines = read_input(spark, sf001, "order_lines")
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in quality.approx_heavy_products(spark, sf001, share=0.01).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * n
    if folder == "sf001":
        assert 17 in got


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = quality.sample_order_lines(spark, sf001, fraction=0.05, seed=7)
    b = quality.sample_order_lines(spark, sf001, fraction=0.05, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = read_input(spark, sf001, "order_lines").count()
    mean, sd = 0.05 * n, math.sqrt(n * 0.05 * 0.95)
    assert abs(a.count() - mean) <= 4 * sd


@FOLDERS
def test_identity_clusters_match_union_find(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    rows = read_input(spark, sf001, "shop_customers").select("customer_id", "customer_email").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email = {}
    for r in rows:
        parent.setdefault(("id", r.customer_id), ("id", r.customer_id))
        if r.customer_email is not None:
            e = ("email", r.customer_email.strip().lower())
            parent.setdefault(e, e)
            union(("id", r.customer_id), e)
            by_email.setdefault(e, r.customer_id)
    members = {}
    for r in rows:
        members.setdefault(find(("id", r.customer_id)), set()).add(r.customer_id)
    expected = {cid: min(ids) for ids in members.values() for cid in ids}
    got = {r.customer_id: r.cluster_id for r in quality.customer_identity_clusters(spark, sf001).collect()}
    assert got == expected


@FOLDERS
def test_duplicates_and_lateness_reports(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    lines = read_input(spark, sf001, "order_lines")
    dups = quality.duplicate_order_lines(spark, sf001)
    removed = dups.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert lines.count() - lines.distinct().count() == removed
    late = quality.late_arriving_lines(spark, sf001).agg(F.sum("lines")).first()[0]
    assert late == lines.count()
    daily = quality.daily_revenue_with_lateness(spark, sf001, lateness_days=7)
    counted = daily.agg(F.sum("lines"), F.sum("late_dropped")).first()
    joined = lines.where("order_date IS NOT NULL").join(read_input(spark, sf001, "regions"), "region_id")
    on_time_groups = daily.count()
    assert on_time_groups > 0 and counted[0] + counted[1] <= joined.count()


def test_copies_are_counted_in_more_tasks_when_there_are_more_lines(spark, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 100)
    rows = [line(o, 17, 1, 1, None if o % 2 else "5.00", "2024-01-02") for o in range(3000)]
    got = duplicate_order_lines(spark.createDataFrame(rows + 2 * rows[:30], ORDER_LINES_SCHEMA))
    assert {r.order_id: r.copies for r in got.collect()} == dict.fromkeys(range(30), 3)
    assert got.rdd.getNumPartitions() == 31  # 3060 lines


def test_heavy_hitters_work_on_string_keys(spark, sf001):
    from tillroll.operators.sketches import heavy_hitters

    sales = read_input(spark, sf001, "product_sales")
    n = sales.count()
    exact = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in heavy_hitters(sales, "product_id", 0.05).collect()}
    assert {p for p, c in exact.items() if p is not None and c >= 0.05 * n} <= set(got)
    assert all(abs(e - exact[p]) <= 0.001 * n for p, e in got.items())
