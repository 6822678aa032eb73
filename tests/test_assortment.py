"""Products across all orders, on small made-up tables with hot products and very large orders."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import combinations

import pytest

from tests.rows import ORDER_LINES_SCHEMA, line
from tillroll.operators import assortment, spreading


@pytest.fixture(scope="module")
def lines(spark):
    draw = random.Random(3)
    rows = [line(o, p, 1, 1, "5.00", "2024-01-02") for o in range(60)
            for p in {17, draw.randrange(8), draw.randrange(8), 100 + draw.randrange(40)}]
    rows += [line(900, p, 1, 1, "5.00", "2024-01-02") for p in range(150)] * 2  # one huge order, delivered twice
    rows += [line(901, None, 1, 1, "5.00", "2024-01-02")]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


@pytest.mark.parametrize("block", [assortment.ORDER_BLOCK, 7])  # 7: the huge order meets in many blocks
def test_pairs_equal_brute_force(lines, monkeypatch, block):
    monkeypatch.setattr(assortment, "ORDER_BLOCK", block)
    orders = {}
    for r in lines.collect():
        orders.setdefault(r.order_id, set()).add(r.product_id)
    single = Counter(p for products in orders.values() for p in products)
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products - {None}), 2))
    expected = {(a, b): (n, single[a], single[b], n * len(orders) / (single[a] * single[b]))
                for (a, b), n in together.items() if n >= 5}
    got = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift)
           for r in assortment.bought_together(lines, min_orders=5).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_more_order_lines_make_more_tasks_not_larger_ones(spark, monkeypatch):
    stored = []

    def checkpoint(df, keep=assortment.reliable_checkpoint):
        stored.append(keep(df))
        return stored[-1]

    monkeypatch.setattr(assortment, "reliable_checkpoint", checkpoint)
    monkeypatch.setattr(assortment, "join_dimension", partial(assortment.join_dimension, broadcast_rows=0))
    for module in (spreading, assortment):
        monkeypatch.setattr(module, "TASK_ROWS", 100)
    rows = [line(o, p, 1, 1, "5.00", "2024-01-02") for o in range(2000) for p in (17, 100 + o % 20)]
    got = assortment.bought_together(spark.createDataFrame(rows, ORDER_LINES_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(17, 100 + k, 100, 2000, 100, 1.0) for k in range(20)]
    assert max(len(part) for df in stored for part in df.rdd.glom().collect()) < 250


def test_usual_price_is_the_lower_median_and_suspects_are_listed(spark):
    prices = ["1.00", "2.00", "2.00", "3.00", "200.00", "200.01", None]
    table = spark.createDataFrame([line(i, 1, 1, 1, p, "2024-01-02") for i, p in enumerate(prices)], ORDER_LINES_SCHEMA)
    known = assortment.usual_prices(table)
    assert {r.usual_price for r in known.collect()} == {Decimal("2.00")}
    assert [(r.order_id, r.usual_price) for r in assortment.suspect_lines(table, known).collect()] == [(5, Decimal("2.00"))]


def test_products_of_equal_revenue_share_a_class(spark):
    sold = {1: "70.00", 2: "10.00", 3: "10.00", 4: "10.00", 5: "0.00", 6: None}
    table = spark.createDataFrame([line(i, i, 1, 1, p, "2024-01-02") for i, p in sold.items()], ORDER_LINES_SCHEMA)
    got = {r.product_id: (r.revenue_above, r.abc_class) for r in
           assortment.product_classes(table, assortment.usual_prices(table)).collect()}
    tied = (Decimal("70.00"), "A")
    assert got == {1: (Decimal("0.00"), "A"), 2: tied, 3: tied, 4: tied, 5: (Decimal("100.00"), "C"), 6: (Decimal("100.00"), "C")}
