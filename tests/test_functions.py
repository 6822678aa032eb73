"""Column expressions and parameter checks."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from tillroll.functions import dates, money, text


@pytest.mark.parametrize("value", ["2023-01-01", _dt.date(2023, 1, 1), _dt.datetime(2023, 1, 1, 5)])
def test_date_parameters_accept_dates(value):
    assert dates.parse_date_param(value) == _dt.date(2023, 1, 1)


@pytest.mark.parametrize("value", ["2023-13-01", "2023-02-29", "20230101", " 2023-01-01", "２０２３-01-01", None, 5])
def test_date_parameters_reject_everything_else(value):
    with pytest.raises(dates.BadDateError):
        dates.parse_date_param(value)


@pytest.mark.parametrize("as_of,months,cutoff", [
    ("2025-02-28", 12, "2024-02-28"), ("2025-03-31", 1, "2025-02-28"), ("2024-02-29", 12, "2023-02-28"),
    ("2024-12-31", 12, "2023-12-31")])
def test_trailing_cutoff_clamps_to_month_end(spark, as_of, months, cutoff):
    got = spark.range(1).select(dates.trailing_cutoff(_dt.date.fromisoformat(as_of), months).alias("c")).first().c
    assert got == _dt.date.fromisoformat(cutoff)


def test_strict_iso_dates(spark):
    df = spark.createDataFrame([("2023-01-15",), ("2023/01/15",), ("15-01-2023",), ("2023-02-30",),
                                ("2023-01-15 10:00:00",), ("",), (None,)], "s string")
    got = [r.d for r in df.select(dates.strict_iso_date("s").alias("d")).collect()]
    assert got == [_dt.date(2023, 1, 15), None, None, None, None, None, None]


def test_line_revenue_and_overflow(spark):
    df = spark.createDataFrame([(2, Decimal("50000000.00")), (-2, Decimal("49999999.99")), (3, Decimal("1.01")),
                                (None, Decimal("1.00")), (1, None)], "q int, p decimal(10,2)")
    rows = df.select(money.line_revenue("q", "p").alias("r"), money.revenue_overflows("q", "p").alias("o"),
                     money.exact_line_revenue("q", "p").alias("e")).collect()
    assert [r.r for r in rows] == [None, Decimal("-99999999.98"), Decimal("3.03"), None, None]
    assert [r.o for r in rows] == [True, False, False, None, None]
    assert rows[0].e == Decimal("100000000.00")


def test_text_rules(spark):
    df = spark.createDataFrame([(" p017\t",), ("'NAME'",), ("12-34 x",), (None,)], "s string")
    rows = df.select(text.canonical_code("s").alias("c"), text.unquote("s").alias("u"),
                     text.digit_shape("s").alias("d")).collect()
    assert rows[0].c == "P017" and rows[1].u == "NAME" and rows[2].d == "99-99 x"
    assert rows[3].c is None and rows[3].d is None
    regions = spark.createDataFrame([(1,), (2,), (3,), (None,)], "c bigint").select(
        text.region_for_customer("c").alias("r")).collect()
    assert [r.r for r in regions] == ["north_america", "north_america", "europe", "europe"]
