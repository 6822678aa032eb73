"""Money expressions.

Line revenue is quantity times unit price, kept to cents.  The revenue type
is DECIMAL(10,2), so a line worth 100,000,000.00 or more does not fit; such
lines get a null revenue (and are listed by the overflow report) instead of
failing the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of one line's revenue, of a revenue total and of a per-line average.
REVENUE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
AVERAGE_TYPE = "decimal(14,6)"
EXACT_TYPE = "decimal(21,2)"
REVENUE_LIMIT = 100_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity x price with no loss: INT x DECIMAL(10,2) is DECIMAL(21,2), exact to the cent."""
    return _col(quantity).cast("decimal(10,0)") * _col(price).cast(REVENUE_TYPE)


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Line revenue as DECIMAL(10,2); null when an input is null or the value reaches 1e8."""
    return exact_line_revenue(quantity, price).try_cast(REVENUE_TYPE)


def revenue_overflows(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """True when the exact revenue cannot be stored as DECIMAL(10,2)."""
    return F.abs(exact_line_revenue(quantity, price)) >= F.lit(REVENUE_LIMIT)


def total(c: str | Column) -> Column:
    """A revenue total stored as DECIMAL(20,2)."""
    return _col(c).cast(TOTAL_TYPE)


def mean_of_total(total_col: str | Column, count_col: str | Column) -> Column:
    """Average from a DECIMAL(20,2) total and a count, rounded half up to 6 places.

    Uses the same operand types as Spark's own decimal ``avg`` (a DECIMAL(20,2)
    sum over a DECIMAL(20,0) count, cast to DECIMAL(14,6)), so an average
    rebuilt from partial sums equals the single-pass ``avg``.  Null when the
    count is zero.
    """
    cnt = _col(count_col)
    quotient = total(total_col) / cnt.cast("decimal(20,0)")
    return F.when(cnt > 0, quotient.cast(AVERAGE_TYPE))
