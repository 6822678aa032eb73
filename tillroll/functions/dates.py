"""Date expressions and strict date-string rules."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class BadDateError(ValueError):
    """A date parameter is not a real calendar date written YYYY-MM-DD."""


def parse_date_param(value: str | _dt.date, name: str = "date") -> _dt.date:
    """Validate a date parameter before any work is done.

    Accepts a ``datetime.date`` or a string that is exactly ``YYYY-MM-DD``
    and names a real date.  Anything else (including text that tries to
    extend a query, such as ``"2023-01-01' OR '1'='1"``) raises
    ``BadDateError`` naming the parameter and the value.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE_RE.fullmatch(value):
        raise BadDateError(f"invalid {name}: {value!r} is not a date in YYYY-MM-DD form")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as err:
        raise BadDateError(f"invalid {name}: {value!r} is not a real calendar date") from err


def resolve_as_of(as_of: str | _dt.date | None) -> _dt.date:
    """The as-of date of a trailing window; today (UTC) when not given."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    return parse_date_param(as_of, "as_of")


def trailing_cutoff(as_of: _dt.date, months: int) -> Column:
    """First day of a trailing window of ``months`` calendar months before ``as_of``.

    Calendar months as ``add_months`` counts them: a day past the target
    month's end becomes its last day (2025-03-31 minus one month is
    2025-02-28).  The expression is constant, so Catalyst folds it to a
    literal that reaches the Parquet scan as a pushed filter.
    """
    return F.add_months(F.lit(as_of), -int(months))


def strict_iso_date(s: str | Column) -> Column:
    """The date a string names when it is exactly YYYY-MM-DD and a real date, else null."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(d: str | Column) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
