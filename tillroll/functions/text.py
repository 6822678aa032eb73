"""String rules used by the retail jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Customer ids whose sales are booked to the north_america partition; every
# other id, null included, is booked to europe.
NORTH_AMERICA_CUSTOMERS = (1, 2)
NORTH_AMERICA = "north_america"
EUROPE = "europe"
REGION_PARTITIONS = (NORTH_AMERICA, EUROPE)

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def canonical_code(c: str | Column) -> Column:
    """Canonical spelling of a code or status: trimmed and upper-cased; null stays null."""
    return F.upper(strip_space(c))


def normalized_email(c: str | Column) -> Column:
    """Email compared without case or surrounding white space."""
    return F.lower(strip_space(c))


def region_for_customer(customer_id: str | Column = "customer_id") -> Column:
    """Region partition a sale belongs to under the customer rule."""
    cid = _col(customer_id)
    return F.when(cid.isin(*NORTH_AMERICA_CUSTOMERS), F.lit(NORTH_AMERICA)).otherwise(F.lit(EUROPE))


def unquote(c: str | Column) -> Column:
    """Remove single quotes around a name, as written by older runs."""
    return F.regexp_replace(_col(c), r"^'+|'+$", "")


def digit_shape(c: str | Column) -> Column:
    """The shape of a string: every digit replaced by 9."""
    return F.regexp_replace(_col(c), r"[0-9]", "9")


def register_reverse_string(spark: SparkSession, name: str = "reverse_string") -> str:
    """Register a session SQL function that reverses a string by code point.

    Defined as an SQL function over the built-in ``reverse``, so it runs in
    the JVM with code generation instead of as a Python UDF.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN reverse(s)"
    )
    return name
