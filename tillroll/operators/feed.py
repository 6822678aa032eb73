"""Validation and typing of raw transaction feed lines.

A feed line is ``transaction_id,transaction_date,customer_id,amount``.
After one trailing carriage return is removed, a line is valid when it has
exactly four fields and

* ``transaction_id`` and ``customer_id`` are base-10 integers that fit in 64
  bits, surrounding spaces allowed;
* ``transaction_date`` is a real calendar date written ``YYYY-MM-DD``;
* ``amount`` is a finite decimal number: optional minus sign, digits and an
  optional fraction, nothing else.

Every other line (headers, blank lines, ``\\N`` or empty fields, junk) is
quarantined with a reason.  Among valid lines sharing a transaction id, the
latest delivery wins: the greatest ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillroll.functions.dates import strict_iso_date
from tillroll.sources.delimited import parse_lines

TRANSACTION_SCHEMA = StructType([
    StructField("transaction_id", LongType()),
    StructField("transaction_date", StringType()),
    StructField("customer_id", LongType()),
    StructField("amount", DoubleType()),
])
ID_PATTERN = r"^ *[+-]?[0-9]+ *\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TYPED_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "amount", "file_name", "line_no"]


def _id(raw: Column) -> Column:
    return F.when(raw.rlike(ID_PATTERN), F.trim(raw).try_cast("bigint"))


def checked_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its typed fields and a rejection reason (null when valid)."""
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(body, ",", -1)
    tid_raw, date_raw, cid_raw, amt_raw = (F.get(parts, i) for i in range(4))
    tid, cid = _id(tid_raw), _id(cid_raw)
    tdate = strict_iso_date(date_raw)
    amount = F.when(amt_raw.rlike(AMOUNT_PATTERN), amt_raw.try_cast("double"))
    amount = F.when(F.abs(amount) != F.lit(float("inf")), amount)
    reason = (F.when(F.size(parts) != 4, F.concat(F.lit("expected 4 fields, found "), F.size(parts).cast("string")))
              .when(tid.isNull(), F.lit("bad transaction_id"))
              .when(tdate.isNull(), F.lit("bad transaction_date"))
              .when(cid.isNull(), F.lit("bad customer_id"))
              .when(amount.isNull(), F.lit("bad amount")))
    return feed.select(
        "file_name", "line_no", "line",
        tid.alias("transaction_id"), tdate.alias("transaction_date"),
        cid.alias("customer_id"), amount.alias("amount"), reason.alias("reason"))


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def valid_transactions(checked: DataFrame) -> DataFrame:
    """One row per transaction id among valid lines; the latest delivery wins.

    ``max_by`` over a struct of the origin picks the winner in one
    aggregation, which Spark combines map-side, so an id resent many times
    never gathers its copies into one task.
    """
    valid = checked.where(F.col("reason").isNull())
    origin = F.struct("file_name", "line_no")
    payload = F.struct("transaction_date", "customer_id", "amount", "file_name", "line_no")
    picked = valid.groupBy("transaction_id").agg(F.max_by(payload, origin).alias("_t"))
    return picked.select("transaction_id", "_t.transaction_date", "_t.customer_id", "_t.amount",
                         "_t.file_name", "_t.line_no")


def delimited_transactions(feed: DataFrame) -> DataFrame:
    """Every feed line read as a row of the transactions text table (headers and junk included)."""
    return parse_lines(feed, TRANSACTION_SCHEMA, line_col="line")


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Rejected lines per delivery file and reason, with the first rejected line number."""
    return (quarantine(checked).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))
