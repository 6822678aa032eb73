"""Headerless comma-delimited text tables.

The rules are those of a plain delimited text table, not CSV:

* every comma splits, there is no quoting (a quote is an ordinary character);
* fields map to columns in order; missing fields are null, extra fields are
  dropped;
* ``\\N`` is null;
* numeric fields ignore surrounding white space and are null unless they
  are a plain number of the column's type;
* string fields keep their spaces, and an empty string stays empty.

Reading is ``read.text`` plus ``split`` and typed parsing expressions, so it
runs as one JVM-side projection per line.  Lines end at ``\\n`` only; a
trailing carriage return stays part of the last field.

Tables may also be written with an escape character (a backslash before
every comma, backslash and line break inside a value, as a text table
declared ``ESCAPED BY '\\'``); such files read back exactly, whatever the
values contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructType)

NULL_TOKEN = "\\N"
LINE_SEP = "\n"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def parse_field(raw: Column, data_type: DataType, null_token: bool = True) -> Column:
    """Typed value of one raw field under the delimited-text rules.

    ``null_token=False`` means the field has already been unescaped and its
    null marker already turned into a null.
    """
    value = F.when(raw != F.lit(NULL_TOKEN), raw) if null_token else raw
    if isinstance(data_type, StringType):
        return value
    trimmed = F.regexp_replace(value, _EDGE_SPACE, "")
    if isinstance(data_type, (LongType, IntegerType, ShortType, ByteType)):
        return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(data_type))
    if isinstance(data_type, (DoubleType, FloatType)):
        number = trimmed.try_cast(data_type)
        return F.when(trimmed.rlike(NUMBER_PATTERN) & ~F.isnan(number)
                      & (F.abs(number) != F.lit(float("inf"))), number)
    return trimmed.try_cast(data_type)


# Stand-in for an escaped backslash while a line is split (a private-use character).
_ESCAPED_BACKSLASH = "\ue000"


def _unescape(field: Column) -> Column:
    value = F.regexp_replace(field, r"\\,", ",")
    value = F.regexp_replace(value, r"\\n", "\n")
    value = F.regexp_replace(value, r"\\r", "\r")
    return F.regexp_replace(value, _ESCAPED_BACKSLASH, r"\\")


def parse_lines(lines: DataFrame, schema: StructType, line_col: str = "value",
                keep: list[str] | None = None, escaped: bool = False) -> DataFrame:
    """Parse a column of delimited lines into typed columns of ``schema``.

    With ``escaped``, a comma preceded by a backslash is part of the value and
    escape sequences are undone after splitting.
    """
    if escaped:
        line = F.regexp_replace(F.col(line_col), r"\\\\", _ESCAPED_BACKSLASH)
        parts = F.split(line, r"(?<!\\),", -1)
        raw = [F.get(parts, i) for i in range(len(schema.fields))]
        raw = [F.when(r != F.lit(NULL_TOKEN), _unescape(r)) for r in raw]
    else:
        parts = F.split(F.col(line_col), ",", -1)
        raw = [F.get(parts, i) for i in range(len(schema.fields))]
    fields = [parse_field(r, f.dataType, null_token=not escaped).alias(f.name) for r, f in zip(raw, schema.fields)]
    return lines.select(*[F.col(c) for c in (keep or [])], *fields)


def _escape(value: Column) -> Column:
    value = F.regexp_replace(value, r"\\", r"\\\\")
    value = F.regexp_replace(value, ",", r"\\,")
    value = F.regexp_replace(value, "\n", r"\\n")
    return F.regexp_replace(value, "\r", r"\\r")


def to_line(df: DataFrame, escaped: bool = False) -> Column:
    """One delimited line per row: values joined by commas, nulls written as ``\\N``."""
    values = [F.col(f"`{c}`").cast("string") for c in df.columns]
    if escaped:
        values = [_escape(v) for v in values]
    return F.concat_ws(",", *[F.coalesce(v, F.lit(NULL_TOKEN)) for v in values])


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", escaped: bool = False) -> None:
    """Write ``df`` as headerless comma-delimited text files."""
    df.select(to_line(df, escaped).alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def write_lines(lines: DataFrame, path: str, line_col: str = "line", mode: str = "overwrite") -> None:
    """Write raw text lines (already delimited) as text files."""
    lines.select(F.col(line_col).alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, escaped: bool = False) -> DataFrame:
    """Read headerless comma-delimited text under ``schema``."""
    raw = spark.read.option("lineSep", LINE_SEP).text(path)
    return parse_lines(raw, schema, escaped=escaped)
