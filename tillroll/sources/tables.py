"""Reading the input tables and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.utils import AnalysisException


def session_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock timestamps (``TIMESTAMP_NTZ``) as session timestamps.

    The input files store timestamps without a time zone; the jobs compare
    them with session timestamps (run times, deadlines) and write them to
    ``TIMESTAMP`` columns, so they are read in the session time zone.
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(f"`{c}`").cast("timestamp").alias(c) if c in ntz else F.col(f"`{c}`")
                       for c in df.columns])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return session_timestamps(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


class MissingTableError(LookupError):
    """Raised when a job asks for a catalog table that does not exist."""


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table as it stands.

    A missing table is an error that names the table; it never yields an
    empty result.
    """
    if not spark.catalog.tableExists(table.replace("`", "")):
        raise MissingTableError(f"table not found: {table}")
    try:
        return spark.table(table)
    except AnalysisException as err:  # dropped between the check and the read
        raise MissingTableError(f"table not found: {table}") from err


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check costs little even on a
    large table.  Used to prove a size bound before broadcasting.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def register_parquet_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Expose Parquet files as a named temporary view and return it."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(view)
    return spark.table(view)
