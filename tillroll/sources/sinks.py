"""Writing tables: append, overwrite, schema evolution, staging and compact files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


class SchemaConflictError(TypeError):
    """An appended column has a type that conflicts with the target table."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def ensure_table(spark: SparkSession, table: str, schema: StructType | str, *,
                 partition_by: list[str] | None = None, fmt: str = DEFAULT_FORMAT) -> None:
    """Create an empty table with ``schema`` only if it is missing; existing data is untouched."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {fmt}{parts}")


def append_table(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name; earlier rows are kept."""
    df.write.mode("append").format(DEFAULT_FORMAT).saveAsTable(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a table's data and schema with ``df`` in one write."""
    df.write.mode("overwrite").format(DEFAULT_FORMAT).saveAsTable(table)


def append_evolve_schema(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, first adding any column the table lacks.

    Earlier rows read null in the new columns.  A column present on both
    sides with a different type is a ``SchemaConflictError``; columns the
    target has and ``df`` lacks are written as null.
    """
    target = spark.table(table).schema
    existing = {f.name: f.dataType for f in target.fields}
    new_fields = []
    for f in df.schema.fields:
        if f.name in existing:
            if existing[f.name] != f.dataType:
                raise SchemaConflictError(
                    f"column {f.name}: table has {existing[f.name].simpleString()}, "
                    f"new rows have {f.dataType.simpleString()}")
        else:
            new_fields.append(f)
    if new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    full = spark.table(table).schema
    aligned = df.select(*[
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in full.fields
    ])
    aligned.write.insertInto(table)


def stage_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Drop and rebuild a staging table from ``df``; return it as read back."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.format(DEFAULT_FORMAT).saveAsTable(table)
    return spark.table(table)


def compact_write(df: DataFrame, table: str, max_records_per_file: int,
                  mode: str = "overwrite") -> None:
    """Write without a flood of small files and without funnelling rows through one task.

    ``rebalance`` lets adaptive execution merge small shuffle partitions and
    split large ones into evenly sized output tasks; ``maxRecordsPerFile``
    caps every file.  Rows are never coalesced into a single task.
    """
    (df.hint("rebalance").write.mode(mode).format(DEFAULT_FORMAT)
     .option("maxRecordsPerFile", int(max_records_per_file))
     .saveAsTable(table))


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, replacing anything there."""
    df.write.mode("overwrite").parquet(path)


def sql_string_literal(value: str) -> str:
    """Quote a value as an SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def overwrite_partition(spark: SparkSession, df: DataFrame, table: str, column: str, value,
                        dynamic: tuple[str, ...] = ()) -> None:
    """Replace one partition of ``table`` with ``df``; every other partition is untouched.

    Uses a static ``INSERT OVERWRITE ... PARTITION (column = value[, dynamic...])``:
    every partition under ``column = value`` is replaced, and rows go to the
    sub-partitions named by their ``dynamic`` columns.  ``df`` supplies the
    table's other columns by name.
    """
    import uuid

    data_cols = [f.name for f in spark.table(table).schema.fields if f.name != column and f.name not in dynamic]
    view = f"partition_rows_{uuid.uuid4().hex[:12]}"
    df.select(*data_cols, *dynamic).createOrReplaceTempView(view)
    literal = str(int(value)) if isinstance(value, int) else sql_string_literal(value)
    spec = ", ".join([f"{column} = {literal}", *dynamic])
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) "
                  f"SELECT {', '.join(f'`{c}`' for c in [*data_cols, *dynamic])} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
