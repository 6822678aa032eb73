"""Previous-row lookups over a global order without gathering rows into one task.

A window over the whole table (``Window.orderBy`` with no partition) puts
every row in one task.  Instead, rows are range-partitioned by the order
key and sorted within partitions; each row takes its predecessor inside its
own partition, and the first row of a partition takes the last row of the
nearest earlier non-empty partition.  Only one row per partition is
gathered for that boundary step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                  partitions: int = 64) -> DataFrame:
    """Add ``out_col``: the ``value_col`` of the row just before each row in ``order_cols`` order.

    ``order_cols`` must order the rows totally (ties broken by the last
    column).  The first row overall gets null.
    """
    order = [F.col(c) for c in order_cols]
    ranged = (df.repartitionByRange(int(partitions), *order)
              .withColumn("_part", F.spark_partition_id()))
    in_part = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_prev", F.lag(F.col(value_col)).over(in_part))
    key = F.struct(*order)
    last = ranged.groupBy("_part").agg(F.max_by(F.col(value_col), key).alias("_last"))
    # One row per non-empty partition: the carried-in value is the last value of
    # the nearest earlier partition.
    boundary = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    return (local.join(F.broadcast(boundary), "_part", "left")
            .withColumn(out_col, F.coalesce(F.col("_prev"), F.col("_carry")))
            .drop("_part", "_prev", "_carry"))


def with_sum_before(df: DataFrame, order_col: str, value_col: str, out_col: str, *, descending: bool = False,
                    partitions: int = 64) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before each row in ``order_col`` order.

    ``order_col`` must not repeat.  Rows are spread as in ``with_previous``;
    one sum per partition is gathered and carried into the partitions after it.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = df.repartitionByRange(int(partitions), order).withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.sum(value_col).over(before))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part").agg(F.sum(value_col).alias("_sum"))
               .select("_part", F.sum("_sum").over(earlier).alias("_carry")))
    zero = F.lit(0).cast(df.schema[value_col].dataType)
    return (local.join(F.broadcast(carried), "_part", "left")
            .withColumn(out_col, F.coalesce("_before", zero) + F.coalesce("_carry", zero))
            .drop("_part", "_before", "_carry"))
