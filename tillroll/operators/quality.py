"""Data-quality reports: late arrivals and repeated deliveries of order lines, and profiles of any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, total
from tillroll.operators.spreading import task_count

ORDER_LINE_COLUMNS = ["order_id", "product_id", "region_id", "quantity", "price", "order_date", "loaded_at"]


def late_arriving_lines(order_lines: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Per load day: lines loaded, lines later than ``allowed_days`` after their order date, worst delay."""
    load_date = F.to_date(F.col("loaded_at"))
    delay = F.datediff(load_date, F.col("order_date"))
    return (order_lines.select(load_date.alias("load_date"), delay.alias("delay_days"))
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("delay_days") > F.lit(int(allowed_days))).alias("late_lines"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once (nulls equal), with their number of copies.

    Few rows have copies, so they are dealt out before they are counted.
    """
    return (order_lines.repartition(task_count(order_lines), *ORDER_LINE_COLUMNS)
            .groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def daily_revenue_with_lateness(order_lines: DataFrame, regions: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Daily revenue per region from lines that arrived within the allowed lateness.

    A line counts for its order day when it was loaded before midnight
    (session time zone) starting day ``order_date + 1 + lateness_days``;
    later lines are counted as dropped.
    """
    from tillroll.operators.star import join_regions

    deadline = F.date_add(F.col("order_date"), 1 + int(lateness_days)).cast("timestamp")
    on_time = F.col("loaded_at").cast("timestamp") < deadline
    lines = (order_lines.where(F.col("order_date").isNotNull())
             .select("region_id", "order_date", on_time.alias("_on_time"),
                     line_revenue("quantity", "price").alias("revenue")))
    lines = join_regions(lines, regions)
    per_day = lines.groupBy("region_id", "order_date").agg(
        total(F.sum(F.when(F.col("_on_time"), F.col("revenue")))).alias("revenue"),
        F.count_if(F.col("_on_time")).alias("lines"),
        F.count_if(~F.col("_on_time")).alias("late_dropped"))
    return per_day.where(F.col("lines") > 0)


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and rows of the most frequent value, for each column of ``df``.

    All columns are counted in one pass over the table; copies of a value are
    combined before the shuffle, so a very frequent one is a few rows in it.
    Text counts exactly as stored, and 0.0 equals -0.0.  An empty table has zeros.
    """
    def text(field) -> Column:
        value = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("float", "double"):
            value = value + F.lit(0).cast(field.dataType)
        return value.cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in df.schema]))
    counts = (df.select(cells.alias("c")).groupBy(F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"))
              .agg(F.count("*").alias("rows")))
    names = F.explode(F.array(*[F.lit(c) for c in df.columns]))
    counts = counts.union(df.sparkSession.range(1).select(names, F.lit(None).cast("string"), F.lit(0).cast("long")))
    held = F.when(F.col("value").isNotNull(), F.col("rows"))
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count(held).alias("distinct_values"), F.coalesce(F.max(held), F.lit(0)).alias("top_count"))
