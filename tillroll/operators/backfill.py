"""Past months' results as they would have been reported at the time.

An order line counts for a month start if it had arrived by then and its order
date lies in the trailing window.  Both limits are dates of the line itself, so
the month starts it counts for are one interval, known from a single scan.
Lines are added up per interval before any join, and only those few totals are
repeated for each month of their interval.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.star import RESULT_COLUMNS, category_totals, total, valued_lines, with_average


def top_categories_by_month(order_lines: DataFrame, products: DataFrame, regions: DataFrame, first: _dt.date,
                            last: _dt.date, months: int = 12, k: int = 3) -> DataFrame:
    """Top ``k`` categories per region for every month start from ``first`` to ``last``, with ``as_of``."""
    arrived = F.col("loaded_at").cast("timestamp")
    month = F.date_trunc("month", arrived)
    start = F.when(arrived < F.lit(first).cast("timestamp"), F.lit(first)).otherwise(F.add_months(month.cast("date"), 1))
    end = F.least(F.add_months(month_start("order_date"), int(months)), F.lit(last))
    # The first month start on or after the first day asked for.
    counted = (valued_lines(order_lines).where("order_date IS NOT NULL")
               .withColumn("_start", F.when(F.trunc(start, "month") == start, start).otherwise(F.add_months(F.trunc(start, "month"), 1)))
               .withColumn("_end", F.trunc(end, "month")).where("_start <= _end"))
    spans = category_totals(counted, products, regions, extra_keys=["_start", "_end"])
    monthly = (spans.withColumn("as_of", F.explode(F.sequence("_start", "_end", F.expr("interval 1 month"))))
               .groupBy("as_of", "region_id", "category_id")
               .agg(total(F.sum("total_revenue")).alias("total_revenue"), F.sum("valued_lines").alias("valued_lines")))
    ranked = top_k_per_group(with_average(monthly), ["as_of", "region_id"], "total_revenue", "category_rank", k)
    return ranked.select("as_of", *RESULT_COLUMNS)
