"""Products across all orders: mistaken prices, revenue classes and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, total
from tillroll.operators.joins import join_dimension
from tillroll.operators.ordering import with_sum_before
from tillroll.operators.ranking import rank_within_group
from tillroll.operators.spreading import TASK_ROWS, task_count
from tillroll.operators.star import join_regions, product_listings
from tillroll.sources.workspace import reliable_checkpoint

# A price this many times the product's usual price is taken for a mistake.
SUSPECT_FACTOR = 100
# Products of one order that meet in one task while pairs are formed.
ORDER_BLOCK = 500


def usual_prices(order_lines: DataFrame, factor: int = SUSPECT_FACTOR) -> DataFrame:
    """(product_id, price, lines, usual_price, suspect) per product and distinct price.

    The usual price is the smallest one that at least half of the product's
    priced lines don't exceed.  It is found from counts per price and their
    running sum, so a product's lines are never brought together.
    """
    counts = (order_lines.where("product_id IS NOT NULL AND price IS NOT NULL")
              .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("lines")))
    product = Window.partitionBy("product_id")
    up_to = F.sum("lines").over(product.orderBy("price"))
    reached = counts.withColumn("_half", 2 * up_to >= F.sum("lines").over(product))
    usual = F.min(F.when(F.col("_half"), F.col("price"))).over(product)
    return (reached.withColumn("usual_price", usual)
            .withColumn("suspect", F.col("price").cast("decimal(20,2)") > F.col("usual_price").cast("decimal(15,2)") * F.lit(factor))
            .drop("_half"))


def suspect_lines(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """The order lines with a mistaken price, each with its product's usual price."""
    wrong = prices.where("suspect").select("product_id", "price", "usual_price")
    return order_lines.join(wrong, ["product_id", "price"]).select(*order_lines.columns, "usual_price")


def _priced_totals(order_lines: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue with and without suspect lines, and the number of suspect lines, per ``keys`` (product_id among them).

    Lines are added up per price first, so whether a price is suspect is looked up once for all lines that have it.
    """
    wrong = prices.where("suspect").select("product_id", "price", F.lit(True).alias("_suspect"))
    per_price = (order_lines.withColumn("_revenue", line_revenue()).groupBy(*keys, "price")
                 .agg(F.sum("_revenue").alias("_sum"), F.count(F.lit(1)).alias("_lines")))
    suspect = F.col("_suspect").isNotNull()
    return (per_price.join(wrong, ["product_id", "price"], "left").groupBy(*keys)
            .agg(F.sum("_sum").alias("revenue"), F.sum(F.when(~suspect, F.col("_sum"))).alias("clean_revenue"),
                 F.coalesce(F.sum(F.when(suspect, F.col("_lines"))), F.lit(0)).alias("suspect_lines")))


def price_error_impact(order_lines: DataFrame, products: DataFrame, regions: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue and rank of each category in each region, with and without suspect lines."""
    per_product = join_regions(_priced_totals(order_lines, prices, ["product_id", "region_id"]), regions)
    totals = per_product.join(product_listings(products), "product_id").groupBy("region_id", "category_id").agg(
        total(F.sum("revenue")).alias("total_revenue"), F.sum("suspect_lines").alias("suspect_lines"),
        total(F.sum("clean_revenue")).alias("clean_revenue"))
    ranked = rank_within_group(totals, "region_id", "total_revenue", "revenue_rank")
    return rank_within_group(ranked, "region_id", "clean_revenue", "clean_rank")


def product_classes(order_lines: DataFrame, prices: DataFrame, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Every product's revenue without suspect lines, the revenue of all larger products, and its class A, B or C.

    Products of equal revenue are one row while the sums are formed, so they
    share a class, and the sums run over ranges of revenue, not in one task.
    """
    revenue = reliable_checkpoint(_priced_totals(order_lines, prices, ["product_id"])
                                  .select("product_id", total("clean_revenue").alias("revenue")))
    positive = F.col("revenue") > 0
    values = (revenue.where(positive).groupBy("revenue").agg(F.sum("revenue").alias("_sum")))
    above = with_sum_before(values, "revenue", "_sum", "_above", descending=True).select("revenue", "_above")
    everything = revenue.agg(F.coalesce(F.sum(F.when(positive, F.col("revenue"))), F.lit(0)).cast("decimal(30,2)").alias("_all"))
    placed = revenue.join(above, "revenue", "left").join(F.broadcast(everything))
    revenue_above = F.when(positive, F.col("_above")).otherwise(F.col("_all"))

    def below(share: str):
        return positive & (F.col("_above").cast("decimal(30,2)") < F.col("_all") * F.lit(share).cast("decimal(3,2)"))

    return placed.select("product_id", "revenue", total(revenue_above).alias("revenue_above"),
                         F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"))


def bought_together(order_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain, and their lift over chance.

    A product in fewer orders can't be in such a pair, so it is dropped before
    any pair is formed.  The products of an order are dealt into blocks of about
    ``ORDER_BLOCK``, and pairs are formed block against block, so one huge order
    is the work of many tasks.  More order lines are dealt to more tasks, so no
    task holds more of them as the table grows.
    """
    tasks = task_count(order_lines)
    contents = reliable_checkpoint(order_lines.where("product_id IS NOT NULL").select("order_id", "product_id")
                                   .repartition(tasks, "order_id", "product_id").distinct())
    orders = order_lines.select("order_id").repartition(tasks, "order_id").distinct().count()
    frequent = reliable_checkpoint(contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
                                   .where(F.col("orders") >= min_orders))
    kept = join_dimension(contents, frequent.select("product_id"), "product_id", hot=frequent.where(F.col("orders") > TASK_ROWS))
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    dealt = reliable_checkpoint(kept.repartition(tasks, "order_id").withColumn("_n", size).where("_n > 1")
                                .select("order_id", "product_id", F.ceil(F.col("_n") / ORDER_BLOCK).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64("product_id"), "_blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    block = ["order_id", "_i", "_j"]
    # With fewer tasks than a join has by itself, it would deal the rows out again.
    met = max(tasks, int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left = dealt.select("order_id", own.alias("_i"), every.alias("_j"), F.col("product_id").alias("product_a"))
    right = dealt.select("order_id", every.alias("_i"), own.alias("_j"), F.col("product_id").alias("product_b"))
    pairs = (left.repartition(met, *block).join(right.repartition(met, *block), block).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    a, b = (frequent.select(F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")) for s in "ab")
    lift = (F.col("orders_together").cast("double") * F.lit(float(orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
