"""Reports of the retail warehouse: customers, orders and regional sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_iso_date
from tillroll.functions.text import REGION_PARTITIONS, canonical_code, digit_shape, region_for_customer


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer name and city with each order's id and status (inner join on customer_id)."""
    c = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "customer_city")
    o = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_status")
    return c.join(o, "customer_id", "inner").select("customer_name", "customer_city", "order_id", "order_status")


def frequent_customers(customers: DataFrame, orders: DataFrame, min_orders: int = 1) -> DataFrame:
    """Orders per customer name (namesakes merge), kept when above ``min_orders``.

    Each side is first counted per customer_id -- orders per id, and the
    names an id is listed under with their listing counts -- so a customer
    with a third of all orders is one row before the join.  Joined counts
    multiply exactly as the row-level join would.
    """
    per_id = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count("order_id").alias("_orders")))
    listings = (customers.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("_listings")))
    joined = listings.join(per_id, "customer_id", "inner")
    return (joined.groupBy("customer_name")
            .agg(F.sum(F.col("_orders") * F.col("_listings")).alias("total_orders"))
            .where(F.col("total_orders") > F.lit(int(min_orders))))


def repeat_customers_by_id(customers: DataFrame, orders: DataFrame, min_orders: int = 1) -> DataFrame:
    """Customer ids with more than ``min_orders`` distinct orders; namesakes stay apart."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    per_id = (orders.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
              .select("customer_id", "order_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders")))
    return (per_id.join(known, "customer_id", "left_semi")
            .where(F.col("total_orders") > F.lit(int(min_orders))))


def with_region(df: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    return df.withColumn("region", region_for_customer(customer_col))


def regional_totals(sales: DataFrame) -> DataFrame:
    """Per region partition: number of rows and sum of non-null amounts."""
    return sales.groupBy("region").agg(F.count(F.lit(1)).alias("total_sales"),
                                        F.sum(F.col("sale_amount").cast("double")).alias("total_amount"))


def region_rule_check(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored partition rows against the rule recomputed from the source transactions.

    ``stored`` has sale_id and region; ``source`` has transaction_id and
    customer_id.  One row per stored partition (both partitions always
    reported): rows stored, stored rows whose source rule gives another
    region, and source rows of the region missing from it.
    """
    expected = source.select(F.col("transaction_id").alias("sale_id"),
                             region_for_customer("customer_id").alias("expected_region"))
    got = stored.select("sale_id", F.col("region").alias("stored_region"))
    paired = got.join(expected, "sale_id", "full_outer")
    per_region = paired.select(
        F.explode(F.array(
            F.struct(F.col("stored_region").alias("region"),
                     F.col("stored_region").isNotNull().alias("_stored"),
                     (F.col("stored_region").isNotNull() & F.col("expected_region").isNotNull()
                      & (F.col("stored_region") != F.col("expected_region"))).alias("_mismatch"),
                     F.lit(False).alias("_missing")),
            F.struct(F.col("expected_region").alias("region"),
                     F.lit(False).alias("_stored"),
                     F.lit(False).alias("_mismatch"),
                     (F.col("expected_region").isNotNull()
                      & ~F.coalesce(F.col("stored_region") == F.col("expected_region"), F.lit(False))
                      ).alias("_missing")),
        )).alias("_r")).select("_r.*").where(F.col("region").isNotNull())
    counts = per_region.groupBy("region").agg(
        F.count_if("_stored").alias("rows"), F.count_if("_mismatch").alias("mismatches"),
        F.count_if("_missing").alias("missing"))
    spark = stored.sparkSession
    parts = spark.createDataFrame([(r,) for r in REGION_PARTITIONS], "region string")
    stored_parts = stored.select("region").distinct()
    all_parts = parts.unionByName(stored_parts).distinct()
    return (all_parts.join(counts, "region", "left")
            .select("region", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("rows", "mismatches", "missing")]))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders per month and folded status; a repeated order counts once.

    Repeated order ids are exact copies, so counting distinct ids per group
    equals counting distinct rows, and only three narrow columns are
    shuffled (deduplicated map-side) instead of whole rows.
    """
    return (orders
            .select(F.trunc(strict_iso_date("order_date"), "month").alias("month"),
                    canonical_code("order_status").alias("status"), "order_id")
            .groupBy("month", "status").agg(F.countDistinct("order_id").alias("orders")))


def unparseable_order_dates(orders: DataFrame) -> DataFrame:
    """Order date strings that are not clean ISO dates, grouped by digit shape."""
    bad = orders.where(strict_iso_date("order_date").isNull()).select("order_date")
    return (bad.groupBy(digit_shape("order_date").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("example")))


def customer_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, count and active dates per customer of the validated transactions."""
    spend = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("known_customer", F.lit(True))
    return (spend.join(known, "customer_id", "left")
            .withColumn("known_customer", F.coalesce(F.col("known_customer"), F.lit(False))))


def bucket_balance(stored: DataFrame, buckets: int) -> DataFrame:
    """Rows and distinct customers in each stored bucket, empty buckets included.

    The bucket of a row is read from the name of the file holding it, so
    the report shows the layout actually written.
    """
    spark = stored.sparkSession
    with_bucket = stored.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]+)(\.[^_]*)?$", 1).cast("int").alias("bucket"),
        "customer_id")
    counts = with_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                               F.countDistinct("customer_id").alias("customers"))
    all_buckets = spark.range(int(buckets)).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))
