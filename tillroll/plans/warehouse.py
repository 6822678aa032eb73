"""Retail warehouse jobs: delimited tables, regional partitions, buckets and reports.

Inputs are ``shop_customers``, ``shop_orders`` and the raw
``transaction_feed`` lines.  Tables are created in a private workspace
database under the shared folder (see ``sources.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.text import REGION_PARTITIONS, register_reverse_string
from tillroll.operators import feed as feed_ops
from tillroll.operators import retail
from tillroll.operators.joins import join_dimension
from tillroll.sources import delimited, sinks
from tillroll.sources.tables import read_input
from tillroll.sources.workspace import Workspace

CUSTOMER_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("customer_name", StringType()),
    StructField("customer_email", StringType()),
    StructField("customer_city", StringType()),
    StructField("customer_state", StringType()),
    StructField("customer_zipcode", IntegerType()),
])
ORDER_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("order_date", StringType()),
    StructField("customer_id", LongType()),
    StructField("order_status", StringType()),
])
REGIONAL_SALES_DDL = "sale_id bigint, sale_amount double, sale_date string, region string"
BUCKETS = 4


# ---------------------------------------------------------------- building blocks

def to_regional_sales(transactions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions as regional sales rows, region chosen by the customer rule (plus ``keep`` columns)."""
    return retail.with_region(transactions).select(
        F.col("transaction_id").alias("sale_id"),
        F.col("amount").alias("sale_amount"),
        F.col("transaction_date").cast("string").alias("sale_date"),
        *keep, "region")


def create_regional_sales_table(spark: SparkSession, table: str) -> None:
    """Partitioned sales table with both region partitions registered, created only if missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({REGIONAL_SALES_DDL}) USING parquet PARTITIONED BY (region)")
    parts = " ".join(f"PARTITION (region = '{r}')" for r in REGION_PARTITIONS)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")


def insert_by_region(sales: DataFrame, table: str) -> None:
    """Insert each row into the partition its region column names (dynamic partition insert)."""
    cols = ["sale_id", "sale_amount", "sale_date", "region"]
    sales.select(*cols).write.insertInto(table)


def write_bucketed(df: DataFrame, table: str, key: str = "customer_id", buckets: int = BUCKETS) -> None:
    """Store ``df`` hash-distributed on ``key`` into ``buckets`` buckets.

    Each writing task writes at most one file per bucket, so the write keeps
    the parallelism of its input: a hot key never funnels its bucket through
    a single task.  Equal keys, nulls included, always share a bucket.
    """
    df.write.mode("overwrite").format("parquet").bucketBy(int(buckets), key).saveAsTable(table)


def ingest_feed(spark: SparkSession, feed: DataFrame, transactions_table: str,
                quarantine_table: str) -> DataFrame:
    """Validate the feed; write typed transactions and quarantined lines; return the transactions.

    The checked lines are written once to a staging table, so the two
    outputs are split from one validation pass and valid plus quarantined
    lines always equal the input.
    """
    checked = feed_ops.checked_lines(feed)
    staging = transactions_table.rstrip("`") + "_checked`" if transactions_table.endswith("`") \
        else transactions_table + "_checked"
    sinks.stage_table(spark, checked, staging)
    checked = spark.table(staging)
    sinks.overwrite_table(feed_ops.quarantine(checked), quarantine_table)
    sinks.overwrite_table(feed_ops.valid_transactions(checked), transactions_table)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return spark.table(transactions_table)


# ---------------------------------------------------------------- jobs

def ingest_transaction_feed(spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None) -> DataFrame:
    """Typed, deduplicated transactions from the raw feed; rejected lines go to quarantine."""
    ws = workspace or Workspace(spark, "feed")
    return ingest_feed(spark, read_input(spark, data_dir, "transaction_feed"),
                       ws.table("transactions"), ws.table("transactions_quarantine"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per delivery file and reason, to take up with the sender."""
    return feed_ops.quarantine_summary(feed_ops.checked_lines(read_input(spark, data_dir, "transaction_feed")))


def load_regional_sales(spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None) -> DataFrame:
    """Validated transactions loaded into a sales table partitioned by region."""
    ws = workspace or Workspace(spark, "regional")
    transactions = ingest_transaction_feed(spark, data_dir, workspace=ws)
    table = ws.table("sales")
    create_regional_sales_table(spark, table)
    insert_by_region(to_regional_sales(transactions), table)
    return spark.table(table)


def check_region_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored partition: rows, rows in the wrong partition, and rows missing from it."""
    ws = Workspace(spark, "region_rule")
    stored = load_regional_sales(spark, data_dir, workspace=ws)
    source = spark.table(ws.table("transactions"))
    return retail.region_rule_check(stored, source)


def bucket_transactions(spark: SparkSession, data_dir: str, buckets: int = BUCKETS,
                        *, workspace: Workspace | None = None) -> DataFrame:
    """Validated transactions stored in ``buckets`` buckets on customer_id, read back."""
    ws = workspace or Workspace(spark, "buckets")
    transactions = ingest_transaction_feed(spark, data_dir, workspace=ws)
    table = ws.table("transactions_bucketed")
    write_bucketed(transactions.select("transaction_id", "transaction_date", "customer_id", "amount"),
                   table, "customer_id", buckets)
    return spark.table(table)


def check_bucket_balance(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows and distinct customers per bucket of the bucketed transactions table."""
    stored = bucket_transactions(spark, data_dir, buckets)
    return retail.bucket_balance(stored, buckets)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, transaction count and active dates per customer of the validated transactions."""
    transactions = ingest_transaction_feed(spark, data_dir)
    return retail.customer_spend(transactions, read_input(spark, data_dir, "shop_customers"))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name and city and the order status."""
    customers = read_input(spark, data_dir, "shop_customers")
    orders = read_input(spark, data_dir, "shop_orders")
    c = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "customer_city")
    o = orders.select("customer_id", "order_id", "order_status")
    joined = join_dimension(o, c, "customer_id", salt_hot_keys=True)
    return joined.select("customer_name", "customer_city", "order_id", "order_status")


def repeat_customers_by_id(spark: SparkSession, data_dir: str, min_orders: int = 1) -> DataFrame:
    """Customers with more than ``min_orders`` distinct orders, counted per customer id."""
    return retail.repeat_customers_by_id(read_input(spark, data_dir, "shop_customers"),
                                         read_input(spark, data_dir, "shop_orders"), min_orders)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per month and folded status."""
    return retail.order_status_summary(read_input(spark, data_dir, "shop_orders"))


def unparseable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates that are not clean ISO dates, counted by shape."""
    return retail.unparseable_order_dates(read_input(spark, data_dir, "shop_orders"))


def delimited_customers_round_trip(spark: SparkSession, data_dir: str,
                                   *, workspace: Workspace | None = None) -> DataFrame:
    """Customers written as headerless comma-delimited text and read back under their schema."""
    ws = workspace or Workspace(spark, "delimited")
    path = ws.path("customers_text")
    delimited.write_delimited(read_input(spark, data_dir, "shop_customers").select(*CUSTOMER_SCHEMA.names), path)
    return delimited.read_delimited(spark, path, CUSTOMER_SCHEMA)


def warehouse_transactions(feed: DataFrame) -> DataFrame:
    """Feed lines read as the delimited transactions table: every line is a row."""
    return feed_ops.delimited_transactions(feed)


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount per region partition after the warehouse's regional load."""
    rows = to_regional_sales(warehouse_transactions(read_input(spark, data_dir, "transaction_feed")))
    return retail.regional_totals(rows)


def reversed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates of the regional load reversed by a session-registered SQL function."""
    rows = to_regional_sales(warehouse_transactions(read_input(spark, data_dir, "transaction_feed")))
    fn = register_reverse_string(spark)
    return rows.selectExpr("sale_id", f"{fn}(sale_date) AS reversed_date")


class RetailWarehouse:
    """The retail database: delimited source tables, regional partitions, buckets and reports.

    ``build`` creates and loads everything (only missing objects are
    created), ``reports`` returns the four reports, ``drop`` removes the
    view, the tables and the database and may be repeated safely.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace | None = None):
        self.spark = spark
        self.ws = workspace or Workspace(spark, "retail")
        t = self.ws.table
        self.customers, self.orders, self.transactions = t("customers"), t("orders"), t("transactions")
        self.sales, self.bucketed, self.view = t("sales"), t("transactions_bucketed"), t("frequent_customers")

    def _load_text_table(self, table: str, schema: StructType, path: str, escaped: bool) -> None:
        """(Re)load a warehouse table from its delimited text files, creating it only if missing."""
        sinks.ensure_table(self.spark, table, schema)
        rows = delimited.read_delimited(self.spark, path, schema, escaped=escaped)
        rows.write.insertInto(table, overwrite=True)

    def build(self, customers: DataFrame, orders: DataFrame, feed: DataFrame) -> None:
        """Create and load every table; only missing objects are created.

        Customers and orders are written as comma-delimited text with
        backslash escapes, so names such as "Last, First" keep their value;
        the transaction feed lines are stored exactly as delivered and read
        by the plain delimited rules.
        """
        spark = self.spark
        for df, table, schema, name in ((customers, self.customers, CUSTOMER_SCHEMA, "customers_text"),
                                        (orders, self.orders, ORDER_SCHEMA, "orders_text")):
            delimited.write_delimited(df.select(*schema.names), self.ws.path(name), escaped=True)
            self._load_text_table(table, schema, self.ws.path(name), escaped=True)
        delimited.write_lines(feed, self.ws.path("transactions_text"))
        self._load_text_table(self.transactions, feed_ops.TRANSACTION_SCHEMA, self.ws.path("transactions_text"),
                              escaped=False)
        create_regional_sales_table(spark, self.sales)
        insert_by_region(to_regional_sales(spark.table(self.transactions)), self.sales)
        write_bucketed(spark.table(self.transactions), self.bucketed)
        self.create_frequent_customers_view()

    def create_frequent_customers_view(self, min_orders: int = 1) -> None:
        """Orders per customer name, counted per customer id first so hot customers are one row."""
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.view} AS
            WITH orders_per_customer AS (
                SELECT customer_id, COUNT(order_id) AS orders
                FROM {self.orders} WHERE customer_id IS NOT NULL GROUP BY customer_id)
            SELECT c.customer_name, SUM(p.orders) AS total_orders
            FROM {self.customers} c JOIN orders_per_customer p ON c.customer_id = p.customer_id
            GROUP BY c.customer_name
            HAVING SUM(p.orders) > {int(min_orders)}""")

    def reports(self) -> dict[str, DataFrame]:
        spark = self.spark
        fn = register_reverse_string(spark)
        return {
            "customer_orders": retail.customer_orders(spark.table(self.customers), spark.table(self.orders)),
            "regional_sales": retail.regional_totals(spark.table(self.sales)),
            "reversed_sale_dates": spark.table(self.sales).selectExpr("sale_id", f"{fn}(sale_date) AS reversed_date"),
            "frequent_customers": spark.table(self.view),
        }

    def drop(self) -> None:
        spark = self.spark
        spark.sql(f"DROP VIEW IF EXISTS {self.view}")
        for t in (self.bucketed, self.sales, self.transactions, self.orders, self.customers):
            spark.sql(f"DROP TABLE IF EXISTS {t}")
        spark.sql(f"DROP DATABASE IF EXISTS `{self.ws.database}`")


def retail_warehouse(spark: SparkSession, data_dir: str, *, reports_dir: str | None = None) -> DataFrame:
    """Build the warehouse, run its four reports, drop everything, return the frequent customers.

    Each report is written as Parquet under ``reports_dir`` (by default a
    folder of this run in the shared folder) before the database is dropped,
    so the returned report outlives the tables it came from.
    """
    wh = RetailWarehouse(spark)
    reports_dir = (reports_dir or wh.ws.path("reports")).rstrip("/")
    try:
        wh.build(read_input(spark, data_dir, "shop_customers"), read_input(spark, data_dir, "shop_orders"),
                 read_input(spark, data_dir, "transaction_feed"))
        for name, report in wh.reports().items():
            report.write.mode("overwrite").parquet(f"{reports_dir}/{name}")
    finally:
        wh.drop()
    return spark.read.parquet(f"{reports_dir}/frequent_customers")


def frequent_customers_view(spark: SparkSession, data_dir: str, *,
                            workspace: Workspace | None = None) -> DataFrame:
    """The frequent-customers report kept as a stored view over stored tables."""
    ws = workspace or Workspace(spark, "frequent")
    wh = RetailWarehouse(spark, ws)
    sinks.ensure_table(spark, wh.customers, CUSTOMER_SCHEMA)
    read_input(spark, data_dir, "shop_customers").select(*CUSTOMER_SCHEMA.names).write.insertInto(wh.customers)
    sinks.ensure_table(spark, wh.orders, ORDER_SCHEMA)
    read_input(spark, data_dir, "shop_orders").select(*ORDER_SCHEMA.names).write.insertInto(wh.orders)
    wh.create_frequent_customers_view()
    return spark.table(wh.view)


def drop_frequent_customers_view(spark: SparkSession, view: str) -> None:
    """Drop the stored view; safe when it does not exist."""
    spark.sql(f"DROP VIEW IF EXISTS {view}")
