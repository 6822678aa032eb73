"""Retail warehouse: delimited text rules, feed validation, partitions, buckets and reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tests.rows import write_tables
from tillroll.operators import feed as feed_ops
from tillroll.operators import retail
from tillroll.plans import warehouse
from tillroll.sources import delimited
from tillroll.sources.workspace import Workspace

FEED_SCHEMA = "file_name string, line_no bigint, line string"
CUSTOMER_SCHEMA = ("customer_id bigint, customer_name string, customer_email string, customer_city string, "
                   "customer_state string, customer_zipcode int")
ORDER_SCHEMA = "order_id bigint, order_date string, customer_id bigint, order_status string"


def test_delimited_lines_follow_text_table_rules(spark):
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType()),
                         StructField("c", StringType())])
    # delimited lines made up for the test
    lines = spark.createDataFrame([('1,"a,b",x',), ("zz,\\N,y",), ("3,,z",), ("4,q",), (" 5 ,s,t,extra",)], "value string")
    got = [tuple(r) for r in delimited.parse_lines(lines, schema).collect()]
    assert got == [(1, '"a', 'b"'), (None, None, "y"), (3, "", "z"), (4, "q", None), (5, "s", "t")]


def test_delimited_round_trip_keeps_typed_values_without_commas(spark):
    rows = [(1, "Ann", "a@x", "City", "ST", 501), (2, None, "", " Spaced ", None, None),
            (3, "Last, First", "e@x", "C", "S", 7)]  # a name with a comma shifts later fields
    folder = write_tables(spark, tempfile.mkdtemp(prefix="wh-"), shop_customers=(rows, CUSTOMER_SCHEMA))
    got = sorted(tuple(r) for r in warehouse.delimited_customers_round_trip(spark, folder).collect())
    assert got[0] == (1, "Ann", "a@x", "City", "ST", 501)
    assert got[1] == (2, None, "", " Spaced ", None, None)
    assert got[2] == (3, "Last", " First", "e@x", "C", None)


def test_feed_validation_and_latest_delivery_wins(spark):
    # feed lines made up for the test, several deliberately malformed
    lines = [("f1", 1, "transaction_id,transaction_date,customer_id,amount"),
             ("f1", 2, "1,2023-01-05,1,10.50"),
             ("f1", 3, "2,2023-02-30,1,5.00"),        # not a real date
             ("f1", 4, " 3 ,2023-01-06, 2 ,7.25\r"),   # spaces around ids and a carriage return
             ("f1", 5, "4,2023-01-06,2,$45.00"),
             ("f1", 6, "5,2023-01-06,2"),
             ("f1", 7, ""),
             ("f2", 1, "1,2023-01-05,1,11.00"),        # corrected resend of transaction 1
             ("f2", 2, "6,2023/01/07,3,1.00"),
             ("f2", 3, "7,2023-01-07,\\N,1.00"),
             ("f2", 4, "8,2023-01-07,4,1e400")]
    checked = feed_ops.checked_lines(spark.createDataFrame(lines, FEED_SCHEMA))
    valid = {r.transaction_id: (r.amount, r.file_name) for r in feed_ops.valid_transactions(checked).collect()}
    assert valid == {1: (11.0, "f2"), 3: (7.25, "f1")}
    assert feed_ops.quarantine(checked).count() + checked.where(F.col("reason").isNull()).count() == len(lines)


def test_regional_load_partitions_rows_by_customer_rule(spark, sf001):
    ws = Workspace(spark, "test_regional")
    stored = warehouse.load_regional_sales(spark, sf001, workspace=ws)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {ws.table('sales')}").collect()}
    assert parts == {"region=north_america", "region=europe"}
    check = {r.region: r for r in retail.region_rule_check(stored, spark.table(ws.table("transactions"))).collect()}
    assert all(r.mismatches == 0 and r.missing == 0 for r in check.values())
    source = spark.table(ws.table("transactions"))
    assert stored.count() == source.count()


def test_region_rule_sends_null_customers_to_europe(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "customer_id bigint")
    assert [r.region for r in retail.with_region(df).collect()] == [
        "north_america", "north_america", "europe", "europe"]


def test_buckets_keep_every_row_and_each_customer_in_one_bucket(spark, sf001):
    ws = Workspace(spark, "test_buckets")
    stored = warehouse.bucket_transactions(spark, sf001, workspace=ws)
    assert stored.count() == spark.table(ws.table("transactions")).count()
    balance = retail.bucket_balance(stored, 4).collect()
    assert [r.bucket for r in balance] == [0, 1, 2, 3]
    assert sum(r.rows for r in balance) == stored.count()
    per_customer = (stored.select(F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]+)(\.[^_]*)?$", 1)
                                  .alias("b"), "customer_id")
                    .groupBy("customer_id").agg(F.countDistinct("b").alias("n")))
    assert per_customer.where("n > 1").count() == 0


def test_frequent_customers_merge_namesakes_and_view_reads_current_data(spark):
    # customers and orders made up for the test (two namesakes, a null name)
    customers = [(1, "Sam Lee", "a", "c", "s", 1), (2, "Sam Lee", "b", "c", "s", 2), (3, None, "c", "c", "s", 3)]
    orders = [(10, "2023-01-01", 1, "COMPLETE"), (11, "2023-01-02", 2, "CLOSED"), (12, "2023-01-02", 3, "x"),
              (13, "2023-01-03", 3, "x"), (14, "2023-01-03", None, "x")]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="wh-"), shop_customers=(customers, CUSTOMER_SCHEMA),
                          shop_orders=(orders, ORDER_SCHEMA))
    ws = Workspace(spark, "test_view")
    view = warehouse.frequent_customers_view(spark, folder, workspace=ws)
    assert sorted((r.customer_name or "", r.total_orders) for r in view.collect()) == [("", 2), ("Sam Lee", 2)]
    frames = retail.frequent_customers(spark.table(ws.table("customers")), spark.table(ws.table("orders")))
    assert view.exceptAll(frames).count() == 0 and frames.exceptAll(view).count() == 0
    spark.createDataFrame([(15, "2023-01-04", 1, "NEW")], ORDER_SCHEMA).write.insertInto(ws.table("orders"))
    again = spark.table(ws.table("frequent_customers"))
    assert dict((r.customer_name, r.total_orders) for r in again.collect())["Sam Lee"] == 3
    warehouse.drop_frequent_customers_view(spark, ws.table("frequent_customers"))
    warehouse.drop_frequent_customers_view(spark, ws.table("frequent_customers"))
    by_id = {r.customer_id: r.total_orders for r in warehouse.repeat_customers_by_id(spark, folder).collect()}
    assert by_id == {3: 2}


def test_retail_warehouse_drops_everything_and_keeps_its_report(spark, sf001):
    before = {db.name for db in spark.catalog.listDatabases()}
    report = warehouse.retail_warehouse(spark, sf001)
    after = {db.name for db in spark.catalog.listDatabases()}
    assert not [db for db in after - before if db.startswith("tillroll_retail")]
    assert report.count() > 0


def test_order_dates_and_statuses(spark):
    # orders made up for the test, with malformed dates and status spellings
    orders = [(1, "2023-01-15", 1, " complete "), (1, "2023-01-15", 1, " complete "), (2, "2023/01/16", 1, "COMPLETE"),
              (3, "", 1, None), (4, None, 1, "Closed"), (5, "2023-02-30", 1, "closed")]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="wh-"), shop_orders=(orders, ORDER_SCHEMA))
    summary = {(str(r.month), r.status): r.orders for r in warehouse.order_status_summary(spark, folder).collect()}
    assert summary == {("2023-01-01", "COMPLETE"): 1, ("None", "COMPLETE"): 1, ("None", None): 1,
                       ("None", "CLOSED"): 2}
    shapes = {r.shape: (r.rows, r.example) for r in warehouse.unparseable_order_dates(spark, folder).collect()}
    assert shapes == {"9999/99/99": (1, "2023/01/16"), "": (1, ""), None: (1, None), "9999-99-99": (1, "2023-02-30")}


@pytest.mark.parametrize("value,expected", [("2023-01-15", "51-10-3202"), ("", ""), (None, None), ("aé", "éa")])
def test_reverse_string_sql_function(spark, value, expected):
    from tillroll.functions.text import register_reverse_string

    fn = register_reverse_string(spark)
    got = spark.createDataFrame([(value,)], "s string").selectExpr(f"{fn}(s) AS r").first().r
    assert got == expected


def test_bucket_balance_reports_empty_buckets(spark):
    ws = Workspace(spark, "test_empty_buckets")
    rows = spark.createDataFrame([(i, 1, 1.0) for i in range(20)], "transaction_id bigint, customer_id bigint, amount double")
    warehouse.write_bucketed(rows, ws.table("b"), "customer_id", 4)
    balance = retail.bucket_balance(spark.table(ws.table("b")), 4).collect()
    assert [r.bucket for r in balance] == [0, 1, 2, 3]
    assert sorted(r.rows for r in balance) == [0, 0, 0, 20]
    assert sorted(r.customers for r in balance) == [0, 0, 0, 1]


def test_escaped_delimited_text_round_trips_any_value(spark):
    schema = StructType([StructField("id", IntegerType()), StructField("s", StringType()),
                         StructField("t", StringType())])
    # values made up to hit every escape case
    rows = [(1, "Last, First", "x\\"), (2, "back\\slash", "\\N"), (3, "line\nbreak\rcr", ""), (4, None, "a,,b\\,c")]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="escaped-") + "/t"
    delimited.write_delimited(df, path, escaped=True)
    back = delimited.read_delimited(spark, path, schema, escaped=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_lines_with_leftover_line_ends_are_rejected(spark):
    from tillroll.operators.feed import checked_lines

    # Made-up feed lines: one carriage return is part of the format, more are not.
    lines = [("f", i, line) for i, line in enumerate(
        ["7,2024-01-02,3,1.5\r", "7,2024-01-02,3,1.5\r\r", "7,2024-01-02,3,1.5\n", "7,2024-01-02\n,3,1.5"])]
    checked = checked_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    reason = next(c for c in checked.columns if "reason" in c)
    assert [r[reason] is None for r in checked.orderBy("line_no").collect()] == [True, False, False, False]


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    from tillroll.plans.quality import sample_order_lines

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole = sorted(map(repr, sample_order_lines(spark, sf001, 0.05).collect()))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert sorted(map(repr, sample_order_lines(spark, sf001, 0.05).collect())) == whole and whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
