"""Customers over time: how many come back, and how each compares with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_sum_before

SCORES = 5


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month from then on.

    Transactions are totalled per customer and month first, so a customer with
    very many of them is a few rows when the first month is looked up.
    """
    monthly = (transactions.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
               .agg(F.sum("amount").alias("amount")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count("*").alias("active_customers"), F.sum("amount").alias("total_amount")))
    # Everybody is active in the first month of their own cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_customers", size)
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_amount"))


def purchase_totals(transactions: DataFrame) -> DataFrame:
    """Latest purchase, number of purchases and amount in cents' precision per customer."""
    return transactions.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"), F.count("*").alias("purchases"),
        (F.round(F.sum("amount"), 2) + 0.0).alias("total_amount"))


def score_customers(customers: DataFrame) -> DataFrame:
    """``purchase_totals`` with a score from 1 to 5 for each value, by the share of customers with a smaller one.

    Customers are counted per value, and running sums over the sorted values
    say how many are smaller: no task sees all customers, and equal values
    score alike.  ``customers`` is read several times and should be stored.
    """
    everybody = customers.count()
    for value, score in (("last_purchase", "recency_score"), ("purchases", "frequency_score"),
                         ("total_amount", "amount_score")):
        counts = customers.groupBy(value).agg(F.count("*").alias("holders"))
        share = F.floor(F.lit(SCORES) * F.col("smaller") / F.lit(max(everybody, 1)))
        scores = (with_sum_before(counts, value, "holders", "smaller")
                  .select(F.col(value).alias("_value"), (1 + share).cast("int").alias(score)))
        customers = customers.join(scores, F.col(value) == F.col("_value")).drop("_value")
    return customers
