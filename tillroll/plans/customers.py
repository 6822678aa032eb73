"""Reports on the customers behind the validated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, feed
from tillroll.sources.tables import read_input
from tillroll.sources.workspace import reliable_checkpoint


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_transactions(feed.checked_lines(read_input(spark, data_dir, "transaction_feed")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention: of the customers who first bought in a month, how many bought again in each later month."""
    return customers.cohort_retention(_transactions(spark, data_dir))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's scores by how recently, how often and for how much they bought, to choose whom to address."""
    return customers.score_customers(reliable_checkpoint(customers.purchase_totals(_transactions(spark, data_dir))))
