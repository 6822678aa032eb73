"""Customer identity resolution by connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalized_email
from tillroll.operators.graph import connected_components


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per distinct customer_id with the smallest customer_id of its cluster.

    Records link when they share a customer_id or a normalized email.  Every
    id is linked with the smallest id of each of its emails, so an email
    shared by many customers never expands into all their pairs.
    """
    ids = customers.where(F.col("customer_id").isNotNull())
    uses = (ids.select("customer_id", normalized_email("customer_email").alias("email"))
            .where(F.col("email").isNotNull()).distinct())
    first = uses.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    links = uses.join(first, "email").where("customer_id <> first_id")
    clusters = connected_components(links, "customer_id", "first_id")
    return (ids.select("customer_id").distinct()
            .join(clusters.withColumnRenamed("id", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
