"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import reliable_checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that occurs in ``links``; the component is its smallest member.

    Each round orders the ids anew by a hash, points every id at its first
    neighbour in that order, follows those pointers some steps and contracts
    the graph to where they lead.  All ids around a hub point at it and go at
    once, and a random order leaves no long runs of pointers, so the rounds grow
    with the logarithm of the graph, long chains included.  No component is
    ever gathered in one place.  Links with a null end are ignored, and an id
    linked only with itself is a component of its own.
    """
    links = (links.select(F.col(a).alias("a"), F.col(b).alias("b"))
             .where("a IS NOT NULL AND b IS NOT NULL"))
    labels = reliable_checkpoint(links.select("a").union(links.select("b")).distinct()
                                 .select(F.col("a").alias("id"), F.col("a").alias("component")))
    links = reliable_checkpoint(links.where("a <> b").distinct())
    turn = 0
    while not links.isEmpty():
        turn += 1

        def order(c: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), c).alias("hash"), F.col(c).alias("id"))

        nearest = (links.union(links.select("b", "a")).groupBy("a").agg(F.min(order("b"))["id"].alias("to"))
                   .select(F.col("a").alias("v"), "to"))
        beyond = nearest.select(F.col("v").alias("to"), F.col("to").alias("next"))
        # Pointers can only circle between two ids that are each other's first neighbour: the earlier one stays.
        stays = (F.col("next") == F.col("v")) & (order("v") < order("to"))
        step = nearest.join(beyond, "to").select("v", F.when(stays, F.col("v")).when(F.col("next") == F.col("v"), F.col("to"))
                                                 .otherwise(F.col("next")).alias("to"))
        pointers = reliable_checkpoint(_follow(step))
        links = reliable_checkpoint(_relabel(_relabel(links, pointers, "a"), pointers, "b")
                                    .where("a <> b")
                                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                                    .distinct())
        labels = reliable_checkpoint(_relabel(labels, pointers, "component"))
    smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return labels.join(smallest, "component").select("id", F.col("smallest").alias("component"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Each id pointed at where its pointer's own pointer leads."""
    return _relabel(pointers, pointers, "to")


def _relabel(table: DataFrame, pointers: DataFrame, column: str) -> DataFrame:
    moves = pointers.select(F.col("v").alias("_v"), F.col("to").alias("_to"))
    return (table.join(moves, table[column] == moves["_v"], "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_v", "_to"))
