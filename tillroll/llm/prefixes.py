"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Every turn is hashed where it is read, and a conversation becomes the running
hashes of its beginnings, so texts are never compared or moved again.  Equal
conversations collapse to one weighted sequence with the list of those that end
there.  A sequence that is also a proper beginning of another is found by an
anti-join; the others are the leaves.  The sequences' beginnings, added up by
their weights, are the nodes.

A node belongs to the smallest conversation below it.  The nodes of one
conversation are the end of its path, so each node is counted once by adding
up, for every sequence, only the part of its path that it owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.sources.workspace import reliable_checkpoint

NODE = ["path", "path2", "depth"]
#: Ids in a row of an end list, at most.
LIST_IDS = 1024
#: A node with more than this share of all links to parents is looked up by broadcast; there are fewer than 1 / share.
HOT_SHARE = 1 / 1000


class Trie(NamedTuple):
    """``nodes`` with one row per node, and ``ends``: the conversations that end at a node, in bounded pieces."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(turns: DataFrame, conversations: DataFrame, key: str) -> DataFrame:
    """(id, depth, path, path2, size, last): every beginning of every conversation, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col(key).alias("id"), F.lit(1).alias("kind"), "turn", F.xxhash64(F.lit(1), role, text).alias("h"),
                        F.xxhash64(F.lit(2), role, text).alias("h2"), F.octet_length(text).cast("long").alias("size"))
    none = F.lit(0).cast("long")
    roots = conversations.select(F.col(key).alias("id")).distinct().select(
        "id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), none.alias("h"),
        none.alias("h2"), none.alias("size"))
    order = W.partitionBy("id").orderBy("kind", F.col("turn").asc_nulls_first(), "h", "h2")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    numbered = said.union(roots).where("id IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)

    def running(h: str) -> F.Column:
        return F.bit_xor(F.when(F.col("kind") == 1, F.xxhash64("depth", h)).otherwise(none)).over(so_far)

    return (numbered.select("id", "depth", running("h").alias("path"), running("h2").alias("path2"), "size",
                            F.lead("id").over(order).isNull().alias("last"), F.min("kind").over(so_far).alias("listed"))
            .where("listed = 0").drop("listed"))


def _owner_of_parent(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, depth, parent) for each of ``links``; parents of very many nodes don't meet in one task."""
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    often = F.col("n_children") > total * HOT_SHARE
    up = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("conv").alias("parent"), "n_children")
    hot = up.where(often).drop("n_children").withColumnRenamed("parent", "hot_parent")
    keys = [f"up_{c}" for c in NODE]
    known = links.join(F.broadcast(hot), keys, "left")
    # Links that are settled get a key of their own, which nothing matches.
    spread = known.withColumn("up_path", F.when(F.col("hot_parent").isNull(), F.col("up_path")).otherwise(F.col("id"))) \
        .withColumn("up_depth", F.when(F.col("hot_parent").isNull(), F.col("up_depth")).otherwise(F.lit(-1)))
    return (spread.join(up.where(~often).drop("n_children"), keys, "left")
            .select("id", "depth", F.coalesce("hot_parent", "parent").alias("parent")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> Trie:
    """Nodes and end lists of the trie of all conversations in ``turns`` (key, turn, role, text).

    A node is a distinct sequence of first turns; it is named by (conv, depth),
    ``conv`` being the smallest id that begins with it.  Nodes have ``parent``
    (null at the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    below, and ``saved``: the bytes of text in and below it that repeat an
    earlier conversation's beginning.  ``ends`` has (conv, depth, part, ids):
    the conversations that are exactly the node, ascending over parts and ids.

    Turns are ordered by ``turn``, null first, equal ones by content.  Null
    roles and texts are empty ones.  ``conversations`` lists the ids to use, so
    that those without turns take part; by default, all in ``turns``.  Keys are
    integers; rows with a null key are left out, as are other columns.  Equal
    sequences are told by 128 bits of hashes.
    """
    rows = reliable_checkpoint(_beginnings(turns, turns if conversations is None else conversations, key))
    sequences = rows.where("last").groupBy(NODE).agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    inner = rows.where("NOT last").select(NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("id", F.lit(1).alias("leaf"))
    kept = reliable_checkpoint(rows.join(sequences.select("id", "weight").join(leaves, "id", "left"), "id"))

    owners = kept.groupBy(NODE).agg(F.min("id").alias("id"))
    first_own = owners.groupBy("id").agg(F.min("depth").alias("own_from"))
    upwards = W.partitionBy("id").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(W.unboundedPreceding, W.currentRow)
    paths = kept.join(first_own, "id", "left").select(
        "*", F.sum("size").over(below).alias("bytes"),
        F.sum(F.when(F.col("depth") >= F.col("own_from"), F.col("size")).otherwise(0)).over(below).alias("own_bytes"),
        F.lead("path").over(upwards).alias("up_path"), F.lead("path2").over(upwards).alias("up_path2"))
    nodes = reliable_checkpoint(paths.groupBy(NODE).agg(
        F.min("id").alias("conv"), F.sum("weight").alias("n_convs"),
        F.count_if(~F.col("last") & (F.col("depth") + 1 >= F.col("own_from"))).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        (F.sum(F.col("weight") * F.col("bytes")) - F.sum("own_bytes")).alias("saved")))

    branches = paths.where("depth = own_from AND depth > 0").select(
        "id", "depth", "up_path", "up_path2", (F.col("depth") - 1).alias("up_depth"))
    parents = _owner_of_parent(branches, nodes).select(F.col("id").alias("conv"), "depth", "parent")
    named = nodes.join(parents, ["conv", "depth"], "left").select(
        "conv", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv")).alias("parent"), "n_convs", "n_children",
        "n_leaves", "saved")
    lists = (rows.where("last").groupBy(*NODE, F.floor(F.col("id") / LIST_IDS).alias("part"))
             .agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .join(nodes.select(*NODE, "conv"), NODE).select("conv", "depth", "part", "ids"))
    return Trie(named, lists)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per (conv, depth); the rows come sorted by them and by part."""
    last, digest, done = None, None, []

    def finished() -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in done], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.string()))]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv", "depth", "ends_sha256"])

    for batch in batches:
        for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv", "depth", "ids"))):
            if (conv, depth) == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((*last, digest.hexdigest()))
                last, digest = (conv, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield finished()
    if digest:
        done.append((*last, digest.hexdigest()))
        yield finished()


def end_list_digests(ends: DataFrame) -> DataFrame:
    """(conv, depth, ends_sha256): SHA-256 of each node's end list in decimal, joined by commas, never held whole."""
    return (ends.select("conv", "depth", "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
            .repartition("conv", "depth").sortWithinPartitions("conv", "depth", "part")
            .mapInArrow(_list_digests, "conv long, depth int, ends_sha256 string"))
