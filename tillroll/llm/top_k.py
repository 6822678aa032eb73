"""Exact top-k search by inner product, with vectors processed by descending length.

Queries are grouped and candidates dealt into slices; each cell of the grid
meets its slice in order of descending length.  A query's inner product with a
vector is at most the product of their lengths, so a cell ends once no length
left can reach a query's k-th best score.  Before that, a rotation by the
singular vectors of a sample puts most of each vector's length into its first
components: their partial sum plus the product of the remaining lengths bounds
the score, and only vectors whose bound reaches the k-th best are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as Win
from pyspark.sql import functions as F

from tillroll.sources.workspace import reliable_checkpoint

#: Longest vectors that every query meets first, and vectors the rotation is fitted on.
HEAD_ROWS = 2048
SAMPLE_ROWS = 20_000
#: Most queries of a group and, about, candidates of a slice.
GROUP_QUERIES = 2048
SLICE_ROWS = 1 << 17
CHUNK = 1024
LOWEST = -(2.0 ** 63)


def quantized(vector: str | Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


class _Search:
    """The best ``k`` of a group of queries over candidates that come by descending length."""

    def __init__(self, k: int, rotation: np.ndarray, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray):
        self.k, self.ids, self.queries = k, ids, queries
        self.lead = max(1, len(rotation) // 4)
        self.rotation = rotation
        self.turned = queries @ rotation
        self.rest = np.linalg.norm(self.turned[:, self.lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        # A score that at least k candidates reach.
        self.floor = np.where(floor > LOWEST, floor, LOWEST).astype(np.int64)
        self.last = np.full(len(ids), np.iinfo(np.int64).max)  # id of the k-th best
        self.row, self.score, self.found = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for lo in range(0, len(ids), CHUNK):
            self._add(ids[lo:lo + CHUNK], vectors[lo:lo + CHUNK])

    def _add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1)
        slack = 1e-9 * (1 + self.length * length.max(initial=0))  # rounding of the bounds
        open_rows = np.flatnonzero(self.length * length.max(initial=0) + slack >= self.floor)
        if not len(open_rows):
            return
        turned = vectors @ self.rotation
        rest = np.linalg.norm(turned[:, self.lead:], axis=1)
        bound = self.turned[open_rows, :self.lead] @ turned[:, :self.lead].T + self.rest[open_rows, None] * rest
        near = bound + slack[open_rows, None] >= self.floor[open_rows, None]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        rows = open_rows[rows]
        if self.length[rows].max() * length[columns].max() < 1 << 53:  # whole numbers below that are exact
            score = (self.queries[rows] @ vectors[columns].T).astype(np.int64)
        else:
            score = self.queries[rows].astype(np.int64) @ vectors[columns].T.astype(np.int64)
        other = ids[columns]
        better = (score > self.floor[rows, None]) | ((score == self.floor[rows, None]) & (other < self.last[rows, None]))
        r, c = np.nonzero(better & (other != self.ids[rows, None]))
        row, all_scores, found = (np.concatenate(x) for x in (
            (self.row, rows[r]), (self.score, score[r, c]), (self.found, other[c])))
        order = np.lexsort((found, -all_scores, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[rank < self.k]
        full = order[rank == self.k - 1]
        self.row, self.score, self.found = row[rank < self.k], all_scores[kept], found[kept]
        at = row[rank == self.k - 1]
        self.floor[at], self.last[at] = all_scores[full], found[full]


def _cells(k: int, rotation: np.ndarray):
    """Top-k of each (part, slice); its rows come as queries first, then candidates by descending length."""
    def result(search: _Search) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(search.ids[search.row]), pa.array(search.found), pa.array(search.score.astype(np.int64))],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, search = None, [], None
        for batch in batches:
            part, slot = batch.column("part").to_numpy(), batch.column("slice").to_numpy()
            query = batch.column("floor").is_valid().to_numpy(zero_copy_only=False)
            change = (part[1:] != part[:-1]) | (slot[1:] != slot[:-1]) | (query[1:] != query[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1), len(part)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi == lo:
                    continue
                if cell != (part[lo], slot[lo]):
                    if search:
                        yield result(search)
                    cell, held, search = (part[lo], slot[lo]), [], None
                rows = batch.slice(lo, hi - lo)
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"), len(rotation))
                if query[lo]:
                    held.append((ids, vectors, rows.column("floor").to_numpy()))
                elif held or search:
                    search = search or _Search(k, rotation, *(np.concatenate(x) for x in zip(*held)))
                    held = []
                    search.add(ids, vectors)
        if search:
            yield result(search)
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with all other rows.

    ``vector`` holds whole numbers; shorter vectors are read as if zeros
    followed.  Ties go to the smaller key; with fewer other rows, all are
    returned.  Rows with a null key or vector take no part.  Scores are exact
    as long as they fit in 64 bits.  A row never meets rows of its own key.
    """
    square = F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = reliable_checkpoint(
        vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), square.alias("square"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where("id IS NOT NULL AND vector IS NOT NULL"))
    rows, asked, width = usable.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)

    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * SAMPLE_ROWS)
    fitted = _matrix(sample.select("vector").toArrow().column(0), width)
    rotation = np.linalg.eigh(fitted.T @ fitted)[1][:, ::-1].copy()  # right singular vectors, largest first

    longest = usable.orderBy(F.desc("square"), "id").limit(HEAD_ROWS).select("id", "vector").toArrow()
    head_ids, head = longest.column(0).to_numpy(), _matrix(longest.column(1), width)

    @F.arrow_udf("double")
    def first_floor(ids: pa.Array, vector: pa.Array) -> pa.Array:
        out = []
        for lo in range(0, len(ids), CHUNK):
            score = _matrix(vector[lo:lo + CHUNK], width) @ head.T
            score[ids[lo:lo + CHUNK].to_numpy()[:, None] == head_ids] = -np.inf
            best = np.partition(score, -k, axis=1)[:, -k] if len(head_ids) >= k else np.full(len(score), -np.inf)
            # Beyond 2**53 the product is rounded, and the floor must not be above the true score.
            length = np.linalg.norm(_matrix(vector[lo:lo + CHUNK], width), axis=1) * np.linalg.norm(head, axis=1).max(initial=0)
            out.append(best - np.where(length < 1 << 53, 0, length * 1e-12))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    parts, slots = -(-asked // GROUP_QUERIES) or 1, -(-rows // SLICE_ROWS) or 1
    slots = max(slots, min(-(-vectors.sparkSession.sparkContext.defaultParallelism // parts), -(-rows // (4 * CHUNK)) or 1))
    place = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = (usable.where("is_query").withColumn("floor", first_floor("id", "vector"))
               .withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).withColumn("slice", every(slots)))
    candidates = (usable.withColumn("floor", F.lit(None).cast("double"))
                  .withColumn("slice", F.pmod(place, F.lit(slots)).cast("int")).withColumn("part", every(parts)))
    columns = ["part", "slice", "floor", "square", "id", "vector"]
    best = (queries.select(columns).union(candidates.select(columns))
            .repartition("part", "slice")
            .sortWithinPartitions("part", "slice", F.col("floor").isNull(), F.desc("square"))
            .mapInArrow(_cells(k, rotation), "query_id long, vec_id long, score long"))
    order = Win.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by integer inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", quantized("embedding").alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
