"""Near-duplicate documents by a Chosen Path set similarity join.

A document is the set of its word shingles.  In each of several independent
trees a document walks down from the root: a node picks one or two of the
document's minwise tokens, and the token's value names the child.  A node
branches 1 / similarity times on average, so two sets at the threshold are
expected to stay together once per tree however deep it goes, while unlike
sets part within a few steps.  The sets of nodes that still hold many branch
further; then each node is compared exhaustively on the full sets.

Documents with equal sets travel as one.  Links found in a node are reduced to
a spanning forest, which keeps all connections and never lists all pairs.
Nodes too large for one task are first compared within random blocks, which
connects most of a group of copies; then, block against block, only sets that
are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.operators.graph import connected_components
from tillroll.sources.workspace import release_finished_steps
from tillroll.sources.workspace import reliable_checkpoint

#: Shingle words and least similarity in percent.
SHINGLE = 5
PERCENT = 80
#: Independent trees; a pair at the threshold is missed by one with a chance of about 0.4.
TREES = 16
TOKENS = 64
FIRST_DEPTH = 4
LAST_DEPTH = 7
#: Sets compared at once with each other.
BLOCK = 512
#: 64-bit words of the table that marks wanted documents: at most so many rows are broadcast, whatever the input.
MARK_WORDS = 1 << 19

_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder, made after the driver let go of earlier steps."""
    release_finished_steps(df.sparkSession)
    return reliable_checkpoint(df)


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """The set's smallest hash under each of TOKENS permutations, by its lower 32 bits."""
    return np.array([(s * _FACTORS[:, None]).min(axis=1) if len(s) < 10_000 else [(s * f).min() for f in _FACTORS]
                     for s in sets], np.uint64).reshape(-1, TOKENS).astype(np.uint32)


def _branch(node: np.ndarray, row: np.ndarray, minwise: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Children of each (node, row): one, and a second from as many nodes as make 100 / percent on average."""
    draw = W.mix(node + np.uint64(0x5851F42D4C957F2D))
    first = (draw % np.uint64(TOKENS)).astype(np.int64)
    second = (first + 1 + ((draw >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
    twice = (draw >> np.uint64(40)) < np.uint64(min(1.0, 100 / percent - 1) * (1 << 24))
    token = np.concatenate([first, second[twice]])
    parent, row = np.concatenate([node, node[twice]]), np.concatenate([row, row[twice]])
    return W.mix(parent * np.uint64(0xD6E8FEB86659FD93) + W.mix(minwise[row, token] + token.astype(np.uint64))), row


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, number = W.shingles(W.words(column, W.LOWER), size)
    ends = np.cumsum(number)
    return [np.unique(hashes[e - n:e]) for e, n in zip(ends, number)]


def _digest(shingles: np.ndarray) -> int:
    """The same number for equal sets; 0 for the empty one."""
    return int(W.mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum().astype(np.int64))


def _start_trees(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in W.slices(texts):
                sets = _sets(texts[lo:hi], size)
                filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                minwise = _minwise([sets[i] for i in filled])
                row = np.repeat(np.arange(len(filled)), TREES)
                node = np.tile(W.mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(filled))
                for _ in range(FIRST_DEPTH):
                    node, row = _branch(node, row, minwise, percent)
                order = np.argsort(row, kind="stable")
                number = np.zeros(len(sets), np.int32)
                number[filled] = np.bincount(row, minlength=len(filled))
                nodes = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(number)]).astype(np.int32)),
                                                 pa.array(node[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) for s in sets], pa.int64()), nodes], ["id", "n_shingles", "set_id", "nodes"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in W.slices(batch.column("text")):
                sets = _sets(batch.column("text")[lo:hi], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], pa.array([_digest(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "set_id", "shingles"])
    return run


def _minwise_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in W.slices(batch.column("text")):
                sets = _sets(batch.column("text")[lo:hi], size)
                filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi].take(pa.array(filled)), pa.array([_digest(sets[i]) for i in filled], pa.int64()),
                     pa.array([m.tobytes() for m in _minwise([sets[i] for i in filled])], pa.binary())],
                    ["id", "set_id", "minwise"])
    return run


def _deeper(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minwise = np.array([np.frombuffer(m.as_buffer(), np.uint32) for m in batch.column("minwise")],
                               np.uint32).reshape(-1, TOKENS)
            node, row = batch.column("node").to_numpy().view(np.uint64), np.arange(len(minwise))
            for _ in range(LAST_DEPTH - FIRST_DEPTH):
                node, row = _branch(node, row, minwise, percent)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("set_id").take(rows), pa.array(node.view(np.int64))],
                ["id", "set_id", "node"])
    return run


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets, as pairs of their positions."""
    size = np.array([len(s) for s in sets])
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(column, minlength=len(value)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(int(shared.sum()), max(1, (1 << 22) // len(sets)))
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, int(shared.sum()), max(width, 1)):
        lo, hi = np.searchsorted(column, [first, first + width])
        table = np.zeros((len(sets), width), np.float32)
        table[row[lo:hi], column[lo:hi] - first] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size - common)
    left, forest = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        reached = np.array([root]) if left[root] else np.zeros(0, np.int64)
        while len(reached):
            left[reached] = False
            forest += [(root, int(r)) for r in reached if r != root]
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
    return forest


def _compare_cells(percent: int):
    """Links within each run of equal (node, i, j); the rows come sorted by them.

    A task leaves out links between sets that its earlier links connect already.
    """
    leader: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := leader.setdefault(x, x)) != x:
            leader[x] = x = leader[up]
        return x

    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        new = []
        for i, j in _links(sets, percent):
            a, b = int(ids[i]), int(ids[j])
            if top(a) != top(b):
                leader[top(b)] = top(a)
                new.append((a, b))
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in new], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("node", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi == lo:
                    continue
                if held and tuple(keys[lo]) != last:
                    yield found(held)
                    held = []
                last = tuple(keys[lo])
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield found(held)
    return run


def _cells_across(grouped: DataFrame) -> DataFrame:
    """Cells (id, set_id, node, i, j) in which all sets of a node meet that are not of the same component yet.

    Members of the node's largest component meet only the sets outside it, so
    a node costs its size, not its square, once its copies are connected.
    """
    parts = grouped.groupBy("node", "component").agg(F.count("*").alias("sets"))
    nodes = (parts.groupBy("node").agg(F.max_by("component", F.struct("sets", "component")).alias("main"),
                                       F.ceil(F.max("sets") / BLOCK).cast("int").alias("inner"),
                                       F.ceil((F.sum("sets") - F.max("sets")) / BLOCK).cast("int").alias("outer"))
             .where("outer > 0"))
    inside = F.col("component") == F.col("main")
    draw = F.xxhash64("set_id")
    own = F.when(inside, F.pmod(draw, "inner")).otherwise(F.col("inner") + F.pmod(draw, "outer")).cast("int")
    others = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    return (grouped.join(nodes, "node").select("id", "set_id", "node", own.alias("own"), F.explode(others).alias("other"))
            .select("id", "set_id", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _marked(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``source`` whose id is in ``wanted``, and a few others.

    One bit per hashed id, in a table of fixed size, drops most other rows
    while they are read; a join that follows decides exactly.
    """
    word, bit = F.expr(f"pmod(xxhash64(id), {MARK_WORDS})"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id, 1), 64) AS int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (source.join(F.broadcast(marks), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0)
            .select("id", "text"))


def _shared_nodes(members: DataFrame) -> DataFrame:
    """(node, sets, which) of nodes with several sets; equal ``which`` tells equal members."""
    return members.groupBy("node").agg(F.count("*").alias("sets"),
                                       F.expr("bit_xor(xxhash64(set_id))").alias("which")).where("sets > 1")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, size: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) per row of ``docs``.

    Documents are linked when their shingle sets of ``size`` words, A-Z read
    as a-z, have at least ``percent`` hundredths of their union in common.
    ``component_id`` is the smallest key reachable over links, and ``kept``
    marks the row that has it.  A text with fewer words is one shingle; null
    texts and texts without words are linked with nothing.  Keys are expected
    to be unique, of any type that can be ordered; a row with a null key gets a
    null component and is kept.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    documents = _stored(source.mapInArrow(
        _start_trees(size, percent), f"id {kind}, n_shingles long, set_id long, nodes array<long>"))
    filled = documents.where("n_shingles > 0 AND id IS NOT NULL")
    placed = filled.select("id", "set_id", F.explode("nodes").alias("node"))
    several = (placed.groupBy("node").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
               .where("low <> high").select("node"))
    # Equal sets lie in the same nodes; the document with the smallest id stands for them.
    members = _stored(placed.join(several.hint("merge"), "node").groupBy("set_id", "node").agg(F.min("id").alias("id")))

    nodes = _stored(_shared_nodes(members))
    large = nodes.where(F.col("sets") > BLOCK)
    if not large.isEmpty():
        wide = members.join(large.select("node"), "node")
        minwise = _marked(source, wide).mapInArrow(_minwise_sets(size), f"id {kind}, set_id long, minwise binary")
        deeper = _stored(wide.join(minwise.hint("merge"), ["id", "set_id"]).select("id", "set_id", "node", "minwise")
                         .mapInArrow(_deeper(percent), f"id {kind}, set_id long, node long").distinct())
        nodes = nodes.where(F.col("sets") <= BLOCK).union(_shared_nodes(deeper))
        members = members.select("id", "set_id", "node").union(deeper)
    # Most pairs meet in several trees: nodes with the same sets are compared once.
    once = nodes.groupBy("sets", "which").agg(F.min("node").alias("node"))
    members = _stored(members.join(once.select("node", "sets").hint("merge"), "node"))

    def linked(cells: DataFrame) -> DataFrame:
        # Merge joins: compressed, sets and cells look small enough to be broadcast, but they grow with the input.
        sets = _marked(source, cells).mapInArrow(_full_sets(size), f"id {kind}, set_id long, shingles binary")
        return _stored(sets.join(cells.hint("merge"), ["id", "set_id"]).select("node", "i", "j", "set_id", "shingles")
                       .repartition("node", "i", "j").sortWithinPartitions("node", "i", "j")
                       .mapInArrow(_compare_cells(percent), "a long, b long").distinct())

    own = F.expr(f"pmod(xxhash64(node, set_id), ceil(sets / {BLOCK}))").cast("int")
    links = linked(members.select("id", "set_id", "node", own.alias("i"), own.alias("j")))
    components = connected_components(links)
    large = members.where(F.col("sets") > BLOCK)
    if not large.isEmpty():
        grouped = (large.join(components, F.col("set_id") == components["id"], "left")
                   .select(large["id"], "set_id", "node", F.coalesce("component", "set_id").alias("component")))
        components = connected_components(links.union(linked(_stored(_cells_across(_stored(grouped))))))

    first = filled.groupBy("set_id").agg(F.min("id").alias("first_id"))
    classes = _stored(first.join(components.hint("merge"), F.col("set_id") == components["id"], "left")
                      .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("smallest"))
    classes = classes.join(smallest.hint("merge"), "component").select("set_id", "smallest")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("smallest")), F.col("id"))
    return (documents.select("id", "n_shingles", "set_id").join(classes.hint("merge"), "set_id", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 3-word shingles, directly or over others."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=85)
