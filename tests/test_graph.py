"""Connected components: chains, cycles, stars and odd links."""

from __future__ import annotations

import random

from tillroll.operators import graph
from tillroll.operators.graph import connected_components


def components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    return {r["id"]: r["component"] for r in connected_components(frame).collect()}


def test_mixed_shapes(spark):
    found = components(spark, [(5, 3), (3, 9), (9, 5), (20, 21), (7, 7), (None, 4), (4, None), (21, 20)])
    assert found == {3: 3, 5: 3, 9: 3, 20: 20, 21: 20, 7: 7}


def test_no_links(spark):
    assert components(spark, []) == {}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    made = []
    original = graph.reliable_checkpoint
    monkeypatch.setattr(graph, "reliable_checkpoint", lambda df: made.append(1) or original(df))
    found = components(spark, list(zip(ids, ids[1:])))
    assert set(found.values()) == {0} and len(found) == 1000
    assert len(made) <= 2 + 3 * 8
    ordered = components(spark, [(i, i + 1) for i in range(999)])
    assert set(ordered.values()) == {0}
