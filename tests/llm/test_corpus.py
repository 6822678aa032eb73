"""Operators that compare documents with each other, against brute force on small made-up tables."""

from __future__ import annotations

import math
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tillroll.llm import near_dups
from tillroll.llm.near_dups import near_duplicates
from tillroll.llm.substrings import remove_repeats
from tillroll.llm.top_k import quantized, top_inner_products


def made_up_documents():
    """Copies, near copies, shared passages, and texts that are null, empty or very short."""
    draw = random.Random(11)
    fresh = lambda n: [f"w{draw.randrange(10 ** 7)}" for _ in range(n)]
    passage, base = fresh(70), fresh(300)
    rows = [None, "", "  ", "one", "One", "one two"]
    rows += [" ".join(base)] * 5
    for edits in (1, 2, 5, 9, 14, 20, 40) * 6:
        near = list(base)
        for _ in range(edits):
            near[draw.randrange(300)] = "changed"
        rows.append(" ".join(near))
    rows += [" ".join(fresh(30) + passage + fresh(30)) for _ in range(25)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [near_dups.BLOCK, 8])  # 8: groups of copies spread over many blocks
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dups, "BLOCK", block)
    rows = made_up_documents()
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(rows)) + [(None, "one")], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(docs, size=3, percent=85).collect()}
    assert [got[i].component_id for i in range(len(rows))] == component
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert got[None].kept and got[None].component_id is None
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rows = made_up_documents()
    seen, expected = set(), []
    for text in rows:
        words = (text or "").split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, run in enumerate(runs) if run in seen for k in range(i, i + 50)}
        seen.update(runs)
        expected.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def test_top_products_equal_brute_force(spark):
    draw = random.Random(12)
    rows = [(i, [draw.gauss(0, 1 + i % 5) for _ in range(6)]) for i in range(300)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0, 1.0, 1.0]) for i in range(300, 360)]  # ties
    rows += [(i, [2e6 * (i - 380), 2e6, 3.0, 1e7, -5.0, 1.0]) for i in range(376, 386)]  # scores beyond 2**53
    odd = [(400, None), (401, [1.0, None]), (402, [math.nan]), (403, [math.inf]), (404, []), (405, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", quantized("embedding").alias("vector"))
    got = {}
    for r in top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows + [(404, []), (405, [2.0])]}
    queries = [i for i in whole if i % 20 == 0]
    assert sorted(got) == queries
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        assert [got[q][k] for k in range(1, 8)] == [(i, -s) for s, i in scores]
    assert top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rows = [(i, text, "en", "s" if i % 2 else None, 1, "extra") for i, text in enumerate(made_up_documents())]
    rows += [(None, "no id", None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "secrets"):
        kept = stages[name](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == len(rows)
    kept = stages["near duplicates"](spark, docs, str(tmp_path))
    components = near_duplicates(docs).where("doc_id IS NOT NULL").select("component_id").distinct().count()
    assert kept.columns == docs.columns and kept.count() == components + 1  # the two rows without id are equal
    same_id = docs.where("doc_id IS NULL").limit(1).selectExpr("7L AS doc_id", "'quite another text' AS text", *docs.columns[2:])
    both = stages["near duplicates"](spark, docs.where("text LIKE 'no id'").withColumn("doc_id", F.lit(7).cast("long")).union(same_id), "")
    assert sorted(r.text for r in both.collect()) == ["no id", "quite another text"]
    assert stages["mixture"](spark, docs, str(tmp_path)).columns == docs.columns
    tokens = stages["tokens"](spark, docs, str(tmp_path))
    assert tokens.columns == ["doc_id", "lang", "source", "n_chars", "spans", "ids", "n_tokens"] and tokens.count() == len(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
