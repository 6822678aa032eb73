"""Periodic runs, conversation tries and repeated byte strings against brute force, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tillroll.llm import periodic, suffixes
from tillroll.llm import words as W
from tillroll.llm.prefixes import end_list_digests, prefix_trie


def plain_runs(words, least):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if j > i and len(run) >= max(least, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force():
    draw = random.Random(21)
    for _ in range(400):
        texts = []
        for _ in range(3):
            words = [draw.choice("abcdef"[:draw.choice([1, 2, 3, 6])]) for _ in range(draw.randrange(90))]
            if len(words) > 6:  # make a stretch periodic
                p, at = draw.randrange(1, len(words) // 3 + 1), draw.randrange(len(words))
                for i in range(at + p, min(len(words), at + 3 * p + draw.randrange(3))):
                    words[i] = words[i - p]
            texts.append(words)
        least = draw.choice([12, 5])
        runs = periodic.find_runs(W.words(pa.array([" ".join(t) for t in texts])), least).tolist()
        for k, words in enumerate(texts):
            assert [tuple(r[1:]) for r in runs if r[0] == k] == plain_runs(words, least)


def test_longest_run_and_collapsed_text(spark):
    rows = [(1, "go " * 9 + "stop"), (2, "x " + "a b c d " * 4), (3, None), (3, ""), (None, "la " * 12)]
    got = periodic.longest_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by = {(r.doc_id, r.collapsed): (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got}
    none = (0, None, None, None, None)
    assert len(got) == 5 and by == {(1, "go " * 9 + "stop"): none, (2, "x a b c d"): (1, 1, 16, 4, 4000), (3, ""): none,
                                    (None, "la"): (1, 0, 12, 1, 12000)}


def test_conversation_trie_equals_brute_force(spark):
    draw = random.Random(22)
    # Made-up chat turns.
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "é", None])) for c in range(200) for t in range(draw.randrange(6))]
    rows += [(500, None, "user", "first"), (500, 3, "user", "last"), (None, 0, "user", "nobody")]
    said = defaultdict(list, {c: [] for c in range(200)})
    for c, _, role, text in rows[:-1]:
        said[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    expected = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        expected[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in said], "conv_id long"))
    assert {(r.conv, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in trie.nodes.collect()} == expected
    ends = defaultdict(list)
    for r in trie.ends.orderBy("part").collect():
        ends[r.conv, r.depth] += r.ids
    assert dict(ends) == {(min(m), len(n)): [c for c in m if len(said[c]) == len(n)] for n, m in members.items()
                          if any(len(said[c]) == len(n) for c in m)}
    assert end_list_digests(trie.ends).count() == len(ends)
    assert prefix_trie(turns.limit(0)).nodes.count() == 0


def plain_cut(rows, size):
    seen, out = set(), []
    for key, text in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - size + 1):
            if data[p:p + size] in seen:
                gone.update(range(p, p + size))
            seen.add(data[p:p + size])
        spans = sum(i - 1 not in gone for i in gone)
        out.append((key, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 3])  # 3: most stretches are sorted window by window
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "CROWDS", 10 ** 9)
    draw = random.Random(23)
    base = "".join(draw.choice("abcdé ") for _ in range(900))
    rows = [(0, None), (1, ""), (2, "x" * 700), (3, "ab" * 300)]
    for i in range(4, 80):
        text = list(base[draw.randrange(300):][:draw.randrange(1, 600)])
        for _ in range(draw.randrange(5)):
            text[draw.randrange(len(text))] = "Z"
        rows.append((i, "".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           suffixes.remove_repeated_bytes(docs).orderBy("doc_id").collect()]
    assert got == plain_cut(rows, suffixes.SIZE)


def test_repeated_rows_and_keys_lose_nothing(spark):
    texts = ["".join(random.Random(i).choices("abcdef", k=300)) for i in range(3)]
    docs = spark.createDataFrame([(1, texts[0])] * 2 + [(2, texts[1]), (2, texts[2]), (None, texts[0])], "doc_id long, text string")
    assert {r.n_removed for r in suffixes.remove_repeated_bytes(docs).collect()} == {0}
    assert suffixes.remove_repeated_bytes(docs.limit(0)).count() == 0
