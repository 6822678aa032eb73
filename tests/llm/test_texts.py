"""Per-document operators against plain versions, on made-up texts with odd cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import bpe, fingerprints, language, mixing, secrets, toxicity
from tillroll.llm.token_counts import TokenTree, recount, token_blocks

ODD = [None, "", " \n\t ", "a", "it's  we'll\r\n\n x ", "naïve Übung 中文 текст ١٢٣ 🙂 end", "word " * 3000, "x" * 3000, "a", "a"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_bpe_equals_the_reference_encoder_and_round_trips(spark, tokenizer):
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    draw = random.Random(1)
    rows = ODD + ["".join(chr(draw.choice([32, 10, 39, 65, 101, 115, 233, 0x24f, 0x250, 0x4e2d, 49])) for _ in range(80))
                  for _ in range(200)]
    got = (texts(spark, rows).withColumn("ids", bpe.encoder(tokenizer)("text"))
           .withColumn("back", bpe.decoder(tokenizer)("ids")).orderBy("doc_id").collect())
    for text, row in zip(rows, got):
        assert row.ids == plain.encode_ordinary(text or "") and bytes(row.back) == (text or "").encode()


def test_token_counts_follow_edits(spark, tokenizer):
    memo, draw = bpe._Memo(tokenizer), random.Random(2)
    letters = "ab 's'veé1 \n  .,!x  '\tre中"
    for _ in range(150):
        tree = TokenTree("".join(draw.choice(letters) for _ in range(draw.randrange(500))), memo)
        for _ in range(5):
            start = draw.randrange(len(tree.text) + 1)
            new = "".join(draw.choice(letters) for _ in range(draw.choice([0, 1, 40])))
            total = tree.edit(start, start + draw.choice([0, 1, 30, 900]), new)
            assert total == TokenTree(tree.text, memo).total
    changed = texts(spark, ["one two three " * 400, None]).withColumn("blocks", token_blocks(tokenizer)("text")).select(
        recount(tokenizer)("text", "blocks", F.expr("array(struct(0 AS start, 3 AS end, 'six' AS replacement))")).alias("r"))
    long, empty = [row.r for row in changed.collect()]
    assert long.text.startswith("six two") and long.n_encoded < 500 and empty.text == "six"


def test_fingerprints_estimate_shared_shingles(spark):
    draw = random.Random(3)
    words = [str(draw.randrange(10 ** 6)) for _ in range(900)]
    rows = [" ".join(words), " ".join(words[:600] + [w + "x" for w in words[600:]]), " ".join(words).upper(), *ODD]
    got = texts(spark, rows).withColumn("f", fingerprints.fingerprint()("text")).orderBy("doc_id")
    prints = [r.f for r in got.collect()]
    assert prints[0] == prints[2] and prints[3] == prints[4] == "" and prints[6] == prints[11]
    pair = spark.createDataFrame([(prints[0], prints[1]), (prints[0], ""), ("", None)], "a string, b string")
    near = [r[0] for r in pair.select(fingerprints.likeness("a", "b")).collect()]
    assert abs(near[0] - 596 / 1196) < 0.1 and near[1:] == [0.0, 1.0]


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    syllables = {"aa": "ka lo mi tu ne".split(), "bb": "schr ung eit ver ß".split()}

    def text(name):
        return " ".join("".join(draw.choice(syllables[name]) for _ in range(3)) for _ in range(40))

    rows = [(i, text(name), name) for i, name in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "some", None)]
    models = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = texts(spark, [text("aa"), text("bb"), None, "123 !", "中文中文中文中文"]).withColumn("l", language.language_of(models)("text"))
    found = [r.l for r in asked.orderBy("doc_id").collect()]
    assert [f.lang for f in found[:4]] == ["aa", "bb", "und", "und"] and not found[0].rejected and found[4].rejected
    none = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert asked.select(language.language_of(none)("text").alias("l")).first().l.lang == "und"


def test_language_probabilities_add_up_to_one():
    draw = random.Random(14)

    def counts(letters):
        text = "   " + "".join(draw.choice(letters) for _ in range(300))
        grams = Counter(text[i:i + 4] for i in range(len(text) - 3))
        return np.array([[ord(c) for c in g] for g in grams], np.uint64), np.array(list(grams.values()))

    models = language.LanguageModels({"a": counts("abc de"), "b": counts("xyzab")})
    letters = "abcde xyz?"  # the last one stands for all that were never seen
    for context in ("abc", "   ", "???", "?ab", "zzz"):
        rows = np.array([[ord(c) for c in context + x] for x in letters], np.uint64)
        share = np.exp(models._lookup([language._rows_hash(rows[:, k:]) for k in (3, 2, 1, 0)],
                                      [language._rows_hash(rows[:, k:-1]) for k in (3, 2, 1, 0)], 4, len(rows)).astype(float))
        unseen = 1 / language.UNKNOWN - len(letters) + 1
        assert share[:-1].sum(axis=0) + unseen * share[-1] == pytest.approx([1, 1], abs=1e-5)


def test_toxicity_separates_held_out_texts(spark):
    draw = random.Random(5)
    # Made-up texts; the toxic ones hold insults.
    rows = []
    for i in range(400):
        words = [draw.choice("tree house river walk green stone bread".split()) for _ in range(40)]
        if i % 4 == 0:
            words[5:5] = ["you", draw.choice(["idiot", "moron", "1d1ot"])]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(302, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[900] < 0.5
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0)).where("toxicity > 0.5").count()
    assert 0 < unlabelled <= 100


def test_secrets_by_owner(spark):
    # Made-up credentials.
    bare, shared = "Zk3vQ9xW2mN8bT5rY7cL1pD4", "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8"
    rows = [(1, "s1", f"é password = 'abcdefghijkl' {bare} end"), (2, "s1", f"x {shared}"), (3, "s2", f"y {shared}"),
            (4, "s3", f"z {shared}"), (5, None, "token: secret: abcdefghijklmn AKIA" + "A" * 14), (6, "s1", None), (6, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = secrets.judge_by_ownership(secrets.find_candidates(docs)).withColumn("clean", secrets.redacted())
    got = {r.doc_id: r for r in judged.select("*", secrets.span_list(F.col("spans")).alias("list")).collect()}
    assert judged.count() == 7
    assert got[1].list == "assign:2:26,owned:28:52" and got[1].clean == "é [secret]' [secret] end"
    assert [got[i].list for i in (2, 3, 4, 6)] == [""] * 4 and got[6].clean is None
    assert re.fullmatch(r"access:\d+:\d+", got[5].list)


def test_mixture_meets_targets_and_agrees_with_itself(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.randrange(200)) for i in range(3000)] + [(9000, "zero", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "size")
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    by = {s: [r for r in got if r.source == s] for s in ("a", "b", "c", None)}
    for own in by.values():
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 400
        assert own[0].target <= 2 * own[0].source_size
    total = sum(own[0].target for own in by.values())
    assert abs(total - 1.5 * sum(r.size for r in got)) < 1
    again = mixing.mix_sources(docs.repartition(5, "size"), "size").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixing.mix_sources(docs.limit(0), "size").count() == 0
