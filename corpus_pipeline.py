"""From raw documents to token ids of a training mixture.

Each stage takes the documents that the stage before it kept and returns the
same columns; the last adds token ids.  Stages carry a document as one struct,
so columns of any name pass through.  Rows with null ids, texts or sources are
handled like others: they are kept unless a stage's rule rejects their text.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, mixing, near_dups, secrets, toxicity
from tillroll.sources.workspace import delete_folder, shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose calibrated toxicity is below one half; learned from ``labels``."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.score_toxicity(packed, labels).where("toxicity < 0.5").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles, the one with the smallest id.

    Different texts with one id are different documents.  Rows without id come
    last in their group; of rows with equal id and text, any one stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                   F.xxhash64("text").alias("text"))
    named = docs.select(own.alias("own"), "text", F.struct("*").alias("doc"))
    rejected = near_dups.near_duplicates(named.select("own", "text").dropDuplicates(["own"]), "own").where("NOT kept")
    return named.join(rejected, "own", "left_anti").dropDuplicates(["own"]).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    found = secrets.find_candidates(docs.select(F.struct("*").alias("doc")), "doc.text")
    judged = secrets.judge_by_ownership(found, "doc.source", "doc.source")
    clean = judged.select(F.when(F.size("spans") > 0, F.col("doc").withField("text", secrets.redacted("doc.text")))
                          .otherwise(F.col("doc")).alias("doc")).select("doc.*")
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of their sources takes them, some of them twice, some not at all."""
    packed = docs.select("source", mixing.word_count("text").alias("size"), F.struct("*").alias("doc"))
    copies = mixing.mix_sources(packed, "size").where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its token ids and their number in place of its text."""
    tokenizer = bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    others = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return docs.select(*others, bpe.encoder(tokenizer)("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_to_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's result is written to the shared folder and read again; it is
    deleted once the next one is written.
    """
    folder = f"{shared_root(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
