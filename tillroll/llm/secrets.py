"""Find credentials in texts and judge them by who owns the texts they stand in.

Three patterns find the well-known forms.  Bare tokens that look random are
only candidates: a hash of every candidate is counted by distinct repositories
and owners over the whole corpus.  What many owners share is a copied example,
a checksum or a key fingerprint; what stays with one or two owners looks live.
Only candidates travel through the shuffle, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.workspace import reliable_checkpoint

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, group that holds the value, least characters of the value.
# A maximal run of too few characters never matches, so the second and third
# patterns state their least length themselves.
PATTERNS = (
    ("assign", ASSIGNED, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    # lower case, upper case and digits in one run of 24 or more
    ("owned", r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])"
              r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
BASE = ("assign", "access", "hex")
#: Up to so many owners a candidate is taken for a credential of theirs.
FEW_OWNERS = 2
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:bigint>>"


def _matches(text: str, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's leftmost, non-overlapping matches in code points.

    The text between matches comes from splitting at the pattern, so running
    sums of both lengths give every position.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda whole, value: F.struct(F.length(whole).alias("size"), F.length(value).alias("chars"),
                                                     F.xxhash64(value).alias("value")))
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    placed = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["m"]["size"]).alias("at"),
            F.when(s["m"]["chars"] >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + s["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (acc["at"] + s["gap"] + s["m"]["size"]).alias("end"), s["m"]["value"].alias("value")))))
            .otherwise(acc["spans"]).cast(SPAN).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.col(text).rlike(pattern), placed).otherwise(F.expr(f"cast(array() as {SPAN})"))


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: every match by start, then by kind; none for a null or empty text.

    ``value`` is a hash of the matched credential.  A column named ``spans`` is replaced.
    """
    return docs.withColumn("spans", F.sort_array(F.concat(
        *[_matches(text, i, *p) for i, p in enumerate(PATTERNS)])))


def judge_by_ownership(found: DataFrame, repository: str = "source", owner: str = "source",
                       few: int = FEW_OWNERS) -> DataFrame:
    """``found`` with the bare tokens that belong to many owners removed from ``spans``, and ``n_live``.

    Matches of the well-known forms always stay.  ``n_live`` counts the spans
    whose value occurs with at most ``few`` owners and repositories.  A null
    owner or repository is not counted, so a value without any known owner
    counts as live.  Rows may repeat; each keeps its own spans.
    """
    rows = reliable_checkpoint(found.drop("n_live").withColumn("_row", F.monotonically_increasing_id()))
    values = rows.where(F.size("spans") > 0).select(
        "_row", F.col(repository).alias("_repository"), F.col(owner).alias("_owner"),
        F.explode("spans").alias("_span"))
    spread = (values.groupBy(F.col("_span.value").alias("_value"))
              .agg(F.greatest(F.count_distinct("_owner"), F.count_distinct("_repository")).alias("_owners")))
    judged = (values.join(spread, F.col("_span.value") == F.col("_value"))
              .where((F.col("_owners") <= few) | F.col("_span.kind").isin(*BASE))
              .groupBy("_row").agg(F.sort_array(F.collect_list("_span")).alias("_kept"),
                                   F.sum((F.col("_owners") <= few).cast("long")).alias("n_live")))
    return (rows.join(judged, "_row", "left")
            .withColumn("spans", F.coalesce("_kept", F.expr(f"cast(array() as {SPAN})")))
            .withColumn("n_live", F.coalesce("n_live", F.lit(0))).drop("_row", "_kept"))


def redacted(text: str = "text", spans: str = "spans", mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every span; overlapping spans share one mark.  Null stays null."""
    pieces = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out")),
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.array(F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))))
            .alias("out"))),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(F.col(text), acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, pieces).otherwise(F.col(text))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts of the well-known forms, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = judge_by_ownership(find_candidates(docs.select("doc_id", "source", "text")).drop("text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return judged.select("doc_id", *[_number_of(kind).alias(f"n_{kind}") for kind in BASE],
                         F.sha2(span_list(base), 256).alias("base_sha256"),
                         span_list(F.col("spans")).alias("spans"), "n_live")
