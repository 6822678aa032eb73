"""Reconciliation of two versions of a table, computed on the cluster.

Rows are compared as bags: order is ignored, repeats count, and null equals
null (so does NaN).  Each side is tagged +1 / -1 and the union is grouped by
every column, so one shuffle gives the surplus of every distinct row; no
table is ever pulled onto one machine.  Verdicts, reports and statistics are
small DataFrames built from those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"


def row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both row counts and whether they match, as one row, from one pass over the union."""
    tagged = (left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = tagged.agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
                        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"))
    return counts.withColumn("row_count_match", F.col("left_rows") == F.col("right_rows"))


def schema_comparison(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per column name on either side with presence flags (case-sensitive, order ignored)."""
    spark = left.sparkSession
    lnames, rnames = left.columns, right.columns
    names = sorted(set(lnames) | set(rnames))
    rows = [(n, n in lnames, n in rnames) for n in names]
    return spark.createDataFrame(rows, "column_name string, in_left boolean, in_right boolean")


def type_comparison(left: DataFrame, right: DataFrame) -> DataFrame:
    """Column types on both sides for columns present on both, with their equality."""
    spark = left.sparkSession
    ltypes = {f.name: f.dataType.simpleString().lower() for f in left.schema.fields}
    rtypes = {f.name: f.dataType.simpleString().lower() for f in right.schema.fields}
    rows = [(n, ltypes[n], rtypes[n], ltypes[n] == rtypes[n]) for n in sorted(set(ltypes) & set(rtypes))]
    return spark.createDataFrame(rows, "column_name string, left_type string, right_type string, same_type boolean")


def surplus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows whose count differs between sides, with ``_diff`` = left count - right count.

    Grouping treats nulls (and NaNs) as equal values, which is exactly bag
    equality; the +1/-1 weights are combined map-side before the shuffle.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_w"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_w"))))
    return tagged.groupBy(*cols).agg(F.sum("_w").alias("_diff")).where(F.col("_diff") != 0)


def differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each row occurring more often on one side, the side, and the surplus count."""
    return (surplus(left, right)
            .withColumn("side", F.when(F.col("_diff") > 0, F.lit("left")).otherwise(F.lit("right")))
            .withColumn("surplus", F.abs(F.col("_diff")).cast("bigint"))
            .drop("_diff"))


def data_match(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: whether the bags are equal; null when the row counts differ."""
    stats = bag_stats(left, right)
    return stats.select(F.when(F.col("row_count_match"), F.col("differences") == 0).alias("data_match"))


def bag_stats(left: DataFrame, right: DataFrame) -> DataFrame:
    """Row counts and total surplus in one row, from a single grouped pass over both sides."""
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_w"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_w"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_w").alias("_diff"), F.sum("_l").alias("_lc"),
                                        F.sum("_r").alias("_rc"))
    out = per_row.agg(F.coalesce(F.sum("_lc"), F.lit(0)).cast("bigint").alias("left_rows"),
                      F.coalesce(F.sum("_rc"), F.lit(0)).cast("bigint").alias("right_rows"),
                      F.coalesce(F.sum(F.abs("_diff")), F.lit(0)).cast("bigint").alias("differences"))
    return out.withColumn("row_count_match", F.col("left_rows") == F.col("right_rows"))


def keyed_differences(left: DataFrame, right: DataFrame, key: list[str], compare: list[str],
                      rel_tol: float = 0.0, report: list[str] | None = None,
                      exact: list[str] | None = None) -> DataFrame:
    """Pair distinct rows of both sides on ``key`` and report removed, added and changed rows.

    ``exact`` columns must be equal; ``compare`` columns may differ by up to
    ``rel_tol`` times the larger magnitude.  A key that occurs twice with
    different values on one side is an error, checked before pairing.
    """
    exact = list(exact or [])
    l, r = left.distinct(), right.distinct()
    for name, side in (("left", l), ("right", r)):
        dup = side.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"{name} side has more than one row for key "
                             f"{ {k: dup[0][k] for k in key} }")
    value_cols = list(dict.fromkeys(exact + compare + list(report or [])))
    lp = l.select(*[F.col(k).alias(f"_lk_{k}") for k in key],
                  *[F.col(c).alias(f"left_{c}") for c in value_cols], F.lit(True).alias("_in_l"))
    rp = r.select(*[F.col(k).alias(f"_rk_{k}") for k in key],
                  *[F.col(c).alias(f"right_{c}") for c in value_cols], F.lit(True).alias("_in_r"))
    cond = [F.col(f"_lk_{k}").eqNullSafe(F.col(f"_rk_{k}")) for k in key]
    joined = lp.join(rp, cond, "full_outer").select(
        *[F.coalesce(F.col(f"_lk_{k}"), F.col(f"_rk_{k}")).alias(k) for k in key],
        *[F.col(f"left_{c}") for c in value_cols], *[F.col(f"right_{c}") for c in value_cols],
        "_in_l", "_in_r")
    changed = F.lit(False)
    for c in exact:
        changed = changed | ~F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
    for c in compare if rel_tol == 0 else ():
        changed = changed | ~F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
    for c in compare if rel_tol else ():
        lv, rv = F.col(f"left_{c}").cast("double"), F.col(f"right_{c}").cast("double")
        tol = F.lit(float(rel_tol)) * F.greatest(F.abs(lv), F.abs(rv))
        changed = changed | F.coalesce(F.abs(lv - rv) > tol, ~lv.eqNullSafe(rv))
    kind = (F.when(F.col("_in_r").isNull(), F.lit("removed"))
            .when(F.col("_in_l").isNull(), F.lit("added"))
            .when(changed, F.lit("changed")))
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull())


def verdict(table_name: str, stats: DataFrame | None, schema_match: bool) -> DataFrame:
    """PASS / FAIL / ERROR for one compared pair.

    ``stats`` is the one-row result of ``bag_stats``; ``None`` means a side
    could not be read, which is an ERROR.  Data is checked only when counts
    and schemas agree.
    """
    if stats is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [(table_name, None, None, None, None, ERROR)],
            "table_name string, row_count_match boolean, schema_match boolean, data_match boolean, "
            "differences bigint, match_status string")
    checked = F.col("row_count_match") & F.lit(schema_match)
    data = F.when(checked, F.col("differences") == 0)
    status = F.when(checked & (F.col("differences") == 0), F.lit(PASS)).otherwise(F.lit(FAIL))
    return stats.select(F.lit(table_name).alias("table_name"), "row_count_match",
                        F.lit(schema_match).alias("schema_match"), data.alias("data_match"),
                        "differences", status.alias("match_status"))


def report(verdicts: DataFrame) -> DataFrame:
    """One row per failed check of each non-passing pair, plus an ``overall`` row.

    Every row carries ``overall_pass`` (true only when there is at least one
    pair and every pair passed) and the number of passed and failed pairs.
    """
    checks = F.array(
        F.when(F.col("match_status") == ERROR, F.lit("error")),
        F.when((F.col("match_status") != ERROR) & ~F.coalesce(F.col("row_count_match"), F.lit(False)),
               F.lit("row_count")),
        F.when((F.col("match_status") != ERROR) & ~F.coalesce(F.col("schema_match"), F.lit(False)),
               F.lit("schema")),
        F.when((F.col("match_status") == FAIL) & ~F.coalesce(F.col("data_match"), F.lit(False)), F.lit("data")),
    )
    failed_checks = (verdicts.where(F.col("match_status") != PASS)
                     .select("table_name", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check")))
    # One row per compared pair: the totals are two numbers read back once.
    totals = verdicts.agg(F.count_if(F.col("match_status") == PASS).alias("passed"),
                          F.count_if(F.col("match_status") != PASS).alias("failed")).first()
    passed, failed = int(totals["passed"]), int(totals["failed"])
    overall_pass = failed == 0 and passed > 0
    overall = verdicts.sparkSession.createDataFrame([(None, "overall")], "table_name string, check string")
    hint = (F.when(F.col("check") == "row_count", F.concat(F.lit("Row count mismatch in "), "table_name",
                                                          F.lit(". Review data filtering logic.")))
            .when(F.col("check") == "schema", F.concat(F.lit("Schema mismatch in "), "table_name",
                                                       F.lit(". Verify column names and data types.")))
            .when(F.col("check") == "data", F.concat(F.lit("Data values mismatch in "), "table_name",
                                                     F.lit(". Check aggregation logic.")))
            .when(F.col("check") == "error", F.concat(F.lit("Comparison failed for "), "table_name", F.lit(".")))
            .when(F.lit(overall_pass), F.lit("All validations passed successfully. Migration is ready for production.")))
    return (failed_checks.unionByName(overall)
            .select("table_name", "check", hint.alias("recommendation"), F.lit(overall_pass).alias("overall_pass"),
                    F.lit(passed).cast("bigint").alias("passed"), F.lit(failed).cast("bigint").alias("failed")))


def numeric_stats(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count of non-nulls, min, max, sum and average of each numeric column, per side."""
    if columns is None:
        columns = [f.name for f in left.schema.fields if isinstance(f.dataType, NumericType)]

    def side(df: DataFrame, tag: str) -> DataFrame:
        aggs = []
        for c in columns:
            v = F.col(c).cast("double")
            aggs += [F.count(c).alias(f"{c}__n"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                     F.sum(v).alias(f"{c}__sum"), F.avg(v).alias(f"{c}__avg")]
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                     F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                     F.col(f"{c}__sum").alias("sum_value"), F.col(f"{c}__avg").alias("avg_value"))
            for c in columns]))
        return wide.select(stacked.alias("_s")).select(
            "_s.column_name", F.lit(tag).alias("side"), F.col("_s.non_null").cast("bigint").alias("non_null"),
            "_s.min_value", "_s.max_value", "_s.sum_value", "_s.avg_value")

    return side(left, "left").unionByName(side(right, "right"))


def distribution(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Count of each distinct value of ``column`` per side (null is a value)."""
    tagged = (left.select(F.col(column).alias("value"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col(column).alias("value"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    return tagged.groupBy("value").agg(F.sum("_l").cast("bigint").alias("left_count"),
                                       F.sum("_r").cast("bigint").alias("right_count"))
