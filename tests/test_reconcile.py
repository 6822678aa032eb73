"""Reconciliation: bag semantics, keyed differences, verdicts and the report."""

from __future__ import annotations

from decimal import Decimal

import collections
import json
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import reconcile as rc
from tillroll.plans import reconciliation


def test_bag_difference_counts_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    right = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    stats = rc.bag_stats(left, right).first()
    assert stats.row_count_match and stats.differences == 2
    assert rc.data_match(left, right).first().data_match is False
    got = sorted((r.v, r.side, r.surplus) for r in rc.differences(left, right).collect())
    assert got == [("a", "left", 1), ("b", "right", 1)]


def test_nulls_and_nans_match_in_any_order(spark):
    left = spark.createDataFrame([(1, None, float("nan")), (2, "x", 1.0)], "a int, b string, c double")
    right = spark.createDataFrame([("x", 1.0, 2), (None, float("nan"), 1)], "b string, c double, a int")
    verdict = rc.verdict("t", rc.bag_stats(left, right.select(*left.columns)), True).first()
    assert verdict.match_status == "PASS" and verdict.data_match


def test_count_mismatch_leaves_data_unchecked(spark):
    left = spark.createDataFrame([(1,), (1,)], "a int")
    right = spark.createDataFrame([(1,)], "a int")
    assert rc.data_match(left, right).first().data_match is None
    verdict = rc.verdict("t", rc.bag_stats(left, right), True).first()
    assert verdict.match_status == "FAIL" and verdict.differences == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=8),
       st.lists(st.sampled_from(["a", "b", "c", None]), max_size=8))
def test_differences_agree_with_counter_difference(spark, left_vals, right_vals):
    left = spark.createDataFrame([(v,) for v in left_vals], "v string")
    right = spark.createDataFrame([(v,) for v in right_vals], "v string")
    lc, rcnt = collections.Counter(left_vals), collections.Counter(right_vals)
    expected = {(k, "left", n) for k, n in (lc - rcnt).items()} | {(k, "right", n) for k, n in (rcnt - lc).items()}
    got = {(r.v, r.side, r.surplus) for r in rc.differences(left, right).collect()}
    assert got == expected


def test_keyed_differences_with_tolerance_and_duplicate_keys(spark):
    schema = "k int, total double, rank int"
    left = spark.createDataFrame([(1, 100.0, 1), (2, 50.0, 2), (3, 10.0, 3)], schema)
    right = spark.createDataFrame([(1, 100.5, 1), (2, 50.0, 3), (4, 1.0, 1)], schema)
    got = {r.k: r.kind for r in rc.keyed_differences(left, right, ["k"], ["total"], rel_tol=0.01,
                                                       exact=["rank"]).collect()}
    assert got == {2: "changed", 3: "removed", 4: "added"}
    strict = {r.k for r in rc.keyed_differences(left, right, ["k"], ["total"], exact=["rank"]).collect()}
    assert strict == {1, 2, 3, 4}
    dup = spark.createDataFrame([(1, 1.0, 1), (1, 2.0, 1)], schema)
    with pytest.raises(ValueError, match="more than one row"):
        rc.keyed_differences(dup, right, ["k"], ["total"])


def test_schema_and_type_comparisons(spark, sf001):
    schema = {r.column_name: (r.in_left, r.in_right) for r in reconciliation.recon_schema(spark, sf001).collect()}
    assert schema["load_ts"] == (True, False) and schema["category_rank"] == (True, True)
    assert sum(1 for v in schema.values() if v == (True, True)) == 5
    types = {r.column_name: r for r in reconciliation.recon_types(spark, sf001).collect()}
    assert types["total_revenue"].left_type == "decimal(20,2)" and types["total_revenue"].same_type


def test_report_fails_unless_every_pair_passes(spark, sf001):
    history = spark.read.parquet(os.path.join(sf001, "revenue_versions.parquet"))
    runs = [r.run_id for r in history.select("run_id").distinct().limit(2).collect()]
    verdicts = reconciliation.verdicts_for(history, [("same", runs[0], runs[0]), ("other", runs[0], runs[1])])
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    with pytest.raises(reconciliation.ValidationFailed):
        reconciliation.validation_report(verdicts, path)
    saved = [json.loads(line) for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    overall = [r for r in saved if r["check"] == "overall"][0]
    assert overall["overall_pass"] is False and overall["passed"] == 1 and overall["failed"] == 1
    empty = rc.report(verdicts.limit(0)).first()
    assert empty.check == "overall" and empty.overall_pass is False


def test_error_verdict_for_an_unreadable_side(spark):
    v = rc.verdict("missing", None, False).first()
    assert v.match_status == "ERROR"
    report = {r.check for r in rc.report(rc.verdict("missing", None, False)).collect()}
    assert report == {"error", "overall"}


def test_reconcile_sales_summary_passes_and_saves_a_report(spark, sf001):
    row = reconciliation.reconcile_sales_summary(spark, sf001).first()
    assert row.match_status == "PASS" and row.differences == 0


def test_export_round_trips_every_row(spark, sf001):
    target = tempfile.mkdtemp(prefix="export-")
    report = {r.table_name: r for r in reconciliation.export_tables_parquet(spark, sf001, target=target).collect()}
    for name, row in report.items():
        source = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        back = spark.read.parquet(row.path)
        assert row.row_count == source.count()
        assert source.schema == back.schema
        assert source.exceptAll(back).count() == 0 and back.exceptAll(source).count() == 0


def test_report_covers_the_compared_pairs_with_hints_and_examples(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    rows = {r.check: r for r in reconciliation.recon_report(spark, sf001, path=path).collect()}
    verdicts = reconciliation.recon_verdicts(spark, sf001).collect()
    assert rows["overall"].failed == sum(v.match_status != "PASS" for v in verdicts) == 1
    assert rows["data"].recommendation == "Data values mismatch in latest_vs_previous. Check aggregation logic."
    saved = [json.loads(line) for f in os.listdir(path) if f.endswith(".json") for line in open(os.path.join(path, f))]
    data = [r for r in saved if r["check"] == "data"][0]
    assert data["differences"] > 0 and 1 <= len(json.loads(data["examples"])) <= 10


def test_unreadable_side_gives_an_error_verdict(spark, tmp_path):
    (tmp_path / "broken.parquet").write_bytes(b"PAR1 made up for the test, not a table PAR1")
    history = spark.read.schema("run_id string, region_id long, category_id long, total_revenue decimal(20,2), "
                                "avg_order_value decimal(14,6), category_rank int").parquet(str(tmp_path))
    assert reconciliation.verdicts_for(history, [("broken", "a", "b")]).first().match_status == "ERROR"


def test_exact_comparison_of_long_decimals(spark):
    make = lambda v: spark.sql(f"SELECT 1 AS k, CAST('{v}' AS DECIMAL(20,2)) AS v")
    left, right = make("100000000000000.01"), make("100000000000000.02")
    assert rc.keyed_differences(left, right, ["k"], compare=["v"], rel_tol=0.0).count() == 1
    assert rc.keyed_differences(left, left, ["k"], compare=["v"], rel_tol=0.0).count() == 0


def test_report_has_examples_for_repeats_and_doubled_keys(spark):
    stamp = (None, None, None, None)

    def run(name, *rows):
        return [(name, 1, c, Decimal(t), Decimal("1"), 1, *stamp) for c, t in rows]

    schema = ("run_id string, region_id long, category_id long, total_revenue decimal(20,2), avg_order_value decimal(14,6), "
              "category_rank int, load_ts timestamp, load_date date, update_date timestamp, source_system string")
    history = spark.createDataFrame(run("a", (1, "5"), (2, "6")) + run("b", (1, "5"), (1, "5"), (2, "6"))
                                    + run("c", (1, "5"), (1, "7"), (2, "6")), schema)
    repeated = reconciliation.differing_rows(history, ("p", "a", "b"))
    assert [(r["category_id"], r["side"], r["surplus"]) for r in repeated] == [(1, "right", 1)]
    doubled = reconciliation.differing_rows(history, ("p", "a", "c"))
    assert [(r["total_revenue"], r["side"]) for r in doubled] == [(Decimal("7.00"), "right")]
