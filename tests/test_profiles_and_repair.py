"""Column profiles against plain counting, and repairs of the stored history."""

from __future__ import annotations

from collections import Counter

from tillroll.operators.quality import column_profile
from tillroll.plans import audited
from tillroll.sources.tables import read_input
from tillroll.sources.workspace import Workspace


def test_profile_equals_plain_counts(spark):
    rows = [("a", 0.0, 1), ("A", -0.0, None), ("a", float("nan"), 1), ("", float("nan"), 2), (None, None, 1), ("a ", 0.0, 1)]
    frame = spark.createDataFrame(rows, "text string, amount double, number int")
    expected = {}
    for name, column in zip(frame.columns, zip(*rows)):
        counts = Counter(str(v + 0.0) if isinstance(v, float) else v for v in column if v is not None)
        expected[name] = (len(rows), column.count(None), len(counts), max(counts.values()))
    profile = lambda df: {r[0]: tuple(r)[1:] for r in column_profile(df).collect()}
    assert profile(frame) == expected
    assert profile(frame.limit(0)) == dict.fromkeys(frame.columns, (0, 0, 0, 0))


def test_repair_keeps_every_row_somewhere_and_can_be_repeated(spark, odd):
    ws = Workspace(spark, "repair_test")
    kept = audited.repair_revenue_history(spark, odd, workspace=ws)
    stored = read_input(spark, odd, "revenue_versions")
    removed = spark.table(ws.table("revenue_versions_quarantine")).drop("reason")
    both = kept.union(removed)
    assert both.count() == stored.count() and both.exceptAll(stored).isEmpty()
    before = kept.collect()
    again = audited.repair_history(spark, ws.table("revenue_versions"), ws.table("revenue_versions_quarantine"),
                                   read_input(spark, odd, "control_log"))
    assert Counter(again.collect()) == Counter(before)
    assert spark.table(ws.table("revenue_versions_quarantine")).count() == removed.count()
