"""Per-run workspaces live in the shared checkpoint folder."""

from __future__ import annotations

import os

from tillroll.sources.workspace import Workspace, reliable_checkpoint, shared_root


def local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_workspaces_are_private_and_under_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = Workspace(spark, "ws_test"), Workspace(spark, "ws_test")
    assert a.database != b.database
    assert a.location.startswith(root) and a.path("x").startswith(root)
    spark.range(3).write.saveAsTable(a.table("t"))
    assert not spark.catalog.tableExists(f"{b.database}.t")


def test_dropping_a_database_keeps_the_run_files(spark):
    ws = Workspace(spark, "ws_files")
    spark.range(5).write.parquet(ws.path("report"))
    spark.range(5).write.saveAsTable(ws.table("t"))
    spark.sql(f"DROP TABLE {ws.table('t')}")
    spark.sql(f"DROP DATABASE `{ws.database}`")
    assert spark.read.parquet(ws.path("report")).count() == 5
    assert os.path.isdir(local_path(ws.path("report")))


def test_reliable_checkpoint_cuts_lineage(spark):
    df = reliable_checkpoint(spark.range(10).selectExpr("id * 2 AS v"))
    assert df.count() == 10
    plan = df._jdf.queryExecution().logical().toString()
    assert "Range" not in plan
