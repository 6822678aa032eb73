"""Audited runs: control log rows, step counts, failures, reruns and history reports."""

from __future__ import annotations

import datetime as _dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA, REGIONS_SCHEMA, line, write_tables
from tillroll.operators import audit
from tillroll.plans import audited, star_reports
from tillroll.sources.tables import read_inputs
from tillroll.sources.workspace import Workspace

AS_OF = "2024-12-31"


def test_audited_run_logs_every_step_and_stores_a_stamped_snapshot(spark, sf001):
    ws = Workspace(spark, "test_audit")
    job = audited.AuditedTopCategories(spark, ws.table("versions"), ws.table("log"))
    lines, products, regions = read_inputs(spark, sf001, "order_lines", "products", "regions")
    load_ts = _dt.datetime(2025, 1, 2, 3, 4, 5)
    result = job.run(lines, products, regions, as_of=AS_OF, run_id="run-x", load_ts=load_ts, user="tester")
    expected = star_reports.top_categories_by_region(spark, sf001, as_of=AS_OF)
    snap = result.snapshot
    assert snap.select(*expected.columns).exceptAll(expected).count() == 0
    assert snap.count() == expected.count()
    stamps = snap.select("run_id", "load_ts", "load_date", "update_date", "source_system").distinct().collect()
    assert len(stamps) == 1 and stamps[0].run_id == "run-x" and stamps[0].load_date == _dt.date(2025, 1, 2)
    assert stamps[0].update_date >= load_ts and stamps[0].source_system == "HIVE_MIGRATION"
    steps = {s: n for _, s, n in result.steps}
    assert steps["filter"] == star_reports.star_line_revenue(spark, sf001, as_of=AS_OF).count()
    assert steps["aggregate"] == steps["rank"] == star_reports.category_revenue(spark, sf001, as_of=AS_OF).count()
    assert steps["top_k"] == steps["write"] == expected.count()
    log = job.log.run_rows("run-x").orderBy("log_ts").collect()
    assert log[0].status == "STARTED" and log[-1].message.startswith("Process completed")
    assert [r.status for r in log].count("SUCCESS") == 6 and all(r.user_identity == "tester" for r in log)
    summary = audit.run_summary(spark.table(job.log.table)).first()
    assert summary.final_status == "SUCCESS" and summary.rows_processed == steps["filter"]
    assert summary.rows_written == steps["write"]


def test_rerun_replaces_only_its_own_snapshot(spark, sf001):
    ws = Workspace(spark, "test_rerun")
    job = audited.AuditedTopCategories(spark, ws.table("versions"), ws.table("log"))
    lines, products, regions = read_inputs(spark, sf001, "order_lines", "products", "regions")
    for run_id in ("x", "y", "x"):
        job.run(lines, products, regions, as_of=AS_OF, run_id=run_id)
    per_run = {r.run_id: r["count"] for r in spark.table(job.history_table).groupBy("run_id").count().collect()}
    n = star_reports.top_categories_by_region(spark, sf001, as_of=AS_OF).count()
    assert per_run == {"x": n, "y": n}


@pytest.fixture
def history_folder(spark) -> str:
    """Inputs with 40 stored runs: run-00 is stored twice, run-01 lacks its load time and source."""
    at = _dt.datetime(2024, 1, 1)
    rows = [(f"run-{i:02d}", 1, 1, None, None, 1, at, at.date(), at, "made up") for i in [0, *range(40)]]
    rows[2] = (*rows[2][:6], None, None, None, None)
    log = [(audited.PROCESS_NAME, "run-00", audit.STARTED, at, "Process initiated", None)]
    schema = ("run_id string, region_id bigint, category_id bigint, total_revenue decimal(20,2), avg_order_value "
              "decimal(14,6), category_rank int, load_ts timestamp, load_date date, update_date timestamp, source_system string")
    return write_tables(spark, tempfile.mkdtemp(prefix="history-"), revenue_versions=(rows, schema),
                        control_log=(log, audit.LOG_SCHEMA), products=([(1, 1, "p")], PRODUCTS_SCHEMA),
                        order_lines=([line(1, 1, 1, 1, "1.00", "2024-06-01")], ORDER_LINES_SCHEMA),
                        regions=([(1, "r")], REGIONS_SCHEMA))


def test_rerun_returns_the_whole_history_in_few_tasks(spark, history_folder):
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "64k")  # plans a scan task for each stored snapshot
    try:
        after = audited.rerun_snapshot(spark, history_folder, as_of=AS_OF)
        assert after.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        stored = spark.read.parquet(f"{history_folder}/revenue_versions.parquet").where("run_id != 'run-00'")
        others = after.where("run_id != 'run-00'")
        assert others.exceptAll(stored).count() == 0 and others.count() == 39
        rerun = after.where("run_id = 'run-00'").collect()
    finally:
        spark.conf.set(split, before)
    assert [(str(r.total_revenue), r.source_system) for r in rerun] == [("1.00", "HIVE_MIGRATION")]


def test_rerun_of_one_run_keeps_doubled_snapshots_of_others(spark, history_folder):
    after = audited.rerun_snapshot(spark, history_folder, run_id="run-05", as_of=AS_OF)
    assert after.count() == 41 and after.where("run_id = 'run-00'").count() == 2


def test_failure_logs_failed_keeps_history_and_reraises(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="audit-"),
                          order_lines=([line(1, 1, 1, 1, "1.00", "2024-06-01")], ORDER_LINES_SCHEMA),
                          products=([(1, 1, "p")], PRODUCTS_SCHEMA), regions=([(1, "r")], REGIONS_SCHEMA))
    ws = Workspace(spark, "test_fail")
    audit.ensure_history(spark, ws.table("versions"))
    spark.sql(f"CREATE VIEW {ws.table('blocked')} AS SELECT * FROM {ws.table('versions')}")
    job = audited.AuditedTopCategories(spark, ws.table("blocked"), ws.table("log"))
    lines, products, regions = read_inputs(spark, folder, "order_lines", "products", "regions")
    with pytest.raises(Exception, match="view"):
        job.run(lines, products, regions, as_of=AS_OF, run_id="bad-run")
    rows = job.log.run_rows("bad-run").orderBy("log_ts").collect()
    assert rows[0].status == "STARTED" and rows[-1].status == "FAILED" and "view" in rows[-1].message
    assert not any(r.message.startswith("Process completed") for r in rows)
    assert spark.table(ws.table("versions")).count() == 0


def test_run_summary_rules_on_hand_built_log(spark):
    # control log rows made up for the test
    t = _dt.datetime(2024, 1, 1, 10, 0, 0)
    s = _dt.timedelta(seconds=1)
    rows = [("'P'", "r1", "STARTED", t, "Process initiated", None),
            ("P", "r1", "SUCCESS", t + s, "Filtered sales: 42 records", None),
            ("P", "r1", "SUCCESS", t + 3 * s, "Process completed in 3.00s. Records: 7", None),
            ("P", "r1", "SUCCESS", t + 3 * s, "Process completed in 3.00s. Records: 7", None),
            ("P", "r2", "STARTED", t, "Process initiated", "u"),
            ("P", "r2", "SUCCESS", t + 2 * s, "b step", "u"),
            ("P", "r2", "SUCCESS", t + 2 * s, "a step", "u"),
            ("P", "r3", "STARTED", t, "Process initiated", "u"),
            ("P", "r3", "FAILED", t + s, "Error: boom", "u")]
    log = spark.createDataFrame(rows, audit.LOG_SCHEMA)
    summary = {r.run_id: r for r in audit.run_summary(log).collect()}
    assert summary["r1"].process_name == "P" and summary["r1"].final_status == "SUCCESS"
    assert summary["r1"].rows_processed == 42 and summary["r1"].rows_written == 7
    assert summary["r1"].log_rows == 3 and summary["r1"].duration_seconds == 3.0
    assert summary["r2"].final_status == "INCOMPLETE" and summary["r3"].final_status == "FAILED"
    unfinished = audit.unfinished_runs(log).collect()
    assert [(r.run_id, r.last_message) for r in unfinished] == [("r2", "a step")]


def test_history_reports_on_stored_runs(spark, sf001):
    orphans = audited.orphan_snapshots(spark, sf001).collect()
    assert all(r.log_status != "SUCCESS" or r.rows != r.distinct_rows for r in orphans)
    good = audited.latest_good_snapshot(spark, sf001)
    assert good.select("run_id").distinct().count() == 1
    changes = audited.snapshot_rank_changes(spark, sf001).collect()
    assert {r.change for r in changes} <= {"entered", "left", "up", "down", "same"}
    assert audited.snapshot_version(spark, sf001, run_id="no-such-run").count() == 0


def test_audit_log_appends_two_rows_without_touching_earlier_ones(spark, sf001):
    before = spark.read.parquet(f"{sf001}/control_log.parquet").count()
    start = _dt.datetime(2025, 1, 1, 0, 0, 0)
    log = audited.audit_log(spark, sf001, process_name="MY_PROCESS", run_id="r-1", user=None, start=start,
                            end=start + _dt.timedelta(minutes=5), final_status="FAILED", message="Error: x")
    assert log.count() == before + 2
    mine = log.where(F.col("run_id") == "r-1").orderBy("log_ts").collect()
    assert [(r.process_name, r.status, r.message) for r in mine] == [
        ("MY_PROCESS", "STARTED", "Process initiated"), ("MY_PROCESS", "FAILED", "Error: x")]
    assert [r.user_identity for r in log.where("run_id = 'r-1'").collect()] == [None, None]


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_previous_row_lookup_matches_a_sorted_scan(spark, partitions):
    from tillroll.operators.ordering import with_previous

    keys = [(5, "e"), (1, "a"), (3, "c"), (3, "b"), (9, "z"), (2, "q")]
    df = spark.createDataFrame(keys, "ts int, id string")
    got = {r.id: r.prev for r in with_previous(df, ["ts", "id"], "id", "prev", partitions=partitions).collect()}
    ordered = [k[1] for k in sorted(keys)]
    assert got == {cur: (ordered[i - 1] if i else None) for i, cur in enumerate(ordered)}
