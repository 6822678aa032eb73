"""The audited top-categories run and the jobs that read its log and history.

``AuditedTopCategories.run`` is the production job: it logs STARTED, the
row count after each step and a final status to the control log, and
stores a stamped snapshot of the top categories in the history table,
replacing only its own run's partition.  On any error it logs FAILED with
the failing step and the error text and re-raises the original error.

Step counts come from the run itself.  The per-(region, category) totals
are small (regions x categories rows) and are checkpointed once; every
count -- including the number of joined lines, kept as a column of the
totals -- is read from that checkpoint, never from a second pass over the
order lines.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date_param, resolve_as_of
from tillroll.operators import audit, star
from tillroll.operators.backfill import top_categories_by_month
from tillroll.operators.ranking import rank_within_group
from tillroll.sources import sinks
from tillroll.sources.tables import read_input, read_inputs
from tillroll.sources.workspace import Workspace, reliable_checkpoint

PROCESS_NAME = "TOP3_CATEGORY_REVENUE_PER_REGION"
# How the log names a step that failed.
STEP_LABELS = ("filtering sales data", "calculating category revenue", "ranking categories", "writing results")
# Scan tasks, of a few small snapshots each, that are joined into one when the whole history is read.
SCANS_PER_TASK = 32


@dataclasses.dataclass
class RunResult:
    context: audit.RunContext
    steps: list[tuple[int, str, int]]
    snapshot: DataFrame


def failing_step(planned: list[tuple[str, DataFrame]], label: str) -> str:
    """The step an error comes from.

    Steps are planned one after another and run together, so an error of an
    early step can show late.  Only then are they run one by one; ``label`` is
    the step at hand, named if none of them fails by itself.
    """
    for name, result in planned:
        try:
            result.write.format("noop").mode("overwrite").save()
        except Exception:
            return name
    return label


class AuditedTopCategories:
    """Top categories per region as an audited, versioned run."""

    def __init__(self, spark: SparkSession, history_table: str, log_table: str):
        self.spark = spark
        self.history_table = history_table
        self.log = audit.ControlLog(spark, log_table)

    def ensure_tables(self) -> None:
        audit.ensure_history(self.spark, self.history_table)
        self.log.ensure()

    def run(self, order_lines: DataFrame, products: DataFrame, regions: DataFrame, *,
            as_of=None, months: int = 12, k: int = 3, run_id: str | None = None,
            load_ts: _dt.datetime | None = None, user: str | None = audit.SESSION_USER,
            source_system: str = audit.SOURCE_SYSTEM) -> RunResult:
        ctx = audit.RunContext.new(PROCESS_NAME, run_id=run_id, load_ts=load_ts, user=user,
                                   source_system=source_system, spark=self.spark)
        self.log.ensure()
        started = time.monotonic()
        self.log.log(ctx, audit.STARTED, "Process initiated", ts=ctx.load_ts)
        steps: list[tuple[int, str, int]] = []
        entries: list[tuple[str, str]] = []  # log rows of finished steps, appended together
        label, planned = STEP_LABELS[0], []
        try:
            lines = self.filter_sales(order_lines, resolve_as_of(as_of), months)
            planned.append((label, lines))
            label = STEP_LABELS[1]
            totals = self.category_revenue(lines, products, regions)
            planned.append((label, totals))
            label = STEP_LABELS[2]
            ranked = self.rank_categories(totals)
            planned.append((label, ranked))
            ranked = reliable_checkpoint(ranked)
            counts = ranked.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("filtered"),
                                F.count(F.lit(1)).alias("aggregated")).first()
            for name, text, n in (("filter", "Filtered sales", counts["filtered"]),
                                  ("aggregate", "Aggregated categories", counts["aggregated"]),
                                  ("rank", "Ranked categories", counts["aggregated"])):
                steps.append((len(steps) + 1, name, int(n)))
                entries.append((audit.SUCCESS, audit.step_message(text, int(n))))
            label, planned = f"preparing top {int(k)} categories", []
            top = reliable_checkpoint(self.top_categories(ranked, k))
            steps.append((4, "top_k", top.count()))
            entries.append((audit.SUCCESS, audit.step_message(f"Prepared top {int(k)} categories", steps[-1][2])))
            label = STEP_LABELS[3]
            self.write(audit.stamp_run_metadata(top, ctx), ctx.run_id)
            snapshot = self.snapshot(ctx.run_id)
            written = snapshot.count()
            steps.append((5, "write", int(written)))
            self.log.log_many(ctx, entries + [
                (audit.SUCCESS, audit.step_message("Data successfully inserted", int(written))),
                (audit.SUCCESS, audit.completion_message(time.monotonic() - started, int(written)))])
        except Exception as err:
            try:
                self.log.log_many(ctx, entries + [(audit.FAILED, f"Error {failing_step(planned, label)}: {err}")])
            except Exception:  # logging must never hide the original error
                pass
            raise
        return RunResult(ctx, steps, snapshot)

    def filter_sales(self, order_lines: DataFrame, as_of: _dt.date, months: int) -> DataFrame:
        return star.trailing_lines(order_lines, as_of, months)

    def category_revenue(self, lines: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
        return star.with_average(star.category_totals(lines, products, regions))

    def rank_categories(self, totals: DataFrame) -> DataFrame:
        return rank_within_group(totals, "region_id", "total_revenue", "category_rank")

    def top_categories(self, ranked: DataFrame, k: int) -> DataFrame:
        return ranked.where(F.col("category_rank") <= F.lit(int(k))).select(*star.RESULT_COLUMNS)

    def write(self, stamped: DataFrame, run_id: str) -> None:
        audit.ensure_history(self.spark, self.history_table)
        audit.write_snapshot(self.spark, stamped, self.history_table, run_id)

    def snapshot(self, run_id: str) -> DataFrame:
        return (self.spark.table(self.history_table).where(F.col("run_id") == F.lit(run_id))
                .select(*audit.HISTORY_COLUMNS))

    def history(self) -> DataFrame:
        """All stored snapshots.

        Each is a small file in a partition of its own, and Spark plans every
        file as several megabytes, so its scan tasks get a few snapshots each.
        Here one task takes the work of up to ``SCANS_PER_TASK`` of them, as
        long as there are as many tasks as run at once.
        """
        stored = self.spark.table(self.history_table).select(*audit.HISTORY_COLUMNS)
        tasks = -(-stored.rdd.getNumPartitions() // SCANS_PER_TASK)
        return stored.coalesce(max(self.spark.sparkContext.defaultParallelism, tasks))


def seeded_audit_tables(spark: SparkSession, data_dir: str, ws: Workspace) -> AuditedTopCategories:
    """History and control log tables in ``ws``, holding the stored history and log."""
    job = AuditedTopCategories(spark, ws.table("top3_category_revenue_region_versions"),
                               ws.table("process_control_log"))
    job.ensure_tables()
    history = read_input(spark, data_dir, "revenue_versions")
    history.select(*[c for c in audit.HISTORY_COLUMNS if c != "run_id"], "run_id").write.insertInto(job.history_table)
    job.log.append(read_input(spark, data_dir, "control_log"))
    return job


# ------------------------------------------------------------------ jobs

def top_categories_audited(spark: SparkSession, data_dir: str, as_of=None, months: int = 12, k: int = 3,
                           run_id: str | None = None, *, workspace: Workspace | None = None) -> DataFrame:
    """Run the audited job against copies of the stored history and log; return its snapshot."""
    ws = workspace or Workspace(spark, "audited")
    job = seeded_audit_tables(spark, data_dir, ws)
    lines, products, regions = read_inputs(spark, data_dir, "order_lines", "products", "regions")
    return job.run(lines, products, regions, as_of=as_of, months=months, k=k, run_id=run_id).snapshot


def audit_step_counts(spark: SparkSession, data_dir: str, as_of=None, months: int = 12, k: int = 3) -> DataFrame:
    """Row counts after filter, aggregate, rank, top-k and write, as logged by one run."""
    ws = Workspace(spark, "steps")
    job = AuditedTopCategories(spark, ws.table("versions"), ws.table("control_log"))
    lines, products, regions = read_inputs(spark, data_dir, "order_lines", "products", "regions")
    result = job.run(lines, products, regions, as_of=as_of, months=months, k=k)
    return spark.createDataFrame(result.steps, "seq int, step string, row_count bigint")


def rerun_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of=None,
                   months: int = 12, k: int = 3, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Rerun one run id so its snapshot is replaced; return the whole history afterwards.

    Without a ``run_id`` the run with the most stored rows is rerun -- a run
    appended more than once, when there is one.
    """
    ws = Workspace(spark, "rerun")
    job = seeded_audit_tables(spark, data_dir, ws)
    if run_id is None:
        history = read_input(spark, data_dir, "revenue_versions")
        run_id = (history.groupBy("run_id").count()
                  .agg(F.max_by("run_id", F.struct("count", "run_id")).alias("r")).first()["r"])
    lines, products, regions = read_inputs(spark, data_dir, "order_lines", "products", "regions")
    job.run(lines, products, regions, as_of=as_of, months=months, k=k, run_id=run_id, load_ts=load_ts)
    return job.history()


def audit_log(spark: SparkSession, data_dir: str, process_name: str = PROCESS_NAME, run_id: str | None = None,
              user: str | None = audit.SESSION_USER, start: _dt.datetime | None = None, end: _dt.datetime | None = None,
              final_status: str = audit.SUCCESS, message: str = "Process completed in 0.00s. Records: 0",
              *, workspace: Workspace | None = None) -> DataFrame:
    """Append one run's STARTED and closing rows to a copy of the control log; return the log."""
    ws = workspace or Workspace(spark, "audit_log")
    log = audit.ControlLog(spark, ws.table("process_control_log"))
    log.ensure()
    log.append(read_input(spark, data_dir, "control_log"))
    ctx = audit.RunContext.new(process_name, run_id=run_id, load_ts=start, user=user, spark=spark)
    end = end or max(audit._now(), ctx.load_ts)
    rows = audit.log_row_frame(spark, ctx, audit.STARTED, "Process initiated", ctx.load_ts).unionByName(
        audit.log_row_frame(spark, ctx, final_status, message, end))
    log.append(rows)
    return spark.table(log.table)


def _log_and_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "control_log"), read_input(spark, data_dir, "revenue_versions")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per logged run: start, end, duration, final status and record counts."""
    return audit.run_summary(read_input(spark, data_dir, "control_log"))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed run's failing step, last finished step, and the later run that recovered the process."""
    return audit.failure_recovery(read_input(spark, data_dir, "control_log"))


def backfill_top_categories(spark: SparkSession, data_dir: str, first_as_of="2023-01-01", last_as_of="2025-01-01",
                            months: int = 12, k: int = 3, history_table: str | None = None) -> DataFrame:
    """Top categories for every past month start as they would have been reported on that day.

    Each month is stored in ``history_table`` as a snapshot of its own, under a
    run id made of its date, so a rerun replaces it.
    """
    lines, products, regions = read_inputs(spark, data_dir, "order_lines", "products", "regions")
    first, last = parse_date_param(first_as_of, "first_as_of"), parse_date_param(last_as_of, "last_as_of")
    result = reliable_checkpoint(top_categories_by_month(lines, products, regions, first, last, months, k))
    table = history_table or Workspace(spark, "backfill").table("top3_category_revenue_region_versions")
    audit.ensure_history(spark, table)
    for row in result.select("as_of").distinct().collect():  # one row per month
        ctx = audit.RunContext.new(PROCESS_NAME, run_id=f"backfill-{row['as_of']}", spark=spark)
        month = result.where(F.col("as_of") == F.lit(row["as_of"]))
        audit.write_snapshot(spark, audit.stamp_run_metadata(month, ctx), table, ctx.run_id)
    return result


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that started but never logged an end."""
    return audit.unfinished_runs(read_input(spark, data_dir, "control_log"))


def _latest_run_ids(history: DataFrame, n: int) -> list[str]:
    """The ``n`` most recently loaded run ids (ties by run id), newest first."""
    runs = history.groupBy("run_id").agg(F.max("load_ts").alias("ts"))
    return [r["run_id"] for r in runs.orderBy(F.col("ts").desc(), F.col("run_id").desc()).limit(n).collect()]


def snapshot_version(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored rows of one run (the newest run when none is given)."""
    history = read_input(spark, data_dir, "revenue_versions")
    run_id = run_id or _latest_run_ids(history, 1)[0]
    return audit.snapshot(history, run_id)


def latest_good_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot whose run the control log shows as completed successfully."""
    log, history = _log_and_history(spark, data_dir)
    return audit.latest_good_snapshot(history, audit.run_summary(log))


def snapshot_rank_changes(spark: SparkSession, data_dir: str, before_run: str | None = None,
                          after_run: str | None = None) -> DataFrame:
    """Entered, left and moved categories between two runs (the two newest by default)."""
    history = read_input(spark, data_dir, "revenue_versions")
    if before_run is None or after_run is None:
        newest = _latest_run_ids(history, 2)
        after_run, before_run = after_run or newest[0], before_run or newest[-1]
    return audit.rank_changes(history, before_run, after_run)


def snapshot_drift(spark: SparkSession, data_dir: str, threshold: float = 0.10) -> DataFrame:
    """Categories that entered, left, changed rank or moved revenue by more than ``threshold``
    between each successful run and the successful run before it."""
    log, history = _log_and_history(spark, data_dir)
    return audit.snapshot_drift(history, audit.run_summary(log), threshold)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of runs that did not complete successfully, or stored more than once."""
    log, history = _log_and_history(spark, data_dir)
    return audit.orphan_snapshots(history, audit.run_summary(log))


def repair_history(spark: SparkSession, history_table: str, quarantine_table: str, log: DataFrame) -> DataFrame:
    """Keep each successful run's rows once in ``history_table`` and move all others to ``quarantine_table``.

    The repaired rows are complete in a table of their own, and the removed
    ones in quarantine, before the history changes its name for theirs; the
    former history goes last.  A stop at any point therefore loses no row: at
    worst all of them are in ``<history>_former_<run>`` and removed ones also
    in quarantine.  A second repair changes nothing.
    """
    runs = audit.run_summary(log).where((F.col("process_name") == PROCESS_NAME) & (F.col("final_status") == "SUCCESS"))
    kept, removed = audit.repaired_history(spark.table(history_table), runs)
    name = history_table.rstrip("`")
    end = history_table[len(name):]
    run = uuid.uuid4().hex[:12]
    repaired, former = f"{name}_repaired_{run}{end}", f"{name}_former_{run}{end}"
    sinks.overwrite_table(kept, repaired)
    sinks.append_table(removed, quarantine_table)
    spark.sql(f"ALTER TABLE {history_table} RENAME TO {former}")
    spark.sql(f"ALTER TABLE {repaired} RENAME TO {history_table}")
    spark.sql(f"DROP TABLE {former}")
    return spark.table(history_table)


def repair_revenue_history(spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None) -> DataFrame:
    """The stored history of top categories with each successful run's snapshot once; the rest is quarantined."""
    log, history = _log_and_history(spark, data_dir)
    ws = workspace or Workspace(spark, "history_repair")
    sinks.overwrite_table(history, ws.table("revenue_versions"))
    return repair_history(spark, ws.table("revenue_versions"), ws.table("revenue_versions_quarantine"), log)


def stamp_run_metadata(spark: SparkSession, data_dir: str, as_of=None, months: int = 12, k: int = 3,
                       run_id: str | None = None, load_ts: _dt.datetime | None = None,
                       source_system: str = audit.SOURCE_SYSTEM) -> DataFrame:
    """The top categories stamped with one run's metadata."""
    from tillroll.plans.star_reports import top_categories_by_region

    ctx = audit.RunContext.new(PROCESS_NAME, run_id=run_id, load_ts=load_ts, source_system=source_system,
                               spark=spark)
    return audit.stamp_run_metadata(top_categories_by_region(spark, data_dir, as_of, months, k), ctx)
