"""Run audit: the process control log and the versioned result history.

The control log is an append-only table of
``(process_name, run_id, status, log_ts, message, user_identity)``.  A run
writes ``STARTED``, one ``SUCCESS`` row per step whose message carries
``<step>: <n> records``, and finally ``SUCCESS`` (``Process completed in
<s>s. Records: <n>``) or ``FAILED`` with the error text.

The history holds one snapshot of the top categories per run, stamped with
the run's id, load time, load date, update time and source system.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import getpass
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillroll.functions.text import unquote
from tillroll.sources.sinks import overwrite_partition

LOG_SCHEMA = StructType([
    StructField("process_name", StringType()),
    StructField("run_id", StringType()),
    StructField("status", StringType()),
    StructField("log_ts", TimestampType()),
    StructField("message", StringType()),
    StructField("user_identity", StringType()),
])
HISTORY_DDL = ("region_id bigint, category_id bigint, total_revenue decimal(20,2), "
               "avg_order_value decimal(14,6), category_rank int, load_ts timestamp, load_date date, "
               "update_date timestamp, source_system string, run_id string")
HISTORY_COLUMNS = ["run_id", "region_id", "category_id", "total_revenue", "avg_order_value", "category_rank",
                   "load_ts", "load_date", "update_date", "source_system"]
RESULT_COLUMNS = ["region_id", "category_id", "total_revenue", "avg_order_value", "category_rank"]
STARTED, SUCCESS, FAILED = "STARTED", "SUCCESS", "FAILED"
FALLBACK_USER = "unknown_user"
SOURCE_SYSTEM = "HIVE_MIGRATION"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def current_user(spark: SparkSession | None = None) -> str:
    """The user running the job: Spark's ``current_user()``, else the OS user, else a fixed name."""
    try:
        if spark is not None:
            user = spark.sparkContext.sparkUser()
            if user:
                return user
        return getpass.getuser() or FALLBACK_USER
    except Exception:  # no user can be determined in this environment
        return FALLBACK_USER


# Stands for the user of the Spark session; None is an unknown user, stored as null.
SESSION_USER = "<session user>"


@dataclasses.dataclass(frozen=True)
class RunContext:
    """Immutable identity of one run; every stamped value comes from here."""

    process_name: str
    run_id: str
    load_ts: _dt.datetime
    user: str | None
    source_system: str = SOURCE_SYSTEM

    @classmethod
    def new(cls, process_name: str, *, run_id: str | None = None, load_ts: _dt.datetime | None = None,
            user: str | None = SESSION_USER, source_system: str = SOURCE_SYSTEM,
            spark: SparkSession | None = None) -> "RunContext":
        return cls(process_name, run_id or str(uuid.uuid4()), load_ts or _now(),
                   current_user(spark) if user is SESSION_USER else user, source_system)


def log_row_frame(spark: SparkSession, ctx: RunContext, status: str, message: str,
                  ts: _dt.datetime | None = None) -> DataFrame:
    return spark.createDataFrame([(ctx.process_name, ctx.run_id, status, ts or _now(), message, ctx.user)],
                                 LOG_SCHEMA).coalesce(1)


class ControlLog:
    """Append-only process control log table."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def ensure(self) -> None:
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({ddl}) USING parquet")

    def append(self, rows: DataFrame) -> None:
        rows.select(*LOG_SCHEMA.names).write.insertInto(self.table)

    def log(self, ctx: RunContext, status: str, message: str, ts: _dt.datetime | None = None) -> None:
        self.append(log_row_frame(self.spark, ctx, status, message, ts))

    def log_many(self, ctx: RunContext, entries: list[tuple[str, str]]) -> None:
        """Append several rows of one run in a single write, each stamped when it was recorded."""
        rows = [(ctx.process_name, ctx.run_id, status, ts, message, ctx.user) for status, message, ts in
                ((status, message, _now()) for status, message in entries)]
        self.append(self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1))

    def run_rows(self, run_id: str) -> DataFrame:
        return self.spark.table(self.table).where(F.col("run_id") == F.lit(run_id))


def step_message(step: str, n: int) -> str:
    return f"{step}: {n} records"


def completion_message(seconds: float, records: int) -> str:
    return f"Process completed in {seconds:.2f}s. Records: {records}"


# ------------------------------------------------------------------ reading the log

def _number_after(pattern: str) -> Column:
    return F.regexp_extract(F.col("message"), pattern, 1)


def _log_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows with the process name unquoted and log_ts as a session timestamp."""
    return (log.dropDuplicates()
            .withColumn("process_name", unquote("process_name"))
            .withColumn("log_ts", F.col("log_ts").cast("timestamp")))


def run_summary(log: DataFrame) -> DataFrame:
    """One row per (process_name, run_id): times, final status and record counts.

    Exact repeated log rows count once.  ``final_status`` is FAILED when any
    row failed, else SUCCESS when the completion row is present, else
    INCOMPLETE.
    """
    rows = _log_rows(log)
    processed = _number_after(r"^Filtered sales: ([0-9]+) records")
    written = _number_after(r"Records: ([0-9]+)")
    is_completion = (F.col("status") == SUCCESS) & F.col("message").startswith("Process completed")
    agg = rows.groupBy("process_name", "run_id").agg(
        F.min("log_ts").alias("started_at"),
        F.max("log_ts").alias("ended_at"),
        F.max(F.col("status") == FAILED).alias("_failed"),
        F.max(is_completion).alias("_completed"),
        F.max(F.when(processed != "", processed.cast("bigint"))).alias("rows_processed"),
        F.max(F.when(is_completion & (written != ""), written.cast("bigint"))).alias("rows_written"),
        F.count(F.lit(1)).alias("log_rows"),
    )
    status = (F.when(F.col("_failed"), F.lit(FAILED))
              .when(F.col("_completed"), F.lit(SUCCESS))
              .otherwise(F.lit("INCOMPLETE")))
    duration = (F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)
    return agg.select("process_name", "run_id", "started_at", "ended_at",
                      duration.cast("double").alias("duration_seconds"), status.alias("final_status"),
                      "rows_processed", "rows_written", "log_rows")


def unfinished_runs(log: DataFrame) -> DataFrame:
    """Runs that started but never logged an end, with their last message."""
    rows = _log_rows(log)
    last = F.min_by(F.col("message"), F.struct(-F.unix_micros(F.col("log_ts")), F.col("message")))
    detail = rows.groupBy("process_name", "run_id").agg(
        F.min("log_ts").alias("started_at"), F.max("log_ts").alias("last_ts"), last.alias("last_message"))
    incomplete = run_summary(log).where(F.col("final_status") == "INCOMPLETE").select("process_name", "run_id")
    return detail.join(incomplete, ["process_name", "run_id"], "left_semi")


def failure_recovery(log: DataFrame) -> DataFrame:
    """For each failed run: the step that failed, the last step finished, and the run that recovered the process.

    A process recovers with its first successful run that starts after the
    failure.  Failures and successes are sorted together by time, latest first,
    and every failure takes the success seen last, so no run is compared with
    all others of its process.
    """
    rows = _log_rows(log)
    summary = run_summary(log)
    failed = F.min(F.when(F.col("status") == FAILED, F.struct("log_ts", "message")))
    step = F.regexp_extract("message", r"^([^:]+): [0-9]+ records$", 1)
    finished = F.min(F.when((F.col("status") == SUCCESS) & (step != ""),
                            F.struct((-F.unix_micros("log_ts")).alias("late"), step.alias("step"))))
    detail = (rows.groupBy("process_name", "run_id").agg(failed.alias("_failed"), finished.alias("_step"))
              .where("_failed IS NOT NULL"))
    failing = F.regexp_extract("_failed.message", r"(?s)^Error ([^:]*):", 1)
    failures = detail.select("process_name", "run_id", F.col("_failed.log_ts").alias("at"), F.lit(1).alias("failure"),
                             F.when(F.col("_failed.message").rlike(r"(?s)^Error [^:]*:"), failing).alias("failed_step"),
                             F.col("_step.step").alias("last_step"), F.lit(None).cast("timestamp").alias("ended_at"))
    none = F.lit(None).cast("string")
    successes = summary.where(F.col("final_status") == SUCCESS).select(
        "process_name", "run_id", F.col("started_at").alias("at"), F.lit(0).alias("failure"), none.alias("failed_step"),
        none.alias("last_step"), "ended_at")
    # At equal times a failure comes first here, so only later successes are behind it.
    latest_first = (Window.partitionBy("process_name").orderBy(F.desc("at"), F.desc("failure"), F.desc("run_id"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    success = F.when(F.col("failure") == 0, F.struct("run_id", "ended_at"))
    found = failures.unionByName(successes).withColumn("_next", F.last(success, ignorenulls=True).over(latest_first))
    hours = (F.unix_micros("_next.ended_at") - F.unix_micros("at")) / F.lit(3_600_000_000.0)
    return found.where("failure = 1").select(
        "process_name", "run_id", F.col("at").alias("failed_at"), "failed_step", "last_step",
        F.col("_next.run_id").alias("recovered_by"), hours.alias("hours_down"))


def good_runs(summary: DataFrame) -> DataFrame:
    """Run ids whose run completed successfully."""
    return summary.where(F.col("final_status") == SUCCESS).select("run_id").distinct()


# ------------------------------------------------------------------ reading the history

def snapshot(history: DataFrame, run_id: str) -> DataFrame:
    """Stored rows of one run, repeats kept; an unknown run gives no rows."""
    return (history.where(F.col("run_id") == F.lit(run_id))
            .select(*RESULT_COLUMNS, F.col("load_ts").cast("timestamp")))


def latest_good_snapshot(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct rows of the newest snapshot whose run completed successfully."""
    runs = (history.groupBy("run_id").agg(F.max("load_ts").alias("_ts"))
            .join(good_runs(summary), "run_id", "left_semi"))
    chosen = runs.agg(F.max_by("run_id", F.struct("_ts", "run_id")).alias("run_id"))
    return (history.join(F.broadcast(chosen), "run_id", "left_semi")
            .select("run_id", *RESULT_COLUMNS, F.col("load_ts").cast("timestamp")).distinct())


def rank_changes(history: DataFrame, before_run: str, after_run: str) -> DataFrame:
    """How each region's categories moved between two runs."""
    def side(run: str, tag: str) -> DataFrame:
        return (history.where(F.col("run_id") == F.lit(run))
                .select("region_id", "category_id", F.col("category_rank").alias(f"rank_{tag}"),
                        F.col("total_revenue").alias(f"revenue_{tag}"), F.lit(True).alias(f"_in_{tag}"))
                .distinct())

    paired = side(before_run, "before").join(side(after_run, "after"), ["region_id", "category_id"], "full_outer")
    change = (F.when(F.col("_in_before").isNull(), F.lit("entered"))
              .when(F.col("_in_after").isNull(), F.lit("left"))
              .when(F.col("rank_after") < F.col("rank_before"), F.lit("up"))
              .when(F.col("rank_after") > F.col("rank_before"), F.lit("down"))
              .otherwise(F.lit("same")))
    return paired.select("region_id", "category_id", "rank_before", "rank_after", "revenue_before",
                         "revenue_after", change.alias("change"))


def snapshot_drift(history: DataFrame, summary: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Categories that moved between each successful run and the successful run before it.

    Runs are ordered by their latest ``load_ts`` (ties by run id).  A
    (region, category) is reported when it entered or left the top list,
    changed rank, or changed revenue by more than ``threshold`` of the earlier
    value.  ``revenue_change`` is the relative change (null without an
    earlier non-zero revenue).
    """
    from tillroll.operators.ordering import with_previous

    runs = (history.groupBy("run_id").agg(F.max("load_ts").alias("_ts"))
            .join(good_runs(summary), "run_id", "left_semi"))
    pairs = (with_previous(runs, ["_ts", "run_id"], "run_id", "previous_run_id")
             .where(F.col("previous_run_id").isNotNull()).select("run_id", "previous_run_id"))
    rows = history.select("run_id", "region_id", "category_id", "category_rank", "total_revenue").distinct()
    after = rows.join(pairs, "run_id").select(
        "run_id", "previous_run_id", "region_id", "category_id",
        F.col("category_rank").alias("rank_after"), F.col("total_revenue").alias("revenue_after"),
        F.lit(True).alias("_in_after"))
    before = rows.join(pairs.withColumnRenamed("run_id", "_next"),
                       F.col("run_id") == F.col("previous_run_id")).select(
        F.col("_next").alias("run_id"), "previous_run_id", "region_id", "category_id",
        F.col("category_rank").alias("rank_before"), F.col("total_revenue").alias("revenue_before"),
        F.lit(True).alias("_in_before"))
    paired = after.join(before, ["run_id", "previous_run_id", "region_id", "category_id"], "full_outer")
    change = (F.when(F.col("_in_before").isNull(), F.lit("entered"))
              .when(F.col("_in_after").isNull(), F.lit("left"))
              .when(F.col("rank_after") < F.col("rank_before"), F.lit("up"))
              .when(F.col("rank_after") > F.col("rank_before"), F.lit("down"))
              .otherwise(F.lit("same")))
    rel = F.when(F.col("revenue_before") != 0,
                 (F.col("revenue_after") - F.col("revenue_before")).cast("double")
                 / F.abs(F.col("revenue_before").cast("double")))
    out = paired.select("run_id", "previous_run_id", "region_id", "category_id", "rank_before", "rank_after",
                        "revenue_before", "revenue_after", change.alias("change"), rel.alias("revenue_change"))
    moved = ((F.col("change") != "same") | (F.abs(F.col("revenue_change")) > F.lit(float(threshold)))
             | (F.col("revenue_change").isNull() & ~F.col("revenue_after").eqNullSafe(F.col("revenue_before"))))
    return out.where(moved)


def orphan_snapshots(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Snapshots whose run did not complete successfully, or that were stored more than once."""
    per_row = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_run = per_row.groupBy("run_id").agg(F.sum("_copies").alias("rows"),
                                             F.count(F.lit(1)).alias("distinct_rows"))
    status_rank = (F.when(F.col("final_status") == SUCCESS, 3).when(F.col("final_status") == FAILED, 2)
                   .otherwise(1))
    statuses = summary.groupBy("run_id").agg(
        F.max_by("final_status", status_rank).alias("log_status"))
    joined = per_run.join(statuses, "run_id", "left")
    return (joined.where(F.col("log_status").isNull() | (F.col("log_status") != SUCCESS)
                         | (F.col("rows") != F.col("distinct_rows")))
            .select("run_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"), "log_status"))


def stamp_run_metadata(result: DataFrame, ctx: RunContext, update_ts: _dt.datetime | None = None) -> DataFrame:
    """Add the run's id, load time, load date, update time and source system to every row.

    All values are literals fixed once for the run, so every row -- and every
    recomputation of a lost task -- carries the same stamp.
    """
    update = max(update_ts or _now(), ctx.load_ts)
    return result.select(
        F.lit(ctx.run_id).alias("run_id"), *RESULT_COLUMNS,
        F.lit(ctx.load_ts).cast("timestamp").alias("load_ts"),
        F.lit(ctx.load_ts.date()).alias("load_date"),
        F.lit(update).cast("timestamp").alias("update_date"),
        F.lit(ctx.source_system).alias("source_system"),
    )


def ensure_history(spark: SparkSession, table: str) -> None:
    """History table partitioned by run_id, created only if missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({HISTORY_DDL}) USING parquet PARTITIONED BY (run_id)")


def write_snapshot(spark: SparkSession, stamped: DataFrame, table: str, run_id: str) -> None:
    """Store one run's snapshot, replacing only that run's partition.

    Partitions of other runs are untouched, and rerunning a run id replaces
    its snapshot (including any doubled copy) instead of adding another.
    """
    overwrite_partition(spark, stamped, table, "run_id", run_id)


def history_rows(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS)


def repaired_history(history: DataFrame, good_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct row of ``good_runs`` once, and every other stored row with the reason for its removal.

    Both together hold as many copies of each row as ``history``.
    """
    rows = history.groupBy(*history.columns).agg(F.count("*").alias("_copies"))
    good = good_runs.select(F.col("run_id").alias("_good")).distinct()
    judged = rows.join(good, F.col("run_id") == F.col("_good"), "left")
    kept = judged.where("_good IS NOT NULL").select(*history.columns)
    surplus = F.col("_copies") - F.col("_good").isNotNull().cast("int")
    reason = F.when(F.col("_good").isNotNull(), "surplus copy").otherwise("run not logged as successful")
    removed = (judged.where(surplus > 0).withColumn("reason", reason)
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), surplus))).select(*history.columns, "reason"))
    return kept, removed
