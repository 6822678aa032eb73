"""Shared storage and private catalog namespaces for job runs.

Jobs that write tables need a location every executor can reach.  The
cluster names one in ``spark.checkpoint.dir``; all tables, exports and
checkpoints made by this package live below it.  Only when no checkpoint
directory is configured at all (a local session, as in tests) does the
package create a private temporary folder and register it as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run, on whatever file system it is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release_finished_steps(spark: SparkSession) -> None:
    """Let go of what earlier steps of a long job left behind.

    Spark deletes the shuffle files, broadcasts and plans of finished steps
    only once the driver's memory is collected, which a driver with a large
    heap rarely does by itself.
    """
    spark._jvm.System.gc()


class Workspace:
    """A private catalog database and storage folder for one job run.

    Each instance gets a fresh database name, so two runs in one session
    never see each other's tables.  The database is created with an explicit
    location under the shared folder, so its managed tables are written
    there rather than to a machine-local warehouse directory.
    """

    def __init__(self, spark: SparkSession, purpose: str = "run", database: str | None = None):
        self.spark = spark
        token = uuid.uuid4().hex[:12]
        self.database = database or f"tillroll_{purpose}_{token}"
        self.root = f"{shared_root(spark)}/workspaces/{self.database}"
        # Tables live under "catalog", files under "files": dropping the
        # database removes its tables but never the files of the run.
        self.location = f"{self.root}/catalog"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'"
        )

    def table(self, name: str) -> str:
        """Fully qualified name of a table in this workspace."""
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        """Storage folder for a file-based output of this run."""
        return f"{self.root}/files/{name}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor
    that wrote them, so later stages never need to recompute ``df``.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
