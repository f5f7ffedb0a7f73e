"""Where jobs write their side outputs (cleaned tables, predictors, stream state).

Jobs write under the shared folder the session names in `spark.checkpoint.dir`,
so every executor of a cluster sees the same files. Only a local-mode session
with no such setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "jobs write their tables and checkpoints there")
        root = tempfile.mkdtemp(prefix="pricewell-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path object) of a path on any storage that Spark itself can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, unique per call; it stays after the run."""
    path = f"{shared_root(spark)}/pricewell/{job}/{uuid.uuid4().hex}"
    fs, p = hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder for intermediate tables of one run, removed when the application ends."""
    path = run_folder(spark, job)
    fs, p = hadoop_path(spark, path)
    fs.deleteOnExit(p)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a DataFrame as Parquet to a new path and return the path (an existing path is an error)."""
    df.write.mode(mode).parquet(path)
    return path


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Cuts lineage at a reliable point: a lost executor re-reads the written
    files instead of recomputing the whole upstream plan.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
