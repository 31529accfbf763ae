"""Session-level helpers: where jobs may write, and how scans are spread.

Jobs that must materialize intermediate results (to cut lineage, or because the
result describes a table they wrote) write under the shared folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that setting must point
at storage every executor reaches; it is only filled in here when a session
(a test, a local run) left it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized data, from the session settings.

    A session that runs in one process may leave it unset and gets a temporary folder; on a
    cluster executors would each write to their own disks, so there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not spark.sparkContext._jsc.sc().isLocal():
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="vacancylens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage.

    A written table survives the loss of any executor, unlike cached blocks.  What was shuffled for it
    is deleted at once instead of when the driver next collects garbage, as nothing reads it again.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this run, once nothing reads it any more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> set[str]:
    """The names of the folders in ``path`` that Spark reads as data; none if ``path`` does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    names = {entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()}
    return {name for name in names if not name.startswith(("_", "."))}


def spread(df: DataFrame) -> DataFrame:
    """Give a scan of few, heavy rows at least as many partitions as the cluster has cores.

    Reply bodies are large and parsing them is the costly step; a file of one
    row group would otherwise be parsed by a single task.  A scan that already
    has enough partitions is left as it is, so large inputs add no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
