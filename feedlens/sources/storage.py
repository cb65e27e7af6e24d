"""Shared folders and versioned tables on the cluster's file system.

Jobs that write intermediate tables or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
(and a restarted driver) sees the same files.  File-system calls go through
the Hadoop ``FileSystem`` of the path, so HDFS, object stores and local disks
behave alike.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="
COMMIT_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = current.get() if current.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="feedlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: later reads survive lost executors.

    The shuffle files behind a finished table aren't needed any more.  Spark deletes them once the driver's
    JVM has collected the finished job; that is asked for before the next table is made, so that they don't
    pile up over a long job.
    """
    path = new_run_folder(df.sparkSession, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, table: str, committed: bool) -> list[int]:
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if not committed or fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of a versioned table whose write completed, ascending."""
    return _versions(spark, table, committed=True)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if it has none."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/{VERSION_PREFIX}{versions[-1]}")


def write_next_version(spark: SparkSession, table: str, df: DataFrame) -> int:
    """Write ``df`` as the next version of a versioned table; returns its number.

    A version becomes visible only once Spark's committer has written its
    ``_SUCCESS`` marker, so readers never see a half-written table and a
    failed write leaves the previous version current.  The new version takes
    a number above every existing folder, finished or not, so nothing already
    on disk is overwritten; of two writers racing for the same number, the
    second fails instead of replacing the first one's version.
    """
    versions = _versions(spark, table, committed=False)
    number = (versions[-1] + 1) if versions else 1
    df.write.mode("errorifexists").parquet(f"{table}/{VERSION_PREFIX}{number}")
    return number


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the first attempt in one numbered folder that finished writing, looking at no other folder."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    attempts = (a.getPath() for a in fs.listStatus(root) if a.isDirectory() and a.getPath().getName().startswith("attempt="))
    finished = (a.toString() for a in attempts if fs.exists(jvm_path(a, COMMIT_MARKER)))
    return min(finished, default=None)


def committed_attempts(spark: SparkSession, table: str, prefix: str) -> list[tuple[int, str]]:
    """``(number, path)`` of each ``<prefix><number>`` folder's first attempt that finished writing.

    Attempts live in ``attempt=<id>`` folders; a finished one holds the
    ``_SUCCESS`` marker.  Unfinished attempts are left where they are and
    ignored.
    """
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for numbered in fs.listStatus(root):
        name = numbered.getPath().getName()
        if not (numbered.isDirectory() and name.startswith(prefix)):
            continue
        attempt = finished_attempt(spark, numbered.getPath().toString())
        if attempt:
            found.append((int(name[len(prefix):]), attempt))
    return sorted(found)
