"""Small file-system helpers through Hadoop's FileSystem API.

They work on any file system the Spark session can write to (local, HDFS,
object stores), because they go through the session's Hadoop
configuration instead of Python's local file functions.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if there is none."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        fs.create(jpath).close()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder``, relative to it, that match the glob ``pattern``, in one listing."""
    literal = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
    fs, jpath = _fs(spark, f"{literal}/{pattern}")
    parts = pattern.count("/") + 1
    return sorted("/".join(s.getPath().toString().rsplit("/", parts)[1:]) for s in fs.globStatus(jpath) or [])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder); a job cannot run without one, since a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run's tables."""
    return f"{shared_dir(spark)}/stationflow/{label}-{uuid.uuid4().hex[:12]}"
