"""Folders of immutable versions: replace a table's content without deleting anything.

A versioned folder holds each complete write in its own sub-folder,
``v=000000``, ``v=000001`` and so on. A write always goes to a new
sub-folder (it fails rather than touch an existing one), and readers take
the newest sub-folder that Spark committed (the ``_SUCCESS`` marker its
commit protocol writes last). So:

* replacing a table is atomic for readers: they see the old version until
  the new one is complete, never a half-written one;
* a rerun after a stop writes a further version, which is the one read,
  so the table holds one full copy whatever happened to the earlier attempt;
* nothing is ever removed; old versions stay until an operator's retention
  policy removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationflow.sources import paths

VERSION_PREFIX = "v="
_SUCCESS = "_SUCCESS"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    names = paths.child_dirs(spark, folder)
    return sorted(
        int(n[len(VERSION_PREFIX) :]) for n in names if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX) :].isdigit()
    )


def _path(folder: str, n: int) -> str:
    return f"{folder}/{VERSION_PREFIX}{n:06d}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version in ``folder``, or None when there is none."""
    for n in reversed(_numbers(spark, folder)):
        if paths.exists(spark, f"{_path(folder, n)}/{_SUCCESS}"):
            return _path(folder, n)
    return None


def latest_versions(spark: SparkSession, folder: str, pattern: str) -> dict[str, str]:
    """The newest committed version of every versioned folder below ``folder`` that matches ``pattern``, by relative path."""
    newest: dict[str, int] = {}
    for marker in paths.matching(spark, folder, f"{pattern}/{VERSION_PREFIX}*/{_SUCCESS}"):
        name, version, _ = marker.rsplit("/", 2)
        newest[name] = max(newest.get(name, 0), int(version[len(VERSION_PREFIX) :]))
    return {name: _path(f"{folder}/{name}", n) for name, n in newest.items()}


def write_version(df: DataFrame, folder: str, schema: T.StructType | None = None) -> str:
    """Write ``df`` as a new version of ``folder`` and return its path.

    With ``schema`` the rows are checked and cast to it first, so every
    version carries the declared column names and types, and an empty
    result still records the schema.
    """
    spark = df.sparkSession
    numbers = _numbers(spark, folder)
    path = _path(folder, numbers[-1] + 1 if numbers else 0)
    out = df.to(schema) if schema is not None else df
    out.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed version of ``folder``; raises FileNotFoundError when there is none."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed table at {folder}")
    return spark.read.parquet(path)


def stale_versions(spark: SparkSession, folder: str) -> list[str]:
    """Version folders readers no longer take: all but the newest committed one.

    Uncommitted folders newer than it (a load in progress, or one that
    stopped) are not listed, since a load may still be writing them. The
    list is for an operator's retention job; this module never deletes.
    """
    latest = latest_version(spark, folder)
    if latest is None:
        return []
    newest = int(latest.rsplit(VERSION_PREFIX, 1)[1])
    return [_path(folder, n) for n in _numbers(spark, folder) if n < newest]
