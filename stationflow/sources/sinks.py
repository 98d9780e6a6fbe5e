"""Table writers and readers for the job's outputs.

Every output table is a versioned folder (see
:mod:`stationflow.sources.versions`): a load writes a new version and
readers see the newest complete one, so a table is replaced atomically and
no earlier file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.sources import versions


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> str:
    """Make ``df`` the whole content of the table at ``path``; returns the new version's folder.

    With ``schema`` the rows are checked and cast to it first
    (``DataFrame.to``), so the table always carries its declared column
    names and types, and an empty result still creates the table with that
    schema.
    """
    return versions.write_version(df, path, schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table written by :func:`replace_table`."""
    return versions.read_latest(spark, path)


def load_report(report: DataFrame, path: str) -> str:
    """Truncate and load the flat report with its declared five-column schema."""
    return replace_table(report, path, schemas.REPORT)
