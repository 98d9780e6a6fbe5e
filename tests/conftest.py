"""Shared fixtures: a local Spark session and DuckDB comparison helpers.

The folder holding the generated tables (``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("station_lines", "daily_weather", "cell_versions", "catalog_deliveries", "reading_feed", "store_folders")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("stationflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="stationflow-test-")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("str", str(v))


def _sort_key(row) -> str:
    def key(v):
        if v[0] == "num" and not float(v[1]).is_integer():
            return ("num", float(f"{v[1]:.9g}"))
        return v

    return repr(tuple(key(v) for v in row))


def _close(a, b, rel: float) -> bool:
    if a[0] == "num" and b[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 0.0) -> int:
    """The Spark result and the DuckDB result are the same multiset of rows, by column name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    order = spark_df.columns
    idx = [cols.index(c) for c in order]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got)
