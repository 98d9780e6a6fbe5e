"""Where the job's tables live, and the shared first steps over them.

A tables folder holds ``station_lines``, ``daily_weather``,
``cell_versions``, ``catalog_deliveries``, ``reading_feed`` and
``store_folders`` as Parquet (``<folder>/<name>.parquet``). The helpers here
build the derived inputs most queries share: typed observations (invalid
ones dropped), the one-record-per-id station lookup and enriched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.enrichment import (
    enrich,
    lookup_size_bound,
    station_lookup_from_lines,
    unmatched_observations,
)
from stationflow.operators.geo import filter_box
from stationflow.operators.observations import type_observations
from stationflow.sources.catalog import scan_station_lines
from stationflow.sources.observations import scan_observations

STATION_LINES = "station_lines"
DAILY_WEATHER = "daily_weather"
CELL_VERSIONS = "cell_versions"
CATALOG_DELIVERIES = "catalog_deliveries"
READING_FEED = "reading_feed"
STORE_FOLDERS = "store_folders"

# A fixed run time (2026-01-01T00:00:00Z, epoch ms) for queries that stamp cells.
DEFAULT_RUN_TS = 1767225600000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A table as a pattern that matches only its own path.

    A file stream needs a folder or a pattern; through a pattern it reads a
    table that is one file and a table that is a folder of files alike.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_station_lines(spark, table_path(tables_dir, STATION_LINES), fmt="parquet")


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_observations(spark, table_path(tables_dir, DAILY_WEATHER))


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, CELL_VERSIONS)).select(
        "row_key", "family", "qualifier", "value", "ts"
    )


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, CATALOG_DELIVERIES)).select("delivery", "line_number", "value")


def typed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_observations(raw_observations(spark, tables_dir), on_error="drop")


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_lookup_from_lines(lines(spark, tables_dir))


def lookup_bound(spark: SparkSession, tables_dir: str) -> int:
    """Proven size bound of :func:`lookup`, from the catalog lines."""
    return lookup_size_bound(lines(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, place: bool = False) -> DataFrame:
    """Enriched readings; with ``place`` they also carry the station's precomputed ``lat|lon`` text."""
    return enrich(
        typed_observations(spark, tables_dir),
        lookup(spark, tables_dir),
        place=place,
        size_bound=lookup_bound(spark, tables_dir),
    )


def enriched_in_box(spark: SparkSession, tables_dir: str, **box) -> DataFrame:
    """Enriched readings of the stations strictly inside the box (New York's by default).

    Stations are filtered after each id has its one record and before the
    join, so the size that decides the join is that of the few stations left.
    """
    return enrich(
        typed_observations(spark, tables_dir),
        filter_box(lookup(spark, tables_dir), **box),
        size_bound=lookup_bound(spark, tables_dir),
    )


def unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_observations(
        typed_observations(spark, tables_dir),
        lookup(spark, tables_dir),
        size_bound=lookup_bound(spark, tables_dir),
    )
