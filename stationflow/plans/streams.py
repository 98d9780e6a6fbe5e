"""Streaming queries over a tables folder, drained once and read back.

Each query treats the files of a table as deliveries,
runs its stream until everything available is processed (an
``availableNow`` trigger), and returns the stream's output table. Outputs
and checkpoints go to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.plans import tables
from stationflow.sources import paths
from stationflow.sources.catalog import stream_station_lines
from stationflow.sources.observations import stream_observations
from stationflow.streaming import pipelines


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_observations(spark, tables.stream_path(tables_dir, tables.DAILY_WEATHER))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station lookup; the stream stores it at its first start, so it stays fixed for the run."""
    return tables.lookup(spark, tables_dir)


def enrichment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows produced by the enrichment stream."""
    work = paths.new_run_dir(spark, "enrichment-stream")
    query = pipelines.enrichment_stream(
        _readings(spark, tables_dir),
        _lookup(spark, tables_dir),
        f"{work}/report",
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return pipelines.read_batches(spark, f"{work}/report", schemas.REPORT)


def unmatched_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without a known station, as reported by the stream."""
    work = paths.new_run_dir(spark, "unmatched-stream")
    query = pipelines.unmatched_stream(
        _readings(spark, tables_dir), _lookup(spark, tables_dir), f"{work}/unmatched", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return pipelines.read_batches(spark, f"{work}/unmatched", schemas.OBSERVATIONS)


def extremes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The New York box extremes after the last batch of the stream."""
    work = paths.new_run_dir(spark, "extremes-stream")
    query = pipelines.extremes_stream(
        _readings(spark, tables_dir), _lookup(spark, tables_dir), f"{work}/extremes", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return pipelines.current_extremes(spark, f"{work}/extremes")


def station_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station records parsed by the catalog stream."""
    work = paths.new_run_dir(spark, "station-lines-stream")
    lines = stream_station_lines(spark, tables.stream_path(tables_dir, tables.STATION_LINES), fmt="parquet")
    query = pipelines.station_lines_stream(lines, f"{work}/stations", f"{work}/rejected", f"{work}/checkpoint")
    query.awaitTermination()
    return pipelines.read_batches(spark, f"{work}/stations", schemas.STATIONS)
