"""Station catalog source: one row per raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas


def _format_of(path: str, fmt: str | None) -> str:
    if fmt is not None:
        return fmt
    return "parquet" if path.rstrip("/").endswith(".parquet") else "text"


def scan_station_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the catalog as lines (``value STRING``), unchanged.

    ``fmt`` is ``text`` for the CSV file as delivered (one row per line, line
    breaks removed, nothing trimmed) or ``parquet`` for a table that already
    holds one line per row; by default a path ending in ``.parquet`` is read
    as Parquet and anything else as text. The text reader splits large files
    across tasks, so the scan scales with the file.
    """
    if _format_of(path, fmt) == "parquet":
        return spark.read.schema(schemas.LINES).parquet(path).select("value")
    return spark.read.text(path).select("value")


def stream_station_lines(
    spark: SparkSession, folder: str, pattern: str = "*", fmt: str = "text", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Catalog lines as a stream of delivery files arriving in ``folder``.

    ``pattern`` selects the files by name; ``fmt`` is ``text`` for CSV
    deliveries or ``parquet`` for one-line-per-row tables.
    """
    reader = spark.readStream.schema(schemas.LINES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(folder).select("value")
    return reader.text(folder).select("value")
