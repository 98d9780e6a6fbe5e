"""Daily readings source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas


def scan_observations(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read the eight observation columns the job uses, by name, with no filter.

    ``source`` is a path (read with ``fmt``) or, with ``fmt='table'``, a
    catalog table name. Only the eight columns reach the scan's read schema,
    and later filters are pushed into it by the optimizer.
    """
    if fmt == "table":
        raw = spark.table(source)
    else:
        raw = spark.read.format(fmt).load(source)
    return raw.select(*schemas.RAW_OBSERVATION_COLUMNS)


def stream_observations(
    spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The eight observation columns as a stream of Parquet files arriving in ``folder``.

    ``folder`` may itself be a path pattern, and ``pattern`` selects the
    delivery files by name (a glob); each new file
    is read once, in arrival order, and progress is kept by the query's
    checkpoint. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schemas.RAW_OBSERVATIONS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*schemas.RAW_OBSERVATION_COLUMNS)


def preview_year_observations(raw: DataFrame, year: int = 2010, n: int = 1000, order_by=()) -> DataFrame:
    """Console preview: at most ``n`` raw rows of one year.

    The limit is the feature here. Without ``order_by`` Spark takes any ``n``
    matching rows and stops early; with it, the preview is repeatable and
    planned as a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    rows = raw.where(F.col("year") == F.lit(year))
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)
