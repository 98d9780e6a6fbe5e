"""Observation queries over a tables folder: scan, typing, quarantine and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import zero_padded
from stationflow.operators import observations as ops
from stationflow.plans import tables
from stationflow.sources.observations import preview_year_observations as preview

# Shared CTEs: the first failing column of each reading, and the typed valid readings.
TYPED_OBSERVATIONS_CTES = r"""
obs_checked AS (
    SELECT *,
        CASE
            WHEN station_number IS NULL THEN 'station_number'
            WHEN year IS NULL OR year < -2147483648 OR year > 2147483647 THEN 'year'
            WHEN month IS NULL OR month < -2147483648 OR month > 2147483647 THEN 'month'
            WHEN day IS NULL OR day < -2147483648 OR day > 2147483647 THEN 'day'
            WHEN mean_temp IS NULL THEN 'mean_temp'
        END AS reason
    FROM daily_weather
),
typed AS (
    SELECT printf('%06d', station_number) AS station_id,
           CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
           CAST(day AS INTEGER) AS day, CAST(mean_temp AS FLOAT) AS mean_temp
    FROM obs_checked WHERE reason IS NULL
)
"""

# Gregorian date check on integer parts, as a SQL predicate over year, month, day.
CALENDAR_DATE_SQL_PREDICATE = """(
    month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
        WHEN month IN (1, 3, 5, 7, 8, 10, 12) THEN 31
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29
        ELSE 28 END)"""

SCAN_OBSERVATIONS_SQL = """
SELECT wban_number, station_number, year, month, day, mean_temp, min_temperature, max_temperature
FROM daily_weather
"""

TYPE_OBSERVATIONS_SQL = "WITH " + TYPED_OBSERVATIONS_CTES + "SELECT * FROM typed"

OBSERVATION_VALIDATION_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + """
SELECT station_number, wban_number, year, month, day, mean_temp, reason
FROM obs_checked WHERE reason IS NOT NULL
"""
)

IMPOSSIBLE_DATES_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + "SELECT * FROM typed WHERE NOT " + CALENDAR_DATE_SQL_PREDICATE
)

REPEATED_STATION_DAYS_SQL = """
SELECT station_number, wban_number, year, month, day,
       count(*) AS reports, count(DISTINCT mean_temp) AS temps
FROM daily_weather WHERE station_number IS NOT NULL
GROUP BY station_number, wban_number, year, month, day
HAVING count(*) >= 2
"""

STATION_YEAR_COVERAGE_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + """
SELECT station_id, year, count(*) AS readings,
       count(DISTINCT CASE WHEN """ + CALENDAR_DATE_SQL_PREDICATE + """ THEN month * 100 + day END) AS days,
       count(DISTINCT CASE WHEN """ + CALENDAR_DATE_SQL_PREDICATE + """ THEN month * 100 + day END)
         / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS coverage
FROM typed GROUP BY station_id, year
"""
)


def scan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight observation columns the job reads, unfiltered."""
    return tables.raw_observations(spark, tables_dir)


def preview_year_observations(
    spark: SparkSession, tables_dir: str, year: int = 2010, n: int = 1000
) -> DataFrame:
    """Console preview of up to ``n`` raw rows of ``year``."""
    return preview(tables.raw_observations(spark, tables_dir), year=year, n=n)


def type_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid readings; invalid readings are left out."""
    return tables.typed_observations(spark, tables_dir)


def observation_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that cannot be typed, with the first failing column."""
    raw = spark.read.parquet(tables.table_path(tables_dir, tables.DAILY_WEATHER))
    return ops.observation_validation(raw)


def impossible_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings whose date parts are not a calendar date."""
    return ops.impossible_dates(tables.typed_observations(spark, tables_dir))


def repeated_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days reported more than once."""
    return ops.repeated_station_days(tables.raw_observations(spark, tables_dir))


def busiest_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` station ids with the most typed readings."""
    return ops.busiest_stations(tables.typed_observations(spark, tables_dir), k=k)


def with_typed_station_id(raw: DataFrame) -> DataFrame:
    """Raw readings with ``invalid_reason`` and, for valid ones, the typed ``station_id``."""
    reason = ops.invalid_reason()
    return raw.withColumn("invalid_reason", reason).withColumn(
        "station_id", F.when(F.col("invalid_reason").isNull(), zero_padded(F.col("station_number"), 6))
    )


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: readings, real calendar days reported and the share of the year covered."""
    return ops.station_year_coverage(tables.typed_observations(spark, tables_dir))
