"""Enrichment queries: lookup, unmatched readings, box extremes, keys, cells and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.functions import PLACE_COLUMN
from stationflow.operators import cells as cell_ops
from stationflow.operators import enrichment as ops
from stationflow.operators import geo
from stationflow.operators.report import with_labels
from stationflow.plans import tables
from stationflow.plans.catalog import LINE_STATUS_CTES, NEW_YORK_BOX_SQL_PREDICATE
from stationflow.plans.observations import TYPED_OBSERVATIONS_CTES, with_typed_station_id

# Shared CTEs: enriched and unmatched typed readings.
ENRICHED_CTES = (
    LINE_STATUS_CTES
    + ","
    + TYPED_OBSERVATIONS_CTES
    + """,
enriched AS (
    SELECT t.station_id, t.year, t.month, t.day, t.mean_temp, s.name, s.lat, s.lon
    FROM typed t JOIN station_lookup s ON t.station_id = s.station_id
),
unmatched AS (
    SELECT t.* FROM typed t ANTI JOIN station_lookup s ON t.station_id = s.station_id
),
in_box AS (
    SELECT * FROM enriched WHERE """
    + NEW_YORK_BOX_SQL_PREDICATE
    + """
),
keyed AS (
    SELECT *, printf('%+09.4f|%+09.4f|%04d-%02d-%02d',
                     CAST(lat AS DOUBLE), CAST(lon AS DOUBLE), year, month, day) AS row_key
    FROM enriched
)
"""
)

ENRICH_OBSERVATIONS_SQL = "WITH " + ENRICHED_CTES + "SELECT * FROM enriched"
UNMATCHED_OBSERVATIONS_SQL = "WITH " + ENRICHED_CTES + "SELECT * FROM unmatched"
COUNT_UNMATCHED_OBSERVATIONS_SQL = "WITH " + ENRICHED_CTES + "SELECT count(*) AS unknown_stations FROM unmatched"
DISTINCT_UNKNOWN_STATIONS_SQL = (
    "WITH " + ENRICHED_CTES + "SELECT count(DISTINCT station_id) AS stations FROM unmatched"
)
UNKNOWN_STATION_SUMMARY_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT station_id, count(*) AS observations, min(year) AS first_year, max(year) AS last_year
FROM unmatched GROUP BY station_id
"""
)
SILENT_STATIONS_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT DISTINCT station_id FROM stations
WHERE station_id NOT IN (SELECT station_id FROM typed)
"""
)
OBSERVATION_RECONCILIATION_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT (SELECT count(*) FROM daily_weather) AS input_rows,
       (SELECT count(*) FROM obs_checked WHERE reason IS NOT NULL) AS invalid_rows,
       (SELECT count(*) FROM enriched) AS enriched_rows,
       (SELECT count(*) FROM unmatched) AS unmatched_rows
"""
)
FILTER_NEW_YORK_BOX_SQL = "WITH " + ENRICHED_CTES + "SELECT * FROM in_box"
NEW_YORK_TEMPERATURE_EXTREMES_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT CAST(min(mean_temp) AS DOUBLE) AS min_temp, CAST(max(mean_temp) AS DOUBLE) AS max_temp FROM in_box
"""
)
BOX_TEMPERATURE_EXTREMES_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT count(*) AS observations,
       CAST(min(mean_temp) AS DOUBLE) AS min_temp, CAST(max(mean_temp) AS DOUBLE) AS max_temp
FROM in_box
"""
)
BOX_EXTREMES_BY_YEAR_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT year, count(*) AS observations,
       CAST(min(mean_temp) AS DOUBLE) AS min_temp, CAST(max(mean_temp) AS DOUBLE) AS max_temp
FROM in_box GROUP BY year
"""
)
EXTREMES_WITNESSES_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT 'min' AS extreme, station_id, name, year, month, day, mean_temp
FROM in_box WHERE mean_temp = (SELECT min(mean_temp) FROM in_box)
UNION ALL
SELECT 'max' AS extreme, station_id, name, year, month, day, mean_temp
FROM in_box WHERE mean_temp = (SELECT max(mean_temp) FROM in_box)
"""
)
OBSERVATION_ROW_KEYS_SQL = "WITH " + ENRICHED_CTES + "SELECT * FROM keyed"
ROW_KEY_COLLISIONS_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT row_key, count(*) AS observations, count(DISTINCT station_id) AS stations,
       count(DISTINCT mean_temp) AS temps
FROM keyed GROUP BY row_key HAVING count(*) >= 2
"""
)
OBSERVATION_CELLS_SQL = (
    "WITH " + ENRICHED_CTES + """,
one_per_key AS (
    SELECT row_key, name, mean_temp FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY name DESC, mean_temp DESC) AS rn
        FROM keyed)
    WHERE rn = 1
)
SELECT row_key, 'location' AS family, 'Station Name' AS qualifier, name AS value,
       CAST(1767225600000 AS BIGINT) AS ts FROM one_per_key
UNION ALL
SELECT row_key, 'weather', 'mean_temp', CAST(mean_temp AS VARCHAR),
       CAST(1767225600000 AS BIGINT) FROM one_per_key
"""
)
OBSERVATION_LABELS_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT *,
    printf('%s: %+09.4f|%+09.4f', name, CAST(lat AS DOUBLE), CAST(lon AS DOUBLE)) AS station_label,
    printf('%04d-%02d-%02d: %.2f @ %s: %+09.4f|%+09.4f', year, month, day, CAST(mean_temp AS DOUBLE),
           name, CAST(lat AS DOUBLE), CAST(lon AS DOUBLE)) AS label
FROM enriched
"""
)
BOX_STATION_SUMMARY_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT station_id, max(name) AS name, count(*) AS observations,
       min(CAST(mean_temp AS DOUBLE)) AS min_temp, max(CAST(mean_temp AS DOUBLE)) AS max_temp,
       avg(CAST(mean_temp AS DOUBLE)) AS avg_temp, min(year) AS first_year, max(year) AS last_year
FROM in_box GROUP BY station_id
"""
)
BOX_MONTHLY_TEMPERATURES_SQL = (
    "WITH " + ENRICHED_CTES + """
SELECT year, month, count(*) AS observations, avg(CAST(mean_temp AS DOUBLE)) AS avg_temp
FROM in_box WHERE month BETWEEN 1 AND 12 GROUP BY year, month
"""
)


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with their station's name and coordinates."""
    return tables.enriched(spark, tables_dir)


def unmatched_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings whose station the catalog does not resolve."""
    return tables.unmatched(spark, tables_dir)


def count_unmatched_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unmatched readings (the job's unknown-station metric)."""
    return ops.count_unmatched(tables.unmatched(spark, tables_dir))


def distinct_unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct unmatched station ids."""
    return ops.distinct_unknown_stations(tables.unmatched(spark, tables_dir))


def approx_distinct_unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct unmatched station ids."""
    return ops.approx_distinct_unknown_stations(tables.unmatched(spark, tables_dir))


def unknown_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unmatched id: reading count and year span."""
    return ops.unknown_station_summary(tables.unmatched(spark, tables_dir))


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids without any typed reading."""
    return ops.silent_stations(tables.lookup(spark, tables_dir), tables.typed_observations(spark, tables_dir))


def observation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings accounted for as invalid, enriched or unmatched, in one pass."""
    raw = with_typed_station_id(spark.read.parquet(tables.table_path(tables_dir, tables.DAILY_WEATHER)))
    return ops.observation_reconciliation(
        raw, tables.lookup(spark, tables_dir), size_bound=tables.lookup_bound(spark, tables_dir)
    )


def filter_new_york_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings strictly inside the default New York box."""
    return tables.enriched_in_box(spark, tables_dir)


def new_york_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest daily mean temperature inside the New York box."""
    return geo.temperature_extremes(tables.enriched_in_box(spark, tables_dir))


def box_temperature_extremes(
    spark: SparkSession,
    tables_dir: str,
    lat: float = geo.NEW_YORK_LAT,
    lon: float = geo.NEW_YORK_LON,
    half_width: float = geo.DEFAULT_HALF_WIDTH,
) -> DataFrame:
    """Row count and extremes inside any square box."""
    return geo.box_temperature_extremes(tables.enriched_in_box(spark, tables_dir, lat=lat, lon=lon, half_width=half_width))


def box_extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: count and extremes inside the New York box."""
    return geo.extremes_by_year(tables.enriched_in_box(spark, tables_dir))


def extremes_witnesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading inside the box attaining the least or greatest mean temperature."""
    return geo.extremes_witnesses(tables.enriched_in_box(spark, tables_dir))


def approx_box_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of mean temperature inside the box."""
    return geo.temperature_quantiles(tables.enriched_in_box(spark, tables_dir))


def observation_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings with their cell-table row key."""
    return cell_ops.with_row_key(tables.enriched(spark, tables_dir, place=True)).drop(PLACE_COLUMN)


def row_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys shared by several enriched readings."""
    return cell_ops.row_key_collisions(cell_ops.with_row_key(tables.enriched(spark, tables_dir, place=True)))


def approx_distinct_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct row keys a run writes."""
    return cell_ops.approx_distinct_row_keys(cell_ops.with_row_key(tables.enriched(spark, tables_dir, place=True)))


def observation_cells(spark: SparkSession, tables_dir: str, ts: int = tables.DEFAULT_RUN_TS) -> DataFrame:
    """Two cells per distinct row key, stamped with the run time ``ts``."""
    return cell_ops.to_cells(cell_ops.with_row_key(tables.enriched(spark, tables_dir, place=True)), ts)


def observation_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings with station and observation labels."""
    return with_labels(tables.enriched(spark, tables_dir, place=True)).drop(PLACE_COLUMN)


def box_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station inside the New York box: readings, extremes, mean and years covered.

    Says which stations the box extremes come from and how much each
    contributes, since one busy station can dominate the box.
    """
    return geo.station_summary(tables.enriched_in_box(spark, tables_dir))


def box_monthly_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of mean daily temperature inside the New York box."""
    return geo.monthly_temperatures(tables.enriched_in_box(spark, tables_dir))
