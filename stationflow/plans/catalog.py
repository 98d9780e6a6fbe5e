"""Station catalog queries over a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each query with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import stations as ops
from stationflow.operators.geo import filter_box
from stationflow.operators.report import with_station_label
from stationflow.plans import tables

# Shared CTEs: the status and parsed fields of each catalog line.
LINE_STATUS_CTES = r"""
line_parts AS (
    SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM station_lines
),
line_fields AS (
    SELECT *, f[1] AS raw_id, f[3] AS raw_name, f[7] AS raw_lat, f[8] AS raw_lon
    FROM line_parts
),
line_texts AS (
    SELECT *,
        CASE WHEN length(raw_id) >= 2 THEN substr(raw_id, 2, length(raw_id) - 2) ELSE '' END AS id_text,
        CASE WHEN length(raw_name) >= 2 THEN substr(raw_name, 2, length(raw_name) - 2) ELSE '' END AS name_text,
        CASE WHEN length(raw_lat) >= 2 THEN substr(raw_lat, 2, length(raw_lat) - 2) ELSE '' END AS lat_text,
        CASE WHEN length(raw_lon) >= 2 THEN substr(raw_lon, 2, length(raw_lon) - 2) ELSE '' END AS lon_text
    FROM line_fields
),
line_status AS (
    SELECT *,
        CASE
            WHEN starts_with(value, '"USAF') THEN 'header'
            WHEN len(f) <> 11 THEN 'bad_arity'
            WHEN length(raw_id) < 2 OR length(raw_name) < 2 THEN 'short_field'
            WHEN raw_lat = '""' OR raw_lon = '""' THEN 'missing_coordinate'
            WHEN NOT regexp_matches(lat_text, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$')
              OR NOT regexp_matches(lon_text, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$')
                THEN 'bad_coordinate'
            ELSE 'ok'
        END AS status
    FROM line_texts
),
stations AS (
    SELECT id_text AS station_id, name_text AS name,
           CAST(lat_text AS FLOAT) AS lat, CAST(lon_text AS FLOAT) AS lon
    FROM line_status WHERE status = 'ok'
),
station_lookup AS (
    SELECT station_id, name, lat, lon FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id ORDER BY name DESC, lat DESC, lon DESC) AS rn
        FROM stations)
    WHERE rn = 1
)
"""

# Float32 bounds of the default box around central New York.
NEW_YORK_BOX_SQL_PREDICATE = (
    "lat > CAST(39.753875732421875 AS FLOAT) AND lat < CAST(41.753875732421875 AS FLOAT) "
    "AND lon > CAST(-74.97877502441406 AS FLOAT) AND lon < CAST(-72.97877502441406 AS FLOAT)"
)

SCAN_STATION_LINES_SQL = "SELECT value FROM station_lines"

PARSE_STATIONS_SQL = "WITH " + LINE_STATUS_CTES + "SELECT station_id, name, lat, lon FROM stations"

REJECTED_STATION_LINES_SQL = (
    "WITH " + LINE_STATUS_CTES + "SELECT value, status AS reason FROM line_status "
    "WHERE status NOT IN ('ok', 'header')"
)

LINE_STATUS_COUNTS_SQL = (
    "WITH " + LINE_STATUS_CTES + "SELECT status, count(*) AS lines FROM line_status GROUP BY status"
)

DUPLICATE_STATION_IDS_SQL = (
    "WITH " + LINE_STATUS_CTES + """
SELECT station_id, count(*) AS lines,
       count(DISTINCT (name, lat, lon)) AS records
FROM stations GROUP BY station_id HAVING count(*) >= 2
"""
)

STATION_COORDINATE_ANOMALIES_SQL = (
    "WITH " + LINE_STATUS_CTES + """
SELECT * FROM (
    SELECT station_id, name, lat, lon,
        CASE
            WHEN isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon)
              OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
            WHEN lat = 0 AND lon = 0 THEN 'zero_placeholder'
        END AS issue
    FROM stations)
WHERE issue IS NOT NULL
"""
)

STATIONS_IN_NEW_YORK_BOX_SQL = (
    "WITH " + LINE_STATUS_CTES + "SELECT DISTINCT station_id, name, lat, lon FROM stations WHERE "
    + NEW_YORK_BOX_SQL_PREDICATE
)

STATION_LABELS_SQL = (
    "WITH " + LINE_STATUS_CTES + """
SELECT station_id, name, lat, lon,
       printf('%s: %+09.4f|%+09.4f', name, CAST(lat AS DOUBLE), CAST(lon AS DOUBLE)) AS station_label
FROM (SELECT DISTINCT station_id, name, lat, lon FROM stations)
"""
)


def scan_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as one row per raw line, unchanged."""
    return tables.lines(spark, tables_dir)


def parse_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station records of all ok lines, repeats kept."""
    return ops.parse_stations(tables.lines(spark, tables_dir))


def rejected_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable catalog lines with their reason."""
    return ops.rejected_station_lines(tables.lines(spark, tables_dir))


def line_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per parse status."""
    return ops.line_status_counts(tables.lines(spark, tables_dir))


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids given by several ok lines, with the number of distinct records."""
    return ops.duplicate_station_ids(ops.parse_stations(tables.lines(spark, tables_dir)))


def station_coordinate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with impossible or placeholder coordinates."""
    return ops.station_coordinate_anomalies(ops.parse_stations(tables.lines(spark, tables_dir)))


def stations_in_new_york_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog records strictly within one degree of central New York."""
    return ops.distinct_records(filter_box(ops.parse_stations(tables.lines(spark, tables_dir))))


def station_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable label of each distinct catalog record."""
    return with_station_label(ops.distinct_records(ops.parse_stations(tables.lines(spark, tables_dir))))
