"""Queries over station series, from single readings to monthly figures, with their expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import record_periods, series
from stationflow.operators.history import newest_stations
from stationflow.operators.nearest import nearest_stations as nearest_of
from stationflow.operators.observations import invalid_reason, type_observations
from stationflow.operators.stations import station_coordinate_anomalies
from stationflow.plans import tables
from stationflow.plans.deliveries import HISTORY_CTES
from stationflow.plans.observations import CALENDAR_DATE_SQL_PREDICATE, TYPED_OBSERVATIONS_CTES
from stationflow.sources import paths
from stationflow.sources.sinks import read_table, replace_table
from stationflow.streaming import alarms, corrections
from stationflow.streaming.pipelines import read_batches

READINGS_BY_RECORD_PERIOD_SQL = (
    "WITH " + HISTORY_CTES + "," + TYPED_OBSERVATIONS_CTES + """,
texts AS (
    SELECT *, substr(f[2], 2, greatest(length(f[2]) - 2, 0)) AS wban, substr(f[10], 2, greatest(length(f[10]) - 2, 0)) AS first_day,
           substr(f[11], 2, greatest(length(f[11]) - 2, 0)) AS last_day
    FROM line_status WHERE status = 'ok' AND delivery = (SELECT max(delivery) FROM catalog_deliveries)
),
records AS (
    SELECT id_text, TRY_CAST(wban AS BIGINT) AS wban_number, CAST(first_day AS BIGINT) AS first_day, CAST(last_day AS BIGINT) AS last_day,
           line_number, name_text, CAST(lat_text AS FLOAT) AS lat, CAST(lon_text AS FLOAT) AS lon
    FROM texts WHERE regexp_full_match(wban, '[0-9]+') AND regexp_full_match(first_day, '[0-9]{8}') AND regexp_full_match(last_day, '[0-9]{8}')
),
readings AS (SELECT *, row_number() OVER () AS reading FROM obs_checked WHERE reason IS NULL),
fitting AS (
    SELECT r.*, name_text, lat, lon, row_number() OVER (PARTITION BY reading ORDER BY line_number DESC) AS place
    FROM readings r JOIN records c ON c.id_text = printf('%06d', r.station_number) AND c.wban_number = r.wban_number
     AND r.year * 10000 + r.month * 100 + r.day BETWEEN first_day AND last_day
)
SELECT printf('%06d', station_number) AS station_id, wban_number, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(day AS INTEGER) AS day, CAST(mean_temp AS FLOAT) AS mean_temp, name_text AS name, lat, lon
FROM fitting WHERE place = 1
"""
)

READING_QUALITY_CONTROL_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + f""",
plain AS (
    SELECT * EXCLUDE (reason), CASE
        WHEN NOT isfinite(mean_temp) THEN 'not_finite'
        WHEN NOT {CALENDAR_DATE_SQL_PREDICATE} THEN 'impossible_date'
        WHEN isfinite(min_temperature) AND min_temperature <> 9999.9 AND mean_temp < min_temperature THEN 'outside_extremes'
        WHEN isfinite(max_temperature) AND max_temperature <> 9999.9 AND mean_temp > max_temperature THEN 'outside_extremes' END AS reason
    FROM obs_checked WHERE reason IS NULL
),
middle AS (
    SELECT station_number, wban_number, month, median(mean_temp) AS middle FROM plain WHERE reason IS NULL GROUP BY ALL HAVING count(*) >= 10
),
spread AS (
    SELECT station_number, wban_number, month, middle, median(abs(mean_temp - middle)) AS spread
    FROM plain JOIN middle USING (station_number, wban_number, month) WHERE reason IS NULL GROUP BY ALL
)
SELECT station_number, wban_number, year, month, day, mean_temp, min_temperature, max_temperature, coalesce(reason, 'unusual') AS reason
FROM plain LEFT JOIN spread USING (station_number, wban_number, month)
WHERE reason IS NOT NULL OR abs(mean_temp - middle) - 5 * spread > 0.001
"""
)

TEMPERATURE_STEP_CHANGES_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + """,
readings AS (SELECT station_id, year, month, CAST(mean_temp AS DOUBLE) AS temp FROM typed WHERE isfinite(mean_temp)),
normals AS (SELECT station_id, month, avg(temp) AS normal FROM readings GROUP BY ALL),
months AS (
    SELECT station_id, year, month, avg(temp - normal) AS x FROM readings JOIN normals USING (station_id, month) GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY year, month) AS n FROM months),
splits AS (
    SELECT a.station_id, a.year, a.month, a.n, count(*) AS months, avg(b.x) FILTER (b.n < a.n) AS before_temp, avg(b.x) FILTER (b.n >= a.n) AS after_temp,
           var_pop(b.x) * count(*) AS base,
           var_pop(b.x) FILTER (b.n < a.n) * (a.n - 1) + var_pop(b.x) FILTER (b.n >= a.n) * (count(*) - a.n + 1) AS error
    FROM numbered a JOIN numbered b USING (station_id)
    GROUP BY a.station_id, a.year, a.month, a.n HAVING a.n > 12 AND count(*) - a.n + 1 >= 12
),
best AS (SELECT *, min(error) OVER (PARTITION BY station_id) AS least FROM splits WHERE base > 0.000001)
SELECT station_id, months, year, month, before_temp, after_temp, 1 - error / base AS explained
FROM best WHERE error <= least + base / 1000000 QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n) = 1
"""
)

SILENT_STATION_ALARMS_SQL = f"""
WITH times AS (SELECT DISTINCT station_number, wban_number, received_at FROM reading_feed WHERE station_number IS NOT NULL),
gaps AS (SELECT *, lead(received_at) OVER (PARTITION BY station_number, wban_number ORDER BY received_at) AS next FROM times)
SELECT station_number, wban_number, received_at AS silent_since, received_at + {alarms.LIMIT_MS} AS alarm_at FROM gaps
WHERE (next IS NULL OR next > received_at + {alarms.LIMIT_MS})
  AND (SELECT max(received_at) FROM reading_feed) > received_at + {alarms.LIMIT_MS}
"""

_SINE_SQUARED = "pow(sin(radians(CAST({0} AS DOUBLE) - CAST({1} AS DOUBLE)) / 2), 2)"
MISSING_TEMPERATURE_ESTIMATES_SQL = (
    "WITH " + HISTORY_CTES + "," + TYPED_OBSERVATIONS_CTES + f""",
places AS (SELECT * FROM newest WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
readings AS (
    SELECT station_id, lat, lon, year, month, day, CAST(mean_temp AS DOUBLE) AS temp FROM typed JOIN places USING (station_id) WHERE isfinite(mean_temp)
),
days AS (SELECT station_id, lat, lon, year, month, day, avg(temp) AS temp FROM readings GROUP BY ALL),
normals AS (SELECT station_id, month, avg(temp) AS normal FROM readings GROUP BY ALL),
holes AS (
    SELECT DISTINCT printf('%06d', station_number) AS station_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day
    FROM obs_checked WHERE reason = 'mean_temp'
),
near AS (
    SELECT h.*, hn.normal, d.temp - dn.normal AS departure, row_number() OVER (
        PARTITION BY h.station_id, h.year, h.month, h.day
        ORDER BY {_SINE_SQUARED.format("d.lat", "p.lat")} + cos(radians(CAST(p.lat AS DOUBLE))) * cos(radians(CAST(d.lat AS DOUBLE))) * {_SINE_SQUARED.format("d.lon", "p.lon")}, d.station_id) AS place
    FROM holes h JOIN places p USING (station_id) JOIN normals hn ON hn.station_id = h.station_id AND hn.month = h.month
    JOIN days d ON d.year = h.year AND d.month = h.month AND d.day = h.day AND d.station_id <> h.station_id
    JOIN normals dn ON dn.station_id = d.station_id AND dn.month = d.month
    WHERE NOT EXISTS (SELECT * FROM days o WHERE o.station_id = h.station_id AND o.year = h.year AND o.month = h.month AND o.day = h.day)
)
SELECT station_id, year, month, day, count(*) AS neighbours, any_value(normal) + avg(departure) AS estimated_temp
FROM near WHERE place <= 5 GROUP BY station_id, year, month, day
"""
)

NEAREST_STATIONS_SQL = (
    "WITH " + HISTORY_CTES + f""",
places AS (SELECT * FROM newest WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id, round(6371 * 2 * asin(sqrt(least(1, {_SINE_SQUARED.format("b.lat", "a.lat")}
           + cos(radians(CAST(a.lat AS DOUBLE))) * cos(radians(CAST(b.lat AS DOUBLE))) * {_SINE_SQUARED.format("b.lon", "a.lon")}))), 3) AS distance_km
    FROM places a JOIN places b ON a.station_id <> b.station_id
)
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) AS place, neighbour_id, distance_km
FROM pairs QUALIFY place <= 5
"""
)

STATION_OUTAGES_SQL = (
    "WITH " + TYPED_OBSERVATIONS_CTES + f""",
days AS (
    SELECT DISTINCT printf('%06d', station_number) AS station_id, wban_number, make_date(year, month, day) AS day
    FROM (SELECT * FROM obs_checked WHERE reason IS NULL AND {CALENDAR_DATE_SQL_PREDICATE})
),
steps AS (SELECT *, lead(day) OVER (PARTITION BY station_id, wban_number ORDER BY day) AS next FROM days)
SELECT station_id, wban_number, day + 1 AS first_day, next - 1 AS last_day, next - day - 1 AS days FROM steps WHERE next - day > 30
"""
)

STATION_MONTH_REVISIONS_SQL = """
WITH reports AS (
    SELECT printf('%06d', station_number) AS station_id, wban_number, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
           received_at, arg_max(CAST(mean_temp AS FLOAT), report_id) AS temp
    FROM reading_feed WHERE station_number IS NOT NULL AND mean_temp IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM reports
    QUALIFY temp IS DISTINCT FROM lag(temp) OVER (PARTITION BY station_id, wban_number, year, month, day ORDER BY received_at)
),
revisions AS (SELECT DISTINCT station_id, wban_number, year, month, received_at FROM changes),
standing AS (
    SELECT r.*, c.day, arg_max(c.temp, c.received_at) AS temp FROM revisions r JOIN changes c
    ON c.station_id = r.station_id AND c.wban_number = r.wban_number AND c.year = r.year AND c.month = r.month AND c.received_at <= r.received_at GROUP BY ALL
)
SELECT station_id, wban_number, year, month, received_at, count(*) AS days, avg(CAST(temp AS DOUBLE)) AS mean_temp
FROM standing GROUP BY station_id, wban_number, year, month, received_at
"""


def load_readings_by_record(spark: SparkSession, observations: DataFrame, lines: DataFrame, table: str, unmatched_table: str) -> DataFrame:
    """Replace the table of readings with their valid record, and the side table of those without one; return the former."""
    judged = record_periods.with_valid_record(observations, lines)
    replace_table(judged.where("record is null").drop("record"), unmatched_table)
    details = (F.col(f"record.{c}").alias(c) for c in ("name", "lat", "lon"))
    replace_table(
        judged.where("record is not null").select("station_id", "wban_number", "year", "month", "day", "mean_temp", *details), table
    )
    return read_table(spark, table)


def readings_by_record_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the catalog record that was valid for its station on its day."""
    work = paths.new_run_dir(spark, "readings-by-record")
    deliveries = tables.deliveries(spark, tables_dir)
    newest = deliveries.where(F.col("delivery") == deliveries.agg(F.max("delivery")).scalar()).drop("delivery")
    typed = type_observations(tables.raw_observations(spark, tables_dir), on_error="drop", keep=["wban_number"])
    return load_readings_by_record(spark, typed, newest, f"{work}/readings", f"{work}/unmatched")


def load_checked_readings(spark: SparkSession, raw: DataFrame, clean_table: str, suspect_table: str) -> DataFrame:
    """Replace the clean table and the table of suspect readings with their reason; return the latter."""
    judged = series.with_suspicion(raw.where(invalid_reason().isNull()))
    replace_table(judged.where("reason is null").drop("reason"), clean_table)
    replace_table(judged.where("reason is not null"), suspect_table)
    return read_table(spark, suspect_table)


def reading_quality_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect readings with what is wrong with them; the others go to a clean table."""
    work = paths.new_run_dir(spark, "reading-quality")
    return load_checked_readings(spark, tables.raw_observations(spark, tables_dir), f"{work}/clean", f"{work}/suspect").select(
        "station_number", "wban_number", "year", "month", "day", "mean_temp", "min_temperature", "max_temperature", "reason"
    )


def temperature_step_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station's temperature level shifted most lastingly."""
    return series.step_changes(tables.typed_observations(spark, tables_dir))


def _placed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the newest delivery whose coordinates are possible and no placeholder."""
    stations = newest_stations(tables.deliveries(spark, tables_dir))
    return stations.join(station_coordinate_anomalies(stations).select("station_id"), "station_id", "left_anti")


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The nearest other stations of each station, to choose references for its series."""
    return nearest_of(_placed_stations(spark, tables_dir), k)


def station_outages(spark: SparkSession, tables_dir: str, least_days: int = 30) -> DataFrame:
    """Times of a month or more in which a station reported nothing, although it did before and after."""
    typed = type_observations(tables.raw_observations(spark, tables_dir), on_error="drop", keep=["wban_number"])
    return series.outages(typed, least_days)


def missing_temperature_estimates(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Estimates for station-days without a mean temperature, from the nearest stations."""
    raw = tables.raw_observations(spark, tables_dir)
    missing = raw.where(invalid_reason() == "mean_temp").withColumn("mean_temp", F.lit(0.0))
    placed = _placed_stations(spark, tables_dir)
    return series.missing_estimates(type_observations(raw, on_error="drop"), type_observations(missing), placed, k)


def station_month_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the monthly station temperatures, from the whole reports feed."""
    work = paths.new_run_dir(spark, "month-revisions")
    feed = spark.readStream.schema(schemas.READING_FEED).parquet(tables.stream_path(tables_dir, tables.READING_FEED))
    corrections.revise_months(feed, f"{work}/revisions", f"{work}/station_days", f"{work}/checkpoint").awaitTermination()
    return read_batches(spark, f"{work}/revisions", schemas.MONTH_REVISIONS)


def silent_station_alarm_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms for stations that stopped reporting, after the whole feed has passed through the stream."""
    work = paths.new_run_dir(spark, "silent-stations")
    feed = spark.readStream.schema(schemas.READING_FEED).parquet(tables.stream_path(tables_dir, tables.READING_FEED))
    alarms.silent_station_alarms(feed, f"{work}/alarms", f"{work}/spells", f"{work}/checkpoint").awaitTermination()
    return alarms.current_alarms(spark, f"{work}/alarms")
