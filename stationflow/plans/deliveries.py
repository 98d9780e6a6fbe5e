"""Queries over kept catalog deliveries, the reports feed and the folder listing, with their expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.operators import cells, climate, history, retention
from stationflow.plans import tables
from stationflow.plans.catalog import LINE_STATUS_CTES
from stationflow.plans.cells import CURRENT_VIEW_CTES
from stationflow.plans.observations import TYPED_OBSERVATIONS_CTES
from stationflow.sources import paths
from stationflow.sources.sinks import read_table
from stationflow.streaming import corrections
from stationflow.streaming.pipelines import batch_folders, read_batches, write_batch

# Shared CTEs: accepted lines of every delivery, and the stations of the newest one.
HISTORY_CTES = (
    "station_lines AS (SELECT * FROM catalog_deliveries),"
    + LINE_STATUS_CTES
    + """,
history AS (
    SELECT delivery, line_number, id_text AS station_id, name_text AS name,
           CAST(lat_text AS FLOAT) AS lat, CAST(lon_text AS FLOAT) AS lon,
           line_number = max(line_number) OVER (PARTITION BY delivery, id_text) AS chosen
    FROM line_status WHERE status = 'ok'
),
newest AS (
    SELECT station_id, name, lat, lon FROM history
    WHERE chosen AND delivery = (SELECT max(delivery) FROM catalog_deliveries)
),
on_grid AS (
    SELECT station_id, CAST(floor(lat) AS BIGINT) AS grid_lat, CAST(floor(lon) AS BIGINT) AS grid_lon
    FROM newest WHERE isfinite(lat) AND isfinite(lon)
)
"""
)

STATION_TABLE_HISTORY_SQL = "WITH " + HISTORY_CTES + "SELECT * FROM history"

CATALOG_DELIVERY_IMPACT_SQL = (
    "WITH " + HISTORY_CTES + "," + TYPED_OBSERVATIONS_CTES + """,
steps AS (
    SELECT * FROM (SELECT delivery, lag(delivery) OVER (ORDER BY delivery) AS earlier
                   FROM (SELECT DISTINCT delivery FROM catalog_deliveries))
    WHERE earlier IS NOT NULL
),
ids AS (SELECT delivery, earlier, station_id FROM steps, (SELECT DISTINCT station_id FROM history)),
compared AS (
    SELECT ids.delivery, ids.station_id,
        CASE WHEN o.station_id IS NULL AND n.station_id IS NULL THEN NULL
             WHEN o.station_id IS NULL THEN 'added'
             WHEN n.station_id IS NULL THEN 'dropped'
             WHEN o.lat <> n.lat OR o.lon <> n.lon THEN 'moved'
             WHEN o.name <> n.name THEN 'renamed' END AS change
    FROM ids
    LEFT JOIN history o ON o.chosen AND o.delivery = ids.earlier AND o.station_id = ids.station_id
    LEFT JOIN history n ON n.chosen AND n.delivery = ids.delivery AND n.station_id = ids.station_id
)
SELECT delivery, station_id, change,
       (SELECT count(*) FROM typed WHERE typed.station_id = compared.station_id) AS observations
FROM compared WHERE change IS NOT NULL
"""
)

STATION_NEIGHBOUR_CHECK_SQL = (
    "WITH " + HISTORY_CTES + "," + TYPED_OBSERVATIONS_CTES + """,
days AS (
    SELECT station_id, grid_lat, grid_lon, year, month, day, avg(CAST(mean_temp AS DOUBLE)) AS temp
    FROM typed JOIN on_grid USING (station_id) GROUP BY ALL
),
beside AS (
    SELECT a.station_id, a.year, a.month, a.day, any_value(a.temp) AS own, avg(b.temp) AS others
    FROM days a JOIN days b USING (grid_lat, grid_lon, year, month, day)
    WHERE a.station_id <> b.station_id GROUP BY ALL
)
SELECT station_id, count(*) AS days, avg(own) AS own_temp, avg(others) AS neighbour_temp FROM beside GROUP BY station_id
"""
)

GRID_TEMPERATURE_ANOMALIES_SQL = (
    "WITH " + HISTORY_CTES + "," + TYPED_OBSERVATIONS_CTES + """,
normals AS (SELECT station_id, month, avg(CAST(mean_temp AS DOUBLE)) AS normal FROM typed GROUP BY ALL)
SELECT CAST(grid_lat AS INTEGER) AS grid_lat, CAST(grid_lon AS INTEGER) AS grid_lon, year, month,
       count(*) AS observations, avg(CAST(mean_temp AS DOUBLE)) AS mean_temp, avg(normal) AS normal_temp
FROM typed JOIN on_grid USING (station_id) JOIN normals USING (station_id, month) GROUP BY ALL
"""
)

ORPHANED_CELL_PLACES_SQL = (
    "WITH " + HISTORY_CTES + "," + CURRENT_VIEW_CTES + """
SELECT split_part(row_key, '|', 1) || '|' || split_part(row_key, '|', 2) AS place, count(*) AS cells, max(ts) AS last_ts
FROM current_view WHERE len(string_split(row_key, '|')) >= 3
GROUP BY place
HAVING place NOT IN (SELECT printf('%+09.4f|%+09.4f', CAST(lat AS DOUBLE), CAST(lon AS DOUBLE)) FROM newest)
"""
)

CELL_STORE_RETENTION_SQL = """
WITH committed AS (SELECT * FROM store_folders WHERE kind = 'generation' AND committed_at IS NOT NULL)
SELECT folder_id, store_id, kind, created_at, bytes FROM store_folders f
WHERE (kind = 'generation' AND folder_id < (SELECT max(folder_id) FROM committed c WHERE c.store_id = f.store_id))
   OR (kind = 'run' AND EXISTS (SELECT * FROM committed c WHERE c.store_id = f.store_id AND c.folder_id = f.merged_into))
"""

READING_CORRECTIONS_SQL = (
    "WITH " + HISTORY_CTES + """,
reports AS (
    SELECT printf('%06d', station_number) AS station_id, wban_number, CAST(year AS INTEGER) AS year,
           CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(mean_temp AS FLOAT) AS mean_temp, report_id,
           row_number() OVER (PARTITION BY station_number, wban_number, year, month, day
                              ORDER BY received_at DESC, report_id DESC) AS place
    FROM reading_feed WHERE station_number IS NOT NULL AND mean_temp IS NOT NULL
)
SELECT reports.* EXCLUDE (place), name, lat, lon FROM reports JOIN newest USING (station_id) WHERE place = 1
"""
)


def append_new_deliveries(rows: DataFrame, table: str, schema) -> None:
    """Append the ``rows`` of deliveries that ``table`` does not hold yet, as one batch.

    A batch counts once it is committed, so a delivery is in the table once,
    however often it is loaded and wherever an earlier load stopped.
    """
    spark = rows.sparkSession
    held = read_batches(spark, table, schema).select("delivery").distinct()
    write_batch(rows.join(held, "delivery", "left_anti"), table, max(batch_folders(spark, table), default=-1) + 1, schema)


def take_up_deliveries(deliveries: DataFrame, history_table: str, rejected_table: str) -> None:
    """Add new deliveries to the station history, and their unusable lines to a side table."""
    append_new_deliveries(history.station_history(deliveries), history_table, schemas.STATION_HISTORY)
    append_new_deliveries(history.rejected_delivery_lines(deliveries), rejected_table, schemas.REJECTED_DELIVERY_LINES)


def station_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted catalog record with its delivery, from a fresh history table."""
    work = paths.new_run_dir(spark, "station-history")
    take_up_deliveries(tables.deliveries(spark, tables_dir), f"{work}/history", f"{work}/rejected")
    return read_batches(spark, f"{work}/history", schemas.STATION_HISTORY)


def catalog_delivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that each delivery adds, drops, moves or renames, with their readings."""
    return history.delivery_impact(tables.deliveries(spark, tables_dir), tables.typed_observations(spark, tables_dir))


def _newest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.newest_stations(tables.deliveries(spark, tables_dir))


def station_neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean temperature beside that of its neighbours on the same days."""
    return climate.neighbour_check(tables.typed_observations(spark, tables_dir), _newest_stations(spark, tables_dir))


def grid_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature of each grid cell beside what its stations normally report."""
    return climate.grid_anomalies(tables.typed_observations(spark, tables_dir), _newest_stations(spark, tables_dir))


def orphaned_cell_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the cell table where the newest catalog has no station."""
    return cells.orphaned_places(tables.versions(spark, tables_dir), _newest_stations(spark, tables_dir))


def cell_store_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders of the cell tables that an operator may remove."""
    return retention.removable_folders(spark.read.parquet(tables.table_path(tables_dir, tables.STORE_FOLDERS)))


def reading_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take up the whole reports feed and return the current station-days with station details."""
    work = paths.new_run_dir(spark, "reading-corrections")
    feed = spark.readStream.schema(schemas.READING_FEED).parquet(tables.stream_path(tables_dir, tables.READING_FEED))
    corrections.take_up_reports(feed, f"{work}/reports", f"{work}/rejected", f"{work}/checkpoint").awaitTermination()
    corrections.publish_station_days(
        spark, f"{work}/reports", _newest_stations(spark, tables_dir), f"{work}/current", f"{work}/unmatched"
    )
    return read_table(spark, f"{work}/current")
