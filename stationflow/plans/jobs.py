"""Write-side jobs: catalog ingest, observation quarantine, report load, cell upsert and compaction.

These are the production steps of the daily job. Each writes complete
tables to the paths it is given and returns what it wrote, read back, so
later steps start from stored data rather than from a long lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import cells as cell_ops
from stationflow.operators.enrichment import station_lookup, with_place
from stationflow.operators.geo import box_bounds
from stationflow.operators.joins import lookup_join
from stationflow.operators.observations import observation_validation, type_observations
from stationflow.operators.report import fan_out, to_report
from stationflow.operators.stations import parse_stations, rejected_station_lines
from stationflow.plans import tables
from stationflow.plans.catalog import LINE_STATUS_CTES
from stationflow.plans.enrichment import ENRICHED_CTES
from stationflow.sources import cell_store, paths
from stationflow.sources.catalog import scan_station_lines
from stationflow.sources.observations import scan_observations
from stationflow.sources.sinks import load_report, read_table, replace_table


class InvalidObservations(ValueError):
    """Raised in ``fail`` mode when any reading cannot be typed."""


@dataclass(frozen=True)
class JobPaths:
    """Where one run of the daily job reads and writes."""

    station_lines: str
    observations: str
    cell_store: str
    report: str
    work: str

    @property
    def stations(self) -> str:
        return f"{self.work}/stations"

    @property
    def rejected_lines(self) -> str:
        return f"{self.work}/rejected_lines"

    @property
    def quarantine(self) -> str:
        return f"{self.work}/quarantine"


def ingest_station_catalog(
    spark: SparkSession, lines_path: str, stations_path: str, rejected_path: str, fmt: str | None = None
) -> DataFrame:
    """Write the one-record-per-id station table and the rejected lines; return the stations.

    The station table replaces its earlier content. Rejected lines keep the
    line as read and the reason.
    """
    lines = scan_station_lines(spark, lines_path, fmt)
    replace_table(station_lookup(parse_stations(lines)), stations_path, schemas.STATIONS)
    replace_table(rejected_station_lines(lines), rejected_path, schemas.REJECTED_LINES)
    return read_table(spark, stations_path)


def quarantine_observations(
    spark: SparkSession, raw: DataFrame, quarantine_path: str, on_error: str = "fail"
) -> DataFrame:
    """Write untypeable readings to a side table; in ``fail`` mode raise if there are any.

    Returns the typed valid readings. Checking the written side table
    instead of the plan means the job stops before any sink is touched.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    replace_table(observation_validation(raw), quarantine_path, schemas.QUARANTINE)
    if on_error == "fail":
        bad = read_table(spark, quarantine_path).limit(1).count()
        if bad:
            raise InvalidObservations(f"readings that cannot be typed; see {quarantine_path}")
    return type_observations(raw, on_error="drop")


def upsert_cells(spark: SparkSession, store: str, keyed: DataFrame, ts: int) -> DataFrame:
    """Append this run's cells (two per distinct row key) and return the visible view.

    Fails before writing when the store does not exist, or when a compaction
    has closed the time ``ts``. At equal ``ts`` the cells of this run win over
    stored ones.
    """
    cell_store.current_cutoff(spark, store)
    cell_store.append_cells(spark, store, cell_ops.cells_for_store(keyed, ts), ts, range_partitioned=True)
    return cell_ops.current_view(cell_store.read_cell_versions(spark, store))


def compact_cell_store(spark: SparkSession, store: str) -> DataFrame:
    """Rewrite the store's content so that it holds only the newest version of each cell.

    One range shuffle by ``row_key`` serves both the per-cell aggregate and
    the sorted file layout of the next base.
    """
    newest = lambda versions: cell_ops.current_view(versions.repartitionByRange(F.col("row_key")))
    cell_store.compact_cells(spark, store, newest, range_partitioned=True)
    return cell_store.read_cell_versions(spark, store).select(*schemas.CELLS.fieldNames())


def run_weather_job(
    spark: SparkSession, job: JobPaths, ts: int, on_error: str = "fail", lines_format: str | None = None
) -> DataFrame:
    """The whole daily job; returns one row ``unknown_stations, min_temp, max_temp``.

    1. fail at once if the cell table does not exist;
    2. ingest the catalog: station table and rejected lines;
    3. quarantine untypeable readings (and stop in ``fail`` mode);
    4. join typed readings to the stored station table, marking matches;
    5. truncate and load the flat report, observing the three metrics in
       the same pass (an ``Observation`` on the marked rows, so the metrics
       cost no extra scan);
    6. append this run's cells under one ``ts`` with a single range shuffle.

    The marked rows are not cached: at scale they are as large as the
    readings, and recomputing them is a narrow scan and broadcast join.
    Rerunning with the same ``ts`` after a stop leaves both sinks as after
    one full run: the report gets a new version and so does the run's cell
    folder, and readers see only those.
    """
    cell_store.current_cutoff(spark, job.cell_store)
    lookup = ingest_station_catalog(spark, job.station_lines, job.stations, job.rejected_lines, lines_format)
    raw = scan_observations(spark, job.observations)
    typed = quarantine_observations(spark, raw, job.quarantine, on_error)

    marked = lookup_join(typed, with_place(lookup).withColumn("_known", F.lit(True)), "station_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    lat_lo, lat_hi, lon_lo, lon_hi = box_bounds()
    lat, lon = F.col("lat"), F.col("lon")
    in_box = (
        known
        & (lat > F.lit(lat_lo).cast("float"))
        & (lat < F.lit(lat_hi).cast("float"))
        & (lon > F.lit(lon_lo).cast("float"))
        & (lon < F.lit(lon_hi).cast("float"))
    )
    metrics = Observation("weather_job_metrics")
    observed = marked.observe(
        metrics,
        F.count_if(~known).alias("unknown_stations"),
        F.min(F.when(in_box, F.col("mean_temp"))).cast("double").alias("min_temp"),
        F.max(F.when(in_box, F.col("mean_temp"))).cast("double").alias("max_temp"),
    )
    load_report(fan_out(observed.where(known).drop("_known"), ts)["report"], job.report)
    values = metrics.get

    cells = fan_out(marked.where(known).drop("_known"), ts)["cells"]
    cell_store.append_cells(spark, job.cell_store, cells, ts, range_partitioned=True)
    row = (values["unknown_stations"], values["min_temp"], values["max_temp"])
    return spark.createDataFrame([row], schemas.METRICS)


def station_catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the catalog into a fresh folder; return the station table as written."""
    work = paths.new_run_dir(spark, "station-catalog-ingest")
    return ingest_station_catalog(
        spark,
        tables.table_path(tables_dir, tables.STATION_LINES),
        f"{work}/stations",
        f"{work}/rejected_lines",
        fmt="parquet",
    )


def observation_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine untypeable readings into a fresh side table (drop mode); return it."""
    work = paths.new_run_dir(spark, "observation-validation")
    raw = spark.read.parquet(tables.table_path(tables_dir, tables.DAILY_WEATHER))
    quarantine_observations(spark, raw, f"{work}/quarantine", on_error="drop")
    return read_table(spark, f"{work}/quarantine")


def flat_report_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every enriched reading into a fresh flat report table; return the table."""
    report_path = f"{paths.new_run_dir(spark, 'flat-report')}/report"
    load_report(to_report(tables.enriched(spark, tables_dir)), report_path)
    return read_table(spark, report_path)


def report_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station name and year of the flat report: its rows and their mean temperature."""
    report = to_report(tables.enriched(spark, tables_dir))
    return report.groupBy("stationName", "year").agg(F.count(F.lit(1)).alias("observations"), F.avg("meanTemp").alias("meanTemp"))


# Expected-result SQL of the jobs' returned tables (DuckDB, views named after the tables).
STATION_CATALOG_INGEST_SQL = "WITH " + LINE_STATUS_CTES + "SELECT * FROM station_lookup"

FLAT_REPORT_LOAD_SQL = (
    "WITH "
    + ENRICHED_CTES
    + """
SELECT name AS stationName, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
       CAST(day AS BIGINT) AS day, CAST(CAST(mean_temp AS VARCHAR) AS DOUBLE) AS meanTemp
FROM enriched
"""
)

REPORT_BY_STATION_YEAR_SQL = (
    "SELECT stationName, year, count(*) AS observations, avg(meanTemp) AS meanTemp FROM ("
    + FLAT_REPORT_LOAD_SQL
    + ") GROUP BY stationName, year"
)
