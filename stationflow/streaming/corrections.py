"""Daily readings kept up to date from a feed of new, late and corrected reports.

The feed arrives as files. Each run takes up the files it has not seen and
merges the last report of every station-day in them with the current
station-days. The report that counts is the last one of all, so the order in which
portions arrive does not matter and a portion taken up twice changes nothing.

Monthly figures come from the same feed: each hour's reports that change a
station-day add a revision of its month, and earlier revisions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators.joins import lookup_join
from stationflow.operators.observations import invalid_reason, type_observations
from stationflow.operators.series import finite
from stationflow.sources.sinks import replace_table
from stationflow.streaming.pipelines import read_state, start, write_batch

STATION_DAY = ("station_id", "wban_number", "year", "month", "day")
STATION_MONTH = STATION_DAY[:-1]
NEWEST = 2**62  # above every batch number


def last_reports(reports: DataFrame) -> DataFrame:
    """The report with the greatest ``(received_at, report_id)`` of each station-day, in the columns of ``STATION_DAYS``."""
    last = F.max(F.struct("received_at", "report_id", "mean_temp")).alias("last")
    return reports.groupBy(*STATION_DAY).agg(last).select(*STATION_DAY, "last.*").select(*schemas.STATION_DAYS.fieldNames())


def take_up_reports(
    feed: DataFrame, station_days_table: str, rejected_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Take up arriving reports; those that cannot be typed go to a side table and never replace a valid one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.withColumn("reason", invalid_reason()).where("reason is not null")
        write_batch(rejected, rejected_table, batch_id, schemas.REJECTED_REPORTS)
        typed = type_observations(batch, on_error="drop", keep=["wban_number", "received_at", "report_id"])
        known = read_state(feed.sparkSession, station_days_table, int(batch_id) - 1, schemas.STATION_DAYS)
        write_batch(last_reports(known.unionByName(last_reports(typed))), station_days_table, batch_id, schemas.STATION_DAYS)

    return start(feed, checkpoint, handle, available_now)


def publish_station_days(
    spark: SparkSession, station_days_table: str, stations: DataFrame, current_table: str, unmatched_table: str, **join_options
) -> None:
    """Replace the table of current station-days with station details, and the side table of those without a station."""
    current = read_state(spark, station_days_table, NEWEST, schemas.STATION_DAYS).drop("received_at")
    replace_table(lookup_join(current, stations, "station_id", **join_options), current_table)
    replace_table(lookup_join(current, stations.select("station_id"), "station_id", "left_anti", **join_options), unmatched_table)


def month_revisions(known: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly figures after each hour whose ``reports`` changed a station-day of the month.

    ``known`` holds the station-days as they stood before. Of a
    station-day's reports in one hour the one with the greatest id counts; a resend of the value
    that already stands changes nothing. Each change moves the month's running
    count and sums, so no hour goes through the whole month again. Values that are not finite are
    counted apart, since a sum could never get rid of them.
    """
    hourly = reports.groupBy(*STATION_DAY, "received_at").agg(F.max(F.struct("report_id", "mean_temp")).alias("last"))
    stood = known.join(reports.select(*STATION_MONTH).distinct(), list(STATION_MONTH), "left_semi")
    values = hourly.select(*STATION_DAY, "received_at", F.col("last.mean_temp").cast("double").alias("value")).unionByName(
        stood.select(*STATION_DAY, F.lit(None).cast("bigint").alias("received_at"), F.col("mean_temp").cast("double").alias("value"))
    )
    before = F.lag("value").over(Window.partitionBy(*STATION_DAY).orderBy(F.asc_nulls_first("received_at")))
    changes = values.withColumn("before", before).where(~F.col("value").eqNullSafe(F.col("before")))
    infinity = F.lit(float("inf"))
    parts = {
        "days": lambda v: v.isNotNull().cast("int"),
        "total": lambda v: F.when(finite(v), v).otherwise(0.0),
        "nans": lambda v: F.isnan(v).cast("int"),
        "highs": lambda v: (v == infinity).cast("int"),
        "lows": lambda v: (v == -infinity).cast("int"),
    }
    moved = (F.sum(part(F.col("value")) - F.coalesce(part(F.col("before")), F.lit(0))).alias(name) for name, part in parts.items())
    so_far = Window.partitionBy(*STATION_MONTH).orderBy(F.asc_nulls_first("received_at")).rowsBetween(Window.unboundedPreceding, 0)
    mean = (
        F.when((F.col("nans") > 0) | ((F.col("highs") > 0) & (F.col("lows") > 0)), F.lit(float("nan")))
        .when(F.col("highs") > 0, infinity)
        .when(F.col("lows") > 0, -infinity)
        .otherwise(F.col("total") / F.col("days"))
    )
    return (
        changes.groupBy(*STATION_MONTH, "received_at")
        .agg(*moved)
        .withColumns({name: F.sum(name).over(so_far) for name in parts})
        .where("received_at is not null")
        .select(*STATION_MONTH, "received_at", F.col("days").cast("bigint").alias("days"), mean.alias("mean_temp"))
    )


def revise_months(feed: DataFrame, revisions_table: str, station_days_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a revision of each month that arriving reports change.

    Deliveries must hold whole hours, in order: reports from an hour that is not later
    than all hours taken up before are repeats and change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = read_state(feed.sparkSession, station_days_table, int(batch_id) - 1, schemas.STATION_DAYS)
        taken_up = known.agg(F.max("received_at")).first()[0]
        typed = type_observations(batch, on_error="drop", keep=["wban_number", "received_at", "report_id"])
        new = typed if taken_up is None else typed.where(F.col("received_at") > taken_up)
        write_batch(month_revisions(known, new), revisions_table, batch_id, schemas.MONTH_REVISIONS)
        write_batch(last_reports(known.unionByName(last_reports(new))), station_days_table, batch_id, schemas.STATION_DAYS)

    return start(feed, checkpoint, handle, available_now)
