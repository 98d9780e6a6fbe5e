"""Temperatures on a one-degree grid: stations against their neighbours, and months against what is normal.

Both reports first reduce the readings to one row per station and period,
partially in each task, so that a busy station costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.joins import lookup_join

GRID = ("grid_lat", "grid_lon")
_DATE = ("year", "month", "day")


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def on_grid(stations: DataFrame) -> DataFrame:
    """``(station_id, grid_lat, grid_lon)`` of the stations whose coordinates are finite numbers."""
    placed = stations.where(_finite(F.col("lat")) & _finite(F.col("lon")))
    return placed.select("station_id", F.floor("lat").alias("grid_lat"), F.floor("lon").alias("grid_lon"))


def neighbour_check(observations: DataFrame, stations: DataFrame, **join_options) -> DataFrame:
    """Per station: days on which a neighbour reported too, and both mean temperatures over those days.

    Neighbours share a grid cell. Stations alone in their cell are left out
    before the readings are joined. Each day's neighbours are summed up in a
    window over one cell and day, which holds one row per station there.
    """
    placed = on_grid(stations)
    shared = placed.groupBy(*GRID).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    days = (
        lookup_join(observations, placed.join(shared, list(GRID), "left_semi"), "station_id", **join_options)
        .groupBy("station_id", *GRID, *_DATE)
        .agg(F.avg(F.col("mean_temp").cast("double")).alias("own"))
    )
    cell_day = Window.partitionBy(*GRID, *_DATE)
    in_order = cell_day.orderBy("station_id")
    # Summed without the station's own value: taken out of a total, a NaN or infinite one would stay in it.
    beside = (in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing))
    others = sum((F.coalesce(F.sum("own").over(rows), F.lit(0.0)) for rows in beside), F.lit(0.0))
    return (
        days.withColumns({"n": F.count(F.lit(1)).over(cell_day), "others": others})
        .where("n > 1")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("own").alias("own_temp"),
            F.avg(F.col("others") / (F.col("n") - 1)).alias("neighbour_temp"),
        )
    )


def grid_anomalies(observations: DataFrame, stations: DataFrame, **join_options) -> DataFrame:
    """Per grid cell, year and month: readings, their mean temperature and what their stations normally report.

    A station's normal for a calendar month is its mean over all years. Cells
    whose numbers do not fit an INT are left out.
    """
    months = observations.groupBy("station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("mean_temp").cast("double")).alias("total")
    )
    all_years = Window.partitionBy("station_id", "month")
    with_normal = months.withColumn("normal", F.sum("total").over(all_years) / F.sum("n").over(all_years))
    cells = on_grid(stations).withColumns({c: F.col(c).try_cast("int") for c in GRID}).na.drop()
    return (
        lookup_join(with_normal, cells, "station_id", **join_options)
        .groupBy(*GRID, "year", "month")
        .agg(
            F.sum("n").alias("observations"),
            (F.sum("total") / F.sum("n")).alias("mean_temp"),
            (F.sum(F.col("normal") * F.col("n")) / F.sum("n")).alias("normal_temp"),
        )
    )
