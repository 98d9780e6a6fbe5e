"""Geographic box filter and temperature extremes.

The box is a square in degrees around a center, with strict bounds computed
in single precision: ``center - half_width < value < center + half_width``
for latitude and longitude alike, with no wrap at 180 degrees. The default
center is central New York.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW_YORK_LAT = 40.753876
NEW_YORK_LON = -73.978777
DEFAULT_HALF_WIDTH = 1.0


def box_bounds(
    lat: float = NEW_YORK_LAT, lon: float = NEW_YORK_LON, half_width: float = DEFAULT_HALF_WIDTH
) -> tuple[float, float, float, float]:
    """``(lat_lo, lat_hi, lon_lo, lon_hi)`` computed in float32, returned as exact Python floats."""
    c_lat, c_lon, w = np.float32(lat), np.float32(lon), np.float32(half_width)
    return (
        float(np.float32(c_lat - w)),
        float(np.float32(c_lat + w)),
        float(np.float32(c_lon - w)),
        float(np.float32(c_lon + w)),
    )


def filter_box(
    df: DataFrame,
    lat: float = NEW_YORK_LAT,
    lon: float = NEW_YORK_LON,
    half_width: float = DEFAULT_HALF_WIDTH,
) -> DataFrame:
    """Rows whose FLOAT ``lat`` and ``lon`` lie strictly inside the box; edges are out."""
    lat_lo, lat_hi, lon_lo, lon_hi = box_bounds(lat, lon, half_width)

    def f32(v: float):
        return F.lit(v).cast("float")

    return df.where(
        (F.col("lat") > f32(lat_lo))
        & (F.col("lat") < f32(lat_hi))
        & (F.col("lon") > f32(lon_lo))
        & (F.col("lon") < f32(lon_hi))
    )


def temperature_extremes(df: DataFrame) -> DataFrame:
    """Least and greatest ``mean_temp``, each FLOAT widened exactly to DOUBLE; nulls when empty."""
    return df.agg(
        F.min("mean_temp").cast("double").alias("min_temp"),
        F.max("mean_temp").cast("double").alias("max_temp"),
    )


def box_temperature_extremes(df: DataFrame) -> DataFrame:
    """Row count and extremes of rows already inside a box."""
    return df.agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("mean_temp").cast("double").alias("min_temp"),
        F.max("mean_temp").cast("double").alias("max_temp"),
    )


def extremes_by_year(df: DataFrame) -> DataFrame:
    """Per year: row count and extremes, as DOUBLE."""
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("mean_temp").cast("double").alias("min_temp"),
        F.max("mean_temp").cast("double").alias("max_temp"),
    )


def extremes_witnesses(df: DataFrame) -> DataFrame:
    """Every row attaining the least or greatest ``mean_temp``, labelled ``min`` or ``max``.

    The extremes are one global aggregate, unpivoted to two rows and
    broadcast (two rows, a fixed size) into an equi-join on ``mean_temp``,
    so the rows themselves are never gathered in one task.
    """
    extremes = df.agg(F.min("mean_temp").alias("min"), F.max("mean_temp").alias("max"))
    targets = extremes.select(
        F.inline(
            F.array(
                F.struct(F.lit("min").alias("extreme"), F.col("min").alias("_target")),
                F.struct(F.lit("max").alias("extreme"), F.col("max").alias("_target")),
            )
        )
    ).where(F.col("_target").isNotNull())
    joined = df.join(F.broadcast(targets), df["mean_temp"] == targets["_target"], "inner")
    return joined.select("extreme", "station_id", "name", "year", "month", "day", "mean_temp")


def temperature_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of ``mean_temp`` (values of the set, as DOUBLE).

    ``percentile_approx`` keeps a mergeable sketch per task, so the result
    needs one pass and no sort; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("mean_temp", [0.05, 0.5, 0.95], accuracy)
    return df.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("p05"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p95"),
    )


def station_summary(df: DataFrame) -> DataFrame:
    """Per station: readings, extremes and mean of ``mean_temp`` (DOUBLE) and the years covered.

    Grouped on the station id with partial aggregation, so a busy station
    ships one partial row per task.
    """
    temp = F.col("mean_temp").cast("double")
    return df.groupBy("station_id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("observations"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.avg(temp).alias("avg_temp"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def monthly_temperatures(df: DataFrame) -> DataFrame:
    """Per calendar year and month: readings and mean of ``mean_temp`` (DOUBLE).

    Readings whose month is not 1 to 12 are left out; the series is one row
    per month that has a reading.
    """
    temp = F.col("mean_temp").cast("double")
    valid = df.where((F.col("month") >= 1) & (F.col("month") <= 12))
    return valid.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(temp).alias("avg_temp")
    )
