"""The nearest stations of every station, whatever lies between them: grid borders, the date line or a pole.

Stations are points on a unit globe, in cubes of many sizes. Each place
searches cubes just large enough to hold its nearest stations, so that lone
stations look far and crowded ones do not. No station meets all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.series import great_circle, on_globe, reach, straight_line

EARTH_RADIUS_KM = 6371.0
# Cubes halve from level 0, which holds the whole globe, to about 100 m, the last digit of a catalog coordinate.
_LEVELS = 18
_CUBE = ("level", "x", "y", "z")


def _in_cubes(places: DataFrame) -> DataFrame:
    """``places`` with the cube ``x``, ``y``, ``z`` of their ``level`` that their ``point`` lies in."""
    per_unit = F.pow(F.lit(2.0), F.col("level")) / 4
    return places.withColumns({axis: F.floor((F.col("point")[axis] + 1) * per_unit).cast("int") for axis in "xyz"})


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """``(station_id, place, neighbour_id, distance_km)``: the ``k`` nearest other stations of each, from place 1.

    ``stations`` has one row per ``station_id`` with finite coordinates.
    Distances are great circles, rounded to the metre; ties go to the smaller
    id. With ``k`` stations or fewer in all, each gets all the others.

    Stations at one point search once, and only the ``k + 1`` smallest ids there can
    be anybody's neighbour, so a crowded point costs no more than others. A
    place's own cube tells how far its nearest stations can be, so that few of those
    around have to be put in order.
    """
    point = on_globe(F.col("lat"), F.col("lon"))
    here = Window.partitionBy("lat", "lon").orderBy("station_id")
    possible = stations.select("station_id", "lat", "lon").withColumn("n", F.row_number().over(here)).where(F.col("n") <= k + 1).withColumn("point", point)
    found = _in_cubes(possible.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))))
    crowded = found.groupBy(*_CUBE).agg(F.count(F.lit(1)).alias("stations")).where(F.col("stations") > k)
    # A cube with k others puts the k-th within its diagonal, which is shorter than the next larger cube's edge.
    own_level = found.where("n = 1").join(crowded, list(_CUBE), "left_semi").groupBy("lat", "lon").agg(F.max("level").alias("level"))
    points = stations.select("lat", "lon").distinct().join(own_level, ["lat", "lon"], "left")
    points = points.select("lat", "lon", F.coalesce("level", F.lit(0)).alias("level"), point.alias("from_point"))
    away = straight_line(F.col("from_point"), F.col("point"))
    inside = _in_cubes(points.withColumn("point", F.col("from_point"))).drop("point").join(
        found.select(*_CUBE, "point", F.col("station_id").alias("station")), list(_CUBE)
    )
    points = points.join(reach(inside.withColumn("away", away), ["lat", "lon"], k + 1), ["lat", "lon"])
    searches = _in_cubes(points.withColumns({"level": F.greatest(F.col("level") - 1, F.lit(0)), "point": F.col("from_point")})).drop("point")
    for axis in ("x", "y", "z"):  # the cube and all that touch it
        searches = searches.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    searches = searches.withColumnsRenamed({"lat": "from_lat", "lon": "from_lon"})
    distance = F.round(EARTH_RADIUS_KM * great_circle(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon")), 3)
    nearest = Window.partitionBy("from_lat", "from_lon").orderBy("distance_km", "neighbour_id")
    around = (
        searches.join(found, list(_CUBE))
        .where(away <= F.col("reach"))
        .select("from_lat", "from_lon", F.col("station_id").alias("neighbour_id"), distance.alias("distance_km"))
        .withColumn("n", F.row_number().over(nearest))
        .where(F.col("n") <= k + 1)
        .select(F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"), "neighbour_id", "distance_km")
    )
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id"))
    return (
        stations.select("station_id", "lat", "lon")
        .join(around, ["lat", "lon"])
        .where("station_id != neighbour_id")
        .select("station_id", place.alias("place"), "neighbour_id", "distance_km")
        .where(F.col("place") <= k)
    )
