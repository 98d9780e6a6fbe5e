"""Station series: suspect readings, missing ones, and lasting shifts of a station's temperature level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import is_calendar_date
from stationflow.operators.joins import lookup_join

MISSING_EXTREME = 9999.9
# On a globe of radius 1, a little more than a metre: places that are equally far once rounded stay together.
ROUNDING = 2e-7
_GROUP = ("station_number", "wban_number", "month")


def finite(value: Column) -> Column:
    """True for numbers other than NaN and the infinities."""
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def _plain_reason() -> Column:
    """The first reason that a reading's own values give."""
    known = lambda extreme: finite(F.col(extreme)) & (F.col(extreme) != MISSING_EXTREME)
    outside = (known("min_temperature") & (F.col("mean_temp") < F.col("min_temperature"))) | (
        known("max_temperature") & (F.col("mean_temp") > F.col("max_temperature"))
    )
    return (
        F.when(~finite(F.col("mean_temp")), F.lit("not_finite"))
        .when(~is_calendar_date(F.col("year"), F.col("month"), F.col("day")), F.lit("impossible_date"))
        .when(F.coalesce(outside, F.lit(False)), F.lit("outside_extremes"))
    )


def usual_temperatures(readings: DataFrame, least_readings: int = 10, deviations: float = 5.0) -> DataFrame:
    """``(_group, median, most_apart)`` per station and calendar month with enough readings.

    ``most_apart`` is ``deviations`` times the median distance from the
    median. Readings are first counted by value, so a busy station sends one
    row per temperature and task, not one per reading.
    """
    counts = readings.groupBy(*_GROUP, "mean_temp").agg(F.count(F.lit(1)).alias("n"))
    middle = counts.groupBy(*_GROUP).agg(F.percentile("mean_temp", F.lit(0.5), F.col("n")).alias("median"), F.sum("n").alias("readings"))
    apart = F.abs(F.col("mean_temp") - F.col("median"))
    return (
        counts.join(middle.where(F.col("readings") >= least_readings), list(_GROUP))
        .groupBy(*_GROUP, "median")
        .agg((F.percentile(apart, F.lit(0.5), F.col("n")) * deviations).alias("most_apart"))
        .select(F.concat_ws("|", *_GROUP).alias("_group"), "median", "most_apart")
    )


def with_suspicion(readings: DataFrame, tolerance: float = 0.001, **join_options) -> DataFrame:
    """Typed raw ``readings`` plus ``reason``: what is wrong with a suspect one, or null.

    The first that applies: ``not_finite``, ``impossible_date``,
    ``outside_extremes`` (beyond the day's own minimum or maximum) or
    ``unusual`` (far from the station's median for the calendar month).
    """
    judged = readings.withColumn("reason", _plain_reason())
    usual = usual_temperatures(judged.where("reason is null"))
    unusual = F.abs(F.col("mean_temp") - F.col("median")) - F.col("most_apart") > tolerance
    return (
        lookup_join(judged.withColumn("_group", F.concat_ws("|", *_GROUP)), usual, "_group", "left", **join_options)
        .withColumn("reason", F.coalesce("reason", F.when(unusual, F.lit("unusual"))))
        .select(*readings.columns, "reason")
    )


def monthly_departures(observations: DataFrame) -> DataFrame:
    """``(station_id, year, month, departure)``: each month's mean beside the station's normal for that calendar month."""
    value = F.col("mean_temp").cast("double")
    months = observations.where(finite(value)).groupBy("station_id", "year", "month").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
    all_years = Window.partitionBy("station_id", "month")
    normal = F.sum("total").over(all_years) / F.sum("n").over(all_years)
    return months.select("station_id", "year", "month", (F.col("total") / F.col("n") - normal).alias("departure"))


def step_changes(observations: DataFrame, least_months: int = 12) -> DataFrame:
    """Per station, the month from which its temperature level differs most lastingly.

    A split cuts the series of monthly departures into two parts of at least
    ``least_months``; its error is the squared distance of all months from
    their part's mean. Running sums give the error of every split in one pass over the
    series, which has one row per month however many readings there are. ``explained`` is the
    share of the series' own squared distance that the split removes.
    Stations with too few months or a level series have no row.
    """
    station = Window.partitionBy("station_id")
    before = station.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    centred = F.col("departure") - F.avg("departure").over(station)
    rows = monthly_departures(observations).withColumn("x", centred)
    rows = rows.withColumns(
        {
            "months": F.count(F.lit(1)).over(station),
            "base": F.sum(F.col("x") * F.col("x")).over(station),
            "level": F.avg("departure").over(station),
            "earlier": F.count(F.lit(1)).over(before),
            "total": F.sum("x").over(before),
        }
    )
    later = F.col("months") - F.col("earlier")
    # The centred series sums to zero, so the later part's sum is the earlier one's with its sign changed.
    error = F.col("base") - F.col("total") * F.col("total") * (1 / F.col("earlier") + 1 / later)
    splits = rows.where((F.col("earlier") >= least_months) & (later >= least_months) & (F.col("base") > 1e-6)).withColumn("error", error)
    best = splits.withColumn("least", F.min("error").over(station)).where(F.col("error") <= F.col("least") + 1e-6 * F.col("base"))
    first = F.min(F.struct("earlier", "months", "year", "month", "total", "level", "base", "error")).alias("step")
    return best.groupBy("station_id").agg(first).select("station_id", "step.*").select(
        "station_id",
        "months",
        "year",
        "month",
        (F.col("level") + F.col("total") / F.col("earlier")).alias("before_temp"),
        (F.col("level") - F.col("total") / later).alias("after_temp"),
        (1 - F.col("error") / F.col("base")).alias("explained"),
    )


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Angle between two places, in radians."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c.cast("double")) for c in (lat_a, lon_a, lat_b, lon_b))
    half = lambda angle: F.pow(F.sin(angle / 2), F.lit(2.0))
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(lon_b - lon_a))))


def on_globe(lat: Column, lon: Column) -> Column:
    """A place as a point ``x``, ``y``, ``z`` on a globe of radius 1."""
    lat, lon = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def straight_line(a: Column, b: Column) -> Column:
    """Distance of two points through the globe: it grows with the great circle, and is much cheaper to compute."""
    return F.sqrt(sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz"), F.lit(0.0)))


def reach(pairs: DataFrame, place: Sequence[str], k: int) -> DataFrame:
    """Per ``place``, a ``reach`` within which its ``k`` nearest stations lie, or all if fewer.

    ``pairs`` carry the place, a ``station`` and the straight line ``away`` to it. Stations are dealt into ``k``
    shares, and the nearest of each share lie within the reach. So each place keeps ``k``
    numbers, and only the few pairs within reach need to be put in order afterwards.
    """
    dealt = pairs.select(*place, "away", F.pmod(F.xxhash64("station"), F.lit(k)).alias("share"))
    nearest = [F.coalesce(F.min(F.when(F.col("share") == n, F.col("away"))), F.max("away")) for n in range(k)]
    return dealt.groupBy(*place).agg((F.array_max(F.array(*nearest)) + ROUNDING).alias("reach"))


def missing_estimates(observations: DataFrame, missing: DataFrame, stations: DataFrame, k: int = 5, **join_options) -> DataFrame:
    """Estimated mean temperature of ``missing`` station-days, from the ``k`` nearest stations that reported on the day.

    The estimate is the station's normal for the calendar month plus the mean
    by which the neighbours departed from theirs. ``neighbours`` says how many there were.
    Station-days that do have a value, or for which there is no neighbour or no normal, are left out.

    A missing day meets only the stations that reported on it: first to find how far
    the nearest ``k`` can be, then to put those within that reach in order.
    """
    date = ("year", "month", "day")
    value = F.col("mean_temp").cast("double")
    places = stations.select("station_id", "lat", "lon")
    found = lookup_join(observations.where(finite(value)), places, "station_id", **join_options)
    days = found.groupBy("station_id", *date).agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"), F.any_value("lat").alias("lat"), F.any_value("lon").alias("lon"))
    normals = days.groupBy("station_id", "month").agg((F.sum("total") / F.sum("n")).alias("normal"))
    holes = lookup_join(missing.select("station_id", *date).distinct().join(days, ["station_id", *date], "left_anti"), places, "station_id", **join_options)
    holes = holes.join(normals, ["station_id", "month"])
    dates = holes.select(*date).distinct()
    near = (
        days.join(dates, list(date), "left_semi")
        .join(normals, ["station_id", "month"])
        .select(*date, F.col("station_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), (F.col("total") / F.col("n") - F.col("normal")).alias("departure"))
    )
    hole = ("station_id", *date)
    reported = days.join(dates, list(date), "left_semi").select(*date, F.col("station_id").alias("station"), on_globe(F.col("lat"), F.col("lon")).alias("other_point"))
    away = straight_line(F.col("point"), F.col("other_point"))
    placed = holes.withColumn("point", on_globe(F.col("lat"), F.col("lon")))
    within = reach(placed.join(reported, list(date)).withColumn("away", away), hole, k)
    nearest = Window.partitionBy(*hole).orderBy("distance", "other")
    return (
        placed.join(within, list(hole))
        .join(near.withColumn("other_point", on_globe(F.col("other_lat"), F.col("other_lon"))), list(date))
        .where(away <= F.col("reach"))
        .withColumn("distance", great_circle(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= k)
        .groupBy("station_id", *date)
        .agg(F.count(F.lit(1)).alias("neighbours"), (F.any_value("normal") + F.avg("departure")).alias("estimated_temp"))
    )


def outages(observations: DataFrame, least_days: int = 30) -> DataFrame:
    """Runs of at least ``least_days`` days on which a station reported nothing, between two reports.

    ``observations`` carry ``station_id``, ``wban_number`` and the date; a
    station is one id and WBAN number together. ``first_day`` and ``last_day`` are
    the silent days at either end. Dates that do not exist are passed over.
    Time before a station's first report and after its last is no outage.

    Each task first reduces its readings to the days reported, so a station's
    series has at most one row per calendar day, however many readings there are.
    """
    station = ("station_id", "wban_number")
    real = observations.where(is_calendar_date(F.col("year"), F.col("month"), F.col("day")))
    reported = real.select(*station, F.make_date("year", "month", "day").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy(*station).orderBy("day"))
    silent = F.date_diff("next", "day") - 1
    return (
        reported.withColumn("next", following)
        .where(silent >= least_days)
        .select(*station, F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), silent.alias("days"))
    )
