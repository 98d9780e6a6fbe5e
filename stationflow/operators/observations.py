"""Observation typing and quarantine.

A reading is valid when ``station_number``, ``year``, ``month``, ``day`` and
``mean_temp`` are all present and the three date parts fit a 32-bit signed
integer. Calendar validity is deliberately not checked here; see
:func:`impossible_dates`. Typing keeps the station id as text, zero-padded
to six digits the way the catalog writes it (``10010`` becomes
``010010``), so the lookup compares ids as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import is_calendar_date, zero_padded

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
CHECKED_COLUMNS = ("station_number", "year", "month", "day", "mean_temp")
QUARANTINE_COLUMNS = ("station_number", "wban_number", "year", "month", "day", "mean_temp")


def _fits_int(c: Column) -> Column:
    return c.isNotNull() & (c >= INT_MIN) & (c <= INT_MAX)


def invalid_reason() -> Column:
    """Name of the first column that cannot be typed, or null for a valid reading."""
    return (
        F.when(F.col("station_number").isNull(), F.lit("station_number"))
        .when(~_fits_int(F.col("year")), F.lit("year"))
        .when(~_fits_int(F.col("month")), F.lit("month"))
        .when(~_fits_int(F.col("day")), F.lit("day"))
        .when(F.col("mean_temp").isNull(), F.lit("mean_temp"))
    )


def observation_validation(raw: DataFrame) -> DataFrame:
    """The readings that cannot be typed, each with the first failing column."""
    return (
        raw.withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS, "reason")
    )


def type_observations(raw: DataFrame, on_error: str = "fail", keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings: ``station_id STRING, year/month/day INT, mean_temp FLOAT``.

    ``on_error='fail'`` stops the job at the first invalid reading;
    ``on_error='drop'`` leaves invalid readings out (they are the rows of
    :func:`observation_validation`). The check sits in a filter so the
    optimizer cannot prune it away with an unused column. ``keep`` names
    further columns to carry along unchanged.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    reason = invalid_reason()
    if on_error == "drop":
        checked = raw.where(reason.isNull())
    else:
        checked = raw.where(
            F.when(
                reason.isNotNull(),
                F.raise_error(F.concat(F.lit("invalid observation: bad "), reason)),
            ).otherwise(F.lit(True))
        )
    return checked.select(
        zero_padded(F.col("station_number"), 6).alias("station_id"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.col("mean_temp").cast("float").alias("mean_temp"),
        *keep,
    )


def impossible_dates(obs: DataFrame) -> DataFrame:
    """Typed readings whose year, month and day are not a calendar date."""
    return obs.where(~is_calendar_date(F.col("year"), F.col("month"), F.col("day")))


def repeated_station_days(raw: DataFrame) -> DataFrame:
    """Station-days reported more than once, and how many distinct mean temperatures they carry.

    Placeholder station numbers are told apart by the WBAN number. Equal reports
    are first counted as one row, partially in each task, which keeps a hot station-day cheap.
    Station-days reported once, nearly all, are then dropped before the others are summed up.
    """
    keys = ["station_number", "wban_number", "year", "month", "day"]
    equal = raw.where(F.col("station_number").isNotNull()).groupBy(*keys, "mean_temp").agg(F.count(F.lit(1)).alias("n"))
    return (
        equal.withColumn("reports", F.sum("n").over(Window.partitionBy(*keys)))
        .where(F.col("reports") >= 2)
        .groupBy(*keys, "reports")
        .agg(F.count("mean_temp").alias("temps"))
        .select(*keys, "reports", "temps")
    )


def busiest_stations(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` station ids with the most readings (a top-k report)."""
    counts = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("observations"))
    return counts.orderBy(F.col("observations").desc(), F.col("station_id")).limit(k)


def station_year_coverage(obs: DataFrame) -> DataFrame:
    """Per station id and year: readings, distinct real calendar days, and the share of the year covered.

    Only real dates count as days (impossible dates are left out of
    ``days`` but counted in ``readings``); ``coverage`` is ``days`` over 365
    or 366. Grouping is on (station, year), with partial aggregation, so a
    busy station is spread over one group per year.
    """
    real = is_calendar_date(F.col("year"), F.col("month"), F.col("day"))
    day_of_year = F.when(real, F.col("month") * 100 + F.col("day"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    return (
        obs.groupBy("station_id", "year")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct(day_of_year).alias("days"))
        .withColumn("coverage", F.col("days") / F.when(leap, F.lit(366.0)).otherwise(F.lit(365.0)))
    )
