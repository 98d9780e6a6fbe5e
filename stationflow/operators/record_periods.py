"""The catalog record that was valid for a station on a given day.

A catalog line names the first and the last day of its record and a WBAN
number that tells stations apart which share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import split_fields, strip_ends
from stationflow.operators.enrichment import lookup_size_bound
from stationflow.operators.joins import lookup_join
from stationflow.operators.stations import OK, with_line_status

_WBAN_FIELD, _BEGIN_FIELD, _END_FIELD = 1, 9, 10
_KEY = "station_key"


def _station_key(station_id: Column, wban_number: Column) -> Column:
    return F.concat_ws("|", station_id, wban_number.cast("string"))


def _day(text: Column) -> Column:
    """``yyyymmdd`` as ``(year, month, day)``; null for any other text."""
    parts = (F.substring(text, at, length).cast("int") for at, length in ((1, 4), (5, 2), (7, 2)))
    year, month, day = parts
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.struct(year.alias("year"), month.alias("month"), day.alias("day")))


def periods_by_station(lines: DataFrame) -> DataFrame:
    """``(station_key, periods)``: all dated records of each station of a catalog, by id and WBAN number.

    ``lines`` has the columns ``line_number`` and ``value``. Records whose
    WBAN number or days are not written as such are left out.
    """
    fields = split_fields(F.col("value"))
    text = lambda n: strip_ends(F.get(fields, n))
    dated = (
        with_line_status(lines)
        .where(F.col("status") == OK)
        # Columns out of a generator are computed once, however often they are used.
        .select("*", F.inline(F.array(F.struct(text(_WBAN_FIELD).alias("wban"), _day(text(_BEGIN_FIELD)).alias("first"), _day(text(_END_FIELD)).alias("last")))))
        .where(F.col("wban").rlike(r"^[0-9]+\z") & F.col("first").isNotNull() & F.col("last").isNotNull())
        .withColumn("wban_number", F.col("wban").try_cast("bigint"))
        .where("wban_number is not null")
    )
    period = F.struct("line_number", "first", "last", "name", "lat", "lon")
    return dated.groupBy(_station_key(F.col("station_id"), F.col("wban_number")).alias(_KEY)).agg(F.collect_list(period).alias("periods"))


def with_valid_record(observations: DataFrame, lines: DataFrame, **join_options) -> DataFrame:
    """``observations`` plus ``record``: name, lat and lon of the record valid for the station on that day, or null.

    Of several valid records the one furthest down the catalog counts. The
    days of all records of a station travel in one lookup row, so a reading
    is joined once and never multiplied. Days compare by year, month and
    day, without a calendar check.
    """
    day = F.struct("year", "month", "day")
    valid = F.filter("periods", lambda p: (p["first"] <= day) & (day <= p["last"]))
    last = F.array_max(F.transform(valid, lambda p: F.struct(p["line_number"], p["name"].alias("name"), p["lat"].alias("lat"), p["lon"].alias("lon"))))
    keyed = observations.withColumn(_KEY, _station_key(F.col("station_id"), F.col("wban_number")))
    # A line gives one period at most, with two days more than a station record has.
    bound = lookup_size_bound(lines) * 2
    joined = lookup_join(keyed, periods_by_station(lines), _KEY, "left", size_bound=bound, **join_options)
    return joined.select(*observations.columns, last.alias("record"))
