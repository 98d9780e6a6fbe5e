"""Cell table operators: keys, cells, versioned views and cell-table checks.

The cell table stores versions of cells ``(row_key, family, qualifier)``
with a value and a version time ``ts`` (epoch milliseconds). Users see the
newest version of each cell. Row keys put the place first
(``lat|lon|yyyy-mm-dd``), so one place is one key prefix; byte order of
keys is not numeric order, so a key range is not a geographic box.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import (
    PLACE_COLUMN,
    coordinate_pair_text,
    float_text,
    is_calendar_date,
    is_decimal,
    row_key,
    row_key_from_place,
)
from stationflow.operators.dedupe import one_per_key
from stationflow.operators.joins import lookup_join

CELL_KEY = ("row_key", "family", "qualifier")
# Marks versions that a run wrote since the last compaction, where a store reports them.
FROM_RUN = "from_run"
CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "ts")

# The two cells every written row has.
LOCATION_FAMILY, NAME_QUALIFIER = "location", "Station Name"
WEATHER_FAMILY, MEAN_TEMP_QUALIFIER = "weather", "mean_temp"


def with_row_key(enriched: DataFrame) -> DataFrame:
    """Add ``row_key``: place, then date, in the cell table's text form.

    Rows that carry the station's precomputed ``place`` text (from
    ``enrich(..., place=True)``) reuse it; otherwise both coordinates are
    formatted per row.
    """
    if PLACE_COLUMN in enriched.columns:
        key = row_key_from_place(F.col(PLACE_COLUMN), F.col("year"), F.col("month"), F.col("day"))
    else:
        key = row_key(F.col("lat"), F.col("lon"), F.col("year"), F.col("month"), F.col("day"))
    return enriched.withColumn("row_key", key)


def to_cells(keyed: DataFrame, ts: int) -> DataFrame:
    """Two cells per distinct row key, both from one observation, both at ``ts``.

    Observations sharing a key (repeats, co-located stations) are reduced
    to one with :func:`one_per_key` first, so a key's name and temperature
    always belong together.
    """
    one = one_per_key(keyed.select("row_key", "name", "mean_temp"), ["row_key"])
    cells = one.select(
        "row_key",
        F.inline(
            F.array(
                F.struct(
                    F.lit(LOCATION_FAMILY).alias("family"),
                    F.lit(NAME_QUALIFIER).alias("qualifier"),
                    F.col("name").alias("value"),
                ),
                F.struct(
                    F.lit(WEATHER_FAMILY).alias("family"),
                    F.lit(MEAN_TEMP_QUALIFIER).alias("qualifier"),
                    float_text(F.col("mean_temp")).alias("value"),
                ),
            )
        ),
    )
    return cells.withColumn("ts", F.lit(ts).cast("long"))


def cells_for_store(keyed: DataFrame, ts: int) -> DataFrame:
    """:func:`to_cells` range-partitioned by ``row_key``, as the cell store writes them.

    Observations are first reduced to one per key, partially in each task, so
    a key with very many of them ships few rows; only the reduced rows are
    sampled for the ranges and shuffled again.
    """
    return to_cells(keyed, ts).repartitionByRange(F.col("row_key"))


def current_view(versions: DataFrame) -> DataFrame:
    """Newest version of each cell; at equal ``ts`` a row marked ``from_run`` wins, then the greater value.

    ``max(struct(ts, value))`` per cell, aggregated partially before the
    shuffle, so a cell with many versions ships one row per task.
    """
    ties = [FROM_RUN] if FROM_RUN in versions.columns else []
    best = F.max(F.struct("ts", *ties, "value")).alias("_v")
    return versions.groupBy(*CELL_KEY).agg(best).select(*CELL_KEY, "_v.value", "_v.ts")


def view_as_of(versions: DataFrame, as_of: int) -> DataFrame:
    """The table as it stood at ``as_of``: newest version with ``ts <= as_of`` per cell.

    The time filter is pushed into the scan, so row groups written later are skipped.
    """
    return current_view(versions.where(F.col("ts") <= F.lit(as_of)))


def merge_versions(stored: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Visible view of ``stored`` plus ``new_cells``; at equal ``ts`` the new cell wins."""
    return current_view(
        stored.select(*CELL_COLUMNS)
        .withColumn(FROM_RUN, F.lit(False))
        .unionByName(new_cells.select(*CELL_COLUMNS).withColumn(FROM_RUN, F.lit(True)))
    )


def superseded_versions(versions: DataFrame) -> DataFrame:
    """Stored versions hidden by a newer version of the same cell (what compaction removes).

    One shuffle by cell and a window maximum of ``ts``. A window holds one
    cell's versions, and each run writes a cell at most once, so a window is
    bounded by the number of runs, never by the table size.
    """
    newest = F.max("ts").over(Window.partitionBy(*CELL_KEY))
    return versions.withColumn("_newest", newest).where(F.col("ts") < F.col("_newest")).select(*CELL_COLUMNS)


def coordinate_text(value: float) -> str:
    """A FLOAT coordinate as ``%+09.4f`` in the cell table's rounding.

    The float is widened to double and its shortest decimal text is rounded
    half up to four places (``0.03125`` gives ``+000.0313``).
    """
    widened = float(np.float32(value))
    if widened != widened or widened in (float("inf"), float("-inf")):
        raise ValueError(f"coordinate must be finite, not {value!r}")
    rounded = Decimal(repr(widened)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    sign = "-" if rounded.is_signed() else "+"
    return sign + f"{abs(rounded):08.4f}"


def place_prefix(lat: float, lon: float) -> str:
    """Row-key prefix of one place: ``lat|lon|``."""
    return f"{coordinate_text(lat)}|{coordinate_text(lon)}|"


def cells_for_place(view: DataFrame, lat: float, lon: float) -> DataFrame:
    """Visible cells of one place, by key prefix (pushed to the scan as a prefix filter)."""
    return view.where(F.col("row_key").startswith(place_prefix(lat, lon)))


def cells_in_key_range(view: DataFrame, start: str, stop: str = "") -> DataFrame:
    """Visible cells with ``start <= row_key < stop`` in UTF-8 byte order; empty ``stop`` is open."""
    cond = F.col("row_key") >= F.lit(start)
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return view.where(cond)


def _mean_temp_cells(view: DataFrame) -> DataFrame:
    return view.where(
        (F.col("family") == WEATHER_FAMILY) & (F.col("qualifier") == MEAN_TEMP_QUALIFIER) & is_decimal(F.col("value"))
    )


def _temperature_stats(grouped) -> DataFrame:
    temp = F.col("value").cast("double")
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.avg(temp).alias("avg_temp"),
    )


def _with_key_place(cells: DataFrame) -> DataFrame:
    """Add ``place``, the row key up to its second pipe; keys with fewer pipes are left out."""
    pipes = F.length(F.col("row_key")) - F.length(F.regexp_replace(F.col("row_key"), r"\|", ""))
    return cells.where(pipes >= 2).withColumn("place", F.substring_index(F.col("row_key"), "|", 2))


def place_temperature_summary(view: DataFrame) -> DataFrame:
    """Per place (key up to its second pipe): count, min, max and mean of stored mean temperatures."""
    return _temperature_stats(_with_key_place(_mean_temp_cells(view)).groupBy("place")).withColumnRenamed("n", "days")


def orphaned_places(versions: DataFrame, stations: DataFrame, **join_options) -> DataFrame:
    """Places with visible cells where none of ``stations`` stands: visible cells and their newest ``ts``.

    Cells of known places, nearly all of them, leave before the aggregation.
    """
    known = stations.select(coordinate_pair_text(F.col("lat"), F.col("lon")).alias("place")).distinct()
    cells = _with_key_place(versions.select(*CELL_KEY, "ts"))
    return (
        lookup_join(cells, known, "place", "left_anti", **join_options)
        .groupBy("place", *CELL_KEY)
        .agg(F.max("ts").alias("ts"))
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("cells"), F.max("ts").alias("last_ts"))
    )


def grid_temperature_summary(view: DataFrame) -> DataFrame:
    """Stored mean temperatures aggregated onto a one-degree latitude/longitude grid.

    Keys whose first two parts are not numbers are skipped, and so are keys
    whose grid cell does not fit an INT (a coordinate far out of range).
    """
    parts = F.split(F.col("row_key"), r"\|")
    lat_text, lon_text = F.get(parts, 0), F.get(parts, 1)
    cells = (
        _mean_temp_cells(view)
        .where(is_decimal(lat_text) & is_decimal(lon_text))
        .withColumns(
            {
                "grid_lat": F.floor(lat_text.cast("double")).try_cast("int"),
                "grid_lon": F.floor(lon_text.cast("double")).try_cast("int"),
            }
        )
        .where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
    )
    return _temperature_stats(cells.groupBy("grid_lat", "grid_lon")).withColumnRenamed("n", "cells")


def incomplete_cell_rows(view: DataFrame) -> DataFrame:
    """Row keys missing the location name cell or the mean temperature cell."""
    has_location = (F.col("family") == LOCATION_FAMILY) & (F.col("qualifier") == NAME_QUALIFIER)
    has_mean_temp = (F.col("family") == WEATHER_FAMILY) & (F.col("qualifier") == MEAN_TEMP_QUALIFIER)
    flags = view.groupBy("row_key").agg(
        F.bool_or(has_location).alias("has_location"), F.bool_or(has_mean_temp).alias("has_mean_temp")
    )
    return flags.where(~(F.col("has_location") & F.col("has_mean_temp")))


def is_sound_key(key):
    """True when a row key has three pipe parts and the third is a real ``yyyy-mm-dd`` date."""
    parts = F.split(key, r"\|")
    date = F.get(parts, 2)
    shaped = (F.size(parts) == 3) & F.coalesce(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
    y = F.substring(date, 1, 4).try_cast("int")
    m = F.substring(date, 6, 2).try_cast("int")
    d = F.substring(date, 9, 2).try_cast("int")
    return shaped & is_calendar_date(y, m, d)


def legacy_key_cells(versions: DataFrame) -> DataFrame:
    """Distinct stored row keys whose date part is not a real date, with their version counts."""
    return (
        versions.where(~is_sound_key(F.col("row_key")))
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def row_key_collisions(keyed: DataFrame) -> DataFrame:
    """Row keys shared by several enriched observations, of which the cell table keeps one."""
    return (
        keyed.groupBy("row_key")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("mean_temp").alias("temps"),
        )
        .where(F.col("observations") >= 2)
    )


def approx_distinct_row_keys(keyed: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct row keys a run writes.

    The default ``rsd`` gives 2^13 registers per sketch, a standard error
    near 1.2%, so a 5% error bound holds with a wide margin; the sketch is
    merged across tasks, so the estimate costs one pass and a tiny shuffle.
    """
    return keyed.agg(F.approx_count_distinct("row_key", rsd=rsd).alias("keys"))
