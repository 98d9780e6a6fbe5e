"""Station lookup and observation enrichment.

The lookup is one whole record per station id, and observations take the
name and coordinates of the station whose id text equals theirs. The join
is many-to-one and the lookup side is small, so it is broadcast behind a
size check (see :mod:`stationflow.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import PLACE_COLUMN, coordinate_pair_text
from stationflow.operators.dedupe import one_per_key
from stationflow.operators.joins import lookup_join
from stationflow.operators.stations import parse_stations

ENRICHED_COLUMNS = ("station_id", "year", "month", "day", "mean_temp", "name", "lat", "lon")
OBSERVATION_COLUMNS = ("station_id", "year", "month", "day", "mean_temp")


def station_lookup(stations: DataFrame) -> DataFrame:
    """One whole record per station id out of parsed records (repeats and variants allowed).

    The greatest ``(name, lat, lon)`` wins, so the choice is fixed for any
    partitioning and on every rerun.
    """
    return one_per_key(stations.select("station_id", "name", "lat", "lon"), ["station_id"])


def station_lookup_from_lines(lines: DataFrame) -> DataFrame:
    """:func:`station_lookup` over the ok lines of a raw catalog."""
    return station_lookup(parse_stations(lines))


# Per-line allowance for a record's fixed-width part in a broadcast hash relation: row header and null bits,
# two float slots, string offsets, the separately stored key row and the hash map's entry pointers.
_RECORD_OVERHEAD_BYTES = 160


def lookup_size_bound(lines: DataFrame) -> int:
    """Upper bound on the broadcast size of the lookup built from ``lines``, in one narrow pass.

    There is at most one record per line, and a record's id and name are
    disjoint pieces of its line. A broadcast hash relation stores the key
    again beside the row, so each line is counted twice, plus a fixed
    per-line allowance. Computing it needs no parsing and no shuffle, and
    the lookup itself is then computed only once, for the join.
    """
    total = lines.agg(
        (F.sum(F.octet_length("value")) * F.lit(2) + F.count(F.lit(1)) * F.lit(_RECORD_OVERHEAD_BYTES)).alias("bytes")
    ).first()["bytes"]
    return int(total or 0)


def with_place(lookup: DataFrame) -> DataFrame:
    """Add each station's ``place``, its ``lat|lon`` text in row-key form, formatted once per station.

    Formatting two floats costs microseconds per call; done on the lookup it
    happens once per station instead of once per reading, and every reading
    that takes the station's coordinates takes the text with them.
    """
    return lookup.withColumn(PLACE_COLUMN, coordinate_pair_text(F.col("lat"), F.col("lon")))


def enrich(obs: DataFrame, lookup: DataFrame, place: bool = False, **join_options) -> DataFrame:
    """Typed observations with their station's name, lat and lon; unknown ids are left out.

    With ``place``, the rows also carry the station's precomputed ``place``
    text (see :func:`with_place`), which row keys and labels then reuse.
    """
    side = lookup.select("station_id", "name", "lat", "lon")
    if place:
        side = with_place(side)
    joined = lookup_join(obs, side, "station_id", "inner", **join_options)
    return joined.select(*ENRICHED_COLUMNS, *([PLACE_COLUMN] if place else []))


def unmatched_observations(obs: DataFrame, lookup: DataFrame, **join_options) -> DataFrame:
    """Typed observations whose station id the lookup does not know, repeats kept."""
    joined = lookup_join(obs, lookup.select("station_id"), "station_id", "left_anti", **join_options)
    return joined.select(*OBSERVATION_COLUMNS)


def count_unmatched(unmatched: DataFrame) -> DataFrame:
    """The job's unknown-station metric: unmatched observations, not distinct ids (64-bit)."""
    return unmatched.agg(F.count(F.lit(1)).alias("unknown_stations"))


def distinct_unknown_stations(unmatched: DataFrame) -> DataFrame:
    """Number of distinct unmatched station ids, the figure the metric's name suggests."""
    return unmatched.agg(F.count_distinct("station_id").alias("stations"))


def approx_distinct_unknown_stations(unmatched: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of :func:`distinct_unknown_stations`; exact 0 on empty input.

    The default ``rsd`` gives 2^13 registers per sketch, a standard error
    near 1.2%, so a 5% error bound holds with a wide margin; the sketch is
    merged across tasks, so the estimate costs one pass and a tiny shuffle.
    """
    return unmatched.agg(F.approx_count_distinct("station_id", rsd=rsd).alias("stations"))


def unknown_station_summary(unmatched: DataFrame) -> DataFrame:
    """Per unknown id: how many observations and which years, to repair the catalog."""
    return unmatched.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def silent_stations(lookup: DataFrame, obs: DataFrame) -> DataFrame:
    """Catalog ids with no typed observation at all.

    Observation ids are reduced to distinct values first (a partial
    aggregate per task), so the anti join only ever sees one row per id.
    """
    seen = obs.select("station_id").distinct()
    return lookup.select("station_id").distinct().join(seen, "station_id", "left_anti")


def observation_reconciliation(raw_with_reason: DataFrame, lookup: DataFrame, **join_options) -> DataFrame:
    """One row accounting for every reading: invalid, enriched or without a station.

    ``raw_with_reason`` is the raw readings with an ``invalid_reason`` column
    and a typed ``station_id``. A single left join marks matched rows, so
    the readings are scanned once.
    """
    marked = lookup_join(
        raw_with_reason,
        lookup.select("station_id").withColumn("_known", F.lit(True)),
        "station_id",
        "left",
        **join_options,
    )
    valid = F.col("invalid_reason").isNull()
    known = F.col("_known").isNotNull()
    return marked.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid & known).alias("enriched_rows"),
        F.count_if(valid & ~known).alias("unmatched_rows"),
    )
