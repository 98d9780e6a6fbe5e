"""Station catalog operators: line status, parsing, quarantine and catalog checks.

Each catalog line gets exactly one status, first match wins:

``header``
    the line starts with ``"USAF`` (anywhere in the file, deliveries repeat it);
``bad_arity``
    split at every comma, quoted or not, with trailing empty fields dropped,
    the line has other than 11 fields (a name with a comma fails here);
``short_field``
    field 0 (id) or field 2 (name) is under two characters;
``missing_coordinate``
    field 6 (lat) or 7 (lon) is exactly ``""``;
``bad_coordinate``
    field 6 or 7 without its first and last character is not a number;
``ok``
    anything else, including an empty name and out-of-range coordinates.

The status depends on the line alone, so it is one projection with no
shuffle; all operators here are narrow except the per-id summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import is_float_literal, split_fields, strip_ends

HEADER_PREFIX = '"USAF'
FIELD_COUNT = 11
ID_FIELD, NAME_FIELD, LAT_FIELD, LON_FIELD = 0, 2, 6, 7

HEADER = "header"
OK = "ok"
BAD_ARITY = "bad_arity"
SHORT_FIELD = "short_field"
MISSING_COORDINATE = "missing_coordinate"
BAD_COORDINATE = "bad_coordinate"
REJECT_REASONS = (BAD_ARITY, SHORT_FIELD, MISSING_COORDINATE, BAD_COORDINATE)

EMPTY_QUOTED = '""'


def _with_raw_fields(lines: DataFrame, value: str) -> DataFrame:
    """Add the field count and the raw id, name, lat and lon fields, split once per line.

    The pieces come out of a one-row generator on purpose: columns a
    generator produces are computed once, whereas plain projected columns
    get inlined into every expression that uses them when the status
    filter is pushed down. Inlined, the split would be repeated some thirty
    times per line, and the generated code would be large enough that its
    compilation dominated the small catalog's processing time.
    """
    fields = split_fields(F.col(value))
    pieces = F.struct(
        F.size(fields).alias("_n"),
        F.get(fields, ID_FIELD).alias("_id"),
        F.get(fields, NAME_FIELD).alias("_name"),
        F.get(fields, LAT_FIELD).alias("_lat"),
        F.get(fields, LON_FIELD).alias("_lon"),
    )
    return lines.select("*", F.inline(F.array(pieces)))


def with_line_status(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the parsed ``station_id, name, lat, lon`` (null unless ok)."""
    line = F.col(value)
    raw_id, raw_name, raw_lat, raw_lon = F.col("_id"), F.col("_name"), F.col("_lat"), F.col("_lon")
    lat_text, lon_text = strip_ends(raw_lat), strip_ends(raw_lon)
    status = (
        F.when(line.startswith(HEADER_PREFIX), F.lit(HEADER))
        .when(F.col("_n") != FIELD_COUNT, F.lit(BAD_ARITY))
        .when((F.length(raw_id) < 2) | (F.length(raw_name) < 2), F.lit(SHORT_FIELD))
        .when((raw_lat == EMPTY_QUOTED) | (raw_lon == EMPTY_QUOTED), F.lit(MISSING_COORDINATE))
        .when(~is_float_literal(lat_text) | ~is_float_literal(lon_text), F.lit(BAD_COORDINATE))
        .otherwise(F.lit(OK))
    )
    is_ok = F.col("status") == OK
    return (
        _with_raw_fields(lines, value)
        .withColumn("status", status)
        .withColumns(
            {
                "station_id": F.when(is_ok, strip_ends(raw_id)),
                "name": F.when(is_ok, strip_ends(raw_name)),
                # Parsed straight from the decimal text to single precision.
                "lat": F.when(is_ok, lat_text.try_cast("float")),
                "lon": F.when(is_ok, lon_text.try_cast("float")),
            }
        )
        .drop("_n", "_id", "_name", "_lat", "_lon")
    )


def parse_stations(lines: DataFrame) -> DataFrame:
    """Typed station records of the ok lines, repeats kept."""
    return (
        with_line_status(lines)
        .where(F.col("status") == OK)
        .select("station_id", "name", "lat", "lon")
    )


def rejected_station_lines(lines: DataFrame) -> DataFrame:
    """Every unusable line with its reason; headers and ok lines are absent."""
    return (
        with_line_status(lines)
        .where(F.col("status").isin(*REJECT_REASONS))
        .select("value", F.col("status").alias("reason"))
    )


def line_status_counts(lines: DataFrame) -> DataFrame:
    """Lines per status, for watching the quality of each delivery."""
    return with_line_status(lines).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_station_ids(stations: DataFrame) -> DataFrame:
    """Ids with two or more parsed records, and how many distinct records they have.

    Records are compared exactly, on name and the float coordinates.
    """
    per_record = stations.groupBy("station_id", "name", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy("station_id")
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("records"))
        .where(F.col("lines") >= 2)
    )


def station_coordinate_anomalies(stations: DataFrame) -> DataFrame:
    """Parsed records whose coordinates are impossible or the ``0, 0`` placeholder."""
    lat, lon = F.col("lat"), F.col("lon")
    out_of_range = ~((lat >= -90.0) & (lat <= 90.0) & (lon >= -180.0) & (lon <= 180.0))
    # NaN compares greater than any number in Spark, so test it explicitly.
    non_finite = F.isnan(lat) | F.isnan(lon)
    issue = (
        F.when(out_of_range | non_finite, F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_placeholder"))
    )
    return stations.withColumn("issue", issue).where(F.col("issue").isNotNull())


def distinct_records(stations: DataFrame) -> DataFrame:
    """One row per distinct ``(station_id, name, lat, lon)``."""
    return stations.select("station_id", "name", "lat", "lon").distinct()
