"""Declared schemas of the job's inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# One raw catalog line.
LINES = T.StructType([T.StructField("value", T.StringType())])

# The eight observation columns the job reads from the daily readings table.
RAW_OBSERVATION_COLUMNS = (
    "wban_number",
    "station_number",
    "year",
    "month",
    "day",
    "mean_temp",
    "min_temperature",
    "max_temperature",
)

RAW_OBSERVATIONS = T.StructType(
    [
        T.StructField("wban_number", T.LongType()),
        T.StructField("station_number", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("min_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
    ]
)

# A typed station record; the id keeps leading zeros.
STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
    ]
)

# A typed observation.
OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("mean_temp", T.FloatType()),
    ]
)

# A typed observation with its station's details.
ENRICHED = T.StructType(OBSERVATIONS.fields + STATIONS.fields[1:])

# One cell version of the cell table.
CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# The flat report table, declared up front and enforced on every load.
REPORT = T.StructType(
    [
        T.StructField("stationName", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("meanTemp", T.DoubleType()),
    ]
)

# Quarantined observations with the first column that failed typing.
QUARANTINE = T.StructType(
    [
        T.StructField("station_number", T.LongType()),
        T.StructField("wban_number", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Rejected catalog lines.
REJECTED_LINES = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)

# The job's three metrics.
METRICS = T.StructType(
    [
        T.StructField("unknown_stations", T.LongType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
    ]
)

# Accepted catalog lines of every delivery; ``chosen`` marks the record in use.
STATION_HISTORY = T.StructType(
    [
        T.StructField("delivery", T.LongType()),
        T.StructField("line_number", T.LongType()),
        *STATIONS.fields,
        T.StructField("chosen", T.BooleanType()),
    ]
)

# Rejected catalog lines with their delivery and place in it.
REJECTED_DELIVERY_LINES = T.StructType([*STATION_HISTORY.fields[:2], *REJECTED_LINES.fields])

# Reports of readings as relays pass them on.
READING_FEED = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", T.LongType()),
        *QUARANTINE.fields[:-1],
    ]
)

# Reports that cannot be typed, with the first failing column.
REJECTED_REPORTS = T.StructType([*READING_FEED.fields, QUARANTINE.fields[-1]])

# The report that counts for each station-day.
STATION_DAYS = T.StructType(
    [
        OBSERVATIONS.fields[0],
        T.StructField("wban_number", T.LongType()),
        *OBSERVATIONS.fields[1:],
        *READING_FEED.fields[:2],
    ]
)

# Monthly temperature of a station as it stood after an hour's reports.
MONTH_REVISIONS = T.StructType(
    [
        *STATION_DAYS.fields[:4],
        T.StructField("received_at", T.LongType()),
        T.StructField("days", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
    ]
)
