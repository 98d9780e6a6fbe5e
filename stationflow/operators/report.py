"""Flat report rows and readable labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import (
    PLACE_COLUMN,
    observation_label,
    observation_label_from_station_label,
    station_label,
    station_label_from_place,
)
from stationflow.operators.cells import cells_for_store, with_row_key


def to_report(enriched: DataFrame) -> DataFrame:
    """``stationName, year, month, day, meanTemp`` under the report's declared schema.

    ``meanTemp`` is the FLOAT read back through its shortest decimal text,
    so 23.456 is stored as 23.456 and not as the widened 23.45599937438965.
    Duplicates are kept; ids and coordinates are dropped.
    """
    rows = enriched.select(
        F.col("name").alias("stationName"),
        F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"),
        F.col("day").cast("long").alias("day"),
        F.col("mean_temp").cast("string").cast("double").alias("meanTemp"),
    )
    return rows.to(schemas.REPORT)


def with_station_label(stations: DataFrame) -> DataFrame:
    """Add ``station_label`` = ``name: lat|lon`` with the coordinates in row-key form.

    Reuses a precomputed ``place`` text when the rows carry one.
    """
    if PLACE_COLUMN in stations.columns:
        label = station_label_from_place(F.col("name"), F.col(PLACE_COLUMN))
    else:
        label = station_label(F.col("name"), F.col("lat"), F.col("lon"))
    return stations.withColumn("station_label", label)


def with_labels(enriched: DataFrame) -> DataFrame:
    """Add ``station_label`` and ``label`` = ``yyyy-mm-dd: t.tt @ station label``."""
    if PLACE_COLUMN in enriched.columns:
        labelled = with_station_label(enriched)
        label = observation_label_from_station_label(
            F.col("year"), F.col("month"), F.col("day"), F.col("mean_temp"), F.col("station_label")
        )
        return labelled.withColumn("label", label)
    return with_station_label(enriched).withColumn(
        "label",
        observation_label(
            F.col("year"), F.col("month"), F.col("day"), F.col("mean_temp"), F.col("name"), F.col("lat"), F.col("lon")
        ),
    )


def fan_out(enriched: DataFrame, ts: int) -> dict[str, DataFrame]:
    """Both output shapes of the same enriched rows: ``cells`` for the cell store and ``report``.

    Every enriched row feeds both, inside the box or not. The two share one
    parent plan; each sink's write runs it, and the parent is a narrow scan
    and broadcast join, so recomputing it is cheaper than caching rows as
    large as the input.
    """
    return {"cells": cells_for_store(with_row_key(enriched), ts), "report": to_report(enriched)}
