"""The catalog over time: which record each delivery gives a station, and what changes from one delivery to the next.

A delivery is a full copy of the catalog, one row per line, with the columns
``delivery``, ``line_number`` and ``value``. Of several records for one
station id, the last line of the delivery is the one in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.stations import OK, REJECT_REASONS, with_line_status

RECORD = ("name", "lat", "lon")


def chosen_records(deliveries: DataFrame) -> DataFrame:
    """``(delivery, station_id, line_number, name, lat, lon)`` of the record in use, one per delivery and station id."""
    return (
        with_line_status(deliveries)
        .where(F.col("status") == OK)
        .groupBy("delivery", "station_id")
        .agg(F.max(F.struct("line_number", *RECORD)).alias("last"))
        .select("delivery", "station_id", "last.*")
    )


def newest_stations(deliveries: DataFrame) -> DataFrame:
    """``(station_id, name, lat, lon)`` in use in the delivery with the greatest number."""
    newest = deliveries.agg(F.max("delivery")).scalar()
    return chosen_records(deliveries.where(F.col("delivery") == newest)).select("station_id", *RECORD)


def station_history(deliveries: DataFrame) -> DataFrame:
    """Every accepted line of every delivery as a station record, with ``chosen`` set on the one in use.

    The last line of an id is found by a partial aggregate and joined back by
    line, not by id, so an id that fills a large part of the catalog is spread.
    """
    records = with_line_status(deliveries).where(F.col("status") == OK).select("delivery", "line_number", "station_id", *RECORD)
    chosen = chosen_records(deliveries).select("delivery", "line_number", F.lit(True).alias("chosen"))
    return records.join(chosen, ["delivery", "line_number"], "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))


def rejected_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Every unusable line with its delivery, place and reason."""
    status = with_line_status(deliveries).where(F.col("status").isin(*REJECT_REASONS))
    return status.select("delivery", "line_number", "value", F.col("status").alias("reason"))


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """``(delivery, station_id, change)``: how each delivery's stations differ from the delivery before.

    ``change`` is ``added``, ``dropped``, ``moved`` (other coordinates) or
    ``renamed`` (only another name). The first delivery has no rows.
    """
    # One row per delivery, so this window over all of them stays tiny.
    order = Window.orderBy("delivery")
    steps = deliveries.select("delivery").distinct().withColumn("before", F.lag("delivery").over(order)).where("before is not null")
    chosen = chosen_records(deliveries).select("delivery", "station_id", F.struct(*RECORD).alias("record"))
    now = chosen.join(steps, "delivery", "left_semi").withColumnRenamed("record", "new")
    then = (
        chosen.withColumnsRenamed({"delivery": "before", "record": "old"})
        .join(steps, "before")
        .select("delivery", "station_id", "old")
    )
    moved = ~(F.col("old.lat").eqNullSafe(F.col("new.lat")) & F.col("old.lon").eqNullSafe(F.col("new.lon")))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(moved, "moved")
        .when(F.col("old.name") != F.col("new.name"), "renamed")
    )
    return (
        now.join(then, ["delivery", "station_id"], "full")
        .select("delivery", "station_id", change.alias("change"))
        .where("change is not null")
    )


def delivery_impact(deliveries: DataFrame, observations: DataFrame) -> DataFrame:
    """:func:`delivery_changes` with the number of readings each changed station has."""
    counts = observations.groupBy("station_id").agg(F.count(F.lit(1)).alias("observations"))
    return delivery_changes(deliveries).join(counts, "station_id", "left").select(
        "delivery", "station_id", "change", F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations")
    )
