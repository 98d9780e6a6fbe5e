"""Deliveries and reports are taken up once each, in any order and any number of portions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import history
from stationflow.plans import deliveries, tables
from stationflow.sources.sinks import read_table
from stationflow.streaming import corrections
from stationflow.streaming.pipelines import read_batches
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_a_delivery_is_taken_up_once(spark, scratch):
    lines = tables.deliveries(spark, data_dir("sf0.001"))
    kept, rejected = os.path.join(scratch, "history"), os.path.join(scratch, "rejected")
    deliveries.take_up_deliveries(lines.where("delivery <= 2"), kept, rejected)
    deliveries.take_up_deliveries(lines, kept, rejected)
    deliveries.take_up_deliveries(lines, kept, rejected)
    assert rows_of(read_batches(spark, kept, schemas.STATION_HISTORY)) == rows_of(history.station_history(lines))
    assert rows_of(read_batches(spark, rejected, schemas.REJECTED_DELIVERY_LINES)) == rows_of(
        history.rejected_delivery_lines(lines)
    )


def test_reports_in_portions_of_any_order_end_alike(spark, scratch):
    feed = spark.read.parquet(tables.table_path(data_dir("sf0.001"), tables.READING_FEED))
    stations = history.newest_stations(tables.deliveries(spark, data_dir("sf0.001")))

    def take_up(name, portions):
        work = os.path.join(scratch, name)
        for portion in portions:
            portion.write.mode("append").parquet(f"{work}/landing")
            arriving = spark.readStream.schema(schemas.READING_FEED).parquet(f"{work}/landing")
            corrections.take_up_reports(arriving, f"{work}/reports", f"{work}/rejected", f"{work}/checkpoint").awaitTermination()
        corrections.publish_station_days(spark, f"{work}/reports", stations, f"{work}/current", f"{work}/unmatched")
        rejected = read_batches(spark, f"{work}/rejected", schemas.REJECTED_REPORTS).distinct()
        return [rows_of(df) for df in (read_table(spark, f"{work}/current"), read_table(spark, f"{work}/unmatched"), rejected)]

    part = F.pmod(F.hash("report_id"), F.lit(2))
    whole = take_up("whole", [feed])
    assert whole[0] and whole == take_up("portions", [feed.where(part == 1), feed.where(part == 0), feed.where(part == 1)])
