"""Streams over several deliveries, stopped and restarted, end with the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import cells as cell_ops
from stationflow.operators.enrichment import enrich, station_lookup_from_lines, unmatched_observations
from stationflow.operators.geo import filter_box, temperature_extremes
from stationflow.operators.observations import type_observations
from stationflow.operators.report import to_report
from stationflow.operators.stations import parse_stations, rejected_station_lines
from stationflow.plans import catalog, streams, tables
from stationflow.sources import cell_store
from stationflow.sources.catalog import stream_station_lines
from stationflow.sources.observations import stream_observations
from stationflow.streaming import pipelines
from tests.conftest import data_dir


def as_delivery_files(df, staging, landing, parts, suffix, write):
    """Split ``df`` into ``parts`` single files, keeping every row once; return their landing names."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    moves = []
    for p in range(parts):
        folder = os.path.join(staging, f"delivery-{p}")
        write(tagged.where(F.col("_part") == p).drop("_part").coalesce(1), folder)
        (part,) = [n for n in os.listdir(folder) if n.startswith("part-")]
        moves.append((os.path.join(folder, part), os.path.join(landing, f"delivery-{p}{suffix}")))
    os.makedirs(landing, exist_ok=True)
    return moves


def deliver(spark, raw, landing, parts, staging):
    """Put ``parts`` Parquet delivery files of the readings into ``landing`` at once."""
    for src, dst in as_delivery_files(raw, staging, landing, parts, ".parquet", lambda d, f: d.write.parquet(f)):
        os.rename(src, dst)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def setup(spark, scratch):
    tables_dir = data_dir("sf0.001")
    raw = tables.raw_observations(spark, tables_dir)
    lookup_path = os.path.join(scratch, "stations")
    station_lookup_from_lines(tables.lines(spark, tables_dir)).write.parquet(lookup_path)
    return tables_dir, raw, spark.read.parquet(lookup_path)


def readings(spark, landing):
    return stream_observations(spark, landing, pattern="*.parquet", max_files_per_trigger=1)


def test_enrichment_and_unmatched_streams_survive_a_restart(spark, scratch):
    _, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    moves = as_delivery_files(
        raw, os.path.join(scratch, "staging"), landing, 3, ".parquet", lambda d, f: d.write.parquet(f)
    )
    report, quarantine, unmatched = (os.path.join(scratch, n) for n in ("report", "quarantine", "unmatched"))
    ck_report, ck_unmatched = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    for p in range(3):
        os.rename(*moves[p])
        pipelines.enrichment_stream(readings(spark, landing), lookup, report, quarantine, ck_report).awaitTermination()
        pipelines.unmatched_stream(readings(spark, landing), lookup, unmatched, ck_unmatched).awaitTermination()
    typed = type_observations(raw, on_error="drop")
    assert rows(pipelines.read_batches(spark, report, schemas.REPORT)) == rows(to_report(enrich(typed, lookup)))
    assert rows(pipelines.read_batches(spark, unmatched, schemas.OBSERVATIONS)) == rows(
        unmatched_observations(typed, lookup)
    )
    invalid = raw.count() - typed.count()
    assert pipelines.read_batches(spark, quarantine, schemas.QUARANTINE).count() == invalid


def test_extremes_stream_is_monotone_and_ends_at_batch_extremes(spark, scratch):
    _, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    deliver(spark, raw, landing, 4, os.path.join(scratch, "staging"))
    table, ck = os.path.join(scratch, "extremes"), os.path.join(scratch, "ck")
    pipelines.extremes_stream(readings(spark, landing), lookup, table, ck).awaitTermination()
    snapshots = [df.first() for _, df in pipelines.extremes_snapshots(spark, table)]
    snapshots = [r for r in snapshots if r["min_temp"] is not None]
    for a, b in zip(snapshots, snapshots[1:]):
        assert b["min_temp"] <= a["min_temp"] and b["max_temp"] >= a["max_temp"]
    expected = temperature_extremes(filter_box(enrich(type_observations(raw, on_error="drop"), lookup))).first()
    assert tuple(pipelines.current_extremes(spark, table).first()) == tuple(expected)


def test_cell_upsert_stream_writes_increasing_ts_and_batch_key_set(spark, scratch):
    tables_dir, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    deliver(spark, raw, landing, 2, os.path.join(scratch, "staging"))
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, tables.versions(spark, tables_dir))
    newest_before = tables.versions(spark, tables_dir).agg(F.max("ts")).first()[0]
    ck = os.path.join(scratch, "ck")
    pipelines.cell_upsert_stream(spark, readings(spark, landing), lookup, store, ck).awaitTermination()
    view = cell_ops.current_view(cell_store.read_cell_versions(spark, store))
    keyed = cell_ops.with_row_key(enrich(type_observations(raw, on_error="drop"), lookup))
    written = view.where(F.col("ts") > newest_before).select("row_key").distinct()
    assert written.exceptAll(keyed.select("row_key").distinct()).count() == 0
    assert keyed.select("row_key").distinct().exceptAll(written).count() == 0


def test_stream_batch_after_another_run_is_the_newest(spark, scratch):
    """Made-up readings: a stream batch, then a run with a later time, then another batch."""
    place = spark.createDataFrame([("010010", "A", 1.0, 2.0)], schemas.STATIONS)
    landing, store, ck = (os.path.join(scratch, n) for n in ("landing", "cells", "ck"))
    cell_store.create_cell_store(spark, store, spark.createDataFrame([], schemas.CELLS))

    def batch(temp):
        row = {"station_number": 10010, "wban_number": 1, "year": 2001, "month": 2, "day": 3, "mean_temp": temp}
        spark.createDataFrame([row], schemas.RAW_OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)
        pipelines.cell_upsert_stream(spark, readings(spark, landing), place, store, ck).awaitTermination()

    def temperature():
        view = cell_ops.current_view(cell_store.read_cell_versions(spark, store))
        return view.where("family = 'weather'").select("value", "ts").first()

    batch(1.0)
    keyed = cell_ops.with_row_key(spark.createDataFrame([(2001, 2, 3, 2.0, "A", 1.0, 2.0)], "year int, month int, day int, mean_temp float, name string, lat float, lon float"))
    cell_store.append_cells(spark, store, cell_ops.to_cells(keyed, temperature()["ts"] + 10**9), temperature()["ts"] + 10**9)
    assert temperature()["value"] == "2.0"
    batch(3.0)
    assert temperature()["value"] == "3.0"
    known = {}
    first = pipelines._batch_ts(spark, store, ck, 1, known)
    assert pipelines._batch_ts(spark, store, ck, 1, known) == first == temperature()["ts"]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_whole_tables(spark, scratch, files):
    """A table can be one file or a folder of several; each stream ends at its batch query's result."""
    for name in (tables.DAILY_WEATHER, tables.STATION_LINES):
        table = spark.read.parquet(tables.table_path(data_dir("sf0.001"), name))
        table.repartition(files).write.parquet(tables.table_path(scratch, name))
    report = to_report(tables.enriched(spark, scratch))
    assert rows(streams.enrichment_stream(spark, scratch)) == rows(report)
    assert rows(streams.unmatched_stream(spark, scratch)) == rows(tables.unmatched(spark, scratch))
    assert rows(streams.extremes_stream(spark, scratch)) == rows(temperature_extremes(tables.enriched_in_box(spark, scratch)))
    assert rows(streams.station_lines_stream(spark, scratch)) == rows(catalog.parse_stations(spark, scratch))


def test_station_lines_stream_with_recurring_headers(spark, scratch):
    tables_dir = data_dir("sf0.001")
    lines = tables.lines(spark, tables_dir)
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    for p, (src, dst) in enumerate(
        as_delivery_files(lines, staging, landing, 2, ".csv", lambda d, f: d.write.text(f))
    ):
        with open(src, encoding="utf-8") as part, open(dst, "w", encoding="utf-8") as out:
            out.write('"USAF","WBAN","STATION NAME"\n' + part.read())
    stations, rejected = os.path.join(scratch, "stations"), os.path.join(scratch, "rejected")
    query = pipelines.station_lines_stream(
        stream_station_lines(spark, landing, pattern="*.csv", fmt="text"), stations, rejected, os.path.join(scratch, "ck")
    )
    query.awaitTermination()
    assert rows(pipelines.read_batches(spark, stations, schemas.STATIONS)) == rows(parse_stations(lines))
    assert rows(pipelines.read_batches(spark, rejected, schemas.REJECTED_LINES)) == rows(rejected_station_lines(lines))


def test_stream_keeps_its_first_lookup_across_restarts(spark, scratch):
    _, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    moves = as_delivery_files(raw, os.path.join(scratch, "staging"), landing, 2, ".parquet", lambda d, f: d.write.parquet(f))
    report, quarantine, ck = (os.path.join(scratch, n) for n in ("report", "quarantine", "ck"))
    os.rename(*moves[0])
    pipelines.enrichment_stream(readings(spark, landing), lookup, report, quarantine, ck).awaitTermination()
    renamed = lookup.withColumn("name", F.lit("a changed catalog"))
    os.rename(*moves[1])
    pipelines.enrichment_stream(readings(spark, landing), renamed, report, quarantine, ck).awaitTermination()
    names = pipelines.read_batches(spark, report, schemas.REPORT).where(F.col("stationName") == "a changed catalog")
    assert names.count() == 0
    typed = type_observations(raw, on_error="drop")
    assert pipelines.read_batches(spark, report, schemas.REPORT).count() == enrich(typed, lookup).count()


def test_streams_use_the_salted_join_above_the_broadcast_limit(spark, scratch):
    _, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    deliver(spark, raw, landing, 2, os.path.join(scratch, "staging"))
    unmatched, report = os.path.join(scratch, "unmatched"), os.path.join(scratch, "report")
    pipelines.unmatched_stream(
        readings(spark, landing), lookup, unmatched, os.path.join(scratch, "ck1"), max_broadcast_bytes=0
    ).awaitTermination()
    pipelines.enrichment_stream(
        readings(spark, landing), lookup, report, os.path.join(scratch, "q"), os.path.join(scratch, "ck2"),
        max_broadcast_bytes=0,
    ).awaitTermination()
    typed = type_observations(raw, on_error="drop")
    assert rows(pipelines.read_batches(spark, unmatched, schemas.OBSERVATIONS)) == rows(
        unmatched_observations(typed, lookup)
    )
    assert rows(pipelines.read_batches(spark, report, schemas.REPORT)) == rows(to_report(enrich(typed, lookup)))


def test_extremes_stream_resumes_from_its_state_after_a_restart(spark, scratch):
    _, raw, lookup = setup(spark, scratch)
    landing = os.path.join(scratch, "landing")
    moves = as_delivery_files(raw, os.path.join(scratch, "staging"), landing, 2, ".parquet", lambda d, f: d.write.parquet(f))
    table, ck = os.path.join(scratch, "extremes"), os.path.join(scratch, "ck")
    for move in moves:
        os.rename(*move)
        pipelines.extremes_stream(readings(spark, landing), lookup, table, ck).awaitTermination()
    expected = temperature_extremes(filter_box(enrich(type_observations(raw, on_error="drop"), lookup))).first()
    assert tuple(pipelines.current_extremes(spark, table).first()) == tuple(expected)
    assert len(pipelines.extremes_snapshots(spark, table)) == 2
