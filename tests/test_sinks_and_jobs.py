"""Report load, cell store versions, compaction and the whole job, in fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import cells as cell_ops
from stationflow.plans import enrichment, jobs, tables
from stationflow.sources import cell_store, versions
from stationflow.sources.catalog import scan_station_lines
from stationflow.sources.sinks import load_report, read_table
from tests.conftest import data_dir


def cells_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CELLS)


def view_of(spark, store):
    return sorted(tuple(r) for r in cell_ops.current_view(cell_store.read_cell_versions(spark, store)).collect())


def test_report_load_replaces_earlier_rows(spark, scratch):
    path = os.path.join(scratch, "report")
    first = spark.createDataFrame([("a", 1, 1, 1, 1.0)], schemas.REPORT)
    second = spark.createDataFrame([("b", 2, 2, 2, 2.0)], schemas.REPORT)
    load_report(first, path)
    load_report(second, path)
    back = read_table(spark, path)
    assert back.schema == schemas.REPORT
    assert [tuple(r) for r in back.collect()] == [("b", 2, 2, 2, 2.0)]


def test_a_half_written_version_is_never_read(spark, scratch):
    path = os.path.join(scratch, "report")
    load_report(spark.createDataFrame([("a", 1, 1, 1, 1.0)], schemas.REPORT), path)
    # A made-up leftover of a stopped load: a newer version folder without its commit marker.
    os.makedirs(os.path.join(path, "v=000001"))
    assert [r["stationName"] for r in read_table(spark, path).collect()] == ["a"]
    load_report(spark.createDataFrame([("b", 2, 2, 2, 2.0)], schemas.REPORT), path)
    assert [r["stationName"] for r in read_table(spark, path).collect()] == ["b"]


def test_report_load_creates_empty_table_with_schema(spark, scratch):
    path = os.path.join(scratch, "report")
    load_report(spark.createDataFrame([], schemas.REPORT), path)
    assert read_table(spark, path).schema == schemas.REPORT


def test_cell_versions_newest_wins_and_untouched_keys_survive(spark, scratch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1), ("B", "f", "q", "b1", 1)]))
    cell_store.append_cells(spark, store, cells_df(spark, [("B", "f", "q", "b2", 2), ("C", "f", "q", "c2", 2)]), 2)
    assert view_of(spark, store) == [("A", "f", "q", "a1", 1), ("B", "f", "q", "b2", 2), ("C", "f", "q", "c2", 2)]


def test_rerun_with_same_ts_writes_the_run_once(spark, scratch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1)]))
    run = cells_df(spark, [("A", "f", "q", "a2", 5)])
    cell_store.append_cells(spark, store, run, 5)
    cell_store.append_cells(spark, store, run, 5)
    assert cell_store.read_cell_versions(spark, store).count() == 2
    assert view_of(spark, store) == [("A", "f", "q", "a2", 5)]


def test_new_cell_wins_at_equal_ts(spark):
    stored = cells_df(spark, [("A", "f", "q", "zzz-old", 5)])
    new = cells_df(spark, [("A", "f", "q", "aaa-new", 5)])
    assert [r["value"] for r in cell_ops.merge_versions(stored, new).collect()] == ["aaa-new"]


def test_new_cell_stays_visible_at_equal_ts(spark, scratch):
    """The returned view, a later read and a compaction all show the repaired value."""
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "location", "Station Name", "zzz-old", 5)]))
    keyed = spark.createDataFrame([("A", "aaa-new", 1.0)], "row_key string, name string, mean_temp float")
    expected = [("A", "location", "Station Name", "aaa-new", 5), ("A", "weather", "mean_temp", "1.0", 5)]
    assert sorted(map(tuple, jobs.upsert_cells(spark, store, keyed, 5).collect())) == expected
    assert view_of(spark, store) == expected
    assert sorted(map(tuple, jobs.compact_cell_store(spark, store).collect())) == expected
    assert view_of(spark, store) == expected


def test_missing_store_fails_before_writing(spark, scratch):
    store = os.path.join(scratch, "absent")
    with pytest.raises(cell_store.CellStoreMissing):
        jobs.upsert_cells(spark, store, spark.createDataFrame([], "row_key string, name string, mean_temp float"), 1)
    assert not os.path.exists(store)


def test_compaction_keeps_view_and_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "cells")
    rows = [("A", "f", "q", "a1", 1), ("A", "f", "q", "a2", 2), ("B", "g", "x", "b", 3)]
    cell_store.create_cell_store(spark, store, cells_df(spark, rows))
    before = view_of(spark, store)
    compacted = jobs.compact_cell_store(spark, store)
    assert sorted(tuple(r) for r in compacted.collect()) == before
    jobs.compact_cell_store(spark, store)
    assert view_of(spark, store) == before


def test_cells_written_during_a_compaction_stay_visible(spark, scratch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1)]))
    cell_store.append_cells(spark, store, cells_df(spark, [("A", "f", "q", "a2", 2)]), 2)
    repaired = cells_df(spark, [("A", "f", "q", "a2 repaired", 4)])

    def compact_slowly(versions):
        cell_store.append_cells(spark, store, cells_df(spark, [("B", "f", "q", "b3", 3)]), 3)
        # The compaction has closed the time 2, so a repair of that run needs a newer one.
        with pytest.raises(cell_store.RunTooOld):
            cell_store.append_cells(spark, store, repaired, 2)
        cell_store.append_cells(spark, store, repaired, 4)
        return cell_ops.current_view(versions)

    cell_store.compact_cells(spark, store, compact_slowly)
    expected = [("A", "f", "q", "a2 repaired", 4), ("B", "f", "q", "b3", 3)]
    assert view_of(spark, store) == expected
    assert cell_store.stale_folders(spark, store) == [os.path.join(store, "bases/cutoff=0"), os.path.join(store, "runs/ts=2")]
    jobs.compact_cell_store(spark, store)
    assert view_of(spark, store) == expected
    assert cell_store.read_cell_versions(spark, store).count() == 2


def test_a_run_that_a_compaction_overtakes_while_it_writes_is_refused(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1)]))
    cell_store.append_cells(spark, store, cells_df(spark, [("B", "f", "q", "b6", 6)]), 6)
    write = versions.write_version

    def write_slowly(df, folder, schema=None):
        if folder.endswith("runs/ts=5"):
            jobs.compact_cell_store(spark, store)
        return write(df, folder, schema)

    monkeypatch.setattr(versions, "write_version", write_slowly)
    late = cells_df(spark, [("A", "f", "q", "a5", 5)])
    with pytest.raises(cell_store.RunTooOld):
        cell_store.append_cells(spark, store, late, 5)
    cell_store.append_cells(spark, store, late.withColumn("ts", F.lit(7).cast("bigint")), 7)
    assert view_of(spark, store) == [("A", "f", "q", "a5", 7), ("B", "f", "q", "b6", 6)]


def test_a_compaction_that_stopped_changes_nothing(spark, scratch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1)]))
    cell_store.append_cells(spark, store, cells_df(spark, [("A", "f", "q", "a2", 2)]), 2)

    def stop(versions):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        cell_store.compact_cells(spark, store, stop)
    assert view_of(spark, store) == [("A", "f", "q", "a2", 2)]
    cell_store.append_cells(spark, store, cells_df(spark, [("A", "f", "q", "a3", 3)]), 3)
    jobs.compact_cell_store(spark, store)
    assert view_of(spark, store) == [("A", "f", "q", "a3", 3)]


def test_as_of_view(spark):
    rows = [("A", "f", "q", "a1", 1), ("A", "f", "q", "a2", 5), ("B", "f", "q", "b", 9)]
    versions = cells_df(spark, rows)
    assert sorted(tuple(r) for r in cell_ops.view_as_of(versions, 4).collect()) == [("A", "f", "q", "a1", 1)]
    assert cell_ops.view_as_of(versions, 0).count() == 0
    assert cell_ops.superseded_versions(versions).count() == 1


def test_invalid_observations_stop_the_job_before_any_sink(spark, scratch):
    tables_dir = data_dir("sf0.001")
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, tables.versions(spark, tables_dir))
    job = jobs.JobPaths(
        station_lines=tables.table_path(tables_dir, tables.STATION_LINES),
        observations=tables.table_path(tables_dir, tables.DAILY_WEATHER),
        cell_store=store,
        report=os.path.join(scratch, "report"),
        work=os.path.join(scratch, "work"),
    )
    invalid = spark.read.parquet(job.observations).where("mean_temp IS NULL OR station_number IS NULL").count()
    if invalid == 0:
        pytest.skip("these tables hold no invalid reading")
    with pytest.raises(jobs.InvalidObservations):
        jobs.run_weather_job(spark, job, ts=1, on_error="fail", lines_format="parquet")
    assert not os.path.exists(job.report)
    assert read_table(spark, job.quarantine).count() == invalid


def test_whole_job_metrics_sinks_and_rerun(spark, scratch):
    tables_dir = data_dir("sf0.001")
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, tables.versions(spark, tables_dir))
    stored = tables.versions(spark, tables_dir).count()
    job = jobs.JobPaths(
        station_lines=tables.table_path(tables_dir, tables.STATION_LINES),
        observations=tables.table_path(tables_dir, tables.DAILY_WEATHER),
        cell_store=store,
        report=os.path.join(scratch, "report"),
        work=os.path.join(scratch, "work"),
    )
    ts = tables.DEFAULT_RUN_TS
    metrics = jobs.run_weather_job(spark, job, ts, on_error="drop", lines_format="parquet").first()
    expected = enrichment.new_york_temperature_extremes(spark, tables_dir).first()
    unknown = enrichment.count_unmatched_observations(spark, tables_dir).first()[0]
    assert tuple(metrics) == (unknown, expected["min_temp"], expected["max_temp"])

    enriched = enrichment.enrich_observations(spark, tables_dir)
    assert read_table(spark, job.report).count() == enriched.count()
    keys = cell_ops.with_row_key(enriched).select("row_key").distinct().count()
    assert cell_store.read_cell_versions(spark, store).count() == stored + 2 * keys

    again = jobs.run_weather_job(spark, job, ts, on_error="drop", lines_format="parquet").first()
    assert tuple(again) == tuple(metrics)
    assert read_table(spark, job.report).count() == enriched.count()
    assert cell_store.read_cell_versions(spark, store).count() == stored + 2 * keys


def test_text_catalog_reads_the_same_lines_as_the_table(spark, scratch):
    tables_dir = data_dir("sf0.001")
    table = tables.lines(spark, tables_dir)
    text_path = os.path.join(scratch, "catalog")
    table.coalesce(1).write.text(text_path)
    from_text = scan_station_lines(spark, text_path)
    assert sorted(r["value"] for r in from_text.collect()) == sorted(r["value"] for r in table.collect())

    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, tables.versions(spark, tables_dir))
    job = jobs.JobPaths(
        station_lines=text_path,
        observations=tables.table_path(tables_dir, tables.DAILY_WEATHER),
        cell_store=store,
        report=os.path.join(scratch, "report"),
        work=os.path.join(scratch, "work"),
    )
    metrics = jobs.run_weather_job(spark, job, tables.DEFAULT_RUN_TS, on_error="drop").first()
    expected = enrichment.new_york_temperature_extremes(spark, tables_dir).first()
    assert (metrics["min_temp"], metrics["max_temp"]) == (expected["min_temp"], expected["max_temp"])


def test_stale_folders_are_listed_not_removed(spark, scratch):
    store = os.path.join(scratch, "cells")
    cell_store.create_cell_store(spark, store, cells_df(spark, [("A", "f", "q", "a1", 1)]))
    run = cells_df(spark, [("A", "f", "q", "a2", 5)])
    first = cell_store.append_cells(spark, store, run, 5)
    cell_store.append_cells(spark, store, run, 5)
    assert cell_store.stale_folders(spark, store) == [first]
    jobs.compact_cell_store(spark, store)
    stale = cell_store.stale_folders(spark, store)
    assert stale == [os.path.join(store, "bases/cutoff=0"), os.path.join(store, "runs/ts=5")]
    assert all(os.path.exists(p) for p in stale)
    assert view_of(spark, store) == [("A", "f", "q", "a2", 5)]
