"""Station series on small made-up rows: ties, missing values, empty tables, and feeds cut in different ways."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import climate, nearest, record_periods, series
from stationflow.operators.observations import invalid_reason, type_observations
from stationflow.plans import series as plans
from stationflow.plans import tables
from stationflow.sources.sinks import read_table
from stationflow.streaming import alarms, corrections
from stationflow.streaming.pipelines import read_batches
from tests.conftest import data_dir

OBSERVED = "station_id string, year int, month int, day int, mean_temp float"


def line(station, wban, name, begin, end):
    return f'"{station}","{wban}","{name}","US","NY","","+40.000","-074.000","+1.0","{begin}","{end}"'


def test_a_reading_gets_the_record_of_its_day(spark, scratch):
    lines = [
        line("010010", "1", "FIRST", "19900101", "19991231"),
        line("010010", "01", "SECOND", "19991231", "20051231"),
        line("010010", "2", "OTHER", "19900101", "20051231"),
        line("010010", "1", "NO DAY", "1990", "20991231"),
        line("010010", "", "NO WBAN", "19000101", "20991231"),
    ]
    catalog = spark.createDataFrame(list(enumerate(lines)), "line_number bigint, value string")
    days = [(1, 1990, 1, 1), (1, 1999, 12, 31), (1, 1999, 12, 31), (2, 2005, 12, 31), (1, 2006, 1, 1), (3, 1995, 1, 1), (1, 1999, 12, 40), (None, 1995, 1, 1)]
    rows = spark.createDataFrame([("010010", y, m, d, 1.0, w) for w, y, m, d in days], OBSERVED + ", wban_number bigint")
    found = plans.load_readings_by_record(spark, rows, catalog, f"{scratch}/found", f"{scratch}/unmatched")
    assert sorted((r.wban_number, r.year, r.day, r.name) for r in found.collect()) == [
        (1, 1990, 1, "FIRST"), (1, 1999, 31, "SECOND"), (1, 1999, 31, "SECOND"), (1, 1999, 40, "SECOND"), (2, 2005, 31, "OTHER"),
    ]
    assert read_table(spark, f"{scratch}/unmatched").count() == 3
    assert record_periods.with_valid_record(rows, catalog.limit(0)).where("record is null").count() == len(days)
    salted = record_periods.with_valid_record(rows, catalog, max_broadcast_bytes=0)
    assert salted.where("record is not null").count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_typed_reading_is_clean_or_suspect(spark, scratch, folder):
    raw = tables.raw_observations(spark, data_dir(folder))
    suspect = plans.load_checked_readings(spark, raw, f"{scratch}/clean", f"{scratch}/suspect")
    assert suspect.count() + read_table(spark, f"{scratch}/clean").count() == raw.where(invalid_reason().isNull()).count()


def test_unusual_needs_ten_readings_and_a_clear_distance(spark):
    row = lambda station, day, temp, low=None, high=None: (1, station, 2000, 5, day, temp, low, high)
    rows = [row(1, d, 50.0 + d % 3) for d in range(1, 12)] + [row(1, 12, 90.0), row(1, 13, math.nan), row(1, 32, 50.0), row(1, 14, 50.0, 51.0), row(1, 15, 50.0, 9999.9, math.nan)]
    rows += [row(2, d, 50.0) for d in range(1, 9)] + [row(2, 9, 90.0)]
    readings = spark.createDataFrame(rows, schemas.RAW_OBSERVATIONS)
    found = {(r.station_number, r.day): r.reason for r in series.with_suspicion(readings).where("reason is not null").collect()}
    assert found == {(1, 12): "unusual", (1, 13): "not_finite", (1, 32): "impossible_date", (1, 14): "outside_extremes"}
    assert series.with_suspicion(readings.limit(0)).count() == 0


def test_a_lasting_shift_is_found(spark):
    months = [(y, m) for y in range(2000, 2004) for m in range(1, 13)]
    moved = [("moved", y, m, d, 10.0 * m + (5.0 if (y, m) >= (2002, 1) else 0.0)) for y, m in months for d in (1, 2)]
    level = [("level", y, m, 1, 10.0 * m) for y, m in months]
    short = [("short", 2000 + n // 12, n % 12 + 1, 1, float(n)) for n in range(23)]
    rows = spark.createDataFrame([*moved, *level, *short, ("moved", 2000, 1, 3, math.nan)], OBSERVED)
    (step,) = series.step_changes(rows).collect()
    assert (step.station_id, step.months, step.year, step.month) == ("moved", 48, 2002, 1)
    assert step.after_temp - step.before_temp == pytest.approx(5.0) and step.explained == pytest.approx(1.0)
    assert series.step_changes(rows.limit(0)).count() == 0


def test_a_neighbour_that_is_no_number_stays_out_of_its_own_comparison(spark):
    stations = spark.createDataFrame([(s, s, 40.5, -74.5) for s in "ABC"], schemas.STATIONS)
    for odd in (math.nan, math.inf):
        rows = spark.createDataFrame([("A", 2000, 1, 1, odd), ("B", 2000, 1, 1, 10.0), ("C", 2000, 1, 1, 20.0)], OBSERVED)
        assert {r.station_id: r.neighbour_temp for r in climate.neighbour_check(rows, stations).collect()}["A"] == 15.0


def test_estimates_take_the_nearest_stations_with_a_value(spark):
    stations = spark.createDataFrame([("A", "", 0.0, 10.0), ("B", "", 0.0, 11.0), ("C", "", 0.0, 9.0), ("D", "", 0.0, 60.0)], schemas.STATIONS)
    known = [(s, 2000, 1, d, t) for s, t in (("A", 10.0), ("B", 20.0), ("C", 30.0), ("D", 0.0)) for d in (1, 2)]
    rows = spark.createDataFrame([*known, ("B", 2000, 1, 3, 23.0), ("C", 2000, 1, 3, 30.0), ("D", 2000, 1, 3, 90.0)], OBSERVED)
    holes = spark.createDataFrame([("A", 2000, 1, 3, 0.0), ("A", 2000, 1, 3, 0.0), ("A", 2000, 1, 1, 0.0), ("A", 2000, 1, 4, 0.0)], OBSERVED)
    (one,) = series.missing_estimates(rows, holes, stations, k=1).collect()
    assert (one.station_id, one.day, one.neighbours, one.estimated_temp) == ("A", 3, 1, pytest.approx(10 + 2))
    (two,) = series.missing_estimates(rows, holes, stations, k=2).collect()
    assert (two.neighbours, two.estimated_temp) == (2, pytest.approx(10 + (2 + 0) / 2))


def drained(spark, scratch, name, portions, run):
    """Let a stream take up the portions one after the other, restarted for each."""
    work = os.path.join(scratch, name)
    for portion in portions:
        portion.write.mode("append").parquet(f"{work}/landing")
        run(spark.readStream.schema(schemas.READING_FEED).parquet(f"{work}/landing"), work).awaitTermination()
    return work


def test_alarms_do_not_depend_on_how_the_feed_is_cut(spark, scratch):
    feed = spark.read.parquet(tables.table_path(data_dir("sf0.001"), tables.READING_FEED))
    run = lambda arriving, work: alarms.silent_station_alarms(arriving, f"{work}/alarms", f"{work}/spells", f"{work}/checkpoint")
    part, middle = F.pmod(F.hash("report_id"), F.lit(3)), feed.agg(F.percentile("received_at", F.lit(0.5))).first()[0]
    found = {}
    cuts = {"whole": [feed], "in-order": [feed.where(F.col("received_at") < middle), feed.where(F.col("received_at") >= middle)], "mixed": [feed.where(part == n) for n in (2, 0, 1)]}
    for name, portions in cuts.items():
        work = drained(spark, scratch, name, portions, run)
        found[name] = sorted(map(tuple, alarms.current_alarms(spark, f"{work}/alarms").collect()))
    assert found["whole"] and found["whole"] == found["in-order"] == found["mixed"]
    raised = read_batches(spark, f"{scratch}/in-order/alarms", alarms.ALARMS)
    assert raised.count() == len(found["in-order"]) and raised.where("not raised").count() == 0


def test_month_revisions_of_hourly_portions_equal_those_of_the_whole_feed(spark, scratch):
    feed = spark.read.parquet(tables.table_path(data_dir("sf0.001"), tables.READING_FEED))
    odd = [(10**9 + i, 10**15 + hour, 7, 7, 2011, 1, day, temp) for i, (hour, day, temp) in enumerate([(1, 1, 5.0), (1, 2, math.nan), (2, 2, 7.0), (2, 1, 5.0), (3, 1, math.inf), (4, 1, 5.0), (4, 1, 6.0)])]
    feed = feed.unionByName(spark.createDataFrame(odd, schemas.READING_FEED))
    run = lambda arriving, work: corrections.revise_months(arriving, f"{work}/revisions", f"{work}/days", f"{work}/checkpoint")
    middle = feed.agg(F.percentile("received_at", F.lit(0.5))).first()[0]
    early, late = feed.where(F.col("received_at") < middle), feed.where(F.col("received_at") >= middle)
    revisions = {}
    for name, portions in {"whole": [feed], "portions": [early, late, early]}.items():
        table = f"{drained(spark, scratch, name, portions, run)}/revisions"
        rows = read_batches(spark, table, schemas.MONTH_REVISIONS).collect()
        revisions[name] = {tuple(r)[:-2]: (r.days, repr(round(r.mean_temp, 6))) for r in rows}
        assert len(rows) == len(revisions[name])
    assert revisions["whole"] == revisions["portions"]
    own = sorted((hour - 10**15, *figures) for (station, *_, hour), figures in revisions["whole"].items() if station == "000007")
    assert own == [(1, 2, "nan"), (2, 2, "6.0"), (3, 2, "inf"), (4, 2, "6.5")]
    last = corrections.last_reports(type_observations(feed, on_error="drop", keep=["wban_number", "received_at", "report_id"]))
    anew = {tuple(r)[:4]: r.n for r in last.groupBy(*corrections.STATION_MONTH).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert anew == {key[:4]: revisions["whole"][key][0] for key in sorted(revisions["whole"], key=lambda k: k[4])}


def test_nearest_stations_match_all_pairs(spark):
    # Made-up places: a crowded town, a shared point with more stations than neighbours asked for, both poles and the date line.
    draw = random.Random(5)
    places = [(round(draw.uniform(-90, 90), 3), round(draw.uniform(-180, 180), 3)) for _ in range(120)]
    places += [(48 + draw.randrange(40) / 1000, 11 + draw.randrange(40) / 1000) for _ in range(80)]
    places += [(10.0, 20.0)] * 9 + [(0.0, 179.999), (0.0, -179.999), (0.0, 180.0), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0)]
    rows = [(f"{n:06d}", *place) for n, place in enumerate(places)]

    def kilometres(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, place) for place in (a, b))
        half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    stations = spark.createDataFrame(rows, "station_id string, lat double, lon double")
    found = {}
    for r in nearest.nearest_stations(stations, 4).collect():
        found.setdefault(r.station_id, {})[r.place] = (round(r.distance_km, 3), r.neighbour_id)
    for station, *place in rows:
        expected = sorted((round(kilometres(place, other), 3), name) for name, *other in rows if name != station)[:4]
        assert [found[station][n] for n in (1, 2, 3, 4)] == expected and len(found[station]) == 4
    few = nearest.nearest_stations(stations.where("station_id < '000003'"), 4)
    assert few.count() == 6 and nearest.nearest_stations(stations.limit(0)).count() == 0


def test_reach_holds_the_nearest_stations_and_few_others(spark):
    draw = random.Random(3)
    lines = {place: [draw.random() for _ in range(2000)] for place in range(20)} | {20: [0.5, 0.25], 21: [0.125] * 9}
    pairs = spark.createDataFrame([(p, f"{n:06d}", x) for p, found in lines.items() for n, x in enumerate(found)], "place int, station string, away double")
    found = {r.place: r.reach for r in series.reach(pairs, ["place"], 5).collect()}
    inside = {place: sum(x <= found[place] for x in line) for place, line in lines.items()}
    assert inside[20] == 2 and inside[21] == 9 and all(5 <= inside[place] < 60 for place in range(20))


def test_outages_lie_between_two_reports(spark):
    days = [("a", 1, 2000, 1, 1), ("a", 1, 2000, 1, 1), ("a", 1, 2000, 2, 1), ("a", 1, 2000, 2, 31), ("a", 1, 2000, 3, 2), ("a", 2, 2000, 1, 15), ("b", None, 2001, 1, 1), ("b", None, 2003, 1, 1)]
    rows = spark.createDataFrame(days, "station_id string, wban_number bigint, year int, month int, day int")
    found = {(r.station_id, r.wban_number, str(r.first_day), str(r.last_day), r.days) for r in series.outages(rows).collect()}
    assert found == {("a", 1, "2000-01-02", "2000-01-31", 30), ("b", None, "2001-01-02", "2002-12-31", 729)}
    assert series.outages(rows, least_days=29).count() == 3 and series.outages(rows.limit(0)).count() == 0
