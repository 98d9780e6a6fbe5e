"""Typing, lookup, box, keys, cells, labels and report rows on small hand-built inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import cells as cell_ops
from stationflow.operators import enrichment, geo, observations
from stationflow.operators.report import to_report, with_labels

RAW = "wban_number bigint, station_number bigint, year bigint, month bigint, day bigint, " \
    "mean_temp double, min_temperature double, max_temperature double"
ENRICHED = "station_id string, year int, month int, day int, mean_temp float, name string, lat float, lon float"


def f32(x):
    return float(np.float32(x))


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_month_comes_from_month_and_ids_are_padded(spark):
    df = raw(spark, [(1, 10010, 2010, 3, 7, 23.456, None, None), (1, 12345678, 2010, 12, 31, 5.0, None, None)])
    got = sorted(tuple(r) for r in observations.type_observations(df).collect())
    assert got == [("010010", 2010, 3, 7, f32(23.456)), ("12345678", 2010, 12, 31, 5.0)]


def test_invalid_reading_fails_or_is_dropped(spark):
    df = raw(spark, [(1, 1, 2010, 1, 1, None, None, None), (1, 2, 2010, 1, 1, 3.0, None, None)])
    with pytest.raises(PySparkException):
        observations.type_observations(df, on_error="fail").collect()
    assert observations.type_observations(df, on_error="drop").count() == 1


def test_quarantine_names_first_failing_column(spark):
    rows = [
        (1, None, None, 1, 1, None, None, None),
        (1, 5, 2**31, 1, 1, 1.0, None, None),
        (1, 5, 2000, 1, -(2**31) - 1, None, None, None),
        (1, 5, 2000, 4, 31, None, None, None),
        (1, 5, 2000, 4, 31, 1.0, None, None),
    ]
    got = [r["reason"] for r in observations.observation_validation(raw(spark, rows)).collect()]
    assert sorted(got) == ["day", "mean_temp", "station_number", "year"]


def test_integer_id_matches_padded_catalog_id_but_text_does_not(spark):
    lookup = spark.createDataFrame([("010010", "JAN MAYEN", 70.933, -8.667)], "station_id string, name string, lat float, lon float")
    obs = observations.type_observations(raw(spark, [(1, 10010, 2010, 1, 1, 1.0, None, None)]))
    assert enrichment.enrich(obs, lookup).count() == 1
    text_obs = spark.createDataFrame([("10010", 2010, 1, 1, 1.0)], schemas.OBSERVATIONS)
    assert enrichment.enrich(text_obs, lookup).count() == 0
    assert enrichment.unmatched_observations(text_obs, lookup).count() == 1


def test_unknown_station_counts_observations_not_ids(spark):
    lookup = spark.createDataFrame([], schemas.STATIONS)
    obs = spark.createDataFrame([("777777", 2010, 1, d, 1.0) for d in (1, 2, 3)], schemas.OBSERVATIONS)
    unmatched = enrichment.unmatched_observations(obs, lookup)
    assert enrichment.count_unmatched(unmatched).first()[0] == 3
    assert enrichment.distinct_unknown_stations(unmatched).first()[0] == 1


def test_box_is_strict_and_single_precision(spark):
    rows = [
        ("a", 2010, 1, 1, 1.0, "edge-n", 41.753876, -73.0),
        ("b", 2010, 1, 1, 1.0, "edge-s", 39.753876, -73.0),
        ("c", 2010, 1, 1, 1.0, "edge-w", 40.0, -74.978777),
        ("d", 2010, 1, 1, 1.0, "edge-e", 40.0, -72.978777),
        ("e", 2010, 1, 1, 2.0, "corner", 41.7, -73.0),
    ]
    df = spark.createDataFrame(rows, ENRICHED)
    assert [r["name"] for r in geo.filter_box(df).collect()] == ["corner"]
    assert geo.box_bounds() == (39.753875732421875, 41.753875732421875, -74.97877502441406, -72.97877502441406)


def test_empty_box_gives_one_row_of_nulls(spark):
    df = spark.createDataFrame([], ENRICHED)
    assert [tuple(r) for r in geo.temperature_extremes(geo.filter_box(df)).collect()] == [(None, None)]


def test_extremes_widen_exactly_and_witnesses_keep_ties(spark):
    rows = [("a", 2010, 1, 1, 23.456, "A", 40.7, -74.0), ("b", 2010, 1, 2, 23.456, "B", 40.7, -74.0),
            ("c", 2010, 1, 3, -1.5, "C", 40.7, -74.0)]
    df = spark.createDataFrame(rows, ENRICHED)
    ext = geo.temperature_extremes(df).first()
    assert (ext["min_temp"], ext["max_temp"]) == (-1.5, 23.45599937438965)
    witnesses = sorted((r["extreme"], r["station_id"]) for r in geo.extremes_witnesses(df).collect())
    assert witnesses == [("max", "a"), ("max", "b"), ("min", "c")]


def test_golden_key_label_report_and_cells(spark):
    row = ("x", 2015, 9, 28, 23.456, "testStation", 23.456789, -42.101234)
    df = spark.createDataFrame([row], ENRICHED)
    keyed = cell_ops.with_row_key(df).first()
    assert keyed["row_key"] == "+023.4568|-042.1012|2015-09-28"
    labels = with_labels(df).first()
    assert labels["label"] == "2015-09-28: 23.46 @ testStation: +023.4568|-042.1012"
    assert labels["station_label"] == "testStation: +023.4568|-042.1012"
    report = to_report(df).first()
    assert tuple(report) == ("testStation", 2015, 9, 28, 23.456)
    cells = sorted(tuple(r) for r in cell_ops.to_cells(cell_ops.with_row_key(df), 7).collect())
    assert cells == [
        ("+023.4568|-042.1012|2015-09-28", "location", "Station Name", "testStation", 7),
        ("+023.4568|-042.1012|2015-09-28", "weather", "mean_temp", "23.456", 7),
    ]


def test_key_rounding_is_half_up_from_shortest_text(spark):
    df = spark.createDataFrame(
        [("x", 2004, 2, 29, 5.0, "n", 0.03125, -0.00001)], ENRICHED
    )
    assert cell_ops.with_row_key(df).first()["row_key"] == "+000.0313|-000.0000|2004-02-29"
    assert cell_ops.place_prefix(0.03125, -0.00001) == "+000.0313|-000.0000|"
    assert cell_ops.place_prefix(40.699, -74.172) == "+040.6990|-074.1720|"


def test_cell_text_uses_shortest_float_form(spark):
    df = spark.createDataFrame([(5.0,), (1e-4,), (23.456,)], "t float")
    assert [r[0] for r in df.select(F.col("t").cast("string")).collect()] == ["5.0", "1.0E-4", "23.456"]


def test_colliding_keys_keep_one_observation_for_both_cells(spark):
    rows = [("a", 2010, 1, 1, 1.0, "A", 40.7, -74.0), ("b", 2010, 1, 1, 9.0, "B", 40.7, -74.0)]
    df = spark.createDataFrame(rows, ENRICHED)
    cells = {r["qualifier"]: r["value"] for r in cell_ops.to_cells(cell_ops.with_row_key(df), 1).collect()}
    assert cells == {"Station Name": "B", "mean_temp": "9.0"}


def test_impossible_dates(spark):
    rows = [("a", 2004, 4, 31, 1.0), ("b", 2004, 2, 29, 1.0), ("c", 1900, 2, 29, 1.0), ("d", 2000, 2, 29, 1.0),
            ("e", 2001, 2, 30, 1.0), ("f", 2001, 13, 1, 1.0)]
    df = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    assert sorted(r["station_id"] for r in observations.impossible_dates(df).collect()) == ["a", "c", "e", "f"]


def test_station_year_coverage_counts_real_days_once(spark):
    rows = [("a", 2004, 2, 29, 1.0), ("a", 2004, 2, 29, 2.0), ("a", 2004, 4, 31, 1.0), ("a", 2005, 1, 1, 1.0),
            ("b", 1900, 2, 29, 1.0)]
    df = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    got = {(r["station_id"], r["year"]): (r["readings"], r["days"], r["coverage"])
           for r in observations.station_year_coverage(df).collect()}
    assert got == {("a", 2004): (3, 1, 1 / 366), ("a", 2005): (1, 1, 1 / 365), ("b", 1900): (1, 0, 0.0)}


def test_precomputed_place_gives_the_same_keys_and_labels(spark):
    rows = [
        ("a", 2015, 9, 28, 23.456, "testStation", 23.456789, -42.101234),
        ("b", 2004, 2, 29, 5.0, "n", 0.03125, -0.00001),
        ("c", -5, 123, 7, -0.125, "neg", -0.0, 179.99995),
        ("d", 1999, 1, 1, 1e-4, "odd", float("nan"), float("inf")),
        ("e", 10000, 1, 1, 12345678.0, "big", 1e20, -1e-30),
    ]
    df = spark.createDataFrame(rows, ENRICHED)
    with_place = enrichment.with_place(df)
    plain = sorted(tuple(r) for r in with_labels(cell_ops.with_row_key(df)).select("station_id", "row_key", "station_label", "label").collect())
    fast = sorted(tuple(r) for r in with_labels(cell_ops.with_row_key(with_place)).select("station_id", "row_key", "station_label", "label").collect())
    assert fast == plain


def test_station_days_reported_once_are_dropped_before_the_others_are_summed_up(spark):
    days = [(7, 1, 5.0), (7, 1, 5.0), (7, 1, 6.0), (7, 1, None), (7, 2, 5.0), (7, 3, None), (7, 3, None), (7, 4, float("nan")), (7, 4, float("nan")), (None, 5, 1.0), (None, 5, 1.0)]
    found = observations.repeated_station_days(raw(spark, [(None, station, 2000, 1, day, temp, None, None) for station, day, temp in days]))
    assert sorted((r.day, r.reports, r.temps) for r in found.collect()) == [(1, 4, 2), (3, 2, 0), (4, 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter (isnotnull(reports") < plan.index("Window")
