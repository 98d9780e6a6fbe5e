"""Line rules of the station catalog, on small hand-built lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stationflow.operators import stations as ops
from stationflow.operators.enrichment import station_lookup

GOOD = '"010010","","JAN MAYEN(NOR-NAVY)","","","","+70.933","-008.667","","",""'


def line(id_='"999710"', name='"LIBAVA"', lat='"+49.670"', lon='"+017.480"', tail=""):
    return ",".join([id_, '""', name, '""', '""', '""', lat, lon, '""', '""', '""']) + tail


def status_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r["status"] for r in ops.with_line_status(df).select("status").collect()]


def test_known_lines_parse(spark):
    lines = spark.createDataFrame(
        [('"USAF","","","","","","","","","",""',), (GOOD,), (line(),)], "value string"
    )
    got = sorted(tuple(r) for r in ops.parse_stations(lines).collect())
    assert got == [
        ("010010", "JAN MAYEN(NOR-NAVY)", float(np.float32(70.933)), float(np.float32(-8.667))),
        ("999710", "LIBAVA", float(np.float32(49.67)), float(np.float32(17.48))),
    ]


def test_each_rule(spark):
    cases = {
        '"USAF","WBAN"': "header",
        "": "bad_arity",
        line(name='"A, B"'): "bad_arity",
        ",".join(['"1"'] * 10): "bad_arity",
        line(tail=",,"): "ok",
        line(name=""): "short_field",
        line(id_='"'): "short_field",
        line(name='""'): "ok",
        line(lat='""'): "missing_coordinate",
        line(lon='""'): "missing_coordinate",
        line(lat='"N/A"'): "bad_coordinate",
        line(lat='"inf"'): "bad_coordinate",
        line(lat='"nan"'): "bad_coordinate",
        line(lat='"+1O4.250"'): "bad_coordinate",
        line(lat='"-"'): "bad_coordinate",
        line(lat=""): "bad_coordinate",
        line(lat='"NaN"'): "ok",
        line(lat='"-Infinity"'): "ok",
        line(lat='"1e3"'): "ok",
        line(lat="+70.933"): "ok",
    }
    assert status_of(spark, list(cases)) == list(cases.values())


def test_unquoted_coordinate_loses_both_ends(spark):
    lines = spark.createDataFrame([(line(lat="+70.933"),)], "value string")
    assert ops.parse_stations(lines).first()["lat"] == float(np.float32(70.93))


def test_empty_quoted_name_and_unicode_kept(spark):
    lines = spark.createDataFrame([(line(name='""'),), (line(name='"GRATIL QÜINWEN AAF  "'),)], "value string")
    names = sorted(r["name"] for r in ops.parse_stations(lines).collect())
    assert names == ["", "GRATIL QÜINWEN AAF  "]


def test_rejected_lines_partition_the_input(spark):
    values = [GOOD, '"USAF"', "", line(lat='"N/A"'), line(name=""), line(lat='""')]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    rejected = {r["value"]: r["reason"] for r in ops.rejected_station_lines(lines).collect()}
    assert rejected == {
        "": "bad_arity",
        line(lat='"N/A"'): "bad_coordinate",
        line(name=""): "short_field",
        line(lat='""'): "missing_coordinate",
    }
    counts = {r["status"]: r["lines"] for r in ops.line_status_counts(lines).collect()}
    assert sum(counts.values()) == len(values)


def test_one_record_per_id_is_whole_and_stable(spark):
    rows = [("1", "A", 9.0, 9.0), ("1", "B", 1.0, 1.0), ("1", "A", 1.0, 9.5), ("2", "Z", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "station_id string, name string, lat float, lon float")
    for parts in (1, 3, 8):
        got = {r["station_id"]: tuple(r)[1:] for r in station_lookup(df.repartition(parts)).collect()}
        assert got == {"1": ("B", 1.0, 1.0), "2": ("Z", 0.0, 0.0)}


def test_coordinate_anomalies(spark):
    rows = [("a", "n", 91.0, 0.0), ("b", "n", 0.0, 0.0), ("c", "n", float("nan"), 1.0), ("d", "n", 90.0, -180.0)]
    df = spark.createDataFrame(rows, "station_id string, name string, lat float, lon float")
    got = {r["station_id"]: r["issue"] for r in ops.station_coordinate_anomalies(df).collect()}
    assert got == {"a": "out_of_range", "b": "zero_placeholder", "c": "out_of_range"}


def test_duplicate_ids_count_records(spark):
    rows = [("1", "A", 1.0, 1.0), ("1", "A", 1.0, 1.0), ("1", "a", 1.0, 1.0), ("2", "B", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "station_id string, name string, lat float, lon float")
    got = [tuple(r) for r in ops.duplicate_station_ids(df).select("station_id", "lines", "records").collect()]
    assert got == [("1", 3, 2)]


def test_status_plan_stays_in_generated_code(spark):
    lines = spark.createDataFrame([(GOOD,)], "value string")
    plan = ops.parse_stations(lines.where(F.lit(True)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
