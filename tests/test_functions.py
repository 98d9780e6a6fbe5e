"""Column functions against the formatting they stand in for."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationflow.functions import date_text, split_fields, strip_ends, zero_padded


def test_zero_padding_matches_format_string_for_every_sign_and_length(spark):
    values = [0, 7, 42, 999, 99999, 100000, 999999, 1000000, 12345678, -1, -5, -123456, -(2**63), 2**63 - 1, None]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    for width in (2, 4, 6):
        rows = df.select(zero_padded(F.col("n"), width).alias("fast"), F.format_string(f"%0{width}d", "n").alias("slow"), "n").collect()
        for r in rows:
            expected = None if r["n"] is None else r["slow"]
            assert r["fast"] == expected, (width, r)


def test_date_text_pads_and_never_truncates(spark):
    df = spark.createDataFrame([(2004, 2, 29), (5, 1, 1), (12345, 123, 7), (-5, -1, 0)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_text(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == ["2004-02-29", "0005-01-01", "12345-123-07", "-005--1-00"]


def test_split_drops_trailing_empty_fields_and_strip_removes_ends(spark):
    df = spark.createDataFrame([("a,b,,",), (",a",), ("",), ('"x"',), ("x",)], "v string")
    rows = df.select(F.size(split_fields(F.col("v"))).alias("n"), strip_ends(F.col("v")).alias("s")).collect()
    assert [r["n"] for r in rows] == [2, 2, 1, 1, 1]
    assert [r["s"] for r in rows] == [",b,", "", "", "x", ""]
