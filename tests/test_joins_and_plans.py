"""The salted lookup join agrees with the broadcast join; plans prune, push down and stay in the JVM."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from stationflow.operators import joins
from stationflow.plans import enrichment, observations, tables
from tests.conftest import data_dir


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def skewed(spark):
    # A made-up fact table where one key holds half of the rows, plus a few cold keys and an unknown one.
    facts = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("999999"))
        .when(F.col("id") % 7 == 0, F.lit("unknown"))
        .otherwise((F.col("id") % 13).cast("string"))
        .alias("station_id"),
        F.col("id").alias("n"),
    )
    lookup = spark.createDataFrame(
        [("999999", "placeholder")] + [(str(i), f"s{i}") for i in range(13)], "station_id string, name string"
    )
    return facts, lookup


def test_hot_keys_finds_the_heavy_key(skewed):
    facts, _ = skewed
    assert joins.hot_keys(facts, "station_id", share=0.2, fraction=0.5) == ["999999"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_broadcast_join(skewed, how):
    facts, lookup = skewed
    expected = sorted_rows(joins.lookup_join(facts, lookup, "station_id", how))
    salted = joins.lookup_join(facts, lookup, "station_id", how, max_broadcast_bytes=0, hot=["999999"])
    assert sorted_rows(salted.select(*expected and salted.columns)) == expected
    detected = joins.lookup_join(facts, lookup, "station_id", how, max_broadcast_bytes=0)
    assert sorted_rows(detected) == expected


def test_salted_join_spreads_the_hot_key(spark, skewed):
    facts, lookup = skewed
    # Small sides would be broadcast or coalesced by the session; force the shuffle join under test.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = joins.salted_join(facts, lookup, "station_id", "inner", ["999999"], buckets=16)
        tasks = salted.withColumn("task", F.spark_partition_id()).where(F.col("station_id") == "999999")
        per_task = tasks.groupBy("task").count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 2000


def test_estimated_bytes_grows_with_text(spark):
    short = spark.createDataFrame([("a",)] * 10, "s string")
    long = spark.createDataFrame([("a" * 500,)] * 10, "s string")
    assert joins.estimated_bytes(long) > joins.estimated_bytes(short) + 4000


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_enrichment_broadcasts_the_lookup_and_prunes_the_scan(spark, capsys):
    text = plan_text(enrichment.enrich_observations(spark, data_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "ReadSchema: struct<station_number:bigint,year:bigint,month:bigint,day:bigint,mean_temp:double>" in text


def test_box_query_broadcasts_under_a_catalog_too_large_to_broadcast(spark, capsys, monkeypatch):
    """Only the stations in the box decide the join, so the readings are never shuffled."""
    monkeypatch.setattr(enrichment.tables, "lookup_bound", lambda *_: 1 << 40)
    text = plan_text(enrichment.new_york_temperature_extremes(spark, data_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def plan_sections(text: str) -> list[str]:
    """The per-node detail blocks of a formatted plan, each starting with ``(n) Name``."""
    return re.split(r"\n(?=\(\d+\) )", text)


def test_box_filter_moves_to_the_station_side(spark, capsys):
    text = plan_text(enrichment.new_york_temperature_extremes(spark, data_dir("sf0.01")), capsys)
    sections = plan_sections(text)
    readings_scan = [s for s in sections if "Scan parquet" in s.split("\n")[0] and "daily_weather" in s]
    assert readings_scan and all("lat" not in s for s in readings_scan)
    box_filters = [s for s in sections if s.split("\n")[0].split(" ", 1)[1].startswith("Filter") and "39.75387" in s]
    assert box_filters


def test_tables_helpers_name_the_three_tables():
    assert tables.table_path("/x/", tables.CELL_VERSIONS) == "/x/cell_versions.parquet"
