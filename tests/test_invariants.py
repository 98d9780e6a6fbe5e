"""Accounting laws between the queries, and independence from the partition count."""

from __future__ import annotations

import pytest

from stationflow.plans import catalog, enrichment, jobs, observations
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_every_catalog_line_is_header_parsed_or_rejected(spark, tables_dir):
    lines = catalog.scan_station_lines(spark, tables_dir).count()
    counts = {r["status"]: r["lines"] for r in catalog.line_status_counts(spark, tables_dir).collect()}
    parsed = catalog.parse_stations(spark, tables_dir).count()
    rejected = catalog.rejected_station_lines(spark, tables_dir).count()
    assert sum(counts.values()) == lines
    assert counts.get("header", 0) + parsed + rejected == lines


def test_every_reading_is_invalid_enriched_or_unmatched(spark, tables_dir):
    raw = observations.scan_observations(spark, tables_dir).count()
    invalid = observations.observation_validation(spark, tables_dir).count()
    typed = observations.type_observations(spark, tables_dir).count()
    enriched = enrichment.enrich_observations(spark, tables_dir).count()
    unmatched = enrichment.unmatched_observations(spark, tables_dir).count()
    assert raw == invalid + typed
    assert typed == enriched + unmatched
    recon = enrichment.observation_reconciliation(spark, tables_dir).first()
    assert tuple(recon) == (raw, invalid, enriched, unmatched)
    assert enrichment.count_unmatched_observations(spark, tables_dir).first()[0] == unmatched


def test_report_rows_equal_enriched_rows_and_cells_are_two_per_key(spark, tables_dir):
    enriched = enrichment.enrich_observations(spark, tables_dir).count()
    assert jobs.flat_report_load(spark, tables_dir).count() == enriched
    keys = enrichment.observation_row_keys(spark, tables_dir).select("row_key").distinct().count()
    assert enrichment.observation_cells(spark, tables_dir).count() == 2 * keys


def test_extremes_agree_across_queries(spark, tables_dir):
    extremes = enrichment.new_york_temperature_extremes(spark, tables_dir).first()
    box = enrichment.box_temperature_extremes(spark, tables_dir).first()
    by_year = enrichment.box_extremes_by_year(spark, tables_dir).collect()
    assert (box["min_temp"], box["max_temp"]) == (extremes["min_temp"], extremes["max_temp"])
    if by_year:
        assert min(r["min_temp"] for r in by_year) == extremes["min_temp"]
        assert max(r["max_temp"] for r in by_year) == extremes["max_temp"]
        assert sum(r["observations"] for r in by_year) == box["observations"]


def test_results_do_not_depend_on_the_partition_count(spark):
    tables_dir = data_dir("sf0.01")
    key = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            cells = enrichment.observation_cells(spark, tables_dir)
            runs.append(sorted(tuple(r) for r in cells.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", key)
    assert runs[0] == runs[1]
