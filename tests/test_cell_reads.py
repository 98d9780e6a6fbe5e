"""Cell-table reads and checks on small hand-built versions, including malformed keys."""

from __future__ import annotations

from stationflow import schemas
from stationflow.operators import cells as ops


def versions(spark, rows):
    return spark.createDataFrame(rows, schemas.CELLS)


ROWS = [
    ("+040.6990|-074.1720|1985-04-27", "weather", "mean_temp", "50.0", 1),
    ("+040.6990|-074.1720|1985-04-27", "weather", "mean_temp", "52.0", 2),
    ("+040.6990|-074.1720|1985-04-27", "location", "Station Name", "HAVKAR BAY INTL", 2),
    ("+040.6990|-074.1720|1985-1985-27", "weather", "mean_temp", "40.0", 1),
    ("-000.5000|-000.5000|2004-02-29", "weather", "mean_temp", "10.0", 1),
    ("-000.5000|-000.5000|2004-02-29", "weather", "max_temp", "99.0", 1),
    ("-000.5000|-000.5000|2004-02-30", "weather", "mean_temp", "not a number", 1),
    ("no pipes at all", "weather", "mean_temp", "7.0", 1),
    ("+1e20|+000.0000|2004-01-01", "weather", "mean_temp", "3.0", 1),
]


def test_place_summary_counts_malformed_dates_with_their_place(spark):
    view = ops.current_view(versions(spark, ROWS))
    got = {r["place"]: (r["days"], r["min_temp"], r["max_temp"]) for r in ops.place_temperature_summary(view).collect()}
    assert got == {
        "+040.6990|-074.1720": (2, 40.0, 52.0),
        "-000.5000|-000.5000": (1, 10.0, 10.0),
        "+1e20|+000.0000": (1, 3.0, 3.0),
    }


def test_grid_floors_negative_coordinates(spark):
    view = ops.current_view(versions(spark, ROWS))
    got = {(r["grid_lat"], r["grid_lon"]): r["cells"] for r in ops.grid_temperature_summary(view).collect()}
    assert got == {(40, -75): 2, (-1, -1): 1}


def test_incomplete_rows_and_legacy_keys(spark):
    v = versions(spark, ROWS)
    incomplete = {r["row_key"]: (r["has_location"], r["has_mean_temp"]) for r in ops.incomplete_cell_rows(ops.current_view(v)).collect()}
    assert "+040.6990|-074.1720|1985-04-27" not in incomplete
    assert incomplete["-000.5000|-000.5000|2004-02-29"] == (False, True)
    assert incomplete["+1e20|+000.0000|2004-01-01"] == (False, True)
    legacy = {r["row_key"]: r["versions"] for r in ops.legacy_key_cells(v).collect()}
    assert legacy == {"+040.6990|-074.1720|1985-1985-27": 1, "-000.5000|-000.5000|2004-02-30": 1, "no pipes at all": 1}


def test_key_range_is_byte_order_and_prefix_is_exact(spark):
    view = ops.current_view(versions(spark, ROWS))
    in_range = {r["row_key"] for r in ops.cells_in_key_range(view, "+", "-").collect()}
    assert in_range == {
        "+040.6990|-074.1720|1985-04-27",
        "+040.6990|-074.1720|1985-1985-27",
        "+1e20|+000.0000|2004-01-01",
    }
    open_ended = {r["row_key"] for r in ops.cells_in_key_range(view, "-").collect()}
    assert open_ended == {"-000.5000|-000.5000|2004-02-29", "-000.5000|-000.5000|2004-02-30", "no pipes at all"}
    place = {r["row_key"] for r in ops.cells_for_place(view, 40.699, -74.172).collect()}
    assert place == {"+040.6990|-074.1720|1985-04-27", "+040.6990|-074.1720|1985-1985-27"}


def test_current_view_plus_superseded_is_every_version(spark):
    v = versions(spark, ROWS)
    assert ops.current_view(v).count() + ops.superseded_versions(v).count() == v.count()
