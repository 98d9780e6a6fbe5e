"""Column expressions shared by the operators.

All of them are built from native Spark SQL functions, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""
from stationflow.functions.formats import (
    PLACE_COLUMN,
    coordinate_pair_text,
    date_text,
    float_text,
    observation_label,
    observation_label_from_station_label,
    row_key,
    row_key_from_place,
    station_label,
    station_label_from_place,
    zero_padded,
)
from stationflow.functions.text import (
    DECIMAL_PATTERN,
    FLOAT_LITERAL_PATTERN,
    is_decimal,
    is_float_literal,
    split_fields,
    strip_ends,
)

__all__ = [
    "PLACE_COLUMN",
    "DECIMAL_PATTERN",
    "FLOAT_LITERAL_PATTERN",
    "coordinate_pair_text",
    "date_text",
    "float_text",
    "is_decimal",
    "is_float_literal",
    "observation_label",
    "observation_label_from_station_label",
    "row_key",
    "row_key_from_place",
    "split_fields",
    "station_label",
    "station_label_from_place",
    "strip_ends",
    "zero_padded",
]
