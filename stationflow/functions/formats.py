"""Text forms of keys, labels and cell values.

The layouts below are fixed by the stored data, so they are stated here
once: a coordinate prints as ``%+09.4f`` (sign, zero padding to nine
characters, four decimals), a date as ``%04d-%02d-%02d``, and parts of a row
key are joined by a pipe.

``format_string`` formats a FLOAT column from its single-precision value, the
same way the cell table was always written: the float is widened to double
and rounded half up from the shortest decimal text of that double
(``0.03125`` gives ``+000.0313``). A FLOAT cast to text gives the shortest
decimal that reads back as the same float (``5`` gives ``5.0``, and values
below 0.001 or from 10,000,000 up use the exponent form ``1.0E-4``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinate layout in row keys and labels: latitude, pipe, longitude.
COORDINATE_PAIR_FORMAT = "%+09.4f|%+09.4f"
# Date layout in row keys and labels.
DATE_FORMAT = "%04d-%02d-%02d"
# Full row key: place first, then date, so one place is one key prefix.
ROW_KEY_FORMAT = COORDINATE_PAIR_FORMAT + "|" + DATE_FORMAT
# Readable station label: name, colon, blank, coordinate pair.
STATION_LABEL_FORMAT = "%s: " + COORDINATE_PAIR_FORMAT
# Readable observation label: date, colon, blank, temperature, " @ ", station label.
OBSERVATION_LABEL_FORMAT = DATE_FORMAT + ": %.2f @ " + STATION_LABEL_FORMAT


def coordinate_pair_text(lat: Column, lon: Column) -> Column:
    """``lat|lon`` in the row-key form, from FLOAT columns."""
    return F.format_string(COORDINATE_PAIR_FORMAT, lat, lon)


def row_key(lat: Column, lon: Column, year: Column, month: Column, day: Column) -> Column:
    """Cell-table row key: place, then date (``+023.4568|-042.1012|2015-09-28``)."""
    return F.concat(coordinate_pair_text(lat, lon), F.lit("|"), date_text(year, month, day))


def station_label(name: Column, lat: Column, lon: Column) -> Column:
    """``name: +lat|+lon`` with the coordinates in row-key form."""
    return F.format_string(STATION_LABEL_FORMAT, name, lat, lon)


def observation_label(
    year: Column, month: Column, day: Column, mean_temp: Column, name: Column, lat: Column, lon: Column
) -> Column:
    """``yyyy-mm-dd: t.tt @ station label`` for one enriched observation."""
    return F.format_string(OBSERVATION_LABEL_FORMAT, year, month, day, mean_temp, name, lat, lon)


def float_text(value: Column) -> Column:
    """Shortest decimal text of a FLOAT that reads back as the same float."""
    return value.cast("float").cast("string")


def zero_padded(value: Column, width: int) -> Column:
    """``%0<width>d`` of an integer column, as ``format_string`` prints it.

    Non-negative values take a fast path (``lpad`` of the decimal text when
    it is shorter than ``width``, the text itself otherwise, since ``%0Nd``
    never truncates); only negative values go through ``format_string``.
    """
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value >= 10 ** (width - 1), text)
        .when(value >= 0, F.lpad(text, width, "0"))
        .otherwise(F.format_string(f"%0{width}d", value))
    )


def date_text(year: Column, month: Column, day: Column) -> Column:
    """``yyyy-mm-dd`` of integer date parts, as ``%04d-%02d-%02d`` prints them."""
    return F.concat(zero_padded(year, 4), F.lit("-"), zero_padded(month, 2), F.lit("-"), zero_padded(day, 2))


# Name of the precomputed ``lat|lon`` text that a station lookup can carry (see ``with_place``).
PLACE_COLUMN = "place"


def row_key_from_place(place: Column, year: Column, month: Column, day: Column) -> Column:
    """:func:`row_key` from a precomputed ``lat|lon`` text; only the date is formatted per row."""
    return F.concat(place, F.lit("|"), date_text(year, month, day))


def station_label_from_place(name: Column, place: Column) -> Column:
    """:func:`station_label` from a precomputed ``lat|lon`` text (a missing name prints as ``null``)."""
    return F.concat(F.coalesce(name, F.lit("null")), F.lit(": "), place)


def observation_label_from_station_label(
    year: Column, month: Column, day: Column, mean_temp: Column, label: Column
) -> Column:
    """:func:`observation_label` from an already formatted station label."""
    return F.concat(
        date_text(year, month, day), F.lit(": "), F.format_string("%.2f", mean_temp), F.lit(" @ "), label
    )
