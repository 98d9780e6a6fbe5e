"""Text expressions for the station catalog and the cell table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end with \z, since $ also matches before a final line terminator.

# A number as the catalog writes it: optional sign, digits with an optional
# decimal point, optional exponent. The exact spellings NaN and Infinity are
# numbers too; lower-case nan, inf and N/A are not.
FLOAT_LITERAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# A plain decimal number as stored in cell values: optional sign, digits with
# an optional decimal point and an optional exponent (the exponent form is how
# very small or very large single-precision values print).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line at every comma, quoted or not, dropping trailing empty fields.

    Spark's ``split`` keeps trailing empty strings, so trailing commas are cut
    off first; the field count then matches a plain comma split that discards
    them (``a,b,,`` has two fields).
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def strip_ends(text: Column) -> Column:
    """Drop the first and the last character, whatever they are.

    Catalog fields are quoted, and the quotes are removed positionally rather
    than trimmed, so an unquoted field loses its own first and last
    character. Texts shorter than two characters give an empty string.
    """
    return F.substring(text, F.lit(2), F.length(text) - F.lit(2))


def is_float_literal(text: Column) -> Column:
    """True when ``text`` is a number by :data:`FLOAT_LITERAL_PATTERN`."""
    return F.coalesce(text.rlike(FLOAT_LITERAL_PATTERN), F.lit(False))


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number by :data:`DECIMAL_PATTERN`."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
