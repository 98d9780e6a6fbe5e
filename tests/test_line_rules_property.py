"""Line statuses agree with a plain-Python statement of the rules on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationflow.operators import stations as ops

NUMBER = re.compile(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$")


def expected_status(line: str) -> str:
    """The catalog's line rules, written out step by step in Python."""
    if line.startswith('"USAF'):
        return "header"
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) != 11:
        return "bad_arity"
    if len(fields[0]) < 2 or len(fields[2]) < 2:
        return "short_field"
    if fields[6] == '""' or fields[7] == '""':
        return "missing_coordinate"
    if not NUMBER.match(fields[6][1:-1]) or not NUMBER.match(fields[7][1:-1]):
        return "bad_coordinate"
    return "ok"


# Pieces of made-up catalog lines, chosen to hit every rule and its edges.
PIECES = st.sampled_from(
    ['"', '""', ",", ",,", "A", "Ü", " ", "0", "12", "+", "-", ".", "e", "E5", "NaN", "Infinity", "nan", "inf",
     '"USAF', "N/A", "+40.699", "-074.172", "1O4", "\u0085", "\u2028"]
)
FIELD = st.lists(PIECES, max_size=4).map("".join)
QUOTED_NUMBER = st.sampled_from(['"+40.699"', '"-074.172"', '"NaN"', '"1e3"', '".5"', '"1.5\u0085"', '"1.5\u2028"', '"1."', '"+"', '""', '"x"'])


@st.composite
def catalog_lines(draw):
    if draw(st.booleans()):
        fields = [draw(FIELD) for _ in range(11)]
        fields[6] = draw(st.one_of(QUOTED_NUMBER, FIELD))
        fields[7] = draw(st.one_of(QUOTED_NUMBER, FIELD))
        return ",".join(fields) + draw(st.sampled_from(["", ",", ",,", ",x"]))
    return draw(FIELD)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(catalog_lines(), min_size=50, max_size=300))
def test_status_matches_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r["i"]: r["status"] for r in ops.with_line_status(df).select("i", "status").collect()}
    assert got == {i: expected_status(v) for i, v in enumerate(lines)}
