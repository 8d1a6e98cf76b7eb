"""Exact round trips: rows written as CSV by Python's csv module parse back unchanged."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinestat.schemas import MOVIES
from cinestat.sources.csv import parse_csv_lines
from cinestat.sources.text import split_fields
from tests.compare import assert_rows_equal

# Text without line breaks (a line is one record); empty text stands for NULL, so it is excluded.
TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"),
    min_size=1,
    max_size=30,
)
INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
INT64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)
SCORE = st.floats(allow_nan=False, allow_infinity=False, width=64)

MOVIE_ROW = st.tuples(
    st.one_of(st.none(), INT64),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), INT32),
    st.one_of(st.none(), INT32),
    st.one_of(st.none(), INT64),
    st.one_of(st.none(), INT64),
    st.one_of(st.none(), SCORE),
)


def _csv_line(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(["" if v is None else repr(v) if isinstance(v, float) else v for v in row])
    return buffer.getvalue()


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(MOVIE_ROW, min_size=1, max_size=40))
def test_csv_lines_round_trip(spark, rows):
    lines = spark.createDataFrame([(_csv_line(r),) for r in rows], "line string")
    assert_rows_equal(parse_csv_lines(lines, MOVIES).collect(), rows, ordered=True)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(MOVIE_ROW, min_size=1, max_size=40))
def test_comma_split_round_trip_without_commas(spark, rows):
    # With no comma inside a text field, cutting at every comma reads the fields back exactly.
    clean = [tuple(v.replace(",", ";") if isinstance(v, str) else v for v in r) for r in rows]
    text_rows = [",".join("" if v is None else repr(v) if isinstance(v, float) else str(v) for v in r) for r in clean]
    lines = spark.createDataFrame([(t,) for t in text_rows], "line string")
    # Text fields come back as written, so a missing text reads as an empty field.
    expected = [tuple("" if v is None and i in (1, 2) else v for i, v in enumerate(r)) for r in clean]
    assert_rows_equal(split_fields(lines, MOVIES).collect(), expected, ordered=True)
