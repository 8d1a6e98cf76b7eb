"""Placeholder handling, number parsing and UTC calendar arithmetic as column expressions.

In the catalogue a zero means "unknown" for year, cost, revenue and popularity, so a value is
*known* only when it is neither NULL nor 0. Raw text fields are blank when they are missing,
empty or a single space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# What the text of a number may hold.
NUMBER_CHARACTERS = "0123456789+-.eE \t"
SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known(*cols: str | Column) -> Column:
    """True when every column is non-NULL and non-zero (never NULL itself).

    Written as plain comparisons so that, used as a filter, it reaches the Parquet scan as
    ``IsNotNull`` and ``Not(EqualTo(..., 0))`` pushed filters.
    """
    checks = [_col(c).isNotNull() & (_col(c) != 0) for c in cols]
    return reduce(lambda a, b: a & b, checks)


def strip_cr(c: str | Column) -> Column:
    """The line without a trailing carriage return (files written with CRLF endings).

    A suffix test and a substring, cheaper per row than a regular expression.
    """
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True for a missing field, an empty field or a field of exactly one space.

    The field is referenced once, so an expensive field expression is evaluated once per row.
    """
    return F.coalesce(_col(c), F.lit("")).isin("", " ")


def to_number(c: str | Column, data_type: str | DataType) -> Column:
    """Parse field text as a number, ignoring surrounding white space; anything else is NULL.

    Only digits, signs, a decimal point and an exponent make a number: "12k", "NaN", "inf", "4.5f"
    and "0x1p3" are nothing, though a cast alone would accept most of them. "4.0" is not a bigint.
    Missing, empty and all-space fields are NULL too, so blank fields need no separate test.
    """
    plain = F.translate(_col(c), NUMBER_CHARACTERS, "") == ""
    return F.when(plain, _col(c).try_cast(data_type))


def utc_date(epoch_seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: str | Column) -> Column:
    """The UTC calendar year of an epoch-seconds value."""
    return F.year(utc_date(epoch_seconds))


def day_start(epoch_seconds: str | Column) -> Column:
    """Epoch seconds rounded down to UTC midnight."""
    return (F.floor(_col(epoch_seconds) / SECONDS_PER_DAY) * SECONDS_PER_DAY).cast("bigint")
