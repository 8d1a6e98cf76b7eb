"""Text renderings of result rows for the plain-text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _piece(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("None"))


def tuple_text(*parts: Column | str | tuple) -> Column:
    """Render values as a nested tuple line, e.g. ``(1996, (862, Toy Story))``.

    A Python tuple among ``parts`` becomes a nested parenthesised group. NULL prints as None.
    """
    pieces = []
    for p in parts:
        pieces.append(tuple_text(*p) if isinstance(p, tuple) else _piece(p))
    return F.concat(F.lit("("), F.concat_ws(", ", *pieces), F.lit(")"))


def plain_float_text(c: Column | str) -> Column:
    """A double as plain decimal text, the way a Python tuple line prints it (``71241256.653``,
    ``3.5``, ``12.0``) for magnitudes from 1e-4 to 1e16; other values keep Spark's rendering.

    The digits are those Spark gives the value; they are laid out without an exponent by way of
    a wide decimal and trailing zeros are dropped.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(c.try_cast("decimal(38,21)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    in_range = (F.abs(c) >= 1e-4) & (F.abs(c) < 1e16)
    return F.when(in_range, plain).otherwise(c.cast("string"))


def quoted_text(c: Column | str) -> Column:
    """A string as a Python literal (``'Toy Story'``, ``"Ocean's Eleven"``), NULL as None, so
    tuple lines can be read back unambiguously even when names hold commas or brackets.

    Single quotes are used unless the text holds a single quote and no double quote; backslashes,
    tabs, line feeds, carriage returns and the chosen quote are escaped.
    """
    c = F.col(c) if isinstance(c, str) else c
    body = c
    for raw, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(raw), F.lit(escaped))
    use_double = c.contains("'") & ~c.contains('"')
    single = F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), body, F.lit('"'))
    return F.when(c.isNull(), F.lit("None")).when(use_double, double).otherwise(single)
