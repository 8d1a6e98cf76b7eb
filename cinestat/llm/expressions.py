"""Column-expression helpers for work inside one text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A plain reference inside a lambda would compute the whole expression for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(text: Column) -> Column:
    """``text`` with NULL as the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))
