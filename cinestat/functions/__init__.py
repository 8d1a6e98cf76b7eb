"""Column expressions shared by the queries (all JVM-side, no Python UDFs)."""

from cinestat.functions.cleaning import (
    day_start,
    is_blank,
    known,
    strip_cr,
    to_number,
    utc_year,
)
from cinestat.functions.formatting import plain_float_text, quoted_text, tuple_text

__all__ = [
    "day_start",
    "is_blank",
    "known",
    "plain_float_text",
    "quoted_text",
    "strip_cr",
    "to_number",
    "tuple_text",
    "utc_year",
]
