"""Comma-split text: lines cut at every comma, with double quotes as ordinary characters.

This is how hand-written line jobs see a file: a quoted comma shifts later fields, and a field
is picked by position. Numeric fields that are blank (missing, empty or one space) are NULL;
other text is parsed ignoring surrounding white space, and anything that is not a plain number
of the column's type is NULL. Text fields keep their exact text, quotes included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cinestat.functions.cleaning import strip_cr, to_number


def field_columns(
    line: Column, schema: StructType, positions: dict[str, int] | None = None, sep: str = ","
) -> list[Column]:
    """Typed columns for the fields of ``line``; ``positions`` maps a column to its field index."""
    parts = F.split(strip_cr(line), re.escape(sep), -1)
    out = []
    for index, field in enumerate(schema.fields):
        raw = F.get(parts, (positions or {}).get(field.name, index))
        if isinstance(field.dataType, StringType):
            out.append(raw.alias(field.name))
        else:
            out.append(to_number(raw, field.dataType).alias(field.name))
    return out


def split_fields(lines: DataFrame, schema: StructType, line_col: str = "line", sep: str = ",") -> DataFrame:
    """One row per line (empty lines included), fields by position as the columns of ``schema``."""
    return lines.select(*field_columns(F.col(line_col), schema, sep=sep))


def read_delimited_text(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read text files at ``path`` and cut every line at each ``sep`` into the columns of ``schema``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return split_fields(lines, schema, sep=sep)
