"""Headerless CSV with standard quoting, read with Spark's CSV parser.

Rules: double quotes enclose a field and a doubled quote inside stands for one; empty lines give
no row; a trailing carriage return is not part of the line; fields are taken by position, missing
trailing fields are NULL and extra ones ignored. Empty fields are NULL. Numbers that do not parse
as the column's type are NULL (no row is dropped for a bad value); text is kept as written.
A field that opens a quote and never closes it swallows the rest of its line, so the fields after
it are NULL.

Every field is first read as text and converted afterwards, so one bad number never nulls the
other fields of its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinestat.functions.cleaning import strip_cr, to_number

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "mode": "PERMISSIVE",
}


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def _typed(fields: DataFrame, schema: StructType) -> DataFrame:
    columns: list[Column] = []
    for field in schema.fields:
        raw = F.col(field.name)
        if isinstance(field.dataType, StringType):
            columns.append(F.when(raw == "", F.lit(None)).otherwise(raw).alias(field.name))
        else:
            columns.append(to_number(raw, field.dataType).alias(field.name))
    return fields.select(*columns)


def csv_fields(line: Column, schema: StructType) -> Column:
    """Struct of the fields of a CSV line without its line end, as text, named as in ``schema``."""
    return F.from_csv(line, ", ".join(f"`{f.name}` STRING" for f in schema.fields), CSV_OPTIONS)


def split_csv_lines(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """The fields of CSV lines (one line per row) as text, named as in ``schema``."""
    line = strip_cr(F.col(line_col))
    return (
        lines.select(line.alias("_line"))
        .where(F.col("_line") != "")
        .select(csv_fields(F.col("_line"), schema).alias("_fields"))
        .select("_fields.*")
    )


def parse_csv_lines(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Parse a DataFrame of CSV lines (one line per row) into typed rows of ``schema``."""
    return _typed(split_csv_lines(lines, schema, line_col), schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless CSV files at ``path`` into typed rows of ``schema``."""
    raw = spark.read.options(**CSV_OPTIONS).schema(_as_text(schema)).csv(path)
    return _typed(raw, schema)
