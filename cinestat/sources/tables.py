"""Locating and reading the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``movies.parquet``, ``ratings.parquet`` ...).
Reads are lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw drop stored as a table of text lines (column ``line``)."""
    return read_table(spark, data_dir, name).select("line")
