"""Readers for Parquet tables, raw CSV and comma-split text, and the file sinks."""

from cinestat.sources.csv import parse_csv_lines, read_csv
from cinestat.sources.sinks import write_new_parquet, write_single_csv, write_single_text
from cinestat.sources.tables import read_lines, read_table, table_path
from cinestat.sources.text import read_delimited_text, split_fields

__all__ = [
    "parse_csv_lines",
    "read_csv",
    "read_delimited_text",
    "read_lines",
    "read_table",
    "split_fields",
    "table_path",
    "write_new_parquet",
    "write_single_csv",
    "write_single_text",
]
