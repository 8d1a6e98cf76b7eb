"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    return value


def _key(row):
    return repr(row)


def same_values(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_equal(actual: list, expected: list, ordered: bool = False) -> None:
    left = [_norm(r) for r in actual]
    right = [_norm(r) for r in expected]
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert same_values(x, y), f"row {i} differs: {x} vs {y}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    """``df`` holds the same rows as ``sql`` (in the same order if ``ordered``)."""
    assert_rows_equal(df.collect(), duckdb_rows(data_dir, sql), ordered)
