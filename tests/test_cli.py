"""The command-line runner resolves a query, converts parameters and writes the result."""

from __future__ import annotations

import os

import pytest

from cinestat.__main__ import main, parse_params, resolve
from cinestat.plans import popularity


def test_resolve_and_parameters():
    function = resolve("popularity.q4_most_popular")
    assert function is popularity.q4_most_popular
    assert parse_params(function, ["after=2000", "genre=Drama"]) == {"after": 2000, "genre": "Drama"}
    with pytest.raises(SystemExit):
        parse_params(function, ["nope=1"])


def test_runs_a_query_to_parquet(spark, scratch, small_dir):
    out = os.path.join(scratch, "popular")
    main(["popularity.q4_most_popular", "--data", small_dir, "--out", out, "--param", "after=2000"])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.release_year > 2000 for r in rows)
