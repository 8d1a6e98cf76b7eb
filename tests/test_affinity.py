"""Pairs of movies, the rank by preferences and the cube against plain computations."""

from __future__ import annotations

import os
import random

import pytest

from cinestat.plans import cube
from tests.compare import duckdb_rows

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cube_counts_exactly_and_estimates_raters(spark, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.rating_cube(spark, folder).collect()}
    exact = {row[:6]: row[6:] for row in duckdb_rows(folder, cube.RATING_CUBE_SQL)}
    assert found.keys() == exact.keys()
    for key, (count, mean, raters) in exact.items():
        assert found[key][0] == count and found[key][1] == pytest.approx(mean)
        assert abs(found[key][2] - raters) <= (1 if raters < 20 else 0.05 * raters)
