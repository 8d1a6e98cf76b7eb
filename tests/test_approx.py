"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cinestat.plans import ratings, revenue
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


def _table(folder, name):
    return os.path.join(folder, f"{name}.parquet")


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_raters_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = dict(
        duckdb.sql(
            f"SELECT movie_id, count(DISTINCT user_id) FROM '{_table(folder, 'ratings')}' GROUP BY movie_id"
        ).fetchall()
    )
    approx = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters_per_movie(spark, folder).collect()}
    assert set(approx) == set(exact)
    for movie, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[movie] - n) <= allowed, (movie, approx[movie], n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_revenue_quantiles_within_rank_tolerance(spark, dataset):
    folder = data_dir(dataset)
    values = {}
    for year, rev in duckdb.sql(
        f"SELECT movie_release, movie_revenue FROM '{_table(folder, 'movies')}' "
        "WHERE movie_release <> 0 AND movie_revenue <> 0"
    ).fetchall():
        values.setdefault(year, []).append(rev)
    result = revenue.approx_revenue_quantiles_per_year(spark, folder).collect()
    assert {r.release_year for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r.release_year])
        n = len(ordered)
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.revenue_p50), (0.9, r.revenue_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, q)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_include_and_exclude_by_share(spark, dataset):
    folder = data_dir(dataset)
    share = 0.01
    rows = duckdb.sql(f"SELECT movie_id, count(*) FROM '{_table(folder, 'ratings')}' GROUP BY movie_id").fetchall()
    total = sum(n for _, n in rows)
    exact = {m: n / total for m, n in rows}
    found = {r.movie_id: r.approx_share for r in ratings.approx_heavy_hitter_movies(spark, folder, share).collect()}
    for movie, s in exact.items():
        if s >= share:
            assert movie in found
        if s < 0.9 * share:
            assert movie not in found
    for movie, s in found.items():
        assert abs(s - exact[movie]) <= 0.1 * share
    assert found, "the hot movie holds a tenth of all rows"
