"""Catalogue upkeep: clean tables, merged raw movies, the two readers side by side, revenue estimates.

All lines and movies here are made up for the tests, deliberately corrupted ones included.
"""

from __future__ import annotations

import math

from cinestat.plans import jobs, revenue_model
from cinestat.schemas import GENRES, MOVIES
from tests.compare import assert_rows_equal
from tests.conftest import data_dir


def movie(movie_id, name, year, cost=0, revenue=0):
    return (movie_id, name, "d", year, 90, cost, revenue, 1.0)


def test_readers_disagree_where_a_comma_is_quoted(spark, scratch):
    lines = [
        "1,Plain,d,1999,90,1,100,1.0",
        "1,Plain,d,1999,90,1,100,1.0",
        '2,"Comma, quoted",d,1999,90,1,300,1.0',  # cut at commas, its year is text and the line is left out
        '3,"a, b",1998,2000,5,6,40,50',  # cut at commas, its year is 1998
        "",
    ]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/movie_lines.parquet")
    report = jobs.yearly_revenue_reader_check(spark, scratch, target=f"{scratch}/out")
    assert_rows_equal(report.collect(), [(1999, 2, 3, 100.0, 500 / 3, 1), (1998, 1, 0, 6.0, None, 1), (2000, 0, 1, None, 40.0, 1)])
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(lines[2:4])


def test_reader_check_gives_the_means_of_both_jobs(spark):
    for name in ("sf0.001", "odd"):
        rows = jobs.yearly_revenue_reader_check(spark, data_dir(name)).collect()
        for job, lines, mean in ((jobs.q5_avg_revenue_text_job, 1, 3), (jobs.q5_avg_revenue_csv_job, 2, 4)):
            assert_rows_equal([(r[0], r[mean]) for r in rows if r[lines]], job(spark, data_dir(name)).collect())
        assert all(r.differing_lines or (r.text_lines, r.text_avg_revenue) == (r.csv_lines, r.csv_avg_revenue) for r in rows)


def test_revenue_estimates_follow_the_cost(spark, scratch):
    known = [movie(i, f"Film {i}", 1990 + i % 20, 1000 * (i % 50 + 1), 3000 * (i % 50 + 1)) for i in range(600)]
    unknown = [movie(1000, "a", 1999, 2000), movie(1001, "b", 1999, 2000), movie(1002, "c", 1999, 45000, None), movie(1003, "d", None, None)]
    spark.createDataFrame(known + unknown + unknown[:1], MOVIES).write.parquet(f"{scratch}/movies.parquet")
    spark.createDataFrame([(1000, "Drama"), (1001, "Drama"), (1001, "Drama"), (1002, None)], GENRES).write.parquet(f"{scratch}/movie_genres.parquet")
    rows = revenue_model.predict_missing_revenue(spark, scratch, target=f"{scratch}/errors").collect()
    found = {r.movie_id: r.predicted_revenue for r in rows}
    assert len(rows) == 4 and set(found) == {1000, 1001, 1002, 1003}
    assert all(math.isfinite(v) and v >= 0 for v in found.values())
    assert found[1000] == found[1001] < found[1002] / 5
    errors = {r.method: r for r in spark.read.parquet(f"{scratch}/errors").collect()}
    assert errors["trees"].movies == errors["constant"].movies > 50
    assert errors["trees"].mean_absolute_log_error < errors["constant"].mean_absolute_log_error / 3
