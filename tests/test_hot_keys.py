"""Every SQL-stated query stays exact when one key holds a third of its table.

The tables are built here: one movie holds a third of all ratings, one user a third, one
department a third of the staff, with NULLs, copies, re-ratings and orphan ids mixed in. They are
written as multi-file Parquet tables so shuffles see many map tasks. A last test reads Spark's
event log to check that no reduce task receives a hot key's rows.
"""

from __future__ import annotations

import glob
import json
import os
import random
import subprocess
import sys
import textwrap

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir

HOT_MOVIE, HOT_USER, HOT_DEPARTMENT = 1, 7, 3


def _movies(rng):
    titles = ["Même titre", "Orchard", "Signal", "The Lantern", "Glass Road"]
    rows = []
    for movie_id in range(1, 301):
        rows.append(
            (
                movie_id,
                rng.choice(titles) if movie_id % 4 else f"Film {movie_id}",
                "d",
                rng.choice([None, 0] + list(range(1990, 2006)) * 4),
                90,
                rng.choice([None, 0, 10_000_000, 20_000_000, 35_000_000]),
                rng.choice([None, 0, 5_000_000, 30_000_000, 2_800_000_000]),
                rng.choice([None, 0.0, 0.6, 0.6, 1.5, 2.25, 7.0]),
            )
        )
    return rows + rows[:9]  # copies of whole rows


def _genres(rng):
    tags = ["Comedy", "Dark Comedy", "Animation", " Comedy", "Animation ", "Drama", None]
    rows = [(m, rng.choice(tags)) for m in range(1, 321) for _ in range(rng.randint(1, 3))]
    return rows + rows[:15]


def _ratings(rng):
    rows = []
    for i in range(6000):
        movie = HOT_MOVIE if i % 3 == 0 else rng.randint(1, 330)
        user = HOT_USER if i % 3 == 1 else rng.randint(1, 400)
        rating = None if i % 41 == 0 else rng.randint(1, 10) / 2
        rows.append((user, movie, rating, 788_918_400 + rng.randint(0, 30 * 365 * 86400)))
    rows += rows[:60]  # exact repeats
    rows += [(u, m, 5.0, t + 3600) for u, m, _, t in rows[100:160]]  # re-ratings
    return rows


def _staff(rng):
    employees = [
        (e, f"Name {e}" if e % 17 else None, HOT_DEPARTMENT if e % 3 == 0 else rng.choice([None, 99] + list(range(1, 20))))
        for e in range(1, 301)
    ]
    departments = [(d, f"Dept {d}") for d in range(1, 21)] + [(12, "Dept 12 bis")]
    return employees + employees[:5], departments


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    rng = random.Random(2024)
    folder = str(tmp_path_factory.mktemp("hot"))
    employees, departments = _staff(rng)
    tables = {
        "movies": (_movies(rng), "movie_id bigint, movie_name string, movie_description string, movie_release int, "
                   "movie_duration int, production_cost bigint, movie_revenue bigint, movie_popularity double"),
        "movie_genres": (_genres(rng), "movie_id bigint, movie_genre string"),
        "ratings": (_ratings(rng), "user_id bigint, movie_id bigint, rating double, rated_at bigint"),
        "employees": (employees, "emp_id bigint, emp_name string, dep_id bigint"),
        "departments": (departments, "dep_id bigint, dep_name string"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).repartition(6).write.parquet(os.path.join(folder, f"{name}.parquet"))
    small = data_dir("sf0.001")
    for name in ("movie_lines", "rating_lines", "genre_lines", "employee_lines", "department_lines"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_pages_split_the_hot_department(spark, hot_dir):
    from cinestat.plans import staff

    employees = spark.read.parquet(os.path.join(hot_dir, "employees.parquet"))
    pages = staff.employee_pages(employees, page_size=7)
    assert_matches_sql(pages, hot_dir, staff.department_employee_pages_sql(7))
    hot_pages = [r for r in pages.collect() if r.dep_id == HOT_DEPARTMENT]
    assert len(hot_pages) > 10


def test_sketches_hold_their_bounds_with_hot_keys(spark, hot_dir):
    import math

    from cinestat.plans import ratings, revenue
    from tests.compare import duckdb_rows

    exact = dict(duckdb_rows(hot_dir, "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY movie_id"))
    approx = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters_per_movie(spark, hot_dir).collect()}
    assert set(approx) == set(exact)
    for movie, n in exact.items():
        assert abs(approx[movie] - n) <= (1 if n < 20 else 0.05 * n)

    shares = {r.movie_id: r.approx_share for r in ratings.approx_heavy_hitter_movies(spark, hot_dir).collect()}
    total = duckdb_rows(hot_dir, "SELECT count(*) FROM ratings")[0][0]
    hot = duckdb_rows(hot_dir, f"SELECT count(*) FROM ratings WHERE movie_id = {HOT_MOVIE}")[0][0]
    assert math.isclose(shares[HOT_MOVIE], hot / total)

    values = {}
    for year, rev in duckdb_rows(
        hot_dir, "SELECT movie_release, movie_revenue FROM movies WHERE movie_release <> 0 AND movie_revenue <> 0"
    ):
        values.setdefault(year, []).append(rev)
    for r in revenue.approx_revenue_quantiles_per_year(spark, hot_dir).collect():
        ordered = sorted(values[r.release_year])
        target = math.ceil(0.5 * len(ordered))
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.revenue_p50]
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(ordered))


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RUNNER = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from cinestat.plans import ratings
    spark = (SparkSession.builder.master("local[4]")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", {log_dir!r})
             .config("spark.eventLog.compress", "false")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
             .getOrCreate())
    for job in (ratings.movie_rating_stats, ratings.user_rating_summary, ratings.ratings_per_year):
        spark.sparkContext.setJobDescription(job.__name__)
        job(spark, {data!r}).write.format("noop").mode("overwrite").save()
    spark.stop()
    """
)


def _records_per_task(log_dir):
    per_stage = {}
    for path in glob.glob(os.path.join(log_dir, "**", "*"), recursive=True):
        if os.path.isdir(path):
            continue
        with open(path, encoding="utf-8") as handle:
            for line in handle:
                event = json.loads(line)
                if event.get("Event") != "SparkListenerTaskEnd":
                    continue
                metrics = event.get("Task Metrics") or {}
                read = (metrics.get("Shuffle Read Metrics") or {}).get("Total Records Read", 0)
                if read:
                    per_stage.setdefault(event["Stage ID"], []).append(read)
    return per_stage


def test_reduce_tasks_stay_balanced_with_hot_keys(hot_dir, tmp_path):
    log_dir = str(tmp_path / "events")
    os.makedirs(log_dir)
    script = RUNNER.format(repo=REPO, log_dir=log_dir, data=hot_dir)
    subprocess.run([sys.executable, "-c", script], check=True, timeout=600, capture_output=True)
    per_stage = _records_per_task(log_dir)
    assert per_stage
    for stage, records in per_stage.items():
        if len(records) < 4 or sum(records) < 500:
            continue  # single-task stages and final stages over a few dozen keys
        mean = sum(records) / len(records)
        assert max(records) <= 2 * mean, (stage, records)
