"""Tasks that group nearly unique keys stay as large as they are when the input grows."""

from __future__ import annotations

import pytest

from cinestat.plans import common, genres, ratings

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


@pytest.fixture
def many_ratings(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    return spark.createDataFrame([(u, m, 4.0, 86400 * m) for u in range(40) for m in range(10)], SCHEMA)


def test_current_ratings_take_more_tasks_for_more_rows(many_ratings):
    assert ratings.latest_ratings(many_ratings).rdd.getNumPartitions() == 40


def recorded(monkeypatch, module, name):
    """The frames that ``module`` hands to its function ``name``."""
    frames, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df: frames.append(df) or real(df))
    return frames


def test_genre_totals_of_users_take_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 200)
    plan = genres.user_genre_affinity(spark, small_dir)._jdf.queryExecution().toString()
    tasks = -(-2 * spark.read.parquet(f"{small_dir}/ratings.parquet").count() // 200)
    assert f"{tasks}), REPARTITION_BY_NUM" in plan
