"""A hot key in a shuffled join is split across tasks by adaptive execution.

The first genre rows include the movie holding a tenth of all ratings, so the sort-merge variant
of the limited join has one skewed partition. Thresholds are lowered here so that the small test
data counts as skewed.
"""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from cinestat.plans import genres, ratings
from tests.compare import assert_rows_equal, duckdb_rows
from tests.conftest import data_dir

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_movie_partition_is_split(spark, scratch):
    folder = data_dir("sf0.01")
    # Skew splitting divides a reduce partition by ranges of map tasks, so spread the ratings
    # over several files first; the test tables are single files.
    spread = f"{scratch}/ratings"
    spark.read.parquet(f"{folder}/ratings.parquet").repartition(8).write.parquet(spread)
    tags = spark.read.parquet(f"{folder}/movie_genres.parquet")
    with settings(spark, SKEW_SETTINGS):
        df = genres.limited_genre_ratings_join(tags, spark.read.parquet(spread), broadcast=False)
        rows = df.collect()
        final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final_plan
    assert "isSkew=true" in final_plan or "skew=true" in final_plan
    assert_rows_equal(rows, duckdb_rows(folder, genres.GENRE_RATINGS_LIMITED_JOIN_MERGE_SQL))


@pytest.fixture
def hot_movie_dir(spark, scratch):
    """Made-up tables in many files: one movie, missing from the catalogue, holds a third of all ratings."""
    movie = F.when(F.col("id") % 3 == 0, 999_999).otherwise(F.col("id") % 1500)
    ratings = spark.range(60_000).select(
        (F.col("id") % 20_011).alias("user_id"), movie.alias("movie_id"), F.lit(3.5).alias("rating"), (F.col("id") + 10**9).alias("rated_at")
    )
    ratings.repartition(8).write.parquet(f"{scratch}/ratings.parquet")
    spark.range(1500).select(F.col("id").alias("movie_id")).write.parquet(f"{scratch}/movies.parquet")
    tags = spark.range(1500).select(F.col("id").alias("movie_id")).union(spark.createDataFrame([(999_999,)], "movie_id bigint"))
    tags.withColumn("movie_genre", F.concat(F.lit("g"), F.col("movie_id") % 7)).write.parquet(f"{scratch}/movie_genres.parquet")
    return scratch


MANY_PARTITIONS = SKEW_SETTINGS | {"spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_hot_movie_of_the_favourite_genres_is_split(spark, hot_movie_dir):
    with settings(spark, MANY_PARTITIONS):
        df = genres.user_genre_affinity(spark, hot_movie_dir)
        rows = df.collect()
        final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final_plan
    assert_rows_equal(rows, duckdb_rows(hot_movie_dir, genres.USER_GENRE_AFFINITY_SQL))


def test_hot_missing_movie_is_split_when_its_ids_are_too_many_to_ship(spark, hot_movie_dir, monkeypatch):
    plans = []

    def write(df, path):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        df.write.parquet(path)

    monkeypatch.setattr(ratings, "broadcast_if_small", lambda df: (df.hint("merge"), False))
    monkeypatch.setattr(ratings, "write_new_parquet", write)
    with settings(spark, MANY_PARTITIONS):
        rows = ratings.rating_orphans_check(spark, hot_movie_dir).collect()
    assert "skew=true" in plans[0]
    assert_rows_equal(rows, [(999_999, 20_000)])
