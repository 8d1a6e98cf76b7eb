"""Profit questions: per movie, distinct pairs, yearly summary and rank within a year.

Profit is revenue minus cost in exact 64-bit arithmetic, over movies whose cost and revenue are
known (neither NULL nor the placeholder 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known
from cinestat.operators.aggregates import rank_desc_within
from cinestat.plans.common import one_row_per_movie, tables

def _profit():
    return (F.col("movie_revenue") - F.col("production_cost")).alias("profit")


def profit_rows(movies: DataFrame, after: int = 1995) -> DataFrame:
    """(release_year, profit) for every movies row released after ``after`` with known money."""
    kept = movies.where((F.col("movie_release") > after) & known("production_cost", "movie_revenue"))
    return kept.select(F.col("movie_release").alias("release_year"), _profit())


def profit_per_movie(movies: DataFrame, after: int = 1995) -> DataFrame:
    """One row per qualifying movies row, ordered by year.

    Profit is a secondary sort key: it spreads the range partitioning of the sort over more
    boundaries than the hundred-odd distinct years allow.
    """
    return profit_rows(movies, after).orderBy("release_year", "profit")


def profit_distinct(movies: DataFrame, after: int = 1995) -> DataFrame:
    """Each distinct (release_year, profit) pair once, ordered by year."""
    return profit_rows(movies, after).distinct().orderBy("release_year", "profit")


def q1_profit_per_movie(spark: SparkSession, data_dir: str, after: int = 1995) -> DataFrame:
    """Year and profit of every movie released after ``after`` with known cost and revenue."""
    (movies,) = tables(spark, data_dir, "movies")
    return profit_per_movie(movies, after)


def q1_profit_distinct(spark: SparkSession, data_dir: str, after: int = 1995) -> DataFrame:
    """Distinct (year, profit) pairs of movies released after ``after``."""
    (movies,) = tables(spark, data_dir, "movies")
    return profit_distinct(movies, after)


Q1_PROFIT_PER_MOVIE_SQL = """
SELECT movie_release AS release_year, movie_revenue - production_cost AS profit
FROM movies
WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0
ORDER BY release_year
"""

Q1_PROFIT_DISTINCT_SQL = """
SELECT DISTINCT movie_release AS release_year, movie_revenue - production_cost AS profit
FROM movies
WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0
ORDER BY release_year
"""


def known_money_movies(movies: DataFrame, *extra: str) -> DataFrame:
    """One row per movie with known year, cost and revenue, plus its profit."""
    kept = one_row_per_movie(movies, "movie_release", "production_cost", "movie_revenue", *extra)
    kept = kept.where(known("movie_release", "production_cost", "movie_revenue"))
    return kept.withColumn("profit", _profit())


def yearly_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: movies with known money, their total profit and how many made a profit."""
    (movies,) = tables(spark, data_dir, "movies")
    kept = known_money_movies(movies)
    return (
        kept.groupBy(F.col("movie_release").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("profit").alias("total_profit"),
            F.count(F.when(F.col("profit") > 0, 1)).alias("profitable_count"),
        )
        .orderBy("release_year")
    )


YEARLY_PROFIT_SUMMARY_SQL = """
SELECT movie_release AS release_year,
       count(*) AS movie_count,
       CAST(sum(movie_revenue - production_cost) AS BIGINT) AS total_profit,
       count(*) FILTER (WHERE movie_revenue - production_cost > 0) AS profitable_count
FROM (SELECT DISTINCT movie_id, movie_release, production_cost, movie_revenue FROM movies)
WHERE movie_release <> 0 AND production_cost <> 0 AND movie_revenue <> 0
GROUP BY movie_release
ORDER BY release_year
"""


def movie_profit_rank_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with known money, ranked by profit within its release year (ties share a rank).

    The rank is computed without gathering a year's movies in one task, so a year holding a large
    share of the catalogue is spread over many tasks.
    """
    (movies,) = tables(spark, data_dir, "movies")
    kept = known_money_movies(movies).select(
        F.col("movie_release").alias("release_year"), "movie_id", "profit"
    )
    return rank_desc_within(kept, ["release_year"], "profit", "profit_rank")


MOVIE_PROFIT_RANK_IN_YEAR_SQL = """
SELECT movie_release AS release_year, movie_id, movie_revenue - production_cost AS profit,
       CAST(rank() OVER (PARTITION BY movie_release
                         ORDER BY movie_revenue - production_cost DESC) AS INTEGER) AS profit_rank
FROM (SELECT DISTINCT movie_id, movie_release, production_cost, movie_revenue FROM movies)
WHERE movie_release <> 0 AND production_cost <> 0 AND movie_revenue <> 0
"""
