"""Popularity questions: the most popular movie per year (and per genre and year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known
from cinestat.operators.aggregates import best_per_group
from cinestat.operators.joins import broadcast_if_small
from cinestat.plans.common import distinct_tags, one_row_per_movie, tables, tagged_with

def _by_popularity():
    return [F.desc("movie_popularity"), F.asc("movie_id")]


def _output():
    return [F.col("movie_release").alias("release_year"), "movie_id", "movie_name"]


def most_popular(movies: DataFrame, genres: DataFrame, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Per year after ``after``: the single most popular movie tagged exactly ``genre``.

    Cost, revenue and popularity must be known; the lowest movie_id wins a tie.
    """
    candidates = movies.where(
        (F.col("movie_release") > after)
        & known("production_cost", "movie_revenue", "movie_popularity")
    )
    candidates = tagged_with(candidates, genres, genre, exact=True)
    best = best_per_group(candidates, ["movie_release"], _by_popularity())
    return best.select(*_output()).orderBy("release_year")


def most_popular_ties(movies: DataFrame, genres: DataFrame, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Per year after ``after``: every candidate with the year's greatest popularity.

    The tag must contain ``genre``; popularity may be 0 but not NULL. Ties and copies are kept.
    ``rank`` lets Spark pre-limit each partition to its top-ranked rows before the shuffle.
    """
    candidates = movies.where(
        (F.col("movie_release") > after)
        & known("production_cost", "movie_revenue")
        & F.col("movie_popularity").isNotNull()
    )
    candidates = tagged_with(candidates, genres, genre, exact=False)
    by_year = Window.partitionBy("movie_release").orderBy(F.desc("movie_popularity"))
    top = candidates.withColumn("_rank", F.rank().over(by_year)).where(F.col("_rank") == 1)
    return top.select(*_output()).orderBy("release_year", "movie_id")


def popularity_join_back(movies: DataFrame, genres: DataFrame, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Yearly maximum popularity of the genre's candidates, joined back to all movies on value alone.

    Any movie whose popularity equals a year's maximum is reported under that year, whatever its
    own year or genre. The maxima are one row per year, so they are broadcast (after the size
    check) and the catalogue is joined without a shuffle even when a common value repeats widely.
    """
    candidates = movies.where(
        (F.col("movie_release") > after) & known("production_cost", "movie_revenue")
    ).join(genres.where(F.col("movie_genre").contains(genre)).select("movie_id"), "movie_id")
    maxima = (
        candidates.groupBy(F.col("movie_release").alias("release_year"))
        .agg(F.max("movie_popularity").alias("top_popularity"))
        .where(F.col("top_popularity").isNotNull())
    )
    maxima, _ = broadcast_if_small(maxima)
    joined = movies.join(maxima, movies["movie_popularity"] == maxima["top_popularity"])
    return joined.select("release_year", "movie_id", "movie_name").orderBy("release_year", "movie_id")


def q4_most_popular(spark: SparkSession, data_dir: str, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Most popular exact-genre movie of every year after ``after``."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return most_popular(movies, genres, after, genre)


def q4_most_popular_ties(spark: SparkSession, data_dir: str, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """All most popular movies of every year after ``after``, genre by substring, ties kept."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return most_popular_ties(movies, genres, after, genre)


def q4_popularity_join_back(spark: SparkSession, data_dir: str, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Yearly maxima joined back to every movie on popularity alone."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return popularity_join_back(movies, genres, after, genre)


Q4_MOST_POPULAR_SQL = """
SELECT release_year, movie_id, movie_name FROM (
  SELECT movie_release AS release_year, movie_id, movie_name,
         row_number() OVER (PARTITION BY movie_release
                            ORDER BY movie_popularity DESC, movie_id) AS pos
  FROM movies m
  WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0
    AND movie_popularity <> 0
    AND EXISTS (SELECT 1 FROM movie_genres g
                WHERE g.movie_id = m.movie_id AND g.movie_genre = 'Comedy')
) WHERE pos = 1
ORDER BY release_year
"""

Q4_MOST_POPULAR_TIES_SQL = """
WITH c AS (
  SELECT * FROM movies m
  WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0
    AND EXISTS (SELECT 1 FROM movie_genres g
                WHERE g.movie_id = m.movie_id AND contains(g.movie_genre, 'Comedy'))
)
SELECT c.movie_release AS release_year, c.movie_id, c.movie_name
FROM c JOIN (SELECT movie_release, max(movie_popularity) AS top FROM c GROUP BY movie_release) t
  ON t.movie_release = c.movie_release AND c.movie_popularity = t.top
ORDER BY release_year
"""

Q4_POPULARITY_JOIN_BACK_SQL = """
WITH p AS (
  SELECT m.movie_release AS release_year, max(m.movie_popularity) AS top
  FROM movies m JOIN movie_genres g ON g.movie_id = m.movie_id
  WHERE m.movie_release > 1995 AND contains(g.movie_genre, 'Comedy')
    AND m.production_cost <> 0 AND m.movie_revenue <> 0
  GROUP BY m.movie_release
)
SELECT p.release_year, m.movie_id, m.movie_name
FROM p JOIN movies m ON m.movie_popularity = p.top
ORDER BY release_year
"""


def most_popular_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (year, exact tag), the most popular movie with known money and popularity."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    kept = one_row_per_movie(
        movies, "movie_name", "movie_release", "production_cost", "movie_revenue", "movie_popularity"
    )
    kept = kept.where(known("movie_release", "production_cost", "movie_revenue", "movie_popularity"))
    tagged = kept.join(distinct_tags(genres), "movie_id")
    best = best_per_group(tagged, ["movie_release", "movie_genre"], _by_popularity())
    return best.select(
        F.col("movie_release").alias("release_year"),
        "movie_genre",
        "movie_id",
        "movie_name",
        "movie_popularity",
    )


MOST_POPULAR_PER_GENRE_YEAR_SQL = """
SELECT release_year, movie_genre, movie_id, movie_name, movie_popularity FROM (
  SELECT m.movie_release AS release_year, g.movie_genre, m.movie_id, m.movie_name,
         m.movie_popularity,
         row_number() OVER (PARTITION BY m.movie_release, g.movie_genre
                            ORDER BY m.movie_popularity DESC, m.movie_id) AS pos
  FROM (SELECT DISTINCT movie_id, movie_name, movie_release, production_cost, movie_revenue,
               movie_popularity FROM movies) m
  JOIN (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL) g
    ON g.movie_id = m.movie_id
  WHERE m.movie_release <> 0 AND m.production_cost <> 0 AND m.movie_revenue <> 0
    AND m.movie_popularity <> 0
) WHERE pos = 1
"""
