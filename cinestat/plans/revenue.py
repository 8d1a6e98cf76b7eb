"""Revenue questions: the top earner of a year in a genre, and mean revenue per year.

A revenue or year of 0 is the catalogue's "unknown" placeholder and never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known
from cinestat.operators.aggregates import best_per_group, top_one
from cinestat.plans.common import distinct_tags, one_row_per_movie, tables, tagged_with
from cinestat.session import new_output_dir
from cinestat.sources.sinks import write_single_csv

def _by_revenue():
    return [F.desc("movie_revenue"), F.asc("movie_id")]


def top_revenue(movies: DataFrame, genres: DataFrame, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """The year's highest earner carrying exactly ``genre``, with known cost and revenue.

    Lowest movie_id wins a tie; no candidate gives no row.
    """
    candidates = movies.where(
        (F.col("movie_release") == year) & known("production_cost", "movie_revenue")
    )
    candidates = tagged_with(candidates, genres, genre, exact=True)
    return top_one(candidates, _by_revenue()).select("movie_id", "movie_name")


def top_revenue_like(movies: DataFrame, genres: DataFrame, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """The year's highest earner whose tag contains ``genre`` (case-sensitive); cost unchecked."""
    candidates = movies.where((F.col("movie_release") == year) & known("movie_revenue"))
    candidates = tagged_with(candidates, genres, genre, exact=False)
    return top_one(candidates, _by_revenue()).select("movie_id", "movie_name")


def largest_id_string(movies: DataFrame, genres: DataFrame, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """Among the exact-genre candidates of the year, the greatest (id as text, name) pair.

    Ids compare as text, so "9" beats "10"; revenue plays no part.
    """
    candidates = movies.where(
        (F.col("movie_release") == year) & known("production_cost", "movie_revenue")
    )
    candidates = tagged_with(candidates, genres, genre, exact=True)
    as_text = candidates.select(F.col("movie_id").cast("string").alias("movie_id"), "movie_name")
    return top_one(as_text, [F.desc("movie_id"), F.desc("movie_name")])


def q3_top_revenue(spark: SparkSession, data_dir: str, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """Top earner of ``year`` tagged exactly ``genre``."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return top_revenue(movies, genres, year, genre)


def q3_top_revenue_like(spark: SparkSession, data_dir: str, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """Top earner of ``year`` whose tag contains ``genre``."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return top_revenue_like(movies, genres, year, genre)


def q3_largest_id_string(spark: SparkSession, data_dir: str, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """Greatest textual id among the year's exact-genre candidates."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    return largest_id_string(movies, genres, year, genre)


Q3_TOP_REVENUE_SQL = """
SELECT movie_id, movie_name
FROM movies m
WHERE movie_release = 1995 AND production_cost <> 0 AND movie_revenue <> 0
  AND EXISTS (SELECT 1 FROM movie_genres g
              WHERE g.movie_id = m.movie_id AND g.movie_genre = 'Animation')
ORDER BY movie_revenue DESC, movie_id
LIMIT 1
"""

Q3_TOP_REVENUE_LIKE_SQL = """
SELECT movie_id, movie_name
FROM movies m
WHERE movie_release = 1995 AND movie_revenue <> 0
  AND EXISTS (SELECT 1 FROM movie_genres g
              WHERE g.movie_id = m.movie_id AND contains(g.movie_genre, 'Animation'))
ORDER BY movie_revenue DESC, movie_id
LIMIT 1
"""

Q3_LARGEST_ID_STRING_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS movie_id, movie_name
FROM movies m
WHERE movie_release = 1995 AND production_cost <> 0 AND movie_revenue <> 0
  AND EXISTS (SELECT 1 FROM movie_genres g
              WHERE g.movie_id = m.movie_id AND g.movie_genre = 'Animation')
ORDER BY CAST(movie_id AS VARCHAR) DESC, movie_name DESC NULLS LAST
LIMIT 1
"""


def avg_revenue_per_year(movies: DataFrame) -> DataFrame:
    """Mean revenue per release year over rows with known year and revenue, ordered by year.

    Every row counts (copies included). Revenues are 64-bit, so values above 2^31 count in full.
    """
    kept = movies.where(known("movie_release", "movie_revenue"))
    return (
        kept.groupBy(F.col("movie_release").alias("release_year"))
        .agg(F.avg("movie_revenue").alias("avg_revenue"))
        .orderBy("release_year")
    )


def q5_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per release year."""
    (movies,) = tables(spark, data_dir, "movies")
    return avg_revenue_per_year(movies)


Q5_AVG_REVENUE_SQL = """
SELECT movie_release AS release_year, avg(movie_revenue) AS avg_revenue
FROM movies
WHERE movie_release <> 0 AND movie_revenue <> 0
GROUP BY movie_release
ORDER BY release_year
"""


def export_yearly_revenue_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the yearly mean revenue as one headerless CSV file and return the rows written."""
    target = target or new_output_dir(spark, "yearly_revenue_csv")
    (movies,) = tables(spark, data_dir, "movies")
    write_single_csv(avg_revenue_per_year(movies), ["release_year"], target)
    written = spark.read.schema("release_year INT, avg_revenue DOUBLE").csv(target)
    return written.orderBy("release_year")


EXPORT_YEARLY_REVENUE_CSV_SQL = Q5_AVG_REVENUE_SQL


def genre_year_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue and movie count per (release year, exact tag); each movie counts once."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    kept = one_row_per_movie(movies, "movie_release", "movie_revenue")
    kept = kept.where(known("movie_release", "movie_revenue"))
    return (
        kept.join(distinct_tags(genres), "movie_id")
        .groupBy(F.col("movie_release").alias("release_year"), "movie_genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("movie_revenue").alias("avg_revenue"))
    )


GENRE_YEAR_AVG_REVENUE_SQL = """
SELECT m.movie_release AS release_year, g.movie_genre, count(*) AS movie_count,
       avg(m.movie_revenue) AS avg_revenue
FROM (SELECT DISTINCT movie_id, movie_release, movie_revenue FROM movies) m
JOIN (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL) g
  ON g.movie_id = m.movie_id
WHERE m.movie_release <> 0 AND m.movie_revenue <> 0
GROUP BY m.movie_release, g.movie_genre
"""


def top_earner_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (year, exact tag), the highest earner with known cost and revenue."""
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    kept = one_row_per_movie(movies, "movie_name", "movie_release", "production_cost", "movie_revenue")
    kept = kept.where(known("movie_release", "production_cost", "movie_revenue"))
    tagged = kept.join(distinct_tags(genres), "movie_id")
    best = best_per_group(tagged, ["movie_release", "movie_genre"], _by_revenue())
    return best.select(
        F.col("movie_release").alias("release_year"),
        "movie_genre",
        "movie_id",
        "movie_name",
        "movie_revenue",
    )


TOP_EARNER_PER_GENRE_YEAR_SQL = """
SELECT release_year, movie_genre, movie_id, movie_name, movie_revenue FROM (
  SELECT m.movie_release AS release_year, g.movie_genre, m.movie_id, m.movie_name, m.movie_revenue,
         row_number() OVER (PARTITION BY m.movie_release, g.movie_genre
                            ORDER BY m.movie_revenue DESC, m.movie_id) AS pos
  FROM (SELECT DISTINCT movie_id, movie_name, movie_release, production_cost, movie_revenue
        FROM movies) m
  JOIN (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL) g
    ON g.movie_id = m.movie_id
  WHERE m.movie_release <> 0 AND m.production_cost <> 0 AND m.movie_revenue <> 0
) WHERE pos = 1
"""


def approx_revenue_quantiles_per_year(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of revenue per year, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded quantile summary per year on each task and merges
    them, so no year's values are ever gathered in one place. Rank error is at most n/accuracy.
    """
    (movies,) = tables(spark, data_dir, "movies")
    kept = movies.where(known("movie_release", "movie_revenue"))
    quantiles = F.percentile_approx("movie_revenue", [0.5, 0.9], accuracy)
    return (
        kept.groupBy(F.col("movie_release").alias("release_year"))
        .agg(quantiles.alias("q"))
        .select("release_year", F.col("q")[0].alias("revenue_p50"), F.col("q")[1].alias("revenue_p90"))
    )
