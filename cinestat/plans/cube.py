"""One report table of ratings by genre, release decade and rating year, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known, utc_year
from cinestat.plans.common import distinct_tags, one_row_per_movie, tables
from cinestat.session import materialize

TRAITS = {"by_genre": "movie_genre", "by_decade": "release_decade", "by_year": "rating_year"}
# Standard error of the distinct raters: 1.04 / sqrt(2 ** 14), under 1%.
SKETCH_BITS = 14


def cube_of_ratings(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Count, mean and estimated distinct raters for every choice of traits and each combination present.

    The ratings are read once: those whose movies have the same tags and decade are summed up for each year,
    with a sketch of their raters. All totals then come from merging these few rows and sketches. A total
    without genres takes each of them once, one with genres once for each tag.
    """
    decade = F.when(known("movie_release"), F.floor(F.col("movie_release") / 10).cast("int") * 10)
    decades = one_row_per_movie(movies, "movie_release").select("movie_id", decade.alias("release_decade"))
    tags = distinct_tags(genres).groupBy("movie_id").agg(F.sort_array(F.collect_set("movie_genre")).alias("tags"))
    traits = decades.join(tags, "movie_id", "full")
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", utc_year("rated_at").alias("rating_year"))
    cells = rated.join(traits, "movie_id", "left").groupBy("tags", "release_decade", "rating_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters")
    )
    cells = materialize(cells)

    def totals(df: DataFrame, always: list[str]) -> DataFrame:
        columns = list(TRAITS.values())
        others = [c for c in columns[1:]]
        choices = [[*always, *some] for size in range(len(others) + 1) for some in combinations(others, size)]
        used = [*always, *others]
        chosen = [(F.grouping(c) == 0 if c in used else F.lit(False)).alias(flag) for flag, c in TRAITS.items()]
        sums = df.groupingSets([[F.col(c) for c in choice] for choice in choices], *used).agg(
            *chosen,
            F.sum("n").alias("rating_count"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
        )
        traits = [F.col(c) if c in used else F.lit(None).cast("string").alias(c) for c in columns]
        # Without any rating, the grand total would be a row of nothing.
        return sums.where("rating_count > 0").select(*TRAITS, *traits, "rating_count", "avg_rating", "approx_raters")

    tagged = cells.select(F.explode_outer("tags").alias("movie_genre"), "release_decade", "rating_year", "n", "total", "raters")
    return totals(cells, []).unionByName(totals(tagged, ["movie_genre"]))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by genre, release decade and rating year with all subtotals, as one table for reports."""
    return cube_of_ratings(*tables(spark, data_dir, "ratings", "movies", "movie_genres"))


# The last column counts the raters exactly; the query estimates them.
RATING_CUBE_SQL = """
WITH m AS (SELECT DISTINCT movie_id, CASE WHEN movie_release <> 0 THEN CAST(floor(movie_release / 10) * 10 AS INTEGER) END AS release_decade FROM movies),
     g AS (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL),
     r AS (SELECT row_number() OVER () AS id, user_id, movie_id, rating, CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rating_year
           FROM ratings WHERE rating IS NOT NULL),
     plain AS (SELECT r.*, release_decade FROM r LEFT JOIN m USING (movie_id)),
     tagged AS (SELECT plain.*, movie_genre FROM plain LEFT JOIN g USING (movie_id))
SELECT false AS by_genre, grouping(release_decade) = 0 AS by_decade, grouping(rating_year) = 0 AS by_year,
       NULL AS movie_genre, release_decade, rating_year, count(*) AS rating_count, avg(rating) AS avg_rating, count(DISTINCT user_id) AS raters
FROM plain GROUP BY CUBE (release_decade, rating_year) HAVING count(*) > 0
UNION ALL
SELECT true, grouping(release_decade) = 0, grouping(rating_year) = 0,
       movie_genre, release_decade, rating_year, count(*), avg(rating), count(DISTINCT user_id)
FROM tagged GROUP BY GROUPING SETS ((movie_genre), (movie_genre, release_decade), (movie_genre, rating_year), (movie_genre, release_decade, rating_year))
"""
