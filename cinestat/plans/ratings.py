"""Rating questions over the large, skewed ratings table.

The ratings table is the fact table: one movie can hold a tenth of all rows and one user a
large share. Every per-key statistic is therefore computed with partial (map-side) aggregation,
so a hot key sends one partial row per task through the shuffle, never its raw rows. Distinct
counts are done in two levels (by the pair, then by the key) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.cleaning import utc_year
from cinestat.operators.aggregates import ranked_top
from cinestat.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from cinestat.plans.common import one_row_per_movie, spread, tables
from cinestat.session import materialize, new_output_dir
from cinestat.sources.sinks import write_new_parquet

# A title shared by many catalogue entries (remakes), used as the default title parameter.
DEFAULT_TITLE = "Même titre"

def _rated():
    return F.col("rating").isNotNull()


def _count_and_mean(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def title_ids(movies: DataFrame, title: str) -> DataFrame:
    """Distinct movie ids whose name equals ``title`` exactly (case, spaces and accents count)."""
    return movies.where(F.col("movie_name") == title).select("movie_id").distinct()


def rating_stats_for_title(movies: DataFrame, ratings: DataFrame, title: str) -> DataFrame:
    """Per matching movie id: count and mean of its non-NULL ratings; unrated ids give no row.

    The matching ids are broadcast once a count proves them few, so the ratings are filtered
    where they lie and only partial aggregates are shuffled.
    """
    ids, _ = broadcast_if_small(title_ids(movies, title))
    rated = ratings.where(_rated()).join(ids, "movie_id", "left_semi")
    return _count_and_mean(rated, ["movie_id"])


def rating_stats_pooled(movies: DataFrame, ratings: DataFrame, title: str) -> DataFrame:
    """One pooled count and mean over every (matching movies row, ratings row) pair.

    The pool is computed from per-id partial sums weighted by how many movies rows carry the
    id, so no pair is materialised. It is attached to each matching movies row as a scalar
    subquery: the pooled value is computed once and read by every task.
    """
    matches = materialize(movies.where(F.col("movie_name") == title).select("movie_id"))
    copies = matches.groupBy("movie_id").agg(F.count(F.lit(1)).alias("copies"))
    copies_b, _ = broadcast_if_small(copies)
    per_id = ratings.join(copies_b, "movie_id").groupBy("movie_id", "copies").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )
    weight = F.col("copies")
    pool = per_id.select(
        F.struct(
            F.coalesce(F.sum(weight * F.col("rows")), F.lit(0)).cast("bigint").alias("rating_count"),
            F.try_divide(F.sum(weight * F.col("total")), F.sum(weight * F.col("rated"))).alias("avg_rating"),
        ).alias("pool")
    ).scalar()
    return matches.select(
        "movie_id",
        pool.getField("rating_count").alias("rating_count"),
        pool.getField("avg_rating").alias("avg_rating"),
    )


def rating_stats_single(movies: DataFrame, ratings: DataFrame, title: str) -> DataFrame:
    """Count and mean of the non-NULL ratings of the greatest movie id carrying ``title``.

    The id is a scalar subquery, so the ratings are filtered in place and never shuffled;
    only one partial aggregate per task moves.
    """
    top_id = movies.where(F.col("movie_name") == title).agg(F.max("movie_id")).scalar()
    rated = ratings.where(_rated() & (F.col("movie_id") == top_id))
    return _count_and_mean(rated, ["movie_id"])


def q2_rating_stats(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Rating count and mean per movie carrying ``title``, missing ratings ignored."""
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    return rating_stats_for_title(movies, ratings, title)


def q2_rating_stats_pooled(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """One pooled rating count and mean over all movies named ``title``, on each matching row."""
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    return rating_stats_pooled(movies, ratings, title)


def q2_rating_stats_single(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Rating count and mean of only the greatest movie id named ``title``."""
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    return rating_stats_single(movies, ratings, title)


Q2_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings
WHERE rating IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM movies WHERE movie_name = 'Même titre')
GROUP BY movie_id
"""

Q2_RATING_STATS_POOLED_SQL = """
WITH m AS (SELECT movie_id FROM movies WHERE movie_name = 'Même titre'),
     pairs AS (SELECT r.rating FROM m JOIN ratings r ON r.movie_id = m.movie_id)
SELECT m.movie_id,
       (SELECT count(*) FROM pairs) AS rating_count,
       (SELECT avg(rating) FROM pairs) AS avg_rating
FROM m
"""

Q2_RATING_STATS_SINGLE_SQL = """
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings
WHERE rating IS NOT NULL
  AND movie_id = (SELECT max(movie_id) FROM movies WHERE movie_name = 'Même titre')
GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of non-NULL ratings, and NULL-rating rows, for every rated movie id."""
    (ratings,) = tables(spark, data_dir, "ratings")
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_ratings"),
    )
    return stats.where(F.col("rating_count") > 0)


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating IS NULL) AS null_ratings
FROM ratings
GROUP BY movie_id
HAVING count(rating) > 0
"""


def rating_distribution_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows gave each rating value to each movie (NULL ratings ignored)."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return ratings.where(_rated()).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rating_rows"))


RATING_DISTRIBUTION_PER_MOVIE_SQL = """
SELECT movie_id, rating, count(*) AS rating_rows
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id, rating
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's new raters that rated in that year and in each later one.

    A rater has at most one row per year once ratings are reduced to distinct years, which starts map-side.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    years = ratings.select("user_id", utc_year("rated_at").alias("active_year")).distinct()
    active = years.withColumn("cohort_year", F.min("active_year").over(Window.partitionBy("user_id")))
    counts = active.groupBy("cohort_year", "active_year").agg(F.count(F.lit(1)).alias("active_users"))
    first_year = F.when(F.col("active_year") == F.col("cohort_year"), F.col("active_users"))
    sized = counts.withColumn("cohort_users", F.max(first_year).over(Window.partitionBy("cohort_year")))
    share = F.col("active_users") / F.col("cohort_users")
    return sized.select("cohort_year", "active_year", "cohort_users", "active_users", share.alias("retention"))


RATER_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT user_id, CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS active_year FROM ratings),
     c AS (SELECT user_id, min(active_year) AS cohort_year FROM y GROUP BY user_id),
     n AS (SELECT cohort_year, count(*) AS cohort_users FROM c GROUP BY cohort_year)
SELECT cohort_year, active_year, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM y JOIN c USING (user_id) JOIN n USING (cohort_year)
GROUP BY cohort_year, active_year, cohort_users
"""


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` movie ids with the most non-NULL ratings, ranked 1..k (ties by lowest id)."""
    (ratings,) = tables(spark, data_dir, "ratings")
    counts = ratings.groupBy("movie_id").agg(F.count("rating").alias("rating_count"))
    top = ranked_top(counts, [F.desc("rating_count"), F.asc("movie_id")], k)
    return top.select("rank", "movie_id", "rating_count")


MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank,
       movie_id, rating_count
FROM (SELECT movie_id, count(rating) AS rating_count FROM ratings GROUP BY movie_id)
ORDER BY rating_count DESC, movie_id
LIMIT 20
"""


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 50) -> DataFrame:
    """The ``k`` catalogue movies with the best mean rating among those with ``min_count`` ratings."""
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    stats = _count_and_mean(ratings.where(_rated()), ["movie_id"])
    catalogue = movies.select("movie_id").distinct()
    eligible = stats.where(F.col("rating_count") >= min_count).join(catalogue, "movie_id", "left_semi")
    order = [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movie_id")]
    top = ranked_top(eligible, order, k)
    # The top-k side holds at most k rows, so shipping it to the catalogue scan is bounded;
    # names are looked up for those rows only and their copies collapsed afterwards.
    top = F.broadcast(top) if k <= BROADCAST_ROW_LIMIT else top
    named = movies.select("movie_id", "movie_name").join(top, "movie_id").distinct()
    return named.select("rank", "movie_id", "movie_name", "rating_count", "avg_rating").orderBy("rank")


TOP_RATED_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), e AS (
  SELECT s.*, (SELECT any_value(movie_name) FROM movies m WHERE m.movie_id = s.movie_id) AS movie_name
  FROM s WHERE rating_count >= 50 AND movie_id IN (SELECT movie_id FROM movies)
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INTEGER) AS rank,
       movie_id, movie_name, rating_count, avg_rating
FROM e
ORDER BY rank
LIMIT 10
"""


def duplicate_ratings_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rating rows occurring more than once, with their number of copies.

    One aggregation over all four columns (NULL ratings equal) yields both the de-duplicated ratings
    table, written with each row once and the columns of ``ratings``, and the report.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    target = target or new_output_dir(spark, "ratings_deduplicated")
    counted = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    counted = materialize(counted)
    write_new_parquet(counted.select(*ratings.columns), target)
    return counted.where(F.col("copies") >= 2)


DUPLICATE_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings
GROUP BY user_id, movie_id, rating, rated_at
HAVING count(*) >= 2
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): the latest time, then the greatest rating.

    Rows are shuffled once by (user, movie). Within that partitioning, a first hash aggregate
    keeps the greatest rating per (user, movie, time), NULL counting lowest; the time is then
    unique per pair, so ``max_by(rating, rated_at)`` picks the current rating exactly. Both
    aggregates hash (no sort), and a heavy user is spread over its many (user, movie) keys. Tasks
    grow in number, not in size, so their hash tables stay as large as they are.
    """
    at_time = (
        spread(ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id", "rated_at")
        .agg(F.max("rating").alias("rating"))
    )
    latest = at_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at")
    )
    return latest.select("user_id", "movie_id", "rating", "rated_at")


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the table of current ratings (repeat ratings removed)."""
    (ratings,) = tables(spark, data_dir, "ratings")
    target = target or new_output_dir(spark, "current_ratings")
    write_new_parquet(latest_ratings(ratings), target)
    return spark.read.parquet(target)


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS pos
  FROM ratings
) WHERE pos = 1
"""


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: rows, non-NULL ratings and their mean, distinct movies, first and last time.

    Level one groups by (user, movie), which spreads a heavy user over many keys; level two
    groups by user with partial aggregation, so the heavy user costs one row per task.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("rated").alias("rating_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"),
        F.count(F.lit(1)).alias("distinct_movies"),
        F.min("first_at").alias("first_rated_at"),
        F.max("last_at").alias("last_rated_at"),
    )


USER_RATING_SUMMARY_SQL = """
SELECT user_id, count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS distinct_movies,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
GROUP BY user_id
"""


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar year of rating: rows, non-NULL ratings, their mean and distinct raters."""
    (ratings,) = tables(spark, data_dir, "ratings")
    by_user = ratings.groupBy(utc_year("rated_at").alias("rating_year"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )
    return by_user.groupBy("rating_year").agg(
        F.sum("rows").alias("row_count"),
        F.sum("rated").alias("rating_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"),
        F.count(F.lit(1)).alias("distinct_users"),
    )


RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rating_year,
       count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS distinct_users
FROM ratings
GROUP BY rating_year
"""


def movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that no ratings row refers to (a NULL rating still refers).

    The ratings side is reduced to its distinct movie ids before the anti join, so only one
    row per id and task crosses the shuffle.
    """
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    referenced = ratings.select("movie_id").distinct()
    return one_row_per_movie(movies, "movie_name").join(referenced, "movie_id", "left_anti")


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT DISTINCT movie_id, movie_name FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""


def rating_orphans_check(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ratings whose movie is missing from the catalogue, set apart and counted per missing id.

    Orphan ids come from distinct ids on both sides; the ratings are then filtered against the
    (size-checked, broadcast) orphan ids, so the fact table is never shuffled. The orphan rows
    are written to their own table and the counts are read back from it.
    """
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    target = target or new_output_dir(spark, "orphan_ratings")
    orphan_ids = ratings.select("movie_id").distinct().join(
        movies.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    # Read from a table, a long list of ids leaves Spark free to split a hot id's ratings.
    orphan_ids, _ = broadcast_if_small(materialize(orphan_ids))
    write_new_parquet(ratings.join(orphan_ids, "movie_id", "left_semi").select(*ratings.columns), target)
    return spark.read.parquet(target).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_rows"))


RATING_ORPHANS_CHECK_SQL = """
SELECT movie_id, count(*) AS rating_rows FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct raters per movie from one HyperLogLog sketch each.

    Sketches merge across tasks, so a hot movie's raters are never gathered in one place, and one
    starts as a short list of hashes, so a movie with few raters costs little and is counted almost
    exactly. The relative error for popular movies is about 0.8%.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    sketch = F.hll_sketch_agg("user_id", F.lit(log2_buckets))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).alias("approx_raters"))


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rating rows, with their share.

    Counts are exact: per-movie partial counts combine map-side, so the shuffle carries one row
    per movie and task, and the total is a scalar subquery. The share is therefore exact too.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    total = ratings.agg(F.count(F.lit(1))).scalar()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    shares = counts.select("movie_id", (F.col("rows") / total).alias("approx_share"))
    return shares.where(F.col("approx_share") >= share)


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: per catalogue movie with a known release year, the ratings dated (UTC year)
    before that year, with how many and the earliest.

    Ratings are first reduced to one row per (movie, rating year), so only those partial rows meet
    the catalogue; the hot movie contributes one row per year.
    """
    movies, ratings = tables(spark, data_dir, "movies", "ratings")
    per_year = ratings.groupBy("movie_id", utc_year("rated_at").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("rated_at").alias("first_at")
    )
    released = one_row_per_movie(movies, "movie_release").where(
        F.col("movie_release").isNotNull() & (F.col("movie_release") != 0)
    )
    early = per_year.join(released, "movie_id").where(F.col("rating_year") < F.col("movie_release"))
    return early.groupBy("movie_id", F.col("movie_release").alias("release_year")).agg(
        F.sum("rows").alias("early_ratings"), F.min("first_at").alias("first_rated_at")
    )


RATINGS_BEFORE_RELEASE_SQL = """
SELECT m.movie_id, m.movie_release AS release_year, count(*) AS early_ratings,
       min(r.rated_at) AS first_rated_at
FROM (SELECT DISTINCT movie_id, movie_release FROM movies
      WHERE movie_release IS NOT NULL AND movie_release <> 0) m
JOIN ratings r ON r.movie_id = m.movie_id
WHERE year(make_timestamp(r.rated_at * 1000000)) < m.movie_release
GROUP BY m.movie_id, m.movie_release
"""
