"""Genre questions: ratings per tag, tag co-occurrence, and the limited genre-ratings join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.aggregates import best_per_group
from cinestat.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from cinestat.plans.common import distinct_tags, one_row_per_movie, spread, tables
from cinestat.session import materialize


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of non-NULL ratings per tag, over the ratings of the movies carrying it.

    Ratings are first reduced to one (count, sum) row per movie, so the join with the tags
    handles one row per movie instead of the raw fact table, and the hot movie is one row.
    """
    ratings, genres = tables(spark, data_dir, "ratings", "movie_genres")
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    return (
        per_movie.join(distinct_tags(genres), "movie_id")
        .groupBy("movie_genre")
        .agg(
            F.sum("rated").alias("rating_count"),
            (F.sum("total") / F.sum("rated")).alias("avg_rating"),
        )
    )


GENRE_RATING_STATS_SQL = """
SELECT g.movie_genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r
JOIN (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL) g
  ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
GROUP BY g.movie_genre
"""


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies carry each unordered pair of different tags (genre_a < genre_b).

    The self-join is on movie_id over de-duplicated (movie, tag) rows, so a movie contributes at
    most t(t-1)/2 pairs for its t distinct tags: bounded by the tag vocabulary, not by how many
    rows a movie id has, and a hot id adds no more than any other.
    """
    (genres,) = tables(spark, data_dir, "movie_genres")
    tags = distinct_tags(genres)
    a = tags.select("movie_id", F.col("movie_genre").alias("genre_a"))
    b = tags.select("movie_id", F.col("movie_genre").alias("genre_b"))
    pairs = a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movie_count"))


GENRE_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL)
SELECT a.movie_genre AS genre_a, b.movie_genre AS genre_b, count(*) AS movie_count
FROM t a JOIN t b ON a.movie_id = b.movie_id AND a.movie_genre < b.movie_genre
GROUP BY a.movie_genre, b.movie_genre
"""


def first_genre_rows(genres: DataFrame, n: int) -> DataFrame:
    """The first ``n`` genre rows by (movie_id, movie_genre), NULL genre first; copies separate."""
    order = [F.asc_nulls_first("movie_id"), F.asc_nulls_first("movie_genre")]
    return genres.select("movie_id", "movie_genre").orderBy(*order).limit(n)


def limited_genre_ratings_join(genres: DataFrame, ratings: DataFrame, n: int = 100, broadcast: bool = True) -> DataFrame:
    """The first ``n`` genre rows joined with every ratings row of the same movie.

    With ``broadcast`` the ``n`` rows (a bound given by the parameter) go to every task and the
    ratings are joined where they lie. Without it both sides are shuffled by movie_id, sorted and
    merged; adaptive execution splits the partition of a hot movie.
    """
    selected = first_genre_rows(genres, n)
    if broadcast and n <= BROADCAST_ROW_LIMIT:
        selected = F.broadcast(selected)
    else:
        selected = selected.hint("merge")
    joined = selected.join(ratings, "movie_id")
    return joined.select("movie_id", "movie_genre", "user_id", "rating", "rated_at")


def genre_ratings_limited_join(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` genre rows joined with all their ratings, the selected rows broadcast."""
    genres, ratings = tables(spark, data_dir, "movie_genres", "ratings")
    return limited_genre_ratings_join(genres, ratings, n, broadcast=True)


def genre_ratings_limited_join_merge(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The same join with broadcasting ruled out: a shuffled sort-merge join."""
    genres, ratings = tables(spark, data_dir, "movie_genres", "ratings")
    return limited_genre_ratings_join(genres, ratings, n, broadcast=False)


GENRE_RATINGS_LIMITED_JOIN_SQL = """
WITH g AS (
  SELECT movie_id, movie_genre FROM movie_genres
  ORDER BY movie_id NULLS FIRST, movie_genre NULLS FIRST
  LIMIT 100
)
SELECT g.movie_id, g.movie_genre, r.user_id, r.rating, r.rated_at
FROM g JOIN ratings r ON r.movie_id = g.movie_id
"""

GENRE_RATINGS_LIMITED_JOIN_MERGE_SQL = GENRE_RATINGS_LIMITED_JOIN_SQL


def top_rated_per_genre(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """For every tag, the catalogue movie with the best mean rating among those with at least
    ``min_count`` non-NULL ratings (ties: more ratings, then lowest id).

    Per-movie statistics come from one partial aggregation of the ratings; only qualifying movies
    (far fewer rows) meet the tags, and names are looked up for the winners alone.
    """
    movies, ratings, genres = tables(spark, data_dir, "movies", "ratings", "movie_genres")
    stats = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    eligible = stats.where(F.col("rating_count") >= min_count).join(
        movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    tagged = eligible.join(distinct_tags(genres), "movie_id")
    order = [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movie_id")]
    best = best_per_group(tagged, ["movie_genre"], order)
    best, _ = broadcast_if_small(best)
    named = movies.select("movie_id", "movie_name").join(best, "movie_id").distinct()
    return named.select("movie_genre", "movie_id", "movie_name", "rating_count", "avg_rating")


TOP_RATED_PER_GENRE_SQL = """
WITH s AS (
  SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 50
), t AS (
  SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL
), c AS (
  SELECT t.movie_genre, s.*,
         row_number() OVER (PARTITION BY t.movie_genre
                            ORDER BY s.avg_rating DESC, s.rating_count DESC, s.movie_id) AS pos
  FROM s JOIN t ON t.movie_id = s.movie_id
  WHERE s.movie_id IN (SELECT movie_id FROM movies)
)
SELECT movie_genre, movie_id,
       (SELECT any_value(movie_name) FROM movies m WHERE m.movie_id = c.movie_id) AS movie_name,
       rating_count, avg_rating
FROM c WHERE pos = 1
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rater, the tag they rated most (non-NULL ratings; ties by tag text), with the
    count and their mean rating on it.

    Most users have few ratings of a tag, so (user, tag) totals would hardly combine before their
    shuffle; rows are dealt to tasks of bounded size instead, and the heaviest user is spread over
    its tags. The best tag per user is pre-limited per partition before its shuffle.
    """
    ratings, genres = tables(spark, data_dir, "ratings", "movie_genres")
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    # A plain distinct leaves the join its own shuffles, so Spark can split a hot movie's ratings. They
    # pass by a hash table of the tags, so that no task has to sort them.
    tags = genres.where(F.col("movie_genre").isNotNull()).select("movie_id", "movie_genre").distinct().hint("shuffle_hash")
    per_tag = (
        spread(rated.join(tags, "movie_id"), "user_id", "movie_genre", size=2 * ratings.count())
        .groupBy("user_id", "movie_genre")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("total"))
    )
    best = best_per_group(per_tag, ["user_id"], [F.desc("rating_count"), F.asc("movie_genre")])
    return best.select(
        "user_id", "movie_genre", "rating_count", (F.col("total") / F.col("rating_count")).alias("avg_rating")
    )


USER_GENRE_AFFINITY_SQL = """
WITH t AS (SELECT DISTINCT movie_id, movie_genre FROM movie_genres WHERE movie_genre IS NOT NULL),
g AS (
  SELECT r.user_id, t.movie_genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
  FROM ratings r JOIN t ON t.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL
  GROUP BY r.user_id, t.movie_genre
)
SELECT user_id, movie_genre, rating_count, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, movie_genre) AS pos FROM g
) WHERE pos = 1
"""


def normalised_tags(genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, movie_genre) with tags cleaned: combined tags split at '|', spaces
    trimmed, and every case variant written as its most frequent spelling (ties: smallest text).

    The spelling table has one row per distinct lower-cased tag (the tag vocabulary), so it is
    broadcast after the size check.
    """
    parts = genres.where(F.col("movie_genre").isNotNull()).select(
        "movie_id", F.explode(F.split("movie_genre", r"\|")).alias("tag")
    )
    cleaned = parts.select("movie_id", F.trim("tag").alias("tag")).where(F.col("tag") != "")
    cleaned = cleaned.withColumn("tag_key", F.lower("tag"))
    spellings = cleaned.groupBy("tag_key", "tag").agg(F.count(F.lit(1)).alias("uses"))
    canonical = best_per_group(spellings, ["tag_key"], [F.desc("uses"), F.asc("tag")]).select(
        "tag_key", F.col("tag").alias("movie_genre")
    )
    canonical, _ = broadcast_if_small(canonical)
    return cleaned.join(canonical, "tag_key").select("movie_id", "movie_genre").distinct()


def normalised_genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per cleaned genre (see ``normalised_tags``), so 'comedy',
    ' Comedy' and the Comedy half of 'Comedy|Drama' all count as Comedy."""
    ratings, genres = tables(spark, data_dir, "ratings", "movie_genres")
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    return (
        per_movie.join(normalised_tags(genres), "movie_id")
        .groupBy("movie_genre")
        .agg(F.sum("rated").alias("rating_count"), (F.sum("total") / F.sum("rated")).alias("avg_rating"))
    )


NORMALISED_GENRE_RATING_STATS_SQL = """
WITH parts AS (
  SELECT movie_id, trim(unnest(string_split(movie_genre, '|'))) AS tag
  FROM movie_genres WHERE movie_genre IS NOT NULL
), p AS (
  SELECT movie_id, tag, lower(tag) AS tag_key FROM parts WHERE tag <> ''
), spellings AS (
  SELECT tag_key, tag, count(*) AS uses FROM p GROUP BY tag_key, tag
), canon AS (
  SELECT tag_key, tag AS movie_genre FROM (
    SELECT *, row_number() OVER (PARTITION BY tag_key ORDER BY uses DESC, tag) AS pos FROM spellings
  ) WHERE pos = 1
), mt AS (
  SELECT DISTINCT p.movie_id, canon.movie_genre FROM p JOIN canon ON canon.tag_key = p.tag_key
)
SELECT mt.movie_genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN mt ON mt.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
GROUP BY mt.movie_genre
"""


def genre_keywords(spark: SparkSession, data_dir: str, min_movies: int = 10) -> DataFrame:
    """Words of at least ``min_movies`` descriptions of a genre, and how much more often they occur there.

    ``lift`` is the share of the genre's described movies that hold the word, over that share of all
    described movies. Counts combine map-side, so common words and large genres are no hot keys.
    """
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    letters = F.lower(F.regexp_replace("movie_description", r"\P{L}+", " "))
    words = F.array_remove(F.array_distinct(F.split(letters, " ")), "")
    described = one_row_per_movie(movies, "movie_description").select("movie_id", words.alias("words")).where(F.size("words") > 0)
    described = materialize(described)
    tagged = materialize(described.join(distinct_tags(genres), "movie_id"))
    of_word = described.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("word_movies"))
    of_genre, _ = broadcast_if_small(tagged.groupBy("movie_genre").agg(F.count(F.lit(1)).alias("genre_movies")))
    both = tagged.select("movie_genre", F.explode("words").alias("word")).groupBy("movie_genre", "word")
    counts = both.agg(F.count(F.lit(1)).alias("movie_count")).where(F.col("movie_count") >= min_movies)
    everywhere = F.col("word_movies") / described.agg(F.count(F.lit(1))).scalar()
    lift = F.col("movie_count") / F.col("genre_movies") / everywhere
    return counts.join(of_word, "word").join(of_genre, "movie_genre").select("movie_genre", "word", "movie_count", lift.alias("lift"))


GENRE_KEYWORDS_SQL = r"""
WITH m AS (SELECT DISTINCT movie_id, movie_description FROM movies),
     w AS (SELECT DISTINCT movie_id, lower(unnest(regexp_extract_all(movie_description, '\p{L}+'))) AS word FROM m),
     n AS (SELECT count(DISTINCT movie_id) AS movies FROM w),
     f AS (SELECT word, count(*) AS word_movies FROM w GROUP BY word),
     t AS (SELECT DISTINCT movie_id, movie_genre FROM movie_genres
           WHERE movie_genre IS NOT NULL AND movie_id IN (SELECT movie_id FROM w)),
     s AS (SELECT movie_genre, count(*) AS genre_movies FROM t GROUP BY movie_genre),
     c AS (SELECT movie_genre, word, count(*) AS movie_count FROM t JOIN w USING (movie_id)
           GROUP BY movie_genre, word HAVING count(*) >= 10)
SELECT movie_genre, word, movie_count, movie_count / genre_movies / (word_movies / movies) AS lift
FROM c JOIN f USING (word) JOIN s USING (movie_genre), n
"""
