"""End-to-end jobs over the raw drops: comma-split text jobs and SQL jobs over CSV.

Text jobs cut each line at every comma (quotes ordinary) and write their result as one text
file; the result is checkpointed first, so the file and the returned rows come from one run of
the plan. SQL jobs parse the same drops with standard CSV quoting and state the question in
Spark SQL over those DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known, strip_cr, to_number
from cinestat.functions.formatting import plain_float_text, quoted_text, tuple_text
from cinestat.operators.joins import join_with_strategy
from cinestat.plans.ingest import split_ratings
from cinestat.plans.popularity import most_popular
from cinestat.plans.profit import profit_rows
from cinestat.plans.ratings import (
    DEFAULT_TITLE,
    rating_stats_for_title,
    rating_stats_pooled,
    rating_stats_single,
)
from cinestat.plans.revenue import avg_revenue_per_year, top_revenue
from cinestat.schemas import DEPARTMENTS, EMPLOYEES, GENRES, MOVIES, RATINGS
from cinestat.session import materialize, new_output_dir
from cinestat.sources.csv import csv_fields, parse_csv_lines
from cinestat.sources.sinks import write_new_parquet, write_single_text
from cinestat.sources.tables import read_lines
from cinestat.sources.text import field_columns, split_fields


def _text_result(spark: SparkSession, result: DataFrame, text, order_by: list[str], target: str | None, job: str) -> DataFrame:
    kept = materialize(result)
    write_single_text(kept, text, order_by, target or new_output_dir(spark, job))
    return kept.orderBy(*order_by)


def _split(spark: SparkSession, data_dir: str, lines: str, schema) -> DataFrame:
    return split_fields(read_lines(spark, data_dir, lines), schema)


def q1_profit_text_job(spark: SparkSession, data_dir: str, after: int = 1995, target: str | None = None) -> DataFrame:
    """(year, profit) per qualifying raw movie line, written one '(year, profit)' line each."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    result = profit_rows(movies, after)
    text = tuple_text("release_year", "profit")
    return _text_result(spark, result, text, ["release_year", "profit"], target, "q1_profit_text")


def q5_avg_revenue_text_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Mean revenue per year over the raw movie lines, written one '(year, mean)' line each."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    result = avg_revenue_per_year(movies)
    text = tuple_text("release_year", plain_float_text("avg_revenue"))
    return _text_result(spark, result, text, ["release_year"], target, "q5_avg_revenue_text")


def q2_rating_stats_text_job(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, target: str | None = None) -> DataFrame:
    """Per movie line titled ``title``: count and mean of its non-blank numeric rating lines."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    ratings = split_ratings(read_lines(spark, data_dir, "rating_lines"))
    result = rating_stats_for_title(movies, ratings, title)
    text = tuple_text("movie_id", ("rating_count", plain_float_text("avg_rating")))
    return _text_result(spark, result, text, ["movie_id"], target, "q2_rating_stats_text")


def q2_broadcast_text_job(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, target: str | None = None) -> DataFrame:
    """Rating count and mean of the greatest movie id titled ``title``, ratings filtered in place."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    ratings = split_ratings(read_lines(spark, data_dir, "rating_lines"))
    result = rating_stats_single(movies, ratings, title)
    text = tuple_text("movie_id", ("rating_count", plain_float_text("avg_rating")))
    return _text_result(spark, result, text, ["movie_id"], target, "q2_broadcast_text")


def q3_top_revenue_text_job(spark: SparkSession, data_dir: str, year: int = 1995, genre: str = "Animation", target: str | None = None) -> DataFrame:
    """Top earner of ``year`` tagged exactly ``genre`` over the raw lines, written as "(id, 'name')"."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    genres = _split(spark, data_dir, "genre_lines", GENRES)
    result = top_revenue(movies, genres, year, genre)
    text = tuple_text("movie_id", quoted_text("movie_name"))
    return _text_result(spark, result, text, ["movie_id"], target, "q3_top_revenue_text")


def q4_most_popular_text_job(spark: SparkSession, data_dir: str, after: int = 1995, genre: str = "Comedy", target: str | None = None) -> DataFrame:
    """Most popular exact-genre movie per year over the raw lines, written '(year, (id, name))'."""
    movies = _split(spark, data_dir, "movie_lines", MOVIES)
    genres = _split(spark, data_dir, "genre_lines", GENRES)
    result = most_popular(movies, genres, after, genre)
    text = tuple_text("release_year", ("movie_id", quoted_text("movie_name")))
    return _text_result(spark, result, text, ["release_year"], target, "q4_most_popular_text")


def _staff_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    employees = _split(spark, data_dir, "employee_lines", EMPLOYEES)
    employees = employees.where(F.col("emp_id").isNotNull() & F.col("dep_id").isNotNull())
    departments = _split(spark, data_dir, "department_lines", DEPARTMENTS)
    return employees, departments.where(F.col("dep_id").isNotNull())


JOB_ORDER = ["dep_name", "emp_id", "emp_name"]


def _smallest_join_rows(spark: SparkSession, data_dir: str, strategy: str, k: int, target: str | None, job: str) -> DataFrame:
    employees, departments = _staff_lines(spark, data_dir)
    joined = join_with_strategy(employees, departments, "dep_id", strategy).select(*JOB_ORDER)
    order = [F.asc_nulls_first(c) for c in JOB_ORDER]
    smallest = joined.orderBy(*order).limit(k)
    kept = materialize(smallest)
    text = tuple_text(quoted_text("dep_name"), ("emp_id", quoted_text("emp_name")))
    write_single_text(kept, text, JOB_ORDER, target or new_output_dir(spark, job))
    return kept.orderBy(*order)


def broadcast_join_job(spark: SparkSession, data_dir: str, k: int = 1000, target: str | None = None) -> DataFrame:
    """Department lookup for raw employee lines with the departments broadcast; the ``k``
    smallest (dep_name, emp_id, emp_name) rows are written as one text file."""
    return _smallest_join_rows(spark, data_dir, "broadcast", k, target, "broadcast_join")


def repartition_join_job(spark: SparkSession, data_dir: str, k: int = 1000, target: str | None = None) -> DataFrame:
    """The same job with both sides shuffled by dep_id and merged, so neither must fit in memory."""
    return _smallest_join_rows(spark, data_dir, "merge", k, target, "repartition_join")


JOIN_JOB_SQL = """
WITH e AS (
  SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS emp_id,
         p[2] AS emp_name,
         CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3]) AS BIGINT) END AS dep_id
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM employee_lines)
), d AS (
  SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS dep_id,
         p[2] AS dep_name
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM department_lines)
)
SELECT d.dep_name, e.emp_id, e.emp_name
FROM e JOIN d ON d.dep_id = e.dep_id
WHERE e.emp_id IS NOT NULL
ORDER BY d.dep_name NULLS FIRST, e.emp_id NULLS FIRST, e.emp_name NULLS FIRST
LIMIT 1000
"""
BROADCAST_JOIN_JOB_SQL = JOIN_JOB_SQL
REPARTITION_JOIN_JOB_SQL = JOIN_JOB_SQL


def _csv(spark: SparkSession, data_dir: str, lines: str, schema) -> DataFrame:
    return parse_csv_lines(read_lines(spark, data_dir, lines), schema)


def q1_profit_csv_job(spark: SparkSession, data_dir: str, after: int = 1995) -> DataFrame:
    """Distinct (year, profit) pairs after ``after``, in Spark SQL over the movies CSV drop."""
    movies = _csv(spark, data_dir, "movie_lines", MOVIES)
    return spark.sql(
        """
        SELECT DISTINCT movie_release AS release_year, movie_revenue - production_cost AS profit
        FROM {movies}
        WHERE movie_release > :after AND production_cost <> 0 AND movie_revenue <> 0
        ORDER BY release_year, profit
        """,
        args={"after": after},
        movies=movies,
    )


def q2_rating_stats_csv_job(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Pooled rating count and mean for ``title`` over the CSV drops, on each matching movie row.

    Same plan as the pooled query over typed tables: the title's ids are counted and broadcast,
    ratings are reduced per id where they lie, and the pool is attached as a scalar subquery.
    """
    movies = _csv(spark, data_dir, "movie_lines", MOVIES)
    ratings = _csv(spark, data_dir, "rating_lines", RATINGS)
    return rating_stats_pooled(movies, ratings, title)


def q3_top_revenue_csv_job(spark: SparkSession, data_dir: str, year: int = 1995, genre: str = "Animation") -> DataFrame:
    """Top earner of ``year`` whose tag contains ``genre``, in Spark SQL over the CSV drops."""
    movies = _csv(spark, data_dir, "movie_lines", MOVIES)
    genres = _csv(spark, data_dir, "genre_lines", GENRES)
    return spark.sql(
        """
        SELECT m.movie_id, m.movie_name
        FROM {movies} m LEFT SEMI JOIN {genres} g
          ON g.movie_id = m.movie_id AND contains(g.movie_genre, :genre)
        WHERE m.movie_release = :year AND m.movie_revenue <> 0
        ORDER BY m.movie_revenue DESC, m.movie_id
        LIMIT 1
        """,
        args={"year": year, "genre": genre},
        movies=movies,
        genres=genres,
    )


def q4_most_popular_csv_job(spark: SparkSession, data_dir: str, after: int = 1995, genre: str = "Comedy") -> DataFrame:
    """Every most popular movie per year, genre by substring and ties kept, over the CSV drops."""
    movies = _csv(spark, data_dir, "movie_lines", MOVIES)
    genres = _csv(spark, data_dir, "genre_lines", GENRES)
    return spark.sql(
        """
        SELECT release_year, movie_id, movie_name FROM (
          SELECT m.movie_release AS release_year, m.movie_id, m.movie_name,
                 rank() OVER (PARTITION BY m.movie_release ORDER BY m.movie_popularity DESC) AS pos
          FROM {movies} m LEFT SEMI JOIN {genres} g
            ON g.movie_id = m.movie_id AND contains(g.movie_genre, :genre)
          WHERE m.movie_release > :after AND m.production_cost <> 0 AND m.movie_revenue <> 0
            AND m.movie_popularity IS NOT NULL
        ) WHERE pos = 1
        ORDER BY release_year, movie_id
        """,
        args={"after": after, "genre": genre},
        movies=movies,
        genres=genres,
    )


def q5_avg_revenue_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per year, in Spark SQL over the movies CSV drop (64-bit revenue)."""
    movies = _csv(spark, data_dir, "movie_lines", MOVIES)
    return spark.sql(
        """
        SELECT movie_release AS release_year, avg(movie_revenue) AS avg_revenue
        FROM {movies}
        WHERE movie_release <> 0 AND movie_revenue <> 0
        GROUP BY movie_release
        ORDER BY release_year
        """,
        movies=movies,
    )


def yearly_revenue_reader_check(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Where cutting at commas and reading as CSV disagree on the mean revenue per year, and by how much.

    Both readings are taken of every line side by side, so no join is needed. The lines that one reading
    counts differently from the other are written to ``target`` with the years and revenues read.
    """
    line = F.col("line")
    fields = csv_fields(strip_cr(line), MOVIES)
    text = {c.name: c.dataType for c in MOVIES if c.name in ("movie_release", "movie_revenue")}
    as_csv = [to_number(fields[name], kind).alias(f"csv_{name}") for name, kind in text.items()]
    as_text = F.struct(*field_columns(line, MOVIES))
    as_text = [as_text[name].alias(f"text_{name}") for name in text]
    read = read_lines(spark, data_dir, "movie_lines").select("line", *as_text, *as_csv)

    def counted(reading: str, name: str):
        return F.when(known(f"{reading}_movie_release", f"{reading}_movie_revenue"), F.col(f"{reading}_{name}"))

    text_year, csv_year = counted("text", "movie_release"), counted("csv", "movie_release")
    differs = ~(text_year.eqNullSafe(csv_year) & counted("text", "movie_revenue").eqNullSafe(counted("csv", "movie_revenue")))
    write_new_parquet(read.where(differs), target or new_output_dir(spark, "differing_movie_lines"))
    years = F.explode(F.array_distinct(F.array_compact(F.array("text_year", "csv_year"))))
    per_year = read.select(
        "text_movie_revenue", "csv_movie_revenue", text_year.alias("text_year"), csv_year.alias("csv_year"), differs.alias("differs")
    ).withColumn("release_year", years)
    in_text, in_csv = (F.col("release_year") == F.col(c) for c in ("text_year", "csv_year"))
    return per_year.groupBy("release_year").agg(
        F.count_if(in_text).alias("text_lines"),
        F.count_if(in_csv).alias("csv_lines"),
        F.avg(F.when(in_text, F.col("text_movie_revenue"))).alias("text_avg_revenue"),
        F.avg(F.when(in_csv, F.col("csv_movie_revenue"))).alias("csv_avg_revenue"),
        F.count_if("differs").alias("differing_lines"),
    )


_SPLIT_MOVIES = """
  SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS movie_id,
         p[2] AS movie_name,
         CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS movie_release,
         CASE WHEN regexp_full_match(trim(p[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[6]) AS BIGINT) END AS production_cost,
         CASE WHEN regexp_full_match(trim(p[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[7]) AS BIGINT) END AS movie_revenue,
         TRY_CAST(trim(p[8]) AS DOUBLE) AS movie_popularity
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM movie_lines)
"""

_SPLIT_GENRES = """
  SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS movie_id,
         p[2] AS movie_genre
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM genre_lines)
"""

_SPLIT_RATINGS = """
  SELECT CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2]) AS BIGINT) END AS movie_id,
         TRY_CAST(trim(p[3]) AS DOUBLE) AS rating
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM rating_lines)
"""

Q1_PROFIT_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES})
SELECT movie_release AS release_year, movie_revenue - production_cost AS profit
FROM m WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0
ORDER BY release_year
"""

Q5_AVG_REVENUE_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES})
SELECT movie_release AS release_year, avg(movie_revenue) AS avg_revenue
FROM m WHERE movie_release <> 0 AND movie_revenue <> 0
GROUP BY movie_release ORDER BY release_year
"""

Q2_RATING_STATS_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES}), r AS ({_SPLIT_RATINGS})
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM r
WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM m WHERE movie_name = 'Même titre')
GROUP BY movie_id
"""

Q2_BROADCAST_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES}), r AS ({_SPLIT_RATINGS})
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM r
WHERE rating IS NOT NULL AND movie_id = (SELECT max(movie_id) FROM m WHERE movie_name = 'Même titre')
GROUP BY movie_id
"""

Q3_TOP_REVENUE_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES}), g AS ({_SPLIT_GENRES})
SELECT movie_id, movie_name FROM m
WHERE movie_release = 1995 AND production_cost <> 0 AND movie_revenue <> 0
  AND EXISTS (SELECT 1 FROM g WHERE g.movie_id = m.movie_id AND g.movie_genre = 'Animation')
ORDER BY movie_revenue DESC, movie_id
LIMIT 1
"""

Q4_MOST_POPULAR_TEXT_JOB_SQL = f"""
WITH m AS ({_SPLIT_MOVIES}), g AS ({_SPLIT_GENRES})
SELECT release_year, movie_id, movie_name FROM (
  SELECT movie_release AS release_year, movie_id, movie_name,
         row_number() OVER (PARTITION BY movie_release ORDER BY movie_popularity DESC, movie_id) AS pos
  FROM m
  WHERE movie_release > 1995 AND production_cost <> 0 AND movie_revenue <> 0 AND movie_popularity <> 0
    AND EXISTS (SELECT 1 FROM g WHERE g.movie_id = m.movie_id AND g.movie_genre = 'Comedy')
) WHERE pos = 1
ORDER BY release_year
"""
