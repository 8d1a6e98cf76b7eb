"""Catalogue maintenance: de-duplication and a data-quality profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.plans.common import tables
from cinestat.session import new_output_dir
from cinestat.sources.sinks import write_new_parquet

NUMERIC_COLUMNS = ("movie_release", "movie_duration", "production_cost", "movie_revenue", "movie_popularity")


def dedup_movies(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the catalogue with one row per movie id (copies collapsed, values untouched)."""
    (movies,) = tables(spark, data_dir, "movies")
    target = target or new_output_dir(spark, "movies_deduplicated")
    write_new_parquet(movies.distinct(), target)
    return spark.read.parquet(target)


DEDUP_MOVIES_SQL = "SELECT DISTINCT * FROM movies"


def movie_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and zero placeholders of each numeric catalogue column, from one scan."""
    (movies,) = tables(spark, data_dir, "movies")
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in NUMERIC_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(F.col(c) == 0, 1)).alias(f"{c}__zero"))
    profile = movies.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("row_count"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__zero").alias("zero_count"),
            )
            for c in NUMERIC_COLUMNS
        ]
    )
    return profile.select(F.inline(rows))


MOVIE_QUALITY_REPORT_SQL = """
SELECT 'movie_release' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE movie_release IS NULL) AS null_count,
       count(*) FILTER (WHERE movie_release = 0) AS zero_count FROM movies
UNION ALL
SELECT 'movie_duration', count(*), count(*) FILTER (WHERE movie_duration IS NULL),
       count(*) FILTER (WHERE movie_duration = 0) FROM movies
UNION ALL
SELECT 'production_cost', count(*), count(*) FILTER (WHERE production_cost IS NULL),
       count(*) FILTER (WHERE production_cost = 0) FROM movies
UNION ALL
SELECT 'movie_revenue', count(*), count(*) FILTER (WHERE movie_revenue IS NULL),
       count(*) FILTER (WHERE movie_revenue = 0) FROM movies
UNION ALL
SELECT 'movie_popularity', count(*), count(*) FILTER (WHERE movie_popularity IS NULL),
       count(*) FILTER (WHERE movie_popularity = 0) FROM movies
"""
