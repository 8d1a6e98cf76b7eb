"""Shared table access and candidate filters for the catalogue queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.sources.tables import read_table

# Rows that one task groups at a time where nearly every row is a group of its own.
ROWS_PER_TASK = 500_000


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named Parquet tables of ``data_dir``, in order."""
    return [read_table(spark, data_dir, n) for n in names]


def spread(rows: DataFrame, *keys: str | Column, size: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as keep each near ``ROWS_PER_TASK`` rows, however many there are.

    Hash tables of nearly unique keys grow with the rows of a task, and Spark sizes tasks by compressed bytes.
    ``size`` is the number of rows, if known; counting those of a Parquet table reads only its footers.
    """
    return rows.repartition(tasks_for(rows, size), *keys)


def tasks_for(rows: DataFrame, size: int | None = None) -> int:
    """How many tasks keep each near ``ROWS_PER_TASK`` of ``rows``; ``size`` is their number, if known."""
    size = rows.count() if size is None else size
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // ROWS_PER_TASK))


def tagged_with(movies: DataFrame, genres: DataFrame, genre: str, exact: bool = True) -> DataFrame:
    """Rows of ``movies`` having at least one genre row of the same movie that matches ``genre``.

    ``exact`` compares the tag as stored (case and spaces count); otherwise the tag must contain
    ``genre`` as a case-sensitive substring. A movie is kept once however many tags match.
    """
    tag = F.col("movie_genre")
    match = (tag == genre) if exact else tag.contains(genre)
    return movies.join(genres.where(match).select("movie_id"), "movie_id", "left_semi")


def distinct_tags(genres: DataFrame) -> DataFrame:
    """Distinct non-NULL (movie_id, movie_genre) pairs, tags exactly as stored.

    De-duplicated on a shuffle keyed by movie_id alone, which the joins on movie_id that follow
    reuse instead of shuffling the tags again.
    """
    tags = genres.where(F.col("movie_genre").isNotNull()).select("movie_id", "movie_genre")
    return tags.repartition("movie_id").distinct()


def one_row_per_movie(movies: DataFrame, *columns: str) -> DataFrame:
    """``movie_id`` and ``columns`` once per movie.

    Rows sharing a movie_id are copies, so the distinct projection has one row per id. The
    shuffle is keyed on movie_id alone: it satisfies the de-duplication and is reused by a
    following shuffled join on movie_id, and only the needed columns travel.
    """
    return movies.select("movie_id", *columns).repartition("movie_id").distinct()
