"""Ingest: raw comma-separated drops into typed Parquet tables.

Two readings of the same raw text are offered. ``parse_csv_lines``/``read_csv`` apply standard
CSV quoting (a quoted comma stays inside its field). ``split_fields`` cuts at every comma, as
hand-written line jobs do. Conversions write new unpartitioned Parquet tables and refuse to
overwrite an existing one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinestat.functions.cleaning import to_number
from cinestat.functions.cleaning import is_blank, strip_cr
from cinestat.schemas import MOVIES, RATINGS, RAW_SOURCES
from cinestat.session import new_output_dir, path_exists
from cinestat.sources.csv import parse_csv_lines, split_csv_lines
from cinestat.sources.sinks import write_new_parquet
from cinestat.sources.tables import read_lines
from cinestat.sources.text import field_columns, split_fields


# Target table name -> name of its CSV file in a raw drop.
CSV_FILES = {
    "movies": "movies.csv",
    "ratings": "ratings.csv",
    "genres": "movie_genres.csv",
    "employees": "employeesR.csv",
    "departments": "departmentsR.csv",
}


def convert_lines(spark: SparkSession, lines: DataFrame, table: str, target: str) -> DataFrame:
    """Parse CSV ``lines`` as table ``table`` (movies, ratings, genres, employees, departments),
    write them to ``target`` and return the written table."""
    schema, _ = RAW_SOURCES[table]
    write_new_parquet(parse_csv_lines(lines, schema), target)
    return spark.read.parquet(target)


def convert_csv_files(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Convert the headerless CSV files of folder ``data_dir`` (``CSV_FILES``) into Parquet tables
    below ``target``, and report the number fields that became NULL.

    One row per number column: the rows written, those whose field is missing or blank, and those
    whose field holds other text that is no number. Lines follow the rules of the line tables. Nothing
    is written if any target table already exists.
    """
    targets = {name: f"{target.rstrip('/')}/{name}" for name in CSV_FILES}
    _refuse_existing(spark, targets)
    reports = []
    for name, file in CSV_FILES.items():
        schema, _ = RAW_SOURCES[name]
        lines = spark.read.text(f"{data_dir.rstrip('/')}/{file}", lineSep="\n").withColumnRenamed("value", "line")
        convert_lines(spark, lines, name, targets[name])
        counts = [F.count(F.lit(1)).alias("row_count")]
        numbers = [f for f in schema.fields if not isinstance(f.dataType, StringType)]
        for field in numbers:
            blank = ~F.coalesce(F.col(field.name), F.lit("")).rlike(r"\S")
            unreadable = ~blank & to_number(field.name, field.dataType).isNull()
            counts.append(F.struct(F.count_if(blank).alias("missing"), F.count_if(unreadable).alias("unreadable")).alias(field.name))
        rows = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n")) for f in numbers))
        report = split_csv_lines(lines, schema).agg(*counts).select("row_count", F.explode(rows).alias("r"))
        reports.append(
            report.select(
                F.lit(name).alias("table_name"),
                "r.column_name",
                "row_count",
                F.col("r.n.missing").alias("missing_count"),
                F.col("r.n.unreadable").alias("unreadable_count"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _refuse_existing(spark: SparkSession, targets: dict[str, str]) -> None:
    existing = [p for p in targets.values() if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"target tables already exist: {existing}")


def _ingest(spark: SparkSession, data_dir: str, table: str, target: str | None) -> DataFrame:
    _, lines_table = RAW_SOURCES[table]
    target = target or f"{new_output_dir(spark, 'ingest')}/{table}"
    return convert_lines(spark, read_lines(spark, data_dir, lines_table), table, target)


def ingest_movies_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw movies CSV drop to a typed Parquet ``movies`` table."""
    return _ingest(spark, data_dir, "movies", target)


def ingest_ratings_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw ratings CSV drop to a typed Parquet ``ratings`` table."""
    return _ingest(spark, data_dir, "ratings", target)


def ingest_genres_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw movie-genre CSV drop to a typed Parquet ``genres`` table."""
    return _ingest(spark, data_dir, "genres", target)


def ingest_employees_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw employees CSV drop to a typed Parquet ``employees`` table."""
    return _ingest(spark, data_dir, "employees", target)


def ingest_departments_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw departments CSV drop to a typed Parquet ``departments`` table."""
    return _ingest(spark, data_dir, "departments", target)


def csv_to_parquet_all(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Convert all five raw drops in one run; one row per table with the rows written.

    All five targets are checked first, so an existing one stops the run before any write. The
    five conversions are independent map-only jobs, submitted together so the scheduler can run
    them side by side.
    """
    target_dir = target_dir or new_output_dir(spark, "csv_to_parquet")
    targets = {name: f"{target_dir.rstrip('/')}/{name}" for name in RAW_SOURCES}
    _refuse_existing(spark, targets)

    def convert(name: str) -> DataFrame:
        lines = read_lines(spark, data_dir, RAW_SOURCES[name][1])
        return convert_lines(spark, lines, name, targets[name])

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        written = dict(zip(targets, pool.map(convert, targets)))
    counts = [
        table.groupBy().agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        for name, table in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def split_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw movies drop cut at every comma into the eight movie columns, one row per line."""
    return split_fields(read_lines(spark, data_dir, "movie_lines"), MOVIES)


def split_ratings(lines: DataFrame) -> DataFrame:
    """Comma-split rating lines, without the lines whose rating field is blank."""
    rating_field = F.get(F.split(strip_cr(F.col("line")), ",", -1), 2)
    kept = lines.where(~is_blank(rating_field))
    return kept.select(*field_columns(F.col("line"), RATINGS))


def split_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ratings drop cut at every comma; lines with a blank rating field give no row."""
    return split_ratings(read_lines(spark, data_dir, "rating_lines"))


SPLIT_MOVIE_LINES_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM movie_lines)
SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS movie_id,
       p[2] AS movie_name,
       p[3] AS movie_description,
       CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS movie_release,
       CASE WHEN regexp_full_match(trim(p[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[5]) AS INTEGER) END AS movie_duration,
       CASE WHEN regexp_full_match(trim(p[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[6]) AS BIGINT) END AS production_cost,
       CASE WHEN regexp_full_match(trim(p[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[7]) AS BIGINT) END AS movie_revenue,
       TRY_CAST(trim(p[8]) AS DOUBLE) AS movie_popularity
FROM f
"""

SPLIT_RATING_LINES_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM rating_lines)
SELECT CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2]) AS BIGINT) END AS movie_id,
       TRY_CAST(trim(p[3]) AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS BIGINT) END AS rated_at
FROM f
WHERE p[3] IS NOT NULL AND p[3] NOT IN ('', ' ')
"""
