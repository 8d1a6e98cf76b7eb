"""Declared schemas of the five tables.

Ids and money are 64-bit (revenues exceed 2^31), years and durations 32-bit, scores double.
The rating time is epoch seconds, stored as ``rated_at``.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("movie_name", StringType()),
        StructField("movie_description", StringType()),
        StructField("movie_release", IntegerType()),
        StructField("movie_duration", IntegerType()),
        StructField("production_cost", LongType()),
        StructField("movie_revenue", LongType()),
        StructField("movie_popularity", DoubleType()),
    ]
)

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", LongType()),
    ]
)

GENRES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("movie_genre", StringType()),
    ]
)

EMPLOYEES = StructType(
    [
        StructField("emp_id", LongType()),
        StructField("emp_name", StringType()),
        StructField("dep_id", LongType()),
    ]
)

DEPARTMENTS = StructType(
    [
        StructField("dep_id", LongType()),
        StructField("dep_name", StringType()),
    ]
)

# Raw drops: one string column holding a line of a headerless comma-separated file.
LINES = StructType([StructField("line", StringType(), nullable=False)])

# Target table name -> (schema, name of the table holding its raw lines).
RAW_SOURCES = {
    "movies": (MOVIES, "movie_lines"),
    "ratings": (RATINGS, "rating_lines"),
    "genres": (GENRES, "genre_lines"),
    "employees": (EMPLOYEES, "employee_lines"),
    "departments": (DEPARTMENTS, "department_lines"),
}
