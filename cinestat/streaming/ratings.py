"""Streaming rating jobs: running per-movie statistics, daily counts with late rows, alerts for sudden
interest, and a validating ingest of raw rating lines.

Each job keeps its progress (source offsets and aggregation state) in a checkpoint folder, so a
stopped job resumes where it stopped and counts every row once. The statistics have no other output:
their current values are read from the state of the last finished batch, which any session can do
while the stream runs.

The query functions run the stream until all available input is processed
(``Trigger.AvailableNow``) and return the resulting table; pass the same ``output`` folder
again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.cleaning import SECONDS_PER_DAY, day_start, is_blank, strip_cr, to_number
from cinestat.schemas import LINES, RATINGS
from cinestat.session import new_output_dir, path_exists
from cinestat.sources.tables import table_path

def stream_source(data_dir: str, name: str) -> str:
    """A streaming path for table ``name``: a pattern for just that name, since a stream's source must
    be a folder or a pattern and a table may be a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder or glob) as a stream of ``schema`` rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def keep_current(stream: DataFrame, checkpoint: str) -> None:
    """Bring the aggregation ``stream`` up to date with all available input; its state is the result."""
    writer = stream.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_state(spark: SparkSession, checkpoint: str, key: str, values: str) -> DataFrame:
    """The groups of an aggregation as of its last finished batch; no rows before the first one.

    ``key`` and ``values`` name and type the grouping columns and the aggregates, in their order.
    """
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], f"{key}, {values}")
    state = spark.read.format("statestore").load(checkpoint)
    # The state names its columns after their expressions, so they are renamed by their order.
    return state.select(F.col("key").cast(f"struct<{key}>").alias("key"), F.col("value").cast(f"struct<{values}>").alias("value")).select("key.*", "value.*")


def movie_rating_stats_stream(ratings: DataFrame) -> DataFrame:
    """Running count and sum of non-NULL ratings per movie over a rating stream."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def streaming_movie_rating_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-movie rating count and mean, kept current as ratings arrive.

    The state holds one row per movie. Late rows simply update their movie.
    """
    output = output or new_output_dir(spark, "stream_movie_rating_stats")
    ratings = read_stream(spark, source or stream_source(data_dir, "ratings"), RATINGS, max_files_per_trigger)
    keep_current(movie_rating_stats_stream(ratings), f"{output}/checkpoint")
    current = current_state(spark, f"{output}/checkpoint", "movie_id bigint", "rating_count bigint, rating_sum double")
    return current.where(F.col("rating_count") > 0).select(
        "movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")
    )


def daily_counts_stream(ratings: DataFrame) -> DataFrame:
    """Rows, non-NULL ratings and rating sum per UTC day of rating time.

    The state is one row per calendar day, so days are never closed and a row counts in its own day
    however late it arrives.
    """
    return ratings.groupBy(day_start("rated_at").alias("day_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def streaming_daily_rating_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows and ratings per UTC day while ratings arrive, late rows included."""
    output = output or new_output_dir(spark, "stream_daily_rating_counts")
    ratings = read_stream(spark, source or stream_source(data_dir, "ratings"), RATINGS, max_files_per_trigger)
    keep_current(daily_counts_stream(ratings), f"{output}/checkpoint")
    current = current_state(spark, f"{output}/checkpoint", "day_start bigint", "row_count bigint, rating_count bigint, rating_sum double")
    return current.select(
        "day_start",
        "row_count",
        "rating_count",
        F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("avg_rating"),
    )


def movie_days_stream(ratings: DataFrame) -> DataFrame:
    """Rows per movie and UTC day of rating time over a rating stream."""
    return ratings.groupBy("movie_id", day_start("rated_at").alias("day_start")).agg(F.count(F.lit(1)).alias("row_count"))


def burst_alerts(spark: SparkSession, output: str, min_count: int = 3, factor: float = 5) -> DataFrame:
    """The alerts that hold after the last finished batch of ``streaming_rating_bursts`` at ``output``.

    A day of a movie is an alert if it has at least ``min_count`` rows, and at least ``factor`` times as many as
    the 28 days before had on average. A movie has at most one row a day here, however many ratings it gets.
    """
    days = current_state(spark, f"{output}/checkpoint", "movie_id bigint, day_start bigint", "row_count bigint")
    month_before = Window.partitionBy("movie_id").orderBy("day_start").rangeBetween(-28 * SECONDS_PER_DAY, -1)
    counted = days.withColumn("rows_before", F.coalesce(F.sum("row_count").over(month_before), F.lit(0)))
    return counted.where((F.col("row_count") >= min_count) & (28 * F.col("row_count") >= factor * F.col("rows_before")))


def streaming_rating_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    min_count: int = 3,
    factor: float = 5,
) -> DataFrame:
    """Alerts for movies that suddenly get many more ratings than in the weeks before, while ratings arrive.

    Rows count in their own day however late they arrive, so they can raise alerts for past days and withdraw
    others. While the stream runs, ``burst_alerts`` gives the alerts at any moment.
    """
    output = output or new_output_dir(spark, "stream_rating_bursts")
    ratings = read_stream(spark, source or stream_source(data_dir, "ratings"), RATINGS, max_files_per_trigger)
    keep_current(movie_days_stream(ratings), f"{output}/checkpoint")
    return burst_alerts(spark, output, min_count, factor)


def validated_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with a validity flag and their typed fields.

    Valid: exactly four comma-separated fields, integer user, movie and time, and a rating that
    is blank (NULL) or a number from 0.5 to 5.
    """
    parts = F.split(strip_cr(F.col("line")), ",", -1)
    user, movie, rating_text, at = (F.get(parts, i) for i in range(4))
    rating = to_number(rating_text, "double")
    ids_ok = (
        to_number(user, "bigint").isNotNull()
        & to_number(movie, "bigint").isNotNull()
        & to_number(at, "bigint").isNotNull()
    )
    rating_ok = is_blank(rating_text) | rating.between(0.5, 5.0)
    valid = (F.size(parts) == 4) & ids_ok & F.coalesce(rating_ok, F.lit(False))
    return lines.select(
        "line",
        valid.alias("valid"),
        to_number(user, "bigint").alias("user_id"),
        to_number(movie, "bigint").alias("movie_id"),
        F.when(is_blank(rating_text), F.lit(None)).otherwise(rating).alias("rating"),
        to_number(at, "bigint").alias("rated_at"),
    )


def streaming_rating_lines_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest arriving rating lines: valid rows to a Parquet ratings table, the rest, unchanged, to a
    quarantine table. Returns the ratings table.

    Each table has a stream of its own with Spark's file sink, which lists the files of finished
    batches beside the data, so any reader of the folder finds every line once.
    """
    output = output or new_output_dir(spark, "stream_rating_lines_ingest")
    lines = read_stream(spark, source or stream_source(data_dir, "rating_lines"), LINES, max_files_per_trigger)
    checked = validated_rating_lines(lines)
    streams = {
        "ratings": checked.where("valid").select("user_id", "movie_id", "rating", "rated_at"),
        "quarantine": checked.where(~F.col("valid")).select("line"),
    }
    running = [
        stream.writeStream.format("parquet")
        .option("path", f"{output}/{name}")
        .option("checkpointLocation", f"{output}/checkpoint-{name}")
        .trigger(availableNow=True)
        .start()
        for name, stream in streams.items()
    ]
    for query in running:
        query.awaitTermination()
    return spark.read.schema("user_id bigint, movie_id bigint, rating double, rated_at bigint").parquet(f"{output}/ratings")


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines a ``streaming_rating_lines_ingest`` run at ``output`` set aside."""
    return spark.read.schema("line string").parquet(f"{output}/quarantine")


STREAMING_MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings
GROUP BY movie_id
HAVING count(rating) > 0
"""

STREAMING_DAILY_RATING_COUNTS_SQL = """
SELECT CAST(floor(rated_at / 86400) * 86400 AS BIGINT) AS day_start,
       count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings
GROUP BY 1
"""

STREAMING_RATING_BURSTS_SQL = """
WITH d AS (SELECT movie_id, CAST(floor(rated_at / 86400) * 86400 AS BIGINT) AS day_start, count(*) AS row_count FROM ratings GROUP BY ALL),
     b AS (SELECT *, coalesce(sum(row_count) OVER (PARTITION BY movie_id ORDER BY day_start RANGE BETWEEN 2419200 PRECEDING AND 1 PRECEDING), 0) AS rows_before
           FROM d)
SELECT movie_id, day_start, row_count, CAST(rows_before AS BIGINT) AS rows_before
FROM b WHERE row_count >= 3 AND 28 * row_count >= 5 * rows_before
"""
