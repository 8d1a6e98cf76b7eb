"""Streaming jobs: final results equal the batch answers, restarts count nothing twice,
late rows count in their own day, and bad lines are quarantined unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinestat.streaming import ratings as streaming
from tests.compare import assert_rows_equal, duckdb_rows


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files in arrival order (one folder per part)."""
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}")
        )


def _arrive(src, dst, name):
    os.makedirs(dst, exist_ok=True)
    part_dir = os.path.join(src, name)
    for f in os.listdir(part_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(part_dir, f), os.path.join(dst, f"{name}-{f}"))


def test_movie_stats_resume_without_double_counting(spark, scratch, small_dir):
    source_parts = os.path.join(scratch, "parts")
    ratings = spark.read.parquet(os.path.join(small_dir, "ratings.parquet"))
    _split_into_files(spark, ratings, source_parts, 3)
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _arrive(source_parts, landing, "part0")
    streaming.streaming_movie_rating_stats(spark, small_dir, output=out, source=landing)
    _arrive(source_parts, landing, "part1")
    _arrive(source_parts, landing, "part2")
    # Same output folder: the job resumes from its checkpoint and reads only the new files.
    final = streaming.streaming_movie_rating_stats(spark, small_dir, output=out, source=landing, max_files_per_trigger=1)
    assert_rows_equal(final.collect(), duckdb_rows(small_dir, streaming.STREAMING_MOVIE_RATING_STATS_SQL))
    again = streaming.streaming_movie_rating_stats(spark, small_dir, output=out, source=landing)
    assert_rows_equal(again.collect(), final.collect())


def test_daily_counts_keep_late_rows(spark, scratch):
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    day = 86400
    base = 1_600_000_000 - 1_600_000_000 % day
    newer = [(1, 1, 4.0, base + 50 * day), (2, 1, None, base + 50 * day + 10)]
    late = [(3, 2, 3.0, base - 150 * day), (3, 2, 3.0, base - 150 * day)]  # 200 days older than seen rows
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    out = os.path.join(scratch, "out")
    streaming.streaming_daily_rating_counts(spark, "", output=out, source=os.path.join(landing, "*"))
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(landing, "b"))
    result = streaming.streaming_daily_rating_counts(spark, "", output=out, source=os.path.join(landing, "*"))
    assert_rows_equal(
        result.collect(),
        [(base + 50 * day, 2, 1, 4.0), (base - 150 * day, 2, 2, 3.0)],
    )


def test_daily_counts_match_batch_answer(spark, small_dir):
    result = streaming.streaming_daily_rating_counts(spark, small_dir)
    assert_rows_equal(result.collect(), duckdb_rows(small_dir, streaming.STREAMING_DAILY_RATING_COUNTS_SQL))


def test_rating_lines_ingest_splits_valid_and_quarantined(spark, scratch):
    # Made-up lines for the test, covering each kind of fault.
    lines = [
        "1,10,4.5,1000",
        "1,10,4.5,1000",
        "2,11,,1001\r",
        "3,12, ,1002",
        "4,13,4,1003",
        "",
        "5,14,6.0,1004",
        "6,15,n/a,1005",
        "7,16,3.5",
        "8,17,3.5,1006,extra",
        "x,18,3.0,1007",
        "9,19,0.5,12k",
    ]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.parquet(landing)
    out = os.path.join(scratch, "out")
    valid = streaming.streaming_rating_lines_ingest(spark, "", output=out, source=landing)
    assert_rows_equal(
        valid.collect(),
        [(1, 10, 4.5, 1000), (1, 10, 4.5, 1000), (2, 11, None, 1001), (3, 12, None, 1002), (4, 13, 4.0, 1003)],
    )
    quarantined = [r.line for r in streaming.quarantined_lines(spark, out).collect()]
    assert sorted(quarantined) == sorted(["", "5,14,6.0,1004", "6,15,n/a,1005", "7,16,3.5",
                                          "8,17,3.5,1006,extra", "x,18,3.0,1007", "9,19,0.5,12k"])
    rerun = streaming.streaming_rating_lines_ingest(spark, "", output=out, source=landing)
    assert rerun.count() == 5


def test_a_batch_cut_off_before_its_commit_is_written_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    spark.createDataFrame([("1,10,4.5,1000",)], "line string").coalesce(1).write.parquet(landing)
    streaming.streaming_rating_lines_ingest(spark, "", output=out, source=landing)
    # As after a stop between writing a batch and noting it as done.
    os.remove(os.path.join(out, "checkpoint-ratings", "commits", "0"))
    os.remove(os.path.join(out, "checkpoint-ratings", "commits", ".0.crc"))
    streaming.streaming_rating_lines_ingest(spark, "", output=out, source=landing)
    assert_rows_equal(spark.read.parquet(os.path.join(out, "ratings")).collect(), [(1, 10, 4.5, 1000)])


def test_a_batch_cut_off_before_its_commit_is_counted_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    for name, rows in (("a", [(1, 7, 4.0, 10)]), ("b", [(2, 7, 2.0, 11), (3, 8, 5.0, 12)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, name))
        streaming.streaming_movie_rating_stats(spark, "", output=out, source=os.path.join(landing, "*"))
    # As after a stop between updating the state and noting the batch as done.
    os.remove(os.path.join(out, "checkpoint", "commits", "1"))
    os.remove(os.path.join(out, "checkpoint", "commits", ".1.crc"))
    again = streaming.streaming_movie_rating_stats(spark, "", output=out, source=os.path.join(landing, "*"))
    assert_rows_equal(again.collect(), [(7, 2, 3.0), (8, 1, 5.0)])


def test_late_rows_raise_and_withdraw_alerts(spark, scratch):
    day, base = 86400, 1_600_000_000 - 1_600_000_000 % 86400
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def arrive(name, days):
        rows = [(i, 1, None, base + d * day + i) for i, d in enumerate(days)]
        spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint").coalesce(1).write.parquet(os.path.join(landing, name))
        alerts = streaming.streaming_rating_bursts(spark, "", output=out, source=os.path.join(landing, "*"))
        return {((r.day_start - base) // day, r.row_count, r.rows_before) for r in alerts.collect()}

    assert arrive("a", [50] * 3 + [60, 60]) == {(50, 3, 0)}
    # Late rows: 17 on the day before withdraw an alert and raise one of their own; day 22 lies 28 days before.
    assert arrive("b", [49] * 17 + [22, 60]) == {(49, 17, 1)}
    assert {r.row_count for r in streaming.burst_alerts(spark, out, min_count=1, factor=0).collect()} == {1, 3, 17}
    assert streaming.burst_alerts(spark, os.path.join(scratch, "nothing")).count() == 0


def _python_validity(line):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    if len(fields) != 4:
        return None

    def integer(f):
        f = f.strip()
        return int(f) if f.lstrip("+-").isdigit() and f.count("-") + f.count("+") <= 1 else None

    user, movie, at = integer(fields[0]), integer(fields[1]), integer(fields[3])
    if None in (user, movie, at):
        return None
    if fields[2] in ("", " "):
        return (user, movie, None, at)
    try:
        rating = float(fields[2])
    except ValueError:
        return None
    return (user, movie, rating, at) if 0.5 <= rating <= 5.0 else None


def test_rating_lines_ingest_matches_a_line_by_line_check(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = [r.line for r in spark.read.parquet(os.path.join(folder, "rating_lines.parquet")).collect()]
    expected_valid = [v for v in map(_python_validity, lines) if v is not None]
    expected_bad = [line for line in lines if _python_validity(line) is None]
    out = os.path.join(scratch, "out")
    valid = streaming.streaming_rating_lines_ingest(spark, folder, output=out)
    assert_rows_equal(valid.collect(), expected_valid)
    assert sorted(r.line for r in streaming.quarantined_lines(spark, out).collect()) == sorted(expected_bad)
