"""Ingest of the raw CSV drops, checked against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pytest

from cinestat.__main__ import main
from cinestat.schemas import RATINGS
from cinestat.sources import parse_csv_lines
from cinestat.streaming.ratings import validated_rating_lines
from cinestat.plans import ingest, jobs, popularity, profit, ratings, revenue
from cinestat.schemas import RAW_SOURCES
from cinestat.sources.tables import read_lines
from tests.compare import assert_rows_equal
from tests.conftest import data_dir

INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _convert(text, data_type):
    if text is None or text == "":
        return None
    name = data_type.typeName()
    if name == "string":
        return text
    if name in ("long", "integer"):
        if not INTEGER.match(text):
            return None
        value = int(text)
        limit = 2**63 if name == "long" else 2**31
        return value if -limit <= value < limit else None
    return float(text) if DECIMAL.match(text) else None


def expected_rows(lines, schema):
    """Brute-force CSV reading: each non-empty line parsed on its own by the csv module."""
    out = []
    for line in lines:
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        fields = next(csv.reader([line]))
        row = []
        for i, f in enumerate(schema.fields):
            row.append(_convert(fields[i] if i < len(fields) else None, f.dataType))
        out.append(tuple(row))
    return out


DATASETS = [d for d in os.environ.get("INGEST_DATASETS", "sf0.001,sf0.01,odd").split(",") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "query, table",
    [
        (ingest.ingest_movies_csv, "movies"),
        (ingest.ingest_ratings_csv, "ratings"),
        (ingest.ingest_genres_csv, "genres"),
        (ingest.ingest_employees_csv, "employees"),
        (ingest.ingest_departments_csv, "departments"),
    ],
)
def test_ingest_matches_line_by_line_csv(spark, scratch, query, table, dataset):
    folder = data_dir(dataset)
    schema, lines_table = RAW_SOURCES[table]
    lines = [r.line for r in read_lines(spark, folder, lines_table).collect()]
    target = os.path.join(scratch, table)
    written = query(spark, folder, target=target)
    assert_rows_equal(written.collect(), expected_rows(lines, schema))
    assert os.path.isdir(target)


def test_ingest_refuses_existing_target(spark, scratch, small_dir):
    target = os.path.join(scratch, "departments")
    ingest.ingest_departments_csv(spark, small_dir, target=target)
    with pytest.raises(Exception):
        ingest.ingest_departments_csv(spark, small_dir, target=target)


def test_csv_to_parquet_all_counts_non_empty_lines(spark, scratch, small_dir):
    result = {r.table_name: r.rows_written for r in ingest.csv_to_parquet_all(spark, small_dir, scratch).collect()}
    assert set(result) == {"movies", "ratings", "genres", "employees", "departments"}
    for name, (_, lines_table) in RAW_SOURCES.items():
        lines = read_lines(spark, small_dir, lines_table).collect()
        non_empty = sum(1 for r in lines if r.line not in ("", "\r"))
        assert result[name] == non_empty
        assert os.path.isdir(os.path.join(scratch, name))


def test_csv_to_parquet_all_writes_nothing_if_a_target_exists(spark, scratch, small_dir):
    os.makedirs(os.path.join(scratch, "ratings"))
    with pytest.raises(FileExistsError):
        ingest.csv_to_parquet_all(spark, small_dir, scratch)
    assert sorted(os.listdir(scratch)) == ["ratings"]


def test_convert_csv_files_as_a_command(scratch, spark):
    # Made-up file contents with deliberate faults.
    files = {
        "movies.csv": "1,Heat,Cops,1995,170,60,187,7.5\n2,Odd,,n/a,,0x1p3,NaN,inf\n",
        "ratings.csv": "1,1,4.5f,1000\n1,1,4.5,1000\n   \n",
        "movie_genres.csv": "1,Drama\n",
        "employeesR.csv": "1,Ann,12k\n",
        "departmentsR.csv": '1,Accounts\r\n2,"Legal, Contracts"\n\nx,Broken\n3\n',
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    target, report = os.path.join(scratch, "tables"), os.path.join(scratch, "report")
    main(["ingest.convert_csv_files", "--data", scratch, "--out", report, "--param", f"target={target}"])
    departments = spark.read.parquet(os.path.join(target, "departments")).collect()
    assert_rows_equal(departments, [(1, "Accounts"), (2, "Legal, Contracts"), (None, "Broken"), (3, None)])
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in spark.read.parquet(report).collect()}
    assert len(found) == 14
    assert found["movies", "movie_release"] == (2, 0, 1)
    assert found["movies", "movie_duration"] == (2, 1, 0)
    assert found["movies", "movie_popularity"] == found["movies", "movie_revenue"] == (2, 0, 1)
    assert found["ratings", "rating"] == (3, 1, 1)
    with pytest.raises(FileExistsError):
        ingest.convert_csv_files(spark, scratch, target)


@pytest.mark.parametrize("text", ["NaN", "inf", "4.5f", "4d", "0x1p3"])
def test_only_plain_numbers_are_numbers(spark, text):
    line = spark.createDataFrame([(f"1,2,{text},3",)], "line string")
    assert parse_csv_lines(line, RATINGS).first().rating is None
    assert not validated_rating_lines(line).first().valid


@pytest.mark.parametrize("dataset", DATASETS)
def test_sql_jobs_over_csv_equal_queries_over_ingested_rows(spark, scratch, dataset):
    folder = data_dir(dataset)
    movies = ingest.ingest_movies_csv(spark, folder, target=os.path.join(scratch, "movies"))
    genre_rows = ingest.ingest_genres_csv(spark, folder, target=os.path.join(scratch, "genres"))
    rating_rows = ingest.ingest_ratings_csv(spark, folder, target=os.path.join(scratch, "ratings"))
    pairs = [
        (jobs.q1_profit_csv_job(spark, folder), profit.profit_distinct(movies)),
        (jobs.q5_avg_revenue_csv_job(spark, folder), revenue.avg_revenue_per_year(movies)),
        (jobs.q3_top_revenue_csv_job(spark, folder), revenue.top_revenue_like(movies, genre_rows)),
        (jobs.q4_most_popular_csv_job(spark, folder), popularity.most_popular_ties(movies, genre_rows)),
        (
            jobs.q2_rating_stats_csv_job(spark, folder),
            ratings.rating_stats_pooled(movies, rating_rows, ratings.DEFAULT_TITLE),
        ),
    ]
    for job, query in pairs:
        assert_rows_equal(job.collect(), query.collect())


def test_q2_csv_job_pools_shared_titles(spark, scratch):
    folder = data_dir("sf0.01")
    movies = ingest.ingest_movies_csv(spark, folder, target=os.path.join(scratch, "movies"))
    title_rows = movies.where(movies.movie_name == ratings.DEFAULT_TITLE).count()
    result = jobs.q2_rating_stats_csv_job(spark, folder).collect()
    assert len(result) == title_rows
    assert len({(r.rating_count, r.avg_rating) for r in result}) <= 1


def test_delimited_text_files_are_cut_at_every_separator(spark, scratch):
    from cinestat.schemas import DEPARTMENTS
    from cinestat.sources.text import read_delimited_text

    source = os.path.join(scratch, "departments.txt")
    with open(source, "w", encoding="utf-8") as handle:
        handle.write('1,Accounts\r\n2,"Legal, Contracts"\n\n 3 ,Props\n')
    rows = read_delimited_text(spark, source, DEPARTMENTS).collect()
    assert_rows_equal(rows, [(1, "Accounts"), (2, '"Legal'), (None, None), (3, "Props")])
    piped = os.path.join(scratch, "piped.txt")
    with open(piped, "w", encoding="utf-8") as handle:
        handle.write("4|Sound\n")
    assert read_delimited_text(spark, piped, DEPARTMENTS, sep="|").collect()[0] == (4, "Sound")
