"""Small hand-built tables for the cases where the query variants differ."""

from __future__ import annotations

import pytest

from cinestat.plans import genres as genre_plans
from cinestat.plans import ingest, popularity, profit, ratings, revenue, staff
from cinestat.schemas import MOVIES
from cinestat.sources.csv import parse_csv_lines
from cinestat.sources.text import split_fields
from tests.compare import assert_rows_equal

MOVIE_DDL = (
    "movie_id bigint, movie_name string, movie_description string, movie_release int, "
    "movie_duration int, production_cost bigint, movie_revenue bigint, movie_popularity double"
)
RATING_DDL = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
GENRE_DDL = "movie_id bigint, movie_genre string"


def movie(i, name=None, year=1996, cost=10, revenue=20, pop=1.0):
    return (i, name or f"m{i}", "d", year, 90, cost, revenue, pop)


@pytest.fixture
def make(spark):
    def build(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return build


def test_profit_rows_versus_distinct_pairs(make):
    movies = make([movie(1), movie(2), movie(3, year=1995)], MOVIE_DDL)
    assert len(profit.profit_per_movie(movies).collect()) == 2
    assert len(profit.profit_distinct(movies).collect()) == 1


def test_unknown_money_is_dropped_but_zero_and_negative_profit_stay(make):
    movies = make(
        [movie(1, cost=0), movie(2, revenue=None), movie(3, cost=20, revenue=20), movie(4, cost=30, revenue=20)],
        MOVIE_DDL,
    )
    assert sorted(r.profit for r in profit.profit_per_movie(movies).collect()) == [-10, 0]


@pytest.fixture
def shared_title(make):
    movies = make([movie(1, "Same"), movie(2, "Same"), movie(3, "Other")], MOVIE_DDL)
    rating_rows = make([(1, 1, 4.0, 1), (2, 1, 5.0, 2), (3, 2, 3.0, 3), (4, 2, None, 4)], RATING_DDL)
    return movies, rating_rows


def test_shared_title_variants(shared_title):
    movies, rating_rows = shared_title
    per_id = ratings.rating_stats_for_title(movies, rating_rows, "Same").collect()
    assert_rows_equal(per_id, [(1, 2, 4.5), (2, 1, 3.0)])
    pooled = ratings.rating_stats_pooled(movies, rating_rows, "Same").collect()
    assert_rows_equal(pooled, [(1, 4, 4.0), (2, 4, 4.0)])
    single = ratings.rating_stats_single(movies, rating_rows, "Same").collect()
    assert_rows_equal(single, [(2, 1, 3.0)])


def test_unknown_title_gives_no_rows(shared_title):
    movies, rating_rows = shared_title
    for variant in (ratings.rating_stats_for_title, ratings.rating_stats_pooled, ratings.rating_stats_single):
        assert variant(movies, rating_rows, "Missing").collect() == []


def test_unrated_title_gives_zero_only_when_pooled(make):
    movies = make([movie(5, "Never Rated")], MOVIE_DDL)
    rating_rows = make([(1, 1, 4.0, 1)], RATING_DDL)
    assert ratings.rating_stats_for_title(movies, rating_rows, "Never Rated").collect() == []
    assert_rows_equal(ratings.rating_stats_pooled(movies, rating_rows, "Never Rated").collect(), [(5, 0, None)])


def test_repeated_movie_row_doubles_the_pool(make):
    movies = make([movie(1, "Same"), movie(1, "Same")], MOVIE_DDL)
    rating_rows = make([(1, 1, 4.0, 1), (2, 1, None, 2)], RATING_DDL)
    assert_rows_equal(ratings.rating_stats_pooled(movies, rating_rows, "Same").collect(), [(1, 4, 4.0), (1, 4, 4.0)])
    assert_rows_equal(ratings.rating_stats_for_title(movies, rating_rows, "Same").collect(), [(1, 1, 4.0)])


def test_top_earner_exact_versus_substring(make):
    movies = make(
        [movie(1, year=1995, cost=0, revenue=500), movie(2, year=1995, revenue=300), movie(3, year=1995, revenue=300)],
        MOVIE_DDL,
    )
    tags = make([(1, "Animation"), (2, "Animation"), (3, "Animation ")], GENRE_DDL)
    assert revenue.top_revenue(movies, tags).collect()[0].movie_id == 2
    assert revenue.top_revenue_like(movies, tags).collect()[0].movie_id == 1
    assert revenue.top_revenue(movies, tags, year=1990).collect() == []


def test_largest_id_compares_text(make):
    movies = make([movie(9, year=1995, revenue=10), movie(10, year=1995, revenue=99)], MOVIE_DDL)
    tags = make([(9, "Animation"), (10, "Animation")], GENRE_DDL)
    assert revenue.top_revenue(movies, tags).collect()[0].movie_id == 10
    assert revenue.largest_id_string(movies, tags).collect()[0].movie_id == "9"


def test_popularity_variants(make):
    movies = make(
        [
            movie(1, year=1997, pop=5.0),
            movie(2, year=1997, pop=5.0),
            movie(3, year=1998, pop=2.0),
            movie(4, year=1999, pop=0.0),
            movie(5, year=1990, pop=5.0),
        ],
        MOVIE_DDL,
    )
    tags = make([(1, "Comedy"), (2, "Comedy"), (3, "Dark Comedy"), (4, "Comedy"), (5, "Drama")], GENRE_DDL)
    assert_rows_equal(popularity.most_popular(movies, tags).collect(), [(1997, 1, "m1")])
    assert_rows_equal(
        popularity.most_popular_ties(movies, tags).collect(),
        [(1997, 1, "m1"), (1997, 2, "m2"), (1998, 3, "m3"), (1999, 4, "m4")],
    )
    back = popularity.popularity_join_back(movies, tags).collect()
    assert (1997, 5, "m5") in [tuple(r) for r in back]


def test_large_revenue_survives_every_reader(spark, make):
    line = '7,Big,desc,2009,100,1000,2800000000,1.5'
    lines = make([(line,)], "line string")
    for reader in (parse_csv_lines, split_fields):
        parsed = reader(lines, MOVIES)
        assert parsed.collect()[0].movie_revenue == 2_800_000_000
        assert revenue.avg_revenue_per_year(parsed).collect()[0].avg_revenue == 2.8e9


def test_quotes_are_read_differently_by_the_two_readers(make):
    # Made-up raw lines: a quoted comma, and a quote that is never closed.
    lines = make([('1,"Name, with comma",d,1999,90,5,6,0.5',), ('2,Open,"never closed,2000,90,5,6,0.5',)], "line string")
    csv_rows = {r.movie_id: r for r in parse_csv_lines(lines, MOVIES).collect()}
    split_rows = {r.movie_id: r for r in split_fields(lines, MOVIES).collect()}
    assert csv_rows[1].movie_name == "Name, with comma" and csv_rows[1].movie_release == 1999
    assert split_rows[1].movie_name == '"Name' and split_rows[1].movie_release is None
    assert csv_rows[2].movie_release is None and csv_rows[2].movie_revenue is None
    assert split_rows[2].movie_release == 2000 and split_rows[2].movie_revenue == 6


def test_bad_fields_become_null_without_errors(make):
    lines = make([("3,Short",), ("4,X,d, ,90,n/a,12k,abc",), ("",), ("5,Y,d,2001\r",)], "line string")
    rows = {r.movie_id: r for r in split_fields(lines, MOVIES).collect()}
    assert rows[3].movie_release is None and rows[3].movie_description is None
    assert rows[4].movie_release is None and rows[4].production_cost is None and rows[4].movie_popularity is None
    assert rows[5].movie_release == 2001
    assert None in rows  # the empty line
    assert len(parse_csv_lines(lines, MOVIES).collect()) == 3


def test_split_ratings_drop_only_blank_rating_fields(make):
    # Made-up rating lines: blank, single space, non-numeric and integer-looking ratings.
    lines = make([("1,2,,3",), ("1,2, ,3",), ("1,2,n/a,3",), ("1,2,4,3",), ("1,2",)], "line string")
    rows = ingest.split_ratings(lines).collect()
    assert_rows_equal(rows, [(1, 2, None, 3), (1, 2, 4.0, 3)])


def test_every_join_strategy_gives_the_same_rows(spark, make):
    employees = make(
        [(1, "a", 1), (2, "b", 1), (3, "orphan", 99), (4, "nokey", None), (5, "dup", 12)],
        "emp_id bigint, emp_name string, dep_id bigint",
    )
    departments = make([(1, "One"), (12, "Twelve"), (12, "Twelve bis"), (36, "Empty")], "dep_id bigint, dep_name string")
    expected = [("One", 1, "a"), ("One", 2, "b"), ("Twelve", 5, "dup"), ("Twelve bis", 5, "dup")]
    for strategy in ("auto", "broadcast", "shuffle_hash", "merge"):
        rows = staff.employee_departments(employees, departments, strategy).collect()
        assert_rows_equal(rows, expected)


def test_limited_join_ignores_partitioning(spark, make):
    tags = make([(i % 7, f"g{i % 3}") for i in range(40)] + [(1, None)], GENRE_DDL)
    rating_rows = make([(u, u % 7, 3.0, u) for u in range(30)], RATING_DDL)
    a = genre_plans.limited_genre_ratings_join(tags.repartition(1), rating_rows, n=9).collect()
    b = genre_plans.limited_genre_ratings_join(tags.repartition(5, "movie_genre"), rating_rows, n=9).collect()
    c = genre_plans.limited_genre_ratings_join(tags, rating_rows, n=9, broadcast=False).collect()
    assert_rows_equal(a, b)
    assert_rows_equal(a, c)
    assert any(r.movie_genre is None for r in a)


def test_latest_rating_prefers_time_then_value_with_null_lowest(make):
    rating_rows = make(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (2, 1, None, 20), (2, 1, 2.0, 20), (3, 1, None, 5), (3, 1, None, 5)],
        RATING_DDL,
    )
    rows = ratings.latest_ratings(rating_rows).collect()
    assert_rows_equal(rows, [(1, 1, 4.0, 20), (2, 1, 2.0, 20), (3, 1, None, 5)])


def test_bucketed_rank_equals_window_rank(spark, make):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinestat.operators.aggregates import rank_desc_within

    rows = []
    for i in range(600):
        group = "hot" if i < 400 else f"g{i % 5}" if i < 590 else None
        value = None if i % 97 == 0 else (7 if i % 3 == 0 else i % 50)  # heavy ties, some NULLs
        rows.append((i, group, value))
    df = make(rows, "id int, grp string, v bigint")
    ours = rank_desc_within(df, ["grp"], "v", "r", buckets=8)
    window = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
    assert_rows_equal(ours.collect(), window.collect())


def test_calendar_results_ignore_the_session_time_zone(spark, small_dir):
    from cinestat.streaming import ratings as streaming
    from tests.compare import duckdb_rows

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_rows_equal(
            ratings.ratings_per_year(spark, small_dir).collect(), duckdb_rows(small_dir, ratings.RATINGS_PER_YEAR_SQL)
        )
        assert_rows_equal(
            streaming.streaming_daily_rating_counts(spark, small_dir).collect(),
            duckdb_rows(small_dir, streaming.STREAMING_DAILY_RATING_COUNTS_SQL),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("page_size", [1, 3, 1000])
def test_employee_pages_match_sql(spark, page_size):
    from tests.compare import assert_matches_sql
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    employees = spark.read.parquet(f"{folder}/employees.parquet")
    pages = staff.employee_pages(employees, page_size)
    assert_matches_sql(pages, folder, staff.department_employee_pages_sql(page_size))
    if page_size > 1:
        assert max(len(r.members) for r in pages.collect()) <= page_size + 5  # copies share a position


def test_calendar_helpers_and_bounded_count(spark, make):
    from datetime import datetime, timezone

    from cinestat.functions import day_start, utc_year
    from cinestat.operators import fits_broadcast

    stamps = [0, 86_399, 86_400, 1_609_459_199, 1_609_459_200, -1]
    df = make([(s,) for s in stamps], "t bigint")
    rows = df.select("t", day_start("t").alias("day"), utc_year("t").alias("year")).collect()
    for r in rows:
        assert r.day == r.t - r.t % 86_400
        assert r.year == datetime.fromtimestamp(r.t, tz=timezone.utc).year
    assert fits_broadcast(df, max_rows=6) and not fits_broadcast(df, max_rows=5)
