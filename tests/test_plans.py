"""Physical plans: the hinted join strategies, pushed filters, pruned columns, no Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cinestat.plans import genres, popularity, profit, ratings, revenue, staff
from cinestat.plans.common import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_broadcast_join_ships_departments_and_keeps_employees_in_place(spark, small_dir):
    text = plan(staff.join_broadcast(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_repartition_join_shuffles_both_sides(spark, small_dir):
    text = plan(staff.join_repartition(spark, small_dir))
    assert "ShuffledHashJoin" in text
    assert "Broadcast" not in text


def test_sort_merge_join_sorts_and_merges(spark, small_dir):
    for df in (staff.join_sort_merge(spark, small_dir), staff.expand_pairs(spark, small_dir)):
        text = plan(df)
        assert "SortMergeJoin" in text
        assert "Broadcast" not in text


def test_limited_join_strategies(spark, small_dir):
    assert "BroadcastHashJoin" in plan(genres.genre_ratings_limited_join(spark, small_dir))
    merged = plan(genres.genre_ratings_limited_join_merge(spark, small_dir))
    assert "SortMergeJoin" in merged and "Broadcast" not in merged
    assert "TakeOrderedAndProject" in merged


def test_single_title_stats_filter_ratings_without_a_join(spark, small_dir):
    movies, rating_rows = tables(spark, small_dir, "movies", "ratings")
    text = plan(ratings.rating_stats_single(movies, rating_rows, ratings.DEFAULT_TITLE))
    assert "Join" not in text
    assert "Subquery" in text


def test_title_stats_filter_ratings_by_broadcast_ids(spark, small_dir):
    text = plan(ratings.q2_rating_stats(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_filters_reach_the_parquet_scan(spark, small_dir):
    text = plan(revenue.q3_top_revenue(spark, small_dir))
    assert "EqualTo(movie_release,1995)" in text
    assert "EqualTo(movie_genre,Animation)" in text
    assert "TakeOrderedAndProject" in text
    like = plan(revenue.q3_top_revenue_like(spark, small_dir))
    assert "StringContains(movie_genre,Animation)" in like
    q1 = plan(profit.q1_profit_per_movie(spark, small_dir))
    assert "GreaterThan(movie_release,1995)" in q1


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(revenue.q5_avg_revenue(spark, small_dir))
    assert "ReadSchema: struct<movie_release:int,movie_revenue:bigint>" in text


def test_best_per_group_is_limited_before_the_shuffle(spark, small_dir):
    text = plan(popularity.q4_most_popular(spark, small_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "query",
    [
        profit.q1_profit_per_movie,
        profit.q1_profit_distinct,
        ratings.q2_rating_stats_pooled,
        revenue.q3_top_revenue,
        popularity.q4_most_popular_ties,
        popularity.q4_popularity_join_back,
        revenue.q5_avg_revenue,
        ratings.movie_rating_stats,
        ratings.user_rating_summary,
        ratings.ratings_per_year,
        genres.genre_rating_stats,
        genres.genre_pairs,
        staff.department_employee_lists,
    ],
)
def test_no_python_evaluation(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_placeholder_filters_reach_the_scan(spark, small_dir):
    text = plan(revenue.q5_avg_revenue(spark, small_dir))
    assert "Not(EqualTo(movie_release,0))" in text
    assert "Not(EqualTo(movie_revenue,0))" in text


def test_top_rated_names_only_the_top_rows(spark, small_dir):
    text = plan(ratings.top_rated_movies(spark, small_dir))
    # The catalogue is joined to the broadcast top rows as scanned, never shuffled whole.
    assert re.search(r"hashpartitioning\(movie_id#\d+L, movie_name", text) is None
    assert "BroadcastExchange" in text


def test_current_ratings_hash_aggregate_after_one_shuffle(spark, small_dir):
    (rating_rows,) = tables(spark, small_dir, "ratings")
    text = plan(ratings.latest_ratings(rating_rows))
    assert "SortAggregate" not in text and "Window" not in text
    assert text.count("+- Exchange") == 1


def test_distinct_counts_are_two_level_without_expand(spark, small_dir):
    for query in (ratings.user_rating_summary, ratings.ratings_per_year):
        text = plan(query(spark, small_dir))
        assert "Expand" not in text
        assert "SortAggregate" not in text


def test_join_back_broadcasts_the_yearly_maxima(spark, small_dir):
    text = plan(popularity.q4_popularity_join_back(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_catalogue_dedup_shuffle_is_reused_by_the_join(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(genres.genre_rating_stats(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    assert text.count("+- Exchange") == 3  # ratings by movie, tags by movie, totals by genre
