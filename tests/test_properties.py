"""Random small tables with many ties and NULLs: the scalable formulations equal the plain ones."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinestat.operators.aggregates import rank_desc_within
from cinestat.plans.ratings import latest_ratings
from tests.compare import assert_rows_equal

RATING_ROWS = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 5.0])),
        st.integers(0, 4),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=RATING_ROWS)
def test_latest_ratings_equal_a_ranking_window(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    order = Window.partitionBy("user_id", "movie_id").orderBy(F.desc("rated_at"), F.desc_nulls_last("rating"))
    expected = df.withColumn("pos", F.row_number().over(order)).where("pos = 1").drop("pos")
    assert_rows_equal(latest_ratings(df).collect(), expected.collect())


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b"])), st.one_of(st.none(), st.integers(-3, 3))),
        min_size=1,
        max_size=80,
    ),
    buckets=st.integers(1, 6),
)
def test_bucketed_rank_equals_rank(spark, rows, buckets):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, grp string, v bigint")
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
    assert_rows_equal(rank_desc_within(df, ["grp"], "v", "r", buckets=buckets).collect(), expected.collect())
