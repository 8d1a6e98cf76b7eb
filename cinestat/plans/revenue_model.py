"""Estimates of unknown revenues by boosted regression trees (Spark ML) on the logarithm of revenue.

A movie is described by its cost, year, duration, popularity and genre tags. Zero stands for
"unknown" in the catalogue, and lies apart from all known values, so trees can tell it from them.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.cleaning import known
from cinestat.plans.common import distinct_tags, one_row_per_movie, tables
from cinestat.session import materialize, new_output_dir
from cinestat.sources.sinks import write_new_parquet

# Places that genre tags are hashed to.
TAG_PLACES = 256
HELD_BACK = 0.2


def movie_features(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """``movie_id``, ``movie_revenue`` and the vector ``features``, once per movie."""
    films = one_row_per_movie(movies, "production_cost", "movie_release", "movie_duration", "movie_popularity", "movie_revenue")
    tags = distinct_tags(genres).groupBy("movie_id").agg(F.sort_array(F.collect_set("movie_genre")).alias("tags"))
    number = lambda c: F.greatest(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    described = films.join(tags, "movie_id", "left").select(
        "movie_id",
        "movie_revenue",
        F.log1p(number("production_cost")).alias("cost"),
        number("movie_release").alias("year"),
        number("movie_duration").alias("duration"),
        number("movie_popularity").alias("popularity"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
    )
    hashed = HashingTF(numFeatures=TAG_PLACES, binary=True, inputCol="tags", outputCol="tag_vector").transform(described)
    parts = VectorAssembler(inputCols=["cost", "year", "duration", "popularity", "tag_vector"], outputCol="features")
    return parts.transform(hashed).select("movie_id", "movie_revenue", "features")


def predict_missing_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None, trees: int = 20, depth: int = 4, seed: int = 7
) -> DataFrame:
    """Estimated revenue of every movie whose revenue is unknown.

    A fifth of the movies with known revenue are held back from learning. ``target`` receives the
    errors on them (``method``, ``movies``, mean absolute error in dollars and of the logarithm), of the
    trees and of one constant guess, the median. Without any known revenue the estimate is 0
    and no errors are written.
    """
    movies, genres = tables(spark, data_dir, "movies", "movie_genres")
    rows = materialize(movie_features(movies, genres))
    revenue_known = known("movie_revenue") & (F.col("movie_revenue") > 0)
    answered = rows.where(revenue_known).withColumn("label", F.log1p(F.col("movie_revenue").cast("double")))
    held_back = F.pmod(F.xxhash64("movie_id", F.lit(seed)), F.lit(1000)) < int(1000 * HELD_BACK)
    train, test = answered.where(~held_back), answered.where(held_back)
    asked = rows.where(~F.coalesce(known("movie_revenue"), F.lit(False)))
    if train.isEmpty():
        return asked.select("movie_id", F.lit(0.0).alias("predicted_revenue"))
    model = GBTRegressor(maxIter=trees, maxDepth=depth, seed=seed, checkpointInterval=10).fit(train)
    median = train.agg(F.percentile_approx("label", 0.5)).first()[0]

    guesses = F.array(*(F.struct(F.lit(m).alias("method"), c.alias("guess")) for m, c in (("trees", F.col("prediction")), ("constant", F.lit(median)))))
    judged = model.transform(test).select("movie_revenue", "label", F.inline(guesses))
    errors = judged.groupBy("method").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.abs(F.expm1("guess") - F.col("movie_revenue"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("guess") - F.col("label"))).alias("mean_absolute_log_error"),
    )
    write_new_parquet(errors, target or new_output_dir(spark, "revenue_model_errors"))
    return model.transform(asked).select("movie_id", F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_revenue"))
