"""Ranking pieces: the best row overall, the best row per group, and a ranked top-k.

All three avoid a full sort of the input. ``top_one`` and ``ranked_top`` plan as a per-partition
top-k merged in one task (TakeOrderedAndProject). ``best_per_group`` keeps the first row per
group with a row-number window, which Spark pre-limits per partition before the shuffle
(WindowGroupLimit), so a hot group sends only a few rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of ``df`` under ``order``; no row if ``df`` is empty."""
    return df.orderBy(*order).limit(1)


def best_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows per distinct ``keys`` under ``order`` (ties broken by ``order`` only)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(window)).where(F.col("_pos") <= k).drop("_pos")


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k in ``rank_col``.

    The numbering window runs over at most ``k`` rows, after the distributed top-k.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))



def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the key columns come from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"_key_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return left.join(renamed, condition, how).drop(*[f"_key_{k}" for k in keys])


def rank_desc_within(
    df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank", buckets: int = 64
) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + number of rows of the same group with a strictly greater value.

    Equal to ``rank()`` over (partition by group order by value desc), without gathering a large
    group in one task:

    1. rows collapse to distinct (group, value) pairs with their row counts, so repeated values
       (however hot) become one row;
    2. each group's pairs are cut into ``buckets`` value ranges at approximate quantiles, so a
       group's pairs spread over many window partitions; equal values always share a bucket and
       a higher bucket holds only greater values;
    3. a pair's rank is 1 + the rows above it in its bucket + the rows of all higher buckets,
       whose per-bucket totals form a small table (groups x buckets);
    4. ranks join back to the rows on (group, value).

    NULL values rank after every non-NULL value of their group, as ``rank()`` orders them.
    """
    from cinestat.operators.joins import broadcast_if_small

    value = F.col(value_col)
    pairs = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_rows"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = pairs.where(value.isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, cuts, 10 * buckets).alias("_bounds")
    )
    bounds, _ = broadcast_if_small(bounds)
    bucket = F.when(value.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce("_bounds", F.array()), lambda b: b < value))
    )
    bucketed = _join_null_safe(pairs, bounds, group_cols, "left").withColumn("_bucket", bucket).drop("_bounds")
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(value.desc_nulls_last())
    above = F.sum("_rows").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ranked_pairs = bucketed.withColumn("_above", F.coalesce(above, F.lit(0)))
    totals = ranked_pairs.groupBy(*group_cols, "_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    higher = Window.partitionBy(*group_cols).orderBy(F.desc("_bucket"))
    before = F.sum("_bucket_rows").over(higher.rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_bucket_rows")
    offsets, _ = broadcast_if_small(offsets)
    pair_ranks = _join_null_safe(ranked_pairs, offsets, [*group_cols, "_bucket"]).select(
        *group_cols, value_col, (F.col("_above") + F.col("_offset") + 1).cast("int").alias(rank_col)
    )
    return _join_null_safe(df, pair_ranks, [*group_cols, value_col])
