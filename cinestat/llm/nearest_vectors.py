"""Nearest vectors by inner product, found with multiprobe p-stable hashing.

1. *Hashing.* Each of ``TABLES`` tables has ``FUNCTIONS`` hash functions ``floor((a.v + b) / width)``, with
   ``a`` drawn from the normal distribution, which is 2-stable. Values beyond the ``CELLS`` middle ones
   count as the outermost. Every vector has one bucket in each table.
2. *Probing.* Given a query, the projection of a near vector is normally distributed: around a share of
   the query's own projection, with a spread that both come from a bounded sample of near pairs. That
   gives every bucket's chance to hold a near vector. A query visits the buckets in falling order of it,
   until the chance that it has seen a near vector is ``SUCCESS`` in each table.
3. *Reranking.* Candidates of all tables are merged and ranked by their exact inner products.

Buckets are dealt to tasks in groups. Groups with many vectors or queries are cut into blocks of bounded
size, and every block of vectors meets every block of queries that visit the group; equal vectors are
compared once. Vectors without any structure need wide probing: there, queries visit most buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.sources import read_table

NEAREST = 20
QUERY_EVERY = 20

TABLES = 2
FUNCTIONS = 6
CELLS = 3
# Width of a cell, as a share of the spread of projections.
WIDTH = 0.8
SUCCESS = 0.85
# Queries go on until the visited buckets are expected to hold this many vectors for each one wanted.
LEAST_CANDIDATES = 50

# Vectors from which the spread of near pairs and the sizes of groups are estimated.
SAMPLE_ROWS = 4_096
# The buckets that agree in the first function make one group.
GROUP_BUCKETS = CELLS ** (FUNCTIONS - 1)
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 32_768
# Inner products held at once.
PRODUCTS = 1 << 22


def usable(ids: pa.Array, vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row each, of the entries with an id and ``size`` finite numbers, not all zero.

    Without a ``size``, the most frequent one is taken.
    """
    lengths = pa.compute.list_value_length(vectors)
    if size is None:
        size = pa.compute.mode(lengths)[0]["mode"].as_py() if lengths.null_count < len(lengths) else 0
    fits = pa.compute.and_(pa.compute.equal(lengths, size or -1), ids.is_valid()).fill_null(False)
    ids, rows = ids.filter(fits).to_numpy(zero_copy_only=False), vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, size or 1)
    keep = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    return ids[keep].astype(np.int64), rows[keep]


def normal_share(x: np.ndarray) -> np.ndarray:
    """The normal distribution function (logistic approximation, off by less than 0.0002)."""
    x = np.clip(x, -8, 8)
    return 1 / (1 + np.exp(-x * (1.5976 + 0.070565776 * x * x)))


@dataclass(frozen=True)
class Hashing:
    """Hash functions, what is known about near pairs, and how the sampled vectors fill the buckets."""

    directions: np.ndarray  # table, component, function
    edges: np.ndarray  # table, function, edge between cells
    nearness: float  # inner product of a near vector with a query of length 1
    spread: float  # of a near vector's projections around what the nearness predicts
    filled: np.ndarray  # table, expected vectors of each bucket
    wanted: int

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each row in ``table``."""
        places = rows @ self.directions[table]
        return sum((places[:, i, None] >= self.edges[table, i]).sum(axis=1) * CELLS ** (FUNCTIONS - 1 - i) for i in range(FUNCTIONS))

    def visits(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Whether each query visits each bucket of ``table``."""
        expected = self.nearness * (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.directions[table]
        chance = np.ones((len(queries), 1))
        for i in range(FUNCTIONS):
            below = normal_share((self.edges[table, i] - expected[:, i, None]) / self.spread)
            cells = np.diff(below, axis=1, prepend=0, append=1)
            chance = (chance[:, :, None] * cells[:, None, :]).reshape(len(queries), CELLS ** (i + 1))
        order = np.argsort(-chance, axis=1, kind="stable")
        chance = np.take_along_axis(chance, order, axis=1)
        enough = (chance.cumsum(axis=1) - chance >= SUCCESS) & (self.filled[table][order].cumsum(axis=1) >= LEAST_CANDIDATES * self.wanted)
        visited = np.zeros(order.shape, dtype=bool)
        # The bucket with which it becomes enough is visited too.
        np.put_along_axis(visited, order, ~np.insert(enough[:, :-1], 0, False, axis=1), axis=1)
        return visited


def fit_hashing(vectors: np.ndarray, total: int, wanted: int) -> Hashing:
    """Hash functions for ``total`` vectors, of which ``vectors`` are a sample."""
    size = vectors.shape[1]
    random = np.random.default_rng(12)
    distinct = np.unique(vectors.astype(np.float64), axis=0)
    length = math.sqrt((distinct**2).sum(axis=1).mean())
    # Directions at right angles tell more than independent ones; beyond the dimension there are none left.
    blocks = [np.linalg.qr(random.normal(size=(size, size)))[0] * math.sqrt(size) for _ in range(-(-TABLES * FUNCTIONS // size))]
    directions = np.concatenate(blocks, axis=1)[:, : TABLES * FUNCTIONS].reshape(size, TABLES, FUNCTIONS).transpose(1, 0, 2)
    shifts = random.uniform(-0.25, 0.25, size=(TABLES, FUNCTIONS, 1))
    edges = (np.arange(1, CELLS) - CELLS / 2 + shifts) * WIDTH * length
    # The vector that is as near among the sampled ones as the last one wanted is among all.
    queries = distinct[random.permutation(len(distinct))[:256]]
    products = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ distinct.T
    rank = min(1 + max(1, round(wanted * len(vectors) / total)), len(distinct))
    nearest = np.argsort(-products, axis=1)[:, rank - 1]
    products = np.take_along_axis(products, nearest[:, None], axis=1)[:, 0]
    nearness = float(np.quantile(products, 0.25))
    spread = math.sqrt(max(float(((distinct[nearest] ** 2).sum(axis=1) - products**2).mean()), 1e-6 * length**2))
    hashing = Hashing(directions, edges, nearness, spread, np.zeros((TABLES, CELLS**FUNCTIONS)), wanted)
    filled = [np.bincount(hashing.buckets(vectors, t), minlength=CELLS**FUNCTIONS) * total / len(vectors) for t in range(TABLES)]
    return Hashing(directions, edges, nearness, spread, np.stack(filled), wanted)


def nearest_in_block(hashing: Hashing, table: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest of ``vectors`` in the buckets that each query visits: query ids, ids and inner products."""
    wanted = hashing.wanted
    # Equal vectors become one with several ids, of which the smallest suffice (one more, for the query's own).
    distinct, of = np.unique(np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0], return_inverse=True)
    distinct = distinct.view(vectors.dtype).reshape(len(distinct), -1).astype(np.float64)
    order = np.lexsort((ids, of))
    ids, of = ids[order], of[order]
    first = np.searchsorted(of, np.arange(len(distinct)))
    copies = np.minimum(np.diff(first, append=len(ids)), wanted + 1)
    by_bucket = np.argsort(buckets := hashing.buckets(distinct, table), kind="stable")
    distinct, first, copies, buckets = distinct[by_bucket], first[by_bucket], copies[by_bucket], buckets[by_bucket]
    used, starts = np.unique(buckets, return_index=True)
    found = []
    step = max(1, PRODUCTS // len(distinct))
    for begin in range(0, len(queries), step):
        some = queries[begin : begin + step].astype(np.float64)
        visits = hashing.visits(some, table)
        products = np.full((len(some), len(distinct)), -np.inf)
        for bucket, a, b in zip(used, starts, [*starts[1:], len(distinct)]):
            visitors = np.flatnonzero(visits[:, bucket])
            products[visitors, a:b] = some[visitors] @ distinct[a:b].T
        if len(distinct) > wanted + 1:
            least = np.partition(products, -wanted - 1, axis=1)[:, -wanted - 1]
        else:
            least = np.full(len(some), -np.inf)
        # Matrix products may differ in the last digits between equal pairs, so candidates are computed again.
        slack = 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)) + 1e-12
        q, v = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
        scores = (some[q] * distinct[v]).sum(axis=1)
        times = copies[v]
        which = np.repeat(first[v] - np.cumsum(times) + times, times) + np.arange(times.sum())
        q, scores, near = np.repeat(q, times), np.repeat(scores, times), ids[which]
        other = near != query_ids[begin + q]
        q, scores, near = q[other], scores[other], near[other]
        order = np.lexsort((near, -scores, q))
        q, scores, near = q[order], scores[order], near[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < wanted
        found.append((query_ids[begin + q[best]], near[best], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_vectors(table: DataFrame, wanted: int = NEAREST, query_every: int = QUERY_EVERY) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the nearest vectors of every query, best first.

    ``table`` has ``vec_id`` and ``embedding``; other columns are not read. Queries are the rows whose id is
    divisible by ``query_every``, candidates all rows but the query's own. Equal inner products are ordered by
    id. Rows that share an id count as one, as near as the nearest of them. Vectors that are NULL, all zero,
    of another length than most, or that hold NULL or non-finite numbers take no part, and neither do rows
    without an id. If no vector can take part, there are no rows.
    """
    rows = table.select(F.col("vec_id").cast("long"), "embedding")
    spark, total = table.sparkSession, rows.count()
    sample = rows.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample_ids, vectors = usable(sample["vec_id"].combine_chunks(), sample["embedding"].combine_chunks())
    schema = "query_id bigint, vec_id bigint, score double"
    if not len(vectors):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    hashing = fit_hashing(vectors, total, wanted)

    # Blocks that each group of buckets needs, by the sampled vectors and their visits.
    scale, groups = total / len(vectors), CELLS**FUNCTIONS // GROUP_BUCKETS
    group_sizes = hashing.filled.reshape(TABLES, groups, GROUP_BUCKETS).sum(axis=2)
    visitors = np.stack([hashing.visits(vectors, t).reshape(-1, groups, GROUP_BUCKETS).any(axis=2).sum(axis=0) for t in range(TABLES)]) * scale / query_every
    vector_blocks, query_blocks = (np.ceil((n + 1) / most).astype(int) for n, most in ((group_sizes, BLOCK_VECTORS), (visitors, BLOCK_QUERIES)))
    size = vectors.shape[1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = usable(batch.column(0), batch.column(1), size)
            asking = np.flatnonzero(ids % query_every == 0)
            draws = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for t in range(TABLES):
                home = hashing.buckets(vectors, t) // GROUP_BUCKETS
                visited = hashing.visits(vectors[asking], t).reshape(-1, groups, GROUP_BUCKETS).any(axis=2)
                for g in range(groups):
                    # A vector goes to all blocks of queries, and a query to all blocks of vectors.
                    for is_query, at, own, others in ((False, np.flatnonzero(home == g), vector_blocks, query_blocks), (True, asking[visited[:, g]], query_blocks, vector_blocks)):
                        own_block = (draws[at] % np.uint64(own[t, g])).astype(np.int64)
                        for other_block in range(others[t, g] if len(at) else 0):
                            pair = (other_block, own_block) if is_query else (own_block, other_block)
                            meeting = ((t * groups + g) << 40) + (pair[0] << 20) + pair[1] + np.zeros(len(at), np.int64)
                            values = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * size), pa.array(vectors[at].reshape(-1)))
                            yield pa.RecordBatch.from_arrays([pa.array(meeting), pa.array(np.full(len(at), is_query)), pa.array(ids[at]), values], names=["meeting", "is_query", "vec_id", "embedding"])

    def compare(meeting: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        sides = []
        for is_query in (True, False):
            side = block.filter(pa.compute.equal(block["is_query"], is_query)).combine_chunks()
            sides += [side["vec_id"].to_numpy(), side["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)]
        names = ["query_id", "vec_id", "score"]
        if not len(sides[0]) or not len(sides[2]):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        return pa.table([pa.array(c) for c in nearest_in_block(hashing, (meeting[0].as_py() >> 40) // groups, *sides)], names=names)

    kind = table.schema["embedding"].dataType.simpleString()
    dealt = rows.mapInArrow(deal, f"meeting bigint, is_query boolean, vec_id bigint, embedding {kind}")
    found = dealt.groupBy("meeting").applyInArrow(compare, schema)
    merged = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return merged.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= wanted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one of ``data_dir``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
