"""Draws the documents that look most like a target collection (importance resampling).

1. *Features* are runs of consecutive words, each hashed into one of ``BUCKETS`` buckets. The texts of a
   batch are joined with a separator, so that one pass of a regular expression finds all their words;
   a run whose ends lie in different documents is masked.
2. *Gains* compare how frequent a bucket is in the target and in the documents. A document's weight is
   the sum of its features' gains.
3. *Drawing* adds Gumbel noise to the weights and takes the highest: a draw without replacement, with
   chances in proportion to the exponential of the weights. The noise is a hash of the id, so that a
   draw can be repeated.

Weights, noise and scores are whole thousandths. Words are runs of digits, letters and non-ASCII
characters, with A-Z in lower case.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.llm.expressions import text_or_empty
from cinestat.llm.word_hashes import IN_WORD, text_chunks
from cinestat.session import materialize
from cinestat.sources import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
SHARE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
# monotonically_increasing_id() holds the partition above this many bits, and the row below.
ROW_BITS = 33


def batch_features(texts: pa.Array, longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of ``texts``, and the number of words of each text."""
    joined = SEPARATOR.join(texts.cast(pa.large_binary()).to_pylist()).lower()
    words = WORD.findall(joined)
    inside = IN_WORD[np.frombuffer(joined, np.uint8)]
    begins = np.flatnonzero(inside & ~np.insert(inside[:-1], 0, False)) if len(joined) else np.empty(0, np.int64)
    text_begins = np.insert(np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)), 0, 0) + np.arange(len(texts) + 1) * len(SEPARATOR)
    n_words = np.diff(np.searchsorted(begins, text_begins))
    owners = np.repeat(np.arange(len(texts)), n_words)
    sums = list(map(crc32, words))
    hashes, texts_of = [np.array(sums, dtype=np.int64)], [owners]
    for size in range(2, longest_run + 1):
        # The checksum of a longer run goes on from that of the run without its last word.
        sums = [crc32(word, crc32(b" ", before)) for before, word in zip(sums, words[size - 1 :])]
        in_one_text = owners[: len(sums)] == owners[size - 1 :]
        hashes.append(np.array(sums, dtype=np.int64)[in_one_text])
        texts_of.append(owners[: len(sums)][in_one_text])
    return np.concatenate(hashes) % BUCKETS, np.concatenate(texts_of), n_words


def bucket_counts(table: DataFrame, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts of ``table`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                total += np.bincount(batch_features(texts, longest_run)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    parts = table.select(text_or_empty(F.col("text")).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; counts start at one."""
    sources, targets = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * sources / ((s + 1.0) * targets) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that only the id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` for every row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(1)):
                buckets, owners, n_words = batch_features(texts, longest_run)
                weights = np.bincount(owners, gains[buckets], len(texts)).astype(np.int64)
                columns = [batch.column(0).slice(first, len(texts)), *map(pa.array, (n_words, np.bincount(owners, minlength=len(texts)), weights))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    longest_run: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, the ``share_percent`` with the highest scores are
    drawn and ranked from 1, equal scores by id; the rank of all others is NULL. NULL and empty texts have
    no features and weigh 0. Rows without an id have no score and are never drawn. Repeated rows are drawn
    one by one. An empty target only prefers rare features; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run), bucket_counts(target, longest_run))
    weighed = weigh_documents(docs, gains, longest_run)
    # Written once: ordering reads it twice.
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    ordered = scored.withColumn("able", able).orderBy(F.desc("able"), F.desc("score"), "doc_id")
    placed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))

    # A row's rank is its place in its partition after all rows of the partitions before: one row for each.
    part = F.shiftright("place", ROW_BITS).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("able_rows").over(Window.partitionBy()) * share_percent / 100)
    offsets = F.broadcast(sizes.select("part", before.alias("before"), drawn.alias("drawn")))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    ranked = placed.join(offsets, part == F.col("part")).withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents of ``data_dir`` that is drawn for its likeness to the benchmark, ranked."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
