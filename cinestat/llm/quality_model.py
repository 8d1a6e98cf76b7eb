"""Quality scores from gradient-boosted trees over statistics of a text.

The trees are grown on the driver from a bounded sample of labelled documents (at most
``MAX_TRAINING_ROWS`` rows of a dozen numbers), over histograms of the statistics. They are then
flattened into arrays, so that scoring walks all texts of a batch through a tree at once with numpy.

Only the text enters a score. The sample is chosen by a hash of the id, so it is always the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.expressions import text_or_empty
from cinestat.llm.near_duplicates import text_shingles
from cinestat.llm.word_hashes import WordHasher, text_chunks
from cinestat.sources import read_table

MAX_TRAINING_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
MIN_LEAF_WEIGHT = 2.0

# Bytes counted per text, as shares of its length.
BYTE_CLASSES = (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t", b"\n", b"@/=_{}[]()\\\"'+~^`", bytes(range(128, 256)))


def statistics(hasher: WordHasher, texts: pa.Array) -> np.ndarray:
    """One row of numbers per text."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    length = np.maximum(np.diff(offsets), 1)
    columns = [np.log1p(np.diff(offsets))]
    for members in BYTE_CLASSES:
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        counts = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((counts[offsets[1:]] - counts[offsets[:-1]]) / length)
    words, word_starts = hasher.words(texts)
    n_words = np.diff(word_starts)
    columns += [np.log1p(n_words), length / np.maximum(n_words, 1)]
    keys, starts = text_shingles(hasher, texts)
    repeats = np.zeros(len(keys) + 1)
    repeats[2:] = np.cumsum(keys[1:] == keys[:-1]) if len(keys) > 1 else 0
    # The first shingle of a text is compared with the one before it, which is another text's.
    inner = np.maximum(np.diff(starts) - 1, 0)
    columns.append((repeats[starts[1:]] - repeats[np.minimum(starts[:-1] + 1, starts[1:])]) / np.maximum(inner, 1))
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in heap order: ``features`` and ``cuts`` of inner nodes, ``leaves``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            total += leaves[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the log loss; without both labels every score is 0.5."""
    inner, n_features = 2**DEPTH - 1, rows.shape[1]
    if len(set(labels.tolist())) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), 0.0)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(n_features)]
    bins = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(n_features)], axis=1)
    rate = labels.mean()
    start = float(np.log(rate / (1 - rate)))
    total, trees = np.full(len(rows), start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            gains = np.full((width, n_features, BINS), -np.inf)
            for f in range(n_features):
                cell = (node - first) * BINS + bins[:, f]
                g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, weight))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                allowed = (h >= MIN_LEAF_WEIGHT) & (h_all - h >= MIN_LEAF_WEIGHT) & (np.arange(BINS) < len(edges[f]))
                gains[:, f] = np.where(allowed, gain, -np.inf)
            best = gains.reshape(width, -1).argmax(axis=1)
            for k in np.flatnonzero(gains.reshape(width, -1).max(axis=1) > 1e-6):
                features[first + k], cuts[first + k] = best[k] // BINS, edges[best[k] // BINS][best[k] % BINS]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        leaves = LEARNING_RATE * g / (h + 1)
        total += leaves[leaf]
        trees.append((features, cuts, leaves))
    return Trees(*(np.stack(part) for part in zip(*trees)), start)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third of them, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees for ``labels.quality`` from documents that aren't held out.

    Labels that are NULL, or contradict another label of their document, are left out. Documents that
    share an id count once, so that repeated ones don't crowd out the others.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), "quality").filter("labelled_id IS NOT NULL AND quality IN (0, 1)")
    one_each = known.filter(~is_held_out(F.col("labelled_id"))).groupBy("labelled_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    sample = one_each.filter("quality = other").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(MAX_TRAINING_ROWS)
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    chosen = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("labelled_id", "quality", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, part in text_chunks(batch.column(2)):
                rows = statistics(hasher, part)
                ids, quality = (batch.column(i).slice(first, len(part)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, quality.cast(pa.int32()), pa.array(rows.tolist())], names=["labelled_id", "quality", "row"])

    id_type = chosen.schema["labelled_id"].dataType.simpleString()
    rows = chosen.mapInArrow(measure, f"labelled_id {id_type}, quality int, row array<double>")
    measured = rows.groupBy("labelled_id", "quality").agg(F.min("row").alias("row")).orderBy("quality", "row").collect()
    if not measured:
        return grow_trees(np.zeros((0, 1)), np.zeros(0))
    return grow_trees(np.array([r.row for r in measured]), np.array([r.quality for r in measured], dtype=float))


def quality_score(text: Column, trees: Trees) -> Column:
    """Probability that ``text`` is of good quality; NULL text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            parts = [trees.scores(statistics(hasher, part)) for _, part in text_chunks(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text_or_empty(text))


def score_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``."""
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_quality_documents(docs: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with at least ``least_score``, with all their columns."""
    return docs.filter(quality_score(F.col("text"), trees) >= least_score)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of ``data_dir``, learned from its labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))
