"""Benchmark passages in documents, found by greedy string tiling.

Runs of ``SEED_WORDS`` words that a document shares with a benchmark item are the seeds. For each
pair with seeds, the longest common run of unmarked words becomes a tile and is marked on both
sides, again and again, until no run of a seed's length is left. Runs are compared through
Karp-Rabin hashes. The tiles of an item together tell how much of it the document holds, in
whatever order its parts stand.

Texts never leave their partition. The benchmark is broadcast in blocks of at most ``BLOCK_BYTES``
bytes, or one longer item; a larger one is compared block by block.

Words are runs of digits, letters and non-ASCII characters, in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.expressions import text_or_empty
from cinestat.llm.word_hashes import BASE, WordHasher, shingles, text_chunks
from cinestat.sources import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

LEAKS = "array<struct<item_id: bigint, tiles: int, longest_tile: int, covered_words: int, item_words: int>>"


def run_hashes(words: list[int], size: int) -> Iterator[int]:
    """Karp-Rabin hashes of all runs of ``size`` words."""
    drop, total = pow(BASE, size, 1 << 64), 0
    for i, word in enumerate(words):
        total = (total * BASE + word - (drop * words[i - size] if i >= size else 0)) % (1 << 64)
        if i >= size - 1:
            yield total


def longest_match(text: list[int], item: list[int], free_text: list[bool], free_item: list[bool], at_most: int) -> tuple[int, int, int]:
    """The longest common run of free words, ``(length, place in text, place in item)``.

    Halves the interval of possible lengths: a common run contains common runs of all shorter lengths.
    """

    def common(size: int) -> tuple[int, int] | None:
        places = defaultdict(list)
        for i, key in enumerate(run_hashes(item, size)):
            if all(free_item[i : i + size]):
                places[key].append(i)
        for k, key in enumerate(run_hashes(text, size)):
            for i in places.get(key, ()):
                if all(free_text[k : k + size]) and text[k : k + size] == item[i : i + size]:
                    return k, i
        return None

    best, low, high = (0, 0, 0), SEED_WORDS, at_most
    while low <= high:
        size = (low + high) // 2
        if found := common(size):
            best, low = (size, *found), size + 1
        else:
            high = size - 1
    return best


def tile(text: list[int], item: list[int]) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of at least ``SEED_WORDS`` words, longest first."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    tiles, longest = [], min(len(text), len(item))
    while (match := longest_match(text, item, free_text, free_item, longest))[0]:
        longest, k, i = match
        free_text[k : k + longest] = free_item[i : i + longest] = [False] * longest
        tiles.append(match)
    return tiles


def leak_finder(items: list[tuple[int, str]]):
    """A function of a text column: the ``items`` of which a text holds at least ``MIN_COVERAGE``.

    Items with fewer words than a seed are left out: so few words also meet by chance.
    """
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        ids = [i for i, _ in shared.value]
        item_words, item_starts = hasher.words(pa.array([t for _, t in shared.value], pa.string()))
        item_of = [item_words[a:b] for a, b in zip(item_starts, item_starts[1:])]
        keys, key_starts = shingles(item_words, item_starts, SEED_WORDS)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], np.repeat(np.arange(len(ids)), np.diff(key_starts))[order]
        remembered: dict[tuple, tuple | None] = {}

        def judge(i: int, text: np.ndarray) -> tuple | None:
            """Tiles of item ``i`` in the words near its seeds; the last answers are kept for copies."""
            key = (i, text.tobytes())
            if key not in remembered:
                if len(remembered) >= 1000:
                    remembered.clear()
                item = item_of[i].tolist()
                sizes = [size for size, _, _ in tile(text.tolist(), item)]
                covered = sum(sizes) >= MIN_COVERAGE * len(item)
                remembered[key] = (ids[i], len(sizes), max(sizes), sum(sizes), len(item)) if covered else None
            return remembered[key]

        def of_chunk(texts: pa.Array) -> list[list]:
            found: list[list] = [[] for _ in range(len(texts))]
            words, starts = hasher.words(texts)
            text_keys, key_starts = shingles(words, starts, SEED_WORDS)
            if not len(keys):
                return found
            slots = np.minimum(np.searchsorted(keys, text_keys), len(keys) - 1)
            hits = np.flatnonzero(keys[slots] == text_keys)
            by_pair = defaultdict(list)
            texts_hit = np.searchsorted(key_starts, hits, "right") - 1
            ends = np.searchsorted(keys, text_keys[hits], "right")
            places = hits - key_starts[texts_hit] + starts[texts_hit]
            for t, place, a, b in zip(texts_hit.tolist(), places.tolist(), slots[hits].tolist(), ends.tolist()):
                for i in set(owners[a:b].tolist()):
                    by_pair[t, i].append(place)
            for (t, i), at in by_pair.items():
                # Too few seeds to cover enough of the item.
                if len(at) * SEED_WORDS < MIN_COVERAGE * len(item_of[i]):
                    continue
                near = np.unique(np.add.outer(at, np.arange(SEED_WORDS)))
                # A gap between seeds is a word that no item has.
                gaps = np.flatnonzero(np.diff(near) > 1) + 1
                if result := judge(i, np.insert(words[near], gaps, 0)):
                    found[t].append(result)
            return found

        for batch in batches:
            rows: list[list] = []
            for _, texts in text_chunks(batch):
                rows += of_chunk(texts)
            fields = ("item_id", "tiles", "longest_tile", "covered_words", "item_words")
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *((f, pa.int32()) for f in fields[1:])]))
            yield pa.array([[dict(zip(fields, r)) for r in row] for row in rows], kind)

    return leaks


def leaks_of(text: Column, benchmark: DataFrame) -> Column:
    """Array of the ``benchmark`` items that ``text`` holds.

    Items without words, or without an ``item_id``, are left out; repeated items count once.
    """
    items = benchmark.select("item_id", F.lower("text").alias("text")).filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        size += len(item.text.encode())
        if size > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            size = len(item.text.encode())
        blocks[-1].append(tuple(item))
    return F.concat(*(leak_finder(block)(F.lower(text_or_empty(text))) for block in blocks))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, with the tiles' figures.

    NULL and empty texts hold nothing; an empty benchmark or table gives no rows. Repeated rows of
    ``docs`` are reported as often as they occur. Only ``doc_id`` and ``text`` are read.
    """
    found = docs.select("doc_id", F.explode(leaks_of(F.col("text"), benchmark)).alias("leak"))
    return found.select("doc_id", "leak.*", (F.col("leak.covered_words") / F.col("leak.item_words")).alias("coverage"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    return docs.filter(F.size(leaks_of(F.col("text"), benchmark)) == 0)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``data_dir`` that hold passages of its benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
