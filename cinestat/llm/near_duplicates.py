"""Classes of near-identical documents by weighted MinHash.

A document is the multiset of its five-word shingles. Two documents are alike if the overlap of
their multisets is at least ``SIMILARITY`` of their union (weighted Jaccard), and documents linked
through others that are alike share a class.

1. *Signatures.* BagMinHash: every shingle runs Poisson processes over its discretised weight, split
   at powers of two, and a signature keeps the first point of each component. Components of two
   documents agree with a probability equal to their weighted Jaccard similarity.
2. *Copies.* Documents with equal multisets are one class at once, and only one of them goes on.
3. *Families.* Documents that agree in a band of their signatures belong to one family, and so do
   those that are connected through others. Documents that are alike are in one family (almost
   surely), but not all of a family are alike.
4. *Verification* computes the similarity of full multisets inside families, in blocks of at most
   ``BLOCK`` documents, and only tells which documents of a block hang together. First every block is
   compared with the family's first block, which joins the bulk of a large family. Then only the
   documents outside of that bulk are compared with all blocks, so no link is missed.
5. *Classes* are the connected components of the verified links.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A text with fewer
than five words is a single shingle. Texts without words are alike to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.expressions import text_or_empty
from cinestat.llm.word_hashes import WordHasher, mix, shingles, text_chunks
from cinestat.operators.joins import broadcast_if_small
from cinestat.session import materialize
from cinestat.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 24 bands of 5 components miss a pair of similarity 0.8 once in 14,000 times.
BANDS = 24
BAND_SIZE = 5
COMPONENTS = BANDS * BAND_SIZE
# Documents of a family that one task compares with as many others.
BLOCK = 256
# Distinct shingles that are compared in one matrix product.
SHINGLE_COLUMNS = 20_000


def text_shingles(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each text, and where each text's begin."""
    words, starts = hasher.words(texts)
    keys, key_starts = shingles(words, starts, SHINGLE_WORDS)
    short = np.flatnonzero((np.diff(starts) > 0) & (np.diff(key_starts) == 0))
    if len(short):
        whole = [np.bitwise_xor.reduce(mix(words[starts[t] : starts[t + 1]] + np.arange(starts[t + 1] - starts[t], dtype=np.uint64))) for t in short]
        keys = np.insert(keys, key_starts[short], np.array(whole, np.uint64))
        counts = np.diff(key_starts)
        counts[short] = 1
        key_starts = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(key_starts, key_starts[1:]):
        keys[a:b].sort()
    return keys, key_starts


def signatures(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BagMinHash signatures, one row per text, of sorted shingle hashes.

    A shingle of weight w runs a process on each weight interval (0, 1], (1, 2], (2, 4], ... that
    begins below w. Points arrive at the interval's length as their rate; one that falls above w is
    passed over. A process ends when its next point cannot become the first of any component.
    """
    texts = len(starts) - 1
    first = np.full((texts, COMPONENTS), np.inf)
    if not len(keys):
        return first
    owners = np.repeat(np.arange(texts), np.diff(starts))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    weights, keys, owners = np.diff(np.append(at, len(keys))), keys[at], owners[at]
    flat = first.reshape(-1)
    low, high = 0, 1
    while len(keys):
        seeds, times, own, weight = mix(keys + np.uint64(high)), np.zeros(len(keys)), owners, weights
        limits = first.max(axis=1)
        while len(seeds):
            seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15))
            times = times - np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / (high - low)
            alive = times < limits[own]
            seeds, times, own, weight = seeds[alive], times[alive], own[alive], weight[alive]
            draws = mix(seeds)
            inside = low + 1 + (draws >> np.uint64(32)) % np.uint64(high - low) <= weight
            slots = own * COMPONENTS + ((draws & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)).astype(np.int64)
            np.minimum.at(flat, slots[inside], times[inside])
            limits = first.max(axis=1)
        heavier = weights > high
        keys, owners, weights = keys[heavier], owners[heavier], weights[heavier]
        low, high = high, 2 * high
    return first


def numbered(keys: np.ndarray) -> np.ndarray:
    """Sorted keys with repeats made distinct: the n-th repeat of a key always becomes the same."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.arange(len(keys))
    return mix(keys + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of every left with every right multiset (sorted shingle hashes)."""
    keys = [numbered(k) for k in (*left, *right)]
    sizes = np.array([len(k) for k in keys])
    owners, (_, columns) = np.repeat(np.arange(len(keys)), sizes), np.unique(np.concatenate(keys), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, SHINGLE_COLUMNS):
        a, b = np.searchsorted(columns, [first, first + SHINGLE_COLUMNS])
        has = np.zeros((len(keys), SHINGLE_COLUMNS), dtype=np.float32)
        has[owners[a:b], columns[a:b] - first] = 1
        shared += has[: len(left)] @ has[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - shared
    return np.divide(shared, union, out=np.zeros_like(shared), where=union > 0)


def hanging_together(left_ids: np.ndarray, right_ids: np.ndarray, alike: np.ndarray) -> dict[int, int]:
    """For each document with links, the smallest id that it is connected to."""
    left, right, none = left_ids.copy(), right_ids.copy(), np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(alike, left[:, None], none).min(axis=0))
        new_left = np.minimum(left, np.where(alike, new_right[None, :], none).min(axis=1))
        if (new_right == right).all() and (new_left == left).all():
            return {i: to for i, to in zip([*left_ids.tolist(), *right_ids.tolist()], [*left.tolist(), *right.tolist()]) if i != to}
        left, right = new_left, new_right


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``digest`` of the multiset, and the ``bands``, for every row of ``docs``.

    Both are NULL for texts without words and rows without an id, which are alike to nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, texts in text_chunks(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts))
                keys, starts = text_shingles(hasher, texts)
                sums = np.stack([np.concatenate([[np.uint64(0)], np.cumsum(mix(keys + np.uint64(salt)))]) for salt in (1, 2)], axis=1)
                values = signatures(keys, starts).view(np.uint64).reshape(-1, BANDS, BAND_SIZE)
                bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
                for k in range(BAND_SIZE):
                    bands = mix(bands + values[:, :, k])
                none = (np.diff(starts) == 0) | ids.is_null().to_numpy(zero_copy_only=False)

                def lists(table: np.ndarray) -> pa.Array:
                    flat = pa.array(np.ascontiguousarray(table).view(np.int64).reshape(-1))
                    full = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1]), flat)
                    return full.take(pa.array(np.arange(len(texts)), mask=none))

                yield pa.RecordBatch.from_arrays([ids, lists(sums[starts[1:]] - sums[starts[:-1]]), lists(bands)], names=["doc_id", "digest", "bands"])

    return rows.mapInArrow(sketch, "doc_id bigint, digest array<bigint>, bands array<bigint>")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id connected to it, for every id in ``links`` (a, b).

    Labels spread to neighbours and then jump to their label's label, so long chains take few steps.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")))
    while True:
        known, _ = broadcast_if_small(labels)
        near = both.join(known, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("next"))
        target = known.select(F.col("id").alias("next"), F.col("component").alias("after"))
        jumped = materialize(spread.join(target, "next").select("id", "component", F.least("next", "after").alias("next")))
        labels = jumped.select("id", F.col("next").alias("component"))
        if jumped.filter("next < component").isEmpty():
            return labels


def families(sketches: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every document that shares a band with another one."""
    bands = sketches.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).filter("size > 1")
    buckets, _ = broadcast_if_small(shared.select("band", "value", "first"))
    links = bands.join(buckets, ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links.filter("a <> b"))


def compare_blocks(pairs: DataFrame) -> DataFrame:
    """Links (a, b) among documents that meet under one ``meeting``, from the ``left`` to the others.

    ``pairs`` has ``meeting``, ``left``, ``doc_id`` and ``text``.
    """

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        hasher = WordHasher()
        for left in (True, False):
            side = table.filter(pa.compute.equal(table["left"], left))
            multisets = []
            for _, texts in text_chunks(side["text"].combine_chunks()):
                keys, starts = text_shingles(hasher, texts)
                multisets += [keys[a:b] for a, b in zip(starts, starts[1:])]
            sides.append((side["doc_id"].to_numpy(), multisets))
        (left_ids, left), (right_ids, right) = sides
        found = hanging_together(left_ids, right_ids, similarities(left, right) >= SIMILARITY) if left and right else {}
        return pa.table({"a": pa.array(found.keys(), pa.int64()), "b": pa.array(found.values(), pa.int64())})

    return pairs.groupBy("meeting").applyInArrow(compare, "a bigint, b bigint")


def verified_links(docs: DataFrame, family_of: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of a family that are alike, directly or through others."""
    sizes, _ = broadcast_if_small(
        materialize(family_of.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    placed, _ = broadcast_if_small(materialize(family_of.join(sizes, "component").select("id", F.col("component").alias("family"), "blocks", block)))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
    members = materialize(texts.join(placed, F.col("doc_id") == F.col("id")).drop("id").dropDuplicates(["doc_id"]))

    def meet(rows: DataFrame, left: bool, *where) -> DataFrame:
        return rows.select(F.struct("family", *where).alias("meeting"), F.lit(left).alias("left"), "doc_id", "text")

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    first = members.filter("block = 0").select("family", "doc_id", "text", every_block)
    links = materialize(compare_blocks(meet(first, True, "block").union(meet(members, False, "block"))))
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links

    # The rest: documents of large families outside of their family's largest component.
    component_of = connected_components(links)
    grouped = large.select("doc_id", "family", "blocks").join(component_of, F.col("doc_id") == F.col("id"), "left")
    grouped = materialize(grouped.select("doc_id", "family", F.coalesce("component", "doc_id").alias("component")))
    counts = grouped.groupBy("family", "component").agg(F.count("*").alias("size"))
    bulk, _ = broadcast_if_small(materialize(counts.groupBy("family").agg(F.max_by("component", F.struct("size", "component")).alias("bulk"))))
    rest = grouped.join(bulk, "family").filter("component <> bulk").select("doc_id", "family")
    rest_counts = rest.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rest_blocks"))
    rest_sizes, _ = broadcast_if_small(materialize(rest_counts))
    rest_ids, _ = broadcast_if_small(materialize(rest.select("doc_id")))
    part = F.pmod(F.xxhash64("doc_id", F.lit("rest")), F.col("rest_blocks")).cast("int").alias("part")
    asking = large.join(rest_ids, "doc_id", "left_semi").join(rest_sizes, "family").select("family", "doc_id", "text", part, every_block)
    every_part = F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("part")
    asked = large.join(rest_sizes, "family").select("family", "doc_id", "text", "block", every_part)
    more = compare_blocks(meet(asking, True, "part", "block").union(meet(asked, False, "part", "block")))
    return materialize(links.union(more))


def classify_sketches(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``sketches``, which were made from ``docs``."""
    copies = materialize(sketches.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    repeated, _ = broadcast_if_small(copies.filter("copies > 1").select("digest", "first"))
    # All copies but the first leave; rows that repeat an id stay and count once.
    later = sketches.join(repeated, "digest").filter("doc_id <> first").select("doc_id")
    later_ids, _ = broadcast_if_small(materialize(later))
    firsts = sketches.filter("digest IS NOT NULL").join(later_ids, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    links = verified_links(docs, families(materialize(firsts)))
    class_of = connected_components(links)
    changed = copies.join(class_of, F.col("first") == F.col("id"), "left").filter("copies > 1 OR component < first")
    changed = materialize(changed.select("digest", F.coalesce("component", "first").alias("class")))
    classes, _ = broadcast_if_small(changed)
    return sketches.join(classes, "digest", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs``; the smallest id of a class names it.

    A text without words is a class of its own, and a row without an id is in none. Rows with one id
    are one document. Only ``doc_id`` and ``text`` are read.
    """
    return classify_sketches(docs, materialize(sketch_documents(docs)))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their class, with all columns; a repeated id stays once.

    Rows without an id are kept, since nothing tells them apart from others.
    """
    sketches = materialize(sketch_documents(docs))
    others = classify_sketches(docs, sketches).filter("class_id < doc_id").select(F.col("doc_id").alias("near_duplicate_id"))
    other_ids, _ = broadcast_if_small(materialize(others.distinct()))
    kept = docs.join(other_ids, docs["doc_id"] == F.col("near_duplicate_id"), "left_anti")
    again = sketches.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated_id"))
    again_ids, _ = broadcast_if_small(materialize(again))
    if again_ids.isEmpty():
        return kept
    same = kept["doc_id"] == F.col("repeated_id")
    return kept.join(again_ids, same, "left_anti").unionByName(kept.join(again_ids, same, "left_semi").dropDuplicates(["doc_id"]))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of ``data_dir``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
