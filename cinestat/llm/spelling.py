"""Groups spelling variants: words that differ by one letter, and the form that most texts use.

The vocabulary is a minimised acceptor. Composed with a transducer that makes exactly one edit, and with
the acceptor again, it accepts the pairs of words that are one inserted, deleted or replaced character
apart; ``EditPairs`` walks that composition.

The vocabulary is partitioned by the states that the acceptor reaches after half a word, so that no task
needs all of it. An edit leaves one half of a word as it is. So each word is dealt to the partition of its
first half, and to that of its second half with the acceptor read backwards. A word can also be the longer
one of a pair, for which the halves are those of the shorter. Partitions with more than ``PARTITION_WORDS``
words, or with very long ones, are halved again in the same way.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, reduce
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.session import materialize
from cinestat.sources import read_table

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is used at least this many times as often as its variant.
FORM_FACTOR = 10
# One in so many (document, word) pairs loses a letter, which gives the vocabulary typing errors.
TYPO_EVERY = 31

PARTITION_WORDS = 2_000
# Longest free part; the acceptor is as deep.
FREE_CHARACTERS = 60
# Words dealt to one task at a time, partitions kept whole.
TASK_WORDS = 20_000
# Words that a task counts before it passes them on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, typo_every: int = TYPO_EVERY) -> DataFrame:
    """``word`` and ``n`` for all words of at least ``min_length`` letters, after the typing errors."""
    long_run = re.compile(rf"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                start = crc32(f"{doc_id.as_py()}:".encode())
                # On bytes, lower() changes A-Z only.
                for run, times in Counter(long_run.findall(text.as_py().encode().lower().decode())).items():
                    draw = crc32(run.encode(), start)
                    if draw % typo_every == 0:
                        cut = draw % len(run)
                        run = run[:cut] + run[cut + 1 :]
                        if len(run) < min_length:
                            continue
                    counts[run] += times
                if len(counts) > HELD_WORDS:
                    yield held()
                    counts.clear()
        yield held()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").filter("text <> ''")
    return rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class EditPairs:
    """A minimised acceptor and its composition with one edit and itself.

    A state is the tuple of its arcs (character, state number), and of whether a word may end there;
    equal states are one. States of the composition are pairs: equal ones before the edit, any after it.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.shared = cache(self._shared)
        self.pairs = cache(self._pairs)

    def accept(self, words: list[str], at: int = 0) -> int:
        """The state from which exactly ``words`` are accepted (sorted, distinct, equal before ``at``)."""
        final, arcs = len(words[0]) == at, []
        first = int(final)
        while first < len(words):
            letter, last = words[first][at], first + 1
            while last < len(words) and words[last][at] == letter:
                last += 1
            arcs.append((letter, self.accept(words[first:last], at + 1)))
            first = last
        state = (final, *arcs)
        if state not in self.numbers:
            self.numbers[state] = len(self.arcs)
            self.arcs.append(dict(arcs))
            self.final.append(final)
        return self.numbers[state]

    def _shared(self, a: int, b: int) -> list[str]:
        """What both states accept: the composition after the edit."""
        rest = [letter + end for letter, to in self.arcs[a].items() if letter in self.arcs[b] for end in self.shared(to, self.arcs[b][letter])]
        return ["", *rest] if self.final[a] and self.final[b] else rest

    def _pairs(self, state: int) -> set[tuple[str, str]]:
        """Pairs accepted from ``state`` that are one edit apart; the first is the shorter, or smaller, word."""
        found = set()
        arcs = sorted(self.arcs[state].items())
        for i, (letter, to) in enumerate(arcs):
            found.update((letter + a, letter + b) for a, b in self.pairs(to))
            found.update((end, letter + end) for end in self.shared(to, state))
            for other, other_to in arcs[i + 1 :]:
                found.update((letter + end, other + end) for end in self.shared(to, other_to))
        return found


def halve(parts: DataFrame) -> DataFrame:
    """Deal each word to the two partitions that fix one more half of its free part.

    A partition is for pairs whose shorter word has ``size`` characters, and whose first ``head`` and last
    ``tail`` characters are equal. The free part lies between them.
    """
    free = F.col("size") - F.col("head") - F.col("tail")
    half = F.floor(free / 2).cast("int")
    ends = [F.struct((F.col("head") + half).alias("head"), F.col("tail")), F.struct(F.col("head"), (F.col("tail") + free - half).alias("tail"))]
    rows = parts.select("word", "n", "size", F.explode(F.array(*ends)).alias("ends")).select("word", "n", "size", "ends.*")
    return rows.withColumn("key", F.concat_ws(" ", "size", "head", F.left("word", F.col("head")), F.right("word", F.col("tail"))))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of ``words`` (word, n) that are one edit apart.

    Some pairs come from two partitions and are returned twice.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    pending = halve(words.filter("word <> ''").select("word", "n", sizes).withColumns({"head": F.lit(0), "tail": F.lit(0)}))
    free = F.col("size") - F.col("head") - F.col("tail")
    # With one free character, a partition has no more words than there are characters.
    too_large = (free > 1) & ((F.col("members") > PARTITION_WORDS) | (free > FREE_CHARACTERS))
    small = []
    while True:
        # Pairs need a second word, and a shorter one of the partition's size.
        members = pending.groupBy("key").agg(F.count("*").alias("members"), F.bool_or(F.length("word") == F.col("size")).alias("has_shorter"))
        members = members.filter("members > 1 AND has_shorter").drop("has_shorter")
        shared = materialize(pending.join(members, "key"))
        small.append(shared.filter(~too_large))
        large = shared.filter(too_large)
        if large.isEmpty():
            break
        pending = halve(large)
    parts = reduce(DataFrame.union, small)

    def compose(table: pa.Table) -> pa.Table:
        partitions: dict[tuple, dict[str, int]] = defaultdict(dict)
        for word, n, *partition in zip(*(table[c].to_pylist() for c in ("word", "n", "key", "size", "head", "tail"))):
            partitions[tuple(partition)][word] = n
        found = []
        machine = EditPairs()
        for (_, size, head, tail), counts in partitions.items():
            some = next(iter(counts))
            begin, end = some[:head], some[len(some) - tail :]
            for a, b in machine.pairs(machine.accept(sorted(word[head : len(word) - tail] for word in counts))):
                a, b = begin + a + end, begin + b + end
                # Pairs of two longer words are found in the partitions of their size.
                if len(a) == size:
                    found += [(a, b, counts[b]), (b, a, counts[a])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"word": pa.array(columns[0], pa.string()), "near": pa.array(columns[1], pa.string()), "near_n": pa.array(columns[2], pa.int64())})

    tasks = parts.count() // TASK_WORDS + 1
    dealt = parts.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compose, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on the way from each word to its form, that one's form and so on.

    Each step at least multiplies the count, so ways are short; every round doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, form_factor: int = FORM_FACTOR) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (word, n).

    ``n_near`` counts the words one edit away. The most frequent of them (equal ones: the smallest) is the
    ``form`` if it occurs at least ``form_factor`` times as often as the word. ``root`` is where forms lead
    to, or the word itself. Words must be distinct.
    """
    pairs = one_edit_pairs(words).repartition("word").distinct()
    best: Column = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    is_form = -F.col("best.minus_n") >= form_factor * F.col("n")
    known = joined.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.minus_n")).alias("form_n"))
    known = materialize(known)
    roots = follow_forms(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The variants among all words of ``docs`` with at least ``min_length`` letters and ``min_count`` uses.

    NULL and empty texts have no words; a NULL id counts as an empty one; repeated rows count as often as
    they occur. A table without words gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    return group_variants(materialize(count_words(docs, min_length).filter(F.col("n") >= min_count)))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in the documents of ``data_dir``."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
