"""Importance resampling against a plain count of features, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cinestat.llm import importance

ODD_TEXTS = [None, "", " ", "ONE", "é Ñ 日本語 🙂", "x" * 5000, "a\0b\nc", "last and first", "same words again " * 400]


def features(text: str | None, longest_run: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return dict(enumerate(ODD_TEXTS + [" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(15, 60))) for _ in range(200)]))


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_matches_plain_counts(spark, texts, longest_run):
    target = ["a b c d e", "A a\ta", None, ""]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id bigint, text string, weight int, place string").repartition(5)
    rows = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest_run).collect()

    found = {i: features(t, longest_run) for i, t in texts.items()}
    source, wanted = (Counter(b for f in many for b in f) for many in (found.values(), [features(t, longest_run) for t in target]))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, buckets in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    able = sorted((i for i, t in texts.items() if len(features(t, 1)) >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(able[: len(able) // 10], 1):
        expected[i][4] = rank
    assert sorted(map(list, rows)) == sorted(expected.values())


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id bigint, text string")
    rows = importance.resample(docs, docs.limit(0), share_percent=100).collect()
    assert sorted(((r.doc_id, r.rank) for r in rows), key=str) == [(1, 1), (1, 2), (2, None), (None, None)]
    assert all((r.score is None) == (r.doc_id is None) for r in rows)
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_documents_like_the_target_are_drawn_first(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(("star", "moon", "sun") if i % 10 == 0 else ("tax", "bill", "law", "act")) for _ in range(50))) for i in range(300)]
    rows = importance.resample(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([("sun moon star",)], "text string"))
    assert {r.doc_id % 10 for r in rows.filter("rank IS NOT NULL").collect()} == {0}
