"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cinestat.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def vocabulary():
    """Words with many neighbours, chains of forms, accents, and one that is longer than any partition's free part."""
    rng, counts = random.Random(5), {"é" * 300: 2, "é" * 301: 50, "x" * 150 + "y" * 150: 3}
    for _ in range(40):
        base = "".join(rng.choice("abé") for _ in range(rng.randint(1, 14)))
        for _ in range(12):
            counts[base] = rng.choice((1, 3, 20, 400, 9000))
            at = rng.randrange(len(base) + 1)
            base = rng.choice((base[:at] + base[at + 1 :], base[:at] + rng.choice("abé") + base[at:], base[:at] + "c" + base[at + 1 :])) or "a"
    return counts


@pytest.mark.parametrize("partition_words", [3, 2000])
def test_variants_match_all_pairs(spark, monkeypatch, vocabulary, partition_words):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", partition_words)
    words = spark.createDataFrame(vocabulary.items(), "word string, n bigint")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == plain_variants(vocabulary)


def test_words_are_counted_with_their_typing_errors(spark):
    rng = random.Random(6)
    words = ["Elephant", "ELEPHANT", "garçons", "Übermut", "short", "naïvely", "×÷×÷×÷×", "a1234567"]
    texts = {i: " ".join(rng.choice(words) for _ in range(40)) for i in range(60)} | {60: None, 61: "", 62: "z" * 9000}
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, "Elephant", 1), (None, "Elephant", 1)]
    expected = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            draw = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            expected[run] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 7}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int").repartition(3)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected
    used = {w: n for w, n in expected.items() if n > 1}
    assert len(used) < len(expected) and {tuple(r) for r in spelling.spelling_variants(docs).collect()} == plain_variants(used)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
