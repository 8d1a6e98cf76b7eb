"""The word index as a table for later searches, and typed titles against all titles."""

from __future__ import annotations

import os
import random

from cinestat.plans import search


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_later_searches_use_the_index_alone(spark, scratch, small_dir):
    index = os.path.join(scratch, "index")
    search.write_word_index(spark.read.parquet(os.path.join(small_dir, "movies.parquet")), index)
    queries = ("The the STORM", "storm, the", "wörd", "")
    found = search.search_index(spark, index, queries, 5).collect()
    by_query = {q: [(r.rank, r.movie_id, r.score) for r in found if r.query == q] for q in queries}
    assert len(by_query[queries[0]]) == 5 and by_query[queries[0]] == by_query[queries[1]]
    assert not by_query["wörd"] and not by_query[""]
    plan = search.search_index(spark, index, ("storm",), 5)._jdf.queryExecution().toString()
    assert "In(word, [storm])" in plan or "EqualTo(word,storm)" in plan


def test_nearest_titles_of_any_length(spark):
    rng = random.Random(4)
    titles = {"".join(rng.choice("abé ") for _ in range(rng.randint(1, 9))).strip() or "a" for _ in range(150)}
    titles |= {"a long title that only differs at its very end " * 5 + end for end in ("", "x", "yy", "zzz")}
    typed = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(100)} | {"a long title that only differs at its very end " * 5 + "xq"}
    expected = set()
    for text in typed:
        distances = {title: _distance(text, title) for title in titles if abs(len(title) - len(text)) <= 2}
        least = min(distances.values(), default=3)
        expected |= {(text, title, d) for title, d in distances.items() if d == least <= 2}
    typed_rows, title_rows = (spark.createDataFrame([(t,) for t in some], f"{name} string") for some, name in ((typed, "typed_title"), (titles, "title")))
    assert {tuple(r) for r in search.nearest_titles(typed_rows, title_rows).collect()} == expected


def test_typed_titles_find_their_title(spark, small_dir):
    rows = search.match_titles_fuzzily(spark, small_dir).collect()
    assert rows and all(r.distance == _distance(r.typed_title, r.title) <= 2 for r in rows)
    assert any(r.title[:2] + r.title[3] + r.title[5:] == r.typed_title for r in rows)
