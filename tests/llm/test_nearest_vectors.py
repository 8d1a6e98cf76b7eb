"""Nearest vectors against all inner products, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cinestat.llm import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def plain_nearest(vectors: dict[int, np.ndarray], query: int, wanted: int = 20) -> list[tuple[int, float]]:
    scores = {i: float((v * vectors[query]).sum()) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:wanted]


def table(spark, vectors: dict[int, np.ndarray], more: list[tuple] = ()):
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    return spark.createDataFrame(rows + list(more), SCHEMA).repartition(4)


def test_few_vectors_are_compared_in_full(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).astype(np.float32).astype(float) * 2 ** (i % 3) for i in range(200)}
    # Copies that tie, one group of them with a query.
    vectors |= {i: vectors[7] for i in range(300, 330)} | {i: vectors[40] for i in range(330, 360)}
    nothing = [(900, None, "x"), (920, [0.0] * 8, "x"), (940, [float("nan")] * 8, "x"), (960, [1.0, None] * 4, "x"), (980, [float("inf")] * 8, "x"), (1000, [1.0], "x"), (None, [9.0] * 8, "x")]
    found: dict[int, list] = {}
    for row in nearest_vectors.nearest_vectors(table(spark, vectors, nothing)).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, pytest.approx(row.score, rel=1e-12)))
        assert row.rank == len(found[row.query_id])
    assert found == {q: plain_nearest(vectors, q) for q in vectors if q % 20 == 0}


def test_fewer_candidates_than_wanted_and_repeated_rows(spark):
    vectors = {i: np.array([1.0, i]) for i in range(5)}
    rows = table(spark, vectors)
    found = nearest_vectors.nearest_vectors(rows.union(rows)).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert nearest_vectors.nearest_vectors(rows.limit(0)).count() == 0
    assert nearest_vectors.nearest_vectors(rows.filter("vec_id = 0")).count() == 0


@pytest.mark.parametrize("lengths", ["equal", "different"])
def test_recall_on_vectors_without_structure(spark, monkeypatch, lengths):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 1000)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(2)
    all_vectors = rng.normal(size=(6000, 32))
    all_vectors /= np.linalg.norm(all_vectors, axis=1, keepdims=True)
    if lengths == "different":
        all_vectors *= rng.uniform(0.5, 2, size=(6000, 1))
    vectors = dict(enumerate(all_vectors.astype(np.float32).astype(float)))
    found: dict[int, set] = {}
    for row in nearest_vectors.nearest_vectors(table(spark, vectors)).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    scores = all_vectors[::20] @ all_vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    truth = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == 300 and sum(len(found[20 * q] & set(t.tolist())) for q, t in enumerate(truth)) >= 0.9 * truth.size


def test_queries_skip_most_of_well_separated_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    vectors = np.repeat(centres, 100, axis=0) + 0.1 * rng.normal(size=(6000, 32))
    hashing = nearest_vectors.fit_hashing(vectors, 6000, 20)
    assert hashing.visits(vectors[::20], 0).mean() < 0.3
