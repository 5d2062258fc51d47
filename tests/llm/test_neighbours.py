"""Nearest vectors against the products of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tejido.llm import neighbours


def _brute(ids, vectors, every):
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = neighbours.scores(vectors, vectors[q])
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[q]][: neighbours.NEIGHBOURS]
        out[int(ids[q])] = list(zip(ids[order].tolist(), score[order].tolist()))
    return out


def _table(spark, ids, vectors, parts=5):
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(parts)


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_finds_nearly_all_neighbours(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    monkeypatch.setattr(neighbours, "BATCH", 150)
    rng = np.random.default_rng(2)
    spread = rng.standard_normal((6000, 48))
    dense = np.repeat(rng.standard_normal((60, 48)), 30, axis=0) + 0.05 * rng.standard_normal((1800, 48))
    vectors = np.concatenate([spread, dense])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "mixed":
        vectors *= rng.uniform(0.5, 2, (len(vectors), 1))
    vectors = vectors.astype(np.float32).astype(np.float64)
    ids = rng.permutation(len(vectors))
    expected = _brute(ids, vectors, 20)
    found = {}
    for r in neighbours.nearest(_table(spark, ids, vectors)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == expected.keys() and all(len(f) == 20 for f in found.values())
    true = {q: dict(e) for q, e in expected.items()}
    hits = sum(v in true[q] for q, f in found.items() for v, _ in f)
    assert hits >= 0.97 * 20 * len(expected)
    assert all(true[q].get(v, s) == s and f == sorted(f, key=lambda x: (-x[1], x[0])) for q, f in found.items() for v, s in f)


def test_equal_and_unusable_vectors(spark):
    same = [(i, [1.0, 2.0, 0.5]) for i in range(0, 60)]
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 1.0]), (160, [float("nan"), 1.0, 1.0]), (180, [float("inf"), 1.0, 1.0]), (200, [1.0]), (None, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(same + odd, "vec_id long, embedding array<float>").selectExpr("*", "'x' as vector", "1 as rank")
    rows = neighbours.nearest(df).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in rows} == {0, 20, 40}
    assert [r.vec_id for r in rows if r.query_id == 0] == list(range(1, 21))
    assert [r.vec_id for r in rows if r.query_id == 20] == list(range(20))
    assert {r.score for r in rows} == {5.25}


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.rank, r.score) for r in neighbours.nearest(df).orderBy("rank").collect()] == [(2, 1, 0.0), (1, 2, -1.0)]
    assert neighbours.nearest(df.limit(0)).count() == 0
