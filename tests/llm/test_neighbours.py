"""Nearest vectors against a comparison with all."""

import numpy as np
import pytest

from pluvio.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, size string"


def by_all(ids, vectors, queries, k):
    out = {}
    for q in queries:
        score = (vectors * vectors[ids.index(q)]).sum(axis=1)
        order = sorted((-s, i) for s, i in zip(score, ids) if i != q)
        out[q] = [(i, -s) for s, i in order[:k]]
    return out


def found(spark, rows, k=20):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    out = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[:1000] *= rng.uniform(0.2, 3, size=(1000, 1)).astype(np.float32)
    vectors[2000:2300] = vectors[2000]  # one very common vector
    ids = list(range(3000))
    out = found(spark, zip(ids, vectors.tolist()))
    expected = by_all(ids, vectors.astype(float), range(0, 3000, 20), 20)
    assert out.keys() == expected.keys() and all(len(x) == 20 for x in out.values())
    recall = np.mean([len({i for i, _ in out[q]} & {i for i, _ in expected[q]}) / 20 for q in out])
    assert recall >= 0.9
    scores = vectors.astype(float) @ vectors.astype(float).T
    assert all(abs(s - scores[q, i]) < 1e-9 for q in out for i, s in out[q])
    assert [i for i, _ in out[2020][:15]] == [i for i, _ in expected[2020][:15]]


@pytest.mark.parametrize("n", [500, 4000])
def test_recall_without_any_structure(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    out = found(spark, enumerate(vectors.tolist()))
    expected = by_all(list(range(n)), vectors.astype(float), range(0, n, 20), 20)
    assert np.mean([len({i for i, _ in out[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]) >= 0.9


def test_odd_vectors(spark):
    good = [(i, [1.0, float(i)]) for i in range(5)]
    bad = [(20, None), (40, [0.0, 0.0]), (60, [1.0, None]), (80, [float("nan"), 1.0]), (100, [float("inf"), 1.0]), (120, []), (140, [1.0])]
    assert found(spark, good + bad) == {0: [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)]}
    assert found(spark, bad[:-1]) == {} and found(spark, [(0, [1.0, 2.0])]) == {}


def test_repeated_and_missing_ids(spark):
    """An id with several vectors comes once for each of its scores."""
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [0.0, 1.0]), (None, [1.0, 9.0]), (7, [0.5, 0.0]), (5, [1.0, 2.0]), (5, [1.0, 3.0]), (5, [1.0, 3.0])]
    assert found(spark, rows, 3) == {0: [(1, 1.0), (5, 1.0), (7, 0.5)], 20: [(5, 3.0), (5, 2.0), (1, 1.0)]}


def test_found_ids_are_not_compared_with_all_others(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(50)], "vec_id long, embedding array<float>")
    plan = nearest(df, df)._jdf.queryExecution().toString()
    assert "sort_array" in plan and "array_distinct" not in plan
