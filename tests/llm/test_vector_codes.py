"""Exact products and codes for vectors, against plain Python. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pluvio.llm import vector_codes

VECTORS = "vec_id long, embedding array<double>, x string, code string"


def plain_codes(rows, parts, entries, rounds):
    """The same by loops over whole numbers of any size."""
    whole = {i: [int(np.floor(c * 256)) for c in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((distance(cut(v, p), entry), e) for e, entry in enumerate(books[p]))
    for _ in range(rounds):
        held = [[[cut(v, p) for v in whole.values() if nearest(v, p)[1] == e] for e in range(len(books[p]))] for p in range(parts)]
        books = [[[sum(c) // len(of) for c in zip(*of)] if of else old for of, old in zip(held[p], books[p])] for p in range(parts)]
    found = {i: [nearest(v, p) for p in range(parts)] for i, v in whole.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(5)
    for bits in (3, 20, 29):
        x, y = rng.integers(-(1 << bits), 1 << bits, (50, 7)), rng.integers(-(1 << bits), 1 << bits, (30, 7))
        exact = x.astype(object) @ y.astype(object).T
        assert (vector_codes.exact_products(x, y) == exact).all()


def test_codes_match_plain_python(spark):
    rng = np.random.default_rng(1)
    rows = [(i * 3 % 101, rng.normal(size=8).round(2).tolist()) for i in range(60)]
    rows += [(500 + i, rows[0][1]) for i in range(20)]
    unusable = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1.0] * 4)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows + unusable], VECTORS)
    found, books = vector_codes.encode(table, parts=4, entries=10, rounds=2)
    expected, expected_books = plain_codes(rows, 4, 10, 2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == expected
    assert books.tolist() == expected_books


def test_few_or_no_vectors(spark):
    found, books = vector_codes.encode(spark.createDataFrame([(1, [0.5, 1.0], "", ""), (1, [0.5, 1.0], "", "")], VECTORS), parts=2)
    assert [(r.vec_id, r.error) for r in found.collect()] == [(1, 0), (1, 0)] and books.shape == (2, 2, 1)
    found, books = vector_codes.encode(spark.createDataFrame([], VECTORS))
    assert found.count() == 0 and not books.size


def test_too_large_components_are_an_error(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_codes.encode(spark.createDataFrame([(1, [1e7, 0.0], "", "")], VECTORS), parts=2)
