"""Whitening and exact search against plain numpy, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnflow.llm.spectrum import count_above, leading_components
from txnflow.llm.vector_search import best_matches
from txnflow.llm.whitening import whitened, whitened_components

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"
ODD = [(900, None, 1, "x"), (901, [1.0, None, 0.5], 1, "x"), (902, [float("nan"), 0.0, 0.0], 1, "x"),
       (903, [float("inf"), 0.0, 0.0], 1, "x"), (904, [1e300, 0.0, 0.0], 1, "x")]


def table(spark, vectors, ids=None, more=()):
    rows = [(int(i), [float(x) for x in v], 0, "x") for i, v in zip(ids if ids is not None else range(len(vectors)), vectors)]
    return spark.createDataFrame([*rows, *more], SCHEMA)


def plain_matches(vectors, ids, scale, k):
    whole = np.floor(scale * np.asarray(vectors)).astype(np.int64)
    found = []
    for at in np.flatnonzero(np.asarray(ids) % 3 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:k]
        found += [(int(ids[at]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 300, 1e5])
def test_search_equals_brute_force(spark, size):
    """Small entries have many ties; large ones need whole numbers throughout."""
    vectors = np.random.default_rng(3).standard_normal((400, 37)) * size
    vectors[50:70] = vectors[3]
    ids = np.r_[np.arange(380), np.arange(20)]  # some ids stand twice
    for scale in (2, 256):
        rows = best_matches(table(spark, vectors, ids, ODD), F.col("vec_id") % 3 == 0, 5, scale).collect()
        assert sorted(map(tuple, rows)) == plain_matches(vectors, ids, scale, 5)


def test_search_in_small_tables(spark):
    asks = F.col("vec_id") % 3 == 0
    assert best_matches(table(spark, []), asks).collect() == []
    assert best_matches(table(spark, [[1.0]]), asks).collect() == []
    assert sorted(map(tuple, best_matches(table(spark, [[1, 0], [2], [], [-1, 5]]), asks, scale=1).collect())) == [
        (0, 1, 1, 2), (0, 2, 2, 0), (0, 3, 3, -1), (3, 1, 2, 0), (3, 2, 0, -1), (3, 3, 1, -2)]


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [3, 3, 3, 1], [5, 1e-4, 1e-4 + 1e-12, 0], [2, 0, 0, 0]])
def test_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((4, 4)))
    for axes in (turn, np.eye(4)):
        matrix = (axes * np.array(values, float)) @ axes.T
        found, vectors = leading_components(matrix, 3)
        assert np.allclose(found, sorted(v for v in values if v)[::-1][:3], rtol=1e-9, atol=1e-14)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
        assert count_above(matrix, 2.5) == sum(v > 2.5 for v in values)


def test_whitening_equals_numpy(spark):
    # An offset far greater than the spread would spoil sums of squares that are not centred first.
    vectors = np.random.default_rng(5).standard_normal((300, 9)) * np.arange(1, 10) + 1e5
    rows = table(spark, vectors, more=[*ODD, (905, [1.0], 1, "x")])
    whole = np.floor(64 * vectors)
    apart = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(whole))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    out, fit = whitened(rows, n_components=4)
    found = sorted(out.collect())
    white = np.array([r.whitened for r in found])
    expected = apart @ axes / np.sqrt(values)
    assert [r.vec_id for r in found] == list(range(300)) and fit["n"] == 300
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(fit["explained"], values / apart.var(axis=0).sum()) and fit["identity_error"] < 1e-10
    sums = whole.astype(int).sum(axis=0).tolist()
    assert [int(r.deviation) for r in found] == [sum((300 * int(x) - s) ** 2 for x, s in zip(v, sums)) for v in whole]


def test_whitening_without_variance(spark):
    assert whitened_components(table(spark, [])).collect() == []
    assert whitened_components(table(spark, [[1.0, 2.0]] * 5)).collect() == []
    line = whitened_components(table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0], [3.0, 6.0]])).collect()
    assert {(r.component, round(r.explained, 9)) for r in line} == {(1, 1.0)} and len(line) == 4
