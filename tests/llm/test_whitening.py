import math

import numpy as np
import pytest

from kbgram.llm.whitening import leading_components, unitary_factor, whiten


def test_components_equal_those_of_the_library():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 40):
        x = rng.normal(size=(300, n)) * rng.exponential(size=n)
        a = np.atleast_2d(np.cov(x.T))
        found = leading_components(a, 3)
        values, vectors = np.linalg.eigh(a)
        own = np.einsum("ij,ij->j", found, a @ found)
        order = np.argsort(-own)[:3]
        assert own[order] == pytest.approx(values[::-1][:3], rel=1e-12)
        assert np.abs((found[:, order] * vectors[:, ::-1][:, :3]).sum(0)) == pytest.approx(1, rel=1e-12)


@pytest.mark.parametrize("eigenvalues", [[1, 1, 1], [2, 1, 0], [3, 3, 1, 1], [5, 0, 0, 0], [1, 1 - 1e-9, 0.5], [0, 0]])
def test_equal_and_missing_eigenvalues(eigenvalues):
    q, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(len(eigenvalues),) * 2))
    a = q @ np.diag(eigenvalues).astype(float) @ q.T
    found = leading_components((a + a.T) / 2, len(eigenvalues))
    assert found.T @ found == pytest.approx(np.eye(len(eigenvalues)), abs=1e-12)
    off = found.T @ a @ found
    assert off == pytest.approx(np.diag(np.diag(off)), abs=1e-12)
    assert sorted(np.diag(off)) == pytest.approx(sorted(eigenvalues), abs=1e-12)


def test_unitary_factor_of_a_badly_conditioned_matrix():
    q, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(6, 6)))
    signs = np.array([1, 1, 1, -1, -1, 1])
    a = q @ np.diag(signs * 10.0 ** -np.arange(0, 12, 2)) @ q.T
    assert unitary_factor((a + a.T) / 2) == pytest.approx(q @ np.diag(signs) @ q.T, abs=1e-4)


def check(rows, got, dimensions):
    """Compares whitened rows of one length with NumPy's eigenvectors and Python's integers."""
    whole = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(x) for _, x in whole}), dtype=float)
    n, mean = len(fit), fit.mean(0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(covariance)
    k = min(4, dimensions)
    assert len(got) == k * len(rows)
    sums = [int(s) for s in fit.sum(0)]
    by_row = {}
    for r in got:
        by_row.setdefault((r.vec_id, r.component), []).append(r)
    for c in range(1, k + 1):
        places = {i: (np.array(x) - mean) @ vectors[:, -c] / math.sqrt(values[-c]) for i, x in whole}
        sign = np.sign(sum(places[i] * by_row[i, c][0].whitened for i in places))
        for i, x in whole:
            for r in by_row[i, c]:
                assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
                assert r.whitened == pytest.approx(sign * places[i], abs=1e-7)
                assert r.explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
                assert r.identity_error < 1e-9


def test_whitened_vectors_of_two_lengths_with_odd_rows(spark):
    rng = np.random.default_rng(6)
    long = [(i, (rng.normal(size=7) * np.arange(1, 8)).tolist()) for i in range(80)]
    long += [(100, long[3][1]), (3, long[3][1])]
    short = [(200 + i, rng.normal(size=2).tolist()) for i in range(30)]
    odd = [(300, None), (301, []), (302, [1.0, None]), (303, [math.nan, 1.0]), (304, [math.inf, 1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in long + short + odd], "vec_id long, embedding array<float>, x int")
    got = whiten(vectors).collect()
    check(long, [r for r in got if r.vec_id <= 100], 7)
    check(short, [r for r in got if r.vec_id > 100], 2)


def test_vectors_that_do_not_vary_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, -0.0]), (None, [0.5, 0.0])], "vec_id long, embedding array<double>")
    got = whiten(same).collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in got} == {
        (i, c, 1, 0, None, None, None) for i in (1, None) for c in (1, 2)}
    none = whiten(same.limit(0))
    assert none.columns == whiten(same).columns and none.count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    vectors = spark.createDataFrame([(1, [1e7]), (2, [-1e7]), (3, [0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whiten(vectors).collect()}
    assert got == {1: None, 2: None, 3: 0}
