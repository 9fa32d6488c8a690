import math

import numpy as np
import pytest

from clickpulse.llm import eigen
from clickpulse.llm.corpus import read
from clickpulse.llm.whitening import exact_products, whiten, whitened_embeddings


def scatter_of(x: np.ndarray) -> np.ndarray:
    total = x.sum(0)
    return len(x) * (x.T @ x) - np.outer(total, total)


@pytest.mark.parametrize("size, rows", [(1, 3), (3, 2), (6, 50), (24, 400)])
def test_eigenvectors_of_integer_matrices(size, rows):
    x = np.random.default_rng(size).integers(-40, 40, (rows, size))
    x[:, -1] = x[:, 0]  # two equal dimensions: one eigenvalue is 0 beyond the first
    matrix = scatter_of(x)
    primes = eigen.primes_for(matrix.tolist())
    polynomial = eigen.combine({p: eigen.polynomial_modulo(matrix.tolist(), p) for p in primes})
    roots = eigen.largest_roots(polynomial, size)
    values = [float(value) for value, times in roots for _ in range(times)]
    assert len(values) == np.linalg.matrix_rank(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix.astype(float))[::-1][:len(values)], rtol=1e-12)
    axes = np.hstack([eigen.eigenvectors(matrix.tolist(), *root) for root in roots])
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-13 * values[0])


def test_multiple_eigenvalues():
    matrix = [[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 2, 0], [0, 0, 0, 0]]
    polynomial = eigen.combine({p: eigen.polynomial_modulo(matrix, p) for p in eigen.primes_for(matrix)})
    assert polynomial == [0, -50, 45, -12, 1]
    (first, twice), (second, once) = eigen.largest_roots(polynomial, 4)
    assert (float(first), twice, float(second), once) == (5, 2, 2, 1)
    axes = eigen.eigenvectors(matrix, first, 2)
    assert np.allclose(axes.T @ axes, np.eye(2)) and np.allclose(axes[2:], 0)


def test_exact_products():
    a = np.random.default_rng(2).integers(-2 ** 61, 2 ** 61, (9_000, 2))
    a[0] = [0, -1]
    assert (exact_products(a) == a.astype(object).T @ a.astype(object)).all()


def check(rows, vectors, components):
    """Compares with the plain computation on the same numbers."""
    x = np.floor(64 * np.array([v for _, v in vectors], float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    covariance = scatter_of(x - 1_000_000) / n ** 2
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviations = ((n * x - total) ** 2).sum(1)
    assert len(rows) == n * components and {r.n for r in rows} == {n}
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9
    found = {}
    for r in rows:
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(covariance), rel_tol=1e-9)
        found.setdefault(r.component, []).append((r.vec_id, int(r.deviation), r.whitened))
    for component, entries in found.items():
        plain = (x - total / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        expected = sorted((i, int(d), w) for (i, _), d, w in zip(vectors, deviations, plain))
        entries.sort()
        assert [e[:2] for e in entries] == [e[:2] for e in expected]
        got, want = (np.array([e[2] for e in side]) for side in (entries, expected))
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-6


def test_embeddings(spark, data_root):
    vectors = [(r.vec_id, r.embedding) for r in read(spark, f"{data_root}/sf0.01", "embeddings").collect()]
    check(whitened_embeddings(spark, f"{data_root}/sf0.01").collect(), vectors, 32)


def test_odd_rows(spark):
    good = [(i, [math.sin(i), math.cos(3 * i) * 2, i % 5 / 7]) for i in range(40)] + [(7, [1e9, -1e9, 0.5]), (None, [1.0, 2.0, 3.0])]
    odd = [(50, None), (51, [None, 1.0, 2.0]), (52, [math.nan, 0.0, 0.0]), (53, [math.inf, 0.0, 0.0]), (54, [1.0]), (55, []), (56, [1e300, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id long, embedding array<double>, n int")
    rows = whiten(frame).collect()
    assert len(rows) == 3 * len(good) and rows[0].identity_error < 1e-6
    assert sum(r.vec_id is None for r in rows) == 3
    assert whiten(frame.where("vec_id = 3 or vec_id > 49")).count() == 0
    assert whiten(frame.limit(0)).count() == 0
    twice = frame.where("vec_id between 10 and 20")
    small = [v for v in good if v[0] and 10 <= v[0] <= 20]
    check(whiten(twice.union(twice)).collect(), small + small, 3)
