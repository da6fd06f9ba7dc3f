"""Whitening against numpy's eigenvectors and exact integer arithmetic."""

import numpy as np
import pytest

from leafwatch.llm import queries, whitening


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 2, 2, 1, 0, 0, 0]), np.eye(5), np.zeros((4, 4)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).normal(size=(90, 200))), np.diag([1e-30, 2e-30]),
    np.array([[1, 1 - 1e-12], [1 - 1e-12, 1]])])
def test_components_equal_a_full_decomposition(matrix):
    values, axes = whitening.leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert len(values) == (want > 1e-11 * max(want.sum(), 1e-300)).sum()
    assert np.allclose(values, want[:len(values)], rtol=1e-12, atol=1e-14 * matrix.trace())
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-13 * matrix.trace())


def test_inertia_counts_equal_eigenvalue_counts():
    matrix = np.cov(np.random.default_rng(2).normal(size=(30, 50)))
    shifts = np.linspace(-1, 5, 200)
    below = whitening.count_below(*whitening.tridiagonal(matrix), shifts)
    assert below.tolist() == [(np.linalg.eigvalsh(matrix) < s).sum() for s in shifts]


def test_whitened_rows_equal_exact_arithmetic(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 12)) * np.arange(1, 13)).tolist()
    vectors += [vectors[0]] * 100 + [[1e4] * 12]
    rows = [(i, v, 0, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, "x"), (901, [float("nan")] * 12, 0, "x"), (902, [None] * 12, 0, "x"), (903, [], 0, "x"),
           (904, [float("inf")] * 12, 0, "x"), (905, [1.0, 2.0], 0, "x"), (906, [3.0, 2.0], 0, "x"), (907, [7.0], 0, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int, x string").repartition(7)
    got = whitening.whiten(table).collect()
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    ours = [r for r in got if r.vec_id < 900]
    assert len(ours) == 8 * n and all(r.n == n for r in ours)
    assert {(r.vec_id, r.deviation) for r in ours} == {
        (i, str(sum((n * a - s) ** 2 for a, s in zip(row, sums)))) for i, row in enumerate(x)}
    covariance = np.cov(np.array(x, float).T, bias=True)
    explained = {r.component: r.explained for r in ours}
    assert np.allclose([explained[k] for k in range(1, 9)],
                       np.linalg.eigvalsh(covariance)[::-1][:8] / covariance.trace(), rtol=1e-9)
    table = np.zeros((n, 8))
    for r in ours:
        table[r.vec_id, r.component - 1] = r.whitened
    assert np.abs(np.cov(table.T, bias=True) - np.eye(8)).max() < 1e-4 > max(r.identity_error for r in ours)
    # Two vectors of another length have one component of their own; a single one has none.
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in got if r.vec_id >= 900) == [
        (905, 1, 2, 1.0), (906, 1, 2, 1.0)]
    assert whitening.whiten(spark.createDataFrame(odd[:5], "vec_id long, embedding array<double>, n int, x string")).count() == 0


def test_registered_columns(spark, data_root):
    found = queries.whitened_embeddings(spark, f"{data_root}/sf0.001")
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                            ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    assert found.where("deviation IS NULL OR identity_error > 1e-4").count() == 0
