"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from barvault.llm import whitening

VECTORS = "vec_id long, vector array<long>, n string"


def rows_of(points):
    return [(i, [int(x) for x in p], "x") for i, p in enumerate(points)]


@pytest.fixture(scope="module")
def points():
    """300 vectors with a direction of twice the spread, one that never varies and a repeated vector."""
    rng = np.random.default_rng(2)
    points = rng.normal(100_000, 300, (300, 6)).round()
    points[:, 2] = 3 * points[:, 1] - 17
    points[:, 4] = 99_000
    points[7] = points[8]
    return points


def test_jacobi_finds_the_eigenvectors_of_a_scatter(points):
    scatter = np.cov(points.T, bias=True)
    values, directions = whitening.principal_components(scatter)
    expected, known = np.linalg.eigh(scatter)
    assert len(values) == 4  # one column is a multiple of another, and one never varies
    assert values == pytest.approx(expected[::-1][:4])
    assert np.abs((directions * known[:, ::-1][:, :4]).sum(axis=0)) == pytest.approx(np.ones(4))


def test_cholesky_factor_gives_the_matrix_back(points):
    scatter = np.cov(points.T, bias=True)
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (6, 4)
    assert factor @ factor.T == pytest.approx(scatter, abs=1e-6)


def test_whitened_vectors_are_uncorrelated(spark, points):
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    found = whitening.whitened(spark.createDataFrame(rows_of(points) + odd, VECTORS).repartition(5), 3).toPandas()
    assert len(found) == 900 and set(found["n"]) == {300}
    placed = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.cov(placed.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    assert found["identity_error"].iloc[0] < 1e-9
    assert placed[7] == pytest.approx(placed[8])
    spread = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert found.groupby("component")["explained"].first().tolist() == pytest.approx((spread / spread.sum())[:3])
    whole = [[int(x) for x in p] for p in points]
    sums = [sum(column) for column in zip(*whole)]
    deviation = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert all(deviation[i] == sum((300 * x - s) ** 2 for x, s in zip(p, sums)) for i, p in enumerate(whole))


@pytest.mark.parametrize("rows", [[], [(1, [5, 6], "x")], [(1, [5, 6], "x"), (2, [5, 6], "x")], [(1, None, "x"), (2, [], "x")]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, VECTORS)).count() == 0
