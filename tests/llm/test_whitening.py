"""Whitened vectors against NumPy's eigenvectors of the same table."""

import math

import numpy as np
import pytest

from airseries.llm import whitening


@pytest.mark.parametrize("case", ["spread", "cluster", "equal", "singular", "zero", "one"])
def test_components_equal_numpy(case):
    random = np.random.default_rng(3)
    size = 1 if case == "one" else 40
    values = {"cluster": 5 + 1e-7 * np.arange(size), "equal": np.repeat([9.0, 2.0], 20), "singular": np.maximum(np.arange(size) - 20.0, 0), "zero": np.zeros(size)}
    values = values.get(case, np.exp(np.linspace(0, 12, size)))
    turn = np.linalg.qr(random.standard_normal((size, size)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = np.linalg.eigvalsh(matrix)
    for shift in random.uniform(-1, values.max() + 1, 20):
        assert whitening.count_below(matrix, shift) == (expected < shift).sum()
    found, basis = whitening.principal_components(matrix, 32)
    scale = max(values.max(), 1)
    assert np.allclose(found, expected[::-1][:32], atol=1e-12 * scale, rtol=0)
    assert np.allclose(basis.T @ basis, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ basis, basis * found, atol=1e-11 * scale)


def test_whitened_rows_equal_numpy(spark):
    random = np.random.default_rng(5)
    data = random.standard_normal((300, 6)) @ random.standard_normal((6, 6))
    data[:, 5] = 0.5  # a dimension without variance
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(data)] + [(7, data[7].tolist(), "again")]
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 4, ""), (902, [math.nan] * 6, ""), (903, [math.inf] * 6, ""), (904, [], ""), (905, [1.0] * 5, ""), (906, [1e300] * 6, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    got = whitening.whiten(table).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9))
    assert len(got) == n * 6 and (got.n == n).all() and got.identity_error.max() < 1e-9
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for (i, component), own in got.groupby(["vec_id", "component"]):
        assert (own.deviation == deviation[i]).all()
        assert np.isclose(own.explained.iloc[0], values[::-1][component - 1] / values.sum(), atol=1e-12)
        if component == 6:
            assert own.whitened.isna().all()
        else:
            assert np.allclose(np.abs(own.whitened), abs(expected[i, component - 1]), atol=1e-6)
    for component in range(1, 6):  # one sign for all vectors
        own = got[got.component == component].sort_values("vec_id").drop_duplicates("vec_id")
        assert abs(abs(np.sum(own.whitened.to_numpy() * expected[:300, component - 1])) - np.sum(expected[:300, component - 1] ** 2)) < 1e-4


def test_tables_without_usable_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in alone] == [(1, 1, 0, None, None), (2, 1, 0, None, None)]


def test_exact_deviation_of_large_entries(spark):
    rows = [(1, [3e7]), (2, [-3e7]), (3, [0.0]), (4, [2.0**45])]
    x = [math.floor(64 * v[0]) + 1_000_000 for _, v in rows[:3]]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")).collect()}
    exact = [(3 * v - sum(x)) ** 2 for v in x]
    assert got == {i + 1: d if d < 2**63 else None for i, d in enumerate(exact)}
    assert {r.deviation for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()} == {None}
