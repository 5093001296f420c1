"""Principal components against a full decomposition, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from revloom.llm.whitening import leading_components, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, n int, key string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "k") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("width", [5, 40, 300])
def test_leading_components_of_a_matrix(width):
    draw = np.random.default_rng(width)
    half = draw.normal(size=(width, 2 * width))
    matrix = half @ half.T / width
    passes = []

    def product(vectors: np.ndarray) -> np.ndarray:
        passes.append(vectors.shape[1])
        return matrix @ vectors

    values, vectors = leading_components(product, width, 6)
    want = np.linalg.eigvalsh(matrix)[::-1][:6]
    assert np.allclose(values, want, rtol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 and len(passes) < 120


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(300, 12)) * np.arange(1, 13)
    rows = [(i, row.astype(np.float32).tolist()) for i, row in enumerate(data)]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0]), (7, rows[7][1]), (None, rows[8][1])]
    got = whitened(_table(spark, rows + odd), 4).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    assert len(got) == 4 * 302 and {r.n for r in got} == {300}
    for component in range(1, 5):
        mine = {r.key: r for r in got if r.component == component}
        found = np.array([mine[i].whitened for i in range(n)])
        assert np.allclose(np.abs(found @ white[:, component - 1] / n), 1) and np.allclose(np.abs(found), np.abs(white[:, component - 1]))
        assert np.isclose(mine[0].explained, values[-component] / values.sum()) and mine[0].identity_error < 1e-12
        assert mine[None].whitened == mine[8].whitened
        assert [mine[i].deviation for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_tables_without_variance(spark):
    assert whitened(_table(spark, [])).collect() == []
    assert whitened(_table(spark, [(i, [1.0, 2.0]) for i in range(3)])).collect() == []
    line = whitened(_table(spark, [(i, [float(i), 1.0]) for i in range(3)])).collect()
    assert {r.component for r in line} == {1} and all(r.explained == pytest.approx(1) for r in line)
