from __future__ import annotations

import numpy as np
import pytest

from logrill.llm import vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string, component string"


def _rows(spark, vecs):
    """Vectors as a table whose extra columns clash with names in the result."""
    return spark.createDataFrame([(i, None if v is None else [float(c) for c in v], "x", None, "c")
                                  for i, v in enumerate(vecs)], SCHEMA).repartition(3)


def _matrices():
    pick = np.random.default_rng(1)
    wide = pick.standard_normal((500, 40)) * np.linspace(5, 0.1, 40)
    yield "falling", wide.T @ wide
    yield "all equal", np.eye(40)
    yield "equal pairs", np.kron(np.eye(20), [[2.0, 1.0], [1.0, 2.0]])
    yield "low rank", wide[:7].T @ wide[:7]
    yield "steep", np.diag(7.0 ** -np.arange(20))
    yield "single", np.array([[3.0]])


@pytest.mark.parametrize("symmetric", [pytest.param(m, id=name) for name, m in _matrices()])
def test_eigenpairs(symmetric):
    every = np.linalg.eigvalsh(symmetric)[::-1]
    for many in (1, 5, len(symmetric)):
        values, axes = whitening.largest_eigenpairs(symmetric, many)
        assert len(values) == min(many, int((every > 1e-12 * every[0]).sum()))
        assert np.allclose(values, every[:len(values)], atol=1e-13 * every[0])
        assert np.abs(symmetric @ axes - axes * values).max() < 1e-12 * every[0]
        assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-10


def test_inertia_counts_eigenvalues():
    spectrum = whitening.Spectrum(np.diag([5.0, 3.0, 3.0, -1.0]))
    assert [spectrum.above(shift) for shift in (-2, 0, 4, 6)] == [4, 3, 1, 0]


def test_whitened_vectors_match_a_plain_version(spark):
    x = np.random.default_rng(4).integers(-40, 40, (200, 8)) * np.arange(1, 9)
    x[150:] = x[0]      # copies count once in mean and covariance
    rows = {(r.vec_id, r.component): r for r in whitening.whiten(
        vectors.whole_vectors(_rows(spark, x), scale=2, shift=1000), components=5).collect()}
    assert len(rows) == 200 * 5
    whole = 2 * x + 1000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for (vec_id, component), row in rows.items():
        value, axis = values[-component], axes[:, -component]
        assert (row.n, row.deviation) == (n, int(((n * whole[vec_id] - sums) ** 2).sum()))
        assert abs(row.whitened) == pytest.approx(abs((whole[vec_id] - sums / n) @ axis / value ** 0.5), abs=1e-9)
        assert row.explained == pytest.approx(value / values.sum())
        assert row.identity_error < 1e-9
    white = np.array([[rows[i, c].whitened for c in range(1, 6)] for i in range(150)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)


def test_odd_rows(spark):
    def whiten(vecs):
        return whitening.whiten(vectors.whole_vectors(_rows(spark, vecs), scale=1)).collect()

    assert whiten([]) == [] and whiten([None, []]) == [] and whiten([[1, 2], [1, 2]]) == []
    # Two points differ in one direction only.
    found = whiten([[0, 0], [2, 2], [float("nan"), 1], [float("inf"), 1], None, [1], [2, 2]])
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found) == [(0, 1, 1), (1, 1, 1), (6, 1, 1)]
    # 3 * 2^30 squared exceeds 64 bits.
    found = whiten([[0], [1], [2 ** 30]])
    assert [r.deviation for r in sorted(found)][:2] == [(2 ** 30 + 1) ** 2, (2 ** 30 - 2) ** 2]
