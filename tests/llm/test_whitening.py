"""Whitened embeddings against a dense eigendecomposition of their exact covariance."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from cadastra.llm import whitening
from cadastra.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, component STRING"


@pytest.mark.parametrize("spectrum", [np.linspace(1.0, 1.05, 40), np.repeat([5.0, 1.0], 20), np.r_[1e6, np.ones(39) * 1e-3], np.r_[3.0, 2.0, np.zeros(38)]])
def test_eigenpairs_reach_double_precision(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenpairs(lambda columns: matrix @ columns, 40, 8, spectrum.sum())
    exact = np.sort(spectrum)[::-1][:8]
    exact = exact[exact > 0]
    assert np.allclose(values, exact, rtol=0, atol=1e-13 * exact[0])
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * exact[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(exact))).max() < 1e-13


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 12)) * np.linspace(0.1, 2, 12) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [rows[7]] * 120
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] + [0.0] * 11, "x"),
           (904, [1e30] * 12, "x"), (905, [1.0] * 5, "x"), (906, [], "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    x = np.array([np.floor(1024 * np.array(v, float)).astype(int) + 100_000 for _, v, _ in rows], dtype=object)
    n, sums = len(x), x.sum(0)
    assert {r.vec_id for r in got} == {r[0] for r in rows} and len(got) == 8 * n and {r.n for r in got} == {n}
    deviation = {r[0]: int(((n * v - sums) ** 2).sum()) for r, v in zip(rows, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    apart = np.array([[float(Fraction(int(n * e - s), n)) for e, s in zip(v, sums)] for v in x])
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    for component in range(1, 9):
        own = {r.vec_id: r for r in got if r.component == component}
        expected = apart @ directions[:, -component] / np.sqrt(values[-component])
        whitened = np.array([own[r[0]].whitened for r in rows])
        assert min(np.abs(whitened - expected).max(), np.abs(whitened + expected).max()) < 1e-10
        assert abs(own[0].explained / (values[-component] / values.sum()) - 1) < 1e-12 and own[0].identity_error < 1e-12


def test_tables_without_variance(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(4)], SCHEMA)
    for table in (equal, equal.limit(1), equal.limit(0)):
        assert whiten(table).count() == 0 and whiten(table).columns[:2] == ["vec_id", "component"]
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(4)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12


def test_a_deviation_beyond_a_long_is_null():
    fitted = whitening.Whitening(2_000_000_000, np.array([0]), 1.0, np.ones(1), np.ones((1, 1)))
    assert fitted.deviations(np.array([[1], [3], [10]])).to_pylist() == [4 * 10 ** 18, None, None]
