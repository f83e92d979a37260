"""Whitening against exact arithmetic and matrices with known eigenvectors."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm import whitening

VECTORS = "n int, vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 1.0, 0.5, 0.1, 0.01], [5.0, 5.0 - 1e-9, 5.0 - 2e-9, 1.0, 1.0 - 1e-11, 0.1], [2.0, 2.0, 1.0, 0.0, 0.0, 0.0], [0.0] * 6])
def test_eigenvectors_are_exact_also_in_clusters(values):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(4):
        basis = basis @ (3 * np.eye(6) - basis.T @ basis) / 2
    matrix = (basis * np.array(values, np.longdouble)) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.array(values)).max() < 1e-15 * 6
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-15
    for i, value in enumerate(values):
        if values.count(value) == 1:
            assert abs(abs(vectors[:, i] @ basis[:, i]) - 1) < 1e-14 and np.abs(vectors[:, i] - basis[:, i] * np.sign(vectors[:, i] @ basis[:, i])).max() < 1e-7


def test_whitening_equals_exact_arithmetic(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, s) + m for s, m in ((1, 3), (0.5, 0), (0.2, -1), (0.1, 0), (0.05, 9))] for _ in range(300)]
    vectors += [vectors[0]] * 100
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(0, i, v, "a column of the caller") for i, v in enumerate(vectors + odd)] + [(0, 7, vectors[7], None)]
    table = spark.createDataFrame(rows, VECTORS)
    out = whitening.whiten(table).collect()
    assert len(out) == 4 * 401 and sorted({r.vec_id for r in out}) == list(range(400))

    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - np.array([float(Fraction(int(s), n)) for s in sums])
    covariance = centred.T @ centred / n
    values, basis = np.linalg.eigh(covariance)
    for r in out:
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        want = (x[r.vec_id] - sums / n) @ basis[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9 and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    signs = {r.component: set() for r in out}
    for r in out:
        signs[r.component].add(np.sign(r.whitened * ((x[r.vec_id] - sums / n) @ basis[:, -r.component])))
    assert all(len(s) == 1 for s in signs.values())


def test_large_entries_stay_exact_and_tables_without_variance_give_no_rows(spark):
    table = lambda *vectors: spark.createDataFrame([(0, i, list(v), None) for i, v in enumerate(vectors)], VECTORS)
    large = whitening.whiten(table((2.0**50, 0.0), (0.0, 1.0), (0.0, 2.0))).collect()
    assert {r.deviation for r in large} == {None} and large[0].n == 3
    near = {r.vec_id: r.deviation for r in whitening.whiten(table((2.0**21, 0.0), (0.0, 1.0), (0.0, 2.0))).collect()}
    assert near[1] == 2**58 + (3 * 256 - 768) ** 2 and near[0] == 4 * 2**58 + 768**2
    assert whitening.whiten(table((1.0, 2.0), (1.0, 2.0))).count() == 0
    assert whitening.whiten(table()).count() == 0


def test_tasks_without_rows_add_nothing(spark):
    rows = spark.createDataFrame([(0, i, [float(i), float(i * i % 7)], None) for i in range(5)], VECTORS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert whitening.whiten(rows.repartition(20)).count() == 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
