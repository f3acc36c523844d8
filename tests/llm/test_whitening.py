"""Whitened vectors against exact fractions and a direct decomposition; all vectors are made up."""

from fractions import Fraction

import numpy as np

from tablesight.llm import whitening


def test_whitened_vectors_equal_exact_ones(spark):
    r = np.random.default_rng(0)
    rows = {i: (r.normal(size=6) @ r.normal(size=(6, 6)) + 5).tolist() for i in range(400)}
    rows |= {i: rows[3] for i in range(400, 700)}  # copies must not weigh more
    odd = {900: None, 901: [float("nan")] * 6, 902: [1.0, None, 1.0, 1.0, 1.0, 1.0], 903: [float("inf")] * 6, 904: [1.0], 905: [], 906: [1e30] * 6}
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in [*rows.items(), *odd.items(), (5, rows[5])]], "vec_id long, embedding array<double>, x int, id int")
    found = whitening.whiten(table, components=4).collect()
    assert sorted(x.vec_id for x in found) == sorted([*rows, 5])

    x = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total).astype(object)
    v = np.array([[float(Fraction(int(c), n**3)) for c in line] for line in centred.T @ centred])
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    signs = None
    for row in found:
        want = (x[row.vec_id] - total / n) @ vectors / np.sqrt(values)
        signs = np.sign(want * row.whitened) if signs is None else signs
        assert np.allclose(want * signs, row.whitened, atol=1e-8)
        assert row.deviation == ((n * x[row.vec_id] - total) ** 2).sum() and row.n == n
        assert np.allclose(row.explained, values / np.trace(v), rtol=1e-10) and row.identity_error < 1e-10


def test_pair_squares_stay_exact_for_large_entries():
    r = np.random.default_rng(1)
    x = r.integers(-(1 << 60), 1 << 60, (50, 3))
    centre = np.zeros(3, np.int64)
    rows = x.astype(object)
    want = [sum((a[i] + (a[j] if j != i else 0)) ** 2 for a in rows) for i in range(3) for j in range(i, 3)]
    assert whitening.pair_squares(x, centre) == want
    v = whitening.covariances(len(x), rows.sum(axis=0), want)
    assert np.allclose(v, np.cov(x.T.astype(float), bias=True), rtol=1e-12)


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(x.whitened, x.deviation, x.identity_error) for x in same] == [([None, None], 0, 0.0)] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted(abs(x.whitened[0]) for x in line) == [1.0, 1.0] and all(x.whitened[1] is None for x in line)
