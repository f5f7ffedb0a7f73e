"""Whitening against exact fractions and a plain covariance."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from pricewell.llm import whitening
from pricewell.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>, at int"


def whole(vector: list[float]) -> list[int]:
    return [math.floor(Fraction(c) * 1024) + 100_000 for c in vector]


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_matches_exact_sums(spark, monkeypatch, spread):
    monkeypatch.setattr(whitening, "BLOCK", 70)
    random = np.random.default_rng(4)
    mix = random.normal(size=(5, 5))
    good = (random.normal(size=(300, 5)) @ mix * spread - 3).tolist() + [[0.5, -0.25, 1.0, 2.0, 0.0]] * 20
    bad = [None, [], [1.0, 2.0], [None, 1.0, 2.0, 3.0, 4.0], [float("nan")] * 5, [1.0, 2.0, 3.0, 4.0, float("inf")], [1e300] * 5]
    rows = [(i if i else None, v, i) for i, v in enumerate(good + bad)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    fitted = fit_whitening(table)
    x = [whole(v) for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert fitted.n == n and [s + n * int(low) for s, low in zip(fitted.sums, fitted.low)] == sums
    covariance = np.array([[float(Fraction(n * sum(r[i] * r[j] for r in x) - sums[i] * sums[j], n * n)) for j in range(5)]
                           for i in range(5)])
    np.testing.assert_allclose((fitted.components.T * fitted.eigenvalues) @ fitted.components, covariance, rtol=1e-9,
                               atol=1e-9 * fitted.trace)
    assert fitted.trace == pytest.approx(np.trace(covariance), rel=1e-12)
    out = whiten(table, fitted, 3)
    found = {r.vec_id: r for r in out.collect()}
    assert len(found) == n and set(found) == {i or None for i in range(n)}
    for i in (1, 7, n - 1):
        assert int(found[i].deviation) == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        centred = [float(Fraction(n * c - s, n)) for c, s in zip(x[i], sums)]
        np.testing.assert_allclose(found[i].whitened, fitted.components[:3] @ centred / np.sqrt(fitted.eigenvalues[:3]), rtol=1e-9)
    assert identity_error(out, 3) < 1e-9


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)], SCHEMA)
    rows = whiten(table, fit_whitening(table)).collect()
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in rows] == [(1, 0, [None, None])] * 2


def test_empty_table(spark):
    table = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert whiten(table, fit_whitening(table)).count() == 0
