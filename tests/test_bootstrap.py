"""Redraws in one pass against a plain bootstrap."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricewell.operators.bootstrap import draws, redrawn_sums


def test_draws_are_poisson_and_independent():
    n = draws(np.arange(2000), 500)
    assert abs(n.mean() - 1) < 0.01 and abs(n.var() - 1) < 0.02
    assert abs(np.corrcoef(n[:50]) - np.eye(50)).max() < 0.25


def test_interval_matches_a_plain_bootstrap(spark):
    random = np.random.default_rng(3)
    errors, rows = random.exponential(size=200), random.integers(1, 4, 200)
    table = spark.createDataFrame([(i, float(e), int(n)) for i, (e, n) in enumerate(zip(errors, rows))], "id long, e double, n long")
    found = redrawn_sums(table.repartition(5), "id", ["e", "n"], 4000).agg(
        F.percentile(F.sqrt(F.col("e") / F.col("n")), [0.025, 0.975])).first()[0]
    taken = random.integers(0, 200, (20_000, 200))
    plain = np.quantile(np.sqrt(errors[taken].sum(axis=1) / rows[taken].sum(axis=1)), [0.025, 0.975])
    assert np.abs(np.array(found) - plain).max() < 0.1 * (plain[1] - plain[0])
