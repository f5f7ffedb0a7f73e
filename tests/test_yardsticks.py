"""Closed-form predictors and error reports against DuckDB SQL, and the greedy blend by brute force."""

from __future__ import annotations

import math

import pytest

from pricewell.plans import yardsticks as Y

from table_comparison import assert_same_rows, duck

CASES = [
    (Y.type_mean_baseline_table, Y.TYPE_MEAN_BASELINE_SQL),
    (Y.type_mean_rmse_table, Y.TYPE_MEAN_RMSE_SQL),
    (Y.listed_price_rmsle_table, Y.LISTED_PRICE_RMSLE_SQL),
    (Y.align_predictions_table, Y.ALIGN_PREDICTIONS_SQL),
    (Y.ols_price_on_listed_table, Y.OLS_PRICE_ON_LISTED_SQL),
    (Y.impute_medians_table, Y.IMPUTE_MEDIANS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def _brute_greedy(rows, names, rounds):
    counts = dict.fromkeys(names, 0)
    best = (math.inf, 0, dict(counts))
    for r in range(1, rounds + 1):
        scores = []
        for m in sorted(names):
            trial = dict(counts)
            trial[m] += 1
            mse = sum((sum(trial[k] * row[k] for k in names) / r - row["label"]) ** 2 for row in rows) / len(rows)
            scores.append((mse, m))
        mse, m = min(scores)
        counts[m] += 1
        if mse < best[0] - 1e-15:
            best = (mse, r, dict(counts))
    return best


def test_closed_form_selection_matches_brute_force(spark, data_dir):
    got = {r.model: r for r in Y.ensemble_selection_closed_form_table(spark, data_dir).collect()}
    from pricewell import config
    from pricewell.sources import tables
    from pricewell.operators import listings
    preds = Y.closed_form_predictions(listings.job_rows(tables.listings(spark, data_dir), config.ENRICHED))
    rows = [r.asDict() for r in preds.collect()]
    names = list(Y.CLOSED_FORM_NAMES)
    _, r, picks = _brute_greedy(rows, names, 25)
    for m in names:
        assert got[m].picks == picks[m]
        assert got[m].weight == pytest.approx(picks[m] / r)
        alone = math.sqrt(sum((row[m] - row["label"]) ** 2 for row in rows) / len(rows))
        assert got[m].rmse == pytest.approx(alone, rel=1e-9)
    assert sum(v.weight for v in got.values()) == pytest.approx(1.0)
