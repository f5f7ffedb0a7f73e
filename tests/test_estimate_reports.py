"""Ranges, explanations and trials of price estimates, against plain versions of each."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from pricewell import config
from pricewell.models import explain
from pricewell.models.predictor import LABEL
from pricewell.models.suspects import suspect_prices
from pricewell.plans import estimate_reports as E
from pricewell.plans import price_jobs


@pytest.fixture(scope="module")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def predictor(spark, sf):
    return price_jobs.run_job(spark, sf, config.ENRICHED).predictor(spark)


def test_contributions_equal_the_average_over_all_orders(spark, predictor):
    features = ["listed_price", "type", "lot_size"]
    # Made-up listings: complete, repeated, with a null, with unreadable text and with an unknown type, and empty.
    listings = [("$900,000", "Condo", "4,000 sqft"), ("$900,000", "Condo", "4,000 sqft"), ("$300,000", None, "0.1 Acres"),
                ("--", "Igloo", None), (None, None, None)]
    subsets = [set(s) for k in range(4) for s in itertools.combinations(range(3), k)]
    rows = [(100 * i + j, *(v if c in s else None for c, v in enumerate(row)))
            for i, row in enumerate(listings) for j, s in enumerate(subsets)]
    schema = "id long, listed_price string, type string, lot_size string"
    score = {r.id: r.prediction for r in predictor.predict(spark.createDataFrame(rows, schema)).collect()}
    found = explain.contributions(predictor, spark.createDataFrame([(i, *r) for i, r in enumerate(listings)], schema), features)
    found = {(r.id, r.feature): r for r in found.collect()}
    assert len(found) == len(listings) * len(features)
    for i, row in enumerate(listings):
        steps = {c: [] for c in range(3)}
        for order in itertools.permutations(range(3)):
            for k, c in enumerate(order):
                before, after = set(order[:k]), set(order[:k + 1])
                steps[c].append(score[100 * i + subsets.index(after)] - score[100 * i + subsets.index(before)])
        for c, name in enumerate(features):
            assert found[i, name].contribution == pytest.approx(np.mean(steps[c]), abs=1e-9)
            assert found[i, name].base_label == pytest.approx(score[100 * i])
            assert row[c] is not None or found[i, name].contribution == 0


def test_ranges_follow_the_errors_of_each_type(spark, sf, predictor):
    run = price_jobs.run_job(spark, sf, config.ENRICHED)
    test = predictor.predict(run.split_rows(spark, "test"), keep=[LABEL, "type"]).toPandas()
    test["error"] = test[LABEL] - test["prediction"]
    new = {r.id: r.type for r in spark.read.parquet(f"{sf}/listings_to_score.parquet").select("id", "type").collect()}
    ranges = E.price_estimate_ranges_table(spark, sf).collect()
    assert sorted(r.id for r in ranges) == sorted(new)
    for r in ranges:
        own = test[test["type"].isna() if new[r.id] is None else test["type"] == new[r.id]]["error"]
        errors = own if len(own) >= E.MIN_RESIDUALS else test["error"]
        low, high = np.quantile(errors, [0.1, 0.9])
        assert r.residuals == len(errors)
        assert np.log10([r.lower_price / r.predicted_price, r.upper_price / r.predicted_price]) == pytest.approx([low, high], abs=1e-9)


def test_no_test_rows_give_no_range(spark, predictor):
    empty = spark.createDataFrame([], "id long, label double, type string, listed_price string")
    assert E.residual_ranges(predictor, empty).count() == 0


def test_wrong_prices_are_suspect_and_right_ones_are_not(spark):
    # Made-up sales at about the asking price; every 50th lost or gained three digits, some texts cannot be read.
    def price(i):
        asked = 200_000 + 1_000 * (i * 37 % 800)
        return asked, asked * 1000 if i % 100 == 0 else asked // 1000 if i % 50 == 0 else asked

    rows = [(i, f"${price(i)[1]:,}", "No Data" if i % 7 == 0 else f"${price(i)[0]:,}", None) for i in range(1, 1201)]
    rows += rows[:100] + [(5000, "--", "$300,000", None), (5001, None, None, None), (5002, "$0", None, None)]
    df = spark.createDataFrame(rows, "id long, sold_price string, listed_price string, bedrooms string")
    found = {r.id: r for r in suspect_prices(df, ["listed_price", "bedrooms"]).collect()}
    assert set(found) == set(range(50, 1201, 50))
    assert all(r.ratio == pytest.approx(r.sold_price / r.expected_price) for r in found.values())
    assert suspect_prices(df.where("id = 1"), ["listed_price", "bedrooms"]).count() == 0
    assert suspect_prices(df.where("id = 0"), ["listed_price", "bedrooms"]).count() == 0


def test_the_better_version_is_in_use(spark, sf):
    first, second = ({r.predictor: r for r in E.retrain_price_model_table(spark, sf).collect()} for _ in range(2))
    assert first == second and set(first) == {"launched", "retrained"}
    assert first["retrained"].trial_rows == first["launched"].trial_rows > 0
    assert first["retrained"].train_rows > first["launched"].train_rows
    in_use, = (r for r in first.values() if r.in_use)
    assert in_use.trial_rmse == min(r.trial_rmse for r in first.values())
