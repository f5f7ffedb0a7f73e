"""Search of model settings: what has to hold whatever wins, and tables with hardly any rows."""

from __future__ import annotations

import os

import pytest

from pricewell.models.features import FeatureSpec, feature_stages, prepare
from pricewell.models.predictor import GROUP_MEAN, fit_predictor, split_ids
from pricewell.models.tuning import SETTINGS, tune_predictor
from pricewell.plans import model_studies as S
from pricewell.plans import yardsticks as Y


def test_best_settings_of_both_jobs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = S.tune_price_models_table(spark, folder).collect()
    assert {(r.job, r.model) for r in rows} == {(j, m) for j in ("baseline", "enriched") for m in SETTINGS}
    naive = {r.job: r.rmse for r in Y.type_mean_rmse_table(spark, folder).collect()}
    for r in rows:
        assert r.settings_tried == len(SETTINGS[r.model]) and r.settings
        assert r.holdout_rmse <= r.untuned_holdout_rmse and r.fit_seconds > 0 and r.scoring_seconds > 0
        others = [x.holdout_rmse for x in rows if x.job == r.job]
        assert r.chosen == (r.holdout_rmse == min(others))
        assert not r.chosen or r.test_rmse < naive[r.job]


@pytest.mark.parametrize("ids", [[1, 2], [5, 5, 5, 9], list(range(300))])
def test_holdout_is_never_empty_nor_everything(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    held = {r.id: r.held for r in rows.select("id", split_ids(rows, "id", 1, 0.15).alias("held")).distinct().collect()}
    assert len(held) == len(set(ids)) and set(held.values()) == {True, False}


def test_too_few_rows(spark):
    rows = spark.createDataFrame([(1, "Condo", "3", 5.0)], "id long, type string, bedrooms string, label double")
    assert tune_predictor(rows, ["type", "bedrooms"]) is None and tune_predictor(rows.limit(0), ["type", "bedrooms"]) is None
    two = rows.union(spark.createDataFrame([(2, "House", "4", 5.5)], rows.schema))
    found = tune_predictor(two, ["type", "bedrooms"], settings={"linear": [{"regParam": 0.1}, {"regParam": 0.2}]})
    assert found.best["linear"].rmse <= found.untuned["linear"].rmse


def test_every_category_and_word_has_a_slot_of_its_own(spark):
    rows = spark.range(5000).selectExpr("concat('level', id) as zone", "concat('word', id % 900, ' and more') as note")
    spec = FeatureSpec({"zone": "category", "note": "text"})
    prepared = prepare(rows, spec, [])
    fitted = feature_stages(spec).fit(prepared)
    unseen = prepare(spark.createDataFrame([("new", "word1 else"), (None, None)], "zone string, note string"), spec, [])
    slots = {tuple(r.c_zone_slots.indices) for r in fitted.transform(prepared).select("c_zone_slots").collect()}
    assert len(slots) == 5000 and all(len(s) == 1 for s in slots)
    new = fitted.transform(unseen).collect()
    assert {tuple(r.c_zone_slots.indices) for r in new} == {(5000,)}
    words = fitted.stages[2].vocabulary
    assert len(set(words)) == len(words) == 900 * 2 + 3  # each word alone and before "and", and "and", "more", "and more"
    assert len(new[0].t_note_words.indices) == 1


def test_one_listing_leaves_the_group_mean(spark):
    rows = spark.createDataFrame([(1, "Condo", "3", 5.0), (1, "Condo", "4", 5.2)], "id long, type string, bedrooms string, label double")
    found = fit_predictor(rows, ["type", "bedrooms"], candidates=("linear",))
    assert found.predictor.chosen == GROUP_MEAN and found.holdout_rows == 0
