"""Invariants of the fitted price models: leaderboards, blend, reload, scoring and importance."""

from __future__ import annotations

import math
import os

import pytest

from pricewell.models import importance
from pricewell.plans import price_jobs as P
from pricewell.plans import stream_queries as ST
from pricewell.plans import yardsticks as Y
from pricewell.plans.listing_reports import row_audit_table

from table_comparison import duck, rows_of_spark


@pytest.fixture(scope="module")
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _split_counts(sf, sql):
    con = duck(sf)
    return dict(con.execute(f"SELECT split, count(*) FROM ({sql}) GROUP BY split").fetchall())


@pytest.mark.parametrize("job", ["baseline", "enriched"])
def test_leaderboard_shape(spark, sf, job):
    table = getattr(P, f"{job}_price_model_table")(spark, sf)
    rows = {r.model: r for r in table.collect()}
    from pricewell.plans import listing_reports as L
    counts = _split_counts(sf, getattr(L, f"TIME_SPLIT_{job.upper()}_SQL"))
    assert {"linear", "random_forest", "gbt", "type_mean", "ensemble"} <= set(rows)
    assert sum(r.chosen for r in rows.values()) == 1
    assert all(r.train_rows == counts["train"] and r.test_rows == counts["test"] for r in rows.values())
    assert sorted(r.rank for r in rows.values()) == list(range(1, len(rows) + 1))
    tm = {r.job: r.rmse for r in Y.type_mean_rmse_table(spark, sf).collect()}
    assert rows["type_mean"].test_rmse == pytest.approx(tm[job], abs=1e-12)
    best = min(r.test_rmse for m, r in rows.items() if m != "type_mean")
    assert best < rows["type_mean"].test_rmse
    if job == "enriched":
        chosen = next(r for r in rows.values() if r.chosen)
        assert chosen.test_rmse < rows["type_mean"].test_rmse


def test_holdout_and_blend(spark, sf):
    fits = {r.model: r for r in P.fit_regressor_table(spark, sf).collect()}
    train = _split_counts(sf, __import__("pricewell.plans.listing_reports", fromlist=["x"]).TIME_SPLIT_ENRICHED_SQL)["train"]
    for r in fits.values():
        assert r.fit_rows + r.holdout_rows == train
        assert 0.08 <= r.holdout_rows / train <= 0.22
    assert min(r.holdout_rmse for m, r in fits.items() if m != "type_mean") < fits["type_mean"].holdout_rmse
    blend = {r.model: r for r in P.weighted_ensemble_table(spark, sf).collect()}
    weights = [r.weight for m, r in blend.items() if m != "ensemble"]
    assert all(w >= 0 for w in weights) and sum(weights) == pytest.approx(1.0)
    assert blend["ensemble"].holdout_rmse <= min(r.holdout_rmse for m, r in blend.items() if m != "ensemble") + 1e-12
    board = {r.model: r for r in P.leaderboard_table(spark, sf).collect()}
    assert all(r.score_test == -r.test_rmse for r in board.values())
    assert rows_of_spark(P.leaderboard_table(spark, sf)) == rows_of_spark(P.leaderboard_table(spark, sf))


def test_reload_gives_same_predictions(spark, sf):
    rows = P.save_and_reload_predictor_table(spark, sf).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_scores_every_new_listing_once_and_stably(spark, sf):
    con = duck(sf)
    n = con.execute("SELECT count(*) FROM listings_to_score").fetchone()[0]
    raw = P.score_new_listings_table(spark, sf).collect()
    assert all(math.isfinite(r.predicted_label) and r.predicted_price == pytest.approx(10 ** r.predicted_label)
               for r in raw)
    first = rows_of_spark(P.score_new_listings_table(spark, sf))
    assert len(first) == n and len({r[0] for r in first}) == n
    assert first == rows_of_spark(P.score_new_listings_table(spark, sf))
    assert rows_of_spark(ST.stream_score_listings_table(spark, sf)) == first


def test_compare_own_matches_leaderboards(spark, sf):
    rows = {(r.job, r.population): r for r in P.compare_price_models_table(spark, sf).collect()}
    for job in ("baseline", "enriched"):
        board = getattr(P, f"{job}_price_model_table")(spark, sf).collect()
        chosen = next(r for r in board if r.chosen)
        assert rows[(job, "own")].rmse == pytest.approx(chosen.test_rmse, abs=1e-12)
        assert rows[(job, "own")].rows == chosen.test_rows
    assert rows[("baseline", "shared")].rows <= rows[("baseline", "own")].rows


def test_feature_importance_report(spark, sf):
    rows = P.feature_importance_table(spark, sf).collect()
    assert len(rows) == 9 and all(r.n == 5 for r in rows)
    imps = [r.importance for r in rows]
    assert imps == sorted(imps, reverse=True)
    assert rows[0].feature == "listed_price" and rows[0].importance > 0


def test_permutation_keeps_each_column_multiset(spark):
    # Made-up rows with repeated values and nulls.
    data = [(i, f"t{i % 3}" if i % 5 else None, float(i % 7), 1.0) for i in range(50)]
    df = spark.createDataFrame(data, "id long, type string, x double, label double") \
              .withColumn("_row", __import__("pyspark.sql.functions", fromlist=["x"]).col("id"))
    copies = importance.permuted_copies(df.repartition(6), {"type": ["type"], "x": ["x"], "none": []}, repeats=2, seed=3).collect()
    assert sorted((r.id, r.type or "", r.x) for r in copies if r._feature == "none" and r._repeat == 0) == sorted(
        (r.id, r.type or "", r.x) for r in df.collect())
    assert sum(r.x != float(r.id % 7) for r in copies if r._feature == "x") > 60
    orig = {c: sorted((r[c] for r in df.collect()), key=repr) for c in ("type", "x")}
    for feat in ("type", "x"):
        for rep in (0, 1):
            got = [r for r in copies if r._feature == feat and r._repeat == rep]
            assert len(got) == 50
            assert sorted((r[feat] for r in got), key=repr) == orig[feat]
            other = "x" if feat == "type" else "type"
            assert sorted(((r.id, r[other]) for r in got), key=repr) == sorted(
                ((r.id, r[other]) for r in df.collect()), key=repr)


def test_job_side_outputs(spark, sf):
    from pricewell import config
    run = P.run_job(spark, sf, config.ENRICHED)
    rep = spark.read.parquet(f"{run.folder}/report").first()
    assert "heating" not in rep.kept_columns and "lot_size" in rep.kept_columns
    assert rep.outliers_removed > 0 and rep.chosen == run.chosen
    audit = {r.stage: r.rows for r in row_audit_table(spark, sf).where("job = 'enriched'").collect()}
    assert rep.stage_rows == {s: audit[s] for s in ("raw", "outliers_removed", "price_filtered")} | {
        "split": audit["train"] + audit["test"]}
    clean = spark.read.parquet(f"{run.folder}/clean")
    assert dict(clean.dtypes)["listed_price"] == "double" and dict(clean.dtypes)["lot_size_sqft"] == "double"
    assert clean.count() == run.train_rows + run.test_rows


def test_model_error_by_region_adds_up(spark, sf):
    rows = P.model_error_by_region_table(spark, sf).collect()
    board = {r.model: r for r in P.enriched_price_model_table(spark, sf).collect()}
    chosen = next(r for r in board.values() if r.chosen)
    n = sum(r.rows for r in rows)
    assert n == chosen.test_rows
    mse = sum(r.rows * r.rmse ** 2 for r in rows) / n
    assert math.sqrt(mse) == pytest.approx(chosen.test_rmse, rel=1e-9)
    base = sum(r.rows * r.type_mean_rmse ** 2 for r in rows) / n
    assert math.sqrt(base) == pytest.approx(board["type_mean"].test_rmse, rel=1e-9)
