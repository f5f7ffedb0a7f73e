"""Price models beside the two standard jobs: what each improvement brings, and a model of every column."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import config, storage
from pricewell.functions import text
from pricewell.models.features import known_kind
from pricewell.models.label_means import LabelMeans
from pricewell.models.predictor import ENSEMBLE, LABEL, fit_predictor, rmse_by_model
from pricewell.models.tuning import tune_predictor
from pricewell.operators import listings, profile
from pricewell.operators.bootstrap import redrawn_sums
from pricewell.operators.columns import flag_outside
from pricewell.plans.price_jobs import LEADERBOARD_SCHEMA, ranked, run_job, scored_test, split_job_rows
from pricewell.sources import tables

BASELINE, ENRICHED = config.BASELINE, config.ENRICHED
VARIANTS = {
    "baseline": BASELINE,
    "more_features": replace(BASELINE, inputs=ENRICHED.inputs),
    "outliers_removed": replace(BASELINE, drop_lot_outliers=True),
    "more_history": replace(BASELINE, train_start=ENRICHED.train_start),
    "all": replace(BASELINE, inputs=ENRICHED.inputs, drop_lot_outliers=True, train_start=ENRICHED.train_start),
}
"""The baseline job with one improvement of the enriched job each, and with all of them."""

REDRAWS = 4000


def price_model_gain_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much the enriched job's error is lower on the listings both jobs test, with a 95% interval.

    The interval holds the gain's middle 95% over redraws of the shared listings;
    all rows of a listing are drawn together, in both jobs.
    """
    totals = []
    for job in (BASELINE, ENRICHED):
        scored = scored_test(spark, run_job(spark, data_dir, job))
        totals.append(scored.groupBy("id").agg(F.sum(F.pow(F.col("pred") - F.col(LABEL), 2)).alias(f"{job.name}_error"),
                                               F.count("*").alias(f"{job.name}_rows")))
    shared = storage.stage(totals[0].join(totals[1], "id"), f"{storage.scratch_folder(spark, 'gain_interval')}/shared")
    sums = [f"{job.name}_{part}" for job in (BASELINE, ENRICHED) for part in ("error", "rows")]

    def rmse(job: config.PriceJob) -> Column:
        return F.sqrt(F.try_divide(F.col(f"{job.name}_error"), F.col(f"{job.name}_rows")))

    gain = rmse(BASELINE) - rmse(ENRICHED)
    whole = (shared.agg(F.count("*").alias("listings"), *(F.sum(c).alias(c) for c in sums))
             .select("listings", rmse(BASELINE).alias("baseline_rmse"), rmse(ENRICHED).alias("enriched_rmse"), gain.alias("gain")))
    points = redrawn_sums(shared, "id", sums, REDRAWS).agg(F.percentile(gain, [0.025, 0.975])).first()[0] or [None, None]
    return whole.withColumns({name: F.lit(x).cast("double") for name, x in zip(("lower", "upper"), points)})


def price_improvement_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the baseline job with each improvement, all scored on the baseline job's test rows."""
    folder = storage.scratch_folder(spark, "price_improvement_study")
    columns = dict.fromkeys(["id", "sold_price", "lot_size", *BASELINE.inputs, *ENRICHED.inputs])
    raw = tables.listings(spark, data_dir).select(*columns)
    longest = listings.job_rows(raw, replace(BASELINE, train_start=ENRICHED.train_start))
    rows = flag_outside(longest, text.area_sqft("lot_size"), *config.LOT_RANGE)
    rows = storage.stage(rows.select(*columns, LABEL, "sold_date", "split", "is_outlier"), f"{folder}/rows")
    test = rows.where("split = 'test'")  # the same rows in every variant

    def study(name: str) -> tuple[str, int, int, float | None]:
        job = VARIANTS[name]
        train = rows.where((F.col("split") == "train") & (F.col("sold_date") >= F.lit(job.train_start)))
        fitted = fit_predictor(train.where("not is_outlier") if job.drop_lot_outliers else train, list(job.inputs))
        model = fitted.predictor
        test_rows, rmse = rmse_by_model(model.predict_all(test, keep=[LABEL]), [model.chosen])
        return name, fitted.fit_rows + fitted.holdout_rows, test_rows, rmse[model.chosen]

    with ThreadPoolExecutor(max_workers=len(VARIANTS)) as pool:
        results = list(pool.map(study, VARIANTS))
    return spark.createDataFrame(results, "variant string, train_rows bigint, test_rows bigint, test_rmse double")


def full_listing_price_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of models that learn from every column that is not too sparse, and from all earlier sales.

    Columns with a settled cleaning rule are read by it. The others, free text
    included, are encoded by the mean labels of their values and words. Beside the
    leaderboard, the run's folder keeps the predictor, its label means and each
    model's times.
    """
    raw = tables.listings(spark, data_dir)
    job = replace(ENRICHED, name="full_listing", train_start=None)
    folder = storage.run_folder(spark, "full_listing_price_model")
    kept = [c for c in profile.kept_columns(raw, config.SPARSE_NULL_SHARE) if c not in ("id", "sold_price")]
    settled = [c for c in kept if known_kind(c) not in (None, "category")]
    rows = listings.job_rows(raw, job).select("id", LABEL, "split", *dict.fromkeys([*kept, "type"]))
    rows = storage.stage(rows, f"{folder}/rows")
    train, test = (rows.where(F.col("split") == s) for s in ("train", "test"))
    means = LabelMeans.fit(train, [c for c in kept if c not in settled], LABEL, f"{folder}/label_means")
    inputs = settled + means.features()
    columns = ["id", LABEL, "type", *inputs]
    train = storage.stage(means.encode(train, True, f"{folder}/train").select(*columns), f"{folder}/train_encoded")
    test = storage.stage(means.encode(test, False, f"{folder}/test").select(*columns), f"{folder}/test_encoded")
    fitted = fit_predictor(train, inputs, kept_columns=kept)
    model = fitted.predictor
    model.save(f"{folder}/predictor")

    scored, rmse, times, test_rows = model.predict_all(test, keep=[LABEL]), {}, [], 0
    for name in [*model.candidate_names(), ENSEMBLE]:  # one by one, so that each has a time of its own
        start = time.monotonic()
        test_rows, error = rmse_by_model(scored, [name])
        rmse |= error
        times.append((name, fitted.fit_seconds.get(name), time.monotonic() - start))
    storage.write_table(spark.createDataFrame(times, "model string, fit_seconds double, score_seconds double"),
                        f"{folder}/times")
    ranks, train_rows = ranked(rmse), fitted.fit_rows + fitted.holdout_rows
    board = [(m, train_rows, test_rows, rmse[m], ranks[m], m == model.chosen) for m in rmse]
    return storage.stage(spark.createDataFrame(board, LEADERBOARD_SCHEMA), f"{folder}/leaderboard")


def tune_price_models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best settings found for each model family of both standard jobs, with their errors and times.

    The run's folder keeps each job's chosen predictor and every tried setting.
    """
    folder, results = storage.run_folder(spark, "tune_price_models"), []
    for job in (BASELINE, ENRICHED):
        train, test, kept = split_job_rows(spark, data_dir, job, f"{folder}/{job.name}/rows")
        tuned = tune_predictor(train, list(job.inputs), kept_columns=kept)
        if tuned is None:
            continue
        tried = [(t.model, t.text(), t.share, t.rmse, t.fit_seconds) for t in tuned.trials]
        storage.write_table(spark.createDataFrame(
            tried, "model string, settings string, share double, holdout_rmse double, fit_seconds double"), f"{folder}/{job.name}/settings")
        tuned.predictor.save(f"{folder}/{job.name}/predictor")
        scored = tuned.predictor.predict_all(test, keep=[LABEL])
        for name, best in tuned.best.items():
            start = time.monotonic()
            test_rows, rmse = rmse_by_model(scored, [name])
            results.append((job.name, name, len({t.text() for t in tuned.trials if t.model == name}), best.text(),
                            tuned.untuned[name].rmse, best.rmse, test_rows, rmse[name], best.fit_seconds,
                            time.monotonic() - start, name == tuned.predictor.chosen))
    return spark.createDataFrame(results, (
        "job string, model string, settings_tried bigint, settings string, untuned_holdout_rmse double, holdout_rmse double, "
        "test_rows bigint, test_rmse double, fit_seconds double, scoring_seconds double, chosen boolean"))
