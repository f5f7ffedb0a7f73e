"""Reports on price estimates: their ranges and reasons, recorded prices that do not fit, and a retrained model's trial."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import config, storage
from pricewell.models import explain, suspects
from pricewell.models.predictor import LABEL, Predictor, rmse_by_model
from pricewell.operators.joins import broadcast_if_small, join_null_safe
from pricewell.operators.quantiles import exact_quantiles
from pricewell.plans import price_jobs
from pricewell.sources import tables

MIN_RESIDUALS = 30
"""Test errors that a type needs for a range of its own."""
RANGE = (0.1, 0.9)
EXPLAINED = tuple(c for c in config.ENRICHED.inputs if c != "sold_on")
RETRAINED = replace(config.ENRICHED, name="retrained", test_start=date(2021, 3, 1), test_end=date(2021, 3, 15))
"""The enriched job on all sales up to March 2021; its test rows are the trial of both predictors."""


def residual_ranges(predictor: Predictor, test: DataFrame) -> DataFrame:
    """Quantiles of label minus prediction per type with enough test rows, and over all of them (`every_type`)."""
    errors = predictor.predict(test, keep=[LABEL, "type"]).select("type", (F.col(LABEL) - F.col("prediction")).alias("error"))
    errors = storage.stage(errors, f"{storage.scratch_folder(test.sparkSession, 'residual_ranges')}/errors")
    both = errors.withColumn("every_type", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("type", F.when(~F.col("every_type"), F.col("type")))
    found = exact_quantiles(both, ["every_type", "type"], "error", list(RANGE), names=["low", "high"])
    return found.where(F.col("every_type") | (F.col("n") >= MIN_RESIDUALS))


def price_estimate_ranges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80% range for each new listing's price estimate, from the model's errors on sales it had not seen."""
    run = price_jobs.run_job(spark, data_dir, config.ENRICHED)
    predictor = run.predictor(spark)
    ranges = storage.stage(residual_ranges(predictor, price_jobs.split_or_empty(spark, run, "test")),
                           f"{storage.run_folder(spark, 'price_estimate_ranges')}/ranges")
    overall = ranges.where("every_type").first()
    n, low, high = (overall.n, overall.low, overall.high) if overall else (0, None, None)
    scored = predictor.predict(tables.listings_to_score(spark, data_dir), keep=["type"])
    by_type = broadcast_if_small(ranges.where("not every_type").drop("every_type"))
    label = F.col("prediction")

    def bound(column: str, otherwise: float | None):
        return F.pow(F.lit(10.0), label + F.coalesce(column, F.lit(otherwise).cast("double")))

    return join_null_safe(scored, by_type, ["type"], "left").select(
        "id", F.pow(F.lit(10.0), label).alias("predicted_price"), bound("low", low).alias("lower_price"),
        bound("high", high).alias("upper_price"), F.coalesce("n", F.lit(n)).cast("long").alias("residuals"))


def explain_price_estimates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raises or lowers each new listing's price estimate."""
    predictor = price_jobs.run_job(spark, data_dir, config.ENRICHED).predictor(spark)
    shares = explain.contributions(predictor, tables.listings_to_score(spark, data_dir), list(EXPLAINED))
    return shares.select("id", "feature", "contribution", F.pow(F.lit(10.0), F.col("contribution")).alias("factor"), "base_label")


def suspect_sale_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded sale prices that cannot fit the home, so that they can be corrected instead of silently dropped."""
    return suspects.suspect_prices(tables.listings(spark, data_dir), list(config.ENRICHED.inputs))


def retrain_price_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the launched price model on newer sales and use it only if it is better on a trial that neither has seen.

    Both versions stay in their jobs' folders. `versions` of the trial's folder says
    where, and which is in use; `predictions` holds its estimates of all new listings.
    """
    runs = {"launched": price_jobs.run_job(spark, data_dir, config.ENRICHED),
            "retrained": price_jobs.run_job(spark, data_dir, RETRAINED)}
    trial = price_jobs.split_or_empty(spark, runs["retrained"], "test")
    predictors = {name: run.predictor(spark) for name, run in runs.items()}
    rmse, rows = {}, 0
    for name, predictor in predictors.items():
        rows, errors = rmse_by_model(predictor.predict_all(trial, keep=[LABEL]), [predictor.chosen])
        rmse[name] = errors[predictor.chosen]
    winner = "retrained" if rows and rmse["retrained"] < rmse["launched"] else "launched"
    folder = storage.run_folder(spark, "retrain_price_model")
    versions = spark.createDataFrame(
        [(name, run.train_rows, rows, rmse[name], name == winner, f"{run.folder}/predictor") for name, run in runs.items()],
        "predictor string, train_rows bigint, trial_rows bigint, trial_rmse double, in_use boolean, folder string")
    new = tables.listings_to_score(spark, data_dir)
    storage.write_table(price_jobs.score_listings(predictors[winner], new), f"{folder}/predictions")
    return storage.stage(versions, f"{folder}/versions").drop("folder")
