"""The two end-to-end price-model jobs and the reports built on their fits.

A job reads the raw listings (every column but `id` text), optionally prunes
sparse columns, removes lot-size outliers, labels and splits the rows by sale
date, stages the split rows as Parquet under the shared run folder, fits the
predictor on the training rows and ranks every candidate on the test rows.

A fitted job is remembered for as long as the listings' files stay the same, so
reports on one fit (leaderboard, importance, scoring) load the saved predictor
instead of fitting again. Jobs whose result is the fit itself always fit anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewell import config, storage
from pricewell.functions import text
from pricewell.models import importance
from pricewell.models.predictor import ENSEMBLE, GROUP_MEAN, LABEL, Predictor, fit_predictor, rmse_by_model
from pricewell.operators import columns, listings, profile
from pricewell.sources import tables

LEADERBOARD_SCHEMA = "model string, train_rows bigint, test_rows bigint, test_rmse double, rank int, chosen boolean"


@dataclass
class JobRun:
    job: config.PriceJob
    folder: str
    kept_columns: list[str] | None
    train_rows: int
    test_rows: int
    fit_rows: int
    holdout_rows: int
    holdout_rmse: dict
    test_rmse: dict
    weights: dict
    chosen: str
    stage_rows: dict[str, int]
    rows_schema: StructType
    fitted: Predictor | None = None

    def predictor(self, spark: SparkSession) -> Predictor:
        return Predictor.load(spark, f"{self.folder}/predictor")

    def split_rows(self, spark: SparkSession, split: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/rows/split={split}")


_RUNS: dict[tuple, JobRun] = {}


def _job_input(raw: DataFrame, job: config.PriceJob) -> tuple[DataFrame, list[str] | None]:
    """The raw table without its sparse columns, if the job drops them, and the names of those kept."""
    if not job.prune_sparse:
        return raw, None
    kept = profile.kept_columns(raw)
    missing = [c for c in job.inputs if c not in kept]
    if missing:
        raise ValueError(f"inputs {missing} were dropped as too sparse; the {job.name} job cannot run")
    return columns.drop_columns(raw, [c for c in raw.columns if c not in kept]), kept


def split_job_rows(spark: SparkSession, data_dir: str, job: config.PriceJob, folder: str) -> tuple[DataFrame, DataFrame, list[str] | None]:
    """Training and test rows of a job, written to `folder`, and the columns left after pruning."""
    raw, kept = _job_input(tables.listings(spark, data_dir), job)
    rows = storage.stage(listings.job_rows(raw, job).select("id", LABEL, "split", *dict.fromkeys([*job.inputs, "type"])), folder)
    return rows.where("split = 'train'"), rows.where("split = 'test'"), kept


def run_job(spark: SparkSession, data_dir: str, job: config.PriceJob, refit: bool = False) -> JobRun:
    """Fit one price job over the listings of `data_dir`, or reuse its fit if the table's files are the same."""
    key = (spark.sparkContext.applicationId, job.name, tables.table_version(spark, data_dir, "house_listings"))
    if not refit and key in _RUNS and storage.is_folder(spark, f"{_RUNS[key].folder}/predictor"):
        return _RUNS[key]
    raw = tables.listings(spark, data_dir)
    folder = storage.run_folder(spark, f"{job.name}_price_model")
    pruned, kept = _job_input(raw, job)
    sizes = columns.StageSizes()
    rows = listings.job_rows(pruned, job, sizes)
    keep_cols = ["id", LABEL, "split", "region"] + [c for c in job.inputs if c not in ("id",)]
    if "type" not in keep_cols:
        keep_cols.append("type")
    rows = rows.select(*dict.fromkeys(keep_cols))
    rows.write.partitionBy("split").parquet(f"{folder}/rows")
    stage_rows = sizes.rows()
    staged = spark.read.parquet(f"{folder}/rows")
    listings.clean_inputs(staged, job.inputs, keep=("id", "split", LABEL)) \
        .write.partitionBy("split").parquet(f"{folder}/clean")
    train = _split(spark, folder, "train", rows.schema)
    test = _split(spark, folder, "test", rows.schema)
    report = fit_predictor(train, list(job.inputs), kept_columns=kept)
    predictor = report.predictor
    # Save on a second thread while the test rows are scored; a failed save fails the job.
    pool = ThreadPoolExecutor(max_workers=1)
    saving = pool.submit(predictor.save, f"{folder}/predictor")
    names = predictor.candidate_names() + [ENSEMBLE]
    scored = predictor.predict_all(test, keep=[LABEL])
    test_rows, test_rmse = rmse_by_model(scored, names)
    run = JobRun(job, folder, kept, report.fit_rows + report.holdout_rows, test_rows, report.fit_rows,
                 report.holdout_rows, report.holdout_rmse, test_rmse, predictor.weights, predictor.chosen,
                 stage_rows, rows.schema, predictor)
    leaderboard_frame(spark, run).write.parquet(f"{folder}/leaderboard")
    job_report(spark, run).write.parquet(f"{folder}/report")
    saving.result()
    pool.shutdown()
    _RUNS[key] = run
    return run


def job_report(spark: SparkSession, run: JobRun) -> DataFrame:
    """One row: kept columns, outliers removed, rows after each stage and the chosen model's test error."""
    sizes = run.stage_rows
    outliers = sizes["raw"] - sizes["outliers_removed"] if run.job.drop_lot_outliers else None
    return spark.createDataFrame(
        [(run.job.name, run.kept_columns, outliers, sizes, run.train_rows, run.test_rows, run.chosen,
          run.test_rmse.get(run.chosen))],
        "job string, kept_columns array<string>, outliers_removed bigint, stage_rows map<string, bigint>, "
        "train_rows bigint, test_rows bigint, chosen string, chosen_test_rmse double")


def _split(spark: SparkSession, folder: str, split: str, schema) -> DataFrame:
    path = f"{folder}/rows/split={split}"
    if storage.is_folder(spark, path):
        return spark.read.parquet(path)
    fields = [f for f in schema.fields if f.name != "split"]
    return spark.createDataFrame([], StructType(fields))


def split_or_empty(spark: SparkSession, run: JobRun, split: str) -> DataFrame:
    """The training or test rows of a job, also if it has none."""
    return _split(spark, run.folder, split, run.rows_schema)


def ranked(metric: dict) -> dict[str, int]:
    order = sorted(metric, key=lambda m: (metric[m] is None, metric[m] if metric[m] is not None else 0.0, m))
    return {m: i + 1 for i, m in enumerate(order)}


def leaderboard_frame(spark: SparkSession, run: JobRun) -> DataFrame:
    ranks = ranked(run.test_rmse)
    rows = [(m, run.train_rows, run.test_rows, run.test_rmse[m], ranks[m], m == run.chosen)
            for m in run.test_rmse]
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


# ------------------------------------------------------------------ queries


def baseline_price_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the baseline job (five raw features, 2021 training window)."""
    run = run_job(spark, data_dir, config.BASELINE, refit=True)
    return spark.read.parquet(f"{run.folder}/leaderboard")


def enriched_price_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the enriched job (pruned, cleaned, outliers removed, nine features)."""
    run = run_job(spark, data_dir, config.ENRICHED, refit=True)
    return spark.read.parquet(f"{run.folder}/leaderboard")


def fit_regressor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_job(spark, data_dir, config.ENRICHED, refit=True)
    rows = [(m, run.fit_rows, run.holdout_rows, run.holdout_rmse[m]) for m in run.holdout_rmse if m != ENSEMBLE]
    return spark.createDataFrame(rows, "model string, fit_rows bigint, holdout_rows bigint, holdout_rmse double")


def weighted_ensemble_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_job(spark, data_dir, config.ENRICHED, refit=True)
    rows = [(m, float(run.weights.get(m, 0.0)), run.holdout_rmse[m]) for m in run.holdout_rmse if m != ENSEMBLE]
    rows.append((ENSEMBLE, 1.0, run.holdout_rmse[ENSEMBLE]))
    return spark.createDataFrame(rows, "model string, weight double, holdout_rmse double")


def leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's and the blend's error on the test rows, which are scored each time."""
    run = run_job(spark, data_dir, config.ENRICHED)
    scored = run.predictor(spark).predict_all(_split(spark, run.folder, "test", run.rows_schema), keep=[LABEL])
    test_rows, rmse = rmse_by_model(scored, list(run.test_rmse))
    ranks = ranked(rmse)
    rows = [(m, rmse[m], run.holdout_rmse.get(m), None if rmse[m] is None else -rmse[m], ranks[m], test_rows)
            for m in rmse]
    return spark.createDataFrame(
        rows, "model string, test_rmse double, holdout_rmse double, score_test double, rank int, test_rows bigint")


def scored_test(spark: SparkSession, run: JobRun) -> DataFrame:
    """id, label, the chosen model's prediction and the per-type mean's for every test row of a job."""
    p = run.predictor(spark)
    return p.predict_all(_split(spark, run.folder, "test", run.rows_schema), keep=[LABEL]).select(
        "id", LABEL, F.col(f"pred_{run.chosen}").alias("pred"), F.col(f"pred_{GROUP_MEAN}").alias("base"))


def compare_price_models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs' chosen models on their own test rows and on the listings both test sets share."""
    runs = {j.name: run_job(spark, data_dir, j) for j in (config.BASELINE, config.ENRICHED)}
    out = storage.scratch_folder(spark, "compare_price_models")
    scored = {n: storage.stage(scored_test(spark, r), f"{out}/{n}") for n, r in runs.items()}
    shared_ids = (scored["baseline"].select("id").distinct()
                  .join(scored["enriched"].select("id").distinct(), "id", "inner"))
    parts = []
    for name, df in scored.items():
        for pop, rows in (("own", df), ("shared", df.join(shared_ids, "id", "left_semi"))):
            parts.append(rows.agg(
                F.lit(name).alias("job"), F.lit(pop).alias("population"), F.count(F.lit(1)).alias("rows"),
                F.sqrt(F.avg(F.pow(F.col("pred") - F.col(LABEL), 2))).alias("rmse"),
                F.sqrt(F.avg(F.pow(F.col("base") - F.col(LABEL), 2))).alias("type_mean_rmse")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_listings(predictor: Predictor, raw: DataFrame) -> DataFrame:
    """id, predicted_label and predicted_price for every raw row, after the kept-column pruning."""
    if predictor.kept_columns is not None:
        raw = raw.select(*[c for c in predictor.kept_columns if c in raw.columns])
    pred = predictor.predict(raw)
    return pred.select("id", F.col("prediction").alias("predicted_label"),
                       F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_price"))


def score_new_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price estimates for the listings awaiting one, with their unreadable values beside them.

    Loads the saved predictor, writes `predictions` and `quarantine` into one
    scoring folder under the job's run folder, and returns the predictions.
    Rows with unreadable values are scored with those values treated as missing.
    """
    run = run_job(spark, data_dir, config.ENRICHED)
    predictor = run.predictor(spark)
    new = tables.listings_to_score(spark, data_dir)
    out = f"{run.folder}/scoring/{storage.uuid.uuid4().hex}"
    storage.write_table(listings.quarantine_bad_values(new), f"{out}/quarantine")
    return storage.stage(score_listings(predictor, new), f"{out}/predictions")


def save_and_reload_predictor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory predictor and of its saved copy reloaded in a new session.

    The new session shares only the cluster: it loads the predictor folder,
    reads the staged test rows and writes its predictions, which the original
    session then pairs row by row with its own.
    """
    run = run_job(spark, data_dir, config.ENRICHED)
    fitted = run.fitted or run.predictor(spark)
    check = f"{run.folder}/reload_check/{storage.uuid.uuid4().hex}"
    keyed = storage.stage(run.split_rows(spark, "test").withColumn("_row", F.monotonically_increasing_id()),
                          f"{check}/rows")
    fresh = spark.newSession()
    reloaded = Predictor.load(fresh, f"{run.folder}/predictor")
    reloaded.predict(fresh.read.parquet(f"{check}/rows"), keep=["_row"]) \
        .select("_row", F.col("prediction").alias("after")).write.parquet(f"{check}/after")
    before = fitted.predict(keyed, keep=["_row"]).select("id", "_row", F.col("prediction").alias("before"))
    after = spark.read.parquet(f"{check}/after")
    return before.join(after, "_row").select("id", "before", "after")


def feature_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_job(spark, data_dir, config.ENRICHED)
    predictor = run.predictor(spark)
    test = run.split_rows(spark, "test")
    return importance.permutation_importance(predictor, test, list(run.job.inputs), repeats=5, seed=0)


def auto_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature kinds inferred from the raw columns of the enriched training rows, with fitted encodings.

    Per raw column: the inferred kind and the counts behind it, the number of
    levels of a category, and the median the fitted imputer fills in (for numeric kinds,
    of the first derived feature). Everything is learned on training rows only.
    """
    from pricewell.models.features import feature_stages, infer_kinds, learn_spec, prepare
    raw = tables.listings(spark, data_dir)
    pruned, _ = _job_input(raw, config.ENRICHED)
    inputs = [c for c in pruned.columns if c not in ("id", "sold_price")]
    folder = storage.run_folder(spark, "auto_features")
    train = storage.stage(listings.job_rows(pruned, config.ENRICHED).where(F.col("split") == "train").select(*inputs), f"{folder}/train")
    spec = learn_spec(train, inputs)
    fitted = feature_stages(spec).fit(storage.stage(prepare(train, spec, []), f"{folder}/prepared"))
    fills = {}
    for stage in fitted.stages:
        if hasattr(stage, "surrogateDF"):
            fills = stage.surrogateDF.first().asDict()
    first_feature = {}
    for name in spec.numeric_columns():
        raw_col = next(c for c in spec.kinds if name.startswith(f"f_{c}"))
        first_feature.setdefault(raw_col, name)
    enc = spark.createDataFrame(
        [(c, fills.get(first_feature.get(c))) for c in spec.kinds] or [("", None)],
        "column_name string, fill_value double")
    kinds = infer_kinds(train, inputs)
    return kinds.join(F.broadcast(enc), "column_name", "left").select(
        "column_name", "kind", "present", "dates", "money", "areas", "numbers", "distinct_estimate",
        F.when(F.col("kind") == "category", F.col("distinct_estimate")).otherwise(0).alias("levels"), "fill_value")


def model_error_by_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error and bias of the enriched job's chosen model per city, beside the per-type mean's.

    Shows where the model is weak or systematically high or low: rows, rmse,
    mean_residual (prediction minus label) and type_mean_rmse per `region`
    (NULL a group of its own).
    """
    run = run_job(spark, data_dir, config.ENRICHED)
    scored = run.predictor(spark).predict_all(run.split_rows(spark, "test"), keep=[LABEL, "region"])
    pred, base = F.col(f"pred_{run.chosen}"), F.col(f"pred_{GROUP_MEAN}")
    return scored.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(pred - F.col(LABEL), 2))).alias("rmse"),
        F.avg(pred - F.col(LABEL)).alias("mean_residual"),
        F.sqrt(F.avg(F.pow(base - F.col(LABEL), 2))).alias("type_mean_rmse"))
