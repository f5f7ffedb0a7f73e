"""A regression predictor over raw listing text: feature preparation, MLlib
candidates, a per-group mean baseline and a greedy blend, with save and load.

Fitting holds out a share of the training ids, at least one, by a hash (all
rows of one id on the same side), fits the feature stages and every
candidate on the remaining rows, and chooses the blend weights and the final
model on the holdout. Test rows are never seen while fitting.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel,
                                   GBTRegressor, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.functions import metrics
from pricewell.models import blend
from pricewell.models.features import FeatureSpec, feature_stages, learn_spec, prepare

LABEL = "label"
ENSEMBLE = "ensemble"
GROUP_MEAN = "type_mean"
# Largest number of groups a group-mean table may have to be broadcast.
BROADCAST_MAX_GROUPS = 100_000

DEFAULT_CANDIDATES = ("linear", "random_forest", "gbt")

_MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "decision_tree": DecisionTreeRegressionModel,
    "random_forest": RandomForestRegressionModel,
    "gbt": GBTRegressionModel,
}


def make_estimator(name: str, seed: int, settings: dict | None = None):
    """A candidate's estimator, with `settings` in place of its standard ones."""
    return _standard_estimator(name, seed).setParams(**(settings or {}))


def _standard_estimator(name: str, seed: int):
    common = dict(featuresCol="features", labelCol=LABEL, predictionCol=f"pred_{name}")
    if name == "linear":
        return LinearRegression(regParam=1e-4, elasticNetParam=0.0, maxIter=100, **common)
    if name == "decision_tree":
        return DecisionTreeRegressor(maxDepth=8, seed=seed, **common)
    if name == "random_forest":
        return RandomForestRegressor(numTrees=20, maxDepth=8, subsamplingRate=0.8, seed=seed, **common)
    if name == "gbt":
        return GBTRegressor(maxIter=15, maxDepth=5, stepSize=0.25, seed=seed, **common)
    raise ValueError(f"unknown candidate {name!r}")


def split_ids(rows: DataFrame, id_col: str, seed: int, share: float) -> Column | None:
    """True for the rows of about `share` of the ids: at least one id and never all; None with fewer than two ids."""
    place = F.xxhash64(id_col, F.lit(seed))
    low, high = rows.agg(F.min(place), F.max(place)).first()
    if low == high:
        return None
    return ((F.pmod(place, F.lit(10_000)) < int(share * 10_000)) & (place != high)) | (place == low)


@dataclass
class GroupMean:
    """Mean label per value of one column (NULL a group of its own), overall mean for unseen values."""

    key: str
    means: DataFrame
    groups: int
    overall: float | None

    @classmethod
    def fit(cls, rows: DataFrame, key: str, label: str = LABEL) -> "GroupMean":
        """Group means and the overall mean from one rollup pass over `rows`."""
        agg = (rows.rollup(F.col(key).alias("_gkey"))
                   .agg(F.avg(label).alias("_gmean"), F.grouping_id().alias("_all")))
        agg = storage.stage(agg, f"{storage.scratch_folder(rows.sparkSession, 'group_mean')}/means")
        stats = agg.agg(F.count_if(F.col("_all") == 0).alias("g"),
                        F.max(F.when(F.col("_all") == 1, F.col("_gmean"))).alias("m")).first()
        means = agg.where(F.col("_all") == 0).select("_gkey", "_gmean")
        return cls(key, means, int(stats["g"]), stats["m"])

    def apply(self, df: DataFrame, out: str) -> DataFrame:
        means = F.broadcast(self.means) if self.groups <= BROADCAST_MAX_GROUPS else self.means
        overall = F.lit(self.overall).cast("double")
        joined = df.join(means, df[self.key].eqNullSafe(means["_gkey"]), "left")
        return joined.withColumn(out, F.coalesce(F.col("_gmean"), overall)).drop("_gkey", "_gmean")


@dataclass
class Predictor:
    """Everything needed to score raw rows: spec, stages, models, blend weights."""

    inputs: list[str]
    spec: FeatureSpec
    feature_model: PipelineModel
    models: dict
    group_mean: GroupMean
    weights: dict[str, float]
    chosen: str
    id_col: str = "id"
    kept_columns: list[str] | None = None
    holdout: dict = field(default_factory=dict)

    # ------------------------------------------------------------ scoring
    def candidate_names(self) -> list[str]:
        return list(self.models) + [GROUP_MEAN]

    def predict_all(self, raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Every candidate's and the blend's prediction (`pred_<name>`) for each raw row.

        Narrow projections plus one broadcast join for the group mean; a
        missing feature never drops a row.
        """
        return self.score(self.prepared(raw, keep or []), keep)

    def prepared(self, raw: DataFrame, keep: list[str]) -> DataFrame:
        """The raw rows as typed columns, with the id, the group key and the `keep` columns."""
        if self.group_mean.key not in raw.columns:
            raw = raw.withColumn(self.group_mean.key, F.lit(None).cast("string"))
        return prepare(raw, self.spec, list(dict.fromkeys([self.id_col, self.group_mean.key, *(c for c in keep if c in raw.columns)])))

    def score(self, prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """As `predict_all`, for rows that are prepared already."""
        keep = [c for c in (keep or []) if c in prepared.columns]
        extra = [c for c in keep if c not in (self.id_col, self.group_mean.key)]
        scored = self.feature_model.transform(prepared)
        for name, model in self.models.items():
            scored = model.transform(scored)
        scored = self.group_mean.apply(scored, f"pred_{GROUP_MEAN}")
        blended = sum((F.lit(w) * F.col(f"pred_{n}") for n, w in sorted(self.weights.items()) if w > 0),
                      F.lit(0.0))
        cols = [self.id_col] + ([self.group_mean.key] if self.group_mean.key in keep else []) + extra
        cols += [f"pred_{n}" for n in self.candidate_names()]
        return scored.withColumn(f"pred_{ENSEMBLE}", blended).select(*cols, f"pred_{ENSEMBLE}")

    def predict(self, raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """id (plus `keep` columns) and `prediction` of the chosen model."""
        keep = keep or []
        allp = self.predict_all(raw, keep)
        cols = [self.id_col] + [c for c in keep if c != self.id_col and c in allp.columns]
        return allp.select(*cols, F.col(f"pred_{self.chosen}").alias("prediction"))

    # ------------------------------------------------------- persistence
    def save(self, path: str) -> str:
        """Write stages, models, group means and metadata; the parts are written concurrently."""
        spark = self.group_mean.means.sparkSession
        meta = {"inputs": self.inputs, "spec": self.spec.to_json(), "models": list(self.models),
                "weights": self.weights, "chosen": self.chosen, "id_col": self.id_col,
                "kept_columns": self.kept_columns, "holdout": self.holdout,
                "group_key": self.group_mean.key, "groups": self.group_mean.groups,
                "overall": self.group_mean.overall}
        parts = [lambda: self.feature_model.write().save(f"{path}/features"),
                 lambda: self.group_mean.means.write.parquet(f"{path}/group_mean"),
                 lambda: spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1)
                              .write.text(f"{path}/meta")]
        parts += [(lambda n=n, m=m: m.write().save(f"{path}/models/{n}"))
                  for n, m in self.models.items()]
        with ThreadPoolExecutor(max_workers=len(parts)) as pool:
            for f in [pool.submit(p) for p in parts]:
                f.result()
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        with ThreadPoolExecutor(max_workers=len(meta["models"]) + 1) as pool:
            futures = {n: pool.submit(_MODEL_CLASSES[n].load, f"{path}/models/{n}") for n in meta["models"]}
            stages = pool.submit(PipelineModel.load, f"{path}/features")
            models = {n: futures[n].result() for n in meta["models"]}
            feature_model = stages.result()
        means = spark.read.parquet(f"{path}/group_mean")
        gm = GroupMean(meta["group_key"], means, meta["groups"], meta["overall"])
        return cls(meta["inputs"], FeatureSpec.from_json(meta["spec"]), feature_model,
                   models, gm, meta["weights"], meta["chosen"], meta["id_col"], meta["kept_columns"],
                   meta["holdout"])


@dataclass
class FitReport:
    predictor: Predictor
    fit_rows: int
    holdout_rows: int
    holdout_rmse: dict[str, float]
    selection: dict
    fit_seconds: dict[str, float]


def rmse_by_model(scored: DataFrame, names: list[str], label: str = LABEL) -> tuple[int, dict]:
    """Row count and RMSE of every `pred_<name>` column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [metrics.rmse(F.col(f"pred_{n}"), F.col(label)).alias(n) for n in names]
    row = scored.agg(*aggs).first()
    return int(row["_n"]), {n: row[n] for n in names}


def fit_predictor(train: DataFrame, inputs: list[str], id_col: str = "id", group_key: str = "type",
                  candidates=DEFAULT_CANDIDATES, seed: int = 42, holdout_share: float = 0.15,
                  rounds: int = 25, kept_columns: list[str] | None = None) -> FitReport:
    """Fit candidates on non-holdout training rows and choose the final model on the holdout.

    `train` holds raw input columns, `id_col` and a double `label` column.
    """
    rows = train.select(id_col, LABEL, *[c for c in inputs if c != id_col],
                        *([group_key] if group_key not in inputs else []))
    held = split_ids(rows, id_col, seed, holdout_share)
    rows = rows.withColumn("_holdout", F.lit(False) if held is None else F.coalesce(held, F.lit(False)))
    spec = learn_spec(rows.where(~F.col("_holdout")), inputs)
    # Raw text is read once: every later step uses the typed columns.
    prepared = prepare(rows, spec, [id_col, LABEL, group_key, "_holdout"]).persist(StorageLevel.MEMORY_AND_DISK)
    counts = prepared.agg(F.count_if(~F.col("_holdout")).alias("fit"), F.count_if("_holdout").alias("hold")).first()
    fit_rows, holdout_rows = int(counts["fit"]), int(counts["hold"])
    fit = prepared.where(~F.col("_holdout"))
    feature_model = feature_stages(spec).fit(fit)
    assembled = feature_model.transform(prepared).select(id_col, LABEL, group_key, "_holdout", "features")
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    fit_vec = assembled.where(~F.col("_holdout"))
    fit_seconds: dict[str, float] = {}

    def timed(name: str, fit_model, *args):
        start = time.monotonic()
        model = fit_model(*args)
        fit_seconds[name] = time.monotonic() - start
        return model

    # Candidates are independent Spark jobs over the same cached rows: fit them concurrently.
    with ThreadPoolExecutor(max_workers=len(candidates) + 1) as pool:
        futures = {name: pool.submit(timed, name, make_estimator(name, seed).fit, fit_vec) for name in candidates}
        gm_future = pool.submit(timed, GROUP_MEAN, GroupMean.fit, fit.select(group_key, LABEL), group_key)
        models = {name: futures[name].result() for name in candidates}
        group_mean = gm_future.result()
    predictor = Predictor(list(inputs), spec, feature_model, models, group_mean, {}, GROUP_MEAN,
                          id_col, kept_columns)
    names = predictor.candidate_names()
    # With a single id there is no holdout and nothing to choose by: the group mean stays.
    scored = predictor.score(prepared.where("_holdout").drop("_holdout"), keep=[LABEL])
    n, e = blend.residual_products(scored, {m: F.col(f"pred_{m}") for m in names}, F.col(LABEL))
    rmse = {m: (math.sqrt(e[i][i]) if n and not math.isnan(e[i][i]) else None) for i, m in enumerate(names)}
    selection = blend.greedy_selection(names, e, rounds) if n else {"weights": {GROUP_MEAN: 1.0},
                                                                     "rmse": None, "round": 0, "picks": {}}
    predictor.weights = selection["weights"]
    rmse[ENSEMBLE] = selection["rmse"]
    ranked = sorted((v, k) for k, v in rmse.items() if v is not None)
    predictor.chosen = ranked[0][1] if ranked else GROUP_MEAN
    predictor.holdout = {"rows": holdout_rows, "rmse": rmse}
    # The group-mean yardstick is exact and cheap: after selection it is refitted on
    # every training row, so its test error is the plain per-group training mean's.
    predictor.group_mean = GroupMean.fit(prepared.select(group_key, LABEL), group_key)
    assembled.unpersist()
    prepared.unpersist()
    return FitReport(predictor, fit_rows, holdout_rows, rmse, selection, fit_seconds)
