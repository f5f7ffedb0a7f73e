"""Search of model settings by successive halving.

All settings of all model families are first fitted on a part of the training rows.
The better half of each family, and its standard settings, then compete on all of
them. Holdout rows, which no fit sees, decide. Fits run as concurrent Spark jobs.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions import metrics
from pricewell.models.features import feature_stages, learn_spec, prepare
from pricewell.models.predictor import LABEL, GroupMean, Predictor, make_estimator, split_ids

#: Settings tried for each family, the standard ones first.
SETTINGS: dict[str, list[dict]] = {
    "linear": [{"regParam": 1e-4}, {"regParam": 1e-2}, {"regParam": 1e-3}, {"regParam": 1e-6}],
    "random_forest": [{"numTrees": 20, "maxDepth": 8}, {"numTrees": 30, "maxDepth": 10}, {"numTrees": 20, "maxDepth": 12},
                      {"numTrees": 40, "maxDepth": 6}],
    "gbt": [{"maxIter": 15, "maxDepth": 5, "stepSize": 0.25}, {"maxIter": 40, "maxDepth": 4, "stepSize": 0.2},
            {"maxIter": 30, "maxDepth": 5, "stepSize": 0.15}, {"maxIter": 20, "maxDepth": 3, "stepSize": 0.3}],
}
FIRST_SHARE = 0.25
"""Part of the training ids on which all settings are fitted first."""
AT_ONCE = 6
"""Fits that run at the same time."""


@dataclass
class Trial:
    model: str
    settings: dict
    share: float
    fitted: object
    rmse: float
    fit_seconds: float

    def text(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in sorted(self.settings.items()))


@dataclass
class Tuned:
    predictor: Predictor
    best: dict[str, Trial]
    untuned: dict[str, Trial]
    trials: list[Trial]


def tune_predictor(train: DataFrame, inputs: list[str], id_col: str = "id", group_key: str = "type", seed: int = 42,
                   holdout_share: float = 0.15, kept_columns: list[str] | None = None,
                   settings: dict[str, list[dict]] | None = None) -> Tuned | None:
    """The best settings of each family, and a predictor with one fitted model of each; None with fewer than two training ids.

    Errors are those of fits on all rows outside the holdout, so a family's best settings are never worse there than its
    standard ones. The predictor's chosen model has the lowest holdout error.
    """
    settings = settings or SETTINGS
    train = train.where(F.col(id_col).isNotNull())
    held = split_ids(train, id_col, seed, holdout_share)
    if held is None:
        return None
    columns = dict.fromkeys([id_col, LABEL, group_key, *inputs])
    rows = train.select(*columns, held.alias("_holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    fit = rows.where("not _holdout")
    spec = learn_spec(fit, inputs)
    prepared = prepare(rows, spec, [id_col, LABEL, "_holdout"])
    features = feature_stages(spec).fit(prepared.where("not _holdout"))
    part = F.pmod(F.xxhash64(id_col, F.lit(seed + 1)), F.lit(10_000)) / 10_000
    vectors = features.transform(prepared).select(LABEL, "_holdout", "features", part.alias("_part")).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = vectors.where("_holdout")

    def run(model: str, chosen: dict, share: float) -> Trial:
        start = time.monotonic()
        fitted = make_estimator(model, seed, chosen).fit(vectors.where(~F.col("_holdout") & (F.col("_part") < share)))
        seconds = time.monotonic() - start
        return Trial(model, chosen, share, fitted, fitted.transform(holdout).agg(metrics.rmse(F.col(f"pred_{model}"), F.col(LABEL))).first()[0],
                     seconds)

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        def trials(of: dict[str, list[dict]], share: float) -> list[Trial]:
            return [f.result() for f in [pool.submit(run, m, s, share) for m, each in of.items() for s in each]]

        first = [] if vectors.where(~F.col("_holdout") & (F.col("_part") < FIRST_SHARE)).isEmpty() else trials(settings, FIRST_SHARE)
        left = settings if not first else {
            m: [each[0], *[t.settings for t in sorted((t for t in first if t.model == m), key=lambda t: t.rmse)[:-(-len(each) // 2)]
                           if t.settings != each[0]]] for m, each in settings.items()}
        last = trials(left, 1.0)
    best = {m: min((t for t in last if t.model == m), key=lambda t: t.rmse) for m in settings}
    untuned = {m: next(t for t in last if t.model == m) for m in settings}
    chosen = min(best, key=lambda m: (best[m].rmse, m))
    means = GroupMean.fit(rows.select(group_key, LABEL), group_key)
    vectors.unpersist()
    rows.unpersist()
    predictor = Predictor(list(inputs), spec, features, {m: t.fitted for m, t in best.items()}, means, {chosen: 1.0}, chosen, id_col,
                          kept_columns, {"rmse": {m: t.rmse for m, t in best.items()}})
    return Tuned(predictor, best, untuned, first + last)
