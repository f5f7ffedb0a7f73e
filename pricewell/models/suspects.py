"""Recorded prices that cannot fit the home, found by models that never saw the home's own rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.functions import text
from pricewell.models.features import FeatureSpec, feature_stages, learn_spec, prepare
from pricewell.models.predictor import LABEL
from pricewell.operators import listings

FOLDS = 2
FACTOR = 10.0
"""A price this many times the expected one, or this part of it, is suspect."""


def _apart() -> Column:
    return F.abs(F.col(LABEL) - F.col("expected")) >= F.log10(F.lit(FACTOR))


def _estimates(own: DataFrame, others: DataFrame, inputs: list[str]) -> DataFrame:
    """`own` with `expected`, the label that a forest grown on `others` gives; null if that is empty."""
    # A column without any value among these rows teaches nothing and has no median.
    filled = others.agg(F.count("*").alias("_rows"), *[F.count(f"`{c}`").alias(c) for c in others.columns]).first()
    if not filled["_rows"]:
        return own.withColumn("expected", F.lit(None).cast("double"))
    spec = learn_spec(others, inputs)
    spec = FeatureSpec({c: k for c, k in spec.kinds.items() if all(filled[t] for t in spec.columns_of(c))})
    stages = feature_stages(spec).fit(others)
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, predictionCol="expected", numTrees=20, maxDepth=8,
                                   subsamplingRate=0.8, seed=42).fit(stages.transform(others).select("features", LABEL))
    return forest.transform(stages.transform(own)).select(*own.columns, "expected")


def _expected(rows: DataFrame, fit_on: DataFrame, inputs: list[str], folder: str) -> DataFrame:
    """The rows with the labels expected by a model of the other folds' `fit_on` rows; folds are fitted side by side."""
    def one(fold: int) -> DataFrame:
        return _estimates(rows.where(F.col("_fold") == fold), fit_on.where(F.col("_fold") != fold), inputs)

    with ThreadPoolExecutor(FOLDS) as pool:
        parts = list(pool.map(one, range(FOLDS)))
    return storage.stage(reduce(DataFrame.unionByName, parts), folder)


def suspect_prices(raw: DataFrame, inputs: list[str]) -> DataFrame:
    """Rows whose sale price is ten times the expected one or more, or a tenth or less: id, sold_price, expected_price, ratio.

    Expected prices are learned from `inputs` of rows with other ids. Models are
    fitted twice, the second time without the prices that the first found suspect, so
    wrong prices do not spoil the estimates. Repeated rows count once. A table with a
    single id has nothing to compare with and no suspects.
    """
    folder = storage.scratch_folder(raw.sparkSession, "suspect_prices")
    priced = (listings.distinct_rows(raw, ["id", "sold_price", *inputs]).withColumn("price", text.money("sold_price"))
              .where("price > 0").withColumns({LABEL: F.log10("price"), "_fold": F.pmod(F.xxhash64("id"), F.lit(FOLDS))}))
    rows = storage.stage(prepare(priced, learn_spec(priced, inputs), ["id", "price", LABEL, "_fold"]), f"{folder}/rows")
    first = _expected(rows, rows, inputs, f"{folder}/first")
    final = _expected(rows, first.where(~_apart()).drop("expected"), inputs, f"{folder}/final")
    expected = F.pow(F.lit(10.0), F.col("expected"))
    return final.where(_apart()).select("id", F.col("price").alias("sold_price"), expected.alias("expected_price"),
                                        (F.col("price") / expected).alias("ratio"))
