"""What each raw feature adds to a prediction: its average effect over all orders of filling features in.

A listing is scored once for every subset of the features it has (a missing one
changes nothing), and each feature's share is a weighted sum of those scores. Subsets
are made from typed columns, so text is parsed once a listing, and the scores of a
listing are summed in the task that made them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.models.predictor import Predictor


def _has(mask: Column, i: int) -> Column:
    return F.shiftright(mask, i).bitwiseAND(F.lit(1)) == 1


def contributions(predictor: Predictor, raw: DataFrame, features: list[str]) -> DataFrame:
    """One row per raw row and feature: id, feature, contribution, and base_label, the prediction without any of them.

    A row's contributions and its base_label add up to its prediction. Repeated rows
    are explained each for itself; a null or unused feature contributes 0. Work doubles
    with every feature, so this is meant for a dozen at most.
    """
    spark, key = raw.sparkSession, predictor.group_mean.key
    typed = {f: predictor.spec.columns_of(f) + [key] * (f == key) for f in features}
    columns = [c for of in typed.values() for c in of]
    prepared = predictor.prepared(raw, [])
    missing = predictor.prepared(spark.range(1).select(F.lit(None).cast("long").alias(predictor.id_col)), []).first()
    blank = {c: F.lit(missing[c]).cast(prepared.schema[c].dataType) for c in columns}
    known = F.lit(0)
    for i, of in enumerate(typed.values()):
        differs = F.lit(False)
        for c in of:
            differs = differs | ~F.col(c).eqNullSafe(blank[c])
        known = known + F.when(differs, F.lit(1 << i)).otherwise(F.lit(0))
    rows = prepared.withColumns({"_row": F.monotonically_increasing_id(), "_known": known})
    rows = storage.stage(rows, f"{storage.scratch_folder(spark, 'contributions')}/rows")
    subsets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(features)) - 1)),
                       lambda m: m.bitwiseAND(F.col("_known")) == m)
    variants = rows.withColumn("_filled", F.explode(subsets))
    variants = variants.withColumns({c: F.when(_has(F.col("_filled"), i), F.col(c)).otherwise(blank[c])
                                     for i, of in enumerate(typed.values()) for c in of})
    scored = predictor.score(variants, keep=["_row", "_known", "_filled"])
    value, size, n = F.col(f"pred_{predictor.chosen}"), F.bit_count("_filled"), F.bit_count("_known")
    # Share of the orders in which exactly these features come before, or up to and with, the one in question.
    with_it = F.factorial(size - 1) * F.factorial(n - size) / F.factorial(n)
    without = F.factorial(size) * F.factorial(n - size - 1) / F.factorial(n)
    shares = [F.sum(F.when(_has(F.col("_known"), i), F.when(_has(F.col("_filled"), i), with_it * value)
                           .otherwise(-without * value)).otherwise(0.0)).alias(f"_share{i}") for i in range(len(features))]
    summed = scored.groupBy("_row", predictor.id_col).agg(F.max(F.when(F.col("_filled") == 0, value)).alias("base_label"), *shares)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"_share{i}").alias("contribution")) for i, f in enumerate(features)]
    return summed.select(predictor.id_col, F.inline(F.array(*entries)), "base_label")
