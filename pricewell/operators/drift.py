"""How far the values of one table's columns lie from another's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.quantiles import running_counts


def feature_drift(old: DataFrame, new: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """One row per feature: the share of nulls in each table and the distance of the other values.

    For numbers the distance is the largest difference between the two
    cumulative distributions, for categories half the summed difference of the
    shares: 0 for equal distributions, 1 if they have nothing in common. It is
    null if a table has no value, and a share is null if a table has no row.
    """
    features = numbers + categories

    def long(kind: str, columns: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("v")) for c in columns])
        return (old.select(F.inline(cells), F.lit(0).alias("is_new"))
                .union(new.select(F.inline(cells), F.lit(1).alias("is_new"))).where("v is not null")
                .groupBy("feature", "v").agg(F.count_if(F.col("is_new") == 0).alias("old"), F.sum("is_new").alias("new")))

    def shares(df: DataFrame, name: str) -> DataFrame:
        row = df.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in features])
        return row.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("feature"), F.col(c).alias(f"{name}_values"),
            F.try_divide(F.col("rows") - F.col(c), "rows").alias(f"{name}_null_share")) for c in features])))

    placed = running_counts(long("double", numbers), ["feature"], "v", ["old", "new"])
    up_to = [(F.col(f"{c}_before") + F.col(c)) / F.col(f"{c}_total") for c in ("old", "new")]
    gaps = placed.where("old_total > 0 and new_total > 0").groupBy("feature").agg(
        F.max(F.abs(up_to[0] - up_to[1])).alias("distance"))
    known = shares(old, "train").join(shares(new, "new"), "feature")
    apart = F.abs(F.col("old") / F.col("train_values") - F.col("new") / F.col("new_values"))
    mixes = (long("string", categories).join(F.broadcast(known), "feature").where("train_values > 0 and new_values > 0")
             .groupBy("feature").agg((F.sum(apart) / 2).alias("distance")))
    return known.join(gaps.union(mixes), "feature", "left").select(
        "feature", "train_null_share", "new_null_share", "distance")
