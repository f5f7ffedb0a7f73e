"""Permutation importance of raw input columns, computed as Spark jobs.

Rows are cleaned once. For each repeat they are put in one random order over all
tasks, by ranges, and every row takes the values of the row after it, the last
those of the first. That permutes each column's values over the whole table, however
large. All (column, repeat) copies are scored by one prediction pass and one grouped
aggregation, which also carries the unpermuted error of the same rows, so a column
the model ignores gets exactly zero.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewell import storage
from pricewell.models import stats
from pricewell.models.predictor import LABEL, Predictor
from pricewell.operators.joins import broadcast_if_small

IMPORTANCE_SCHEMA = ("feature string, importance double, stddev double, p_value double, n int, "
                     "ci_low double, ci_high double")


def permuted_copies(rows: DataFrame, groups: dict[str, list[str]], repeats: int, seed: int) -> DataFrame:
    """Rows copied once per (feature, repeat) with that feature's columns permuted together, tagged `_feature` and `_repeat`.

    `rows` must carry a unique `_row` key. The order of each repeat is sorted over
    all tasks. A range's last row takes its values from the first row of the next.
    """
    folder = storage.scratch_folder(rows.sparkSession, "permutation")
    columns = list(dict.fromkeys(c for of in groups.values() for c in of))
    cell = F.struct(F.lit(True).alias("_there"), *columns)
    ordered = (rows.withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
               .withColumn("_order", F.xxhash64("_row", F.lit(seed), "_repeat")).repartitionByRange("_repeat", "_order", "_row"))
    ordered = storage.stage(ordered.withColumn("_range", F.spark_partition_id()), f"{folder}/ordered")
    ranges = ordered.groupBy("_repeat", "_range").agg(F.min_by(cell, F.struct("_order", "_row")).alias("_first"))
    ring = Window.partitionBy("_repeat").orderBy("_range")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = ranges.select("_repeat", "_range",
                              F.coalesce(F.lead("_first").over(ring), F.first("_first").over(whole)).alias("_following"))
    inside = Window.partitionBy("_repeat", "_range").orderBy("_order", "_row")
    moved = ordered.withColumn("_next", F.lead(cell).over(inside)).join(broadcast_if_small(following), ["_repeat", "_range"])
    taken = moved.withColumn("_moved", F.coalesce("_next", "_following"))
    variants = [F.struct(F.lit(feature).alias("_feature"), *(
        (F.col("_moved")[c] if c in of else F.col(f"`{c}`")).alias(c) for c in rows.columns)) for feature, of in groups.items()]
    return taken.select("_repeat", F.inline(F.array(*variants)))


def permutation_importance(predictor: Predictor, test: DataFrame, columns: list[str], repeats: int = 5,
                           seed: int = 0, confidence: float = 0.99) -> DataFrame:
    """Mean rise in test RMSE when each raw input column is permuted, with t-test summaries."""
    spark = test.sparkSession
    folder = storage.scratch_folder(spark, "importance")
    rows = storage.stage(predictor.prepared(test, [LABEL]).withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")
    base = predictor.score(rows, keep=["_row"]).select("_row", F.col(f"pred_{predictor.chosen}").alias("_base"))
    rows = rows.join(base, "_row")
    key = predictor.group_mean.key
    groups = {c: predictor.spec.columns_of(c) + [key] * (c == key) for c in columns}
    copies = permuted_copies(rows, groups, repeats, seed)
    scored = (predictor.score(copies, keep=["_feature", "_repeat", "_base", LABEL])
              .withColumnRenamed(f"pred_{predictor.chosen}", "prediction"))
    per_repeat = scored.groupBy("_feature", "_repeat").agg(
        (F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)))
         - F.sqrt(F.avg(F.pow(F.col("_base") - F.col(LABEL), 2)))).alias("delta"))
    summary = per_repeat.groupBy("_feature").agg(
        F.avg("delta").alias("importance"), F.stddev_samp("delta").alias("stddev"),
        F.count(F.lit(1)).alias("n")).collect()
    rows = []
    for r in summary:
        p, lo, hi = stats.one_sided_mean_test(r.importance, r.stddev, int(r.n), confidence)
        rows.append((r._feature, r.importance, r.stddev, p, int(r.n), lo, hi))
    rows.sort(key=lambda t: (-(t[1] if t[1] is not None else -math.inf), t[0]))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
