"""Exact ranks and quantiles of groups of any size, without gathering a group in one task.

Equal values of a group are counted into one row, combined before the shuffle.
The counted values are sorted over all tasks by ranges of (group, value), so a
large group spreads over many tasks. The totals of the ranges, a few rows per
group, say how many values lie before each range; a running sum inside a range
gives the rest. A quantile is then the value whose ranks include the wanted one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewell import storage
from pricewell.operators.joins import join_null_safe


def running_counts(counted: DataFrame, keys: list[str], value: str, counts: list[str]) -> DataFrame:
    """Add `<c>_before`, the group's sum over smaller values, and `<c>_total` for each column of `counts`.

    `counted` has one row per group and value. Keys may be null; the value may not.
    """
    folder = storage.scratch_folder(counted.sparkSession, "running_counts")
    ordered = storage.stage(counted.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()),
                            f"{folder}/ordered")
    group = Window.partitionBy(*keys)
    ranges = (ordered.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in counts])
              .select(*keys, "_range",
                      *[(F.sum(f"_{c}").over(group.orderBy("_range")) - F.col(f"_{c}")).alias(f"_{c}_ahead")
                        for c in counts],
                      *[F.sum(f"_{c}").over(group).alias(f"{c}_total") for c in counts]))
    inside = Window.partitionBy(*keys, "_range").orderBy(value)
    placed = join_null_safe(ordered, ranges, [*keys, "_range"])
    before = {f"{c}_before": F.col(f"_{c}_ahead") + F.sum(c).over(inside) - F.col(c) for c in counts}
    return placed.withColumns(before).drop("_range", *[f"_{c}_ahead" for c in counts])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, ps: list[float], discrete: bool = False,
                    names: list[str] | None = None, value_aggs: dict | None = None) -> DataFrame:
    """One row per group: keys, `n` (non-null values), `value_aggs` and one column per quantile.

    `value_aggs` maps output names to functions of the value column (for
    example `F.avg`).

    `discrete=False`: linear interpolation between the order statistics at
    position p(n-1) (pandas' and Spark `percentile`'s rule). `discrete=True`:
    the smallest value whose cumulative share reaches p (the lower middle
    value for the median of an even count).
    """
    names = names or [f"q{i}" for i in range(len(ps))]
    folder = storage.scratch_folder(df.sparkSession, "quantiles")
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    if value_aggs:  # read twice then
        rows = storage.stage(rows, f"{folder}/values")
    ranked = running_counts(rows.groupBy(*keys, "_v").agg(F.count("*").alias("_n")), keys, "_v", ["_n"])
    n = F.col("_n_total")

    def at(rank: Column) -> Column:
        return F.when((F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n")), F.col("_v"))

    picks, out = [], []
    for i, (p, name) in enumerate(zip(ps, names, strict=True)):
        position = F.greatest(F.ceil(F.lit(p) * n) - 1, F.lit(0)) if discrete else F.lit(p) * (n - 1)
        low, high, share = F.col(f"_low{i}"), F.col(f"_high{i}"), F.col(f"_share{i}")
        picks += [F.max(at(F.floor(position))).alias(f"_low{i}"), F.max(at(F.ceil(position))).alias(f"_high{i}"),
                  F.max(position - F.floor(position)).alias(f"_share{i}")]
        out.append((low + share * (high - low)).alias(name))
    result = ranked.groupBy(*keys).agg(F.max(n).alias("n"), *picks).select(*keys, "n", *out)
    if value_aggs:
        stats = rows.groupBy(*keys).agg(*[fn(F.col("_v")).alias(name) for name, fn in value_aggs.items()])
        result = join_null_safe(result, stats, keys)
    return result.select(*keys, "n", *(value_aggs or {}), *names)
