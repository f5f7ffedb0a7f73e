"""Text and many-valued columns as numbers: the mean label of their values and words.

No value or word is left out or merged with another. Training rows are encoded
by the labels of other rows only: ids are dealt into folds, and a row's own fold
does not count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage

FOLDS = 5
WEIGHT = 5.0
"""Rows of average label that every mean starts from, so rare values stay near the average."""


def _fold() -> Column:
    return F.pmod(F.xxhash64("id", F.lit(7)), F.lit(FOLDS)).cast("int")


def _levels(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per row and value (`<column>_value`) and per row and distinct word (`<column>_words`)."""
    def tagged(feature: str, levels: Column) -> Column:
        return F.transform(F.coalesce(levels, F.array().cast("array<string>")),
                           lambda x: F.struct(F.lit(feature).alias("feature"), x.alias("level")))

    cells = []
    for c in columns:
        words = F.array_distinct(F.regexp_extract_all(F.lower(f"`{c}`"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
        cells += [tagged(f"{c}_value", F.array(f"`{c}`")), tagged(f"{c}_words", words)]
    return rows.select(*keep, F.inline(F.flatten(F.array(*cells)))).where("level is not null")


@dataclass
class LabelMeans:
    """Label sums of every value and word, by fold, with the mean label of all training rows."""

    columns: list[str]
    sums: DataFrame
    overall: float

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str], label: str, folder: str) -> LabelMeans:
        """Learn from training rows (`id`, the columns and the label) and write the sums to `folder`."""
        levels = _levels(train.withColumn("_fold", _fold()), columns, [label, "_fold"])
        by_fold = [F.col("_fold") == k for k in range(FOLDS)]
        sums = levels.groupBy("feature", "level").agg(
            F.array(*[F.count_if(k) for k in by_fold]).alias("rows"),
            F.array(*[F.sum(F.when(k, F.col(label)).otherwise(0.0)) for k in by_fold]).alias("labels"))
        overall = train.agg(F.avg(label)).first()[0] or 0.0
        return cls(columns, storage.stage(sums, folder), overall)

    def features(self) -> list[str]:
        return [f"{c}_{kind}" for c in self.columns for kind in ("value", "words")]

    def encode(self, rows: DataFrame, training: bool, folder: str) -> DataFrame:
        """The rows with a mean label per column's value and words; null values get the overall mean."""
        rows = storage.stage(rows.withColumn("_row", F.monotonically_increasing_id()), folder)
        n, s = (F.aggregate(c, F.lit(0).cast(kind), lambda a, x: a + x) for c, kind in (("rows", "long"), ("labels", "double")))
        # Worked out once per value and fold, as a frequent word meets its means in most rows.
        folds = [(n - F.get("rows", F.lit(k)), s - F.get("labels", F.lit(k))) if training else (n, s) for k in range(FOLDS)]
        table = self.sums.select("feature", "level", F.array(*[(b + WEIGHT * self.overall) / (a + WEIGHT) for a, b in folds]).alias("means"))
        mean = F.coalesce(F.get("means", F.col("_fold")), F.lit(self.overall))
        levels = _levels(rows.withColumn("_fold", _fold()), self.columns, ["_row", "_fold"])
        means = (levels.join(table, ["feature", "level"], "left").select("_row", "feature", mean.alias("mean"))
                 .repartition("_row")  # moves one mean per word, not the sums of every feature
                 .groupBy("_row").agg(*[F.avg(F.when(F.col("feature") == f, F.col("mean"))).alias(f) for f in self.features()]))
        return rows.join(means, "_row", "left").drop("_row").fillna(self.overall, self.features())
