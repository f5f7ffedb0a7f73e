"""Error metrics as aggregate expressions over prediction and label columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse(pred: Column, label: Column) -> Column:
    """Root mean squared difference (the labels are already log10 prices: no further logarithm)."""
    return F.sqrt(F.avg(F.pow(pred - label, 2)))


def rmsle_report(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """rows, missing (rows without a prediction or label) and rmse, NULL when any is missing or no rows."""
    p, y = F.col(pred), F.col(label)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(p.isNull() | y.isNull()).alias("missing"),
                 rmse(p, y).alias("_rmse"))
    ok = (F.col("rows") > 0) & (F.col("missing") == 0)
    return out.select("rows", "missing", F.when(ok, F.col("_rmse")).alias("rmse"))
