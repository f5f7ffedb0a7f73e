"""One demand model over all series: earlier sales and the calendar give the sales of the next days.

The model is linear in logarithms, so its factors multiply. It learns from past
starting days: what a series had sold by then is set against what it sold in the
days after. All series share its coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.operators.joins import broadcast_if_small

YEAR = 364
"""Days whose sales make up a series' level: a year of whole weeks."""
AROUND = 10
"""Days before and after the same day a year ago that show the season."""
STARTS = 4
"""Past starting days to learn from, one horizon apart: together their days after cover a year."""
SHIFT = 0.5
"""Added to sales before taking logarithms."""

EARLIER = ["level", "weekday_share", "season_share"]
SEASON = ["sin1", "cos1", "sin2", "cos2"]
SCHEMA = ("start date, store long, item long, date date, sales double, "
          "level double, weekday_share double, season_share double")


def training_starts(start: date, days: int) -> list[date]:
    """Past starting days whose days after end before `start`."""
    return [start - timedelta(days=days * k) for k in range(1, STARTS + 1)]


def _features(sales: np.ndarray, first: date, start: date, days: int) -> dict[str, np.ndarray]:
    """Features of the `days` days from `start`, from the daily sales (NaN: unknown) since `first` and before `start`."""
    at = (start - first).days
    past = sales[max(at - YEAR, 0):max(at, 0)]
    known = ~np.isnan(past)
    if not known.any():
        return {c: np.full(days, np.nan) for c in EARLIER}
    mean = past[known].mean()

    def share(values: np.ndarray) -> float:
        values = values[~np.isnan(values)]
        return math.log((values.mean() + SHIFT) / (mean + SHIFT)) if len(values) else 0.0

    weekday = [share(past[(k - max(at - YEAR, 0)) % 7::7]) for k in range(at, at + 7)]
    a_year_ago = range(at - YEAR, at - YEAR + days)
    return {"level": np.full(days, math.log(mean + SHIFT)),
            "weekday_share": np.array([weekday[k % 7] for k in range(days)]),
            "season_share": np.array([share(sales[max(k - AROUND, 0):max(min(k + AROUND + 1, at), 0)]) for k in a_year_ago])}


def demand_features(history: DataFrame, starts: list[date], days: int) -> DataFrame:
    """A row for each series, starting day and day of its horizon, with the sales if known.

    `history` has one row per (date, store, item). `level` is the logarithm of a
    series' mean sales in the year before the start; the shares compare the
    weekday and the season with it. They are null for a series without sales in
    that year. A task handles whole series, whose length is their number of days.
    """
    series = history.groupBy("store", "item").agg(
        F.min("date").alias("first"), F.collect_list(F.struct("date", "sales")).alias("daily"))
    series = series.select("store", "item", "first", F.transform(
        F.array_sort("daily"), lambda d: F.struct(F.datediff(d["date"], F.col("first")).alias("at"), d["sales"].cast("double").alias("sales")))
        .alias("daily")).selectExpr("store", "item", "first", "daily.at as at", "daily.sales as sales")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for store, item, first, at, sold in b.itertuples(index=False):
                sales = np.full(int(at[-1]) + 1, np.nan)
                sales[at] = sold
                for start in starts:
                    when = (start - first).days + np.arange(days)
                    there = (when >= 0) & (when < len(sales))
                    actual = np.where(there, sales[np.where(there, when, 0)], np.nan)
                    yield pd.DataFrame({"start": start, "store": store, "item": item,
                                        "date": [start + timedelta(days=k) for k in range(days)], "sales": actual,
                                        **_features(sales, first, start, days)})

    rows = series.mapInPandas(run, SCHEMA)
    return rows.select("start", "store", "item", "date", *(F.nanvl(c, F.lit(None)).alias(c) for c in ["sales", *EARLIER]))


def with_peers(rows: DataFrame) -> DataFrame:
    """Missing features taken from the same item in other stores, else from all series, on the same day."""
    for keys in (["start", "date", "item"], ["start", "date"]):
        peers = rows.groupBy(*keys).agg(*(F.avg(c).alias(f"peer_{c}") for c in EARLIER))
        rows = rows.join(broadcast_if_small(peers), keys, "left").withColumns(
            {c: F.coalesce(c, f"peer_{c}") for c in EARLIER}).drop(*(f"peer_{c}" for c in EARLIER))
    return rows


def _with_season(rows: DataFrame) -> DataFrame:
    turn = F.dayofyear("date") * (2 * math.pi / 365.25)
    return rows.withColumns({f"{name}{k}": fn(turn * k) for k in (1, 2) for name, fn in (("sin", F.sin), ("cos", F.cos))})


def fit_demand_model(rows: DataFrame) -> PipelineModel | None:
    """The model of all given feature rows with known sales; None without any, when only the features speak."""
    rows = _with_season(rows.dropna(subset=["sales", *EARLIER])).withColumn("label", F.log(F.col("sales") + SHIFT))
    if rows.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=EARLIER + SEASON, outputCol="features"), LinearRegression(regParam=1e-6, solver="normal")]
    return Pipeline(stages=stages).fit(rows)


def forecast_demand(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """The feature rows with `forecast`, a finite number of 0 or more; 0 if no series has earlier sales."""
    def sales(log: Column) -> Column:
        return F.greatest(F.exp(log) - SHIFT, F.lit(0.0))

    known = _with_season(rows).withColumn("known", F.col("level").isNotNull()).fillna(0.0, EARLIER)
    if model is None:
        done = known.withColumn("forecast", sales(F.col("level") + F.col("weekday_share") + F.col("season_share")))
    else:
        done = model.transform(known).withColumn("forecast", sales(F.col("prediction"))).drop("prediction", "features")
    return done.withColumn("forecast", F.when(F.col("known"), F.col("forecast")).otherwise(0.0)).drop("known", *SEASON)
