"""Daily store-item sales: feed checks, aggregates, naive and seasonal forecasts.

Keys: (date, store, item). Resent rows repeat a key; they are collapsed
before any total, by aggregations that combine on the map side first, so a
key sent many times never lands whole in one task. Totals over few keys
(items, weekdays) are pre-aggregated the same way before their shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewell.functions import calendar
from pricewell.operators.joins import broadcast_if_small

KEY = ("date", "store", "item")


def collapse_copies(train: DataFrame) -> DataFrame:
    """One row per (date, store, item); copies agree, so any copy's sales is kept.

    A hash aggregation with map-side combine: copies of a key are collapsed
    inside each input partition before the shuffle, so even a key sent very
    many times never reaches one task whole.
    """
    return train.groupBy(*KEY).agg(F.max("sales").alias("sales"))


def validate(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-series completeness report, and the rows of dates whose copies disagree.

    Per (store, item, date): copies, any non-null sales and the number of
    different sales values (NULL counting as a value), pre-aggregated on the
    map side; then per series.
    """
    days = train.groupBy("store", "item", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max("sales").alias("any_sales"),
        F.count_distinct(F.struct("sales")).alias("values"))
    report = days.groupBy("store", "item").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("any_sales").isNull()).alias("null_sales"),
        F.count_if(F.col("values") > 1).alias("conflicting"))
    report = report.select(
        "store", "item", "first_date", "last_date", "rows", "days",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
        "null_sales", (F.col("rows") - F.col("days")).alias("repeated"), "conflicting")
    conflicts = days.where(F.col("values") > 1).select("store", "item", "date")
    conflicting_rows = train.join(conflicts, ["store", "item", "date"], "left_semi")
    return report, conflicting_rows


def daily_totals(train: DataFrame) -> DataFrame:
    one = collapse_copies(train)
    return one.groupBy("date", "store").agg(F.sum("sales").alias("sales"), F.count("sales").alias("items"))


def weekday_profile(train: DataFrame) -> DataFrame:
    one = collapse_copies(train).where(F.col("sales").isNotNull())
    agg = one.groupBy("item", calendar.iso_weekday(F.col("date")).alias("weekday")).agg(
        F.sum("sales").alias("_s"), F.count(F.lit(1)).alias("rows"))
    item = Window.partitionBy("item")
    item_mean = F.sum("_s").over(item) / F.sum("rows").over(item)
    return agg.select("item", "weekday", (F.col("_s") / F.col("rows")).alias("mean_sales"),
                      F.when(item_mean != 0, (F.col("_s") / F.col("rows")) / item_mean).alias("ratio"), "rows")


def monthly_sales(train: DataFrame) -> DataFrame:
    one = collapse_copies(train)
    return one.groupBy("store", "item", F.trunc("date", "month").alias("month")).agg(
        F.sum("sales").alias("sales"), F.count("sales").alias("days"))


def yearly_growth(train: DataFrame) -> DataFrame:
    one = collapse_copies(train).where(F.col("sales").isNotNull())
    agg = one.groupBy("item", F.year("date").alias("year")).agg(F.sum("sales").alias("sales"))
    prev = F.lag("sales").over(Window.partitionBy("item").orderBy("year"))
    prev_year = F.lag("year").over(Window.partitionBy("item").orderBy("year"))
    growth = F.when((prev_year == F.col("year") - 1) & (prev != 0), F.col("sales") / prev - 1)
    return agg.select("item", "year", "sales", growth.alias("growth"))


def sales_quantiles(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    one = collapse_copies(train).where(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return one.groupBy("item").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "item", "rows", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


# ---------------------------------------------------------------- forecasts

def _weekday_phase(d: Column) -> Column:
    return F.pmod(calendar.days_since_epoch(d), F.lit(7))


def seasonal_naive(history: DataFrame, targets: DataFrame, lag_days: int = 364) -> DataFrame:
    """Sales of the same series `lag_days` earlier, stepping back by weeks past missing values.

    An as-of join written as a union and a window: history rows and target
    rows share a partition per (store, item, weekday phase), ordered by date,
    and each target takes the last non-null sales at or before its date.
    Each partition holds about a seventh of one series.
    """
    hist = history.where(F.col("sales").isNotNull()).select(
        "store", "item", F.col("date").alias("_d"), F.col("sales").cast("double").alias("sales"),
        F.lit(None).cast("bigint").alias("id"), F.lit(0).alias("_t"))
    tgt = targets.select("store", "item", F.date_sub("date", lag_days).alias("_d"),
                         F.lit(None).cast("double").alias("sales"), "id", F.lit(1).alias("_t"))
    both = hist.unionByName(tgt).withColumn("_phase", _weekday_phase(F.col("_d")))
    w = (Window.partitionBy("store", "item", "_phase").orderBy("_d", "_t")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("forecast", F.last("sales", ignorenulls=True).over(w))
                .where(F.col("_t") == 1).select("id", F.col("forecast").alias("sales")))


def moving_average(history: DataFrame, targets: DataFrame, origin: date, days: int = 28) -> DataFrame:
    """Mean non-null sales of each series over the `days` days before `origin`, for every target row."""
    start = origin - timedelta(days=days)
    level = (history.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(origin)))
                    .groupBy("store", "item").agg(F.avg("sales").alias("level")))
    return (targets.join(level, ["store", "item"], "left")
                   .select("id", F.col("level").cast("double").alias("sales")))


def fit_seasonal_model(history: DataFrame, origin: date) -> dict[str, DataFrame]:
    """Multiplicative model: series level x yearly trend x item weekday and month factors.

    - level: mean sales of each series over the 364 days before `origin`;
    - trend: growth of total sales between the last two 364-day windows (a scalar);
    - weekday factor per item: mean on that weekday / the item's mean;
    - month factor per item: mean over calendar years with sales in every month of
      (mean in that month / mean in that year), so it averages to one over a year.
    All are grouped aggregations; the results are small tables keyed by series or item.
    """
    h = history.where(F.col("sales").isNotNull() & (F.col("date") < F.lit(origin)))
    last = origin - timedelta(days=364)
    prev = origin - timedelta(days=728)
    level = (h.where(F.col("date") >= F.lit(last)).groupBy("store", "item")
              .agg(F.avg("sales").alias("level")))
    trend = h.where(F.col("date") >= F.lit(prev)).agg(
        F.sum(F.when(F.col("date") >= F.lit(last), F.col("sales"))).alias("recent"),
        F.sum(F.when(F.col("date") < F.lit(last), F.col("sales"))).alias("before")).first()
    growth = (trend["recent"] / trend["before"]) if trend["recent"] and trend["before"] else 1.0
    wd = h.groupBy("item", calendar.iso_weekday(F.col("date")).alias("weekday")).agg(
        F.sum("sales").alias("_s"), F.count(F.lit(1)).alias("_n"))
    item = Window.partitionBy("item")
    weekday = wd.select("item", "weekday", ((F.col("_s") / F.col("_n"))
                        / (F.sum("_s").over(item) / F.sum("_n").over(item))).alias("weekday_factor"))
    ym = h.groupBy("item", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("sales").alias("_s"), F.count(F.lit(1)).alias("_n"))
    iy = Window.partitionBy("item", "year")
    complete = F.count(F.lit(1)).over(iy) == 12
    ratio = (F.col("_s") / F.col("_n")) / (F.sum("_s").over(iy) / F.sum("_n").over(iy))
    month = (ym.select("item", "month", ratio.alias("r"), complete.alias("ok")).where("ok")
               .groupBy("item", "month").agg(F.avg("r").alias("month_factor")))
    return {"level": level, "growth": float(growth), "weekday": weekday, "month": month}


def apply_seasonal_model(model: dict[str, DataFrame], targets: DataFrame, origin: date) -> DataFrame:
    """Forecast (id, sales) for target rows; factors missing for a target default to one.

    The per-item factor tables (items x 7 and items x 12 rows) are broadcast
    after a size check; a shuffle join on their few keys would cap parallelism
    and send a best-selling item's rows to one task.
    """
    mid = origin - timedelta(days=182)
    growth = F.lit(model["growth"])
    t = (targets.select("id", "store", "item", "date",
                        calendar.iso_weekday(F.col("date")).alias("weekday"), F.month("date").alias("month"))
                .join(model["level"], ["store", "item"], "left")
                .join(broadcast_if_small(model["weekday"]), ["item", "weekday"], "left")
                .join(broadcast_if_small(model["month"]), ["item", "month"], "left"))
    years = F.datediff(F.col("date"), F.lit(mid)) / F.lit(364.0)
    f = (F.coalesce(F.col("level"), F.lit(0.0)) * F.pow(growth, years)
         * F.coalesce(F.col("weekday_factor"), F.lit(1.0)) * F.coalesce(F.col("month_factor"), F.lit(1.0)))
    f = F.when(F.isnan(f) | f.isNull(), F.lit(0.0)).otherwise(F.greatest(f, F.lit(0.0)))
    return t.select("id", f.cast("double").alias("sales"))


def smape(forecast: Column, actual: Column) -> Column:
    """Per-row symmetric absolute percentage error term (0 when both are 0), times 100."""
    den = F.abs(forecast) + F.abs(actual)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(200.0) * F.abs(forecast - actual) / den)
