"""Store-item demand reports and forecasts over `store_item_train` / `store_item_test`.

Forecast settings: the test period starts the day after the training data
ends (FORECAST_ORIGIN) and lasts HORIZON days; the backtest holds out the last
HORIZON training days (BACKTEST_ORIGIN onwards).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.models import demand
from pricewell.operators import store_item as S
from pricewell.operators.joins import broadcast_if_small
from pricewell.operators.quantiles import exact_quantiles
from pricewell.sources import tables

FORECAST_ORIGIN = date(2022, 1, 1)
BACKTEST_ORIGIN = date(2021, 10, 3)
HORIZON = 90
TRIAL_STARTS = [date(2021, 1, 1), date(2021, 4, 1), date(2021, 7, 1), BACKTEST_ORIGIN]
MOVING_AVERAGE_DAYS = 28

_ONE = "(SELECT date, store, item, max(sales) AS sales FROM store_item_train GROUP BY ALL)"


def store_item_validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series completeness report; conflicting rows and a deduplicated table are written beside it."""
    train = tables.store_item_train(spark, data_dir)
    report, conflicts = S.validate(train)
    out = storage.run_folder(spark, "store_item_validate")
    storage.write_table(conflicts, f"{out}/conflicting_rows")
    storage.write_table(S.collapse_copies(train), f"{out}/deduplicated")
    return report


STORE_ITEM_VALIDATE_SQL = (
    "WITH d AS (SELECT store, item, date, count(*) AS n, max(sales) AS any_sales, "
    "count(DISTINCT coalesce(sales::VARCHAR, 'null')) AS vals FROM store_item_train GROUP BY ALL) "
    "SELECT store, item, min(date) AS first_date, max(date) AS last_date, sum(n)::BIGINT AS rows, "
    "count(*)::BIGINT AS days, (max(date) - min(date) + 1 - count(*))::BIGINT AS missing_days, "
    "count_if(any_sales IS NULL)::BIGINT AS null_sales, (sum(n) - count(*))::BIGINT AS repeated, "
    "count_if(vals > 1)::BIGINT AS conflicting FROM d GROUP BY ALL")


def store_item_daily_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_totals(tables.store_item_train(spark, data_dir))


STORE_ITEM_DAILY_TOTALS_SQL = (
    f"SELECT date, store, sum(sales)::BIGINT AS sales, count(sales)::BIGINT AS items FROM {_ONE} GROUP BY ALL")


def store_item_weekday_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_profile(tables.store_item_train(spark, data_dir))


STORE_ITEM_WEEKDAY_PROFILE_SQL = (
    f"WITH a AS (SELECT item, isodow(date)::INTEGER AS weekday, sum(sales) AS s, count(*) AS n FROM {_ONE} "
    "WHERE sales IS NOT NULL GROUP BY ALL) "
    "SELECT item, weekday, s / n AS mean_sales, CASE WHEN sum(s) OVER (PARTITION BY item) <> 0 THEN "
    "(s / n) / (sum(s) OVER (PARTITION BY item) / sum(n) OVER (PARTITION BY item)) END AS ratio, n::BIGINT AS rows FROM a")


def store_item_monthly_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_sales(tables.store_item_train(spark, data_dir))


STORE_ITEM_MONTHLY_SALES_SQL = (
    f"SELECT store, item, date_trunc('month', date)::DATE AS month, sum(sales)::BIGINT AS sales, "
    f"count(sales)::BIGINT AS days FROM {_ONE} GROUP BY ALL")


def store_item_yearly_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.yearly_growth(tables.store_item_train(spark, data_dir))


STORE_ITEM_YEARLY_GROWTH_SQL = (
    f"WITH a AS (SELECT item, year(date)::INTEGER AS year, sum(sales)::BIGINT AS sales FROM {_ONE} "
    "WHERE sales IS NOT NULL GROUP BY ALL) "
    "SELECT a.item, a.year, a.sales, CASE WHEN p.sales <> 0 THEN a.sales / p.sales - 1 END AS growth "
    "FROM a LEFT JOIN a p ON p.item = a.item AND p.year = a.year - 1")


def store_item_sales_quantiles_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_quantiles(tables.store_item_train(spark, data_dir))


def store_item_seasonal_naive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train = S.collapse_copies(tables.store_item_train(spark, data_dir))
    return S.seasonal_naive(train, tables.store_item_test(spark, data_dir))


STORE_ITEM_SEASONAL_NAIVE_SQL = (
    f"WITH h AS (SELECT * FROM {_ONE} WHERE sales IS NOT NULL), "
    "c AS (SELECT t.id, h.sales, row_number() OVER (PARTITION BY t.id ORDER BY h.date DESC) AS r "
    "FROM store_item_test t JOIN h ON h.store = t.store AND h.item = t.item AND h.date <= t.date - 364 "
    "AND (t.date - 364 - h.date) % 7 = 0) "
    "SELECT t.id, c.sales::DOUBLE AS sales FROM store_item_test t LEFT JOIN c ON c.id = t.id AND c.r = 1")


def store_item_moving_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train = S.collapse_copies(tables.store_item_train(spark, data_dir))
    return S.moving_average(train, tables.store_item_test(spark, data_dir), FORECAST_ORIGIN, MOVING_AVERAGE_DAYS)


STORE_ITEM_MOVING_AVERAGE_SQL = (
    f"WITH l AS (SELECT store, item, avg(sales) AS level FROM {_ONE} WHERE date BETWEEN DATE '2021-12-04' "
    "AND DATE '2021-12-31' GROUP BY ALL) "
    "SELECT t.id, l.level::DOUBLE AS sales FROM store_item_test t LEFT JOIN l USING (store, item)")


def store_item_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal multiplicative forecast of every test row; model tables and forecasts are written."""
    out = storage.run_folder(spark, "store_item_forecast")
    train = storage.stage(S.collapse_copies(tables.store_item_train(spark, data_dir)), f"{out}/deduplicated")
    model = S.fit_seasonal_model(train, FORECAST_ORIGIN)
    for name in ("level", "weekday", "month"):
        storage.write_table(model[name], f"{out}/model/{name}")
    spark.createDataFrame([(model["growth"],)], "growth double").write.parquet(f"{out}/model/growth")
    saved = {n: spark.read.parquet(f"{out}/model/{n}") for n in ("level", "weekday", "month")}
    saved["growth"] = model["growth"]
    forecast = S.apply_seasonal_model(saved, tables.store_item_test(spark, data_dir), FORECAST_ORIGIN)
    return storage.stage(forecast, f"{out}/forecast")


def _backtest_forecasts(spark: SparkSession, data_dir: str):
    out = storage.run_folder(spark, "store_item_backtest")
    one = storage.stage(S.collapse_copies(tables.store_item_train(spark, data_dir)), f"{out}/deduplicated")
    fit = one.where(F.col("date") < F.lit(BACKTEST_ORIGIN))
    hold = (one.where((F.col("date") >= F.lit(BACKTEST_ORIGIN)) & F.col("sales").isNotNull())
               .withColumn("id", F.monotonically_increasing_id()))
    hold = storage.stage(hold, f"{out}/holdout")
    methods = {
        "seasonal_naive": S.seasonal_naive(fit, hold),
        "moving_average_28": S.moving_average(fit, hold, BACKTEST_ORIGIN, MOVING_AVERAGE_DAYS),
        "seasonal_model": S.apply_seasonal_model(S.fit_seasonal_model(fit, BACKTEST_ORIGIN), hold, BACKTEST_ORIGIN),
    }
    return hold, methods


def store_item_forecast_backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMAPE of each method on the last HORIZON training days, fitted on the days before."""
    hold, methods = _backtest_forecasts(spark, data_dir)
    parts = []
    for name, fc in methods.items():
        scored = hold.select("id", "sales").join(fc.withColumnRenamed("sales", "f"), "id", "left")
        parts.append(scored.agg(F.lit(name).alias("method"), F.count(F.lit(1)).alias("rows"),
                                F.avg(S.smape(F.coalesce(F.col("f"), F.lit(0.0)), F.col("sales"))).alias("smape")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_item_backtest_by_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: backtest SMAPE of the seasonal model and of the seasonal-naive forecast, and their gap.

    Points stock planners at the items whose forecasts deserve the least trust.
    """
    hold, methods = _backtest_forecasts(spark, data_dir)
    model = methods["seasonal_model"].withColumnRenamed("sales", "f_model")
    naive = methods["seasonal_naive"].withColumnRenamed("sales", "f_naive")
    scored = hold.select("id", "item", "sales").join(model, "id", "left").join(naive, "id", "left")
    zero = F.lit(0.0)
    out = scored.groupBy("item").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(S.smape(F.coalesce(F.col("f_model"), zero), F.col("sales"))).alias("smape_model"),
        F.avg(S.smape(F.coalesce(F.col("f_naive"), zero), F.col("sales"))).alias("smape_naive"))
    return out.withColumn("improvement", F.col("smape_naive") - F.col("smape_model"))


def _horizon_week(origin: date) -> Column:
    return (F.floor(F.datediff("date", F.lit(origin)) / 7) + 1).cast("int").alias("horizon_week")


def store_item_forecast_intervals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every test row with an 80% interval.

    The interval adds the 0.1 and 0.9 quantiles of the seasonal model's backtest
    errors for the same item and week ahead, which are written beside the run's
    other tables. Bounds below 0 are raised to 0.
    """
    hold, methods = _backtest_forecasts(spark, data_dir)
    forecast = methods["seasonal_model"].withColumnRenamed("sales", "forecast")
    errors = hold.join(forecast, "id").select("item", _horizon_week(BACKTEST_ORIGIN),
                                              (F.col("sales") - F.col("forecast")).alias("error"))
    spread = exact_quantiles(errors, ["item", "horizon_week"], "error", [0.1, 0.9], names=["low", "high"])
    spread = storage.stage(spread, f"{storage.run_folder(spark, 'store_item_intervals')}/error_quantiles")
    days = tables.store_item_test(spark, data_dir).select("id", "item", _horizon_week(FORECAST_ORIGIN))
    bounds = [F.when(F.col(c).isNotNull(), F.greatest(F.col("sales") + F.col(c), F.lit(0.0))).alias(name)
              for c, name in (("low", "lower"), ("high", "upper"))]
    return (days.join(store_item_forecast_table(spark, data_dir), "id")
            .join(broadcast_if_small(spread), ["item", "horizon_week"], "left")
            .select("id", "horizon_week", "sales", *bounds))


def store_item_global_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMAPE of one model over all series, and of two simple methods, from four past starting days.

    Every method knows only the days before the start. The model fitted on all
    training days and its forecast of every test row are saved beside the trial forecasts.
    """
    out = storage.run_folder(spark, "store_item_global_model")
    one = storage.stage(S.collapse_copies(tables.store_item_train(spark, data_dir)), f"{out}/deduplicated")
    learned = {start: demand.training_starts(start, HORIZON) for start in [*TRIAL_STARTS, FORECAST_ORIGIN]}
    starts = sorted(set(learned).union(*learned.values()))
    rows = storage.stage(demand.demand_features(one, starts, HORIZON), f"{out}/features")
    models = {start: demand.fit_demand_model(rows.where(F.col("start").isin(past))) for start, past in learned.items()}

    test = tables.store_item_test(spark, data_dir).select("id", "store", "item", "date")
    known = rows.where(F.col("start") == F.lit(FORECAST_ORIGIN)).drop("start", "sales")
    wanted = demand.with_peers(test.join(known, ["store", "item", "date"], "left").withColumn("start", F.lit(FORECAST_ORIGIN)))
    if models[FORECAST_ORIGIN] is not None:
        models[FORECAST_ORIGIN].write().save(f"{out}/model")
    storage.write_table(demand.forecast_demand(models[FORECAST_ORIGIN], wanted).select("id", F.col("forecast").alias("sales")), f"{out}/forecast")

    trial = demand.with_peers(rows.where(F.col("start").isin(TRIAL_STARTS))).where("sales is not null")
    trial = storage.stage(reduce(DataFrame.unionByName, (
        demand.forecast_demand(models[start], trial.where(F.col("start") == F.lit(start))) for start in TRIAL_STARTS))
        .select("start", "store", "item", "date", "sales", "forecast", F.monotonically_increasing_id().alias("id")), f"{out}/trial")
    naive = S.seasonal_naive(one, trial)  # looks back a year, so never past a start
    average = reduce(DataFrame.unionByName, (
        S.moving_average(one, trial.where(F.col("start") == F.lit(start)), start, MOVING_AVERAGE_DAYS) for start in TRIAL_STARTS))
    methods = {"global_model": trial.select("id", F.col("forecast").alias("f")),
               "seasonal_naive": naive.withColumnRenamed("sales", "f"),
               f"moving_average_{MOVING_AVERAGE_DAYS}": average.withColumnRenamed("sales", "f")}
    scored = reduce(DataFrame.unionByName, (f.withColumn("method", F.lit(name)) for name, f in methods.items()))
    return (trial.select("id", "start", "sales").join(scored, "id").groupBy("start", "method")
            .agg(F.count("*").alias("rows"), F.avg(S.smape(F.coalesce("f", F.lit(0.0)), F.col("sales"))).alias("smape")))
