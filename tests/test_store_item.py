"""Store-item reports against DuckDB SQL; forecast and quantile properties."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricewell.models import demand
from pricewell.plans import store_item_reports as SI

from table_comparison import assert_same_rows, duck

CASES = [
    (SI.store_item_validate_table, SI.STORE_ITEM_VALIDATE_SQL),
    (SI.store_item_daily_totals_table, SI.STORE_ITEM_DAILY_TOTALS_SQL),
    (SI.store_item_weekday_profile_table, SI.STORE_ITEM_WEEKDAY_PROFILE_SQL),
    (SI.store_item_monthly_sales_table, SI.STORE_ITEM_MONTHLY_SALES_SQL),
    (SI.store_item_yearly_growth_table, SI.STORE_ITEM_YEARLY_GROWTH_SQL),
    (SI.store_item_seasonal_naive_table, SI.STORE_ITEM_SEASONAL_NAIVE_SQL),
    (SI.store_item_moving_average_table, SI.STORE_ITEM_MOVING_AVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_quantiles_within_rank_error(spark, data_dir):
    con = duck(data_dir)
    got = {r.item: r for r in SI.store_item_sales_quantiles_approx_table(spark, data_dir).collect()}
    vals = con.execute("SELECT item, list(sales ORDER BY sales) FROM (SELECT date, store, item, max(sales) AS sales "
                       "FROM store_item_train GROUP BY ALL) WHERE sales IS NOT NULL GROUP BY item").fetchall()
    for item, xs in vals:
        n = len(xs)
        assert got[item].rows == n
        for p, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_forecast_beats_naive_methods(spark, data_dir):
    rows = {r.method: r for r in SI.store_item_forecast_backtest_table(spark, data_dir).collect()}
    assert rows["seasonal_model"].smape < rows["seasonal_naive"].smape
    assert rows["seasonal_model"].smape < rows["moving_average_28"].smape
    fc = SI.store_item_forecast_table(spark, data_dir)
    con = duck(data_dir)
    n_test = con.execute("SELECT count(*) FROM store_item_test").fetchone()[0]
    got = fc.collect()
    assert len(got) == n_test and len({r.id for r in got}) == n_test
    assert all(r.sales is not None and r.sales >= 0 for r in got)


def test_backtest_by_item_adds_up(spark, data_dir):
    total = {r.method: r for r in SI.store_item_forecast_backtest_table(spark, data_dir).collect()}
    items = SI.store_item_backtest_by_item_table(spark, data_dir).collect()
    n = sum(r.rows for r in items)
    assert n == total["seasonal_model"].rows
    model = sum(r.rows * r.smape_model for r in items) / n
    naive = sum(r.rows * r.smape_naive for r in items) / n
    assert model == pytest.approx(total["seasonal_model"].smape, rel=1e-9)
    assert naive == pytest.approx(total["seasonal_naive"].smape, rel=1e-9)


def test_global_model_has_the_lowest_error(spark):
    got = {(str(r.start), r.method): r for r in
           SI.store_item_global_model_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()}
    backtest = {r.method: r for r in SI.store_item_forecast_backtest_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()}
    assert len(got) == 12
    for start in {s for s, _ in got}:
        model = got[start, "global_model"]
        for simple in ("seasonal_naive", "moving_average_28"):
            assert model.rows == got[start, simple].rows and model.smape < got[start, simple].smape
    for simple in ("seasonal_naive", "moving_average_28"):
        last = got["2021-10-03", simple]
        assert (last.rows, last.smape) == (backtest[simple].rows, pytest.approx(backtest[simple].smape))


def test_demand_features_see_no_later_days_and_cover_new_series(spark):
    start = date(2021, 6, 1)
    days = [(start + timedelta(days=k), 1, item, 10 * item + k % 7) for k in range(-400, 30) for item in (1, 2)]
    later = [(d, s, i, n + 1000 * (d >= start)) for d, s, i, n in days]
    new = [(start + timedelta(days=k), 2, 1, 5) for k in range(5)]
    schema = "date date, store long, item long, sales long"
    one, other = (demand.demand_features(spark.createDataFrame(rows + new, schema), [start], 14) for rows in (days, later))
    key = [F.col(c) for c in ("store", "item", "date", *demand.EARLIER)]
    rows = one.select(*key).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, other.select(*key).collect()), key=repr)
    assert all((r.level is None) == (r.store == 2) for r in rows)
    filled = demand.forecast_demand(None, demand.with_peers(one)).collect()
    near = {(r.store, r.item, r.date): r.forecast for r in filled}
    assert all(near[2, 1, d] == pytest.approx(near[1, 1, d]) for (s, i, d) in near if s == 2)
    assert all(r.forecast == pytest.approx(r.sales, abs=1.5) for r in filled if r.store == 1)


def test_global_model_without_rows(spark):
    empty = spark.createDataFrame([], "date date, store long, item long, sales long")
    rows = demand.demand_features(empty, [date(2021, 6, 1)], 14)
    assert demand.fit_demand_model(rows) is None and demand.forecast_demand(None, demand.with_peers(rows)).count() == 0
