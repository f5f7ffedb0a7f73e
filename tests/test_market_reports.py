"""Market reports against DuckDB SQL, and the exact ranks and cleaning rules they rest on."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from pricewell.functions import text
from pricewell.operators.comparables import comparable_sales
from pricewell.operators.price_history import price_cuts
from pricewell.operators.quantiles import exact_quantiles
from pricewell.plans import market_reports as M
from pricewell.plans import store_item_reports as SI
from pricewell.sources import tables

from table_comparison import assert_same_rows, duck

CASES = [
    (M.region_type_price_trend_table, M.REGION_TYPE_PRICE_TREND_SQL),
    (M.listing_price_cuts_table, M.LISTING_PRICE_CUTS_SQL),
    (M.price_cut_outcomes_table, M.PRICE_CUT_OUTCOMES_SQL),
    (M.weekly_market_inventory_table, M.WEEKLY_MARKET_INVENTORY_SQL),
    (M.comparable_sales_table, M.COMPARABLE_SALES_SQL),
    (M.description_word_prices_table, M.DESCRIPTION_WORD_PRICES_SQL),
    (M.new_listing_drift_table, M.NEW_LISTING_DRIFT_SQL),
    (M.clean_by_rule_table, M.CLEAN_BY_RULE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("discrete", [False, True])
def test_quantiles_of_a_group_over_many_ranges(spark, discrete):
    random = np.random.default_rng(1)
    groups = {"hot": random.integers(0, 5000, 20_000) / 4, "ties": np.full(3000, 7.0), None: np.array([1.0, 2.0]),
              "one": np.array([-0.5])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("hot", None), ("hot", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    ps = [0.0, 0.1, 0.5, 0.75, 1.0]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", ps, discrete).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        want = np.quantile(vs, ps, method="inverted_cdf" if discrete else "linear")
        assert got[k].n == len(vs)
        assert np.allclose([got[k][f"q{i}"] for i in range(len(ps))], want)


def test_price_cuts_of_small_histories(spark):
    day = [date(2021, 1, d) for d in range(1, 6)]
    rows = [(1, day[0], "$300,000"), (1, day[2], "$200,000"), (1, day[2], "$200,000"), (1, day[4], "$250,000"),
            (2, day[0], "$100"), (2, day[1], "$50"), (2, day[2], "$100"),  # back at its first price
            (3, day[0], "--"), (3, day[1], "$0"), (3, day[2], "$90"), (4, day[0], None)]
    got = price_cuts(spark.createDataFrame(rows, "id long, date date, listed_price string")).collect()
    assert [tuple(r) for r in got] == [(1, day[0], 300000.0, day[4], 250000.0, 1, pytest.approx(1 / 6))]


def test_comparables_prefer_later_then_smaller_id(spark):
    columns = "id long, region string, type string, total_interior_livable_area string, sold_on string, sold_price string"
    sold = [(i, "A", "Condo", f"{a} sqft", d, "$500,000") for i, a, d in
            [(1, 1000, "01/01/21"), (2, 1000, "01/02/21"), (3, 1000, "01/02/21"), (4, 1200, "01/01/21"),
             (5, 800, "01/03/21"), (6, 5000, "01/01/21"), (7, 1100, "unknown")]]
    sold += [sold[0], (8, None, "Condo", "1000 sqft", "01/01/21", "$500,000")]
    new = [(90, "A", "Condo", "1000 sqft"), (91, "A", None, "1000 sqft"), (92, "B", "Condo", "1000 sqft"),
           (93, "A", "Condo", "9,000 sqft")]
    new = spark.createDataFrame(new, "id long, region string, type string, total_interior_livable_area string")
    got = comparable_sales(new, spark.createDataFrame(sold, columns)).orderBy("id", "rank").collect()
    assert [(r.id, r.comparable_id) for r in got] == [
        (90, 2), (90, 3), (90, 1), (90, 5), (90, 4), (93, 6), (93, 4), (93, 2), (93, 3), (93, 1)]


def test_unit_table_and_pivot_year(spark):
    rows = [("1 Acre", "01/31/69"), ("2.5acres", "01/31/68"), ("1,850 SQFT", "2021-02-03"), ("40", "02/30/21"),
            ("3 m2", "x"), ("1.5.2", None), (None, "")]
    df = spark.createDataFrame(rows, "area string, day string")
    units = M.AREA_UNITS | {"m2": 10.75}
    got = df.select(text.area_by_units("area", units), text.sale_date("day", 1969)).collect()
    assert [r[0] for r in got] == [43560.0, 108900.0, 1850.0, 40.0, 32.25, None, None]
    assert [r[1] for r in got] == [date(1969, 1, 31), date(2068, 1, 31), date(2021, 2, 3), None, None, None, None]


def test_forecast_intervals(spark, data_dir):
    got = SI.store_item_forecast_intervals_table(spark, data_dir).collect()
    assert len(got) == tables.store_item_test(spark, data_dir).count()
    assert {r.horizon_week for r in got} <= set(range(1, 14))
    known = [r for r in got if r.lower is not None]
    assert known and all(0 <= r.lower <= r.upper for r in known)
