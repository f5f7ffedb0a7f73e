"""Edge cases of the cleaning rules on small made-up rows, and format-then-parse properties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewell import config
from pricewell.functions import text
from pricewell.models import stats
from pricewell.operators import listings, profile


def _one(spark, values, rule, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_money(spark):
    got = _one(spark, ["$1,250,000", "-$500", "$100-$200", "--", " ", "", None, "$1.2M", "12d", "$456,000 - $478,800"],
               text.money)
    assert got == [1250000.0, 500.0, 100200.0, None, None, None, None, None, None, None]


def test_area(spark):
    got = _one(spark, ["1,500 sqft", "0.25 Acres", "900", None, "1 Acre", "2 acres", "", "5 sqft"], text.area_sqft)
    assert got == [1500.0, 10890.0, 900.0, None, None, None, None, 5.0]


def test_sale_date(spark):
    import datetime as dt
    got = _one(spark, ["02/15/21", "02/30/21", "junk", "2021-02-15", " 03/01/21 ", "unknown", None, "2/5/21"],
               text.sale_date)
    assert got == [dt.date(2021, 2, 15), None, None, dt.date(2021, 2, 15), dt.date(2021, 3, 1), None, None, None]


def test_whole_number(spark):
    assert _one(spark, ["1966", " 3 ", "No Data", "3.5", "Walk-in Closet(s)", None], text.whole_number) == \
        [1966, 3, None, None, None, None]


def test_lot_outlier_keeps_missing(spark):
    vals = [9.99, 10.0, 10000.0, 10000.01, None, float("nan")]
    assert _one(spark, vals, listings.lot_outlier, "double") == [True, False, False, True, False, False]


def test_label_ranges(spark):
    df = spark.createDataFrame([(p,) for p in ["0", "$9,999", "$10,000", "$100,000,000", None]], "sold_price string")
    base = [r.price for r in listings.with_price_label(df, 1.0).collect()]
    enr = [r.price for r in listings.with_price_label(df, 0.0).collect()]
    assert base == [9999.0, 10000.0] and enr == [10000.0, 100000000.0]


def test_sparse_rule_is_strict(spark):
    # 10 made-up rows: 3 nulls (kept), 4 nulls (dropped), 10 blanks (kept).
    rows = [(("x" if i >= 3 else None), ("y" if i >= 4 else None), " ") for i in range(10)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert profile.kept_columns(df) == ["a", "c"]


def test_describe(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    r = profile.describe_text(df).collect()[0]
    assert (r["count"], r["distinct"], r.top, r.freq) == (3, 2, "a", 2)
    n = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    q = profile.describe_numeric(n).collect()[0]
    assert (q.q1, q.median, q.q3) == (1.75, 2.5, 3.25) and round(q.std, 6) == 1.290994


def test_t_distribution():
    assert abs(stats.t_cdf(0.0, 4) - 0.5) < 1e-12
    assert abs(stats.t_ppf(0.995, 4) - 4.604094) < 1e-5
    assert abs(stats.t_cdf(2.776445, 4) - 0.975) < 1e-6


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10**12))
def test_money_round_trip(spark, n):
    formatted = "${:,}".format(n)
    assert _one(spark, [formatted], text.money) == [float(n)]


def test_describe_ties_break_by_code_point(spark):
    # Made-up values: "é" (U+00E9) sorts after "z" and "Z" before both, in code-point order.
    df = spark.createDataFrame([("é",), ("z",), ("Z",), ("é",), ("z",), ("Z",)], "v string")
    r = profile.describe_text(df).collect()[0]
    assert (r["count"], r["distinct"], r.top, r.freq) == (6, 3, "Z", 2)


def test_most_frequent_text_breaks_ties_by_the_whole_value(spark):
    same = "the same first words of a long text, "
    values = [same + "b", same + "a", "zz", same + "b", same + "a", "zz", same + "c", "zzz", None, "Zz"]
    df = spark.createDataFrame([(v, str(i), None) for i, v in enumerate(values)], "t string, every_one_differs string, empty string")
    got = {r.column_name: tuple(r)[1:] for r in profile.describe_text(df).collect()}
    assert got == {"t": (9, 6, same + "a", 2), "every_one_differs": (10, 10, "0", 1), "empty": (0, 0, None, None)}


def test_text_summary_tasks_hold_one_column(spark, monkeypatch):
    # Made-up rows in one task: what its largest count of values holds must not grow with the number of columns.
    staged = []
    stage = profile.storage.stage
    monkeypatch.setattr(profile.storage, "stage", lambda df, path: staged.append(df) or stage(df, path))
    df = spark.range(0, 100, 1, 1).selectExpr("cast(id as string) as a", "cast(id as string) as b", "cast(id as string) as c")
    assert [r["distinct"] for r in profile.describe_text(df).collect()] == [100, 100, 100]
    plan = staged[0]._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "SortAggregate" not in plan and "Generate" not in plan


def test_job_reads_each_text_column_once(spark):
    # Made-up listings: the second has a lot outside the allowed sizes, the third no readable date.
    df = spark.createDataFrame([(1, "$300,000", "5,000 sqft", "02/20/21"), (2, "$300,000", "9 Acres", "02/20/21"),
                                (3, "$300,000", None, "unknown")], "id long, sold_price string, lot_size string, sold_on string")
    rows = listings.job_rows(df, config.ENRICHED)
    assert [(r.id, r.split) for r in rows.collect()] == [(1, "test")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as double)") == 2 and plan.count("as date)") == 1
