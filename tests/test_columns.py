"""Generic column operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewell.functions import metrics
from pricewell.operators import columns as C


def test_select_and_drop_check_names(spark):
    # Column names with spaces, as scraped exports have them.
    df = spark.createDataFrame([(1, "a", 2.0)], "`Sold Price` long, `Type` string, x double")
    assert C.select_columns(df, ["Type", "Sold Price"]).columns == ["Type", "Sold Price"]
    assert C.drop_columns(df, ["x"]).columns == ["Sold Price", "Type"]
    with pytest.raises(ValueError):
        C.select_columns(df, ["Lot size"])
    with pytest.raises(ValueError):
        C.drop_columns(df, ["Lot size"])
    assert C.select_by_type(df, "string") == ["Type"]


def test_range_and_outliers(spark):
    df = spark.createDataFrame([(v,) for v in [9.99, 10.0, 10000.0, 10000.01, None, float("nan")]], "v double")
    assert [r.v for r in C.filter_range(df, "v", 10, 10000).collect()] == [10.0, 10000.0]
    assert C.drop_outside(df, "v", 10, 10000).count() == 4
    assert C.count_flagged(C.flag_outside(df, "v", 10, 10000), F.col("is_outlier")).first().flagged == 2


def test_time_split(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 2, 15), dt.date(2021, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r.d, r.split) for r in C.time_split(df, "d", dt.date(2021, 1, 1), dt.date(2021, 2, 15),
                                                  dt.date(2021, 3, 1)).collect()]
    assert got == [(dt.date(2021, 1, 1), "train"), (dt.date(2021, 2, 15), "test")]


def test_raise_mode_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("$1,250,000",), ("--",), (None,)], "p string")
    assert [r.p for r in C.clean_currency(ok, ["p"], errors="raise").collect()] == [1250000.0, None, None]
    bad = spark.createDataFrame([("$1.2M",)], "p string")
    with pytest.raises(Exception, match="unreadable money"):
        C.clean_currency(bad, ["p"], errors="raise").collect()
    with pytest.raises(Exception, match="unreadable area"):
        C.normalize_area(spark.createDataFrame([("1 Acre",)], "a string"), ["a"], errors="raise").collect()


def test_parse_timestamp(spark):
    df = spark.createDataFrame([("02/15/21",), ("2021-02-15",), ("junk",)], "s string")
    got = [r[0] for r in df.select(C.parse_timestamp(F.col("s"), ["MM/dd/yy", "yyyy-MM-dd"])).collect()]
    assert got == [dt.datetime(2021, 2, 15), dt.datetime(2021, 2, 15), None]


def test_rmsle_report(spark):
    df = spark.createDataFrame([(5.0, 5.0), (6.0, 4.0)], "prediction double, label double")
    r = metrics.rmsle_report(df).first()
    assert (r.rows, r.missing) == (2, 0) and r.rmse == pytest.approx(1.414214, abs=1e-6)
    nul = spark.createDataFrame([(None, 5.0)], "prediction double, label double")
    assert metrics.rmsle_report(nul).first().rmse is None
    empty = spark.createDataFrame([], "prediction double, label double")
    assert metrics.rmsle_report(empty).first().rmse is None


def test_scalar_helpers(spark):
    from pricewell.functions import text
    df = spark.createDataFrame([("1,5 Acres", 2.0), (None, 100.0)], "s string, x double")
    r = df.select(text.strip_pattern("s", ",").alias("a"), text.contains_text("s", "Acres").alias("b"),
                  text.scale_where("x", F.col("s").contains("Acres"), 10).alias("c"),
                  text.log_target("x", 0.0).alias("d")).collect()
    assert [(x.a, x.b, x.c, x.d) for x in r] == [("15 Acres", True, 20.0, r[0].d), (None, False, 100.0, 2.0)]
    nums = spark.createDataFrame([("12",), (" 3.5 ",), ("",), ("12d",)], "s string")
    assert [x[0] for x in nums.select(text.to_number("s")).collect()] == [12.0, 3.5, None, None]
    with pytest.raises(Exception, match="unreadable number"):
        nums.select(text.to_number("s", errors="raise")).collect()


@pytest.mark.parametrize("rows", [10, 0])
def test_stages_are_counted_while_the_result_is_written(spark, tmp_path, rows):
    sizes = C.StageSizes()
    kept = sizes.watch(sizes.watch(spark.range(rows), "all").where("id > 6"), "big")
    kept.write.parquet(f"{tmp_path}/kept")
    assert sizes.rows() == {"all": rows, "big": max(rows - 7, 0)}
