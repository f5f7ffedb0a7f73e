"""Market statistics over cleaned listings: price per area, indexes, ratios, growth.

Each report is a grouped aggregation with partial (map-side) aggregation,
after the exact-repeat removal the reports are defined on. Medians use the
exact ranks of `operators.quantiles`, so a city holding a large share of all
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewell import config
from pricewell.functions import text
from pricewell.operators import listings
from pricewell.operators.quantiles import exact_quantiles

PRICE_LO, PRICE_HI = 10 ** config.LABEL_RANGE[0], 10 ** config.LABEL_RANGE[1]


def sales_per_sqft(raw: DataFrame) -> DataFrame:
    """region, type, sold_on and price per square foot of every plausible sale, repeated rows counted once."""
    rows = listings.distinct_rows(raw, ["region", "type", "sold_on", "sold_price", "total_interior_livable_area"])
    price = text.money("sold_price")
    area = text.area_sqft("total_interior_livable_area")
    return (rows.select("region", "type", text.sale_date("sold_on").alias("sold_on"), price.alias("price"),
                        area.alias("area"))
                .where(F.col("price").between(PRICE_LO, PRICE_HI) & (F.col("area") > 0))
                .select("region", "type", "sold_on", (F.col("price") / F.col("area")).alias("ppsf")))


def price_trend(raw: DataFrame) -> DataFrame:
    """Median price per square foot by city, type and month, with the change from the month just before.

    The change is null after a month without sales. Rows without a readable sale date are left out.
    """
    sales = sales_per_sqft(raw).where("sold_on is not null").withColumn("month", F.trunc("sold_on", "month"))
    months = exact_quantiles(sales, ["region", "type", "month"], "ppsf", [0.5], names=["median_ppsf"])
    series = Window.partitionBy("region", "type").orderBy("month")
    follows = F.lag("month").over(series) == F.add_months("month", -1)
    change = F.when(follows, F.col("median_ppsf") / F.lag("median_ppsf").over(series) - 1)
    return months.select("region", "type", "month", F.col("n").alias("sales"), "median_ppsf", change.alias("change"))


def price_per_sqft(raw: DataFrame) -> DataFrame:
    return exact_quantiles(sales_per_sqft(raw), ["region", "type"], "ppsf", [0.5], names=["median_ppsf"],
                           value_aggs={"mean_ppsf": F.avg}).select(
        "region", "type", F.col("n").alias("rows"), "mean_ppsf", "median_ppsf")


def monthly_price_index(raw: DataFrame) -> DataFrame:
    rows = listings.distinct_rows(raw, ["type", "sold_price", "sold_on"])
    labelled = listings.with_price_label(rows, config.ENRICHED.label_offset)
    month = F.trunc(text.sale_date("sold_on"), "month")
    rows = labelled.select(month.alias("month"), "type", "label").where(F.col("month").isNotNull())
    return exact_quantiles(rows, ["month", "type"], "label", [0.5], names=["median_label"],
                           value_aggs={"mean_label": F.avg}).select(
        "month", "type", F.col("n").alias("sales"), "median_label", "mean_label")


def region_price_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10/p50/p90 sale price per region (rank error about 1/accuracy)."""
    price = text.money("sold_price")
    prices = raw.select("region", price.alias("price")).where(F.col("price").between(PRICE_LO, PRICE_HI))
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (prices.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
                  .select("region", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                          F.col("q")[2].alias("p90")))


def list_to_sale_ratio(raw: DataFrame) -> DataFrame:
    rows = listings.distinct_rows(raw, ["region", "sold_price", "listed_price"])
    ratio = (rows.select("region", text.money("sold_price").alias("s"), text.money("listed_price").alias("l"))
                 .where((F.col("s") > 0) & (F.col("l") > 0))
                 .select("region", (F.col("s") / F.col("l")).alias("ratio")))
    return ratio.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("ratio").alias("mean_ratio"),
        F.count_if(F.col("ratio") > 1).alias("above_ask"), F.count_if(F.col("ratio") < 1).alias("below_ask"))


def days_on_market(raw: DataFrame) -> DataFrame:
    rows = listings.distinct_rows(raw, ["type", "sold_on", "listed_on"])
    sold = text.sale_date("sold_on")
    listed = text.iso_date("listed_on")
    d = (rows.select("type", sold.alias("sold"), listed.alias("listed"))
             .where(F.col("sold").isNotNull() & F.col("listed").isNotNull())
             .select("type", F.trunc("sold", "month").alias("month"),
                     F.datediff("sold", "listed").alias("days")))
    ok = F.col("days") >= 0
    return d.groupBy("type", "month").agg(
        F.count_if(ok).alias("rows"), F.avg(F.when(ok, F.col("days"))).alias("mean_days"),
        F.max(F.when(ok, F.col("days"))).cast("bigint").alias("max_days"),
        F.count_if(F.col("days") < 0).alias("negative"))


def top_regions(rows: DataFrame, n: int = 10) -> DataFrame:
    """The n regions with most rows (ties: region ascending), with their mean label.

    The aggregated table is ranked with a distributed top-k (take-ordered),
    so only n rows ever reach a single task.
    """
    agg = (rows.where(F.col("region").isNotNull())
               .groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_label")))
    top = agg.orderBy(F.col("rows").desc(), F.col("region").asc()).limit(n)
    w = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("region").asc()))
    return top.select(w.cast("int").alias("rank"), "region", "rows", "mean_label")


def repeat_sale_appreciation(raw: DataFrame) -> DataFrame:
    rows = listings.distinct_rows(raw, ["region", "sold_price", "last_sold_price", "sold_on", "last_sold_on"])
    r = rows.select("region", text.money("sold_price").alias("p1"), text.money("last_sold_price").alias("p0"),
                    text.sale_date("sold_on").alias("d1"), text.iso_date("last_sold_on").alias("d0"))
    r = r.withColumn("days", F.datediff("d1", "d0")).where(
        (F.col("p1") > 0) & (F.col("p0") > 0) & (F.col("days") >= 365))
    g = F.pow(F.col("p1") / F.col("p0"), F.lit(365.25) / F.col("days")) - 1
    return exact_quantiles(r.select("region", g.alias("growth")), ["region"], "growth", [0.5],
                           names=["median_growth"], value_aggs={"mean_growth": F.avg}).select(
        "region", F.col("n").alias("rows"), "mean_growth", "median_growth")
