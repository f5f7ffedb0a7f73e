"""Asking prices of listings over time: cuts, and how listings with cuts sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.functions import text
from pricewell.operators import listings
from pricewell.operators.joins import join_null_safe
from pricewell.operators.market import PRICE_HI, PRICE_LO
from pricewell.operators.quantiles import exact_quantiles


def asking_prices(history: DataFrame) -> DataFrame:
    """(id, prices): a listing's (date, price) pairs in date order, copies once, missing and zero prices left out.

    Copies combine before the shuffle, so an array holds at most one pair per day on the market.
    """
    priced = history.select("id", "date", text.money("listed_price").alias("price")).where("price > 0")
    return priced.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("date", "price"))).alias("prices"))


def count_cuts(prices: Column) -> Column:
    """How often a price of the array is lower than the one before it."""
    earlier = F.slice(prices, F.lit(1), F.greatest(F.size(prices) - 1, F.lit(0)))
    later = F.slice(prices, F.lit(2), F.size(prices))
    cut = F.zip_with(earlier, later, lambda a, b: b["price"] < a["price"])
    return F.size(F.filter(cut, lambda x: x)).cast("long")


def price_cuts(history: DataFrame) -> DataFrame:
    """Listings whose last asking price is below their first, with the number and size of the cuts."""
    first, last = F.element_at("prices", 1), F.element_at("prices", -1)
    return (asking_prices(history)
            .select("id", first["date"].alias("first_date"), first["price"].alias("first_price"),
                    last["date"].alias("last_date"), last["price"].alias("last_price"),
                    count_cuts(F.col("prices")).alias("cuts"))
            .where("last_price < first_price")
            .withColumn("cut_share", 1 - F.col("last_price") / F.col("first_price")))


def cut_outcomes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per number of price cuts: sales, median days on the market and median share of the first asking price.

    Only asking prices up to the day of sale count; sales without one are left out.
    """
    sales = (listings.distinct_rows(raw, ["id", "sold_on", "sold_price"])
             .select("id", text.sale_date("sold_on").alias("sold_on"), text.money("sold_price").alias("sold_price"))
             .where(F.col("sold_on").isNotNull() & F.col("sold_price").between(PRICE_LO, PRICE_HI)))
    until_sale = F.filter("prices", lambda p: p["date"] <= F.col("sold_on"))
    first = F.element_at("prices", 1)
    outcomes = (sales.join(asking_prices(history), "id").withColumn("prices", until_sale).where(F.size("prices") > 0)
                .select(count_cuts(F.col("prices")).alias("cuts"),
                        F.inline(F.array(
                            F.struct(F.lit("days").alias("measure"),
                                     F.datediff("sold_on", first["date"]).cast("double").alias("v")),
                            F.struct(F.lit("ratio").alias("measure"),
                                     (F.col("sold_price") / first["price"]).alias("v"))))))
    medians = exact_quantiles(outcomes, ["cuts", "measure"], "v", [0.5], names=["median"])

    def median(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("median"))).alias(f"median_{measure}")

    return medians.groupBy("cuts").agg(F.max("n").alias("sales"), median("days"), median("ratio"))


def weekly_inventory(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per city and Monday: homes for sale, their median asking price, how many are reduced, and how many sell that week.

    A home is for sale from its first asking price until the day before its sale.
    Homes without a readable sale date or asking price are left out.
    """
    sold = (listings.distinct_rows(raw, ["id", "region", "sold_on"])
            .select("id", "region", text.sale_date("sold_on").alias("sold_on")).where("sold_on is not null"))
    first = F.element_at("prices", 1)
    offered = (sold.join(asking_prices(history), "id")
               .withColumns({"from": F.next_day(F.date_sub(first["date"], 1), "Mon"),
                             "until": F.trunc(F.date_sub("sold_on", 1), "week").cast("date")})
               .where("from <= until")
               .withColumn("week", F.explode(F.sequence("from", "until", F.expr("interval 7 days")))))
    price = F.element_at(F.filter("prices", lambda p: p["date"] <= F.col("week")), -1)["price"]
    weekly = offered.select("region", "week", price.alias("price"), (price < first["price"]).alias("is_reduced"),
                            (F.col("sold_on") <= F.date_add("week", 7)).alias("is_sold"))
    weekly = storage.stage(weekly, f"{storage.scratch_folder(raw.sparkSession, 'weekly_inventory')}/homes")
    keys = ["region", "week"]
    totals = weekly.groupBy(*keys).agg(F.count_if("is_reduced").alias("reduced"), F.count_if("is_sold").alias("sold"))
    medians = exact_quantiles(weekly, keys, "price", [0.5], names=["median_price"])
    return join_null_safe(medians, totals, keys).select(*keys, F.col("n").alias("homes"), "median_price", "reduced", "sold")
