"""Past sales that resemble a new listing: same city and type, closest interior area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewell import storage
from pricewell.functions import text
from pricewell.operators import listings
from pricewell.operators.market import PRICE_HI, PRICE_LO
from pricewell.operators.quantiles import running_counts

MARKET = ["region", "type"]


def comparable_sales(new: DataFrame, raw: DataFrame, count: int = 5) -> DataFrame:
    """The `count` past sales of a new listing's city and type that are closest to it in area.

    Ties go to the later sale, then the smaller id, then the smaller price.
    Sales and listings meet by position, not pair by pair: the areas sold in a
    market are numbered in order, and a listing looks at the `count` areas on
    either side of its own. Of one area only the first `count` sales can ever
    be chosen, so the work grows with the listings, however large a market is.
    """
    area = text.area_sqft("total_interior_livable_area").alias("area")
    wanted = new.select("id", *MARKET, area).dropna()
    sales = (listings.distinct_rows(raw, ["id", *MARKET, "sold_on", "sold_price", "total_interior_livable_area"])
             .select("id", *MARKET, area, text.sale_date("sold_on").alias("sold_on"),
                     text.money("sold_price").alias("sold_price"))
             .dropna().where(F.col("sold_price").between(PRICE_LO, PRICE_HI)))
    order = Window.partitionBy(*MARKET, "area").orderBy(F.desc("sold_on"), "id", "sold_price")
    sale = F.struct((-F.unix_date("sold_on")).alias("recency"), "id", "sold_price", "sold_on", "area")
    sold = (sales.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= count)
            .groupBy(*MARKET, "area").agg(F.collect_list(sale).alias("sales")))
    asked = wanted.select(*MARKET, "area").distinct().withColumn("asked", F.lit(True))
    areas = sold.join(asked, [*MARKET, "area"], "full").withColumn("known", F.col("sales").isNotNull().cast("long"))
    folder = storage.scratch_folder(new.sparkSession, "comparable_sales")
    areas = storage.stage(running_counts(areas, MARKET, "area", ["known"]), f"{folder}/areas")

    known = areas.where("known = 1").select(*MARKET, F.col("known_before").alias("position"), "sales")
    around = F.sequence(F.col("known_before") - count, F.col("known_before") + count)
    near = (areas.where("asked").select(*MARKET, "area", F.explode(around).alias("position"))
            .join(known, [*MARKET, "position"]).groupBy(*MARKET, "area")
            .agg(F.flatten(F.collect_list("sales")).alias("sales")))
    by_distance = F.transform("sales", lambda s: F.struct(
        F.abs(s["area"] - F.col("area")).alias("area_difference"), s["recency"].alias("recency"),
        s["id"].alias("comparable_id"), s["sold_price"].alias("sold_price"), s["sold_on"].alias("sold_on")))
    chosen = near.select(*MARKET, "area", F.slice(F.sort_array(by_distance), 1, count).alias("sales"))
    return (wanted.join(chosen, [*MARKET, "area"]).select("id", F.posexplode("sales").alias("at", "s"))
            .select("id", (F.col("at") + 1).alias("rank"), "s.comparable_id", "s.area_difference", "s.sold_on",
                    "s.sold_price"))
