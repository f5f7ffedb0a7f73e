"""Reports for people who price and follow listings: trends, cuts, comparables, wording, drift.

Each `*_table(spark, data_dir)` function reads the tables of `data_dir`. The
`*_SQL` constants state the same result in DuckDB SQL over views named after
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import config
from pricewell.functions import text
from pricewell.operators import comparables, drift, listings, market, price_history, word_prices
from pricewell.plans import sql_rules as R
from pricewell.sources import tables

AREA_UNITS = {"sqft": 1.0, "acre": text.SQFT_PER_ACRE, "acres": text.SQFT_PER_ACRE}
PIVOT_YEAR = 1969
"""First of the hundred years that two-digit years of sale dates fall into."""

_DISTINCT = f"(SELECT DISTINCT {', '.join(R.RAW_COLUMNS)} FROM house_listings)"
_PRICE, _AREA, _SOLD = R.money("sold_price"), R.area("total_interior_livable_area"), R.sale_date("sold_on")


def region_type_price_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median price per square foot by city and type, for a market dashboard."""
    return market.price_trend(tables.listings(spark, data_dir))


REGION_TYPE_PRICE_TREND_SQL = (
    f"WITH s AS (SELECT region, type, date_trunc('month', {_SOLD})::DATE AS month, {_PRICE} AS p, {_AREA} AS a "
    f"FROM {_DISTINCT}), m AS (SELECT region, type, month, count(*)::BIGINT AS sales, median(p / a) AS median_ppsf "
    "FROM s WHERE month IS NOT NULL AND p BETWEEN 10000 AND 100000000 AND a > 0 GROUP BY ALL) "
    "SELECT m.region, m.type, m.month, m.sales, m.median_ppsf, m.median_ppsf / b.median_ppsf - 1 AS change "
    "FROM m LEFT JOIN m b ON b.region IS NOT DISTINCT FROM m.region AND b.type IS NOT DISTINCT FROM m.type "
    "AND b.month = m.month - INTERVAL 1 MONTH")


def listing_price_cuts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose asking price fell, with the number and size of the cuts."""
    return price_history.price_cuts(tables.read_table(spark, data_dir, "listing_price_history"))


_ASKED = (f"(SELECT DISTINCT id, date, {R.money('listed_price')} AS price FROM listing_price_history "
          f"WHERE {R.money('listed_price')} > 0)")
LISTING_PRICE_CUTS_SQL = (
    f"WITH h AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY date) AS earlier FROM {_ASKED}), "
    "g AS (SELECT id, min(date) AS first_date, arg_min(price, date) AS first_price, max(date) AS last_date, "
    "arg_max(price, date) AS last_price, (count(*) FILTER (WHERE price < earlier))::BIGINT AS cuts FROM h GROUP BY id) "
    "SELECT *, 1 - last_price / first_price AS cut_share FROM g WHERE last_price < first_price")


def price_cut_outcomes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on the market and share of the first asking price achieved, by number of price cuts."""
    return price_history.cut_outcomes(tables.read_table(spark, data_dir, "listing_price_history"),
                                      tables.listings(spark, data_dir))


PRICE_CUT_OUTCOMES_SQL = (
    f"WITH s AS (SELECT row_number() OVER () AS k, id, {_SOLD} AS sold, {_PRICE} AS p FROM {_DISTINCT}), "
    f"h AS (SELECT k, sold, p, date, price, lag(price) OVER (PARTITION BY k ORDER BY date) AS earlier FROM s JOIN "
    f"{_ASKED} USING (id) WHERE date <= sold AND p BETWEEN 10000 AND 100000000), "
    "g AS (SELECT (count(*) FILTER (WHERE price < earlier))::BIGINT AS cuts, any_value(sold) - min(date) AS days, "
    "any_value(p) / arg_min(price, date) AS ratio FROM h GROUP BY k) "
    "SELECT cuts, count(*)::BIGINT AS sales, median(days)::DOUBLE AS median_days, median(ratio) AS median_ratio "
    "FROM g GROUP BY cuts")


def weekly_market_inventory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes for sale in each city week by week, with asking prices, reductions and sales, for a market dashboard."""
    return price_history.weekly_inventory(tables.read_table(spark, data_dir, "listing_price_history"),
                                          tables.listings(spark, data_dir))


WEEKLY_MARKET_INVENTORY_SQL = (
    f"WITH s AS (SELECT row_number() OVER () AS k, id, region, {_SOLD} AS sold FROM {_DISTINCT}), a AS {_ASKED}, "
    "f AS (SELECT id, min(date) AS first_date, arg_min(price, date) AS first_price FROM a GROUP BY id), "
    "w AS (SELECT k, id, region, sold, first_price, unnest(generate_series(date_trunc('week', first_date + 6)::TIMESTAMP, "
    "(sold - 1)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week FROM s JOIN f USING (id) WHERE sold IS NOT NULL), "
    "h AS (SELECT k, region, week, sold, first_price, arg_max(price, date) AS price FROM w JOIN a USING (id) "
    "WHERE date <= week GROUP BY ALL) "
    "SELECT region, week, count(*)::BIGINT AS homes, median(price) AS median_price, "
    "(count(*) FILTER (WHERE price < first_price))::BIGINT AS reduced, "
    "(count(*) FILTER (WHERE sold <= week + 7))::BIGINT AS sold FROM h GROUP BY region, week")


def comparable_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five past sales most similar to each new listing."""
    return comparables.comparable_sales(tables.listings_to_score(spark, data_dir), tables.listings(spark, data_dir))


COMPARABLE_SALES_SQL = (
    f"WITH s AS (SELECT id, region, type, {_SOLD} AS sold_on, {_PRICE} AS sold_price, {_AREA} AS area "
    f"FROM {_DISTINCT}), n AS (SELECT id, region, type, {_AREA} AS area FROM listings_to_score), "
    "c AS (SELECT n.id, s.id AS comparable_id, abs(s.area - n.area) AS area_difference, s.sold_on, s.sold_price, "
    "row_number() OVER (PARTITION BY n.id ORDER BY abs(s.area - n.area), s.sold_on DESC, s.id, s.sold_price)::INTEGER "
    "AS rank FROM n JOIN s USING (region, type) WHERE s.sold_on IS NOT NULL AND s.area IS NOT NULL AND n.area IS NOT NULL "
    "AND s.sold_price BETWEEN 10000 AND 100000000) "
    "SELECT id, rank, comparable_id, area_difference, sold_on, sold_price FROM c WHERE rank <= 5")


def description_word_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of listing descriptions with the prices of the listings that use them."""
    return word_prices.word_prices(tables.listings(spark, data_dir))


DESCRIPTION_WORD_PRICES_SQL = (
    f"WITH r AS (SELECT *, {R.label(_PRICE, 0.0)} AS label FROM {_DISTINCT}), "
    "e AS (SELECT summary, label, avg(label) OVER (PARTITION BY region, type) AS expected FROM r "
    "WHERE label BETWEEN 4 AND 8), "
    r"w AS (SELECT label, expected, unnest(list_distinct(regexp_extract_all(lower(summary), '[\p{L}\p{M}\p{Nd}]+'))) "
    "AS word FROM e) "
    "SELECT word, count(*)::BIGINT AS listings, avg(label) AS mean_label, avg(expected) AS expected_label "
    "FROM w GROUP BY word")


def new_listing_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the listings awaiting a price lie from the rows that the enriched job learns from."""
    train = listings.job_rows(tables.listings(spark, data_dir), config.ENRICHED).where("split = 'train'")
    inputs = [c for c in config.ENRICHED.inputs if c != "sold_on"]
    old, new = (listings.clean_inputs(rows, inputs) for rows in (train, tables.listings_to_score(spark, data_dir)))
    numbers = [c for c in old.columns if c not in ("id", "type")]
    return drift.feature_drift(old, new, numbers, ["type"])


_DRIFT = {"listed_price": R.money("listed_price"), "annual_tax_amount": R.money("annual_tax_amount"),
          "livable_area_sqft": _AREA, "lot_size_sqft": R.area("lot_size"), "year_built": R.whole("year_built"),
          "bedrooms": R.whole("bedrooms"), "bathrooms": R.whole("bathrooms")}
NEW_LISTING_DRIFT_SQL = (
    f"WITH t AS ({R.job_rows('enriched')}), r AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, ({e})::DOUBLE AS x, NULL AS s, {new} AS new FROM {source}"
        for c, e in _DRIFT.items() for new, source in ((0, "t WHERE split = 'train'"), (1, "listings_to_score")))
    + " UNION ALL SELECT 'type', NULL, type, 0 FROM t WHERE split = 'train' "
    "UNION ALL SELECT 'type', NULL, type, 1 FROM listings_to_score), "
    "n AS (SELECT feature, count_if(new = 0) AS r0, count_if(new = 1) AS r1, "
    "count_if(new = 0 AND (x IS NOT NULL OR s IS NOT NULL)) AS v0, "
    "count_if(new = 1 AND (x IS NOT NULL OR s IS NOT NULL)) AS v1 FROM r GROUP BY feature), "
    "c AS (SELECT feature, x, s, count_if(new = 0) AS c0, count_if(new = 1) AS c1 FROM r "
    "WHERE x IS NOT NULL OR s IS NOT NULL GROUP BY ALL), "
    "k AS (SELECT feature, s, c0, c1, sum(c0) OVER w AS u0, sum(c1) OVER w AS u1 FROM c "
    "WINDOW w AS (PARTITION BY feature ORDER BY x)), "
    "d AS (SELECT feature, CASE WHEN feature = 'type' THEN sum(abs(c0 / v0 - c1 / v1)) / 2 "
    "ELSE max(abs(u0 / v0 - u1 / v1)) END AS distance FROM k JOIN n USING (feature) WHERE v0 > 0 AND v1 > 0 "
    "GROUP BY feature) "
    "SELECT feature, CASE WHEN r0 > 0 THEN 1 - v0 / r0 END AS train_null_share, "
    "CASE WHEN r1 > 0 THEN 1 - v1 / r1 END AS new_null_share, distance FROM n LEFT JOIN d USING (feature)")


def clean_by_rule_table(spark: SparkSession, data_dir: str, units: dict[str, float] = AREA_UNITS,
                        pivot: int = PIVOT_YEAR) -> DataFrame:
    """Areas and sale dates read by a unit table and a pivot year, for listings of any source."""
    return tables.listings(spark, data_dir).select(
        "id", *[text.area_by_units(raw, units).alias(out) for raw, out in config.AREA_COLUMNS.items()],
        text.sale_date("sold_on", pivot).alias("sold_on"))


def _unit_area_sql(column: str) -> str:
    t = R.trim(f"replace({column}, ',', '')")
    shape = r"'(?i)^([0-9]+(?:\.[0-9]+)?)\s*(sqft|acres|acre)?$'"
    return (f"(CASE WHEN regexp_matches({t}, {shape}) THEN regexp_extract({t}, {shape}, 1)::DOUBLE "
            f"* CASE WHEN lower(regexp_extract({t}, {shape}, 2)) LIKE 'acre%' THEN 43560 ELSE 1 END END)")


CLEAN_BY_RULE_SQL = (
    f"SELECT id, {_unit_area_sql('total_interior_livable_area')} AS livable_area_sqft, "
    f"{_unit_area_sql('lot_size')} AS lot_size_sqft, "
    rf"CASE WHEN regexp_matches({R.trim('sold_on')}, '/(69|[7-9][0-9])$') "
    f"THEN ({_SOLD} - INTERVAL 100 YEAR)::DATE ELSE {_SOLD} END AS sold_on FROM house_listings")
