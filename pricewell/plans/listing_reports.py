"""Cleaning, profiling and market reports over the scraped listings table.

Each `*_table(spark, data_dir)` function reads the tables of `data_dir` and
returns the report as a DataFrame. The `*_SQL` constants beside them state the
same result in DuckDB SQL over views named after the tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import config, storage
from pricewell.functions import text
from pricewell.operators import columns, listings, market, profile
from pricewell.plans import sql_rules as R
from pricewell.sources import tables

# ------------------------------------------------------------------ cleaning


def clean_currency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four money columns of every listing as numbers."""
    raw = tables.listings(spark, data_dir)
    return columns.clean_currency(columns.select_columns(raw, ["id", *config.MONEY_COLUMNS]), config.MONEY_COLUMNS)


CLEAN_CURRENCY_SQL = (
    "SELECT id, " + ", ".join(f"{R.money(c)} AS {c}" for c in config.MONEY_COLUMNS)
    + " FROM house_listings")


def normalize_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior and lot area in square feet."""
    raw = tables.listings(spark, data_dir)
    return raw.select("id", *[text.area_sqft(r).alias(o) for r, o in config.AREA_COLUMNS.items()])


NORMALIZE_AREA_SQL = (
    f"SELECT id, {R.area('total_interior_livable_area')} AS livable_area_sqft, "
    f"{R.area('lot_size')} AS lot_size_sqft FROM house_listings")


def parse_sale_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.listings(spark, data_dir)
    return raw.select("id", text.sale_date("sold_on").alias("sold_on"), F.col("sold_on").alias("sold_on_raw"))


PARSE_SALE_DATES_SQL = f"SELECT id, {R.sale_date('sold_on')} AS sold_on, sold_on AS sold_on_raw FROM house_listings"


def price_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows of both job variants (baseline offset 1, enriched offset 0)."""
    raw = tables.listings(spark, data_dir).select("id", "sold_price")
    parts = [listings.with_price_label(raw, job.label_offset)
                     .select(F.lit(job.name).alias("variant"), "id", "price", "label")
             for job in (config.BASELINE, config.ENRICHED)]
    return parts[0].unionByName(parts[1])


PRICE_LABEL_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{v}' AS variant, id, {R.money('sold_price')} AS price, "
    f"{R.label(R.money('sold_price'), off)} AS label FROM house_listings) WHERE label BETWEEN 4 AND 8"
    for v, off in (("baseline", 1.0), ("enriched", 0.0)))


def flag_lot_outliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = tables.listings(spark, data_dir).select("id", text.area_sqft("lot_size").alias("lot_size_sqft"))
    return columns.flag_outside(lots, "lot_size_sqft", *config.LOT_RANGE)


FLAG_LOT_OUTLIERS_SQL = (f"SELECT id, {R.area('lot_size')} AS lot_size_sqft, "
                         f"{R.lot_outlier('lot_size')} AS is_outlier FROM house_listings")


def count_lot_outliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = flag_lot_outliers_table(spark, data_dir)
    return flags.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if("is_outlier").alias("outliers"),
                     F.count_if(F.col("lot_size_sqft").isNull()).alias("null_lot")) \
                .withColumn("rows_kept", F.col("rows_total") - F.col("outliers"))


COUNT_LOT_OUTLIERS_SQL = (
    "SELECT rows_total, outliers, null_lot, rows_total - outliers AS rows_kept FROM ("
    f"SELECT count(*)::BIGINT AS rows_total, count_if({R.lot_outlier('lot_size')})::BIGINT AS outliers, "
    f"count_if({R.area('lot_size')} IS NULL)::BIGINT AS null_lot FROM house_listings)")


def time_split_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.time_split(tables.listings(spark, data_dir), config.BASELINE)


def time_split_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.time_split(tables.listings(spark, data_dir), config.ENRICHED)


TIME_SPLIT_BASELINE_SQL = f"SELECT id, split, sold_date AS sold_on, label FROM ({R.job_rows('baseline')})"
TIME_SPLIT_ENRICHED_SQL = f"SELECT id, split, sold_date AS sold_on, label FROM ({R.job_rows('enriched')})"


def clean_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed listings table and its quarantine side table; return the table.

    Both outputs are written under a fresh run folder in the session's shared
    checkpoint location; the returned DataFrame reads the written table.
    """
    raw = tables.listings(spark, data_dir)
    out = storage.run_folder(spark, "clean_listings")
    storage.write_table(listings.quarantine_bad_values(raw), f"{out}/quarantine")
    return storage.stage(listings.clean_listings(raw), f"{out}/listings")


CLEAN_LISTINGS_SQL = (
    "SELECT id, " + ", ".join(f"{R.money(c)} AS {c}" for c in config.ALL_MONEY_COLUMNS) + ", "
    f"{R.area('total_interior_livable_area')} AS livable_area_sqft, {R.area('lot_size')} AS lot_size_sqft, "
    f"{R.sale_date('sold_on')} AS sold_on, {R.iso_date('listed_on')} AS listed_on, "
    f"{R.iso_date('last_sold_on')} AS last_sold_on, "
    + ", ".join(f"{R.whole(c)} AS {c}" for c in config.COUNT_COLUMNS)
    + ", type, region FROM house_listings")


def _quarantine_sql(source: str, columns) -> str:
    checks = []
    for c in config.ALL_MONEY_COLUMNS:
        checks.append((c, R.money_blank(c), R.money(c)))
    for c in config.AREA_COLUMNS:
        checks.append((c, R.blank(c), R.area(c)))
    checks.append(("sold_on", R.blank("sold_on"), R.sale_date("sold_on")))
    for c in config.COUNT_COLUMNS:
        checks.append((c, R.blank(c), R.whole(c)))
    return " UNION ALL ".join(
        f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM {source} "
        f"WHERE {c} IS NOT NULL AND NOT {b} AND {p} IS NULL"
        for c, b, p in checks if c in columns)


def quarantine_bad_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.quarantine_bad_values(tables.listings(spark, data_dir))


QUARANTINE_BAD_VALUES_SQL = _quarantine_sql("house_listings", R.RAW_COLUMNS)


def validate_new_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable values of the listings awaiting a price, written as a side table."""
    bad = listings.quarantine_bad_values(tables.listings_to_score(spark, data_dir))
    return storage.stage(bad, f"{storage.run_folder(spark, 'validate_new_listings')}/quarantine")


VALIDATE_NEW_LISTINGS_SQL = _quarantine_sql(
    "listings_to_score", [c for c in R.RAW_COLUMNS if c not in ("sold_price", "sold_on")])


def dedupe_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.count_copies(tables.listings(spark, data_dir))


DEDUPE_LISTINGS_SQL = (f"SELECT {', '.join(R.RAW_COLUMNS)}, count(*)::BIGINT AS copies FROM house_listings "
                       f"GROUP BY ALL")


def drop_sparse_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sparse_columns(tables.listings(spark, data_dir))


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, count_if({c} IS NULL)::BIGINT AS null_count, "
    f"count(*)::BIGINT AS rows, count_if({c} IS NULL) / count(*) AS null_share, "
    f"NOT (count_if({c} IS NULL) > 0.3 * count(*)) AS kept FROM house_listings"
    for i, c in enumerate(R.RAW_COLUMNS))

# ------------------------------------------------------------------ profiles


def null_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(tables.listings(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS nulls, "
    f"count(*)::BIGINT AS rows FROM house_listings" for i, c in enumerate(R.RAW_COLUMNS))


def describe_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_text(tables.listings(spark, data_dir))


DESCRIBE_TEXT_SQL = (
    "WITH names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}')" for c in R.RAW_COLUMNS[1:])
    + ") t(column_name)), long AS (UNPIVOT (SELECT * EXCLUDE (id) FROM house_listings) "
    "ON COLUMNS(*) INTO NAME column_name VALUE value), "
    "counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM counts), "
    "summary AS (SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS distinct, "
    "max(CASE WHEN r = 1 THEN value END) AS top, max(n)::BIGINT AS freq FROM ranked GROUP BY ALL) "
    "SELECT n.column_name, coalesce(s.count, 0)::BIGINT AS count, coalesce(s.distinct, 0)::BIGINT AS distinct, "
    "s.top, s.freq FROM names n LEFT JOIN summary s USING (column_name)")


def _clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.clean_listings(tables.listings(spark, data_dir))


def describe_numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_clean_numeric(spark, data_dir), exact=True)


def describe_numeric_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_clean_numeric(spark, data_dir), exact=False)


_NUMERIC_CLEAN = list(config.ALL_MONEY_COLUMNS) + ["livable_area_sqft", "lot_size_sqft"] + list(config.COUNT_COLUMNS)

DESCRIBE_NUMERIC_SQL = (
    f"WITH c AS ({CLEAN_LISTINGS_SQL}) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, "
        f"quantile_cont({c}, 0.5)::DOUBLE AS median, quantile_cont({c}, 0.75)::DOUBLE AS q3, "
        f"max({c})::DOUBLE AS max FROM c" for c in _NUMERIC_CLEAN))


def distinct_values_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_estimates(tables.listings(spark, data_dir))


def schema_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and Spark SQL types of the raw and the cleaned listings tables."""
    raw = tables.listings(spark, data_dir)
    rows = profile.schema_rows(raw, "raw") + profile.schema_rows(listings.clean_listings(raw), "clean")
    return spark.createDataFrame(rows, profile.SCHEMA_REPORT_SCHEMA)


def listing_quality_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.quality_report(tables.listings(spark, data_dir))


def _quality_sql() -> str:
    rules = {c: (R.money_blank(c), R.money(c)) for c in config.ALL_MONEY_COLUMNS}
    rules.update({c: (R.blank(c), R.area(c)) for c in config.AREA_COLUMNS})
    rules["sold_on"] = (R.blank("sold_on"), R.sale_date("sold_on"))
    rules.update({c: (R.blank(c), R.whole(c)) for c in config.COUNT_COLUMNS})
    order = ["sold_price", "listed_price", "tax_assessed_value", "annual_tax_amount", "last_sold_price",
             "total_interior_livable_area", "lot_size", "sold_on", "year_built", "bedrooms", "bathrooms"]
    parts = []
    for c in order:
        b, p = rules[c]
        if c == "lot_size":
            oor = R.lot_outlier(c)
        elif c == "sold_price":
            oor = f"coalesce({p} < 10000 OR {p} > 100000000, false)"
        else:
            oor = "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls, "
            f"count_if({c} IS NOT NULL AND {b})::BIGINT AS blanks, "
            f"count_if({c} IS NOT NULL AND NOT {b} AND {p} IS NULL)::BIGINT AS bad, "
            f"count_if({oor})::BIGINT AS out_of_range FROM house_listings")
    return " UNION ALL ".join(parts)


LISTING_QUALITY_REPORT_SQL = _quality_sql()


def row_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each stage of both price jobs, from one scan.

    Every stage is a cumulative predicate counted with `count_if`; the pruned
    column count comes from null counts taken in the same aggregation.
    """
    raw = tables.listings(spark, data_dir)
    b, e = config.BASELINE, config.ENRICHED
    ncols = len(raw.columns)
    price = text.money("sold_price")
    d = text.sale_date("sold_on")

    def label_ok(offset):
        return F.coalesce(F.log10(price + F.lit(offset)).between(*config.LABEL_RANGE), F.lit(False))

    def window(job, split):
        w = columns.time_window(d, job.train_start, job.test_start, job.test_end)
        return F.coalesce(w == F.lit(split), F.lit(False))

    no_outlier = ~listings.lot_outlier(text.area_sqft("lot_size"))
    stages = {
        ("baseline", "raw"): (F.lit(True), ncols),
        ("baseline", "selected"): (F.lit(True), len(b.selected)),
        ("baseline", "price_filtered"): (label_ok(b.label_offset), len(b.selected)),
        ("baseline", "train"): (label_ok(b.label_offset) & window(b, "train"), len(b.selected)),
        ("baseline", "test"): (label_ok(b.label_offset) & window(b, "test"), len(b.selected)),
        ("enriched", "raw"): (F.lit(True), ncols),
        ("enriched", "pruned"): (F.lit(True), None),
        ("enriched", "outliers_removed"): (no_outlier, None),
        ("enriched", "selected"): (no_outlier, len(e.selected)),
        ("enriched", "price_filtered"): (no_outlier & label_ok(e.label_offset), len(e.selected)),
        ("enriched", "train"): (no_outlier & label_ok(e.label_offset) & window(e, "train"), len(e.selected)),
        ("enriched", "test"): (no_outlier & label_ok(e.label_offset) & window(e, "test"), len(e.selected)),
    }
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(raw.columns)]
    aggs += [F.count_if(pred).alias(f"_s{i}") for i, (pred, _) in enumerate(stages.values())]
    kept = sum((F.when(F.col(f"_null{i}") > F.col("_rows") * F.lit(config.SPARSE_NULL_SHARE), 0).otherwise(1)
                for i in range(ncols)), F.lit(0))
    entries = [
        F.struct(F.lit(job).alias("job"), F.lit(stage).alias("stage"), F.col(f"_s{i}").alias("rows"),
                 (F.lit(cols) if cols is not None else kept).cast("int").alias("columns"))
        for i, ((job, stage), (_, cols)) in enumerate(stages.items())]
    return raw.agg(*aggs).select(F.inline(F.array(*entries)))


# -------------------------------------------------------------------- market


def price_per_sqft_by_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_per_sqft(tables.listings(spark, data_dir))


PRICE_PER_SQFT_BY_REGION_SQL = (
    f"SELECT region, type, count(*)::BIGINT AS rows, avg(p / a) AS mean_ppsf, median(p / a) AS median_ppsf FROM ("
    f"SELECT region, type, {R.money('sold_price')} AS p, {R.area('total_interior_livable_area')} AS a "
    f"FROM (SELECT DISTINCT * FROM house_listings)) WHERE p BETWEEN 10000 AND 100000000 AND a > 0 GROUP BY ALL")


def monthly_price_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_price_index(tables.listings(spark, data_dir))


MONTHLY_PRICE_INDEX_SQL = (
    f"SELECT month, type, count(*)::BIGINT AS sales, median(label) AS median_label, avg(label) AS mean_label "
    f"FROM (SELECT date_trunc('month', {R.sale_date('sold_on')})::DATE AS month, type, "
    f"{R.label(R.money('sold_price'), 0.0)} AS label FROM (SELECT DISTINCT * FROM house_listings)) "
    f"WHERE label BETWEEN 4 AND 8 AND month IS NOT NULL GROUP BY ALL")


def region_price_quantiles_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.region_price_quantiles(tables.listings(spark, data_dir))


def list_to_sale_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.list_to_sale_ratio(tables.listings(spark, data_dir))


LIST_TO_SALE_RATIO_SQL = (
    f"SELECT region, count(*)::BIGINT AS rows, avg(s / l) AS mean_ratio, count_if(s / l > 1)::BIGINT AS above_ask, "
    f"count_if(s / l < 1)::BIGINT AS below_ask FROM (SELECT region, {R.money('sold_price')} AS s, "
    f"{R.money('listed_price')} AS l FROM (SELECT DISTINCT * FROM house_listings)) WHERE s > 0 AND l > 0 GROUP BY ALL")


def days_on_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.days_on_market(tables.listings(spark, data_dir))


DAYS_ON_MARKET_SQL = (
    "SELECT type, date_trunc('month', s)::DATE AS month, count_if(s - l >= 0)::BIGINT AS rows, "
    "avg(CASE WHEN s - l >= 0 THEN s - l END) AS mean_days, max(CASE WHEN s - l >= 0 THEN s - l END)::BIGINT AS max_days, "
    "count_if(s - l < 0)::BIGINT AS negative FROM ("
    f"SELECT type, {R.sale_date('sold_on')} AS s, {R.iso_date('listed_on')} AS l FROM (SELECT DISTINCT * FROM house_listings)) "
    "WHERE s IS NOT NULL AND l IS NOT NULL GROUP BY ALL")


def top_regions_by_test_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = listings.job_rows(tables.listings(spark, data_dir), config.ENRICHED).where(F.col("split") == "test")
    return market.top_regions(rows)


TOP_REGIONS_BY_TEST_SALES_SQL = (
    "SELECT row_number() OVER (ORDER BY rows DESC, region)::INTEGER AS rank, region, rows, mean_label FROM ("
    f"SELECT region, count(*)::BIGINT AS rows, avg(label) AS mean_label FROM ({R.job_rows('enriched')}) "
    "WHERE split = 'test' AND region IS NOT NULL GROUP BY region ORDER BY rows DESC, region LIMIT 10)")


def repeat_sale_appreciation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.repeat_sale_appreciation(tables.listings(spark, data_dir))


REPEAT_SALE_APPRECIATION_SQL = (
    "SELECT region, count(*)::BIGINT AS rows, avg(g) AS mean_growth, median(g) AS median_growth FROM ("
    "SELECT region, pow(p1 / p0, 365.25 / (d1 - d0)) - 1 AS g FROM ("
    f"SELECT region, {R.money('sold_price')} AS p1, {R.money('last_sold_price')} AS p0, "
    f"{R.sale_date('sold_on')} AS d1, {R.iso_date('last_sold_on')} AS d0 FROM (SELECT DISTINCT * FROM house_listings)) "
    "WHERE p1 > 0 AND p0 > 0 AND d1 - d0 >= 365) GROUP BY ALL")

# ------------------------------------------------------ date features


def expand_sale_date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.functions import calendar
    raw = tables.listings(spark, data_dir)
    return raw.select("id", *calendar.date_parts(text.sale_date("sold_on")))


EXPAND_SALE_DATE_SQL = (
    "SELECT id, year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day, "
    "isodow(d)::INTEGER AS weekday, dayofyear(d)::INTEGER AS day_of_year, "
    "(d - DATE '1970-01-01')::INTEGER AS days_since_epoch "
    f"FROM (SELECT id, {R.sale_date('sold_on')} AS d FROM house_listings)")


def _row_audit_sql() -> str:
    lab_b = f"coalesce({R.label(R.money('sold_price'), 1.0)} BETWEEN 4 AND 8, false)"
    lab_e = f"coalesce({R.label(R.money('sold_price'), 0.0)} BETWEEN 4 AND 8, false)"
    d = R.sale_date("sold_on")
    b_train = f"coalesce({d} >= DATE '2021-01-01' AND {d} < DATE '2021-02-15', false)"
    e_train = f"coalesce({d} >= DATE '2020-06-01' AND {d} < DATE '2021-02-15', false)"
    test = f"coalesce({d} >= DATE '2021-02-15' AND {d} < DATE '2021-03-01', false)"
    keep = f"NOT {R.lot_outlier('lot_size')}"
    kept = " + ".join(f"CASE WHEN count_if({c} IS NULL) > 0.3 * count(*) THEN 0 ELSE 1 END" for c in R.RAW_COLUMNS)
    stages = [("baseline", "raw", "true", str(len(R.RAW_COLUMNS))), ("baseline", "selected", "true", "6"),
              ("baseline", "price_filtered", lab_b, "6"), ("baseline", "train", f"{lab_b} AND {b_train}", "6"),
              ("baseline", "test", f"{lab_b} AND {test}", "6"), ("enriched", "raw", "true", str(len(R.RAW_COLUMNS))),
              ("enriched", "pruned", "true", f"({kept})"), ("enriched", "outliers_removed", keep, f"({kept})"),
              ("enriched", "selected", keep, "10"), ("enriched", "price_filtered", f"{keep} AND {lab_e}", "10"),
              ("enriched", "train", f"{keep} AND {lab_e} AND {e_train}", "10"),
              ("enriched", "test", f"{keep} AND {lab_e} AND {test}", "10")]
    return " UNION ALL ".join(
        f"SELECT '{j}' AS job, '{s}' AS stage, count_if({p})::BIGINT AS rows, ({c})::INTEGER AS columns "
        f"FROM house_listings" for j, s, p, c in stages)


ROW_AUDIT_SQL = _row_audit_sql()
