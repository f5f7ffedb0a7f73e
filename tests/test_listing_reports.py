"""Listing cleaning, profile and market reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from pricewell.plans import listing_reports as L

from table_comparison import assert_same_rows, duck

CASES = [
    (L.clean_currency_table, L.CLEAN_CURRENCY_SQL),
    (L.normalize_area_table, L.NORMALIZE_AREA_SQL),
    (L.parse_sale_dates_table, L.PARSE_SALE_DATES_SQL),
    (L.price_label_table, L.PRICE_LABEL_SQL),
    (L.flag_lot_outliers_table, L.FLAG_LOT_OUTLIERS_SQL),
    (L.count_lot_outliers_table, L.COUNT_LOT_OUTLIERS_SQL),
    (L.time_split_baseline_table, L.TIME_SPLIT_BASELINE_SQL),
    (L.time_split_enriched_table, L.TIME_SPLIT_ENRICHED_SQL),
    (L.clean_listings_table, L.CLEAN_LISTINGS_SQL),
    (L.quarantine_bad_values_table, L.QUARANTINE_BAD_VALUES_SQL),
    (L.validate_new_listings_table, L.VALIDATE_NEW_LISTINGS_SQL),
    (L.dedupe_listings_table, L.DEDUPE_LISTINGS_SQL),
    (L.drop_sparse_columns_table, L.DROP_SPARSE_COLUMNS_SQL),
    (L.null_counts_table, L.NULL_COUNTS_SQL),
    (L.describe_text_table, L.DESCRIBE_TEXT_SQL),
    (L.describe_numeric_table, L.DESCRIBE_NUMERIC_SQL),
    (L.listing_quality_report_table, L.LISTING_QUALITY_REPORT_SQL),
    (L.price_per_sqft_by_region_table, L.PRICE_PER_SQFT_BY_REGION_SQL),
    (L.monthly_price_index_table, L.MONTHLY_PRICE_INDEX_SQL),
    (L.list_to_sale_ratio_table, L.LIST_TO_SALE_RATIO_SQL),
    (L.days_on_market_table, L.DAYS_ON_MARKET_SQL),
    (L.top_regions_by_test_sales_table, L.TOP_REGIONS_BY_TEST_SALES_SQL),
    (L.repeat_sale_appreciation_table, L.REPEAT_SALE_APPRECIATION_SQL),
    (L.expand_sale_date_table, L.EXPAND_SALE_DATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)
