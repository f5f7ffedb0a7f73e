"""Streaming versions of the listing and store-item jobs, run until the input is consumed.

Each function starts a stream over one table's files in `data_dir`, processes
everything available (resuming from its checkpoint if restarted), and returns
the result table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import config, storage
from pricewell.plans import price_jobs
from pricewell.plans import sql_rules as R
from pricewell.sources import tables
from pricewell.streaming import jobs, snapshots


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    folder, pattern = tables.table_stream_source(spark, data_dir, name)
    schema = tables.read_table(spark, data_dir, name).schema
    return jobs.file_stream(spark, folder, pattern, schema, max_files)


def stream_clean_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.run_folder(spark, "stream_clean_listings")
    jobs.clean_listings_stream(_stream(spark, data_dir, "house_listings"), run, f"{run}/_checkpoint")
    return jobs.read_appended(spark, f"{run}/listings")


def stream_score_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = price_jobs.run_job(spark, data_dir, config.ENRICHED)
    predictor = fitted.predictor(spark)
    run = storage.run_folder(spark, "stream_score_listings")
    jobs.score_listings_stream(_stream(spark, data_dir, "listings_to_score"), predictor,
                               f"{run}/predictions", f"{run}/_checkpoint")
    return jobs.read_appended(spark, f"{run}/predictions")


def stream_weekly_sales_by_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.run_folder(spark, "stream_weekly_sales_by_region")
    jobs.weekly_sales_stream(_stream(spark, data_dir, "house_listings"), f"{run}/result", f"{run}/_checkpoint")
    return snapshots.latest(spark, f"{run}/result")


def stream_store_item_daily_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.run_folder(spark, "stream_store_item_daily_totals")
    jobs.daily_totals_stream(_stream(spark, data_dir, "store_item_train"), f"{run}/result", f"{run}/_checkpoint")
    return snapshots.merged(spark, f"{run}/result", ["date", "store"])


def stream_price_model_monitor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error of the enriched job's saved predictor on sales since the end of its training rows."""
    predictor = price_jobs.run_job(spark, data_dir, config.ENRICHED).predictor(spark)
    run = storage.run_folder(spark, "stream_price_model_monitor")
    jobs.model_monitor_stream(_stream(spark, data_dir, "house_listings"), predictor, config.ENRICHED.test_start, run,
                              f"{run}/_checkpoint")
    return snapshots.latest(spark, f"{run}/result")


WEEKLY_SALES_BY_REGION_SQL = (
    "SELECT CAST(date_trunc('week', d) AS DATE) AS week, region, count(*)::BIGINT AS sales, avg(label) AS mean_label "
    f"FROM (SELECT region, {R.sale_date('sold_on')} AS d, {R.label(R.money('sold_price'), 0.0)} AS label "
    "FROM house_listings) WHERE label BETWEEN 4 AND 8 AND d IS NOT NULL GROUP BY ALL")
