"""Streaming jobs end with the same rows as their batch counterparts, across stops and restarts."""

from __future__ import annotations

import tempfile

from pricewell.plans import listing_reports as L
from pricewell.plans import store_item_reports as SI
from pricewell.plans import stream_queries as Q
from pricewell.sources import tables
from pricewell.streaming import jobs, snapshots

from table_comparison import assert_same_rows, duck

WEEKLY_SQL = Q.WEEKLY_SALES_BY_REGION_SQL


def test_clean_stream_matches_batch(spark, data_dir):
    assert_same_rows(Q.stream_clean_listings_table(spark, data_dir), duck(data_dir), L.CLEAN_LISTINGS_SQL)


def test_weekly_stream_matches_sql(spark, data_dir):
    assert_same_rows(Q.stream_weekly_sales_by_region_table(spark, data_dir), duck(data_dir), WEEKLY_SQL)


def test_daily_totals_stream_matches_batch(spark, data_dir):
    assert_same_rows(Q.stream_store_item_daily_totals_table(spark, data_dir), duck(data_dir),
                     SI.STORE_ITEM_DAILY_TOTALS_SQL)


def _split_files(spark, data_dir, name, parts):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    df = tables.read_table(spark, data_dir, name)
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder, df.schema


def test_restart_resumes_without_loss_or_repeats(spark, data_dir):
    folder, schema = _split_files(spark, data_dir, "house_listings", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for once in (True, True, False):
        stream = jobs.file_stream(spark, folder, "*.parquet", schema, max_files=1)
        jobs.clean_listings_stream(stream, out, f"{out}/_checkpoint", once=once)
    assert_same_rows(jobs.read_appended(spark, f"{out}/listings"), duck(data_dir), L.CLEAN_LISTINGS_SQL)


def test_daily_totals_restart_counts_resent_rows_once(spark, data_dir):
    folder, schema = _split_files(spark, data_dir, "store_item_train", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for once in (True, False):
        stream = jobs.file_stream(spark, folder, "*.parquet", schema, max_files=1)
        jobs.daily_totals_stream(stream, f"{out}/result", f"{out}/_checkpoint", once=once)
    got = snapshots.merged(spark, f"{out}/result", ["date", "store"])
    assert_same_rows(got, duck(data_dir), SI.STORE_ITEM_DAILY_TOTALS_SQL)


def test_weekly_restart_keeps_late_rows(spark, data_dir):
    folder, schema = _split_files(spark, data_dir, "house_listings", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for once in (True, True, False):
        stream = jobs.file_stream(spark, folder, "*.parquet", schema, max_files=1)
        jobs.weekly_sales_stream(stream, f"{out}/result", f"{out}/_checkpoint", once=once)
    assert_same_rows(snapshots.latest(spark, f"{out}/result"), duck(data_dir), WEEKLY_SQL)
