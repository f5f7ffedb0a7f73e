"""Readers for the Parquet tables a data folder holds (one `<name>.parquet` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import storage


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped house-sale listings, every column but `id` raw text."""
    return read_table(spark, data_dir, "house_listings")


def listings_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings_to_score")


def store_item_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_item_train")


def store_item_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_item_test")


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """(path, size, time of change) of each of a table's files: differs once the table does."""
    fs, path = storage.hadoop_path(spark, table_path(data_dir, name))
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) that a file stream reads to receive one table's files."""
    path = table_path(data_dir, name)
    if storage.is_folder(spark, path):
        return path, "*.parquet"
    return data_dir.rstrip("/"), f"{name}.parquet"
