"""Idempotent, keyed loading of scraped batches into a listing table.

Each batch is written once, as the changed rows of a versioned table, and its
name is recorded. A batch whose name is recorded is skipped, so rerunning a load
changes nothing; one that dies before its name is recorded is loaded again with
the same result.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.streaming import snapshots

LOG = "_batches"


def loaded_batches(spark: SparkSession, table: str) -> list[str]:
    """Names of the loaded batches, in load order."""
    fs, log = storage.hadoop_path(spark, f"{table}/{LOG}")
    entries = [s.getPath().getName().split("-", 1) for s in fs.listStatus(log)] if fs.exists(log) else []
    return [unquote(name) for _, name in sorted(entries, key=lambda e: int(e[0]))]


def read_current(spark: SparkSession, table: str, key: str = "id") -> DataFrame:
    """The newest row of every key."""
    rows = snapshots.merged(spark, table, [key])
    if rows is None:
        raise ValueError(f"{table} has no loaded batch")
    return rows


def one_row_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Collapse a batch to one row per key; among differing rows the largest row wins (deterministic)."""
    others = [c for c in batch.columns if c != key]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in others])).alias("_row")
    return batch.groupBy(key).agg(best).select(key, *[F.col(f"_row.`{c}`").alias(c) for c in others])


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_name: str, key: str = "id") -> bool:
    """Load one batch into the table by key; returns False when it was already loaded."""
    if batch_name in loaded_batches(spark, table):
        return False
    version = max(snapshots.versions(spark, table), default=-1) + 1
    snapshots.add_changes(one_row_per_key(batch, key), table, version)
    fs, entry = storage.hadoop_path(spark, f"{table}/{LOG}/{version}-{quote(batch_name, safe='')}")
    fs.create(entry).close()
    return True
