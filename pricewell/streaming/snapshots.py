"""Versioned result tables of streams and repeated loads.

Batch `n` writes the folder `v=<n>`, which counts once it holds Spark's
`_SUCCESS` marker. Replaying batch `n` writes the same folder again, so nothing
counts twice. A table is either a series of full results, of which the newest
is read, or a series of changed rows, of which the newest row per key is read.
A batch of changes leaves all earlier files as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import storage

VERSION = "_version"


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed folders of a table, in order."""
    fs, root = storage.hadoop_path(spark, table)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    found = [int(n.removeprefix("v=")) for n in names if n.startswith("v=")]
    return sorted(v for v in found if fs.exists(storage.hadoop_path(spark, f"{table}/v={v}/_SUCCESS")[1]))


def latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest full result."""
    found = versions(spark, table)
    return spark.read.parquet(f"{table}/v={found[-1]}") if found else None


def publish(result: DataFrame, table: str, batch_id: int) -> None:
    """Write a full result as the snapshot of `batch_id`."""
    result.write.mode("overwrite").parquet(f"{table}/v={batch_id}")


def add_changes(changed: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows that batch `batch_id` adds or replaces, one per key."""
    publish(changed.withColumn(VERSION, F.lit(batch_id)), table, batch_id)


def merged(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key over all committed changes."""
    folders = [f"{table}/v={v}" for v in versions(spark, table)]
    if not folders:
        return None
    rows = spark.read.parquet(*folders)
    others = [c for c in rows.columns if c not in (*keys, VERSION)]
    newest = F.max_by(F.struct(*others), VERSION).alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*[c if c in keys else f"_row.{c}" for c in rows.columns if c != VERSION])
