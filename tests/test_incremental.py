"""Keyed batch loading and snapshot merging on small made-up batches."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pricewell.streaming import incremental, snapshots

SCHEMA = "id long, price string, city string"


def _table(spark, table):
    return sorted(tuple(r) for r in incremental.read_current(spark, table).collect())


def test_batches_merge_by_key_and_reloads_change_nothing(spark):
    table = tempfile.mkdtemp(prefix="listings-") + "/t"
    # Made-up scraped rows: batch a repeats row 1 exactly; batch b re-scrapes id 2 with a new price.
    a = spark.createDataFrame([(1, "$100", "X"), (1, "$100", "X"), (2, "$200", None)], SCHEMA)
    b = spark.createDataFrame([(2, "$210", "Y"), (3, "$300", "Z")], SCHEMA)
    assert incremental.merge_batch(spark, table, a, "a")
    assert _table(spark, table) == [(1, "$100", "X"), (2, "$200", None)]
    assert incremental.merge_batch(spark, table, b, "b")
    after_b = _table(spark, table)
    assert after_b == [(1, "$100", "X"), (2, "$210", "Y"), (3, "$300", "Z")]
    assert not incremental.merge_batch(spark, table, a, "a")
    assert _table(spark, table) == after_b
    assert incremental.loaded_batches(spark, table) == ["a", "b"]


def test_changes_replay_idempotently_and_leave_earlier_files(spark):
    table, keys = tempfile.mkdtemp(prefix="totals-") + "/t", ["day", "store"]
    schema = "day string, store long, sales long"
    assert snapshots.merged(spark, table, keys) is None

    def current():
        return sorted(tuple(r) for r in snapshots.merged(spark, table, keys).collect())

    def files():
        return {str(f): f.stat().st_mtime_ns for f in Path(table).rglob("*.parquet")}

    snapshots.add_changes(spark.createDataFrame([("d1", 1, 10), ("d1", 2, 5)], schema), table, 0)
    before = files()
    change = spark.createDataFrame([("d1", 2, 7), ("d2", 1, 3)], schema)
    want = [("d1", 1, 10), ("d1", 2, 7), ("d2", 1, 3)]
    for _ in range(2):
        snapshots.add_changes(change, table, 1)
        assert current() == want
    snapshots.add_changes(spark.createDataFrame([("d1", 1, 0)], schema), table, 2)
    assert current() == [("d1", 1, 0), *want[1:]]
    assert before.items() <= files().items()
