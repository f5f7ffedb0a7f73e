"""CSV, zipped-CSV and Feather sources on small made-up files with awkward values."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.feather
import pytest
from pyspark.sql import functions as F

from pricewell.sources import csv_text, feather, zipped_csv

# Made-up listing rows: a quoted comma, a doubled quote, a line break, NA and a leading zero.
HEADER = ["id", "address", "summary", "zip"]
ROWS = [
    ["1", "12 Oak St, Unit 4", 'Said "cozy"\nand bright', "007"],
    ["2", "NA", "", "00501"],
    ["3", " 9 Elm ", "Ünïcode  text ", "N/A"],
]
WANT = [("1", "12 Oak St, Unit 4", 'Said "cozy"\nand bright', "007"), ("2", None, None, "00501"),
        ("3", " 9 Elm ", "Ünïcode  text ", None)]


def _csv(rows):
    def q(v):
        return '"' + v.replace('"', '""') + '"'
    return "\n".join(",".join(q(v) for v in r) for r in [HEADER] + rows) + "\n"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_folder(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for i, chunk in enumerate((ROWS[:2], ROWS[2:])):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write(_csv(chunk))
    df = csv_text.read_csv_text(spark, folder)
    assert df.columns == HEADER and all(t == "string" for _, t in df.dtypes)
    assert _sorted(df) == sorted(WANT, key=repr)


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, content in members.items():
            zf.writestr(name, content)


def test_zipped_csv_members(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(folder, "a.zip"), {"one.csv": _csv(ROWS[:1]), "two.csv": _csv(ROWS[1:2])})
    _zip(os.path.join(folder, "b.zip"), {"three.csv": _csv(ROWS[2:])})
    df = zipped_csv.read_zipped_csv(spark, folder)
    assert df.rdd.getNumPartitions() == 2  # small archives are one task each
    assert _sorted(df) == sorted(WANT, key=repr)


def test_zipped_csv_archives_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(folder, "a.zip"), {})
    _zip(os.path.join(folder, "b.zip"), {"one.csv": _csv([])})
    _zip(os.path.join(folder, "c.zip"), {"two.csv": _csv(ROWS)})
    df = zipped_csv.read_zipped_csv(spark, folder)
    assert df.columns == HEADER
    assert _sorted(df) == sorted(WANT, key=repr)


def test_zipped_csv_rejects_other_header(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(folder, "a.zip"), {"one.csv": _csv(ROWS[:1])})
    _zip(os.path.join(folder, "b.zip"), {"two.csv": "id,street\n1,x\n"})
    with pytest.raises(Exception, match="header of two.csv"):
        zipped_csv.read_zipped_csv(spark, folder).collect()


def test_members_of_a_large_archive_are_dealt_to_several_tasks(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="zip-")
    path = os.path.join(folder, "a.zip")
    _zip(path, {f"{i}.csv": _csv([row]) for i, row in enumerate(ROWS * 3)})
    whole = zipped_csv.read_zipped_csv(spark, folder)
    monkeypatch.setattr(zipped_csv, "PARTITION_BYTES", os.path.getsize(path) // 3 + 1)
    reader = zipped_csv.ZippedCsvReader(folder, whole.schema)
    tasks = [[tuple(r.values()) for batch in reader.read(p) for r in batch.to_pylist()] for p in reader.partitions()]
    assert len(tasks) == 3 and all(tasks)
    assert sorted(sum(tasks, []), key=repr) == sorted((tuple(r) for r in whole.collect()), key=repr)


def test_record_batches_are_dealt_to_several_tasks(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="feather-") + "/t"
    df = spark.range(0, 25_000, 1, 1).selectExpr("id", "id * 2 as twice")
    feather.write_feather(df, folder)
    (batches, size), = feather._manifest(folder).values()
    monkeypatch.setattr(feather, "PARTITION_BYTES", size // batches + 1)
    reader = feather.FeatherReader(folder, df.select("twice").schema)
    tasks = [sum(b.num_rows for b in reader.read(p)) for p in reader.partitions()]
    assert len(tasks) == batches > 1 and sum(tasks) == 25_000
    assert feather.read_feather(spark, folder, ["twice"]).rdd.getNumPartitions() == 1


def test_zipped_csv_rejects_broken_archive(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(folder, "a.zip"), {"one.csv": _csv(ROWS[:1])})
    with open(os.path.join(folder, "broken.zip"), "wb") as f:
        f.write(b"this is not a zip archive")
    with pytest.raises(Exception, match="broken.zip"):
        zipped_csv.read_zipped_csv(spark, folder).collect()


def test_feather_round_trip_and_columns(spark):
    df = spark.createDataFrame(WANT, "id string, address string, summary string, zip string").repartition(2)
    folder = os.path.join(tempfile.mkdtemp(prefix="arrow-"), "t")
    feather.write_feather(df, folder)
    files = [f for f in os.listdir(folder) if f.endswith(".arrow")]
    assert len(files) == 2
    assert _sorted(feather.read_feather(spark, folder)) == sorted(WANT, key=repr)
    two = feather.read_feather(spark, folder, ["zip", "id"])
    assert two.columns == ["zip", "id"]
    assert _sorted(two) == sorted(((w[3], w[0]) for w in WANT), key=repr)


def test_overlapping_appends_keep_each_others_files(spark):
    folder = tempfile.mkdtemp(prefix="arrow-") + "/t"
    schema = spark.range(1).schema

    def batch(*ids):
        return pa.record_batch({"id": pa.array(ids, pa.int64())})

    first, second = feather.FeatherWriter(folder, schema), feather.FeatherWriter(folder, schema)
    of_first, of_second = first.write(iter([batch(1, 2)])), second.write(iter([batch(3)]))
    assert feather.list_files(folder) == []  # nothing is committed yet
    second.commit([of_second])
    third = feather.FeatherWriter(folder, schema)
    first.commit([of_first])
    third.commit([third.write(iter([batch(4)]))])
    second.write(iter([batch(5)]))  # a repeated attempt whose file is never committed
    assert _sorted(feather.read_feather(spark, folder)) == [(1,), (2,), (3,), (4,)]


def test_append_keeps_files_of_other_programs(spark):
    folder = tempfile.mkdtemp(prefix="arrow-")
    pyarrow.feather.write_feather(pa.table({"id": pa.array([7], pa.int64())}), f"{folder}/other.feather")
    feather.write_feather(spark.range(2), folder, mode="append")
    assert _sorted(feather.read_feather(spark, folder)) == [(0,), (1,), (7,)]


@pytest.mark.parametrize("rule, taken", [
    ("n > 3", True), ("n = 4 and name is not null", True), ("name in ('b', 'x')", True), ("name like 'a%'", True),
    ("name is null", True), ("day <= date '2021-01-02'", True), ("name >= 'b'", True), ("n <> 4", False),
    ("share > 0.5", False), ("share = double('NaN')", False), ("n > 2 or name = 'a'", False),
])
def test_filters_are_answered_by_the_reader(spark, rule, taken):
    # Made-up rows with nulls and a NaN.
    rows = [(1, "a", "2021-01-01", 0.1), (4, "b", "2021-01-02", float("nan")), (5, None, None, 0.7), (None, "ab", "2021-01-03", None)]
    df = spark.createDataFrame(rows, "n long, name string, day string, share double").withColumn("day", F.to_date("day"))
    folder = tempfile.mkdtemp(prefix="arrow-") + "/t"
    feather.write_feather(df, folder)
    found = feather.read_feather(spark, folder).where(rule)
    assert repr(_sorted(found)) == repr(_sorted(df.where(rule)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert (" Filter " not in plan) == taken
