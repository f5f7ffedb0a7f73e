"""Tables that grow or differ between reads: appended files, reordered columns, replaced listings."""

from __future__ import annotations

import os
import shutil

import pytest

from pricewell import config
from pricewell.models.features import learn_spec
from pricewell.plans import price_jobs
from pricewell.sources import csv_text, feather


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_appended_arrow_files_add_rows(spark, tmp_path, scheme):
    path = f"{scheme}{tmp_path}/table"
    feather.write_feather(spark.range(2), path)
    feather.write_feather(spark.range(2, 3), path, mode="append")
    assert sorted(r.id for r in feather.read_feather(spark, path).collect()) == [0, 1, 2]


def test_csv_files_with_other_column_order_stop_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,city\n1,A\n")
    (tmp_path / "b.csv").write_text("city,id\nZ,4\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_text.read_csv_text(spark, str(tmp_path)).collect()


def test_fits_follow_a_replaced_table(spark, tmp_path):
    root = os.environ["TEST_DATA_DIR"]
    table = tmp_path / "house_listings.parquet"
    shutil.copyfile(f"{root}/sf0.001/house_listings.parquet", table)
    before = price_jobs.run_job(spark, str(tmp_path), config.BASELINE)
    assert price_jobs.run_job(spark, str(tmp_path), config.BASELINE) is before
    shutil.copyfile(f"{root}/sf0.01/house_listings.parquet", table)
    assert price_jobs.run_job(spark, str(tmp_path), config.BASELINE).train_rows > before.train_rows


@pytest.mark.parametrize("rows", [80, 3000])
def test_feature_kinds_do_not_depend_on_size_or_dollar_signs(spark, rows):
    # prices made up without the usual sign
    table = spark.range(rows).selectExpr(
        "cast(100000 + id as string) as listed_price", "concat('word', id % 7) as type", "concat('code', id) as code",
        "concat('a house with ', id, ' rooms') as remark")
    assert learn_spec(table, table.columns).kinds == {
        "listed_price": "money", "type": "category", "code": "category", "remark": "text"}
