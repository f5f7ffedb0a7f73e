"""Price-model studies: improvements, the model of every column, and the weekly monitor."""

from __future__ import annotations

import os
import tempfile

import pytest

from pricewell import config
from pricewell.models import features
from pricewell.models.label_means import LabelMeans
from pricewell.plans import model_studies as S
from pricewell.plans import price_jobs
from pricewell.plans import stream_queries as Q
from pricewell.sources import tables
from pricewell.streaming import jobs, snapshots


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_each_improvement_is_scored_on_the_same_rows(spark, data_dir, monkeypatch):
    read, job_rows = [], S.listings.job_rows
    monkeypatch.setattr(S.listings, "job_rows", lambda *args: read.append(args) or job_rows(*args))
    got = {r.variant: r for r in S.price_improvement_study_table(spark, data_dir).collect()}
    assert list(got) == list(S.VARIANTS)
    assert len(read) == 1  # the raw text is read once for all variants
    assert len({r.test_rows for r in got.values()}) == 1
    assert got["outliers_removed"].train_rows < got["baseline"].train_rows < got["more_history"].train_rows
    assert got["all"].test_rmse < got["baseline"].test_rmse


def test_model_of_every_column_beats_the_type_mean(spark, data_dir):
    got = {r.model: r for r in S.full_listing_price_model_table(spark, data_dir).collect()}
    chosen, = (r for r in got.values() if r.chosen)
    assert chosen.test_rmse < got["type_mean"].test_rmse
    assert sorted(r.rank for r in got.values()) == list(range(1, len(got) + 1))


def test_label_means_leave_a_rows_own_fold_out(spark):
    rows = spark.createDataFrame([(1, "Oak hill", 5.0), (2, None, 7.0)], "id long, c string, label double")
    folder = tempfile.mkdtemp(prefix="label-means-")
    means = LabelMeans.fit(rows, ["c"], "label", f"{folder}/sums")
    own = {r.id: r for r in means.encode(rows, True, f"{folder}/a").collect()}
    assert (own[1].c_value, own[1].c_words, own[2].c_value) == (6.0, 6.0, 6.0)
    new = spark.createDataFrame([(1, "Oak hill"), (2, "oak lane"), (3, "")], "id long, c string")
    seen = {r.id: r for r in means.encode(new, False, f"{folder}/b").collect()}
    near = (5.0 + 5 * 6.0) / 6
    assert seen[1].c_value == pytest.approx(near) and seen[2].c_value == 6.0
    assert seen[2].c_words == pytest.approx((near + 6.0) / 2) and seen[3].c_words == 6.0


def test_monitor_adds_up_to_the_test_error_across_restarts(spark, data_dir):
    run = price_jobs.run_job(spark, data_dir, config.ENRICHED)
    folder, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    raw = tables.listings(spark, data_dir)
    raw.repartition(3).write.mode("overwrite").parquet(folder)
    for once in (True, False):
        stream = jobs.file_stream(spark, folder, "*.parquet", raw.schema, max_files=1)
        jobs.model_monitor_stream(stream, run.predictor(spark), config.ENRICHED.test_start, out, f"{out}/_checkpoint", once)
    weeks = {str(r.week): r for r in snapshots.latest(spark, f"{out}/result").collect()}
    whole = {str(r.week): r for r in Q.stream_price_model_monitor_table(spark, data_dir).collect()}
    assert {w: r.sales for w, r in weeks.items()} == {w: r.sales for w, r in whole.items()}
    first = [weeks[w] for w in ("2021-02-15", "2021-02-22")]
    n = sum(r.sales for r in first)
    assert n == run.test_rows
    assert (sum(r.sales * r.rmse ** 2 for r in first) / n) ** 0.5 == pytest.approx(run.test_rmse[run.chosen])
    assert (sum(r.sales * r.type_mean_rmse ** 2 for r in first) / n) ** 0.5 == pytest.approx(run.test_rmse["type_mean"])


def test_numeric_features_are_read_as_numbers(spark):
    # Made-up mean labels, too small or large for plain decimal text.
    rows = spark.createDataFrame([(1, 2.5e-5, 4.0), (2, 3.0e9, 4.0)], "id long, words double, same double")
    spec = features.learn_spec(rows, ["words", "same"])
    assert spec.kinds == {"words": "number"}
    assert [r.f_words for r in features.prepare(rows, spec, ["id"]).orderBy("id").collect()] == [2.5e-5, 3.0e9]
