"""The corpus pipeline from documents to training sequences, on a small table."""

from __future__ import annotations

import os

import corpus_pipeline
from pricewell.sources.tables import read_table


def test_stages_keep_the_table_and_packing_takes_what_they_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    # rows without an id, a text or a source, and a repeated row, go through all stages
    odd = [(None, "no id " * 60, None, None, None), (10**9, None, "en", "x", 0), (10**9 + 1, "", None, None, 0)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).union(docs.limit(1))
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == read_table(spark, folder, "documents").columns, name
        assert 0 < docs.count() <= rows, name
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_whole_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lengths = corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length").collect()
    assert lengths and all(r[1] == 2048 or r[1] & (r[1] - 1) == 0 for r in lengths)
