"""From raw documents to training sequences.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept. `run` writes each stage's result to shared storage and reads it
again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import storage
from pricewell.llm.benchmark_leaks import without_leaks
from pricewell.llm.line_boilerplate import drop_boilerplate_lines
from pricewell.llm.near_duplicates import one_of_each_group
from pricewell.llm.packing import pack_documents
from pricewell.llm.quality_model import fit_quality_model, keep_quality
from pricewell.llm.queries import ACCEPTED, tokenizer_file
from pricewell.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, accepts."""
    return keep_quality(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")), ACCEPTED)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the lines that their source repeats on many pages; n_chars follows the text."""
    cleaned = drop_boilerplate_lines(docs)
    return cleaned.selectExpr(*(f"cast(length(text) as long) as {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    return pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", drop_site_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed training sequences of the folder's documents."""
    docs, folder = read_table(spark, data_dir, "documents"), storage.scratch_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = storage.stage(stage(spark, docs, data_dir), f"{folder}/{k}")
    return docs
