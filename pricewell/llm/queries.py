"""Runnable corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.llm.benchmark_leaks import benchmark_leaks
from pricewell.llm.collocations import collocations
from pricewell.llm.html_text import extract_main_text
from pricewell.llm.line_boilerplate import drop_boilerplate_lines
from pricewell.llm.near_duplicates import near_duplicate_groups
from pricewell.llm.near_vectors import near_vector_groups
from pricewell.llm.packing import pack_documents
from pricewell.llm.quality_model import fit_quality_model, quality_scores
from pricewell.llm.quality_rules import quality_verdicts
from pricewell.llm.repeated_passages import drop_repeated_passages
from pricewell.llm.token_counts import token_counts
from pricewell.llm.whitening import fit_whitening, identity_error, whiten
from pricewell.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ACCEPTED = 0.3
"""Score from which a document counts as good."""


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out() -> Column:
    """Whether a document is kept from training, by its id: one in five."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def quality_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def repeated_passages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and digest of every document once passages of earlier documents are gone."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def main_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (extract_main_text(read_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def token_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by greedy longest match."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file())


def boilerplate_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return (drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
            .select("doc_id", "source", "text", F.col("_lines_dropped").alias("n_lines_dropped")))


def packed_sequences_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they contain."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"), least=0.95)


def whitened_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its first eight whitened components, a row for each."""
    vectors = read_table(spark, data_dir, "embeddings")
    fitted = fit_whitening(vectors)
    keep = min(8, len(fitted.eigenvalues))
    rows = storage.stage(whiten(vectors, fitted, keep), f"{storage.scratch_folder(spark, 'whitening')}/rows")
    shares = [float(e / fitted.trace) if fitted.trace else None for e in fitted.eigenvalues[:keep]]
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                    F.lit(shares).cast("array<double>")[F.col("at")].alias("explained"),
                    F.lit(identity_error(rows, keep)).cast("double").alias("identity_error")))


def collocations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that keep together best in each language."""
    return collocations(read_table(spark, data_dir, "documents"), max_words=3, min_count=10, covered=50, top=2000)
