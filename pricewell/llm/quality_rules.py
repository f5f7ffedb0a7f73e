"""Quality rules for documents, as a cascade that stops at the first rejection.

All rules are column expressions. Their cost and the share of documents that
they reject are estimated on a sample; those that reject most for their cost run
first, and a document that one rejects skips the rest.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000
"""Documents on which the rules' costs and rejections are estimated; they pass through the driver."""
SAMPLE_BYTES = 50_000
"""Longest text among them, which bounds the sample to 50 MB. The order of the rules rests on it, no verdict does."""

#: Each rule rejects where its expression is true; `text`, `words` and the measures of `text_measures` are at hand.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 3 and n_dup_lines > 0.3 * size(split(text, '\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "exclamations": "length(text) - length(translate(text, '!', '')) > 0.3 * n_words",
    "few_letters": "length(regexp_replace(text, '[^\\\\p{L}\\\\p{M}]+', '')) < 0.6 * word_chars",
    "capitals": "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.5 * word_chars",
}


def _let(value: Column, use) -> Column:
    """use(value), the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Number of words inside word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window have
    theirs sorted; sorting brings equal windows together in n log n time.
    """
    hashes = _let(words, lambda w: F.transform(
        F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - (window - 1))).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(w, i - 1 + k) for k in range(window)])))

    def covered(starts: Column) -> Column:
        return window + F.aggregate(
            F.sequence(F.lit(1), F.size(starts) - 1), F.lit(0),
            lambda total, i: total + F.least(F.lit(window), F.get(starts, i) - F.get(starts, i - 1)))

    def repeated(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = _let(placed, lambda p: F.filter(p, lambda x, i: (
            (F.get(p, i - 1)["h"] == x["h"]) & (i > 0)) | (F.get(p, i + 1)["h"].eqNullSafe(x["h"]))))
        return _let(F.sort_array(F.transform(again, lambda x: x["i"])), covered)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and words with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space; a null text has
    none. n_dup_lines counts lines with a word that equal an earlier line.
    """
    def count(of: Column | str) -> Column:
        return F.size(of).cast("long")

    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, " \t\r\x0b\x0c", "") != "")
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != "")))
    return measured.select(
        "doc_id", "text", "words", count("words").alias("n_words"),
        F.length(F.translate("text", " \t\n\r\x0b\x0c", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))


def rule_order(docs: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules' names, those first that reject most of a sample for the time they take.

    The sample is the first rows that Spark reads, without very long texts, so it stays
    small and no more of the table is touched.
    """
    spark = docs.sparkSession
    usual = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    first = spark.createDataFrame(usual.take(SAMPLE_ROWS), usual.schema)
    sample = storage.stage(text_measures(first).coalesce(1), f"{storage.scratch_folder(spark, 'quality_rules')}/sample")

    def run(condition: str) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.expr(condition).cast("int")), F.max(F.length("text")), F.max(F.size("words"))).first()[0]
        return share or 0.0, time.perf_counter() - began

    run("true")
    idle = run("true")[1]
    worth = {name: share / max(took - idle, 1e-3) for name, (share, took) in ((n, run(c)) for n, c in rules.items())}
    return sorted(rules, key=lambda name: -worth[name])


def quality_verdicts(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of every document.

    base_failed: fewer than 50 words, or over half of the words lie in repeated
    three-word windows. Such documents run no rule and are not kept. The others
    are kept if no rule rejects them. The order of the rules affects the time
    taken, never the verdict. Null and empty texts fail the base check; repeated
    rows and null ids are kept as rows. Only `doc_id` and `text` are read.
    """
    rules = RULES if rules is None else rules
    measured = text_measures(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), False)
    for name in rule_order(docs, rules) if rules else []:
        kept = kept.when(F.expr(rules[name]), False)
    return (measured.withColumn("base_failed", failed).withColumn("kept", kept.otherwise(True))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
