"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import storage


def _key(line: Column) -> Column:
    """128 bits that stand for a line, compared as it is."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _has_word(line: Column) -> Column:
    return F.length(F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))) > 0


def boilerplate_lines(docs: DataFrame, host: str, ratio: float, min_pages: int, folder: str) -> DataFrame:
    """(host, lines): keys of the lines found on more than `ratio` of a host's pages, and on `min_pages` at least.

    Pages of a host with the same text are one page, and a page counts a line
    once. A host has at most (mean lines a page) / ratio such lines. The counts
    are written to `folder`.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.array_distinct(F.transform(F.filter(_lines(text), _has_word), _key))
    pages = (docs.select(F.col(host).alias("host"), _key(text).alias("page"), keys.alias("lines"))
             .groupBy("host", "page").agg(F.first("lines").alias("lines")))
    itself = F.array(F.lit(None).cast("struct<a:bigint,b:bigint>"))  # stands for the page in the host's total
    counts = (pages.select("host", F.explode(F.concat("lines", itself)).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")))
    counts = storage.stage(counts.where((F.col("n") >= min_pages) | F.col("line").isNull()), f"{folder}/counts")
    totals = counts.where("line is null").select(F.col("host").alias("of"), F.col("n").alias("pages"))
    common = (counts.where("line is not null").join(totals, F.col("host").eqNullSafe(F.col("of")))
              .where(F.col("n") > ratio * F.col("pages")))
    return common.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.02, min_pages: int = 3) -> DataFrame:
    """The documents with their text freed of boilerplate lines, and `_lines_dropped`.

    For each host, the pages that contain a line are divided by all its pages;
    lines above `ratio` go wherever they stand, however short the page. Pages
    with the same text count as one, so copies of a page do not make its lines
    common. The ratio decides on hosts of every size; `min_pages` only keeps
    lines that two pages share by chance.

    All other columns stay as they are, but for an earlier `_lines_dropped`, which is replaced. Pages with a null host count as one
    host. A null text stays null; blank lines stay and never count. An empty
    table gives an empty result.
    """
    folder = storage.scratch_folder(docs.sparkSession, "line_boilerplate")
    common = storage.stage(boilerplate_lines(docs, host, ratio, min_pages, folder), f"{folder}/lines")
    mark = "_" * (1 + max(map(len, docs.columns)))  # longer than any of the table's own names
    common = common.toDF(f"{mark}host", f"{mark}common")
    joined = docs.join(common, docs[host].eqNullSafe(common[f"{mark}host"]), "left")
    kept = F.filter(_lines(docs["text"]), lambda x: ~F.array_contains(f"{mark}common", _key(x)) | ~_has_word(x))
    cleaned = joined.withColumn(f"{mark}kept", F.when(F.col(f"{mark}common").isNotNull() & docs["text"].isNotNull(), kept))
    dropped = F.when(F.col(f"{mark}kept").isNotNull(), F.size(_lines(docs["text"])) - F.size(f"{mark}kept")).otherwise(0)
    return cleaned.select(
        *[F.coalesce(F.array_join(f"{mark}kept", "\n"), docs[c]).alias(c) if c == "text" else docs[c]
          for c in docs.columns if c.lower() != "_lines_dropped"],
        dropped.cast("long").alias("_lines_dropped"))
