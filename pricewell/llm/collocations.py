"""Phrases whose words keep together, mined by joins over sorted occurrences.

The words of the corpus are written once as a relation of occurrences, sorted by
piece and position. Phrases grow a word at a time: occurrences of neighbouring
positions are merged, groups are counted, and only occurrences of frequent
phrases go on to the next length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewell import storage
from pricewell.llm.words import texts

BREAK = 0
"""Stands between pieces where word ids are listed."""
STOPS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)
ROW = 96
"""Occurrences in one row of the stored relation, as far as pieces allow, and new words in one.
Spark decodes thousands of rows of a file at once and hands 10,000 to Python, so that longer ones fill a task's memory."""
COUNTED = 1 << 20
"""Occurrences that a task works on at once, as far as rows allow."""
DICTIONARY = 16 << 20
"""Bytes of distinct word ids that a stored file may list once and then refer to, which takes a third of the space."""
REMEMBERED = 200_000
"""Words whose ids a task remembers for each language; beyond that it starts afresh."""
FILTER_BITS = 27
"""Frequent phrases are looked up in a bitmap of 2 ** FILTER_BITS bits (16 MB), whatever their number.
Phrases that share a bit with a frequent one get through and go when they are counted."""


class WordIds(dict):
    """64-bit ids of one language's words; `fresh` lists the words met since it was last emptied."""

    def __init__(self, lang: str) -> None:
        super().__init__({b".": BREAK})
        self.seed = xxh64_intdigest(lang, 42)
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self[b"."] = BREAK
            return self[word]
        number = xxh64_intdigest(word, self.seed)
        self[word] = number = number - (1 << 64) if number >> 63 else number
        self.fresh.append(word)
        return number


def _relation(ids: np.ndarray) -> pa.ListArray:
    """Word ids that end with a break as rows of about ROW ids, cut at breaks."""
    breaks = np.flatnonzero(ids == BREAK) + 1
    ends = breaks[np.searchsorted(breaks, np.arange(ROW, len(ids), ROW))] if len(ids) else breaks
    offsets = np.unique(np.concatenate(([0], ends, [len(ids)])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int64()))


def _stretches(rows: pa.ListArray) -> list[np.ndarray]:
    """The ids of all rows, in stretches of about COUNTED ids that end where a row ends."""
    ends = rows.offsets.to_numpy()[1:] - rows.offsets[0].as_py()
    cuts = np.searchsorted(ends, np.arange(COUNTED, ends[-1], COUNTED)) if len(ends) else []
    return np.split(rows.flatten().to_numpy(), np.unique(ends[cuts]) if len(cuts) else [])


def _stored(relation: DataFrame, path: str) -> DataFrame:
    relation.write.option("parquet.dictionary.page.size", DICTIONARY).parquet(path)
    return relation.sparkSession.read.parquet(path)


OCCURRENCES = pa.schema([("ids", pa.list_(pa.int64())), ("lang", pa.string()), ("n_words", pa.int64()),
                         ("words", pa.list_(pa.string()))])


def occurrences(docs: DataFrame) -> DataFrame:
    """The words of all texts in order, as rows of ids; further rows have a language's word count and new words."""

    def listed(parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = _relation(np.concatenate(parts))
        return pa.RecordBatch.from_arrays([ids, *(pa.nulls(len(ids), f.type) for f in list(OCCURRENCES)[1:])], schema=OCCURRENCES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordIds] = {}
        for b in batches:
            parts, size, n_words = [], 0, defaultdict(int)
            for lang, text in zip(b.column(0).to_pylist(), texts(b)):
                words = (text or b"").lower().translate(STOPS).replace(b".", b" . ").split()
                words.append(b".")
                if lang not in known:
                    known[lang] = WordIds(lang)
                parts.append(np.fromiter(map(known[lang].__getitem__, words), np.int64, len(words)))
                n_words[lang] += int(np.count_nonzero(parts[-1]))
                size += len(words)
                if size > COUNTED:
                    yield listed(parts)
                    parts, size = [], 0
            if parts:
                yield listed(parts)
            for lang, n in n_words.items():
                fresh, known[lang].fresh = known[lang].fresh, []
                rows = [fresh[i:i + ROW] for i in range(0, len(fresh), ROW)] or [[]]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(rows), OCCURRENCES[0].type), pa.array([lang] * len(rows), pa.string()),
                                                  pa.array([n] + [0] * (len(rows) - 1), pa.int64()),
                                                  pa.array(rows, pa.list_(pa.binary())).cast(pa.list_(pa.string()))], schema=OCCURRENCES)

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(run, "ids array<long>, lang string, n_words long, words array<string>"))


def _phrases(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(word ids of the phrase at each position, whether it lies within a piece)."""
    if len(ids) < size:
        return np.zeros((0, size), np.int64), np.zeros(0, bool)
    phrases = np.lib.stride_tricks.sliding_window_view(ids, size)
    return phrases, (phrases != BREAK).all(axis=1)


def _mixed(phrases: np.ndarray) -> np.ndarray:
    """A 64-bit number for each phrase, of which the high bits are the best."""
    factors = np.random.default_rng(7).integers(2**62, 2**63, phrases.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    return (phrases.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)


def count_phrases(relation: DataFrame, size: int) -> DataFrame:
    """(phrase, n) of all phrases of `size` words, a phrase being its word ids as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids in _stretches(b.column(0)):
                phrases, whole = _phrases(ids, size)
                phrases = phrases[whole]
                phrases = phrases[np.argsort(_mixed(phrases))]
                first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1))[:len(phrases)])
                data = phrases[first].astype(">i8")
                offsets = np.arange(len(first) + 1, dtype=np.int32) * 8 * size
                keys = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(np.append(first, len(phrases))), pa.int64())], ["phrase", "n"])

    return (relation.select("ids").where("ids is not null").mapInArrow(run, "phrase binary, n long")
            .groupBy("phrase").agg(F.sum("n").alias("n")))


def _bitmap(frequent: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the frequent phrases of `size` words, put together on the executors in parts of 4 KB."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            phrases = np.frombuffer(b"".join(b.column(0).to_pylist()), ">i8").astype(np.int64).reshape(-1, size)
            bits = (_mixed(phrases) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits)], ["bit"])

    parts = (frequent.select("phrase").mapInArrow(run, "bit long").groupBy((F.col("bit") / 32768).cast("long").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect())
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for r in parts:
        bitmap[4096 * r["part"]:4096 * (r["part"] + 1)] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def keep_frequent(relation: DataFrame, frequent: DataFrame, size: int) -> DataFrame:
    """The stretches of the relation whose phrases of `size` words are all frequent, if long enough for a longer phrase."""
    bitmap = relation.sparkSession.sparkContext.broadcast(_bitmap(frequent, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids in _stretches(b.column(0)):
                phrases, stays = _phrases(ids, size)
                bits = _mixed(phrases) >> np.uint64(64 - FILTER_BITS)
                stays &= (bitmap.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], stays, [False]))))
                start, end = edges[::2], edges[1::2]
                start, end = start[end - start > 1], end[end - start > 1]
                length = end - start + size  # a stretch of words and the break after it
                close = np.cumsum(length)
                kept = ids[np.repeat(start - close + length, length) + np.arange(length.sum())]
                kept[close - 1] = BREAK
                yield pa.RecordBatch.from_arrays([_relation(kept)], ["ids"])

    return relation.select("ids").where("ids is not null").mapInArrow(run, "ids array<long>")


def _scored(counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) of every phrase of two or more words by its lowest-scoring cut."""
    part = counts.select(F.col("phrase").alias("part"), "n")
    cuts = counts.where("length(phrase) > 8").selectExpr(
        "phrase", "n as a", "explode(sequence(1, length(phrase) div 8 - 1)) as k")
    cuts = (cuts.withColumns({"part": F.expr("substring(phrase, 1, 8 * k)"), "rest": F.expr("substring(phrase, 8 * k + 1)")})
            .join(part.withColumnRenamed("n", "l"), "part").drop("part")
            .join(part.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest"))
    score = F.expr("cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    return (cuts.withColumn("score", score).groupBy("phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and split at `. , ; : ! ?` and line ends into
    pieces, and those at spaces and tabs into words. Phrases of 2 to `max_words`
    words count wherever they lie within a piece. `a` is a phrase's count, at least
    `min_count`; `l` and `r` are those of the two parts it is cut into, `n` is the
    language's word count, and `score` is a * a / (l * r) in millionths, rounded
    down, for the cut with the lowest score (the first on a tie). A phrase goes if
    a longer frequent one holds it in `covered` percent of its places or more.
    Ranks follow score, count and phrase.

    A null language is `und`, a null text is empty, and repeated rows count each.
    Only `lang` and `text` are read, so other columns may have any name. Words are
    told apart by 64-bit hashes of language and word.
    """
    folder = storage.scratch_folder(docs.sparkSession, "collocations")
    words = relation = _stored(occurrences(docs), f"{folder}/occurrences")
    frequent = []
    for size in range(1, max_words + 1):
        if size > 1:
            relation = _stored(keep_frequent(relation, frequent[-1], size - 1), f"{folder}/relation{size}")
        frequent.append(storage.stage(count_phrases(relation, size).where(F.col("n") >= min_count), f"{folder}/frequent{size}"))
    counts = reduce(DataFrame.union, frequent)

    longer = counts.where("length(phrase) > 16").selectExpr(
        "phrase", "n", "length(phrase) div 8 as size").selectExpr("*", "explode(sequence(2, size - 1)) as k").selectExpr(
        "n", "phrase", "k", "explode(sequence(0, size - k)) as at").selectExpr("substring(phrase, 8 * at + 1, 8 * k) as phrase", "n")
    held = longer.groupBy("phrase").agg(F.max("n").alias("held"))
    chosen = (_scored(counts).join(held, "phrase", "left")
              .where(F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a"))))

    lexicon = (words.where("words is not null").select("lang", F.explode("words").alias("word")).distinct()
               .select(F.unhex(F.lpad(F.hex(F.xxhash64("lang", "word")), 16, "0")).alias("id"), "lang", "word"))
    spelled = (chosen.select("phrase", F.expr("explode(sequence(1, length(phrase) div 8)) as at"))
               .selectExpr("phrase", "at", "substring(phrase, 8 * at - 7, 8) as id")
               .join(lexicon, "id").groupBy("phrase")
               .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")))
    n_words = words.where("lang is not null").groupBy("lang").agg(F.sum("n_words").alias("n"))
    named = (chosen.join(spelled, "phrase").join(n_words, "lang")
             .select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score"))
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = named.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)  # no task ranks a whole language
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
