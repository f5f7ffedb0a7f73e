"""Removal of passages that an earlier document already has, found through super-k-mers.

A window is a fixed number of consecutive words. Windows are brought together by
their minimiser, the word run inside with the smallest hash. Consecutive windows
mostly share it, so they travel to its bucket as one packed string. There the
windows of each bucket are compared word for word, in order of document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.llm.words import SpanHasher, spans, texts

ANCHOR_WORDS = 16
"""Words of a minimiser: long enough that unrelated texts seldom share one."""
CROWDED = 100_000
"""Windows in one bucket beyond which every window becomes a bucket of its own, so that no task holds more."""

_order = SpanHasher(1)


def _runs(words: list[bytes], window: int, anchor: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(joined words, word starts, word ends, first window of each run, its minimiser) of a text's super-k-mers."""
    joined, starts, ends = spans(words)
    if len(words) < window:
        return joined, starts, ends, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _order(joined, starts[:len(words) - anchor + 1], ends[anchor - 1:])
    least = grams
    reach = 1
    while reach < window - anchor + 1:  # minimum over ever longer stretches
        step = min(reach, window - anchor + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return joined, starts, ends, first, least[first].view(np.int64)


def _anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(doc_id, version, key, n): the distinct minimisers of every document, with their numbers of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for t in texts(b):
                _, starts, _, first, runs = _runs((t or b"").split(), window, anchor)
                distinct, at = np.unique(runs, return_inverse=True)
                keys.append(distinct)
                sizes.append(np.bincount(at, np.diff(np.append(first, len(starts) - window + 1)) if len(first) else None))
            n = [len(k) for k in keys[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(b.column(i).to_numpy(zero_copy_only=False), n), t) for i, t in ((0, pa.int64()), (2, pa.int32()))),
                 pa.array(np.concatenate(keys)), pa.array(np.concatenate(sizes).astype(np.int32))], ["doc_id", "version", "key", "n"])

    return docs.mapInArrow(run, "doc_id long, version int, key long, n int")


def _packed(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(key, doc_id, version, at, words): the runs of windows whose minimiser is among the document's `keys`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple] = []
            for doc, version, text, wanted in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), texts(b), b.column(3)):
                joined, starts, ends, first, keys = _runs(text.split(), window, anchor)
                last = np.append(first[1:], len(starts) - window + 1) + window - 2
                for i in np.flatnonzero(np.isin(keys, wanted.values.to_numpy())):
                    out.append((int(keys[i]), doc, version, int(first[i]), joined[starts[first[i]]:ends[last[i]]]))
                    if len(out) == 20_000:
                        yield _rows(out, PACKED)
                        out = []
            yield _rows(out, PACKED)

    return docs.mapInArrow(run, "key long, doc_id long, version int, at long, words binary")


PACKED = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32()), ("at", pa.int64()), ("words", pa.binary())])
COVERED = pa.schema([("doc_id", pa.int64()), ("version", pa.int32()), ("at", pa.int64()), ("until", pa.int64())])
WINDOWS = pa.schema([("digest", pa.binary()), ("doc_id", pa.int64()), ("version", pa.int32()), ("at", pa.int64())])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _windows(packed: bytes, window: int) -> Iterator[bytes]:
    _, starts, ends = spans(packed.split())
    return (packed[a:b] for a, b in zip(starts.tolist(), ends[window - 1:].tolist()))


def _seen_before(packed: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, at, until): word ranges whose windows a smaller doc_id has in the same bucket.

    Rows come sorted by bucket and document, so the first document seen with a
    window is the smallest. Only one bucket's windows are held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, first = None, {}
        for b in batches:
            out = []
            for key, doc, version, at, words in zip(*(c.to_pylist() for c in b.columns)):
                if key != bucket:
                    bucket, first = key, {}
                for i, w in enumerate(_windows(words, window), at):
                    if first.setdefault(w, doc) < doc:
                        if out and out[-1][:2] == (doc, version) and out[-1][2] <= i <= out[-1][3]:
                            out[-1] = (doc, version, out[-1][2], i + window)
                        else:
                            out.append((doc, version, i, i + window))
            yield _rows(out, COVERED)

    ordered = packed.repartition("key").sortWithinPartitions("key", "doc_id", "version", "at")
    return ordered.mapInArrow(run, "doc_id long, version int, at long, until long")


def _seen_before_crowded(packed: DataFrame, window: int) -> DataFrame:
    """As `_seen_before` for buckets of very many windows: smallest doc_id by window digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for _, doc, version, at, words in zip(*(c.to_pylist() for c in b.columns)):
                out += [(hashlib.blake2b(w, digest_size=16).digest(), doc, version, i)
                        for i, w in enumerate(_windows(words, window), at)]
                if len(out) > 50_000:
                    yield _rows(out, WINDOWS)
                    out = []
            yield _rows(out, WINDOWS)

    single = packed.mapInArrow(run, "digest binary, doc_id long, version int, at long")
    least = single.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return (single.join(least.where("first < last").select("digest", "first"), "digest").where("first < doc_id")
            .select("doc_id", "version", "at", (F.col("at") + window).alias("until")))


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, version, ranges): per document the word ranges covered by windows that a smaller doc_id has too.

    `version` is a hash of the text and tells documents apart that share an id. Ranges are (at, until) pairs of word offsets and may overlap. Documents
    without such windows have no row.
    """
    anchor = min(ANCHOR_WORDS, window)
    docs = (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .withColumn("version", F.hash("text")))
    folder = storage.scratch_folder(docs.sparkSession, "repeated_passages")
    anchors = storage.stage(_anchors(docs, window, anchor), f"{folder}/anchors")
    shared = (anchors.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.sum("n").alias("n"))
              .where("a < b").select("key", (F.col("n") > CROWDED).alias("crowded")))
    shared = storage.stage(shared, f"{folder}/shared")
    wanted = anchors.join(shared.select("key"), "key").groupBy("doc_id", "version").agg(F.collect_set("key").alias("keys"))
    packed = storage.stage(_packed(docs.join(wanted, ["doc_id", "version"]), window, anchor), f"{folder}/packed")
    crowded = shared.where("crowded").select("key")
    covered = _seen_before(packed.join(crowded, "key", "left_anti"), window).union(
        _seen_before_crowded(packed.join(crowded, "key", "left_semi"), window))
    return covered.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "until")).alias("ranges"))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without the passages an earlier one has.

    Words are runs of bytes other than ASCII white space, compared unchanged. A
    word goes if a window of `window` words around it also starts in a document
    with a smaller doc_id; windows are judged on the input. The kept words are
    joined by one space. A null text counts as empty; texts shorter than a window
    stay whole. Rows that share a doc_id don't count against each other, whatever their texts, and
    rows with a null doc_id stay whole. Only `doc_id` and `text` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, removed, kept = [], [], []
            for text, ranges in zip(texts(b), b.column(2)):
                words = (text or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if ranges.is_valid:
                    np.add.at(gone, ranges.values.field(0).to_numpy(), 1)
                    np.add.at(gone, ranges.values.field(1).to_numpy(), -1)
                stay = np.cumsum(gone[:-1]) == 0
                total.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay) if s]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    return (docs.join(repeated_ranges(docs, window), ["doc_id", "version"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string"))
