"""Benchmark items inside training documents, by containment search over MinHash sketches.

Test items are short and documents long, so their similarity says little; what
counts is the share of an item's word shingles that a document contains. Items
are grouped by size. Each size class has a sketch length of its own: with n
shingles and containment c, a document that contains the item has at least one
of its n - ceil(c * n) + 1 smallest shingle hashes. Documents that hit a sketch
are verified against all shingles of the item, so no leak is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.llm.words import SpanHasher, spans, texts

BLOCK_SHINGLES = 4_000_000
"""Item shingles sent to all executors at a time; larger benchmarks are searched in several blocks."""

_hash = SpanHasher(5)
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, without ASCII case and punctuation."""
    joined, starts, ends = spans((text or b"").lower().translate(_FOLD).split())
    if len(starts) < size:
        return np.zeros(0, np.uint64)
    return np.unique(_hash(joined, starts[:len(starts) - size + 1], ends[size - 1:]))


def size_class(n: int) -> int:
    """Upper bound of the size class of an item with n shingles: the next power of two."""
    return 1 << (n - 1).bit_length()


def sketch_length(upper: int, containment: float) -> int:
    """Smallest hashes to keep of an item with up to `upper` shingles."""
    return upper - math.ceil(containment * upper - 1e-9) + 1


class ItemIndex:
    """Sketches of a block of benchmark items and all their shingles."""

    def __init__(self, items: list[tuple[int, np.ndarray]], containment: float) -> None:
        self.items, self.containment = items, containment
        sketches = [h[:sketch_length(size_class(len(h)), containment)] for _, h in items]
        hashes = np.concatenate([*sketches, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]

    def leaks(self, document: np.ndarray) -> list[tuple[int, float]]:
        """(item_id, containment) of the items that a document's shingles contain."""
        a = np.searchsorted(self.hashes, document, "left")
        hit = np.flatnonzero(np.append(self.hashes, 0)[a] == document) if len(self.hashes) else []
        hit = [i for i in hit if a[i] < len(self.hashes)]
        found = {o for i in hit for o in self.owners[a[i]:np.searchsorted(self.hashes, document[i], "right")].tolist()}
        out = []
        for o in sorted(found):
            item, shingles = self.items[o]
            at = np.searchsorted(document, shingles)
            share = float(np.mean(document[np.minimum(at, len(document) - 1)] == shingles))
            if share >= self.containment - 1e-9:
                out.append((item, share))
        return out


def _indexes(benchmark: DataFrame, shingle: int, containment: float) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [shingle_hashes(t, shingle).view(np.int64) for t in texts(b)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, pa.list_(pa.int64()))], ["item_id", "hashes"])

    folder = storage.scratch_folder(benchmark.sparkSession, "benchmark_leaks")
    items = (benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
             .mapInArrow(run, "item_id long, hashes array<long>").where("size(hashes) > 0"))
    items = storage.stage(items.distinct(), f"{folder}/items")
    total = items.agg(F.sum(F.size("hashes"))).first()[0] or 0
    blocks = total // BLOCK_SHINGLES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        yield ItemIndex([(r["item_id"], np.array(r["hashes"], np.int64).view(np.uint64)) for r in rows], containment)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for every document that contains a benchmark item.

    A document contains an item if at least `containment` of the item's distinct
    word shingles occur anywhere in it. Items with fewer words than a shingle,
    null texts and items without an id match nothing. Repeated document rows
    give repeated results, repeated items with one text count once. Only the id
    and `text` columns are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for index in _indexes(benchmark, shingle, containment):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(doc, *leak) for doc, text in zip(b.column(0).to_pylist(), texts(b))
                        for leak in shared.value.leaks(shingle_hashes(text, shingle))]
                doc, item, share = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(share, pa.float64())],
                    ["doc_id", "item_id", "containment"])

        out = out.union(docs.mapInArrow(run, out.schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents, all columns, that contain no benchmark item in the sense of `benchmark_leaks`."""
    for index in _indexes(benchmark, shingle, containment):
        docs = docs.mapInArrow(_clean_rows(docs.sparkSession.sparkContext.broadcast(index), shingle), docs.schema)
    return docs


def _clean_rows(shared, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([not shared.value.leaks(shingle_hashes(t, shingle)) for t in texts(b)], pa.bool_()))

    return run
