"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within a small Hamming distance are found by the generalised
pigeonhole principle. The 64 bits are cut into partitions, correlated bits
together, and each partition gets its own distance threshold. If the thresholds
of m partitions add up to `max_bits - m + 1`, two fingerprints within `max_bits`
agree within the threshold in at least one partition. The thresholds come from
a dynamic programme over estimated candidate counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewell import storage
from pricewell.llm.components import connected_components
from pricewell.llm.words import texts

BITS = 64
CROWDED = 100
"""Fingerprints in one bucket beyond which links are found through shared neighbours, not pairs."""


def simhash(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the shingle hashes set it.

    ASCII letters are lower-cased. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(g), 42) for g in zip(*(words[i:] for i in range(size)))),
                         np.uint64, len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([simhash(t, shingle) for t in texts(b)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """(number of fingerprints, 64 x 64 counts of bits set together), summed on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            x = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(x.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            both, n = both + bits.T @ bits, n + len(x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BITS * BITS + 1), pa.int32()), pa.array([*both.ravel(), n], pa.float64())], ["at", "n"])

    rows = (prints.select("fingerprint").mapInArrow(run, "at int, n double")
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros(BITS * BITS + 1)
    for r in rows:
        sums[r["at"]] = r["n"]
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in m groups of nearly equal size, each grown from a free bit by its strongest correlations."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(m):
        group = [min(free, key=lambda i: (-max(strength[i, j] for j in free if j != i), i) if len(free) > 1 else (0, i))]
        free.remove(group[0])
        while len(group) < BITS // m + (k < BITS % m):
            best = max(free, key=lambda i: (strength[i, group].sum(), -i))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def partition_plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to search, for the cheapest number of partitions.

    The estimated cost of a partition is its probe keys plus the pairs expected
    to agree within its threshold. Threshold -1 leaves a partition out.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for m in range(1, max_bits + 2):
        groups = correlated_groups(n, both, m)
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            distance = np.array([1.0])
            for q in differ[group]:
                distance = np.convolve(distance, [1 - q, q])
            cost = [0.0] + [n * sum(math.comb(len(group), i) for i in range(t + 1))
                            + n * n / 2 * distance[:t + 1].sum() for t in range(max_bits + 1)]
            longer: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (spent, chosen) in plans.items():
                for t in range(-1, max_bits + 1):
                    option = (spent + cost[t + 1], (*chosen, t))
                    longer[total + t] = min(longer.get(total + t, (math.inf, ())), option)
            plans = longer
        spent, chosen = plans[max_bits - m + 1]
        if spent < best[0]:
            best = spent, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS if value >> (BITS - 1) else 0)


def _variants(value: Column, bits: list[int] | range, radius: int) -> Column:
    """Array of the value with every choice of up to `radius` of the given bits flipped."""
    flips = [_signed(c) for r in range(radius + 1) for c in combinations(bits, r)]
    return F.transform(F.array(*map(F.lit, flips)), lambda x: x.cast("long").bitwiseXOR(value))


def near_links(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """(a, b) links that join all distinct fingerprints within `max_bits` bits, directly or through others.

    `prints` has one row per distinct fingerprint and the node that stands for
    it. Buckets of up to `crowded` fingerprints are probed and verified pair by
    pair. In larger ones each fingerprint names its neighbours at half the
    distance: two fingerprints are within `max_bits` exactly if they share one,
    so the work stays in proportion to the fingerprints, however many lie close.
    """
    def keys(part: int, bits: list[int], radius: int) -> Column:
        exact = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)).cast("long"))
        return F.transform(_variants(exact, bits, radius), lambda k: F.struct(
            F.lit(part).alias("part"), k.alias("key"), (k == exact).alias("home")))

    plan = partition_plan(*bit_statistics(prints), max_bits)
    probes = prints.select("node", "fingerprint", F.inline(F.flatten(F.array(*(
        keys(part, bits, radius) for part, (bits, radius) in enumerate(plan))))))
    full = (probes.where("home").groupBy("part", "key").agg(F.count("*").alias("n"))
            .where(F.col("n") > crowded).select("part", "key"))
    full = storage.stage(full, f"{storage.scratch_folder(prints.sparkSession, 'near_links')}/crowded")
    home = probes.where("home").join(full, ["part", "key"], "left_anti")
    other = probes.select("part", "key", F.col("node").alias("b"), F.col("fingerprint").alias("near"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    pairs = (home.withColumnRenamed("node", "a").join(other, ["part", "key"])
             .where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b"))

    inner = max_bits // 2
    around = (probes.join(full, ["part", "key"], "left_semi").select("node", "fingerprint").distinct()
              .select("node", "fingerprint", F.explode(
                  _variants(F.col("fingerprint"), range(BITS), max_bits - inner)).alias("shared")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("shared"))) <= inner
    centre = around.groupBy("shared").agg(F.min(F.when(near, F.col("node"))).alias("b"), F.count("*").alias("n"))
    stars = (around.join(centre.where("n > 1 and b is not null"), "shared")
             .where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b"))
    return pairs.union(stars)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's own
    included. Texts that are null or have no words share fingerprint zero.
    Repeated rows keep their number; a row with a null doc_id gets the component
    of its fingerprint, null if no other document has it. An empty table gives an empty result. Only
    `doc_id` and `text` are read, so other columns may have any name.
    """
    folder = storage.scratch_folder(docs.sparkSession, "near_duplicates")
    all_prints = storage.stage(fingerprints(docs, shingle), f"{folder}/fingerprints")
    prints = storage.stage(all_prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), f"{folder}/distinct")
    links = near_links(prints.where("node is not null"), max_bits)
    components = connected_components(links, "a", "b")
    labels = (prints.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return all_prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest doc_id stays.

    All columns are kept. Rows that repeat that doc_id are versions of one
    document, whatever their texts, so one of them stays. Rows with a null doc_id have no place in a group and all stay.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), shingle, max_bits)
    stay = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_stay")).distinct()
    first = docs.join(stay, docs["doc_id"] == stay["_stay"], "left_semi").dropDuplicates(["doc_id"])
    return first.union(docs.where("doc_id is null"))
