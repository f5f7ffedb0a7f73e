"""Whitening of embeddings from exact integer statistics.

Entries become whole numbers whose bits are packed across rows, one bit plane
for each bit of each dimension. The number of rows in which two planes are both
set, weighted by the places of their bits, adds up to the exact cross-products,
whatever the order of rows and tasks. They are centred as integers before the
eigenvectors of their covariance are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.vectors import finite_vectors, usual_length

SCALE = 1024
OFFSET = 100_000
LIMIT = 2.0**50
"""Entries beyond it have no whole number that a double can hold; their vectors are left out."""
BLOCK = 8192
"""Rows whose bits are packed together."""
DIGIT = 16
"""Sums of cross-products are kept in digits of so many bits, so that none can overflow 64 bits."""


@dataclass
class Whitening:
    """Exact sums of the fitted vectors, and the principal components of their covariance, largest first."""

    length: int
    n: int
    low: np.ndarray
    """Smallest whole number of each dimension."""
    sums: list[int]
    """Sum of each dimension, counted from `low`."""
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _whole(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows are whitened, their entries as whole numbers)."""
    chosen, values = finite_vectors(column, length)
    fits = (np.abs(values) <= LIMIT).all(axis=1)
    chosen[chosen] = fits
    return chosen, np.floor(SCALE * values[fits]).astype(np.int64) + OFFSET


def _ranges(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest whole number of each dimension; empty without vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, x = _whole(b.column(0), length)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(length), pa.int32()), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], ["at", "low", "high"])

    rows = (vectors.select("embedding").mapInArrow(run, "at int, low long, high long")
            .groupBy("at").agg(F.min("low"), F.max("high")).orderBy("at").collect())
    return np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)


def _cross_products(vectors: DataFrame, length: int, low: np.ndarray, high: np.ndarray) -> list[list[int]]:
    """Exact cross-products of all dimensions, counted from `low`, and of a last one that is 1 in every row."""
    planes = [(d, bit) for d in range(length) for bit in range(int(high[d] - low[d]).bit_length())] + [(length, 0)]
    of, bits = np.array(planes).T
    digits = (2 * int(bits.max()) + 1) // DIGIT + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, (length + 1) * digits), np.int64)
        for b in batches:
            _, x = _whole(b.column(0), length)
            x = np.column_stack((x - low, np.ones(len(x), np.int64)))
            for at in range(0, len(x), BLOCK):
                block = x[at:at + BLOCK]
                packed = np.zeros((len(planes), -(-len(block) // 64) * 8), np.uint8)
                packed[:, :-(-len(block) // 8)] = np.packbits(block.T[of] >> bits[:, None] & 1, axis=1)
                words = packed.view(np.uint64)
                for p in range(len(planes)):
                    both = np.bitwise_count(words[p] & words[p:]).sum(axis=1, dtype=np.int64)
                    place = bits[p] + bits[p:]
                    place[1:] += of[p + 1:] == of[p]  # two planes of one dimension meet in either order
                    total[of[p]] += np.bincount(of[p:] * digits + place // DIGIT, both << place % DIGIT, total.shape[1]).astype(np.int64)
        where = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(total.ravel()[where])], ["at", "n"])

    sums = [[0] * (length + 1) for _ in range(length + 1)]
    for r in vectors.select("embedding").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        i, place = divmod(r["at"], (length + 1) * digits)
        sums[i][place // digits] += r["n"] << place % digits * DIGIT
    for i in range(length):
        for j in range(i + 1, length + 1):
            sums[j][i] = sums[i][j]
    return sums


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Learn the principal components of all usable vectors of the column `embedding`."""
    length = usual_length(vectors)
    low, high = _ranges(vectors, length) if length else (np.zeros(0, np.int64), None)
    if not len(low):
        return Whitening(length, 0, low, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    products = _cross_products(vectors, length, low, high)
    n, sums = products[length][length], products[length][:length]
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / n**2 for j in range(length)] for i in range(length)])
    values, columns = np.linalg.eigh(covariance)
    return Whitening(length, n, low, sums, columns.T[::-1], np.maximum(values[::-1], 0), float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, keep: int = 8) -> DataFrame:
    """(vec_id, deviation, whitened) of every usable vector.

    `whitened` has the vector's distance from the mean along each of the first
    `keep` components, in units of its standard deviation; null where nothing
    varies. `deviation` is the exact sum over dimensions of (n * x - S) ** 2, for
    whole numbers x = floor(1024 * entry) + 100000, n fitted vectors and their sums S.

    Left out are vectors that are null, hold null, non-finite or entries beyond
    2 ** 50, or differ in length from most others. Repeated rows count each, a null
    vec_id is kept, and only `vec_id` and `embedding` are read. Without usable
    vectors the result is empty.
    """
    n, k = fitted.n, min(keep, len(fitted.components))
    scale = np.sqrt(fitted.eigenvalues[:k])
    flat = fitted.eigenvalues[:k] <= 1e-12 * fitted.trace
    axes = (fitted.components[:k] / np.where(flat, np.nan, scale)[:, None]).T
    mean = np.array([s / n for s in fitted.sums])

    def deviations(x: np.ndarray) -> list[Decimal]:
        small = n * max(int(x.max(initial=0)), 1) < 2**31 / fitted.length
        apart = n * x.astype(np.int64 if small else object) - np.array(fitted.sums, np.int64 if small else object)
        return [Decimal(int(v)) for v in (apart * apart).sum(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            chosen, x = _whole(b.column(1), fitted.length)
            x = x - fitted.low
            values = pa.array(((x - mean) @ axes).ravel(), from_pandas=True)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([b.column(0).filter(pa.array(chosen)), pa.array(deviations(x), pa.decimal128(38)), rows],
                                             ["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return (rows if n else rows.limit(0)).mapInArrow(run, "vec_id long, deviation decimal(38, 0), whitened array<double>")


def identity_error(whitened: DataFrame, keep: int) -> float | None:
    """Largest entry, without its sign, of the covariance of `whitened` minus the identity; null without rows."""
    w = [F.col("whitened")[i] for i in range(keep)]
    pairs = [(i, j) for i in range(keep) for j in range(i + 1)]
    row = whitened.agg(*(F.covar_pop(w[i], w[j]) for i, j in pairs)).first()
    return max((abs(v - (i == j)) for (i, j), v in zip(pairs, row) if v is not None), default=None)
