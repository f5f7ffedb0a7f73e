"""Vectors of an embeddings table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The most frequent length of the column's vectors, the longer one on a tie; 0 without any."""
    sizes = (vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
             .agg(F.max_by("size", F.struct("count", "size"))).first())
    return sizes[0] or 0


def finite_vectors(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows hold `length` finite numbers, those rows as a matrix of doubles)."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    values = column.filter(right).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(values).all(axis=1)
    rows = np.flatnonzero(right.to_numpy(zero_copy_only=False))[finite]
    chosen = np.zeros(len(column), bool)
    chosen[rows] = True
    return chosen, values[finite]
