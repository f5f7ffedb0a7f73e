"""Bootstrap of sums: how far totals over ids would move if other ids had been drawn.

Each id is drawn a Poisson number of times with mean 1, which for ratios of sums
comes to the same as drawing as many ids as there are with replacement. The numbers
follow from the id alone, so all redraws are summed in one pass over the rows, and
the same table always gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances of at most 0, 1, 2, ... draws, as shares of 2 ** 64.
AT_MOST = [min(int(p * 2**64), 2**64 - 1) for p in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))]
BLOCK = 1000
"""Ids whose draws are made at once."""


def draws(ids: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each id: a row for each id, a column for each redraw."""
    x = ids.astype(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return sum((x > np.uint64(limit)).astype(np.float64) for limit in AT_MOST)


def redrawn_sums(totals: DataFrame, id_col: str, columns: list[str], redraws: int) -> DataFrame:
    """(redraw, *columns): the columns' sums in each redraw, from a table with one row per id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((redraws, len(columns)))
        for b in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns[1:]])
            ids = b.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), BLOCK):
                sums += draws(ids[at:at + BLOCK], redraws).T @ values[at:at + BLOCK]
        if sums.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(redraws), pa.int32()), *(pa.array(c) for c in sums.T)], ["redraw", *columns])

    schema = ", ".join(["redraw int", *(f"`{c}` double" for c in columns)])
    drawn = totals.select(F.xxhash64(id_col), *(F.col(c).cast("double") for c in columns)).mapInArrow(run, schema)
    return drawn.groupBy("redraw").agg(*(F.sum(c).alias(c) for c in columns))
