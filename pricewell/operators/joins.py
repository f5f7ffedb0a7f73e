"""Join helpers: broadcasts behind a size check, and joins in which null equals null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be copied to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows (counted), else unchanged.

    Meant for small lookup tables (factors per item, means per group): above
    the bound the join falls back to a shuffle join chosen by the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null being a value of its own; the keys of the left side are kept."""
    names = {k: f"_right_{k}" for k in keys}
    on = F.lit(True)
    for k, r in names.items():
        on = on & F.col(f"`{k}`").eqNullSafe(F.col(f"`{r}`"))
    return left.join(right.withColumnsRenamed(names), on, how).drop(*names.values())
