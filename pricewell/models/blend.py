"""Greedy ensemble selection with replacement over candidate predictions.

The blend of k candidates with weights w has mean squared error w'Ew, where
E[i][j] is the mean product of the residuals of candidates i and j. One
aggregation pass computes E; every greedy round is then a k x k product on
the driver, so selection costs one scan however many rounds it runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def residual_products(df: DataFrame, preds: dict[str, Column], label: Column) -> tuple[int, list[list[float]]]:
    """Row count and the k x k matrix of mean residual products (one aggregation)."""
    names = list(preds)
    res = {n: preds[n] - label for n in names}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(F.avg(res[a] * res[names[j]]).alias(f"e_{i}_{j}"))
    row = df.agg(*aggs).first()
    k = len(names)
    e = [[0.0] * k for _ in range(k)]
    for i in range(k):
        for j in range(i, k):
            v = row[f"e_{i}_{j}"]
            e[i][j] = e[j][i] = float("nan") if v is None else float(v)
    return int(row["n"]), e


def blend_mse(weights: list[float], e: list[list[float]]) -> float:
    k = len(weights)
    return sum(weights[i] * weights[j] * e[i][j] for i in range(k) for j in range(k))


def greedy_selection(names: list[str], e: list[list[float]], rounds: int = 25) -> dict:
    """Caruana-style forward selection with replacement.

    Each round adds the candidate whose inclusion gives the lowest blend
    error (ties by name); the best round seen is kept, earliest on ties, so
    the blend is never worse than the best single candidate.
    Returns picks per name at the best round, that round and its RMSE.
    """
    order = sorted(range(len(names)), key=lambda i: names[i])
    counts = [0] * len(names)
    best = (math.inf, 0, list(counts))
    for r in range(1, rounds + 1):
        choice, choice_mse = None, math.inf
        for i in order:
            trial = list(counts)
            trial[i] += 1
            mse = blend_mse([c / r for c in trial], e)
            if mse < choice_mse:
                choice, choice_mse = i, mse
        if choice is None:
            break
        counts[choice] += 1
        if choice_mse < best[0]:
            best = (choice_mse, r, list(counts))
    mse, r, picks = best
    return {"picks": dict(zip(names, picks)), "round": r,
            "rmse": math.sqrt(max(mse, 0.0)) if r else None,
            "weights": {n: (p / r if r else 0.0) for n, p in zip(names, picks)}}
