"""Student t distribution helpers for the few summary rows of a significance test."""

from __future__ import annotations

import math


def t_cdf(t: float, df: int) -> float:
    """P(T <= t) for Student's t with a whole number of degrees of freedom.

    With tan(a) = t / sqrt(df), the density integrates to a finite sum over powers of cos(a).
    """
    angle = math.atan2(t, math.sqrt(df))
    odd = df % 2
    term = math.cos(angle) if odd else 1.0
    total = 0.0
    for k in range(2 + odd, df + 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (k - 1) / k
    inside = 2.0 / math.pi * (angle + math.sin(angle) * total) if odd else math.sin(angle) * total
    return (1.0 + inside) / 2.0


def t_ppf(q: float, df: int) -> float:
    """Quantile of Student's t, by bisection on the distribution function."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def one_sided_mean_test(mean: float, sd: float, n: int, confidence: float = 0.99) -> tuple:
    """p-value of H0: mean <= 0 and the two-sided confidence interval of the mean."""
    if n < 2 or mean is None:
        return None, None, None
    if sd is None or sd == 0.0:
        p = 0.0 if mean > 0 else 1.0
        return p, mean, mean
    se = sd / math.sqrt(n)
    p = 1.0 - t_cdf(mean / se, n - 1)
    half = t_ppf(1.0 - (1.0 - confidence) / 2.0, n - 1) * se
    return p, mean - half, mean + half
