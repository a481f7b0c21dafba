"""Least squares from one distributed pass: the Gram matrix X'X, X'y and y'y.

Every task sums outer products of its rows (a fixed-size aggregate combined
map-side), so only a (k+1) x (k+1) matrix reaches the driver, whatever the row
count. The driver solves it with a pseudo-inverse, which gives the
minimum-norm solution when features are collinear.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class GramStats:
    names: list[str]  # "intercept" first, then the features
    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    sum_y: float


@dataclass
class LinearFit:
    terms: list[str]
    coefficients: np.ndarray  # intercept first
    stats: GramStats = field(repr=False)

    @property
    def intercept(self) -> float:
        return float(self.coefficients[0])

    def coefficient_map(self) -> dict[str, float]:
        return {t: float(c) for t, c in zip(self.terms, self.coefficients)}

    def prediction(self) -> Column:
        """The fitted value as a column expression, evaluated in Spark's generated code."""
        expr = F.lit(float(self.coefficients[0]))
        for name, coef in zip(self.terms[1:], self.coefficients[1:]):
            expr = expr + F.lit(float(coef)) * F.col(f"`{name}`").cast("double")
        return expr


def _gram_aggs(features: list[str], target: str):
    cols = [F.lit(1.0)] + [F.col(f"`{f}`").cast("double") for f in features]
    y = F.col(f"`{target}`").cast("double")
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    aggs.append(F.sum(y).alias("sy"))
    return k, aggs


def _stats_of(row, k: int, features: list[str]) -> GramStats:
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"xy_{i}"] or 0.0
    return GramStats(
        ["intercept", *features], int(row["n"]), xtx, xty, float(row["yy"] or 0.0), float(row["sy"] or 0.0)
    )


def gram(df: DataFrame, features: list[str], target: str) -> GramStats:
    k, aggs = _gram_aggs(features, target)
    return _stats_of(df.agg(*aggs).first(), k, features)


def gram_by(df: DataFrame, features: list[str], target: str, by: str) -> dict:
    """Gram pieces per value of ``by`` in one grouped aggregate (one small row per group)."""
    k, aggs = _gram_aggs(features, target)
    return {row[by]: _stats_of(row, k, features) for row in df.groupBy(by).agg(*aggs).collect()}


def gram_pinv(xtx: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of X'X computed on columns scaled to unit root-mean-square.

    Raw columns differ by many orders of magnitude (codes against tonnages), so
    the scaling keeps the rank decision about collinearity, not about units.
    """
    scale = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    scale[scale == 0] = 1.0
    size, direction = np.linalg.eigh(xtx / np.outer(scale, scale))
    kept = size > 1e-10 * size.max(initial=0.0)
    inv = (direction[:, kept] / size[kept]) @ direction[:, kept].T / np.outer(scale, scale)
    if kept.all():
        return inv
    # Scaling changes which solution is shortest, so the free directions are projected out in
    # the original units.
    free, _ = np.linalg.qr(direction[:, ~kept] / scale[:, None])
    onto = np.eye(len(scale)) - free @ free.T
    return onto @ inv @ onto


def solve(stats: GramStats) -> LinearFit:
    beta = gram_pinv(stats.xtx) @ stats.xty
    return LinearFit(stats.names, beta, stats)


def fit(df: DataFrame, features: list[str], target: str) -> LinearFit:
    """Unregularised least squares with an intercept (minimum-norm when collinear)."""
    return solve(gram(df, features, target))
