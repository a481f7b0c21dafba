"""Histograms, box statistics and exact order statistics against brute-force NumPy.

The rows are made up for the test: one hot group holding most of them, with
many ties, a group with a single row, a group whose values are all equal, and
null and NaN values that must be ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from berthwise.operators.sides import checked_side

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows() -> list[tuple[str, float | None, int]]:
    rng = np.random.default_rng(7)
    rows: list[tuple[str, float | None, int]] = []
    rows += [("hot", float(rng.integers(0, 20)), i) for i in range(400)]
    # one value holds half of all rows
    rows += [("hot", 7.0, 10_000 + i) for i in range(500)]
    rows += [("warm", float(rng.normal()), 1000 + i) for i in range(60)]
    rows += [("warm", None, 2000), ("warm", float("nan"), 2001)]
    rows += [("single", 3.5, 3000)]
    rows += [("flat", 2.0, 4000), ("flat", 2.0, 4001), ("flat", 2.0, 4002)]
    rows += [("warm", 40.0, 5000), ("warm", -35.0, 5001)]
    return rows


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(_rows(), "g string, v double, k bigint")


def _finite_by_group() -> dict[str, np.ndarray]:
    pdf = pd.DataFrame(_rows(), columns=["g", "v", "k"])
    pdf = pdf[np.isfinite(pdf["v"].astype(float))]
    return {g: part["v"].to_numpy(dtype=float) for g, part in pdf.groupby("g")}


def test_checked_side_joins_the_same_with_or_without_broadcast(spark, values):
    side = values.groupBy("g").agg(F.max("k").alias("top"))
    small = values.join(checked_side(side), "g").select("k", "g", "top").orderBy("k").collect()
    large = values.join(checked_side(side, max_rows=0), "g").select("k", "g", "top").orderBy("k").collect()
    assert small == large
    assert len(small) == len(_rows())
