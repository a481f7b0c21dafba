"""Codebook, split, folds and scaling: sizes, laws and independence from partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwise.plans import features


def _as_dict(df, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("n", [1, 7, 1003])
def test_split_size_and_partition_independence(spark, n):
    ids = spark.range(n).select((F.col("id") * 7919 + 11).alias("call_id"))
    a = _as_dict(features.assign_split(ids.repartition(1)), "call_id", "split")
    b = _as_dict(features.assign_split(ids.repartition(5).orderBy(F.rand(3))), "call_id", "split")
    assert a == b
    assert len(a) == n
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * n)
    other = _as_dict(features.assign_split(ids, seed=7), "call_id", "split")
    if n > 100:
        assert other != a


@pytest.mark.parametrize("n", [4, 5, 1003])
def test_fold_sizes_and_partition_independence(spark, n):
    ids = spark.range(n).select((F.col("id") * 104729 + 3).alias("call_id"))
    a = _as_dict(features.assign_folds(ids.repartition(1)), "call_id", "fold")
    b = _as_dict(features.assign_folds(ids.repartition(6).orderBy(F.rand(1))), "call_id", "fold")
    assert a == b
    sizes = [sum(1 for f in a.values() if f == k) for k in range(5)]
    assert sizes == [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    if n > 100:
        in_order = sorted(a)
        assert [a[c] for c in in_order] != [i % 5 for i in range(n)]


def test_codebook_is_binary_ordered_without_gaps(spark, small_dir):
    book = features.label_encode_categories(spark, small_dir).toPandas()
    for column, part in book.groupby("column_name"):
        ordered = sorted(part["value"], key=lambda v: v.encode("utf-8"))
        codes = dict(zip(part["value"], part["code"]))
        assert [codes[v] for v in ordered] == list(range(len(ordered))), column


def test_standardized_target_round_trips_with_train_statistics(spark, small_dir):
    z = features.standardize_target(spark, small_dir).toPandas().set_index("call_id")
    frame = features.model_features(spark, small_dir).select("call_id", "log_time_at_berth").toPandas().set_index("call_id")
    split = features.train_test_split(spark, small_dir).toPandas().set_index("call_id")["split"]
    train = frame.loc[split[split == "train"].index, "log_time_at_berth"].to_numpy()
    mean, dev = train.mean(), train.std(ddof=0) or 1.0
    assert z["mean"].iloc[0] == pytest.approx(mean) and z["deviation"].iloc[0] == pytest.approx(dev)
    back = z["z"] * z["deviation"] + z["mean"]
    np.testing.assert_allclose(back.loc[frame.index].to_numpy(), frame["log_time_at_berth"].to_numpy(), rtol=1e-12)


def test_standardized_features_use_train_rows_only(spark, small_dir):
    long = features.standardize_features(spark, small_dir)
    stats = long.groupBy("feature").agg(F.first("mean").alias("mean"), F.first("deviation").alias("deviation")).toPandas()
    frame = features.model_features(spark, small_dir).toPandas().set_index("call_id")
    split = features.train_test_split(spark, small_dir).toPandas().set_index("call_id")["split"]
    train = frame.loc[split[split == "train"].index]
    assert len(stats) == 14
    for r in stats.itertuples():
        xs = train[r.feature].to_numpy(dtype=float)
        assert r.mean == pytest.approx(xs.mean(), rel=1e-9, abs=1e-12)
        assert r.deviation == pytest.approx(xs.std(ddof=0) or 1.0, rel=1e-9)
    assert long.count() == 14 * len(frame)
