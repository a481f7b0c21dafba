"""Linear diagnostics against NumPy, and modelling inputs that follow their data."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from berthwise.plans import linear
from berthwise.plans.features import FEATURES, TARGET
from berthwise.plans.modelling import modelling_data


def test_durbin_watson_matches_numpy_over_small_batches(spark):
    e = np.random.default_rng(1).normal(size=500).cumsum()
    df = spark.createDataFrame(pd.DataFrame({"call_id": np.arange(500), "e": e})).repartition(7)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        assert linear.durbin_watson(df) == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e**2))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_coefficients_residuals_and_attributions_match_numpy(spark, small_dir):
    md = modelling_data(spark, small_dir)
    frame, train, test = (df.toPandas().sort_values("call_id") for df in (md.frame, md.train(), md.test()))

    def design(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy(float)])

    x, y = design(frame), frame[TARGET].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ beta
    errors = np.sqrt(np.diag(np.linalg.pinv(x.T @ x)) * (e @ e) / (len(y) - x.shape[1]))
    got = linear.ols_coefficients(spark, small_dir).toPandas().set_index("term").loc[["intercept", *FEATURES]]
    np.testing.assert_allclose(x @ got["estimate"].to_numpy(), x @ beta, rtol=1e-6)
    np.testing.assert_allclose(got["std_error"], errors, rtol=1e-4)

    fitted = np.linalg.lstsq(design(train), train[TARGET].to_numpy(float), rcond=None)[0]
    res = linear.residuals(spark, small_dir).toPandas().sort_values("call_id")
    np.testing.assert_allclose(res["predicted"], design(test) @ fitted, rtol=1e-6)

    phi = fitted[1:] * (test[FEATURES].to_numpy(float) - train[FEATURES].to_numpy(float).mean(axis=0))
    summary = linear.shap_summary(spark, small_dir).toPandas().set_index("feature").loc[FEATURES]
    np.testing.assert_allclose(summary["mean_abs_phi"], np.abs(phi).mean(axis=0), rtol=1e-5, atol=1e-9)
    for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
        np.testing.assert_allclose(summary[name], np.quantile(phi, q, axis=0), rtol=1e-5, atol=1e-8)


def test_new_calls_reach_the_modelling_inputs_of_a_running_session(spark, small_dir, scratch):
    folder = os.path.join(scratch, "port")
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if not name.startswith(("call_records", "documents", "pages", "embeddings", "conversations")):
            source = os.path.join(small_dir, name)
            (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, os.path.join(folder, name))
    calls = spark.read.parquet(os.path.join(small_dir, "call_records.parquet"))
    target = os.path.join(folder, "call_records.parquet")
    calls.where("call_id % 2 = 0").coalesce(1).write.parquet(target)
    half = modelling_data(spark, folder)
    rows = half.table.count()
    assert modelling_data(spark, folder) is half
    calls.where("call_id % 2 = 1").coalesce(1).write.mode("append").parquet(target)
    assert modelling_data(spark, folder).table.count() == modelling_data(spark, small_dir).table.count() > rows
