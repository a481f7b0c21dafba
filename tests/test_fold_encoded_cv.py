"""Cross-validation with per-fold encoding against a NumPy recomputation of the same folds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwise.plans import features as fx
from berthwise.plans import linear
from berthwise.plans.modelling import modelling_data


def _codes(fit_values, values) -> np.ndarray:
    book = {v: i for i, v in enumerate(sorted(set(fit_values)))}
    return np.array([book.get(v, len(book)) for v in values], dtype=float)


def _design(part, fit_part) -> np.ndarray:
    cols = [
        _codes(fit_part[f], part[f]) if f in fx.CATEGORICAL else part[f].to_numpy(dtype=float) for f in fx.FEATURES
    ]
    return np.column_stack([np.ones(len(part)), *cols])


def _fit_and_score(fit_part, held) -> float:
    beta, *_ = np.linalg.lstsq(_design(fit_part, fit_part), fit_part[fx.TARGET].to_numpy(), rcond=None)
    y = held[fx.TARGET].to_numpy()
    pred = _design(held, fit_part) @ beta
    return 1.0 - float(((y - pred) ** 2).sum()) / float(((y - y.mean()) ** 2).sum())


def test_fold_encoded_cv_matches_numpy(spark, small_dir):
    md = modelling_data(spark, small_dir)
    text = md.table.select("call_id", *fx.CATEGORICAL)
    rows = md.frame.drop(*fx.CATEGORICAL).join(text, "call_id")
    train = rows.join(md.folds, "call_id").toPandas()
    test = rows.join(md.split.where(F.col("split") == "test"), "call_id").toPandas()
    scores = [_fit_and_score(train[train["fold"] != f], train[train["fold"] == f]) for f in range(fx.FOLDS)]

    got = linear.cross_validate_fold_encoded_linear(spark, small_dir).first()
    assert got["folds"] == fx.FOLDS and got["rows"] == len(train)
    assert got["mean_cv_r2"] == pytest.approx(float(np.mean(scores)), rel=1e-4)
    assert got["holdout_r2"] == pytest.approx(_fit_and_score(train, test), rel=1e-4)
