"""Models against brute force: least squares, the network's save/load and per-terminal fits."""

from __future__ import annotations

import os

import numpy as np
import pytest

from berthwise.operators import least_squares as lsq
from berthwise.plans import features as fx
from berthwise.plans.modelling import modelling_data


@pytest.fixture(scope="module")
def md(spark, small_dir):
    return modelling_data(spark, small_dir)


def _xy(df, features):
    pdf = df.toPandas()
    return pdf[features].to_numpy(float), pdf[fx.TARGET].to_numpy(float), pdf


def test_least_squares_matches_numpy(md):
    x, y, _ = _xy(md.train(), fx.FEATURES)
    model = lsq.fit(md.train(), fx.FEATURES, fx.TARGET)
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    np.testing.assert_allclose(design @ model.coefficients, design @ want, rtol=1e-6, atol=1e-6)


def test_collinear_least_squares_is_the_shortest_solution():
    from berthwise.operators.least_squares import gram_pinv

    rng = np.random.default_rng(0)
    a = rng.normal(size=60)
    x = np.c_[np.ones(60), a, 10 * a, rng.normal(size=60)]
    y = 3 * a + 1 + rng.normal(size=60)
    np.testing.assert_allclose(gram_pinv(x.T @ x) @ x.T @ y, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-8)


def test_skewness_and_kurtosis_scores_are_centred():
    from berthwise.plans.linear import _kurtosis_test, _skew_test

    assert _skew_test(0.0, 200) == 0.0
    assert _skew_test(0.5, 200) == pytest.approx(-_skew_test(-0.5, 200))
    assert abs(_kurtosis_test(3.0 * 199 / 201, 200)) < 0.2
    assert _kurtosis_test(4.0, 200) > 1.5
