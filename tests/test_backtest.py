"""The monthly backtest against a NumPy refit of every month; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from berthwise.plans.backtest import TARGET, backtest

START = dt.datetime(2024, 1, 1)


def made_up_calls() -> list[tuple]:
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(600):
        arrived = START + dt.timedelta(hours=int(rng.integers(0, 24 * 200)))
        landed = arrived + dt.timedelta(hours=int(rng.choice([-30, 5, 900])))
        a, b = float(rng.normal()), float(rng.integers(0, 4))
        # c repeats b, so the solution is not unique; the target drifts with time
        rows.append((arrived, landed, a, b, 2 * b, 1 + a * (arrived.month / 3) - b + float(rng.normal() / 5)))
    # the first moment of a month belongs to that month
    return rows + [(dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), 0.5, 1.0, 2.0, 0.0), (None, START, 0.0, 0.0, 0.0, 9.0)]


def by_definition(rows: list[tuple], least: int) -> dict[dt.date, tuple]:
    rows = [r for r in rows if r[0]]
    out, frozen = {}, None
    for month in sorted({r[0].replace(day=1, hour=0) for r in rows}):
        past = np.array([[1, *r[2:]] for r in rows if max(r[0], r[1]) < month])
        now = np.array([[1, *r[2:]] for r in rows if r[0].replace(day=1, hour=0) == month])
        if len(past) < least:
            continue
        beta = np.linalg.lstsq(past[:, :-1], past[:, -1], rcond=None)[0]
        frozen = beta if frozen is None else frozen
        errors = [float(np.mean((now[:, -1] - now[:, :-1] @ b) ** 2)) for b in (beta, frozen)]
        out[month.date()] = (len(past), len(now), *errors)
    return out


def test_each_month_equals_a_refit(spark):
    rows = made_up_calls()
    frame = spark.createDataFrame(rows, f"arrived_at timestamp, recorded_at timestamp, a double, b double, c double, {TARGET} double")
    errors, models = backtest(frame, ["a", "b", "c"], min_training=50)
    got = {r["month"]: (r["training_calls"], r["test_calls"], r["mse_refitted"], r["mse_frozen"]) for r in errors.collect()}
    want = by_definition(rows, 50)
    assert got.keys() == want.keys() and len(want) > 3
    for month, figures in want.items():
        assert got[month] == pytest.approx(figures)
    assert models.count() == len(want)
    none, _ = backtest(frame.limit(0), ["a", "b", "c"])
    assert none.count() == 0
