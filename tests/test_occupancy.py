"""Hourly berth occupancy on made-up calls: hour boundaries, overlaps and unusable stays."""

from __future__ import annotations

import datetime as dt

import pytest

from berthwise.plans.occupancy import alongside_intervals, hourly_occupancy

UTC = dt.timezone.utc


def t(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, 1, h, m, tzinfo=UTC)


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour)


def _calls(spark):
    rows = [
        (1, "T", "B1", t(10), 1.0),  # exactly one clock hour
        (2, "T", "B1", t(10, 30), 1.0),  # half of 10:00 and half of 11:00
        (3, "T", "B2", t(23, 45), 0.5),  # crosses midnight
        (4, "T", "B2", t(5), 0.0),  # zero stay: not alongside
        (5, "T", "B2", t(6), -2.0),  # negative stay: not alongside
        (6, "T", "B2", t(7), float("nan")),  # unknown stay
        (7, "T", "B2", t(8), float("inf")),  # unbounded stay
        (8, "T", "B2", t(9), None),  # missing stay
    ]
    return spark.createDataFrame(
        rows, "call_id bigint, terminal_name string, berth_name string, arrived_at timestamp, time_at_berth double"
    )


def test_hourly_occupancy_splits_stays_at_clock_hours(spark):
    got = hourly_occupancy(alongside_intervals(_calls(spark))).collect()
    table = {(r["berth_name"], r["hour"].replace(tzinfo=None)): (r["ships"], r["ship_hours"]) for r in got}
    assert set(table) == {("B1", at(1, 10)), ("B1", at(1, 11)), ("B2", at(1, 23)), ("B2", at(2, 0))}
    assert table[("B1", at(1, 10))][0] == 2 and table[("B1", at(1, 10))][1] == pytest.approx(1.5)
    assert table[("B1", at(1, 11))][0] == 1 and table[("B1", at(1, 11))][1] == pytest.approx(0.5)
    assert table[("B2", at(1, 23))] == (1, pytest.approx(0.25))
    assert table[("B2", at(2, 0))] == (1, pytest.approx(0.25))
    assert sum(v[1] for v in table.values()) == pytest.approx(2.5)
