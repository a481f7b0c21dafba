"""History and weather at arrival against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from berthwise.plans import arrival_weather
from berthwise.plans.history import history_at_arrival

SCHEMA = "call_id long, recorded_at timestamp, imo long, arrived_at timestamp, time_at_berth double"
START = dt.datetime(2024, 1, 1)


def hour(h: int) -> dt.datetime:
    return START + dt.timedelta(hours=h)


def made_up_records() -> list[tuple]:
    """Calls with corrections of every kind: hours, vessel, arrival, and records older than the arrival."""
    rng = random.Random(8)
    rows = []
    for call in range(150):
        vessel, arrived = rng.choice([0, None, 7, 7, 7, 8, 9]), rng.randrange(3000)
        landed = arrived + rng.choice([-50, 0, 3, 40, 900])
        for _ in range(rng.choice([1, 1, 2, 4])):
            rows.append((call, hour(landed), vessel, hour(arrived), rng.choice([None, 0.0, -1.0, 12.5, 30.25])))
            landed += rng.randrange(1, 500)
            vessel = rng.choice([vessel] * 6 + [7, 9])
            arrived += rng.choice([0] * 6 + [24])
    return rows + rows[:20]


def by_definition(rows: list[tuple]) -> dict[int, tuple]:
    def newest(before: dt.datetime | None) -> dict[int, tuple]:
        found: dict[int, tuple] = {}
        for r in rows:
            if (before is None or r[1] < before) and (r[0] not in found or r[1] > found[r[0]][1]):
                found[r[0]] = r
        return found

    out = {}
    for call, (_, _, imo, arrived, _) in newest(None).items():
        past = [r for r in newest(arrived).values() if imo and r[2] == imo and r[0] != call]
        hours = [r[4] for r in past if r[4] is not None and r[4] > 0]
        out[call] = (len(past), sum(hours) / len(hours) if hours else None, max((r[3] for r in past), default=None))
    return out


def test_history_equals_its_definition(spark):
    rows = made_up_records()
    got = {r[0]: tuple(r[1:]) for r in history_at_arrival(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = by_definition(rows)
    assert got.keys() == want.keys()
    for call, (known, mean, last) in want.items():
        assert got[call][0] == known and got[call][2] == last
        assert got[call][1] == (None if mean is None else pytest.approx(mean))


def test_later_records_change_nothing(spark):
    rows = made_up_records()
    first = {r for r in rows if r[1] < hour(2000)}
    known = {tuple(r) for r in history_at_arrival(spark.createDataFrame(sorted(first, key=str), SCHEMA)).collect()}
    more = [*first, *((1000 + i, hour(2000 + i), 7, hour(100), 5.0) for i in range(50))]
    after = {tuple(r) for r in history_at_arrival(spark.createDataFrame(more, SCHEMA)).collect() if r["call_id"] < 1000}
    arrived = {r[0]: r[3] for r in sorted(first, key=lambda r: r[1])}
    early = {call for call, at in arrived.items() if at <= hour(2000)}

    def rounded(found: set) -> set:
        return {(c, n, None if m is None else round(m, 6), last) for c, n, m, last in found if c in early}

    assert rounded(known) == rounded(after)


def test_nearest_location_on_the_sphere(spark):
    terminals = spark.createDataFrame([("east", 1.0, 179.9), ("home", 40.0, -8.0)], "terminal_name string, latitude double, longitude double")
    places = [("b", 1.0, -179.9), ("a", 1.0, 170.0), ("z", 40.0, -8.5), ("y", 40.0, -7.5)]
    locations = spark.createDataFrame(places, "location string, latitude double, longitude double")
    got = {r[0]: (r[1], r[2]) for r in arrival_weather.nearest_locations(terminals, locations).collect()}
    assert got["east"] == ("b", pytest.approx(6371 * math.radians(0.2) * math.cos(math.radians(1.0)), rel=1e-6))
    assert got["home"][0] == "y"
    none = arrival_weather.nearest_locations(terminals, locations.limit(0)).collect()
    assert {tuple(r) for r in none} == {("east", None, None), ("home", None, None)}


def test_every_current_call_keeps_one_row(spark, odd_dir):
    got = arrival_weather.weather_at_arrival(spark, odd_dir)
    calls = spark.read.parquet(f"{odd_dir}/call_records.parquet").select("call_id").distinct()
    assert got.count() == calls.count() == got.select("call_id").distinct().count()
    assert got.where("location IS NULL").count() == 0 and 0 < got.where("temperature IS NOT NULL").count()
