"""Berth occupancy: how many ships lie alongside each berth in every hour, for port planners.

A current call occupies its berth from ``arrived_at`` for ``time_at_berth``
hours. Each call is expanded to the clock hours it touches (in the session time
zone) and the hours are counted per berth with a grouped aggregate, which Spark
combines map-side, so a berth holding a third of all calls is summed in pieces
rather than in one task. The expansion produces as many rows as there are
ship-hours alongside, which is the size of the answer's support anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.plans import calls as calls_plan

_MICROS_PER_HOUR = 3_600_000_000


def alongside_intervals(calls: DataFrame) -> DataFrame:
    """(terminal_name, berth_name, call_id, arrived_at, departed_at) for calls with a positive, finite berth time."""
    stay = F.col("time_at_berth")
    usable = calls.where(
        F.col("arrived_at").isNotNull() & stay.isNotNull() & (stay > 0) & (stay < F.lit(float("inf")))
    )
    departed = F.timestamp_micros(
        F.unix_micros("arrived_at") + F.round(stay * F.lit(float(_MICROS_PER_HOUR))).cast("bigint")
    )
    return usable.select("terminal_name", "berth_name", "call_id", "arrived_at", departed.alias("departed_at"))


def hourly_occupancy(intervals: DataFrame) -> DataFrame:
    """Per (terminal, berth, hour): ships alongside at any time in the hour, and ship-hours spent there."""
    first = F.date_trunc("hour", F.col("arrived_at"))
    # the last hour starting before departure
    last = F.date_trunc("hour", F.col("departed_at") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = intervals.select(
        "terminal_name",
        "berth_name",
        "arrived_at",
        "departed_at",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    slot_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    start = F.greatest(F.col("arrived_at"), F.col("hour"))
    end = F.least(F.col("departed_at"), slot_end)
    overlap = (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(_MICROS_PER_HOUR))
    return hours.groupBy("terminal_name", "berth_name", "hour").agg(
        F.count(F.lit(1)).alias("ships"), F.sum(overlap).alias("ship_hours")
    )


def berth_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ships alongside and ship-hours per berth over the current calls, reading only the columns used."""
    calls = calls_plan.current_calls_from(spark, data_dir, ["terminal_name", "berth_name", "arrived_at", "time_at_berth"])
    return hourly_occupancy(alongside_intervals(calls))


# The hourly occupancy of every berth over current calls, stated in SQL over the stored tables.
BERTH_OCCUPANCY_SQL = f"""
WITH current_calls AS (
    {calls_plan.CURRENT_PORT_CALLS_SQL}
),
stays AS (
    SELECT terminal_name, berth_name, arrived_at,
           make_timestamp(epoch_us(arrived_at) + CAST(round(time_at_berth * {float(_MICROS_PER_HOUR)}) AS BIGINT))
               AT TIME ZONE 'UTC' AS departed_at
    FROM current_calls
    WHERE arrived_at IS NOT NULL AND time_at_berth > 0 AND isfinite(time_at_berth)
),
hours AS (
    SELECT terminal_name, berth_name, arrived_at, departed_at,
           unnest(range(date_trunc('hour', arrived_at), departed_at, INTERVAL 1 HOUR)) AS hour
    FROM stays
)
SELECT terminal_name, berth_name, hour,
       count(*) AS ships,
       sum((epoch_us(least(departed_at, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(arrived_at, hour)))
           / {float(_MICROS_PER_HOUR)}) AS ship_hours
FROM hours
GROUP BY terminal_name, berth_name, hour
"""
