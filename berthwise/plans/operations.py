"""Reports for those who run the port and its feed: where ships wait, and how good each day's records were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berthwise.functions.dates import utc_day, utc_month
from berthwise.operators.quantiles import quantile_columns
from berthwise.plans.calls import current_calls_from, keep_clean
from berthwise.sources import tables


def waiting_by_terminal(calls: DataFrame) -> DataFrame:
    """Hours in port but not at berth per terminal and month of arrival; rank 1 waited longest in its month.

    Calls without both durations, without time at berth, or with less time in port than at berth are
    left out.
    """
    wait = F.col("time_at_port") - F.col("time_at_berth")
    waits = calls.where((F.col("time_at_berth") > 0) & (wait >= 0) & ~F.isnan(wait)).select(
        "terminal_name", utc_month("arrived_at").alias("month"), wait.alias("wait")
    )
    by = ["terminal_name", "month"]
    sums = waits.groupBy(*by).agg(F.count(F.lit(1)).alias("calls"), F.sum("wait").alias("waiting_hours"))
    spread = quantile_columns(waits, "wait", {"median_wait": 0.5, "p90_wait": 0.9}, by)
    same = [sums[c].eqNullSafe(spread[c]) for c in by]
    worst_first = Window.partitionBy("month").orderBy(F.desc("waiting_hours"), "terminal_name")
    return sums.join(spread, same[0] & same[1]).select(
        *[sums[c] for c in by], "calls", "waiting_hours", "median_wait", "p90_wait"
    ).withColumn("rank", F.row_number().over(worst_first))


def terminal_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["terminal_name", "arrived_at", "time_at_port", "time_at_berth"]
    return waiting_by_terminal(current_calls_from(spark, data_dir, columns))


def daily_feed_quality(feed: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct records, corrections, unusable records and their median delay in hours.

    Every record of a call but its first is a correction, so a day's corrections are its records less
    the calls first heard of on that day. Unusable records are those that cleaning drops.
    """
    used = ["arrived_at", "time_at_port", "time_at_berth", "voyage_speed_average", "imo"]
    records = feed.groupBy("call_id", "recorded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct(*used)).alias("record")
    ).select("call_id", "recorded_at", "copies", "record.*")
    day = utc_day("recorded_at").alias("day")
    late = (F.unix_micros("recorded_at") - F.unix_micros("arrived_at")) / 3.6e9
    per_day = records.groupBy(day).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
    usable = keep_clean(records).groupBy(day).agg(F.count(F.lit(1)).alias("usable"))
    first = feed.groupBy("call_id").agg(F.min("recorded_at").alias("recorded_at"))
    new = first.groupBy(day).agg(F.count(F.lit(1)).alias("new"))
    delay = quantile_columns(records.select(day, late.alias("delay")), "delay", {"median_delay_hours": 0.5}, ["day"])
    return per_day.join(new, "day", "left").join(usable, "day", "left").join(delay, "day", "left").select(
        "day",
        "rows",
        "records",
        (F.col("records") - F.coalesce("new", F.lit(0))).alias("corrections"),
        (F.col("records") - F.coalesce("usable", F.lit(0))).alias("unusable"),
        "median_delay_hours",
    )


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_feed_quality(tables.call_records(spark, data_dir))


TERMINAL_BOTTLENECKS_SQL = """
WITH newest AS (
    SELECT * FROM call_records QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY recorded_at DESC) = 1
), waits AS (
    SELECT terminal_name, CAST(date_trunc('month', arrived_at AT TIME ZONE 'UTC') AS date) AS month,
           time_at_port - time_at_berth AS wait
    FROM newest
    WHERE time_at_berth > 0 AND time_at_port >= time_at_berth AND NOT isnan(time_at_port - time_at_berth)
)
SELECT terminal_name, month, count(*) AS calls, sum(wait) AS waiting_hours, quantile_cont(wait, 0.5) AS median_wait,
       quantile_cont(wait, 0.9) AS p90_wait,
       row_number() OVER (PARTITION BY month ORDER BY sum(wait) DESC, terminal_name) AS rank
FROM waits GROUP BY terminal_name, month
"""

FEED_QUALITY_BY_DAY_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY call_id, recorded_at) AS copy,
           min(recorded_at) OVER (PARTITION BY call_id) AS first_at
    FROM call_records
)
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS date) AS day, count(*) AS rows, count(*) FILTER (WHERE copy = 1) AS records,
       count(*) FILTER (WHERE copy = 1 AND recorded_at > first_at) AS corrections,
       count(*) FILTER (WHERE copy = 1 AND (time_at_port IS NULL OR time_at_berth IS NULL
                                            OR voyage_speed_average IS NULL OR coalesce(imo, 1) = 0)) AS unusable,
       quantile_cont(epoch_us(recorded_at) - epoch_us(arrived_at), 0.5) FILTER (WHERE copy = 1) / 3.6e9 AS median_delay_hours
FROM marked GROUP BY day
"""
