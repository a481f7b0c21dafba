"""What was known about a vessel when it arrived: the past as the records then told it.

Every record of a call holds from the moment it landed until a newer one of the same call lands. A
vessel's records are replayed in that order as changes to running sums, so no arrival looks back over
the whole past, and a later correction changes nothing that was known before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berthwise.sources import tables

_SUMS = ("calls", "timed", "hours")


def _versions(records: DataFrame) -> DataFrame:
    """Each record once, with when it was replaced, the one before it, and its call's present state."""
    once = records.select("call_id", "recorded_at", "imo", "arrived_at", "time_at_berth").dropDuplicates(["call_id", "recorded_at"])
    in_order = Window.partitionBy("call_id").orderBy("recorded_at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hours = F.when(F.col("time_at_berth") > 0, F.col("time_at_berth"))
    same = (F.min("arrived_at").over(whole) == F.max("arrived_at").over(whole)) & (
        F.min(F.coalesce("imo", F.lit(0))).over(whole) == F.max(F.coalesce("imo", F.lit(0))).over(whole)
    )
    return (
        once.withColumn("hours", hours)
        .withColumn("hours_before", F.lag("hours").over(in_order))
        .withColumn("first", F.row_number().over(in_order) == 1)
        .withColumn("replaced_at", F.lead("recorded_at").over(in_order))
        .withColumn("current_arrival", F.last("arrived_at").over(whole))
        # Steady calls only gain a vessel's history: they keep vessel and arrival, and land after arriving.
        .withColumn("steady", same & (F.min("recorded_at").over(whole) >= F.col("current_arrival")))
    )


def _named(imo: str = "imo") -> Column:
    return F.col(imo).isNotNull() & (F.col(imo) != 0)


def _from_steady_calls(arrivals: DataFrame, versions: DataFrame) -> DataFrame:
    """Running sums over each vessel's records and arrivals in order of time.

    A vessel with a tenth of all calls is spread by month: sums run inside a month, and start from the
    totals of the months before.
    """
    count, before = F.col("hours").isNotNull().cast("long"), F.col("hours_before").isNotNull().cast("long")
    changes = versions.where(F.col("steady") & _named()).select(
        "imo",
        F.col("recorded_at").alias("at"),
        F.lit(None).cast("bigint").alias("call_id"),
        F.col("first").cast("long").alias("calls"),
        (count - before).alias("timed"),
        (F.coalesce("hours", F.lit(0.0)) - F.coalesce("hours_before", F.lit(0.0))).alias("hours"),
        F.col("arrived_at").alias("last"),
    )
    asked = arrivals.select(
        "imo",
        F.col("arrived_at").alias("at"),
        "call_id",
        F.lit(0).cast("long").alias("calls"),
        F.lit(0).cast("long").alias("timed"),
        F.lit(0.0).alias("hours"),
        F.lit(None).cast("timestamp").alias("last"),
    )
    events = changes.unionByName(asked).withColumn("month", F.trunc("at", "month"))
    months = events.groupBy("imo", "month").agg(*(F.sum(c).alias(c) for c in _SUMS), F.max("last").alias("last"))
    earlier = Window.partitionBy("imo").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = months.select(
        "imo", "month", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_open") for c in _SUMS), F.max("last").over(earlier).alias("last_open")
    )
    # What lands at the very moment of arrival was not known before it, so arrivals come first.
    so_far = Window.partitionBy("imo", "month").orderBy("at", F.col("call_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = events.select(
        "imo", "month", "call_id", *(F.sum(c).over(so_far).alias(c) for c in _SUMS), F.max("last").over(so_far).alias("last")
    )
    return running.where("call_id IS NOT NULL").join(opening, ["imo", "month"]).select(
        "call_id", *((F.col(c) + F.col(f"{c}_open")).alias(c) for c in _SUMS), F.greatest("last", "last_open").alias("last")
    )


def _from_other_calls(arrivals: DataFrame, versions: DataFrame) -> DataFrame:
    """The same from calls whose vessel or arrival was corrected, or that landed before arriving.

    These are exceptions; their records are compared with the arrivals of their vessel.
    """
    other = versions.where(~F.col("steady") & _named()).select(
        "imo", F.col("call_id").alias("other"), "recorded_at", "replaced_at", "hours", F.col("arrived_at").alias("last")
    )
    known = (F.col("recorded_at") < F.col("arrived_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("arrived_at")))
    met = arrivals.join(other, "imo").where(known & (F.col("call_id") != F.col("other")))
    return met.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count("hours").alias("timed"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), F.max("last").alias("last")
    )


def history_at_arrival(records: DataFrame) -> DataFrame:
    """Per current call: what records landed before its arrival said about its vessel's other calls.

    ``known_calls`` counts them, ``mean_time_at_berth`` is the mean of their positive berth times and
    ``last_arrived_at`` their latest arrival. A call without a vessel number has no history.
    """
    versions = _versions(records)
    current = versions.where(F.col("replaced_at").isNull()).select("call_id", "imo", "arrived_at")
    arrivals = current.where(_named())
    found = _from_steady_calls(arrivals, versions).unionByName(_from_other_calls(arrivals, versions))
    sums = found.groupBy("call_id").agg(*(F.sum(c).alias(c) for c in _SUMS), F.max("last").alias("last"))
    return current.join(sums, "call_id", "left").select(
        "call_id",
        F.coalesce("calls", F.lit(0)).alias("known_calls"),
        F.when(F.col("timed") > 0, F.col("hours") / F.col("timed")).alias("mean_time_at_berth"),
        F.col("last").alias("last_arrived_at"),
    )


def vessel_history_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_at_arrival(tables.call_records(spark, data_dir))


# Plainly: for each current call, the record of every other call of its vessel that held at its arrival.
VESSEL_HISTORY_AT_ARRIVAL_SQL = """
WITH records AS (
    SELECT DISTINCT call_id, recorded_at, imo, arrived_at, time_at_berth FROM call_records
), versions AS (
    SELECT *, lead(recorded_at) OVER (PARTITION BY call_id ORDER BY recorded_at) AS replaced_at FROM records
)
SELECT c.call_id,
       count(h.call_id) AS known_calls,
       avg(CASE WHEN h.time_at_berth > 0 THEN h.time_at_berth END) AS mean_time_at_berth,
       max(h.arrived_at) AS last_arrived_at
FROM versions c
LEFT JOIN versions h
  ON h.imo = c.imo AND c.imo <> 0 AND h.call_id <> c.call_id AND h.recorded_at < c.arrived_at
 AND (h.replaced_at IS NULL OR h.replaced_at >= c.arrived_at)
WHERE c.replaced_at IS NULL
GROUP BY c.call_id
"""
