"""How well berth time could have been forecast at arrival, month by month.

A row joins the training data of every month that starts after its call arrived and its record
landed. Rows are summed once per month in which they became known; running totals of those sums
give each month's model, so no month reads the past again.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.functions.dates import utc_month
from berthwise.operators import least_squares as lsq
from berthwise.plans import features as fx
from berthwise.plans.calls import current_calls_from
from berthwise.plans.modelling import modelling_data
from berthwise.session import state_path

TARGET = fx.TARGET
# Hours in port are only known at departure.
ARRIVAL_FEATURES = [f for f in fx.FEATURES if f != "log_time_at_port"]
MIN_TRAINING = 200


def monthly_models(rows: DataFrame, features: list[str], min_training: int) -> list[tuple[dt.date, int, lsq.LinearFit]]:
    """(month, training rows, model) of every month with arrivals and at least ``min_training`` training rows.

    ``rows`` have ``arrived_month`` and ``known_month``. Only one small matrix per month reaches
    the driver.
    """
    known = sorted(lsq.gram_by(rows, features, TARGET, "known_month").items())
    months = sorted(r[0] for r in rows.select("arrived_month").distinct().collect())
    size = len(features) + 1
    count, xtx, xty, at, models = 0, np.zeros((size, size)), np.zeros(size), 0, []
    for month in months:
        while at < len(known) and known[at][0] < month:
            part = known[at][1]
            count, xtx, xty, at = count + part.n, xtx + part.xtx, xty + part.xty, at + 1
        if count >= max(min_training, 1):
            stats = lsq.GramStats(["intercept", *features], count, xtx, xty, 0.0, 0.0)
            models.append((month, count, lsq.solve(stats)))
    return models


def backtest(
    rows: DataFrame, features: list[str] = ARRIVAL_FEATURES, min_training: int = MIN_TRAINING
) -> tuple[DataFrame, DataFrame]:
    """(errors per month, the model of each month) for rows with ``arrived_at`` and ``recorded_at``.

    ``mse_refitted`` is the error of the model refitted for the month, ``mse_frozen`` that of the
    first month's model. Rows without an arrival or landing time are left out.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("arrived_at").isNotNull() & F.col("recorded_at").isNotNull()).select(
        utc_month("arrived_at").alias("arrived_month"),
        utc_month(F.greatest("arrived_at", "recorded_at")).alias("known_month"),
        F.col(TARGET).cast("double").alias(TARGET),
        *[F.col(f).cast("double").alias(f) for f in features],
    )
    fitted = monthly_models(rows, features, min_training)
    models = spark.createDataFrame(
        [(month, count, m.terms, [float(c) for c in m.coefficients]) for month, count, m in fitted],
        "month date, training_calls bigint, terms array<string>, coefficients array<double>",
    )
    frozen = [float(c) for c in fitted[0][2].coefficients] if fitted else [0.0] * (len(features) + 1)

    def squared_error(coefficient):
        forecast = coefficient(0)
        for i, f in enumerate(features, 1):
            forecast = forecast + coefficient(i) * F.col(f)
        return F.pow(F.col(TARGET) - forecast, 2)

    # One row per calendar month, so this side is always small.
    scored = rows.withColumnRenamed("arrived_month", "month").join(F.broadcast(models), "month")
    errors = scored.groupBy("month", "training_calls").agg(
        F.count(F.lit(1)).alias("test_calls"),
        F.avg(squared_error(lambda i: F.col("coefficients")[i])).alias("mse_refitted"),
        F.avg(squared_error(lambda i: F.lit(frozen[i]))).alias("mse_frozen"),
    )
    return errors, models


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly errors of a berth-time model refitted each month and of one never refitted.

    Each month's refitted model is saved.
    """
    times = current_calls_from(spark, data_dir, ["arrived_at"]).select("call_id", "arrived_at", "recorded_at")
    errors, models = backtest(modelling_data(spark, data_dir).frame.join(times, "call_id"))
    models.coalesce(1).write.mode("overwrite").parquet(state_path(spark, data_dir, "models", "monthly_linear"))
    return errors
