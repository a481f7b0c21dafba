"""Shared modelling inputs of one data folder, built once per session and reused by every model job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.plans import features as fx
from berthwise.plans import vessels as vessels_plan
from berthwise.session import data_fingerprint


@dataclass
class ModellingData:
    spark: SparkSession
    data_dir: str
    table: DataFrame  # fifteen-column modelling table (text categories)
    book: DataFrame  # codebook fitted on the whole modelling table
    frame: DataFrame  # numeric modelling frame: call_id, target, fourteen features
    split: DataFrame  # (call_id, split)
    folds: DataFrame  # (call_id, fold) of the training rows
    fingerprint: str  # of the input folder when these were built

    def labelled(self) -> DataFrame:
        return self.frame.join(self.split, "call_id")

    def train(self) -> DataFrame:
        return self.labelled().where(F.col("split") == "train").drop("split")

    def test(self) -> DataFrame:
        return self.labelled().where(F.col("split") == "test").drop("split")

    def train_with_folds(self) -> DataFrame:
        return self.frame.join(self.folds, "call_id")

    def names(self, column: str) -> DataFrame:
        """(call_id, text value of ``column``) from the modelling table."""
        return self.table.select("call_id", column)


_CACHE: dict[tuple[str, str], ModellingData] = {}


def modelling_data(spark: SparkSession, data_dir: str) -> ModellingData:
    """Build the persisted modelling inputs of ``data_dir``, or reuse them while its files stay the same."""
    key = (spark.sparkContext.applicationId, data_dir)
    fingerprint = data_fingerprint(spark, data_dir)
    if key in _CACHE:
        if _CACHE[key].fingerprint == fingerprint:
            return _CACHE[key]
        release(spark, data_dir)
    level = StorageLevel.MEMORY_AND_DISK
    table = vessels_plan.modelling_table_from(spark, data_dir).persist(level)
    book = fx.codebook(table).persist(level)
    frame = fx.features_from_table(table, book).persist(level)
    split = fx.assign_split(frame).persist(level)
    folds = fx.assign_folds(split.where(F.col("split") == "train")).persist(level)
    data = ModellingData(spark, data_dir, table, book, frame, split, folds, fingerprint)
    _CACHE[key] = data
    return data


def release(spark: SparkSession, data_dir: str) -> None:
    """Unpersist the cached inputs of ``data_dir``."""
    data = _CACHE.pop((spark.sparkContext.applicationId, data_dir), None)
    if data is not None:
        for df in (data.table, data.book, data.frame, data.split, data.folds):
            df.unpersist()
