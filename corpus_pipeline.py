"""Prepare a training corpus: from raw documents to equal-sized shards of a weighted mix.

Every stage works on all rows the one before it kept. Stages take ``(spark, docs, data_dir)`` and
return a DataFrame; all but the last return the columns of ``docs`` unchanged. ``run`` stores each
stage's result as Parquet in the shared folder and goes on from the stored copy, so a failed stage
never repeats the work of earlier ones within a run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.llm import contamination, language, mixing, near_sets, sharding
from berthwise.session import state_path

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those too unlike every language of the corpus.

    The language models learn from all documents that have a language.
    """
    found = language.identify(docs, language.fit_languages(docs))
    return docs.join(found.where("accepted").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and it once."""
    found = near_sets.near_components(docs)
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = contamination.contamination(docs, benchmark).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take sources by their target weights; a document taken twice is two rows."""
    return mixing.mixed_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``: equal bytes per shard, gapless slots."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("mix", mix_by_weight),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = state_path(spark, data_dir, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
