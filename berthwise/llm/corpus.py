"""The corpus jobs: each applies one operator to a whole stored table.

``data_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``, each a
file or a folder of Parquet parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.llm import (
    contamination,
    divergence,
    fill_middle,
    language,
    main_text,
    mixing,
    near_sets,
    passages,
    personal_data,
    quality,
    sharding,
    site_lines,
    substrings,
)

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, by source weight."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def remove_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that several sites share."""
    return site_lines.remove_shared_lines(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal bytes per shard."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the current policy's verdict per document."""
    ledger = quality.quality_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        *quality.MEASURES,
        "failures",
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("web-2").alias("kept"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and test items of every document that also stand in the benchmark."""
    found = contamination.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language.fit_languages(documents.where(~held_out))
    found = language.identify(documents, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_extractor(pages))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return near_sets.near_components(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that recur in the corpus, as a digest."""
    cleaned = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occur earlier, as a digest."""
    cleaned = substrings.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut, form and digests of every document's fill-in-the-middle text and of its way back."""
    return fill_middle.round_trip_digests(fill_middle.training_pieces(_table(spark, data_dir, "documents")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what has a strict form, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
