"""Remove boilerplate lines: lines that many different sites share.

A HyperLogLog sketch per line estimates on how many sites the line occurs. Sketches are merged
by ordinary aggregation, so a line that stands in a third of all documents costs one small
sketch per task. Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line is boilerplate when it stands on at least so many different sites.
MIN_SITES = 3
# Size of a sketch (2^k registers), and how far its estimate may be off before a line's sites
# are counted exactly: 30% is more than nine standard errors of 2^10 registers.
_SKETCH_BITS = 10
_MARGIN = 0.3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def shared_lines(documents: DataFrame, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """``line_hash`` of every line that occurs on at least ``min_sites`` different sites.

    Lines are compared without surrounding white space; blank lines never count. A null site
    belongs to no site.
    """
    lines = (
        documents.where(F.col(site).isNotNull())
        .select(F.col(site).alias("site"), F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line_hash"))
        .where(F.col("line_hash").isNotNull())
    )
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites")
    )
    clear = spread.where(F.col("sites") > min_sites * (1 + _MARGIN)).select("line_hash")
    near = spread.where(F.col("sites").between(min_sites * (1 - _MARGIN), min_sites * (1 + _MARGIN)))
    # Pairs are made distinct before the join, so a frequent line sends one row per site.
    exact = (
        lines.distinct()
        .join(near.select("line_hash"), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
        .select("line_hash")
    )
    return clear.unionByName(exact)


def _hashes(text: Column) -> Column:
    """Hash of each trimmed line of the text, null for blank lines."""

    def hashed(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    return F.transform(_lines(text), hashed)


def remove_shared_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``doc_id``, the ``text`` without boilerplate lines, ``n_lines`` and ``n_removed``.

    The other lines keep their order and their white space. A null text stays null and an empty
    one stays empty, with no line removed. Repeated rows are all kept and cleaned alike.
    """
    docs = documents.select("doc_id", F.col(site).alias("site"), "text")
    shared = shared_lines(docs, "site", min_sites)
    hits = (
        docs.select("doc_id", F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line_hash"))
        .join(shared, "line_hash")
        .groupBy("doc_id")
        .agg(F.collect_set("line_hash").alias("_shared"))
    )
    none = F.array().cast("array<bigint>")
    pairs = F.arrays_zip(_lines(F.col("text")).alias("line"), _hashes(F.col("text")).alias("hash"))
    kept = F.filter(pairs, lambda p: p["hash"].isNull() | ~F.array_contains(F.col("_shared"), p["hash"]))
    joined = docs.join(hits, "doc_id", "left").withColumn("_shared", F.coalesce("_shared", none))
    return joined.withColumn("_kept", kept).select(
        "doc_id",
        F.when(F.size("_shared") == 0, F.col("text")).otherwise(F.array_join(F.col("_kept.line"), "\n")).alias("text"),
        F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(_lines(F.col("text"))) - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"),
    )
