"""Seeded hashing and exact global positions without a single-task sort.

Rows are placed by a hash of (seed, salt, key), a uniform number in [0, 1) that
depends only on the seed and the key, never on partitioning or row order. Exact
global positions come from counting rows per hash bucket (a small table the
driver turns into offsets) and numbering rows inside each bucket, so no window
ever runs over the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Equal-width hash buckets used for counting; their counts are the only rows the
# driver receives, and a bucket holds about n / HASH_BUCKETS rows.
HASH_BUCKETS = 1 << 14
# Rows per bucket aimed for when numbering by value inside quantile buckets.
_BUCKET_ROWS = 1_000_000
# A boundary bucket larger than this is split again before its rows are read.
_REFINE_ROWS = 50_000
_TWO_53 = float(2**53)


def uniform_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    """A number in [0, 1) fixed by (seed, salt, keys), uniform over keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _bucket_of(u: str, lo: float, hi: float, buckets: int) -> Column:
    scaled = F.floor((F.col(u) - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1)).cast("int")


def hash_positions(df: DataFrame, u: str, key: str) -> DataFrame:
    """Add ``position`` (0-based) in the order (u, key), where ``u`` is uniform in [0, 1).

    One job counts rows per equal-width bucket of ``u`` (a few thousand small rows
    to the driver, which turns them into offsets); numbering inside a bucket is a
    window partitioned by the bucket.
    """
    with_bucket = df.withColumn("_bucket", _bucket_of(u, 0.0, 1.0, HASH_BUCKETS))
    counts = sorted((r["_bucket"], r["count"]) for r in with_bucket.groupBy("_bucket").count().collect())
    offsets, running = [], 0
    for b, c in counts:
        offsets.append((b, running))
        running += c
    offset_df = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(F.col(u), F.col(key))
    return (
        with_bucket.join(F.broadcast(offset_df), "_bucket")
        .withColumn("position", F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_bucket", "_offset")
    )


def kth_smallest(
    df: DataFrame, u: str, key: str, k: int, lo: float = 0.0, hi: float = 1.0
) -> tuple[int, tuple[float, int] | None]:
    """(n, the k-th smallest (u, key) pair) for ``u`` uniform in [lo, hi).

    Bucket counts locate the bucket holding rank k; if that bucket is still large
    it is split again, so the rows finally read are few whatever the table size.
    """
    scope = df.where((F.col(u) >= F.lit(lo)) & (F.col(u) < F.lit(hi))) if (lo, hi) != (0.0, 1.0) else df
    bucket = _bucket_of(u, lo, hi, HASH_BUCKETS)
    counts = sorted((r["b"], r["count"]) for r in scope.groupBy(bucket.alias("b")).count().collect())
    n = sum(c for _, c in counts)
    if k <= 0 or k > n:
        return n, None
    before = 0
    for b, c in counts:
        if before + c >= k:
            need = k - before
            width = (hi - lo) / HASH_BUCKETS
            b_lo, b_hi = lo + b * width, lo + (b + 1) * width
            if c > _REFINE_ROWS and b_hi > b_lo:
                inner = df.where(bucket == b)
                _, found = kth_smallest(inner, u, key, need, b_lo, b_hi)
                return n, found
            rows = df.where(bucket == b).select(u, key).orderBy(u, key).offset(need - 1).limit(1).collect()
            return n, (float(rows[0][u]), int(rows[0][key]))
        before += c
    return n, None


def smallest_k_threshold(df: DataFrame, u: str, key: str, k: int) -> tuple[float, int] | None:
    """The k-th smallest (u, key) pair: rows at or below it are exactly the k smallest."""
    return kth_smallest(df, u, key, k)[1]


def value_positions(df: DataFrame, value: str, key: str, n: int | None = None) -> DataFrame:
    """Add ``position`` (0-based) in the order (value, key) for any numeric ``value``.

    Bucket bounds come from approximate quantiles and are frozen as literals, so
    the counting job and the numbering job see the same buckets; exact positions
    follow from per-bucket counts, and numbering runs per bucket.
    """
    from pyspark.ml.feature import Bucketizer

    if n is None:
        n = df.count()
    buckets = max(1, math.ceil(n / _BUCKET_ROWS))
    splits = [-float("inf")]
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        for s in df.approxQuantile(value, probs, 0.25 / buckets):
            if s > splits[-1]:
                splits.append(float(s))
    splits.append(float("inf"))
    if len(splits) == 2:
        with_bucket = df.withColumn("_bucket", F.lit(0))
    else:
        with_bucket = (
            Bucketizer(splits=splits, inputCol=value, outputCol="_bucket_d", handleInvalid="keep")
            .transform(df)
            .withColumn("_bucket", F.col("_bucket_d").cast("int"))
            .drop("_bucket_d")
        )
    counts = sorted((r["_bucket"], r["count"]) for r in with_bucket.groupBy("_bucket").count().collect())
    offsets, running = [], 0
    for b, c in counts:
        offsets.append((b, running))
        running += c
    offset_df = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(F.col(value), F.col(key))
    return (
        with_bucket.join(F.broadcast(offset_df), "_bucket")
        .withColumn("position", F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_bucket", "_offset")
    )
