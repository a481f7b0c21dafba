"""Latest version per key: the upsert rule shared by batch jobs and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    Written as ``max(struct(order..., rest...))`` per key, an aggregate with a
    map-side partial step, so each task ships at most one row per key it saw.
    Remaining ties are broken by the other columns, which keeps the result
    deterministic even when equal-order rows differ.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in order + rest]).alias("_latest")
    reduced = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("_latest"))
    return reduced.select(
        *[F.col(f"`{c}`") if c in keys else F.col("_latest").getField(c).alias(c) for c in df.columns]
    )
