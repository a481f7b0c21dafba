"""Equal-sized shards by histogram sort.

Rows are ordered by a hash of their text, so equal texts are neighbours. Exact byte counts
between probe keys narrow every shard boundary until it is within tolerance; then each row's
shard is a comparison with the boundaries and the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Keys are 62-bit numbers; every pass cuts an open boundary's range into so many cells.
_KEYS = 1 << 62
_PROBES = 256
# A boundary may miss its exact place by this share of one shard.
TOLERANCE = 0.01
# Rows numbered together when slots are given out.
_SLOT_ROWS = 50_000

TEXT_KEY = "_text_key"
ROW_KEY = "_row_key"


def _key(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def _refine(rows: DataFrame, key: str, low: int, below: int, goals: list[float], slack: float) -> list[tuple[int, int]]:
    """For each goal: (key, bytes below that key) with the bytes as near to the goal as keys allow.

    A goal is settled once a cell edge lies within ``slack`` of it or its cell is one key.
    """
    spans = [(low, low + _KEYS, below, None) for _ in goals]
    found: list[tuple[int, int] | None] = [None] * len(goals)
    while None in found:
        opened = sorted({(lo, hi, base) for (lo, hi, base, _), f in zip(spans, found, strict=True) if f is None})
        cell, inside = F.lit(None).cast("struct<s:int,c:long>"), F.lit(False)
        for i, (lo, hi, _) in enumerate(opened):
            step = -(-(hi - lo) // _PROBES)
            here = (F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi))
            number = F.expr(f"(`{key}` - {lo}L) div {step}L")
            cell = F.when(here, F.struct(F.lit(i).alias("s"), number.alias("c"))).otherwise(cell)
            inside = inside | here
        counts = rows.where(inside).groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        by_span: dict[int, dict[int, int]] = {}
        for r in counts:
            by_span.setdefault(r["cell"]["s"], {})[r["cell"]["c"]] = r["bytes"]
        for g, goal in enumerate(goals):
            if found[g] is not None:
                continue
            lo, hi, base, _ = spans[g]
            step = -(-(hi - lo) // _PROBES)
            cells = by_span.get(opened.index((lo, hi, base)), {})
            at, total = lo, base
            for c in sorted(cells):
                if total + cells[c] >= goal:
                    at, nxt = lo + c * step, min(lo + (c + 1) * step, hi)
                    edge = min(((at, total), (nxt, total + cells[c])), key=lambda e: abs(e[1] - goal))
                    if abs(edge[1] - goal) <= slack or nxt - at <= 1:
                        found[g] = edge
                    else:
                        spans[g] = (at, nxt, total, None)
                    break
                total += cells[c]
            else:
                found[g] = (hi, total)
    return [f for f in found if f is not None]


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(text key, row key) at which each shard after the first begins.

    ``rows`` has ``size`` and the two keys. A run of equal texts is cut only where leaving it
    whole would miss the tolerance.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slack = tolerance * total / shards
    goals = [total * i / shards for i in range(1, shards)]
    out = []
    for goal, (key, below) in zip(goals, _refine(rows, TEXT_KEY, 0, 0, goals, slack), strict=True):
        if abs(below - goal) <= slack:
            out.append((key, 0))
            continue
        # One text is too large to stay whole: cut among its rows.
        text_key = key if below < goal else key - 1
        same = rows.where(F.col(TEXT_KEY) == F.lit(text_key))
        if below >= goal:
            below -= same.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        out.append((text_key, _refine(same, ROW_KEY, 0, below, [goal], slack)[0][0]))
    return sorted(out)


def assign_shards(documents: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to every row.

    ``size`` is the UTF-8 bytes of the text plus one (null text: one). Shards hold near equal
    sizes and equal texts share a shard unless that would break the tolerance. An empty table
    stays empty; repeated rows are kept and get slots of their own. Columns of the same names
    are replaced.
    """
    keyed = (
        documents.drop("size", "shard", "slot")
        .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
        .withColumn(TEXT_KEY, _key("text"))
        .withColumn(ROW_KEY, _key(F.lit("row"), F.col("doc_id")))
    )
    narrow = keyed.select("size", TEXT_KEY, ROW_KEY).persist()
    try:
        bounds = splitters(narrow, shards, tolerance)
        n = narrow.count()
    finally:
        narrow.unpersist()
    shard = F.lit(0)
    for text_key, row_key in bounds:
        after = (F.col(TEXT_KEY) > F.lit(text_key)) | (
            (F.col(TEXT_KEY) == F.lit(text_key)) & (F.col(ROW_KEY) >= F.lit(row_key))
        )
        shard = shard + after.cast("int")
    parts = max(64, -(-n // (shards * _SLOT_ROWS)))
    placed = keyed.withColumn("shard", shard).withColumn("_part", F.pmod(F.col(ROW_KEY), F.lit(parts)).cast("int"))
    counts = placed.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    order = Window.partitionBy("shard", "_part").orderBy(ROW_KEY, "doc_id", TEXT_KEY)
    return (
        placed.withColumn("_at", F.row_number().over(order))
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", (F.col("_before") + F.col("_at") - 1).cast("long"))
        .drop("_part", "_at", "_before", TEXT_KEY, ROW_KEY)
    )
