"""Mix sources to target weights without sorting documents.

Every document gets a fixed hash. Sizes are summed per source and hash bucket; the running
sum names the one bucket in which a source's budget ends, only that bucket is split again,
and the resulting hash threshold decides for every document on its own whether it is taken.
Budgets are nested: a larger budget of the same source keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berthwise.operators.sides import checked_side
from berthwise.session import cut_lineage

#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and how often a source may be repeated in full.
SHARE = 1.5
MOST_REPEATS = 2.0

_WORD = r"[^\x20\x09-\x0D]+"
# A document's hash has 60 bits, read 12 at a time.
_LEVEL_BITS, _LEVELS = 12, 5


def _digits(level: int) -> Column:
    """The first ``level`` groups of bits of the hash."""
    return F.shiftright("_hash", _LEVEL_BITS * (_LEVELS - level))


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words the mix should take from it.

    ``sizes`` has ``source`` and ``size``. Targets follow WEIGHTS and add up to ``share`` of all
    words; where one would pass ``most`` times its source's size it stops there and the excess
    goes to the other sources by weight. The sources table itself, one row per source, is
    ordered in one task; documents never are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").cast("long").alias("source_size"))
        .withColumn("w", F.element_at(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1))
    )
    # A source is capped when its cap is below its share of what the sources with tighter
    # caps leave over, so one pass in the order of cap per weight finds all capped sources.
    cap = F.col("source_size") * F.lit(most)
    tighter = Window.orderBy(cap / F.col("w"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(cap).over(tighter), F.lit(0.0))
    weight_left = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(tighter), F.lit(0))
    capped = sources.withColumn("capped", cap * weight_left < left * F.col("w"))
    free = (
        F.sum("source_size").over(everything) * F.lit(share)
        - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0.0))
    )
    free_weight = F.sum(F.when(~F.col("capped"), F.col("w"))).over(everything)
    return capped.select(
        "source",
        "source_size",
        F.when(F.col("capped"), cap).otherwise(free * F.col("w") / free_weight).cast("double").alias("target"),
    )


def mix(documents: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target`` and ``copies``, how often it is taken.

    ``size`` counts the words of the text; a null text has none and its document is never in
    the way of a budget. A null source is a source of its own. What is taken of each source
    differs from its target by less than the one document at the threshold. Rows with the same
    doc_id share a hash and are taken or left together. An empty table gives an empty result.
    """
    sized = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id")), 4).alias("_hash"),
    )
    sized = cut_lineage(sized)
    targets = cut_lineage(source_targets(sized, share, most))

    # Whole repeats of a source need no threshold; the rest of its target is a budget.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select(
        F.col("source").alias("_source"),
        whole.cast("long").alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_left"),
        F.lit(0).cast("long").alias("_at"),
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    for level in range(1, _LEVELS + 1):
        inside = sized.join(checked_side(budgets), same & (_digits(level - 1) == F.col("_at")))
        cells = inside.groupBy("_source", "_whole", "_left", _digits(level).alias("_cell")).agg(
            F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows")
        )
        running = Window.partitionBy("_source").orderBy("_cell")
        last = Window.partitionBy("_source")
        upto = F.sum("_size").over(running.rowsBetween(Window.unboundedPreceding, 0))
        budgets = cut_lineage(
            cells.withColumn("_upto", upto)
            .withColumn("_end", F.max("_cell").over(last))
            .where((F.col("_upto") > F.col("_left")) | (F.col("_cell") == F.col("_end")))
            .withColumn("_first", F.row_number().over(running))
            .where(F.col("_first") == 1)
            .select(
                "_source",
                "_whole",
                (F.col("_left") - (F.col("_upto") - F.col("_size"))).alias("_left"),
                F.col("_cell").alias("_at"),
                "_size",
                "_rows",
            )
        )
        if budgets.where(F.col("_rows") > 1).isEmpty():
            break
    # The document in the last cell is taken when that brings the sum nearer to the target.
    threshold = budgets.select(
        "_source", "_whole", F.when(F.col("_left") * 2 > F.col("_size"), F.col("_at")).otherwise(F.col("_at") - 1).alias("_at")
    )
    plan = threshold.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    # Where whole repeats fill the target, not even documents without words are taken once more.
    filled = F.col("target") - F.col("_whole") * F.col("source_size") < 0.5
    plan = checked_side(plan.withColumn("_at", F.when(filled, F.lit(-1)).otherwise(F.col("_at"))))
    return sized.join(plan, same).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("_whole") + (_digits(level) <= F.col("_at")).cast("long")).alias("copies"),
    )


def mixed_documents(documents: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The rows of the mix: ``documents`` with each row repeated as often as it is taken."""
    taken = mix(documents, share, most).select("doc_id", F.col("copies").alias("_copies")).distinct()
    repeated = documents.join(taken, "doc_id").where(F.col("_copies") > 0)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
