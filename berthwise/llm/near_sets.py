"""Link documents whose five-word shingle sets overlap by at least three quarters.

The signatures of a set are its rarest shingles: a quarter of the set and one more. Two linked sets
differ in so few shingles that they always share a signature. Most links are found by comparing the
sets of a signature through a few partners each; then all sets of a signature that are still in
different components are compared. Every link is checked on the whole sets. Documents with equal
sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berthwise.llm import columnar
from berthwise.llm.components import connected_components
from berthwise.operators.sides import checked_side
from berthwise.session import cut_lineage

WORDS = 5
#: Intersection over union at and above which two documents are linked, in hundredths.
SIMILAR = 75
# Shingles are counted in one of so many documents, and the most frequent ones are signed last, so
# that a line of many documents does not bring them all together. The result does not depend on it.
_SAMPLED, _COMMON_SHINGLES = 16, 100_000
# Larger signature groups are split before their members are put in order.
_GROUP_ROWS = 10_000
# Sets of a signature group that one task pairs with those outside its largest component.
_SPLIT_ROWS = 1_000
# Neighbours in a signature group that a set is compared with.
_NEIGHBOURS = 2
# The lowest hashes of a set kept as its sketch, and the share of them that two sets must have in
# common to be compared in full. If one text is three quarters of the other, they have 75% on
# average; 40% is over six standard errors off.
_SKETCH, _SKETCH_SHARE = 64, 0.4
# Low bits of a shingle hash that tell shingles apart; the high ones number documents in a slice.
_HASH_BITS = 50


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of every text, first of each text plus the total)."""
    data, at = columnar.utf8(texts)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = columnar.spans(columnar.NOT_SPACE[data], at)
    hashes = columnar.hash_spans(lower, starts, ends)
    whole = columnar.window_starts(first, WORDS)
    shingles, docs = columnar.windows(hashes, WORDS)[whole], np.searchsorted(first, whole, side="right") - 1
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        own = [columnar.windows(hashes[first[d] : first[d + 1]], int(counts[d]))[0] for d in short]
        shingles, docs = np.concatenate([shingles, np.array(own, np.uint64)]), np.concatenate([docs, short])
    keys = docs.astype(np.uint64) << np.uint64(_HASH_BITS) | shingles >> np.uint64(64 - _HASH_BITS)
    keys = np.unique(keys)
    first = np.searchsorted(keys, np.arange(len(at), dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), first


def _set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set; sums wrap around."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(columnar.mix(shingles + np.uint64(1)), out=total[1:])
    return columnar.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _signatures(shingles: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signatures of all sets, rarest first, first signature of each set plus the total).

    ``common`` are frequent shingles in ascending order. The order of shingles is the same for all
    sets, so the first shingle that two linked sets share is among the signatures of both.
    """
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    last = np.isin(shingles, common).astype(np.uint64)
    order = np.argsort(doc << np.uint64(1) | last, kind="stable")
    signed = np.where(size > 0, size * (100 - SIMILAR) // 100 + 1, 0)
    at = np.concatenate([[0], np.cumsum(signed)])
    picked = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], signed)
    return shingles[order[picked]], at


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of a sample of the documents, in ascending order."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch.column("text"))[0].view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where(F.col("n") > 2).orderBy(F.desc("n"), "shingle").limit(_COMMON_SHINGLES)
    return np.sort(np.array([r["shingle"] for r in most.select("shingle").collect()], np.uint64))


_DESCRIBED = "doc_id long, n_shingles long, set_key long, sketch array<int>, signatures array<long>"


def _describe(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        shingles, first = shingle_sets(batch.column("text"))
        size = np.diff(first)
        lowest = np.concatenate([[0], np.cumsum(np.minimum(size, _SKETCH))])
        picked = np.arange(lowest[-1]) + np.repeat(first[:-1] - lowest[:-1], np.diff(lowest))
        sketch = pa.array((shingles[picked] >> np.uint64(_HASH_BITS - 31)).astype(np.int32))
        signatures, at = _signatures(shingles, first, common)
        columns = [
            batch.column("doc_id"),
            pa.array(size),
            pa.array(_set_keys(shingles, first).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(lowest, pa.int32()), sketch),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(signatures.view(np.int64))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "sketch", "signatures"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        shingles, first = shingle_sets(batch.column("text"))
        lists = pa.LargeListArray.from_arrays(first, pa.array(shingles.view(np.int64))).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("set_key"), lists], ["set_key", "shingles"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are similar enough."""
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        keep = []
        for i in range(batch.num_rows):
            x, y = left[i].values.to_numpy(), right[i].values.to_numpy()
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= SIMILAR * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shared_signatures(signed: DataFrame) -> DataFrame:
    """The rows whose ``signature`` several sets have, with the first and last set_key of it (``head``, ``tail``).

    A window needs one shuffle of all signatures; finding the groups first and joining them back takes two.
    """
    group = Window.partitionBy("signature")
    groups = signed.withColumns({"head": F.min("set_key").over(group), "tail": F.max("set_key").over(group)})
    return groups.where(F.col("head") != F.col("tail"))


def _pairs(partners: DataFrame) -> DataFrame:
    """The distinct pairs (a, b), a before b, of ``set_key`` and ``other``."""
    both = partners.select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b"))
    return cut_lineage(both.where(F.col("a") != F.col("b")).distinct())


def _linked(pairs: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are linked."""
    a = nodes.select(F.col("set_key").alias("a"), F.col("sketch").alias("x"), F.col("size").alias("m"))
    b = nodes.select(F.col("set_key").alias("b"), F.col("sketch").alias("y"), F.col("size").alias("n"))
    near = F.least("m", "n") * 100 >= F.greatest("m", "n") * SIMILAR
    alike = F.size(F.array_intersect("x", "y")) >= F.least(F.size("x"), F.size("y")) * _SKETCH_SHARE
    pairs = cut_lineage(pairs.join(a, "a").join(b, "b").where(near & alike).select("a", "b"))
    ends = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = checked_side(nodes.join(ends, "set_key").select("set_key", "doc_id"))
    picked = documents.join(wanted, "doc_id").select("set_key", "text")
    sets = cut_lineage(picked.mapInArrow(_sets, "set_key long, shingles array<long>").dropDuplicates(["set_key"]))
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return cut_lineage(compared.mapInArrow(_overlap, "a long, b long"))


def _across(hits: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs (set_key, other) that share a signature, can be linked and are in different components.

    One of the two is always outside the largest component of the signature, so only those sets are
    paired with the others. Of two linked sets, at least one signature they share leaves enough
    shingles after it in both.
    """
    members = (
        hits.join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
        .select("signature", "set_key", "component", "size", "place")
    )
    parts = members.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("signature").agg(
        F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("components")
    )
    members = cut_lineage(members.join(mixed.where("components > 1").drop("components"), "signature"))
    # A large group is dealt over several tasks, and its outside sets go to each of them.
    splits = F.ceil(F.col("n") / _SPLIT_ROWS).cast("int")
    outside = members.where(F.col("component") != F.col("main")).select(
        "signature", "set_key", F.col("component").alias("_component"), F.col("size").alias("_size"),
        F.col("place").alias("_place"), F.explode(F.sequence(F.lit(0), splits - 1)).alias("_split"),
    )
    others = members.select(
        "signature", F.col("set_key").alias("other"), "component", "main", "size", "place",
        F.pmod(F.xxhash64("set_key"), splits).cast("int").alias("_split"),
    )
    left = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    return (
        outside.join(others, ["signature", "_split"])
        .where(F.col("component") != F.col("_component"))
        .where((F.col("component") == F.col("main")) | (F.col("set_key") < F.col("other")))
        .where(left * (100 + SIMILAR) >= (F.col("size") + F.col("_size")) * SIMILAR)
        .select("set_key", "other")
    )


def near_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are runs without ASCII white space, lower-cased in ASCII. A text of fewer than WORDS
    words has one shingle, the whole text; a null text or one without words has none and is linked
    with nothing. Repeated rows are kept and share a component.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    common = _common_shingles(docs)
    described = cut_lineage(docs.mapInArrow(lambda batches: _describe(batches, common), _DESCRIBED))
    nodes = described.where(F.col("n_shingles") > 0).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )
    # One of a set's four lowest hashes, the same for a whole signature group, orders the group:
    # similar sets mostly have it in common and come to stand side by side.
    signed = described.dropDuplicates(["set_key"]).select(
        "set_key", "sketch", F.col("n_shingles").alias("size"), F.posexplode("signatures").alias("place", "signature")
    ).select(
        "set_key", "signature", "size", "place",
        F.try_element_at("sketch", (F.pmod("signature", F.lit(4)) + 1).cast("int")).alias("low"),
    )
    hits = cut_lineage(shared_signatures(signed))
    # First every set is compared with the first and the last set of its signature groups; for a
    # large group of copies these are the same few in all signatures.
    ends = hits.select("set_key", F.explode(F.array("head", "tail")).alias("other"))
    links = _linked(_pairs(ends), docs, nodes)
    found = connected_components(links)
    # Then every set is compared with those of its neighbours in each signature group that are
    # still in another component. The order differs from signature to signature, so a set of a
    # large group meets dozens of partners that way.
    # Groups of up to three sets are settled already.
    large = hits.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 3)
    hits = hits.drop("head", "tail").join(large, "signature")
    split = F.pmod(F.xxhash64("low"), F.ceil(F.col("n") / _GROUP_ROWS))
    order = Window.partitionBy("signature", "_split").orderBy("low", F.xxhash64("signature", "set_key"))
    me = F.struct("component", "set_key")
    beside = (
        hits.join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
        .withColumn("_split", split)
        .select("set_key", "component", F.array(*[F.lag(me, k).over(order) for k in range(1, _NEIGHBOURS + 1)]).alias("near"))
        .select("set_key", "component", F.explode("near").alias("near"))
        .where(F.col("near.component") != F.col("component"))
    )
    more = _linked(_pairs(beside.select("set_key", F.col("near.set_key").alias("other"))), docs, nodes)
    links = links.unionByName(more)
    rest = _linked(_pairs(_across(hits, connected_components(links))), docs, nodes)
    found = connected_components(links.unionByName(rest)).withColumnRenamed("node", "set_key")
    whole = nodes.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = whole.join(smallest, "component").select("set_key", "component_id")
    return described.join(of_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
