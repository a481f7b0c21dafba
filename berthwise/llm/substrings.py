"""Remove every byte that repeats an earlier LENGTH-byte string of the corpus.

Strings that can be equal are brought together by a short phrase that equal strings share. There
the surrounding texts form shards; each shard gets its Burrows-Wheeler transform, and the
transforms are merged by refining their interleaving a few characters at a time. After LENGTH
characters, rows not yet told apart have a common prefix of that length: the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berthwise.llm import columnar
from berthwise.llm.passages import runs_by_phrase

#: Bytes in a string that counts as repeated.
LENGTH = 100
_PHRASE = 32
# Bytes in a symbol of the transforms; LENGTH is a multiple of it.
_SYMBOL = 25
# Text merged at once, and text per shard of it; texts that share a phrase stay together.
_BLOCK_BYTES, _SHARD_BYTES = 4 << 20, 1 << 20
# A byte that UTF-8 never uses ends every text.
_END = 0xFF


def _phrases(data: np.ndarray) -> np.ndarray:
    """Hash of the _PHRASE bytes from each byte on."""
    n = len(data) - _PHRASE + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", buffer=np.ascontiguousarray(data).data, strides=(1,))
    total = np.zeros(n, np.uint64)
    for k in range(0, _PHRASE, 8):
        total = total * np.uint64(0x9E3779B97F4A7C15) + eight[k : k + n]
        total ^= total >> np.uint64(29)
    return total


def _contents(phrases: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Hash of the text of each run: its first and last string hold all of its bytes."""
    total = (hi - lo).astype(np.uint64)
    for at in (lo, hi - 1):
        for k in (*range(0, LENGTH - _PHRASE, _PHRASE), LENGTH - _PHRASE):
            total = columnar.mix(total * np.uint64(3) + phrases[at + k])
    return total


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        data, at = columnar.utf8(batch.column("text"))
        phrases = _phrases(data)
        phrase, lo, hi = runs_by_phrase(phrases, at, LENGTH, _PHRASE)
        ordered = np.sort(phrases)
        weight = 1 + np.isin(phrase, ordered[1:][ordered[1:] == ordered[:-1]]).astype(np.int64)
        doc = np.searchsorted(at, lo, side="right") - 1
        columns = [
            pa.array(phrase.view(np.int64)),
            pa.array(_contents(phrases, lo, hi).view(np.int64)),
            pa.array(weight),
            batch.column("doc_id").take(pa.array(doc)),
            batch.column("key").take(pa.array(doc)),
            pa.array((lo - at[doc]).astype(np.int32)),
            pa.array((hi - at[doc]).astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["phrase", "content", "weight", "doc_id", "key", "start", "stop"])


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every run that may hold a repeated string; it is empty for copies of earlier runs."""
    for batch in columnar.slices(batches):
        data, at = columnar.utf8(batch.column("text"))
        row = pc.list_parent_indices(batch.column("runs")).to_numpy()
        runs = batch.column("runs").flatten()
        start, stop = (runs.field(n).to_numpy(zero_copy_only=False) for n in ("start", "stop"))
        raw, lo = data.tobytes(), at[row] + start
        ends = np.where(runs.field("copy").to_numpy(zero_copy_only=False), lo, at[row] + stop + LENGTH - 1)
        parts = [raw[a:b] for a, b in zip(lo.tolist(), ends.tolist(), strict=True)]
        where = pa.array(row)
        columns = [
            runs.field("phrase"),
            batch.column("doc_id").take(where),
            batch.column("key").take(where),
            runs.field("start"),
            runs.field("stop"),
            pa.array(parts, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["phrase", "doc_id", "key", "start", "stop", "region"])


def _dense(keys: np.ndarray) -> np.ndarray:
    """Number of each key among the distinct keys in ascending order."""
    order = np.argsort(keys)
    number = np.zeros(len(keys), np.int64)
    number[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
    return number


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each pair of numbers below 2**32."""
    return left << np.int64(32) | right


def _symbols(text: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a number for the _SYMBOL bytes from each position on, the position that follows them).

    Equal numbers mean equal bytes. ``after`` leads to the next byte of the same cyclic text.
    """
    second = after[after]
    pair = text.astype(np.int64) << 8 | text[after]
    number, step, known = pair << 16 | pair[second], second[second], 4
    while known < _SYMBOL:
        # The last part may overlap what is known already.
        more = min(known, _SYMBOL - known)
        at = step
        if more < known:
            at = np.arange(len(text))
            for _ in range(more):
                at = after[at]
        number, step, known = _dense(_joined(number, number[at])), step[at], known + more
    return number, step


def _rotations(symbol: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Positions in the order of the cyclic texts that begin there; ``after`` leads to the next symbol.

    Each turn doubles the symbols compared, and sorts only positions that are still tied.
    """
    order, rank = np.argsort(symbol), np.zeros(len(symbol), np.int64)
    tied, keys = np.arange(len(symbol)), symbol[order]
    while True:
        fresh = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        if not len(tied):
            return order
        at = order[tied]
        keys = _joined(rank[at], rank[after[at]])
        sort = np.argsort(keys)
        order[tied], keys = at[sort], keys[sort]
        after = after[after]


def _by_symbol(symbol: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32: NumPy sorts 16-bit numbers by counting."""
    order = np.argsort(symbol.astype(np.uint16), kind="stable")
    return order[np.argsort((symbol >> 16).astype(np.uint16)[order], kind="stable")]


def repeated_classes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(class, first position of each string) over all strings laid end to end, each with an end byte.

    Two positions have the same class exactly if the LENGTH bytes from there on are equal.
    ``strings`` must all differ. The transforms are over symbols of _SYMBOL bytes.
    """
    text = np.frombuffer(bytes([_END]).join([*strings, b""]), np.uint8)
    sizes = np.array([len(x) + 1 for x in strings])
    first = np.cumsum(sizes) - sizes
    after = np.arange(1, len(text) + 1)
    after[first + sizes - 1] = first
    symbol, after = _symbols(text, after)
    previous = np.empty(len(text), np.uint32)
    previous[after] = symbol

    # One transform per shard: the symbol before each sorted position.
    shard_of = first // _SHARD_BYTES
    cuts = [*first[np.flatnonzero(np.diff(shard_of, prepend=-1))].tolist(), len(text)]
    shards = zip(cuts[:-1], cuts[1:], strict=True)
    rows = np.concatenate([_rotations(symbol[a:b], after[a:b] - a) + a for a, b in shards])
    transform = previous[rows]

    # Refine the interleaving: which shard each merged row comes from, one symbol a turn.
    shard = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint16), np.diff(cuts))
    same, number = np.zeros(len(text), np.int32), np.arange(len(text), dtype=np.int32)
    row = number.copy()
    for _ in range(LENGTH // _SYMBOL):
        found = transform[row]
        order = _by_symbol(found)
        shard, same, found = shard[order], same[order], found[order]
        new = (found[1:] != found[:-1]) | (same[1:] != same[:-1])
        same[0] = 0
        np.cumsum(new, out=same[1:])
        row[np.argsort(shard, kind="stable") if len(cuts) > 2 else number] = number
    classes = np.empty(len(text), np.int32)
    classes[rows[row]] = same
    return classes, first


def _later(regions: pa.Array) -> list[np.ndarray]:
    """Per region, in order: the strings in it (by their start) that also begin earlier."""
    data = regions.to_pylist()
    seen: dict[bytes, int] = {}
    for i, region in enumerate(data):
        seen.setdefault(region, i)
    classes, first = repeated_classes(list(seen))
    counts = np.array([len(x) - LENGTH + 1 for x in seen])
    starts = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    later = np.ones(len(starts), bool)
    later[np.unique(classes[starts], return_index=True)[1]] = False
    parts = dict(zip(seen.values(), np.split(later, np.cumsum(counts)[:-1]), strict=True))
    return [np.flatnonzero(parts[i]) if i in parts else np.arange(len(x) - LENGTH + 1) for i, x in enumerate(data)]


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings; rows come sorted by phrase, then in the order of the corpus."""

    def answer(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        found = _later(table.column("region").combine_chunks())
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        at = np.concatenate(found) + table.column("start").to_numpy()[rows] if len(found) else rows
        begins = np.flatnonzero(np.concatenate([[len(at) > 0], (at[1:] != at[:-1] + 1) | (rows[1:] != rows[:-1])])[: len(at)])
        ends = np.append(begins[1:], len(at))[: len(begins)] - 1
        key = table.column("key").combine_chunks().take(pa.array(rows[begins]))
        columns = [key, pa.array(at[begins].astype(np.int32)), pa.array((at[ends] + 1).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["key", "start", "stop"])

    held, size = [], 0
    for batch in batches:
        copy = pc.equal(pc.binary_length(batch.column("region")), 0)
        yield batch.filter(copy).select(["key", "start", "stop"])
        for part in columnar.slices([batch.filter(pc.invert(copy))], "region"):
            held.append(part)
            size += part.column("region").nbytes
            if size >= _BLOCK_BYTES:
                table = pa.Table.from_batches(held)
                phrase = table.column("phrase").to_numpy()
                cut = int(np.searchsorted(phrase, phrase[-1]))
                if cut:
                    yield answer(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(x.column("region").nbytes for x in held)
    if held:
        yield answer(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        data, at = columnar.utf8(batch.column("text"))
        row = pc.list_parent_indices(batch.column("repeats")).to_numpy()
        repeats = batch.column("repeats").flatten()
        start, stop = (repeats.field(n).to_numpy(zero_copy_only=False) for n in ("start", "stop"))
        step = np.zeros(len(data) + 1, np.int32)
        np.add.at(step, at[row] + start, 1)
        np.add.at(step, at[row] + stop + LENGTH - 1, -1)
        removed = np.cumsum(step[:-1]) > 0
        _, _, first = columnar.spans(removed, at)
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        counts = [pa.array(np.diff(at)), pa.array(columnar.sums(removed, at)), pa.array(np.diff(first))]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], names)


def _regions_by_phrase(docs: DataFrame) -> DataFrame:
    """The runs that may hold a repeated string, with the text of the first of equal ones only."""
    runs = docs.select("doc_id", "key", "text").mapInArrow(
        _runs, "phrase long, content long, weight long, doc_id long, key long, start int, stop int"
    )
    # A window counts the runs of a phrase where they meet, so that they are moved once.
    met = F.sum("weight").over(Window.partitionBy("phrase"))
    place = F.struct("doc_id", "key", "start")
    earliest = F.min(place).over(Window.partitionBy("phrase", "content"))
    found = (
        runs.withColumn("met", met)
        .where("met > 1")
        .withColumn("copy", ~place.eqNullSafe(earliest))
        .groupBy("key")
        .agg(F.collect_set(F.struct("phrase", "start", "stop", "copy")).alias("runs"))
    )
    return (
        docs.join(found, "key").dropDuplicates(["key"])
        .mapInArrow(_regions, "phrase long, doc_id long, key long, start int, stop int, region binary")
        .repartition("phrase")
        .sortWithinPartitions("phrase", "doc_id", "key", "start")
    )


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    A byte is removed when a LENGTH-byte string over it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one. The first occurrence stays. What counts is the
    input, not what is left. ``kept`` is binary because a cut can fall inside a character. Null
    texts count as empty. Repeated rows of one document are the same document and get the same
    result.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    regions = _regions_by_phrase(docs)
    repeats = (
        regions.mapInArrow(_resolve, "key long, start int, stop int")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    )
    none = F.array().cast("array<struct<start:int,stop:int>>")
    marked = docs.join(repeats, "key", "left").withColumn("repeats", F.coalesce("repeats", none))
    return marked.select("doc_id", "text", "repeats").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
