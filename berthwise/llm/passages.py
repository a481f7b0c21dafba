"""Remove passages that occur more than once anywhere in the corpus.

A passage recurs when a window of WINDOW words occurs twice. Windows that can recur are found
through a sample of short phrases that every equal window shares, and are then confirmed by
counting. The confirmed passages of each slice of documents are compiled into an Aho-Corasick
automaton, and the slice's documents are streamed through it to find every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm import columnar

#: Words in a window.
WINDOW = 35
# Words in the phrases by which windows are grouped.
_PHRASE = 8
# Half of the characters that can stand for words.
_HALF = 550_000
# Words from which on a passage is cut in two or more.
_PIECE = 1_000


def runs_by_phrase(
    phrases: np.ndarray, first: np.ndarray, width: int, phrase: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first window, last window plus one) of runs of windows with the same smallest phrase.

    ``phrases`` are the hashes of all phrases of ``phrase`` values. Equal windows have equal
    smallest phrases, wherever they stand. Runs never cross documents, and have at most ``width``
    windows, so that the first and the last window hold all values of a run.
    """
    inside = columnar.window_starts(first, width)
    if not len(inside):
        return np.zeros(0, np.uint64), inside, inside
    span, low, size = width - phrase + 1, phrases, 1
    while 2 * size <= span:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    rest = span - size
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    low = low[inside]
    begins = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (inside[1:] != inside[:-1] + 1)]))
    # In text that keeps repeating a phrase a run could go on; it is cut after ``width`` windows.
    place = np.arange(len(inside)) - np.repeat(begins, np.diff(begins, append=len(inside)))
    begins = np.flatnonzero(place % width == 0)
    ends = np.append(begins[1:], len(inside)) - 1
    return low[begins], inside[begins], inside[ends] + 1


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, at = columnar.utf8(batch.column("text"))
    starts, ends, first = columnar.spans(columnar.NOT_SPACE[data], at)
    return data, starts, ends, first, columnar.hash_spans(data, starts, ends)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        _, _, _, first, hashes = _words(batch)
        phrases = columnar.windows(hashes, _PHRASE)
        phrase, lo, hi = runs_by_phrase(phrases, first, WINDOW, _PHRASE)
        whole = columnar.windows(hashes, WINDOW)
        content = columnar.mix(whole[lo] * np.uint64(3) + whole[hi - 1] + (hi - lo).astype(np.uint64)) if len(lo) else phrase
        doc = np.searchsorted(first, lo, side="right") - 1
        # A single run can hold its phrase twice and so repeat itself.
        ordered = np.sort(phrases)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        weight = 1 + np.isin(phrase, repeated).astype(np.int64)
        columns = [
            pa.array(phrase.view(np.int64)),
            pa.array(content.view(np.int64)),
            pa.array(weight),
            batch.column("key").take(pa.array(doc)),
            pa.array((lo - first[doc]).astype(np.int32)),
            pa.array((hi - first[doc]).astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["phrase", "content", "weight", "key", "start", "stop"])


def _ranges(column: pa.Array, names: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """(row, and each named field) of a column of lists of structs."""
    flat = column.flatten()
    return pc.list_parent_indices(column).to_numpy(), *(flat.field(n).to_numpy(zero_copy_only=False) for n in names)


def _expand(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [lo, hi), range after range."""
    sizes = hi - lo
    return np.arange(sizes.sum()) + np.repeat(lo - (np.cumsum(sizes) - sizes), sizes)


def _uncertain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of every window that is not yet known to recur or not."""
    for batch in columnar.slices(batches):
        _, _, _, first, hashes = _words(batch)
        row, start, stop, sure = _ranges(batch.column("runs"), ("start", "stop", "sure"))
        row, start, stop = row[~sure], start[~sure], stop[~sure]
        at = _expand(first[row] + start, first[row] + stop)
        row = np.repeat(row, stop - start)
        whole = columnar.windows(hashes, WINDOW)
        place = (at - first[row]).astype(np.int32)
        columns = [pa.array(whole[at].view(np.int64)), batch.column("key").take(pa.array(row)), pa.array(place)]
        yield pa.RecordBatch.from_arrays(columns, ["window", "key", "start"])


def _occurrences(numbers: np.ndarray, first: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """True for every word inside an occurrence of a confirmed passage of the slice.

    ``numbers`` name the words of the passages from 1 on, 0 is any other word.
    """
    lo, hi, _ = columnar.spans(removed, first)
    if not len(lo):
        return removed
    # Words become characters, or two each when there are more words than characters. The second one
    # is never a first one, so passages are found at whole words only.
    size = 1 if numbers.max() < 2 * _HALF else 2
    if size == 2:
        numbers = np.stack([numbers // _HALF, numbers % _HALF + _HALF], axis=1).ravel()
    # The range of surrogates is left out.
    text = (numbers + 0x20 + 0x800 * (numbers + 0x20 >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")
    import ahocorasick  # needed here only

    automaton = ahocorasick.Automaton()
    # Long passages are cut, as the automaton's depth is limited by the stack. Every piece is longer
    # than a window, so it occurs only where windows recur.
    pieces = np.maximum((hi - lo) // _PIECE, 1)
    begins = np.repeat(lo, pieces) + _PIECE * _expand(np.zeros_like(pieces), pieces)
    ends = np.append(begins[1:], 0)
    ends[np.cumsum(pieces) - 1] = hi
    for passage in {text[a * size : b * size] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)}:
        automaton.add_word(passage, len(passage) // size)
    automaton.make_automaton()
    step = np.zeros(len(removed) + 1, np.int64)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        for end, length in automaton.iter(text, a * size, b * size):
            stop = (end + 1) // size
            step[stop - length] += 1
            step[stop] -= 1
    return np.cumsum(step[:-1]) > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        data, starts, ends, first, hashes = _words(batch)
        row, start, stop, sure = _ranges(batch.column("runs"), ("start", "stop", "sure"))
        known = _expand(first[row[sure]] + start[sure], first[row[sure]] + stop[sure])
        confirmed = batch.column("confirmed")
        found = first[pc.list_parent_indices(confirmed).to_numpy()] + confirmed.flatten().to_numpy(zero_copy_only=False)
        removed = columnar.covered(np.concatenate([known, found]).astype(np.int64), WINDOW, len(starts))
        numbers = np.zeros(len(starts), np.int64)
        numbers[removed] = np.unique(hashes[removed], return_inverse=True)[1] + 1
        others = np.flatnonzero(~removed)
        table = np.unique(hashes[removed])
        if len(table):
            place = np.minimum(np.searchsorted(table, hashes[others]), len(table) - 1)
            numbers[others] = np.where(table[place] == hashes[others], place + 1, 0)
        removed = _occurrences(numbers, first, removed)
        texts, raw = [], data.tobytes()
        for a, b in zip(first[:-1], first[1:], strict=True):
            keep = np.flatnonzero(~removed[a:b]) + a
            texts.append(b" ".join([raw[x:y] for x, y in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True)]))
        counts = [pa.array(np.diff(first)), pa.array(columnar.sums(removed, first))]
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, kept], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left, joined by single spaces.

    Words are runs without ASCII white space, compared as they are. Every word covered by a window
    of WINDOW words that also starts elsewhere, in another document or the same one, is removed,
    in all places; what counts is the input, not what is left. Null and empty texts have no words.
    Repeated rows count as separate documents, so they remove each other's passages.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    runs = docs.select("key", "text").mapInArrow(
        _runs, "phrase long, content long, weight long, key long, start int, stop int"
    )
    # Where all runs of a phrase are equal, all their windows recur; else windows are counted.
    often = (
        runs.groupBy("phrase")
        .agg(F.sum("weight").alias("n"), F.count(F.lit(1)).alias("m"), F.min("content").alias("x"), F.max("content").alias("y"))
        .where(F.col("n") > 1)
        .select("phrase", ((F.col("x") == F.col("y")) & (F.col("m") > 1)).alias("sure"))
    )
    found = (
        runs.select("phrase", "key", "start", "stop")
        .join(often, "phrase")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop", "sure")).alias("runs"))
    )
    marked = docs.join(found, "key", "left").withColumn("runs", F.coalesce("runs", F.array().cast(found.schema["runs"].dataType)))
    # Reading the same columns in both places lets Spark move the texts once.
    windows = marked.select("doc_id", "text", "key", "runs").mapInArrow(_uncertain, "window long, key long, start int")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("window")
    confirmed = windows.join(twice, "window", "left_semi").groupBy("key").agg(F.collect_list("start").alias("confirmed"))
    complete = marked.join(confirmed, "key", "left").withColumn(
        "confirmed", F.coalesce("confirmed", F.array().cast("array<int>"))
    )
    return complete.select("doc_id", "text", "runs", "confirmed").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string"
    )
