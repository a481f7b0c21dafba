"""How the sources of a language differ in their words.

Every task sorts pointers to the word starts in its Arrow text buffers, so equal words end up as
runs of neighbours; a run gives the word's documents and its occurrences per source. Only those
counts are shuffled. Sources are then compared by the triangular discrimination of their word
shares, in whole numbers throughout, so the result does not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.llm import columnar
from berthwise.session import cut_lineage

#: A term is compared when at least so many documents of its language have it.
MIN_DOCUMENTS = 10
#: Terms listed per source.
TOP_TERMS = 10
#: Shares are counted in parts of so many; every count gets ``PRIOR`` added.
SCALE = 1_000_000_000
PRIOR = 2

_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_WORD = _CAPITAL | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_LOWER = np.where(_CAPITAL, _BYTE + 32, _BYTE).astype(np.uint8)
# Words equal in so many bytes are told apart as whole strings instead of eight bytes at a time.
_DEEP = 256
# Cells (terms x sources) compared at once.
_CELLS = 1 << 20

_COUNTS = "lang string, source string, term string, docs long, count long"
_SCORES = "lang string, source string, part string, item string, value long"


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pointers in word order, where each run of equal words begins plus the total).

    A multikey quicksort with eight bytes as one character: pointers are sorted by their next
    character, and only pointers that are still equal go on to the one after it. Equal words keep
    their order.
    """
    length = ends - starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), ">u8", buffer=padded.data, strides=(1,))
    keep = np.array([0] + [((1 << (8 * k)) - 1) << (64 - 8 * k) for k in range(1, 9)], np.uint64)

    order = np.arange(len(starts))
    new_run = np.zeros(len(starts), bool)
    new_run[:1] = True
    todo = np.arange(len(starts))  # places in ``order`` that are not final yet
    depth = 0
    while len(todo):
        run = np.cumsum(new_run)[todo]
        at = order[todo]
        if depth < _DEEP:
            left = np.clip(length[at] - depth, 0, 8)
            key = eight[np.minimum(starts[at] + depth, len(data))].astype(np.uint64) & keep[left]
        else:
            rest = [data[starts[i] + depth : ends[i]].tobytes() for i in at]
            rank = {word: k for k, word in enumerate(sorted(set(rest)))}
            key = np.array([rank[word] for word in rest], np.uint64)
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[todo] = at
        changes = np.ones(len(todo), bool)
        changes[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new_run[todo] |= changes
        if depth >= _DEEP:
            break
        depth += 8
        # A run goes on if it has several words and one of them is longer than what was compared.
        first = np.flatnonzero(changes)
        longer = np.maximum.reduceat(length[at], first) > depth
        several = np.diff(np.append(first, len(at))) > 1
        todo = todo[np.repeat(longer & several, np.diff(np.append(first, len(at))))]
    return order, np.append(np.flatnonzero(new_run), len(starts))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of bytes as an Arrow string column."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = pc.fill_null(column, "").dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        data, at = columnar.utf8(batch.column("text"))
        data = _LOWER[data]
        starts, ends, first = columnar.spans(_WORD[data], at)
        order, runs = sort_words(data, starts, ends)
        if not len(order):
            continue
        doc = np.repeat(np.arange(batch.num_rows), np.diff(first))[order]
        (lang, langs), (source, sources) = (_codes(batch.column(c)) for c in ("lang", "source"))
        group = (lang * len(sources) + source)[doc]
        term = np.repeat(np.arange(len(runs) - 1), np.diff(runs))

        # Equal words keep the order of their documents, so a document is new when it changes.
        new_doc = np.ones(len(doc), bool)
        new_doc[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
        cells, cell = np.unique(term * (len(langs) * len(sources)) + group, return_inverse=True)
        term, group = np.divmod(cells, len(langs) * len(sources))
        word = order[runs[term]]
        yield pa.RecordBatch.from_arrays(
            [
                langs.take(pa.array(group // len(sources))),
                sources.take(pa.array(group % len(sources))),
                _strings(data, starts[word], ends[word]),
                pa.array(np.bincount(cell[new_doc], minlength=len(cells))),
                pa.array(np.bincount(cell, minlength=len(cells))),
            ],
            ["lang", "source", "term", "docs", "count"],
        )


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``cells``, the term's count per source, of every frequent term.

    Terms are runs of ASCII letters, lower-cased, and of anything beyond ASCII. Null texts and
    labels count as empty ones; every row counts as a document, repeated ones too.
    """
    read = documents.select("lang", "source", "text")
    counted = read.mapInArrow(_count, _COUNTS).groupBy("lang", "term", "source")
    counted = counted.agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    terms = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("cells")
    )
    return terms.where(F.col("docs") >= min_documents).select("lang", "term", "cells")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), exact for totals below 9e15; SCALE is a power of 1000."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digit
    return whole + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass
class Language:
    """What comparing the sources of one language needs: occurrences of kept terms, and how many terms."""

    sources: list[str]
    words: np.ndarray
    terms: int


def _scores(lang: str, known: Language, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Scores of the terms in ``rows``: per source and term, and summed per pair of sources."""
    sources = pa.array(known.sources, pa.string())

    def table(part: str, source: np.ndarray, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        same = [pa.array([x] * len(source), pa.string()) for x in (lang, part)]
        columns = [same[0], sources.take(pa.array(source)), same[1], items, pa.array(values)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    cells = rows.column("cells")
    flat = cells.flatten()
    term = np.repeat(np.arange(len(cells)), pc.list_value_length(cells).to_numpy(zero_copy_only=False))
    at = pc.index_in(flat.field("source"), value_set=sources).to_numpy(zero_copy_only=False)
    counts = np.zeros((len(cells), len(sources)), np.int64)
    counts[term, at] = flat.field("count").to_numpy(zero_copy_only=False)
    prior = PRIOR * known.terms
    p = shares(counts + PRIOR, known.words + prior)
    q = shares(counts.sum(axis=1) + PRIOR, known.words.sum() + prior)[:, None]

    term, source = np.nonzero((counts > 0) & (p > q))
    yield table("term", source, rows.column("term").take(pa.array(term)), _difference(p, q)[term, source])
    for i in range(len(sources)):
        others = np.delete(np.arange(len(sources)), i)
        apart = _difference(p, p[:, i : i + 1]).sum(axis=0)[others]
        yield table("pair", np.full(len(others), i), sources.take(pa.array(others)), apart)


def _score_terms(languages: dict[str, Language]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                rows = batch.filter(pc.equal(langs, lang))
                step = max(_CELLS // len(languages[lang].sources), 1)
                for at in range(0, rows.num_rows, step):
                    yield from _scores(lang, languages[lang], rows.slice(at, step))

    return score


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: how far each other source is, and the terms that set it apart.

    Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value
    first, ties by item). In part ``pair`` the item is another source of the language and the value
    their distance over all frequent terms; every pair is listed both ways, with 0 if the language
    has no frequent term. In part ``term`` the items are the ``top_terms`` terms that the source uses
    more than its language does. Null texts and labels count as empty ones. No rows for no documents.

    The sources of a language with their totals are held by every task. Their number is bounded by
    the result, which has a row for each pair of them.
    """
    frequent = cut_lineage(term_counts(documents, min_documents))
    words = frequent.select("lang", F.explode("cells").alias("cell")).groupBy("lang", "cell.source")
    label = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = (
        documents.select(*label)
        .distinct()
        .join(words.agg(F.sum("cell.count").alias("words")), ["lang", "source"], "left")
        .join(frequent.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
        .fillna(0)
    )
    languages: dict[str, Language] = {}
    rows = groups.orderBy("lang", "source").collect()
    for lang, found in groupby(rows, key=lambda r: r["lang"]):
        found = list(found)
        counts = np.array([r["words"] for r in found], np.int64)
        languages[lang] = Language([r["source"] for r in found], counts, found[0]["terms"])

    scores = frequent.mapInArrow(_score_terms(languages), _SCORES)
    known = documents.sparkSession.createDataFrame([(r["lang"], r["source"]) for r in rows], "lang string, source string")
    pairs = known.join(known.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
    unlike = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    unlike = unlike.unionByName(scores.where("part = 'pair'")).groupBy("lang", "source", "part", "item")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = unlike.agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    top = scores.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return ranked.unionByName(top)
