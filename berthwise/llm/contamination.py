"""Find benchmark passages in training documents with an FM-index per training shard.

Every task turns its documents into shards of words, builds an FM-index over each shard and
searches all test phrases backwards, one word at a time for all phrases at once. Occurrences are
located through sampled suffix positions and merged into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm import columnar

#: Words in a test phrase; an item with fewer words is one phrase.
PHRASE_WORDS = 13
# Test items are searched in blocks of about this many characters, so what a task holds of the
# benchmark stays bounded; every block sees every document.
BLOCK_CHARS = 50_000_000
# Every so many-th position of a shard is stored with its suffix.
_SAMPLE = 8

_BYTE = np.arange(256)
_WORD = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, first word of each text plus the total).

    ASCII letters are lower-cased; words are runs of ASCII letters and digits and of anything
    beyond ASCII.
    """
    data, at = columnar.utf8(texts)
    data = _LOWER[data]
    starts, ends, first = columnar.spans(_WORD[data], at)
    return columnar.hash_spans(data, starts, ends), first


@dataclass
class PhraseTable:
    """The distinct phrases of a set of test items, as rows of word numbers.

    ``words`` are the sorted hashes of all words; ``items`` names the items of each phrase.
    """

    words: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str]) -> PhraseTable:
        hashes, first = word_hashes(pa.array(texts, pa.string()))
        words = np.unique(hashes)
        numbers = (np.searchsorted(words, hashes) + 1).tolist()
        items: dict[tuple[int, ...], set[str]] = {}
        for item, lo, hi in zip(item_ids, first[:-1], first[1:], strict=True):
            for at in range(lo, max(hi - PHRASE_WORDS, lo) + 1 if hi > lo else lo):
                items.setdefault(tuple(numbers[at : min(at + PHRASE_WORDS, hi)]), set()).add(item)
        phrases = np.zeros((len(items), PHRASE_WORDS), np.int64)
        for row, phrase in zip(phrases, items, strict=True):
            row[: len(phrase)] = phrase
        lengths = np.array([len(p) for p in items], np.int64)
        return cls(words, phrases, lengths, [sorted(x) for x in items.values()])


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, size = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key)
        step = np.zeros(len(text), np.int64)
        step[1:] = np.cumsum(key[order[1:]] != key[order[:-1]])
        rank[order] = step
        size *= 2
        if step[-1] == len(text) - 1 or size >= len(text):
            return order


class FmIndex:
    """Backward search over a sequence of small numbers; 0 separates and is never searched."""

    def __init__(self, text: np.ndarray, top: int):
        order = _suffix_order(text)
        last = text[order - 1]
        counts = np.bincount(text, minlength=top + 2)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        sampled = order % _SAMPLE == 0
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(sampled)])
        # Wavelet levels, highest bit first: zeros before each position, then a stable split.
        self.levels, self.bits = [], max(int(top).bit_length(), 1)
        self.last, row = last, last
        for bit in range(self.bits - 1, -1, -1):
            one = (row >> bit & 1).astype(bool)
            self.levels.append(np.concatenate([[0], np.cumsum(~one, dtype=np.int32)]).astype(np.int32))
            row = np.concatenate([row[~one], row[one]])

    def rank(self, symbols: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``upto`` characters before suffixes."""
        lo, hi = np.zeros_like(upto), upto
        for level, bit in zip(self.levels, range(self.bits - 1, -1, -1), strict=True):
            one = (symbols >> bit & 1).astype(bool)
            lo = np.where(one, level[-1] + lo - level[lo], level[lo])
            hi = np.where(one, level[-1] + hi - level[hi], level[hi])
        return hi - lo

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one sorted suffix that begins with each phrase."""
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for at in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((at < lengths) & (lo < hi))
            word = phrases[live, at]
            lo[live] = self.before[word] + self.rank(word, lo[live])
            hi[live] = self.before[word] + self.rank(word, hi[live])
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each sorted suffix, walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        todo = np.flatnonzero(~self.sampled[rows])
        while len(todo):
            word = self.last[rows[todo]]
            rows[todo] = self.before[word] + self.rank(word, rows[todo])
            steps[todo] += 1
            todo = todo[~self.sampled[rows[todo]]]
        return self.samples[self.sample_rank[rows]] + steps


def _occurrences(hashes: np.ndarray, first: np.ndarray, table: PhraseTable) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word position) of every phrase occurrence inside one document of a shard."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(table.phrases):
        return none, none
    # A word no test item has ends any match, and a stretch of known words shorter than the
    # shortest phrase cannot hold one; the index leaves both out.
    found = np.minimum(np.searchsorted(table.words, hashes), len(table.words) - 1)
    known = table.words[found] == hashes
    starts, ends, _ = columnar.spans(known, first)
    long = ends - starts >= table.lengths.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none
    # Each stretch is followed by a separator; one more opens the text.
    sizes = ends - starts + 1
    at = np.concatenate([[1], 1 + np.cumsum(sizes)])
    text = np.zeros(at[-1], np.int64)
    place = np.arange(1, at[-1]) + np.repeat(starts - at[:-1], sizes)
    inside = np.ones(at[-1] - 1, bool)
    inside[at[1:] - 2] = False
    text[1:][inside] = found[place[inside]] + 1
    index = FmIndex(text, len(table.words))
    lo, hi = index.search(table.phrases, table.lengths)
    hits = np.maximum(hi - lo, 0)
    phrase = np.repeat(np.arange(len(hits)), hits)
    rows = np.arange(len(phrase)) + np.repeat(lo - (np.cumsum(hits) - hits), hits)
    return phrase, place[index.locate(rows) - 1]


_HITS = "doc_id long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, removal ``spans`` of words and the ``items`` found.

    A span [start, stop) covers whole phrases of PHRASE_WORDS words (or whole shorter items) that
    also stand in ``benchmark`` (item_id, text); overlapping spans are merged. ``items`` are the
    ids of the test items with a phrase in the document, sorted as text; items without an id or
    without words match nothing. Null and empty texts have no words and no hits. Repeated rows
    are all kept.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(size // block_chars) + 1
    usable = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    out = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(None).cast("array<struct<start:long,stop:long>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = part.select(F.col("item_id").cast("string"), "text").collect()
        table = documents.sparkSession.sparkContext.broadcast(
            vars(PhraseTable.of([r[0] for r in rows], [r[1] for r in rows]))
        )
        last = block == blocks - 1
        schema = _HITS if last else _HITS.replace("n_words long", "text string")
        out = out.mapInArrow(_searcher(table, last), schema)
    return out


def _searcher(table, last: bool):
    names = ["doc_id", "n_words" if last else "text", "spans", "items"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = PhraseTable(**table.value)
        for batch in columnar.slices(batches):
            hashes, first = word_hashes(batch.column("text"))
            phrase, at = _occurrences(hashes, first, phrases)
            doc = np.searchsorted(first, at, side="right") - 1
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            order = np.lexsort((at, doc))
            for d in np.unique(doc):
                mine = order[np.searchsorted(doc[order], d) : np.searchsorted(doc[order], d, side="right")]
                begin = at[mine] - first[d]
                pairs = zip(begin.tolist(), (begin + phrases.lengths[phrase[mine]]).tolist(), strict=True)
                old = [(s["start"], s["stop"]) for s in spans[d] or []]
                spans[d] = [{"start": a, "stop": b} for a, b in _merged([*old, *pairs])]
                items[d] = sorted(set(items[d] or []).union(*(phrases.items[p] for p in np.unique(phrase[mine]))))
            head = pa.array(np.diff(first)) if last else batch.column("text")
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            found = [pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), head, *found], names)

    return search


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [(a, b) for a, b in out]


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` with ``n_hit`` words inside spans and the verdict ``contaminated``.

    A document is contaminated when test phrases cover at least a twentieth of its words.
    """
    covered = F.aggregate(
        F.coalesce(F.col("spans"), F.array().cast("array<struct<start:long,stop:long>>")),
        F.lit(0).cast("long"),
        lambda n, s: n + s["stop"] - s["start"],
    )
    return (
        benchmark_hits(documents, benchmark)
        .withColumn("n_hit", covered)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
    )
