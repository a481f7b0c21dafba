"""Fill-in-the-middle training texts: move a random middle part of a document to its end.

A document is cut into prefix, middle and suffix. Its training text holds the suffix before the
middle, so a model learns to fill a gap from both sides. Texts travel as pieces of bounded length,
keyed by document and position in the training text: a secondary sort puts them in writing order,
so that no step after the cut holds a whole text. The same way back, sorted by position in the
original, restores every document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What introduces the prefix, the suffix and the middle in a training text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, so many stay as they are; of a hundred others, so many have the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Code points in a piece, without its marker.
PIECE_CHARS = 1 << 15
#: Bytes of text that are sorted in one task.
PARTITION_BYTES = 32 << 20

LAYOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"

# A row's own key: a hash of its content, which also decides its partition, and the place where it
# was read, which tells equal rows apart.
Row = tuple[int, int, int]
Piece = tuple[tuple[Row, int, int], tuple]

_ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3


def lay_out(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The columns of ``LAYOUT`` and ``text``: where each document is cut, and its form.

    The cut depends on ``seed`` and ``doc_id`` alone. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``; an empty text and one that holds a marker are
    always plain. Lengths are in code points, and null for plain documents. A null text is empty;
    a null ``doc_id`` is drawn for as an empty one. Every row is kept, repeated ones too.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col("text"), F.lit(""))
    draws = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draws[i] % (F.col("n") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col("text"), F.lit(marker))
    plain = (F.col("n") == 0) | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT)
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    return (
        documents.select(F.col("doc_id").cast("long"), text.alias("text"), digest.alias("_digest"))
        .withColumn("n", F.length("text").cast("long"))
        .withColumn("form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm"))
        .withColumn("prefix_chars", F.when(F.col("form") != "plain", F.least(*cuts)))
        .withColumn("middle_chars", F.when(F.col("form") != "plain", F.greatest(*cuts) - F.least(*cuts)))
        .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "text")
    )


def _partition(key: tuple[Row, int, int]) -> int:
    return key[0][0]


def _cut(part: int, rows: Iterable[tuple]) -> Iterator[Piece]:
    """Pieces of each document, keyed by segment and piece number in the training text."""
    for number, (content, text, *layout) in enumerate(rows):
        _, _, form, prefix, middle = layout
        if form == "plain":
            segments = [("", text)]
        else:
            head, gap, tail = text[:prefix], text[prefix : prefix + middle], text[prefix + middle :]
            segments = [(PREFIX, head), (SUFFIX, tail), (MIDDLE, gap)]
            if form == "spm":
                segments[:2] = reversed(segments[:2])
        row = (content, part, number)
        for at, (marker, segment) in enumerate(segments):
            for k, start in enumerate(range(0, max(len(segment), 1), PIECE_CHARS)):
                piece = segment[start : start + PIECE_CHARS]
                # The layout travels once, with the first piece.
                yield (row, at, k), (piece if k else marker + piece, tuple(layout) if at == k == 0 else None)


def training_pieces(documents: DataFrame, seed: int = 1, partitions: int | None = None) -> RDD:
    """All training texts as pieces in writing order, each document's pieces one after the other.

    A piece is ``((row, segment, number), (text, layout))``. ``layout`` holds the values of
    ``LAYOUT`` in the first piece of a document and is None in the others. Unless told otherwise,
    there are as many partitions as keep the texts of one within ``PARTITION_BYTES``.
    """
    if partitions is None:
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        partitions = size // PARTITION_BYTES + 1
    laid_out = lay_out(documents, seed)
    content = F.xxhash64("doc_id", "text").alias("content")
    rows = laid_out.select(content, "text", *(c for c in laid_out.columns if c != "text")).rdd
    pieces = rows.mapPartitionsWithIndex(_cut)
    return pieces.repartitionAndSortWithinPartitions(partitions, _partition)


def _digest_and_return(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Digest each training text as it streams by, and key its pieces by original position.

    Only the written text and its form are used: segments are told apart by their markers.
    """
    row = layout = digest = order = None
    for (now, at, k), (text, facts) in pieces:
        if facts is not None:
            if digest:
                yield (row, _END, 0), (*layout, digest.hexdigest())
            row, layout, digest = now, facts, hashlib.sha256()
        digest.update(text.encode())
        if layout[2] == "plain":
            order = 0
        elif k == 0:
            order = _ORIGINAL_ORDER[text[: len(PREFIX)]]
            text = text[len(PREFIX) :]
        yield (row, order, k), (text,)
    if digest:
        yield (row, _END, 0), (*layout, digest.hexdigest())


def _digest_restored(pieces: Iterable[Piece]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for (_, order, _), value in pieces:
        if order < _END:
            digest.update(value[0].encode())
        else:
            yield (*value, digest.hexdigest())
            digest = hashlib.sha256()


def round_trip_digests(pieces: RDD) -> DataFrame:
    """``LAYOUT`` with ``output_sha256`` of each training text and ``restored_sha256`` of its way back.

    ``pieces`` come from ``training_pieces``. They are sorted again inside their partitions, by
    position in the original text; nothing is shuffled a second time.
    """
    returned = pieces.mapPartitions(_digest_and_return, preservesPartitioning=True)
    restored = returned.repartitionAndSortWithinPartitions(pieces.getNumPartitions(), _partition)
    schema = f"{LAYOUT}, output_sha256 string, restored_sha256 string"
    return SparkSession.active().createDataFrame(restored.mapPartitions(_digest_restored), schema, verifySchema=False)


def _join(pieces: Iterable[Piece]) -> Iterator[tuple]:
    layout, texts = None, []
    for _, (text, facts) in pieces:
        if facts is not None:
            if layout:
                yield (*layout, "".join(texts))
            layout, texts = facts, []
        texts.append(text)
    if layout:
        yield (*layout, "".join(texts))


def training_texts(pieces: RDD) -> DataFrame:
    """``LAYOUT`` and the whole training ``text`` of every document."""
    return SparkSession.active().createDataFrame(pieces.mapPartitions(_join), f"{LAYOUT}, text string", verifySchema=False)
