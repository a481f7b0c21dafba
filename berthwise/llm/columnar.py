"""Words, shingles and hashes of whole Arrow batches of text, as NumPy arrays.

Texts stay UTF-8 bytes in one buffer; a batch of documents is cut into words, hashed and
compared without a Python object per word. Text is processed in slices of bounded size, so
memory does not depend on how many rows Spark puts in a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; one document larger than this forms a slice of its own.
SLICE_BYTES = 4 << 20
# Spans longer than this are hashed one by one instead of eight bytes at a time in step.
_LONG_SPAN = 512
# At most so many documents per slice, so that a document number fits in 14 bits.
SLICE_DOCS = 1 << 14

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: True for bytes that belong to a word when words are separated by ASCII white space.
NOT_SPACE = ~_SPACE

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut into batches of about SLICE_BYTES of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))
            stop = min(max(stop, at + 1), at + SLICE_DOCS, batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in a row, where each text begins plus the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first span of each document plus the total) of runs of true bytes.

    A run never crosses from one document into the next.
    """
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    length = ends - starts
    out = mix(length.astype(np.uint64) + _STEP)
    if not len(starts):
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded.data, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    todo = np.flatnonzero((length > 0) & (length <= _LONG_SPAN))
    at = 0
    while len(todo):
        left = length[todo] - at
        part = eight[starts[todo] + at] & keep[np.minimum(left, 8)]
        out[todo] = mix((out[todo] ^ part) + _STEP)
        todo, at = todo[left > 8], at + 8
    for i in np.flatnonzero(length > _LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] ^= np.uint64(int.from_bytes(digest, "little"))
    return out


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right + _STEP)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values; run i starts at value i."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    power, at, out = hashes, 0, None
    size = 1
    while True:
        if width & size:
            out = power if out is None else _join(out[: len(hashes) - at - size + 1], power[at:])
            at += size
        size *= 2
        if size > width:
            return out[: len(hashes) - width + 1]
        half = size // 2
        power = _join(power[:-half], power[half:])


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the windows of ``width`` values that lie inside one document.

    ``first`` is the first value of each document plus the total, as ``spans`` gives it.
    """
    total = int(first[-1])
    inside = np.ones(max(total - width + 1, 0), bool)
    for back in range(1, width):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return np.flatnonzero(inside)


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """True for each of ``total`` values inside a window of ``width`` starting at ``starts``."""
    step = np.zeros(total + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + width, total), -1)
    return np.cumsum(step[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each document; ``first`` as in ``window_starts``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys that occur more than once, keys equal to an earlier one), as flags in order."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many, later
