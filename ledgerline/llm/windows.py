"""Sampled text windows shared by the repeat finders.

A *window* is a fixed number of consecutive symbols (bytes or words) of one
document.  Every window is represented by its anchor, the gram with the
smallest hash inside it, so equal windows always have equal anchors at equal
offsets.  Neighbouring windows mostly share one anchor: such a *run* is stored
as one row, and about two symbols in a window's length begin a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BREAK = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
STRIDE = 1 << 20  # window starts hashed at a time; bounds memory for any text length

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INDEX = _U(0xFFFFFFFF)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, STRIDE + 1024), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class SpanHash:
    """Hash of any span of a symbol array in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power(pow(_BASE, -1, 2**64), len(self.sums))
        return scramble((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        n = len(self.sums) - length
        shift = _power(pow(_BASE, -1, 2**64), max(n, 0))
        return scramble((self.sums[length:] - self.sums[:n]) * shift + _U(length))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row begins; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def slices(batches: Iterator[pa.RecordBatch], size: int = STRIDE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes in column ``text``, or a single row."""
    for batch in batches:
        offsets = utf8(batch.column("text"))[1]
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words begin."""
    inside = ~WORD_BREAK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit value per word, computed a stride of bytes at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + STRIDE, side="right")))
        low = starts[i]
        out[i:j] = SpanHash(byte_values(data[low : ends[j - 1]]))(starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def runs(values: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows that share an anchor, over bytes or word values.

    Yields arrays: ``row`` (row number), ``start`` (first window's start in the
    row), ``windows`` (how many windows), ``anchor`` (its hash) and ``content``
    (hash of all symbols the run covers).
    """
    for low in range(0, len(values) - window + 1, STRIDE):
        part = values[low : low + STRIDE + window - 1]
        spans = SpanHash(byte_values(part) if part.dtype == np.uint8 else part)
        grams = spans.every(gram)
        order = (grams & ~_INDEX) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_min(order, window - gram + 1) & _INDEX).astype(np.int64)
        row = np.searchsorted(offsets, low + np.arange(len(anchor)), side="right") - 1
        start = np.flatnonzero(low + np.arange(len(anchor)) + window <= offsets[row + 1])
        if not len(start):
            continue
        anchor, row = anchor[start], row[start]
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
        last = np.concatenate((first[1:], [len(start)])) - 1
        anchor, row = anchor[first], row[first]
        begin, end = start[first], start[last]
        yield {
            "row": row,
            "start": begin + low - offsets[row],
            "windows": end - begin + 1,
            "anchor": grams[anchor].view(np.int64),
            "content": spans(begin, end + window).view(np.int64),
        }


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals as sorted, disjoint, non-touching intervals."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return start[new], end[np.concatenate((new[1:], [True]))]
