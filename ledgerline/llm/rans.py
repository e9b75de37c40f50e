"""Static range asymmetric numeral system over blocks of token ids.

All blocks of a segment share one frequency table.  A block is coded by
``LANES`` interleaved coders, symbol i by lane i mod ``LANES``, so one step of
array arithmetic advances all lanes.  A block stores the lanes' states, which
is all a reader needs to start there, and a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
BLOCK = 1 << 20
LARGEST_COUNTED = 1 << 22  # ids below are counted in an array, larger ones by sorting
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_U = np.uint64


class Table:
    """Symbol frequencies scaled to a power of two, every symbol that occurs at least 1."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols.astype("<u4"), frequencies.astype("<u4")
        self.bits = int(frequencies.sum()).bit_length() - 1
        self.starts = np.cumsum(frequencies) - frequencies

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[Table, np.ndarray]:
        """Table for some ids, and each id's place in it."""
        if ids.max(initial=0) < LARGEST_COUNTED:
            counts = np.bincount(ids)
            symbols = np.flatnonzero(counts)
            place, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
        else:
            symbols, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
        total = 1 << max(16, len(symbols).bit_length() + 2)
        scaled = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
        scaled[counts.argmax()] += total - scaled.sum()
        return cls(symbols, scaled), place

    def pack(self) -> bytes:
        steps = np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4")
        return struct.pack("<I", len(steps)) + zlib.compress(steps.tobytes() + self.frequencies.tobytes(), 6)

    @classmethod
    def unpack(cls, data: bytes) -> Table:
        count = struct.unpack_from("<I", data)[0]
        values = np.frombuffer(zlib.decompress(data[4:]), "<u4").astype(np.int64)
        return cls(np.cumsum(values[:count]), values[count:])


def encode(place: np.ndarray, table: Table) -> bytes:
    """Code one block of table places."""
    frequency, start = table.frequencies.astype(np.uint64), table.starts.astype(np.uint64)
    bits = _U(table.bits)
    limit = ((_LOW >> bits) << _WORD) * frequency
    state = np.full(min(LANES, len(place)), _LOW)
    words = []
    for low in range((len(place) - 1) // LANES * LANES, -1, -LANES):
        symbol = place[low : low + LANES]
        x, f = state[: len(symbol)], frequency[symbol]
        full = x >= limit[symbol]
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[: len(symbol)] = (whole << bits) + (x - whole * f) + start[symbol]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode(data: bytes, count: int, table: Table) -> np.ndarray:
    """Ids of one block."""
    frequency, start = table.frequencies.astype(np.uint64), table.starts.astype(np.uint64)
    owner = np.repeat(np.arange(len(frequency)), table.frequencies)
    bits, mask = _U(table.bits), _U((1 << table.bits) - 1)
    lanes = min(LANES, count)
    state = np.frombuffer(data, "<u8", lanes).copy()
    words = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
    out, read = np.empty(count, np.int64), 0
    for low in range(0, count, LANES):
        x = state[: min(LANES, count - low)]
        slot = x & mask
        symbol = owner[slot.astype(np.int64)]
        x = frequency[symbol] * (x >> bits) + slot - start[symbol]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[read : read + len(short)]
        read += len(short)
        state[: len(x)] = x
        out[low : low + len(x)] = symbol
    return table.symbols[out]
