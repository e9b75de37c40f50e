"""Token ids of whole texts, with each piece of text encoded once.

A byte-pair tokenizer treats some neighbouring pieces of a text independently of
each other: it never joins a word to the space and the word behind it, nor to
the punctuation mark behind it.  Texts are cut at such places only.  The ids of
every distinct piece are kept in a table per Python worker and put together.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.windows import ranges, utf8

KEPT_PIECES = 600_000  # table entries per worker; beyond this, only pieces of the latest batch stay
LONGEST_KEPT = 64
JOINED = 100  # pieces encoded in one call

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_ASCII_WORD = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
_ASCII_MARK = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~_ASCII_WORD
_WIDE_SPACE_LEAD = np.isin(_BYTE, [0xC2, 0xE1, 0xE2, 0xE3])  # how white space beyond ASCII begins in UTF-8
_WIDE_SPACES = ["\x85", "\xa0", *map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
_WIDE_CODES = np.array([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in _WIDE_SPACES])

_coders: dict[int, PieceCoder] = {}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts: at their starts, before a space that a word follows, and before a mark behind a word."""
    padded = np.concatenate((data, np.zeros(4, np.uint8)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    space = np.flatnonzero((data == 0x20) & ~edge[1:])
    behind = padded[space + 1]
    word = ~_SPACE[behind]
    wide = np.flatnonzero(_WIDE_SPACE_LEAD[behind])
    at = space[wide] + 1
    code = (padded[at].astype(int) << 16) + (padded[at + 1].astype(int) << 8) + np.where(padded[at] == 0xC2, 0, padded[at + 2])
    word[wide] &= ~np.isin(code, _WIDE_CODES)
    cut = edge[:-1].copy()
    cut[space[word]] = True
    cut[1:] |= _ASCII_MARK[data[1:]] & _ASCII_WORD[data[:-1]]
    return np.flatnonzero(cut)


class PieceCoder:
    """Encode a column of texts.

    ``spaced``: a space belongs to the word behind it and opens its first id (byte-level tokenizers).
    Otherwise white space is dropped, and the last id of a word is marked.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, spaced: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spaced = spaced
        self.word = re.compile(r" \S+" if spaced else r" ?[^\W\d_]+").fullmatch  # pieces with one edge among others
        self.edge = np.array([(name or "").startswith("Ġ") if spaced else (name or "").endswith("</w>") for name in names])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in encoded]

    def _learn(self, pieces: list[str]) -> list[str]:
        """Add pieces to the table; returns those too long to stay, which are added last.

        Words are encoded in a row, as the edges of their ids tell them apart.
        """
        words = [piece for piece in pieces if len(piece) <= LONGEST_KEPT and self.word(piece)]
        joined = set(words)
        alone = sorted((piece for piece in pieces if piece not in joined), key=len)
        groups = [words[low : low + JOINED] for low in range(0, len(words), JOINED)]
        texts = [("" if self.spaced else " ").join(group) for group in groups]
        known, ids, sizes = [], [], []
        for group, own in zip(groups, self._encode(texts), strict=True):
            edges = np.flatnonzero(self.edge[own])
            if len(edges) == len(group):
                known += group
                ids.append(own)
                sizes.append(np.diff(edges, append=len(own)) if self.spaced else np.diff(edges, prepend=-1))
            else:
                alone = group + alone
        single = self._encode(alone)
        self._add(known + alone, ids + single, np.concatenate([*sizes, [len(x) for x in single]]).astype(np.int64))
        return [piece for piece in alone if len(piece) > LONGEST_KEPT]

    def _add(self, pieces: list[str], ids: list[np.ndarray], sizes: np.ndarray) -> None:
        low, count, total = len(self.known), len(self.known) + len(pieces), self.used + int(sizes.sum())
        if total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(total, len(self.ids)), np.uint32)))
        if count > len(self.starts):
            more = np.zeros(max(count, len(self.starts)), np.int64)
            self.starts, self.sizes = np.concatenate((self.starts, more)), np.concatenate((self.sizes, more))
        self.starts[low:count] = self.used + np.cumsum(sizes) - sizes
        self.sizes[low:count] = sizes
        self.ids[self.used : total] = np.concatenate(ids)
        self.used = total
        self.known.update(zip(pieces, range(low, count), strict=True))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Each piece's place in the table, or -1."""
        return np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and where each text's ids begin."""
        data, offsets = utf8(texts)
        starts = piece_starts(data, offsets)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(np.ascontiguousarray(data)))
        pieces = pieces.dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes ten times as long
        place = self._places(words)
        new = np.flatnonzero(place < 0)
        added = [words[i] for i in new.tolist()]
        long = self._learn(added) if added else []
        place[new] = self._places(added)
        place = place[pieces.indices.to_numpy()] if len(words) else place
        sizes = self.sizes[place]
        ids = self.ids[ranges(self.starts[place], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]
        while long:
            self.used = int(self.starts[self.known.pop(long.pop())])
        if len(self.known) > KEPT_PIECES:
            latest = [word for word in words if word in self.known]
            at = np.array([self.known[word] for word in latest], np.int64)
            held, sizes = self.ids[ranges(self.starts[at], self.sizes[at])], self.sizes[at]
            self._forget()
            self._add(latest, [held], sizes)
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


def coder(definition: str, spaced: bool) -> PieceCoder:
    """The worker's coder for a tokenizer definition, kept between batches and tasks."""
    key = hash((definition, spaced))
    if key not in _coders:
        _coders[key] = PieceCoder(definition, spaced)
    return _coders[key]


def definition(path: str) -> str:
    """A tokenizer file's content; the driver reads it and tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
