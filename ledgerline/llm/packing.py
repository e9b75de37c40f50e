"""Pack tokenised documents into training sequences of limited size.

Vector best-fit: a sequence has three capacities, tokens, documents and
attention cost (the sum of squared piece lengths).  Pieces are placed longest
first, each into the open sequence that it fits under every capacity and that
leaves the smallest weighted norm of what remains.  Weights follow how scarce
each capacity is.  A task packs what it reads, a group of ``GROUP_TOKENS``
tokens at a time, so no ids are shuffled; a group wastes less than one sequence.
A corpus in very many small files should be put together first.

Every piece keeps its token ids.  The pieces of a sequence lie together and in
order, so their ids in a row are the sequence.

Null and empty texts are one piece that holds the end token alone.  Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tokens
from ledgerline.llm import windows as W

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_TOKENS = 1 << 23
GROUP_PIECES = 1 << 16
OUT_BYTES = 1 << 24  # about so many bytes of ids are returned at a time
PACKED_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _cutter(tokenizer: str, size: int, end_id: int):
    """A function that cuts the token ids of ``doc_id`` and ``text`` rows into pieces."""
    definition = tokens.definition(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.coder(definition, spaced=False)
        for batch in W.slices(batches):
            ids, places = encode(batch.column("text"), end_id)
            counts = -(-np.diff(places) // size)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = W.ranges(np.zeros_like(counts), counts)
            length = np.minimum(size, np.diff(places)[row] - piece * size)
            for low in range(0, len(row), max(OUT_BYTES // (4 * size), 1)):
                part = slice(low, low + max(OUT_BYTES // (4 * size), 1))
                start = places[row[part]] + piece[part] * size
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row[part])), "piece": pa.array(piece[part].astype(np.int32)),
                    "start": piece[part] * size, "length": length[part],
                    "ids": _binary(ids[start[0] : start[-1] + length[part][-1]], length[part]),
                })

    return cut


def _binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Neighbouring stretches of ids as little-endian unsigned 32-bit numbers."""
    edges = np.concatenate(([0], 4 * np.cumsum(lengths))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])


def best_fit(lengths: np.ndarray, size: int, documents: int, attention: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    need = np.stack([lengths / size, np.full(len(lengths), 1 / documents), lengths.astype(float) ** 2 / attention])
    weight = need.sum(axis=1) / max(need.sum(), 1e-9)
    left = np.ones((3, len(lengths)))  # share of each capacity that every sequence has left
    used = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = np.zeros(0, np.int64)  # sequences that still have room for the shortest piece
    smallest, count = need.min(axis=1, initial=1)[:, None] - 1e-9, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        after = left[:, opened] - need[:, i : i + 1]
        norm = np.where((after > -1e-9).all(axis=0), weight @ after**2, np.inf)
        best = int(norm.argmin()) if len(norm) else -1
        if best < 0 or norm[best] == np.inf:
            opened = np.append(opened, count)
            best, count = len(opened) - 1, count + 1
        at = opened[best]
        sequence[i], offset[i] = at, used[at]
        used[at] += lengths[i]
        left[:, at] -= need[:, i]
        if (left[:, at] < smallest[:, 0]).any():
            opened = np.delete(opened, best)
    return sequence, offset


def _packer(size: int, max_documents: int, max_attention: float):
    """A function that adds ``sequence_id`` and ``offset`` to pieces, and puts them in that order."""

    def placed(held: list[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        sequence, offset = best_fit(lengths, size, max_documents, max_attention)
        order = np.lexsort((offset, sequence))
        cuts = np.flatnonzero(np.diff(4 * np.cumsum(lengths[order]) // OUT_BYTES)) + 1
        for rows in np.split(order, cuts):
            part = table.take(pa.array(rows))
            part = part.append_column("sequence_id", pa.array(sequence[rows] + first)).append_column("offset", pa.array(offset[rows]))
            yield from part.combine_chunks().to_batches()

    def place(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, tokens_held, pieces_held, first = [], 0, 0, TaskContext.get().partitionId() << 40
        for batch in pieces:
            held.append(batch)
            tokens_held += int(batch.column("length").to_numpy().sum())
            pieces_held += len(batch)
            if tokens_held >= GROUP_TOKENS or pieces_held >= GROUP_PIECES:
                yield from placed(held, first)
                first += pieces_held  # there are at most as many sequences as pieces
                held, tokens_held, pieces_held = [], 0, 0
        if pieces_held:
            yield from placed(held, first)

    return place


def pack(
    documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, max_documents: int | None = None,
    max_attention: float | None = None, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID,
) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``size`` tokens, each with its place in a sequence.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers.  Without
    limits on documents or attention cost, those capacities are what ``size``
    tokens could need at most.
    """
    cut = _cutter(tokenizer, size, end_id)
    place = _packer(size, max_documents or size, max_attention or float(size) ** 2)
    chosen = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(lambda batches: place(cut(batches)), PACKED_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
