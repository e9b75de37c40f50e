"""Token ids of a corpus as compressed binary files, in ascending document order.

File layout: segments of blocks coded by ``rans``, then an index, then the
index's length and a mark.  The index names every segment's frequency table,
every block's place, size and checksum, and every document's id and token
count.  Any block can be decoded alone, so readers may share out one file.

Rows without an id come first.  Null and empty texts hold the end id alone.
Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import files, rans, tokens
from ledgerline.llm import windows as W
from ledgerline.sources.storage import default_output_dir

END_ID = 2
SEGMENT = 4 * rans.BLOCK  # ids that share a frequency table
MARK = b"TOKRANS1"


class TokenFileWriter:
    """Write documents' ids to one file; holds one segment in memory."""

    def __init__(self, stream) -> None:
        self.stream, self.place = stream, 0
        self.docs: list[int | None] = []
        self.counts: list[int] = []
        self.tables: list[tuple[int, int]] = []
        self.blocks: list[tuple[int, int, int, int, int]] = []
        self.waiting: list[bytes] = []
        self.held = 0

    def _put(self, data: bytes) -> tuple[int, int]:
        at, self.place = self.place, self.place + len(data)
        self.stream.write(data)
        return at, len(data)

    def add(self, doc: int | None, ids: bytes) -> None:
        self.docs.append(doc)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= SEGMENT:
            self.flush()

    def flush(self) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        self.waiting, self.held = [], 0
        for low in range(0, len(ids), SEGMENT):
            part = ids[low : low + SEGMENT]
            table, place = rans.Table.of(part)
            self.tables.append(self._put(table.pack()))
            for at in range(0, len(part), rans.BLOCK):
                block = part[at : at + rans.BLOCK]
                where = self._put(rans.encode(place[at : at + rans.BLOCK], table))
                self.blocks.append((len(self.tables) - 1, *where, len(block), zlib.crc32(block.tobytes())))

    def close(self) -> None:
        self.flush()
        missing = np.array([d is None for d in self.docs], dtype=bool)
        parts = [
            np.array([d or 0 for d in self.docs], "<i8"), np.packbits(missing), np.array(self.counts, "<u4"),
            np.array(self.tables, "<i8"), np.array(self.blocks, "<i8"),
        ]
        sizes = struct.pack("<3q", len(self.docs), len(self.tables), len(self.blocks))
        _, size = self._put(zlib.compress(sizes + b"".join(p.tobytes() for p in parts), 6))
        self._put(struct.pack("<q", size) + MARK)
        self.stream.close()


class TokenFile:
    """Index of one file, and its blocks by number."""

    def __init__(self, file) -> None:
        self.file = file
        end = file.size()
        size, mark = struct.unpack("<q8s", self._read(end - 16, 16))
        if mark != MARK:
            raise ValueError("not a token file, or cut short")
        data = zlib.decompress(self._read(end - 16 - size, size))
        docs, tables, blocks = struct.unpack_from("<3q", data)
        at = 24
        self.docs = np.frombuffer(data, "<i8", docs, at)
        self.missing = np.unpackbits(np.frombuffer(data, np.uint8, -(-docs // 8), at + 8 * docs), count=docs) > 0
        at += 8 * docs + -(-docs // 8)
        self.counts = np.frombuffer(data, "<u4", docs, at).astype(np.int64)
        self.tables = np.frombuffer(data, "<i8", 2 * tables, at + 4 * docs).reshape(-1, 2)
        self.blocks = np.frombuffer(data, "<i8", 5 * blocks, at + 4 * docs + 16 * tables).reshape(-1, 5)
        self._table: tuple[int, rans.Table | None] = (-1, None)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def block(self, number: int) -> np.ndarray:
        segment, at, size, count, checksum = self.blocks[number].tolist()
        if self._table[0] != segment:
            self._table = (segment, rans.Table.unpack(self._read(*self.tables[segment].tolist())))
        ids = rans.decode(self._read(at, size), count, self._table[1])
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError(f"block {number} does not match its checksum")
        return ids

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """Each document's id and token ids, holding one document and one block at most."""
        number, data = 0, b""
        for doc, missing, count in zip(self.docs.tolist(), self.missing.tolist(), self.counts.tolist(), strict=True):
            parts, need = [], 4 * count
            while need > len(data):
                parts.append(data)
                need -= len(data)
                data, number = self.block(number).tobytes(), number + 1
            parts.append(data[:need])
            data = data[need:]
            yield None if missing else doc, b"".join(parts)


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write one file per range of document ids; returns (part, path, n_tokens) of each."""
    definition = tokens.definition(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = tokens.coder(definition, spaced=True)
        writer = None
        for batch in W.slices(batches):
            if writer is None:
                path, stream = files.new_file(folder, ".tok")
                writer = TokenFileWriter(stream)
            ids, places = encode(batch.column("text"), end_id)
            places = places.tolist()
            for doc, low, high in zip(batch.column("doc_id").to_pylist(), places, places[1:], strict=False):
                writer.add(doc, ids[low:high].tobytes())
        if writer is not None:
            writer.close()
            report = {"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [sum(writer.counts)]}
            yield pa.RecordBatch.from_pydict(report)

    chosen = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return files.committed(ordered.mapInArrow(write, "part long, path string, n_tokens long"))


def read_token_files(written: DataFrame) -> DataFrame:
    """Decode files to (doc_id, start, ids): ``start`` counts the ids of all documents before."""
    ordered = written.orderBy("part").collect()  # one row per file
    before = np.concatenate(([0], np.cumsum([row.n_tokens for row in ordered]))).tolist()
    places = [(row.path, start) for row, start in zip(ordered, before, strict=False)]
    spark = written.sparkSession
    located = files.one_per_task(spark.createDataFrame(places, "path string, start long"), len(places))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows, held = row["start"], [], 0
                with files.open_file(row["path"]) as file:
                    for doc, ids in TokenFile(file).documents():
                        rows.append((doc, start, ids))
                        start, held = start + len(ids) // 4, held + len(ids)
                        if held > 4 * W.STRIDE:
                            yield _id_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _id_batch(rows)

    return located.mapInArrow(read, "doc_id long, start long, ids binary")


def _id_batch(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], [*kinds])


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report each document as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    read = read_token_files(write_token_files(documents, tokenizer, default_output_dir(spark, "tokens")))
    return read.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
