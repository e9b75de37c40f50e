"""Spark steps shared by the two repeat finders: rows of runs, and spans back to their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import windows as W

RUN_SCHEMA = "doc long, key int, start long, windows int, anchor long, content long"


def keyed(documents: DataFrame, doc_id: str, text: str, carried: bool = False) -> DataFrame:
    """(doc, key, text): the key, a hash of the text, keeps different texts under one id apart."""
    more = ["carried"] if carried and "carried" in documents.columns else []
    chosen = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"), *more)
    return chosen.withColumn("key", F.hash("text"))


def symbols(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes, or one hash per word, of all rows, and where each row begins."""
    data, offsets = W.utf8(texts)
    if unit == "byte":
        return data, offsets
    starts, ends, rows = W.word_spans(data, offsets)
    return W.word_values(data, starts, ends), rows


def run_rows(texts: DataFrame, unit: str, gram: int, window: int) -> DataFrame:
    """One row per run of windows that share an anchor (see ``windows``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            values, offsets = symbols(batch.column("text"), unit)
            for run in W.runs(values, offsets, gram, window):
                rows = pa.array(run.pop("row"))
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc").take(rows), "key": batch.column("key").take(rows),
                    "start": pa.array(run["start"]), "windows": pa.array(run["windows"].astype(np.int32)),
                    "anchor": pa.array(run["anchor"]), "content": pa.array(run["content"]),
                })

    return texts.select("doc", "key", "text").mapInArrow(find, RUN_SCHEMA)


def packed_spans(spans: DataFrame) -> DataFrame:
    """(doc, key, start, end) rows to one row per document with its spans, bounded by its text."""
    packed = F.collect_list(F.struct("start", "end"))
    return spans.groupBy("doc", "key").agg(packed.alias("spans"))


def join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with their spans; ids may be null."""
    right = packed_spans(spans).withColumnsRenamed({"doc": "_doc", "key": "_key"})
    on = (F.col("key") == F.col("_key")) & F.col("doc").eqNullSafe(F.col("_doc"))
    return texts.join(right, on, how).drop("_doc", "_key")


def span_arrays(column: pa.Array) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """Reader of a batch's spans: row number to merged start and end arrays."""
    offsets = column.offsets.to_numpy()
    start, end = (column.values.field(i).to_numpy() for i in (0, 1))
    present = column.is_valid().to_numpy(zero_copy_only=False)

    def of(row: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = (offsets[row], offsets[row + 1]) if present[row] else (0, 0)
        return W.merged(start[a:b], end[a:b])

    return of


def single_windows(texts: DataFrame, unit: str, window: int) -> DataFrame:
    """Hash of every window that starts inside the given spans."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            values, offsets = symbols(batch.column("text"), unit)
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            start, end = (field.to_numpy() + offsets[row] for field in spans.flatten().flatten())
            change = np.zeros(len(values) + 1, dtype=np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            inside = np.cumsum(change[:-1]) > 0
            for low in range(0, len(values), W.STRIDE):
                at = np.flatnonzero(inside[low : low + W.STRIDE])
                part = values[low : low + W.STRIDE + window - 1]
                content = W.SpanHash(W.byte_values(part) if unit == "byte" else part)(at, at + window)
                row = np.searchsorted(offsets, at + low, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc").take(pa.array(row)), "key": batch.column("key").take(pa.array(row)),
                    "start": pa.array(at + low - offsets[row]), "content": pa.array(content.view(np.int64)),
                })

    return texts.mapInArrow(hashed, "doc long, key int, start long, content long")
