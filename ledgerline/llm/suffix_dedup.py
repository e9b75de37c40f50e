"""Remove every long byte string that occurs more than once in a corpus.

The repeats are the left-diverse intervals of an enhanced suffix array.  Only
suffixes that share ``window`` bytes can form such an interval, so the array is
built in buckets: a run of windows goes to the bucket of its anchor (see
``windows``), and equal windows always meet there.  Runs whose whole text
recurs are settled by hash.  The others, at the edges of repeats, bring their
text; each bucket sorts their suffixes, takes the common prefixes of
neighbours, and scans them with a stack for intervals of at least ``window``
bytes whose occurrences differ in the byte to their left.  A repeat longer
than one run comes as a chain of overlapping repeats, which join into one
span per document.

An anchor with more than ``crowd`` runs is too much for one bucket.  Its
windows are dealt out by their own hash instead and counted; the removed bytes
are the same.

Null and empty texts keep nothing and lose nothing.  Repeated rows are repeats
of each other.  Strings never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm import windows as W
from ledgerline.sources.storage import cut_lineage

WINDOW = 200
GRAM = 64
CROWD = 20_000
SPAN_SCHEMA = "doc long, key int, start long, end long"
REPEAT_SCHEMA = f"{SPAN_SCHEMA}, repeat long, parent long"


def repeated_spans(texts: DataFrame, window: int = WINDOW, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """(doc, key, start, end): byte spans whose every window occurs elsewhere too."""
    same, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    runs = (
        repeats.run_rows(texts, "byte", gram, window)
        .repartition("anchor")
        .withColumn("copies", F.count(F.lit(1)).over(same))
        .withColumn("first", F.min("doc").over(same).eqNullSafe(F.col("doc")) | F.col("doc").isNull())
        .withColumn("mixed", F.min("content").over(near) != F.max("content").over(near))
        .withColumn("crowded", F.count(F.lit(1)).over(near) > crowd)
        .where("copies > 1 or mixed")
        .select(
            "doc", "key", "start", (F.col("start") + F.col("windows")).alias("end"),
            (F.col("copies") > 1).alias("copied"), (F.col("mixed") & F.col("first")).alias("edge"), "crowded",
        )
    )
    runs = cut_lineage(runs)
    settled = runs.where("copied").select("doc", "key", "start", (F.col("end") + window - 1).alias("end"))
    edges = repeats.join_spans(texts, runs.where("edge and not crowded"), "inner")
    found = maximal_repeats(edge_texts(edges, window, gram), window)
    single = repeats.single_windows(repeats.join_spans(texts, runs.where("edge and crowded"), "inner"), "byte", window)
    often = single.groupBy("content").count().where("count > 1")
    dealt = single.join(often, "content").select("doc", "key", "start", (F.col("start") + window).alias("end"))
    return settled.unionByName(found.select("doc", "key", "start", "end")).unionByName(dealt)


def edge_texts(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """The bytes of every run inside the given spans, with the run's anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, offsets = W.utf8(batch.column("text"))
            spans = repeats.span_arrays(batch.column("spans"))
            out: dict[str, list] = {"row": [], "start": [], "anchor": [], "bytes": []}
            for row in range(len(batch)):
                own = data[offsets[row] : offsets[row + 1]]
                for low, high in zip(*spans(row), strict=True):
                    part = own[low : high + window - 1]
                    for run in W.runs(W.byte_values(part), np.array([0, len(part)]), gram, window):
                        out["row"] += [row] * len(run["start"])
                        out["start"] += (run["start"] + low).tolist()
                        out["anchor"] += run["anchor"].tolist()
                        ends = run["start"] + run["windows"] + window - 1
                        out["bytes"] += [part[a:b].tobytes() for a, b in zip(run["start"], ends, strict=True)]
            rows = pa.array(out.pop("row"), pa.int64())
            taken = {name: batch.column(name).take(rows) for name in ("doc", "key")}
            yield pa.RecordBatch.from_arrays(
                [*taken.values(), pa.array(out["start"], pa.int64()), pa.array(out["anchor"], pa.int64()),
                 pa.array(out["bytes"], pa.binary())],
                names=["doc", "key", "start", "anchor", "bytes"],
            )

    return texts.mapInArrow(cut, "doc long, key int, start long, anchor long, bytes binary")


def maximal_repeats(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Maximal repeat groups of text pieces that meet by anchor.

    One row per occurrence, under the longest repeat that starts there.
    ``repeat`` identifies the repeated string and ``parent`` the shorter one
    around it in the interval tree, so all occurrences of a repeat are its own
    rows and those of its descendants.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by anchor: the last anchor may go on in the next batch
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors == anchors[-1], True))
            if kept and (cut or kept[-1].column("anchor")[-1].as_py() != anchors[0]):
                whole = pa.Table.from_batches([*kept, batch.slice(0, cut)])
                yield from bucket_repeats(whole, window)
                kept = []
            elif cut:
                yield from bucket_repeats(pa.Table.from_batches([batch.slice(0, cut)]), window)
            kept.append(batch.slice(cut))
        if kept:
            yield from bucket_repeats(pa.Table.from_batches(kept), window)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scan, REPEAT_SCHEMA)


def bucket_repeats(pieces: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Enhanced suffix array of some pieces, scanned for left-diverse intervals."""
    blobs = pieces.column("bytes").to_pylist()
    text = b"".join(blobs)
    data = np.frombuffer(text, np.uint8)
    ends = np.cumsum([len(b) for b in blobs])
    begins = np.concatenate(([0], ends[:-1]))
    piece = np.repeat(np.arange(len(blobs)), ends - begins)
    spans = W.SpanHash(W.byte_values(data))

    # Suffixes with company over the first `window` bytes, where the byte before them differs.
    at = np.flatnonzero(np.arange(len(data)) + window <= ends[piece])
    _, group, count = np.unique(spans(at, at + window), return_inverse=True, return_counts=True)
    at, group = at[count[group] > 1], group[count[group] > 1]
    left = np.where(at == begins[piece[at]], -1, data[at - 1].astype(np.int64))
    low, high = np.full(len(count), 256), np.full(len(count), -1)
    np.minimum.at(low, group, left)
    np.maximum.at(high, group, left)
    at = at[((low < high) | (low < 0))[group]]
    if not len(at):
        return

    stop = ends[piece[at]]
    suffixes = [text[a:b] for a, b in zip(at.tolist(), stop.tolist(), strict=True)]
    order = np.array(sorted(range(len(at)), key=suffixes.__getitem__))
    at, stop = at[order], stop[order]
    common = common_prefixes(spans, at, stop)
    left = np.where(at == begins[piece[at]], -1, data[at - 1].astype(np.int64))
    length, parent = deepest_intervals(common.tolist(), left.tolist(), window)
    found = np.flatnonzero(length)
    at, length, parent = at[found], length[found], parent[found]
    rows = pa.array(piece[at])
    start = pieces.column("start").to_numpy()[piece[at]] + at - begins[piece[at]]
    yield pa.RecordBatch.from_pydict({
        "doc": pieces.column("doc").combine_chunks().take(rows), "key": pieces.column("key").combine_chunks().take(rows),
        "start": pa.array(start), "end": pa.array(start + length),
        "repeat": pa.array(spans(at, at + length).view(np.int64)),
        "parent": pa.array(spans(at, at + parent).view(np.int64), mask=parent == 0),
    })


def common_prefixes(spans: W.SpanHash, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Length of the prefix that each sorted suffix shares with the one before it (first: 0)."""
    one, two = at[:-1], at[1:]
    low, high = np.zeros(len(one), np.int64), np.minimum(stop[:-1] - one, stop[1:] - two)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = spans(one, one + middle) == spans(two, two + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return np.concatenate(([0], low))


def deepest_intervals(common: list[int], left: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per suffix, the lengths of the deepest left-diverse interval over it and of the next one above.

    ``left`` is the byte before each suffix, -1 where it is unknown and so
    counts as different from any other.
    """
    n = len(common)
    length, parent = np.zeros(n, np.int64), np.zeros(n, np.int64)
    stack: list[tuple[int, int, int]] = []  # common prefix, first suffix, byte on the left (-1: diverse)
    for i in range(1, n + 1):
        depth = common[i] if i < n else 0
        first, byte = i - 1, left[i - 1]
        while stack and stack[-1][0] > depth:
            own, first, before = stack.pop()
            byte = before if before == byte else -1
            if own >= window and byte < 0:
                inner = length[first:i]
                above = parent[first:i]
                above[(inner > 0) & (above == 0)] = own
                inner[inner == 0] = own
        if stack and stack[-1][0] == depth:
            _, first, before = stack.pop()
            byte = before if before == byte else -1
        if depth:
            stack.append((depth, first, byte))
    return length, parent


def remove_repeats(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, crowd: int = CROWD
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row.

    ``kept`` is binary: a removed string may begin or end inside a character.
    """
    texts = repeats.keyed(documents, doc_id, text)
    marked = repeats.join_spans(texts, repeated_spans(texts, window, crowd=crowd), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, offsets = W.utf8(batch.column("text"))
            data = data.tobytes()
            spans = repeats.span_arrays(batch.column("spans"))
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                start, end = spans(row)
                edges = [low, *(np.column_stack((start, end)).ravel() + low).tolist(), high]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out["n_bytes"].append(high - low)
                out["n_removed"].append(high - low - len(kept))
                out["n_spans"].append(len(start))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["kept"].append(kept)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc"), **out})

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return marked.select("doc", "text", "spans").mapInArrow(cut, schema)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings that occur anywhere else are removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(documents).drop("kept")
