"""Join near-duplicate documents: groups linked by word shingles of Jaccard similarity 0.8 or more.

Adaptive multi-match prefixes.  All shingles have one global order, frequent
ones last.  Two similar documents must share many of their first shingles, and
the longer the prefixes, the more.  A document's prefix is lengthened by the
number of shingles in it that many documents have, its estimated candidate
cost, and every pair must share the correspondingly larger number before it is
verified on the full sets.  A pair is found by the first shingle that it has in
common: what follows it in either document must be long enough for the overlap,
so a passage that many documents share makes no candidates of them.

Pairs are verified in blocks of documents that resemble one earlier document,
so a text is sent once per block, not once per pair.

Large groups are not compared pair by pair.  First each document is verified
against the one earlier document that it shares most with; verified links make
groups.  Then only pairs from different groups are joined.  No pair is left
out: documents of one group are linked already.

Documents of fewer than five words are one shingle.  Null and empty texts have
none and are linked with nothing.  Repeated rows share an id and so a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import windows as W
from ledgerline.operators.joins import marked
from ledgerline.sources.storage import cut_lineage, remove_made

SHINGLE_WORDS = 5
PERCENT = 80
MARGIN = 20  # prefixes are longer by one in so many shingles, so that chance passages do not make candidates
BLOCK = 1024  # documents on either side of a block of pairs
FEW_PAIRS = 1 << 19  # so many pairs, some 60 MB, are sent to every task, and texts then move once instead of twice
CELLS = 1 << 19  # counters of the frequency sketch; a fixed 2 MB however large the corpus
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle of a batch, sorted by row and hash, without repeats."""
    data, offsets = W.utf8(texts)
    data = _LOWER[data]
    starts, ends, rows = W.word_spans(data, offsets)
    spans = W.SpanHash(W.word_values(data, starts, ends))
    counts = np.diff(rows)
    long = np.repeat(counts >= SHINGLE_WORDS, counts)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(starts))
    at = at[long & (at + SHINGLE_WORDS <= rows[row + 1])]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    hashes = np.concatenate((spans(at, at + SHINGLE_WORDS), spans(rows[short], rows[short + 1])))
    row = np.concatenate((row[at], short))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20) & np.uint64(CELLS - 1)).astype(np.int64)


def set_sizes(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc, n) of every row, and a sketch of how many documents have a shingle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(CELLS, np.int64)
        for batch in W.slices(batches):
            hashes, row = shingles(batch.column("text"))
            sketch += np.bincount(_cell(hashes), minlength=CELLS)
            n = np.bincount(row, minlength=len(batch))
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "n": pa.array(n), "part": pa.nulls(len(n), pa.int32()),
                "counts": pa.nulls(len(n), pa.list_(pa.int64())),
            })
        parts = sketch.reshape(32, -1).tolist()
        yield pa.RecordBatch.from_pydict({
            "doc": pa.nulls(32, pa.int64()), "n": pa.nulls(32, pa.int64()), "part": pa.array(range(32), pa.int32()),
            "counts": pa.array(parts, pa.list_(pa.int64())),
        })

    def add(table: pa.Table) -> pa.Table:
        total = sum(chunk.flatten().to_numpy().reshape(-1, CELLS // 32).sum(axis=0) for chunk in table["counts"].chunks)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})

    counted = cut_lineage(texts.mapInArrow(count, "doc long, n long, part int, counts array<long>"))
    parts = (
        counted.where("part is not null").select("part", "counts").groupBy("part")
        .applyInArrow(add, "part int, counts array<long>").orderBy("part").toArrow()
    )
    sketch = parts["counts"].combine_chunks().flatten().to_numpy() if len(parts) else np.zeros(CELLS, np.int64)
    return counted.where("part is null").select("doc", "n"), sketch


def shingle_levels(sketch: np.ndarray) -> np.ndarray:
    """Per cell of the sketch 0, or for frequent shingles the logarithm of their count."""
    usual = float(sketch.mean())
    frequent = usual + 8 * math.sqrt(usual) + 8
    return np.where(sketch > frequent, np.log2(np.maximum(sketch, 1)).astype(np.int64), 0).astype(np.uint8)


def ordered_shingles(texts: pa.Array, level: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Shingles by row in the global order: hashes, rows, places; and every row's set size and prefix length."""
    hashes, row = shingles(texts)
    rank = level[_cell(hashes)]
    order = np.lexsort((hashes, rank, row))
    hashes, rank, row = hashes[order], rank[order], row[order]
    n = np.bincount(row, minlength=len(texts))
    place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
    p = n - -(-n * percent // 100) + 1 + -(-n // MARGIN)
    costly = np.bincount(row[(place < p[row]) & (rank > 0)], minlength=len(texts))
    return hashes, row, place, n, np.minimum(n, p + costly)


def prefixes(texts: DataFrame, level: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(token, doc, n, place): every document's prefix in the global order; n is its set's size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            hashes, row, place, n, p = ordered_shingles(batch.column("text"), level, percent)
            keep = np.flatnonzero(place < p[row])
            rows = row[keep]
            yield pa.RecordBatch.from_pydict({
                "token": pa.array(hashes[keep].view(np.int64)), "doc": batch.column("doc").take(pa.array(rows)),
                "n": pa.array(n[rows].astype(np.int32)), "place": pa.array(place[keep].astype(np.int32)),
            })

    return texts.mapInArrow(cut, "token long, doc long, n int, place int")


def _may_overlap(percent: int) -> Column:
    """Whether sets a and b can be similar if the token of this row is the first that they share."""
    n, m = F.col("an"), F.col("bn")
    overlap = F.ceil(F.lit(percent) * (n + m) / (100 + percent) - 1e-6)
    return F.least(n - F.col("aplace"), m - F.col("bplace")) >= overlap


def similar_pairs(pairs: DataFrame, texts: DataFrame, level: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """Of stored (a, b, family) pairs with a < b, those whose prefixes share enough and whose full shingle sets are similar.

    The pairs of a family are a block.  A large family is a grid of blocks, each a share of its a against a share of its b.
    """
    texts = marked(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc")), "doc").where("marked")
    shares = lambda c: F.ceil(F.approx_count_distinct(c) / BLOCK).alias(f"{c}_shares")
    large = pairs.groupBy("family").agg(shares("a"), shares("b")).where("a_shares > 1 or b_shares > 1")
    share = lambda c: F.pmod(F.xxhash64(c), F.coalesce(f"{c}_shares", F.lit(1)))
    dealt = pairs.join(large, "family", "left").select(F.xxhash64("family", share("a"), share("b")).alias("block"), "a", "b")
    # A document is one row of a block, whether others are compared with it, or it with others, or both.
    asked = F.struct(F.col("a").alias("doc"), F.lit(None).cast("long").alias("partner"))
    looked_up = F.struct(F.col("b").alias("doc"), F.col("a").alias("partner"))
    rows = (
        dealt.select("block", F.inline(F.array(asked, looked_up))).groupBy("block", "doc")
        .agg(F.max(F.col("partner").isNull()).alias("asked"), F.collect_set("partner").alias("partners"))
    )
    if pairs.limit(FEW_PAIRS + 1).count() <= FEW_PAIRS:
        rows = F.broadcast(rows)
    return (
        rows.join(texts.select("doc", "text"), "doc").repartition("block").sortWithinPartitions("block", "doc")
        .select("block", "doc", "asked", "partners", "text").mapInArrow(_verifier(level, percent), "a long, b long")
    )


class Sets:
    """Shingle sets of a block's documents in the global order, with their prefix lengths."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.whole: tuple[np.ndarray, ...] | None = None

    def add(self, *part: np.ndarray) -> None:
        self.parts.append(part)

    def similar(self, partners: np.ndarray, own: np.ndarray, prefix: int, percent: int) -> np.ndarray:
        """The ids of those partners whose sets are similar to ``own``."""
        if self.parts:
            known = [self.whole] if self.whole else []
            self.whole, self.parts = tuple(map(np.concatenate, zip(*known, *self.parts, strict=True))), []
        if self.whole is None:
            return partners[:0]
        docs, n, p, hashes = self.whole
        low = np.searchsorted(docs, partners)
        which = W.ranges(low, np.searchsorted(docs, partners, side="right") - low)
        start = (np.cumsum(n) - n)[which]
        overlap = -(-percent * (n[which] + len(own)) // (100 + percent))
        enough = overlap - np.maximum(n[which] - p[which], len(own) - prefix)
        likely = np.flatnonzero(_shared(np.sort(own[:prefix]), hashes, start, p[which]) >= enough)
        similar = _shared(np.sort(own), hashes, start[likely], n[which[likely]]) >= overlap[likely]
        return docs[which[likely[similar]]]


def _shared(own: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each of several stretches of ``hashes`` has in common with ``own``, which is sorted."""
    out, ends, low = np.zeros(len(sizes), np.int64), np.cumsum(sizes), 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + W.STRIDE)))
        values = hashes[W.ranges(starts[low:high], sizes[low:high])]
        hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        out[low:high] = np.bincount(np.repeat(np.arange(high - low), sizes[low:high])[hit], minlength=high - low)
        low = high
    return out


def _verifier(level: np.ndarray, percent: int):
    """A function that compares each block's documents with earlier ones; they come by id, and partners have smaller ids."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sets = None, Sets()
        for batch in W.slices(batches):
            hashes, _, _, n, p = ordered_shingles(batch.column("text"), level, percent)
            starts = np.cumsum(n) - n
            blocks, docs, asked = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("block", "doc", "asked"))
            partners = batch.column("partners")
            compared = (n > 0) & (np.diff(partners.offsets.to_numpy()) > 0)
            edges = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
            a, b = [], []
            for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(docs)], strict=True):
                if blocks[low] != at:
                    at, sets = blocks[low], Sets()
                own = low + np.flatnonzero(asked[low:high])
                if len(own):
                    sets.add(docs[own], n[own], p[own], hashes[W.ranges(starts[own], n[own])])
                for i in (low + np.flatnonzero(compared[low:high])).tolist():
                    found = sets.similar(partners[i].values.to_numpy(), hashes[starts[i] : starts[i] + n[i]], int(p[i]), percent)
                    a.append(found)
                    b.append(np.full(len(found), docs[i]))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return verify


def components(links: DataFrame, made: list[str]) -> DataFrame:
    """(doc, component): the smallest id that links lead to, for every linked document.

    Tables that the result does not need are added to ``made``.
    """
    ways = F.array(*(F.struct(F.col(x).alias("doc"), F.col(y).alias("other")) for x, y in ("ab", "ba")))
    both = cut_lineage(links.where("a != b").select(F.inline(ways)).distinct(), made)
    labels = cut_lineage(both.groupBy("doc").agg(F.least("doc", F.min("other")).alias("component")), made)
    while True:
        near = both.join(labels.toDF("other", "next"), "other").groupBy("doc").agg(F.min("next").alias("next"))
        lower = labels.join(near, "doc").select("doc", F.least("component", "next").alias("lower"), "component")
        jump = labels.toDF("lower", "root")
        latest: list[str] = []
        moved = cut_lineage(
            lower.join(jump, "lower", "left")
            .select("doc", F.coalesce(F.least("root", "lower"), "lower").alias("next"), "component"), latest
        )
        labels = moved.select("doc", F.col("next").alias("component"))
        if moved.where("next != component").isEmpty():
            return labels
        made += latest


def similar_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; a null id is linked with nothing."""
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    sizes, sketch = set_sizes(texts)
    by_token = Window.partitionBy("token")
    level = shingle_levels(sketch)
    shared = (
        prefixes(texts.where("doc is not null"), level, percent)
        .withColumns({"center": F.min("doc").over(by_token), "last": F.max("doc").over(by_token)})
        .where("center < last").drop("last")
    )
    spark, of_tokens, of_pairs = documents.sparkSession, [], []  # tables to remove once they are used
    shared = cut_lineage(shared, of_tokens)
    # A similar document of any size shares at least this many prefix shingles.
    least = F.least(1 + F.ceil(F.col("n") * percent / (100 * MARGIN) - 1e-6), F.ceil(F.col("n") * percent / 100 - 1e-6))
    likely = cut_lineage(
        shared.groupBy("doc", "n").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= least).select("doc").distinct(),
        of_tokens,
    )
    shared = shared.join(likely, "doc")

    best = (
        shared.where("center < doc").groupBy("doc", "center").agg(F.count(F.lit(1)).alias("k"), F.max("n").alias("n"))
        .groupBy("doc").agg(F.max_by(F.struct("center", "k", "n"), F.struct("k", -F.col("center"))).alias("best"))
        .select("doc", "best.*")
    )
    best = cut_lineage(best, of_pairs)
    # With less than half of a prefix in common few are similar; those few are found with the rest.
    close = best.where(2 * F.col("k") >= F.col("n") * ((100 - percent) / 100 + 1 / MARGIN))
    near = similar_pairs(close.selectExpr("center a", "doc b", "center family"), texts, level, percent)
    near = cut_lineage(near, of_pairs)
    group = F.coalesce("component", "doc")
    first = F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-6)
    grouped = (
        shared.where(first).join(components(near, of_pairs), "doc", "left").withColumn("group", group)
        .drop("component", "center")
    )
    mixed = cut_lineage(
        grouped.withColumns({"low": F.min("group").over(by_token), "high": F.max("group").over(by_token),
                             "main": F.mode("group").over(by_token)})
        .where("low < high").drop("low", "high"), of_pairs
    )
    remove_made(spark, of_tokens)
    one = mixed.where("group != main").select("token", *(F.col(c).alias(f"a{c}") for c in ("doc", "n", "place", "group")))
    two = mixed.select("token", "main", *(F.col(c).alias(f"b{c}") for c in ("doc", "n", "place", "group")))
    once = (F.col("bgroup") == F.col("main")) | (F.col("adoc") < F.col("bdoc"))
    rest = cut_lineage(
        one.join(two, "token").where((F.col("agroup") != F.col("bgroup")) & once & _may_overlap(percent))
        .select(F.least("adoc", "bdoc").alias("a"), F.greatest("adoc", "bdoc").alias("b")).distinct()
        .join(best.selectExpr("doc a", "center"), "a", "left").select("a", "b", F.coalesce("center", "a").alias("family")),
        of_pairs,
    )
    linked = components(near.unionByName(similar_pairs(rest, texts, level, percent)), of_pairs)
    remove_made(spark, of_pairs)
    return sizes.join(linked, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
