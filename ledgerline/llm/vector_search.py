"""Exact search for the vectors with the highest inner products.

Components are quantised to whole numbers, their *impacts*.  A block of
vectors is indexed as posting segments: the first holds the largest impacts of
the block, the last the smallest.  Queries score a block segment by segment.
After each one, a vector's final score can only differ from its score so far
by the product of two norms, that of the query and that of the vector's
impacts still to come.  Scoring stops when this proves nearly every vector out
of the top; the few possible members are scored exactly from whole vectors.
Every other vector is out by proof, so the result is exact.

The work is a grid of cells, each a share of the queries against a share of
the vectors.  A task holds its queries and streams its vectors, so its memory
doesn't depend on the table.  Shares go by a hash of the id; a vector that is
stored very often lands in all of them.

A vector takes no part if it or its id is null, or if it holds a null or
non-finite component.  Missing components count as 0, so vectors of other
lengths, empty ones too, can be compared.  Of rows that share an id, the one
with the smallest components counts.  Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
TOP = 20
QUERY_STEP = 20  # of all ids, those divisible by it are queries
SEGMENTS = 6
BLOCK = 2048  # vectors indexed together
BATCH = 256  # queries that score a block together
FEW = 0.02  # share of possible members from which on exact scores are cheaper than further segments
TASK_QUERIES = 1 << 16
TASK_VECTORS = 1 << 13  # at least so many, so that small tables aren't cut into crumbs


def quantised(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, impacts) of the vectors that take part."""
    values = F.col(embedding).cast("array<double>")
    unsound = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & values.isNotNull() & ~unsound).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("impacts")
    )


class Block:
    """Vectors as posting segments in descending order of impact."""

    def __init__(self, vectors: np.ndarray):
        size = np.abs(vectors)
        cuts = np.unique(np.quantile(size, np.linspace(0, 1, SEGMENTS + 1)[1:-1], method="lower")) if size.size else []
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        above = np.inf
        for low in [*cuts[::-1], -1]:
            segment = np.where((size > low) & (size <= above), vectors, 0).astype(vectors.dtype)
            to_come = np.sqrt(np.where(size <= low, vectors, 0).astype(np.float64) ** 2 @ np.ones(vectors.shape[1]))
            self.segments.append((segment, to_come))
            above = low


class Cell:
    """The best vectors so far for a share of the queries."""

    def __init__(self, top: int):
        self.top = top
        self.asked: list[tuple[np.ndarray, np.ndarray]] = []
        self.best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for i in range(0, len(ids), BATCH):
            self.asked.append((ids[i : i + BATCH], vectors[i : i + BATCH]))
            nothing = np.zeros(0, np.int64)
            self.best.append((nothing, nothing, nothing))

    def look(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors; ids ascend from call to call, so a later tie never displaces a vector."""
        for i in range(0, len(ids), BLOCK):
            own = vectors[i : i + BLOCK]
            largest = max([np.abs(own).max(initial=0), *(np.abs(v).max(initial=0) for _, v in self.asked)])
            exact = np.float32 if float(largest) ** 2 * max(own.shape[1], 1) < 2**24 else np.float64
            block = Block(own.astype(exact))
            for number, (query_ids, queries) in enumerate(self.asked):
                queries, own_ = _same_width(queries, own)
                found = self._members(number, query_ids, queries.astype(exact), ids[i : i + BLOCK], own_, block)
                self._keep(number, *found)

    def _members(self, number, query_ids, queries, ids, vectors, block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id) of every vector that isn't proven out."""
        asked, scores, held = self.best[number]
        least = np.full(len(queries), -np.inf)
        full = np.bincount(asked, minlength=len(queries)) == self.top
        last = np.flatnonzero(np.concatenate((asked[1:] != asked[:-1], [True]))) if len(asked) else asked
        least[asked[last]] = np.where(full[asked[last]], scores[last], -np.inf)
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        so_far = np.zeros((len(ids), len(queries)), queries.dtype)
        for segment, to_come in block.segments:
            so_far += _fit(segment, queries.shape[1]) @ queries.T
            reach = np.multiply.outer(to_come * (1 + 1e-6), norms)
            possible = so_far + reach > least
            if not to_come.any() or np.count_nonzero(possible) <= FEW * possible.size:
                break
        if not to_come.any() and len(ids) > self.top + 1 and not full.all():
            # No k vectors yet: the k-th best of this block is a bound.  One more, for the query itself.
            place = len(ids) - self.top - 1
            possible &= so_far >= np.partition(so_far, place, axis=0)[place]
        vector, query = np.nonzero(possible)
        other = ids[vector] != query_ids[query]
        vector, query = vector[other], query[other]
        scored = np.concatenate([
            np.einsum("ij,ij->i", vectors[vector[i : i + BLOCK * 8]], queries[query[i : i + BLOCK * 8]].astype(np.int64))
            for i in range(0, len(vector) + 1, BLOCK * 8)
        ])
        return query, scored, ids[vector]

    def _keep(self, number: int, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(pair) for pair in zip(self.best[number], (query, score, ids), strict=True))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.top]
        self.best[number] = query[place < self.top], score[order], ids[order]

    def result(self) -> Iterator[pa.RecordBatch]:
        for (query_ids, _), (query, score, ids) in zip(self.asked, self.best, strict=True):
            yield pa.RecordBatch.from_arrays([query_ids[query], ids, score], names=["query_id", "vec_id", "score"])


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut or filled with zeros to a width."""
    if vectors.shape[1] >= width:
        return vectors[:, :width]
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return _fit(a, width), _fit(b, width)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix, short rows filled with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _searcher(top: int):
    """A function that answers each cell's queries; they come first, then the vectors, by id."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last, cell = None, None, Cell(top)
        for batch in batches:
            cells, kinds, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("cell", "vector", "vec_id"))
            vectors = _matrix(batch.column("impacts"))
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for low, high in zip([0, *edges], [*edges, len(ids)], strict=True):
                if low == high:
                    continue
                if cells[low] != at:
                    yield from cell.result()
                    at, cell = cells[low], Cell(top)
                    last = None
                own = ids[low:high]
                first = np.concatenate(([last != (kinds[low], own[0])], own[1:] != own[:-1]))
                last = (kinds[low], own[-1])
                (cell.look if kinds[low] else cell.ask)(own[first], vectors[low:high][first])
        yield from cell.result()

    return search


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP, task_queries: int = TASK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's best vectors but itself, ties by smaller id.

    ``vectors`` are as ``quantised`` returns them; ``is_query`` picks the queries among them.
    """
    spark = vectors.sparkSession
    count = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    rows = max(-(-count["queries"] // task_queries), 1)
    wanted = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // rows)
    columns = max(min(wanted, count["all"] // TASK_VECTORS), 1)
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    whole_row = F.sequence(share(rows) * columns, share(rows) * columns + columns - 1)
    whole_column = F.sequence(share(columns), share(columns) + (rows - 1) * columns, F.lit(columns))
    asked = vectors.where(is_query).select(F.explode(whole_row).alias("cell"), F.lit(False).alias("vector"), "vec_id", "impacts")
    looked_at = vectors.select(F.explode(whole_column).alias("cell"), F.lit(True).alias("vector"), "vec_id", "impacts")
    found = (
        asked.unionByName(looked_at)
        .repartitionById(rows * columns, F.col("cell"))
        .sortWithinPartitions("cell", "vector", "vec_id", "impacts")
        .mapInArrow(_searcher(top), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best vectors for every vector whose id is divisible by ``QUERY_STEP``."""
    vectors = quantised(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(vectors, F.col("vec_id") % QUERY_STEP == 0)
