"""The best documents for every item of a set of short texts, by the words they share.

A document is its *restricted vector*: the terms that some item has, rarest
first, each with its number of occurrences.  Documents that begin with the
same terms share a path of a prefix tree.  Every node knows the largest
occurrence count of its term and the least length norm among the documents
below it.  Both bound what a document below can score: the terms on the path by
the node's own extremes, the terms that may still follow by those of the tree.

Each item walks the trees depth first, most promising branch first, and leaves
out every branch whose bound is below the item's last ranked document.  What is
left at the leaves is scored exactly, so the result is that of scoring
everything.  Nodes are taken from the stack in bundles, which numpy handles at
once, few where the bounds are highest.  A task builds its trees for a bounded number of terms at a time, one for
each order of magnitude of document length, so that the extremes are tight.

The score is a sum over an item's terms, repeats included, of
``weight * (1000000000 * tf // (1000 * tf + 12 * m))``.  The weight falls with
the number of documents that have the term; ``m`` grows with the document's
length.  Terms are runs of letters and digits, or of anything beyond ASCII;
only A-Z are lower-cased.  They are compared by 64-bit hashes.

Null and empty texts have no terms and are never ranked.  Repeated rows are
ranked one by one, whether items or documents.  A null id comes last among equal
scores.  Items are handled in groups with a bounded number of terms; each group
reads the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.windows import ranges, slices, utf8, word_spans, word_values
from ledgerline.sources.storage import cut_lineage, remove_made

TOP = 20
ITEM_TERMS = 1 << 20  # terms of the items handled together
TREE_TERMS = 1 << 21  # terms of the documents that a task indexes at a time
LEAF = 4  # documents that aren't worth a branch
DEEPEST = 64
BUNDLE = 16  # the first nodes of a branch; the bundles after it double in size
NO_ID = np.iinfo(np.int64).max

_SPACE = 0x20
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:0x80] = [ord(chr(b).lower()) if chr(b).isalnum() else _SPACE for b in range(0x80)]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and where each row's terms begin."""
    data, offsets = utf8(column)
    data = _FOLDED[data]
    starts, ends, rows = word_spans(data, offsets)
    return word_values(data, starts, ends), rows


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def term_vectors(rows: DataFrame, row_id: str, text: str, known: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms, counts): a text's number of terms, and its distinct terms with their occurrences.

    Terms are hashes.  With ``known``, sorted hashes, they are places in it, and others are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = _terms(batch.column("text"))
            row = np.repeat(np.arange(len(batch)), np.diff(offsets))
            if known is not None:
                place = np.searchsorted(known, hashes)
                hit = np.append(known, 0)[place] == hashes
                hit &= place < len(known)
                hashes, row = place[hit], row[hit]
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            first = np.flatnonzero(np.concatenate((np.ones(min(len(row), 1), bool), (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))))
            counts = np.diff(np.append(first, len(row))).astype(np.int64)
            lists = np.searchsorted(row[first], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), _lists(hashes[first].astype(np.int64), lists), _lists(counts, lists)],
                names=["id", "n", "terms", "counts"],
            )

    texts = rows.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(count, "id long, n long, terms array<long>, counts array<long>")


def _share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class Tree:
    """Documents by the paths of their terms, rarest first.

    ``start`` and ``size`` say where a document's terms lie in ``terms`` and ``tf``.  The children of a
    node are neighbours, and so are the documents of a leaf.  The first ``roots`` nodes have no parent.
    """

    def __init__(self, ids, m, start, size, terms, tf, end: int):
        self.ids, self.m, self.start, self.size, self.terms, self.tf = ids, m, start, size, terms, tf
        levels, leaves, nodes, parked = [], [], 0, 0
        doc, parent = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for depth in range(DEEPEST):
            if not len(doc):
                break
            over = size[doc] <= depth
            at = start[doc] + np.where(over, 0, depth)
            term, count = np.where(over, end, terms[at]), np.where(over, 0, tf[at])
            order = np.lexsort((term, parent))
            doc, parent, term, count = doc[order], parent[order], term[order], count[order]
            first = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (parent[1:] != parent[:-1]))))
            members = np.diff(np.append(first, len(doc)))
            leaf = (members <= LEAF) | (term[first] == end) | (depth == DEEPEST - 1)
            in_leaf = np.repeat(leaf, members)
            leaves.append(doc[in_leaf])
            levels.append({
                "term": term[first], "most": np.maximum.reduceat(count, first), "least_m": np.minimum.reduceat(m[doc], first),
                "parent": parent[first], "first_doc": parked + np.cumsum(np.where(leaf, members, 0)) - np.where(leaf, members, 0),
                "docs": np.where(leaf, members, 0),
            })
            parked += int(in_leaf.sum())
            number = np.repeat(nodes + np.arange(len(first)), members)
            nodes += len(first)
            doc, parent = doc[~in_leaf], number[~in_leaf]
        self.leaves = np.concatenate(leaves) if leaves else doc
        join = lambda name: np.concatenate([level[name] for level in levels]) if levels else np.zeros(0, np.int64)
        self.term, self.most, self.least_m, self.first_doc, self.docs = map(join, ("term", "most", "least_m", "first_doc", "docs"))
        self.roots = len(levels[0]["term"]) if levels else 0
        above = join("parent")[self.roots :]
        self.first_child = self.roots + np.searchsorted(above, np.arange(nodes))
        self.children = self.roots + np.searchsorted(above, np.arange(nodes), side="right") - self.first_child
        self.most_of_all = np.zeros(end + 1, np.int64)
        every = ranges(start, size)
        np.maximum.at(self.most_of_all, terms[every], tf[every])

    def rank(self, item: Item, gain: np.ndarray) -> None:
        """Put the tree's documents that belong there among the item's best.

        ``gain`` has the item's weight of every term, 0 for those that it lacks.
        """
        most = _share(self.most_of_all[item.terms], self.m.min(initial=100))
        to_come = np.append(np.cumsum((item.weights * most)[::-1])[::-1], 0)
        stack: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def branch(nodes: np.ndarray, score: np.ndarray) -> None:
            score = score + gain[self.term[nodes]] * _share(self.most[nodes], self.least_m[nodes])
            bound = score + to_come[np.searchsorted(item.terms, self.term[nodes], side="right")]
            going = np.flatnonzero(bound >= item.least)
            going = going[np.argsort(bound[going], kind="stable")]
            cuts = len(going) - BUNDLE * (2 ** np.arange(20)[::-1] - 1)
            for some in np.split(going, cuts[cuts > 0]):  # the next one is small and has the highest bounds
                if len(some):
                    stack.append((nodes[some], score[some], bound[some]))

        branch(np.arange(self.roots), np.zeros(self.roots, np.int64))
        while stack:
            nodes, score, bound = stack.pop()
            going = bound >= item.least
            nodes, score = nodes[going], score[going]
            leaf = self.docs[nodes] > 0
            if leaf.any():
                item.add(*self._scores(self.leaves[ranges(self.first_doc[nodes[leaf]], self.docs[nodes[leaf]])], gain))
            if not leaf.all():
                children = self.children[nodes[~leaf]]
                branch(ranges(self.first_child[nodes[~leaf]], children), np.repeat(score[~leaf], children))

    def _scores(self, docs: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores."""
        at = ranges(self.start[docs], self.size[docs])
        gains = gain[self.terms[at]]
        hit = np.flatnonzero(gains)
        doc = np.repeat(np.arange(len(docs)), self.size[docs])[hit]
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, doc, gains[hit] * _share(self.tf[at[hit]], self.m[docs[doc]]))
        return self.ids[docs], scores


class Item:
    """An item's terms with their weights, rarest first, and its best documents so far."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray, top: int):
        order = np.argsort(terms)
        self.number, self.terms, self.weights, self.top = number, terms[order], weights[order], top
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # a ranked document has a score above 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        best = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.top:
            self.least = int(self.scores[-1])


def _trees(batches: Iterator[pa.RecordBatch], place: np.ndarray, texts: int, length: int) -> Iterator[Tree]:
    """Trees over all rows, a bounded number of terms at a time, by order of magnitude of document length."""
    held: list[pa.RecordBatch] = []

    def planted() -> Iterator[Tree]:
        rows = pa.Table.from_batches(held).combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        size = column("terms").value_lengths().to_numpy().astype(np.int64)
        terms, tf = place[column("terms").flatten().to_numpy()], column("counts").flatten().to_numpy()
        order = np.lexsort((terms, np.repeat(np.arange(len(size)), size)))
        terms, tf, start = terms[order], tf[order], np.cumsum(size) - size
        ids = column("id").fill_null(NO_ID).to_numpy()
        m = 75 + 25 * column("n").to_numpy() * texts // length
        magnitude = np.log2(m - 74).astype(int)
        for one in np.unique(magnitude):
            own = magnitude == one
            yield Tree(ids[own], m[own], start[own], size[own], terms, tf, len(place))

    for batch in batches:
        held.append(batch)
        if sum(len(b.column("terms").flatten()) for b in held) >= TREE_TERMS:
            yield from planted()
            held = []
    if held:
        yield from planted()


def _ranked_group(documents: DataFrame, doc_id: str, text: str, items: pa.Table, top: int, made: list[str]) -> DataFrame:
    """(number, doc_id, score): the best documents that each task finds for each of the items."""
    own = [np.asarray(x, np.int64) for x in items.column("terms").to_pylist()]
    known = np.unique(np.concatenate([*own, np.zeros(0, np.int64)]).view(np.uint64))
    vectors = cut_lineage(term_vectors(documents, doc_id, text, known), made)
    size = vectors.agg(F.count_if(F.col("n") > 0).alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    texts, length = size["texts"], max(size["length"], 1)
    having = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(known), np.int64)
    df[having.column("term").to_numpy()] = having.column("count").to_numpy()
    weight = np.floor(1000 * np.log((2 * texts + 2) / (2 * df + 1))).astype(np.int64)
    place = np.argsort(np.argsort(df, kind="stable"))  # rarest first
    wanted = []
    for number, terms, counts in zip(items.column("number").to_pylist(), own, items.column("counts").to_pylist(), strict=True):
        at = np.searchsorted(known, terms.view(np.uint64))
        wanted.append((number, place[at], weight[at] * np.asarray(counts, np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [Item(*x, top) for x in wanted]
        gain = np.zeros(len(place) + 1, np.int64)
        for tree in _trees(batches, place, texts, length):
            for item in asked:
                gain[item.terms] = item.weights
                tree.rank(item, gain)
                gain[item.terms] = 0
        for item in asked:
            ids = pa.array(item.ids, mask=item.ids == NO_ID)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item.number)), ids, pa.array(item.scores)], names=["number", "doc_id", "score"]
            )

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "number long, doc_id long, score long")


def ranked(
    documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", top: int = TOP, item_terms: int = ITEM_TERMS,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of every item, written before it is returned."""
    spark = documents.sparkSession
    made: list[str] = []
    asked = cut_lineage(term_vectors(items, item_id, item_text).withColumn("number", F.monotonically_increasing_id()), made)
    groups = 1
    while True:  # a group holds few enough terms for every task, unless one item alone has more
        group = F.pmod(F.xxhash64("number"), F.lit(groups))
        sizes = asked.groupBy(group.alias("group")).agg(F.sum(F.size("terms")).alias("terms"), F.count(F.lit(1)).alias("items"))
        if not sizes.where((F.col("terms") > item_terms) & (F.col("items") > 1)).limit(1).count():
            break
        groups *= 2
    found = None
    for number in range(groups):
        part = _ranked_group(documents, doc_id, text, asked.where(group == number).toArrow(), top, made)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    result = cut_lineage(
        best.join(asked.select("number", F.col("id").alias("item_id")), "number").select("item_id", "rank", "doc_id", "score")
    )
    remove_made(spark, made)
    return result


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked(documents, items)
