"""How quality filters overlap: what each one removes in every order of application.

Each filter keeps posting lists: the sorted ids of the documents that fail it,
per part of the corpus and per range of ids.  A range is short enough for its
lists to fit in a task, however large a part is.  Within a range, the union of
every set of filters and its difference to every other filter are found by
galloping merges: each id of the shorter list is looked up in the longer one.
The sizes are summed over the ranges, and each order of the filters reads its
steps from these sums.

Filters: A under 100 words; B under 80% distinct words; C over 10% capital
letters A-Z; D holds one of ``#$%&*|``; E has the text of a document of smaller
id, in any part.

A null text is an empty one, a null part is the part ''.  Rows are counted one
by one, also where they share an id; of rows with one id and text, none copies
the other.  A row without an id copies nothing and has no labels.  A document
is good or toxic if any of its label rows says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage, remove_made

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
RANGE_BITS = 18  # ids in a range: 2**18
SIZES = "part string, earlier string, filter string, kept long, removed long, redundant long, good_lost long, toxic_lost long"


def text_failures(text: str = "text") -> dict[str, Column]:
    """Whether a row fails A to D, judged on ``text`` and its ``_words``."""
    words = F.size("_words")
    capitals = F.regexp_count(F.col(text), F.lit("[A-Z]"))
    return {
        "A": words < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct("_words")) < MIN_DISTINCT_PERCENT * words,
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text),
        "D": F.col(text).rlike(SYMBOLS),
    }


def judged(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(doc, part, content, A, B, C, D): the filters that look at one document only."""
    return (
        documents.select(
            F.col(doc_id).alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        )
        .withColumn("_words", F.array_remove(F.split("text", r"[\x09-\x0D\x20]+"), ""))
        .select("doc", "part", F.unhex(F.sha2("text", 256)).alias("content"), *(c.alias(k) for k, c in text_failures().items()))
    )


def posting_lists(rows: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(part, range, all, A to E, good, toxic): sorted row numbers of one part in one range.

    ``rows`` are as ``judged`` returns them, with a ``number`` that no other row has.
    """
    first = rows.groupBy("content").agg(F.min("doc").alias("first"))
    marks = labels.groupBy(F.col(doc_id).alias("doc")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    listed = lambda fails: F.array_sort(F.collect_list(F.when(fails, F.col("number"))))
    return (
        rows.join(first, "content").withColumn("E", F.col("doc") > F.col("first")).join(marks, "doc", "left")
        .groupBy("part", F.shiftright("number", RANGE_BITS).alias("range"))
        .agg(listed(F.lit(True)).alias("all"), *(listed(F.col(k)).alias(k) for k in [*FILTERS, "good", "toxic"]))
    )


def _among(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ids are in the other list; both are sorted, and the shorter one gallops through the longer."""
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return np.append(others, -1)[at] == ids
    found = np.zeros(len(ids) + 1, dtype=bool)
    at = np.searchsorted(ids, others)
    found[at[np.append(ids, -1)[at] == others]] = True
    return found[:-1]


def _union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    longer, shorter = (ids, others) if len(ids) >= len(others) else (others, ids)
    new = shorter[~_among(shorter, longer)]
    return np.insert(longer, np.searchsorted(longer, new), new)


def _list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range, set of earlier filters and next filter: how many documents it removes, and which kinds."""
    for batch in batches:
        out = []
        for i in range(len(batch)):
            lists = {k: batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in ["all", *FILTERS, "good", "toxic"]}
            gone = {"": lists["all"][:0]}
            for size in range(len(FILTERS)):
                for earlier in map("".join, combinations(FILTERS, size)):
                    if earlier:
                        gone[earlier] = _union(gone[earlier[:-1]], lists[earlier[-1]])
                    for name in FILTERS:
                        if name not in earlier:
                            again = _among(lists[name], gone[earlier])
                            removed = lists[name][~again]
                            out.append((
                                batch.column("part")[i].as_py(), earlier, name,
                                len(lists["all"]) - len(gone[earlier]) - len(removed), len(removed), int(again.sum()),
                                int(_among(removed, lists["good"]).sum()), int(_among(removed, lists["toxic"]).sum()),
                            ))
        names = [field.split()[0] for field in SIZES.split(", ")]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out, strict=True)], names=names)


def order_effects(lists: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the posting lists."""
    spark = lists.sparkSession
    counts = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]
    sizes = (
        lists.mapInArrow(_list_sizes, SIZES).groupBy("part", "earlier", "filter")
        .agg(*(F.sum(c).alias(c) for c in counts))
    )
    orders = spark.createDataFrame(
        [
            ("".join(order), step + 1, "".join(sorted(order[:step])), order[step])
            for order in permutations(FILTERS) for step in range(len(FILTERS))
        ],
        "filter_order string, step int, earlier string, filter string",
    )
    steps = sizes.join(F.broadcast(orders), ["earlier", "filter"])
    # Whatever a filter removes after all the others fails only that filter.
    whole = steps.groupBy("part", "filter").agg(
        F.sum("removed").alias("shapley"), F.max(F.when(F.col("step") == len(FILTERS), F.col("removed"))).alias("unique_fails")
    )
    return steps.join(whole, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effects of all orders of the five filters on the documents of every language."""
    made: list[str] = []
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    # Written once, so that a row keeps its number.
    rows = cut_lineage(judged(documents).withColumn("number", F.monotonically_increasing_id()), made)
    effects = cut_lineage(order_effects(posting_lists(rows, labels)))
    remove_made(spark, made)
    return effects
