"""Remove passages that an earlier document already has.

Documents meet on winnowed anchors (the gram with the least hash of every
window).  Where all text around an anchor is equal, the match is settled by one
hash.  Elsewhere every window around the anchor is hashed and looked up among
the same windows of earlier documents.  Matches that touch join into maximal
repeats of at least ``window`` words, which are cut.  Windows are judged on the texts as given, never on what is left.

Null and empty texts have no words and stay as they are.  Repeated rows are
not copies of each other: only a smaller id counts as earlier.  A null id
counts as the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import repeats
from ledgerline.llm import windows as W
from ledgerline.operators.joins import marked
from ledgerline.sources.storage import cut_lineage

WINDOW = 13
GRAM = 3
_LAST = 2**63 - 1


def copied_spans(texts: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc, key, start, end): word spans whose every window occurs in an earlier document."""
    order = F.coalesce("doc", F.lit(_LAST))
    same, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    seeds = (
        repeats.run_rows(texts, "word", gram, window)
        .repartition("anchor")
        .withColumn("first", F.min(order).over(same))
        .withColumn("mixed", F.min("content").over(near) != F.max("content").over(near))
        .withColumn("copied", F.col("first") < order)
        .where("copied or mixed")
        .select("doc", "key", "start", (F.col("start") + F.col("windows")).alias("end"), "copied")
    )
    seeds = cut_lineage(seeds)
    settled = seeds.where("copied").select("doc", "key", "start", (F.col("end") + window - 1).alias("end"))
    single = repeats.single_windows(repeats.join_spans(texts, seeds.where("not copied"), "inner"), "word", window)
    earliest = (
        single.groupBy("content").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
    )
    extended = (
        single.join(earliest, "content")
        .where(F.col("first") < order)
        .select("doc", "key", "start", (F.col("start") + window).alias("end"))
    )
    return settled.unionByName(extended)


def remove_copied_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and the kept text of every row.

    ``kept_text`` is the text as written without the removed words and the
    space behind them; ``kept_sha256`` digests the kept words, joined by one
    space.  A column ``carried`` of the input is passed on.
    """
    texts = repeats.keyed(documents, doc_id, text)
    whole = repeats.keyed(documents, doc_id, text, carried=True)
    spans = cut_lineage(copied_spans(texts, window))
    rows = marked(whole, spans, "doc")
    found = repeats.join_spans(rows.where("marked"), spans, "left")
    whole = found.unionByName(rows.where("not marked"), allowMissingColumns=True).drop("key", "marked")
    added = "n_words long, n_removed long, kept_sha256 string, kept_text string"
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), *T.StructType.fromDDL(added), *(f for f in whole.schema if f.name == "carried"),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            spans = repeats.span_arrays(batch.column("spans"))
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for row, value in enumerate(batch.column("text")):
                value = value.as_py()
                words = (value or "").encode().split()
                start, end = spans(row)
                kept = words
                if len(start):
                    edges = np.concatenate(([0], np.column_stack((start, end)).ravel(), [len(words)])).tolist()
                    kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                    data = value.encode()
                    begins = W.word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
                    at = np.append(begins, len(data))[edges].tolist()
                    at[0] = 0 if edges[1] else at[1]
                    value = b"".join(data[a:b] for a, b in zip(at[::2], at[1::2], strict=True)).decode()
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
                out["kept_text"].append(value)
            passed = {name: batch.column(name) for name in batch.schema.names if name == "carried"}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc"), **out, **passed})

    return whole.mapInArrow(cut, schema)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_copied_passages(documents).drop("kept_text")
