"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before kept, as a table of its own, so a
stopped run loses one stage at most.  All stages but the last return the
columns of their input; each row travels as a whole beside the columns that an
operator reads, whatever its other columns are called.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, ngram_join, packing, quality_rules, substring_dedup
from ledgerline.sources.storage import cut_lineage


def _carried() -> Column:
    """The whole row without its text, which travels beside it."""
    return F.struct("*").withField("text", F.lit(None).cast("string")).alias("carried")


def _with_text(row: str, text: Column) -> Column:
    """A carried row with another text and, where it has one, a matching length."""
    return F.col(row).withField("text", text)


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    out = rows.select("carried.*")
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else out


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject junk and documents that are mostly boilerplate; remove boilerplate lines from the others."""
    verdicts = quality_rules.apply_rules(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "common"
    )
    verdicts = verdicts.dropDuplicates(["_id", "_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_hash"))
    kept = docs.select("doc_id", "text", _carried()).join(verdicts, same)
    return _unpacked(kept.select(_with_text("carried", quality_rules.without_common_lines()).alias("carried")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in every group of near duplicates."""
    others = cut_lineage(ngram_join.similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    rows = docs.select("doc_id", "text", _carried())
    cut = substring_dedup.remove_copied_passages(rows)
    return _unpacked(cut.select(_with_text("carried", F.col("kept_text")).alias("carried")), docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = cut_lineage(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_hash"))
    return docs.join(found, same, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every document into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("copied passages", copied_passages),
    ("benchmark items", benchmark_items),
    ("packed sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
