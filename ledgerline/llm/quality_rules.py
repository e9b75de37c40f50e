"""Quality rules for documents, and boilerplate lines by their frequency across documents.

Per document: counts of words, symbols, repeated lines and repeated word
triples, with limits that junk exceeds.  Across documents: every line is
normalised and hashed, and the documents of one host that have it are counted.
A line in more than ``max_share`` of a host's documents is boilerplate and is
removed.  A document that is mostly boilerplate is rejected.

Copies and near copies of one document count once, so a text that was copied
often is not mistaken for boilerplate.  They are recognised by a print, the
least hashes of ``RUN_WORDS`` words in a row, taken without the lines that the
host's documents share, short menu entries included.  Only where those lines
are nearly the whole text is the print taken of all of it.  A text is a copy if
most of its print matches one other text.

Null and empty texts have no words and fail.  A null host is the host ''.
Repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage

SPACE = r"[\x09-\x0D\x20]"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SHARE = 0.01
MIN_DOCUMENTS = 20
MIN_LEFT = 0.5
SHARED = 5  # texts with a line from which on it says nothing about a text being a copy
OWN_SHARE = 0.2  # with less of its own, a text is a near duplicate of those that share the rest
RUN_WORDS = 5
PRINT_RUNS = 6
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def with_text_signals(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    triple = lambda words, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    # Each step is a projection of its own: lambdas evaluate what they mention once per element.
    return (
        documents.withColumn("_words", F.array_remove(F.split(value, f"{SPACE}+"), ""))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_triples": F.when(
                F.size("_words") > 2,
                F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: triple(F.col("_words"), i)),
            ),
        })
        .withColumn(
            "_sorted",
            F.when(
                F.size(F.array_distinct("_triples")) < F.size("_triples"),
                F.sort_array(F.transform("_triples", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", _has_twin), lambda item: item["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, covered: total + covered,
        ), F.lit(0).cast("long")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .drop("_words", "_lines", "_triples", "_sorted", "_at")
    )


def _has_twin(item: Column, i: Column) -> Column:
    """Whether a neighbour in the sorted array has the same hash."""
    before, after = F.get("_sorted", i - 1)["hash"], F.get("_sorted", i + 1)["hash"]
    return F.coalesce(before == item["hash"], F.lit(False)) | F.coalesce(after == item["hash"], F.lit(False))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _line_hashes(text: str) -> Column:
    """(hash, words) of every line with a word."""
    lines = F.transform(F.split(F.col(text).cast("string"), "\n", -1), _normal)
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        (F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"),
    ))


def common_lines(
    documents: DataFrame, host: str, text: str, max_share: float = MAX_SHARE, doc_id: str = "doc_id"
) -> DataFrame:
    """(host, hash) of the lines in too many documents of a host."""
    rows = documents.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col(text).cast("string").alias("text"), F.xxhash64(F.col(text).cast("string")).alias("content"),
    )
    lines = rows.select("doc", "host", "content", F.explode(
        F.array_distinct(F.transform(_line_hashes("text"), lambda line: line["hash"]))
    ).alias("hash"))
    total = rows.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    too_many = (F.col("n") >= MIN_DOCUMENTS) & (F.col("n") > max_share * F.col("documents"))
    shared = (
        lines.groupBy("host", "hash").agg(F.countDistinct("content").alias("n")).where(F.col("n") >= SHARED)
        .join(total, "host").select("host", "hash", F.when(too_many, F.col("hash")).alias("suspect"))
    )
    # Near copies share their lines too, so each text counts by what it has besides them.
    having = (
        lines.join(shared, ["host", "hash"]).groupBy("host", "content")
        .agg(F.min("doc").alias("doc"), F.collect_set("hash").alias("common"), F.collect_set("suspect").alias("suspects"))
        .where(F.size("suspects") > 0).withColumnsRenamed({"doc": "_doc", "host": "_host", "content": "_content"})
    )
    same = (F.col("content") == F.col("_content")) & (F.col("host") == F.col("_host")) & F.col("doc").eqNullSafe(F.col("_doc"))
    split = lambda value: F.array_remove(F.split(F.lower(value), f"{SPACE}+"), "")
    run = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(RUN_WORDS)))
    # No print is empty; a plain explode would test that within the join, once more for every word.
    prints = (
        rows.join(having, same)
        .withColumns({"_all": split(F.col("text")), "_own": split(without_common_lines())})
        .withColumn("_words", F.when(F.size("_own") >= OWN_SHARE * F.size("_all"), F.col("_own")).otherwise(F.col("_all")))
        .withColumn("_runs", F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - RUN_WORDS, F.lit(0))), run))
        .withColumn("_print", F.slice(F.sort_array(F.array_distinct("_runs")), 1, PRINT_RUNS))
        .select("host", "content", "suspects", F.size("_print").alias("size"), F.explode_outer("_print").alias("run"))
    )
    prints = cut_lineage(prints)  # read three times
    first = prints.groupBy("host", "run").agg(F.min("content").alias("first"))
    copies = (
        prints.join(first, ["host", "run"]).where("first < content").groupBy("host", "content", "first")
        .agg(F.countDistinct("run").alias("same"), F.max("size").alias("size")).where("2 * same > size")
    )
    counted = (
        prints.join(copies, ["host", "content"], "left_anti").select("host", "content", F.explode("suspects").alias("hash"))
        .groupBy("host", "hash").agg(F.countDistinct("content").alias("n"))
    )
    return counted.join(total, "host").where(too_many).select("host", "hash")


def apply_rules(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", max_share: float = MAX_SHARE
) -> DataFrame:
    """One row per document: doc_id, text_hash, the text signals, ``common`` and ``kept``.

    ``common`` holds the hashes of the row's boilerplate lines.  The result is
    written before it is returned, so a filter on it never runs inside the
    array functions that compute it.
    """
    key = F.hash(F.col(text).cast("string"))
    documents = documents.select(doc_id, text, host)
    found = (
        documents.select(
            F.col(doc_id).alias("_doc"), key.alias("_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            F.explode(F.array_distinct(F.transform(_line_hashes(text), lambda line: line["hash"]))).alias("hash"),
        )
        .join(common_lines(documents, host, text, max_share, doc_id), ["host", "hash"])
        .groupBy("_doc", "_key").agg(F.collect_set("hash").alias("common"))
    )
    judged = with_text_signals(documents, text).withColumns({"_own": key, "_hashed": _line_hashes(text)})
    lost = F.aggregate(
        F.filter("_hashed", lambda line: F.array_contains("common", line["hash"])),
        F.lit(0).cast("long"), lambda total, line: total + line["words"],
    )
    left = F.col("n_words") - F.coalesce(lost, F.lit(0))
    verdicts = (
        judged.join(found, (F.col("_own") == F.col("_key")) & F.col(doc_id).eqNullSafe(F.col("_doc")), "left")
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_words")))
        .select(F.col(doc_id).alias("doc_id"), F.col("_own").alias("text_hash"), *SIGNALS, "common", "kept")
    )
    return cut_lineage(verdicts)


def without_common_lines(text: str = "text") -> Column:
    """A row's text without the lines listed in ``common``."""
    kept = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains("common", F.xxhash64(_normal(line))))
    return F.when(F.col("common").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of every document."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", *SIGNALS, "kept")
