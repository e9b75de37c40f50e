"""Both repeat finders against their definitions."""

from __future__ import annotations

import pytest

from ledgerline.llm import substring_dedup, suffix_dedup
from tests.llm import plain


def stored(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [tuple(row) for row in rows]


@pytest.mark.parametrize(("seed", "crowd"), [(1, 20_000), (2, 20_000), (3, 3)])
def test_repeated_strings_are_removed_wherever_they_occur(spark, seed, crowd):
    rows = plain.corpus(seed)
    out = suffix_dedup.remove_repeats(plain.documents(spark, rows), crowd=crowd)
    got = out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert plain.Counter(map(tuple, got)) == plain.repeated_bytes(rows, 200)


def test_repeated_strings_of_the_stored_documents(spark, small_dir):
    got = suffix_dedup.repeated_strings(spark, small_dir).collect()
    assert plain.Counter(map(tuple, got)) == plain.repeated_bytes(stored(spark, small_dir), 200)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_passages_of_earlier_documents_are_removed(spark, seed):
    rows = plain.corpus(seed)
    out = substring_dedup.remove_copied_passages(plain.documents(spark, rows).drop("carried")).cache()
    got = out.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert plain.Counter(map(tuple, got)) == plain.copied_words(rows, 13)
    for row in out.collect():
        kept = " ".join(plain.WORD.findall(row.kept_text or ""))
        assert plain.hashlib.sha256(kept.encode()).hexdigest() == row.kept_sha256


def test_passages_of_the_stored_documents(spark, small_dir):
    got = substring_dedup.copied_passages(spark, small_dir).collect()
    assert plain.Counter(map(tuple, got)) == plain.copied_words(stored(spark, small_dir), 13)


def test_maximal_repeats_list_every_occurrence(spark):
    """'bananas' twice and 'anana' once more: the shorter repeat is the parent of the longer one."""
    texts = [(1, b"xbananasy"), (2, b"zbananasw"), (3, b"qananar")]
    pieces = spark.createDataFrame(
        [(doc, 0, 0, 7, data) for doc, data in texts], "doc long, key int, start long, anchor long, bytes binary"
    )
    got = suffix_dedup.maximal_repeats(pieces, window=5).collect()
    spans = {(row.doc, row.start, row.end) for row in got}
    assert {(1, 1, 8), (2, 1, 8), (3, 1, 6), (1, 2, 7), (2, 2, 7)} == spans
    longer = next(row.repeat for row in got if row.end - row.start == 7)
    shorter = next(row.repeat for row in got if row.doc == 3)
    assert longer != shorter


def test_no_documents(spark):
    empty = plain.documents(spark, [])
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert substring_dedup.remove_copied_passages(empty.drop("carried")).count() == 0
