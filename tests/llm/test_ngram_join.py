"""The near-duplicate join against all pairs."""

from __future__ import annotations

import pathlib
from urllib.parse import urlsplit

import pytest

from ledgerline.llm import ngram_join
from ledgerline.operators.joins import marked
from ledgerline.sources.storage import shared_dir
from tests.llm import plain


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = plain.corpus(seed, 90)
    got = ngram_join.similar_groups(plain.documents(spark, rows)).collect()
    assert plain.Counter(map(tuple, got)) == plain.similar_groups(rows)


def test_large_families_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    rows = plain.corpus(4, 90)
    got = ngram_join.similar_groups(plain.documents(spark, rows)).collect()
    assert plain.Counter(map(tuple, got)) == plain.similar_groups(rows)


def test_many_pairs_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FEW_PAIRS", 0)
    rows = plain.corpus(5, 90)
    got = ngram_join.similar_groups(plain.documents(spark, rows)).collect()
    assert plain.Counter(map(tuple, got)) == plain.similar_groups(rows)


def test_links_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long").mapInArrow(count, "a long, b long")
    assert {tuple(row) for row in ngram_join.components(links, []).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert seen.value == 3


def test_similarity_at_the_limit(spark):
    """Sets of 9 shingles that share 8 are at 0.8 exactly; with 7 shared they are below."""
    words = [f"w{i}" for i in range(13)]
    rows = [
        (1, " ".join(words)), (2, " ".join([*words[:12], "other"])), (3, " ".join([*words[:11], "more", "changes"])),
        (4, " ".join(w.upper() for w in words)),
    ]
    got = ngram_join.similar_groups(plain.documents(spark, rows)).collect()
    assert plain.Counter(map(tuple, got)) == plain.similar_groups(rows)
    assert {row.doc_id: row.component_id for row in got}[2] == 1


def test_chains_link_documents_that_differ(spark):
    """Each of thirty versions changes one more word, so the last has little in common with the first."""
    words = [f"w{i}" for i in range(150)]
    rows = []
    for version in range(30):
        rows.append((100 - version, " ".join(words)))
        words[5 * version] = f"new{version}"
    got = ngram_join.similar_groups(plain.documents(spark, rows)).collect()
    assert {row.component_id for row in got} == {71}


def test_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = ngram_join.near_duplicate_groups(spark, small_dir).collect()
    assert plain.Counter(map(tuple, got)) == plain.similar_groups(rows)


def test_no_documents(spark):
    assert ngram_join.similar_groups(plain.documents(spark, [])).count() == 0


def test_tables_on_the_way_are_removed(spark):
    """Only what the result reads stays in the shared folder: set sizes and group labels."""
    folder = pathlib.Path(urlsplit(shared_dir(spark)).path, "ledgerline-lineage")
    before = set(folder.glob("*"))
    rows = plain.corpus(5, 60)
    got = ngram_join.similar_groups(plain.documents(spark, rows))
    assert len(set(folder.glob("*")) - before) <= 3
    assert plain.Counter(map(tuple, got.collect())) == plain.similar_groups(rows)


def test_only_documents_with_candidates_are_marked(spark):
    rows = spark.range(100_000).selectExpr("id doc").unionByName(spark.sql("select cast(null as bigint) doc"))
    keys = spark.sql("select explode(array(5L, -7L, 99999L, null)) doc")
    found = {row.doc for row in marked(rows, keys, "doc").where("marked").collect()}
    assert {5, 99999, None} <= found
    assert len(found) < 10
