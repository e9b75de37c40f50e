"""The stored word index: what it holds, what a lookup reads, and that searches agree with scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import social as ops
from ledgerline.plans import social
from ledgerline.sources.storage import path_exists
from ledgerline.sources.tables import POSTS, read_table

T = dt.datetime(2025, 3, 1)


def posts(spark, texts):
    return spark.createDataFrame([(i, 1, content, T, 0, tags) for i, (content, tags) in enumerate(texts, 1)], POSTS)


def test_words_in_one_form(spark):
    rows = ops.post_search_index(posts(spark, [
        ("Café CAFE café things", "#fitness,#Fitness #a"),
        ("the who x_1 ab कःकक", None),
        (None, ""),
    ])).collect()
    assert {tuple(r) for r in rows} == {
        ("content", "cafe", 1, 3), ("content", "things", 1, 1), ("hashtags", "fitness", 1, 2),
        ("content", "x_1", 2, 1), ("content", "ककक", 2, 1),
    }


@pytest.fixture(scope="module")
def stored(spark, medium_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("index"))
    social.build_post_search_index(spark, medium_dir, out)
    (run,) = [name for name in os.listdir(out) if not name.startswith("_")]
    return spark.read.parquet(os.path.join(out, run))


def test_a_lookup_reads_one_bucket(spark, stored):
    rows = ops.indexed_words(stored, "content", "thing")
    read = {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
    assert rows.count() > 0
    assert len(read) * 10 < len(stored.inputFiles())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "word" in plan.split("PushedFilters:")[1]
    # Within the bucket's files, the word lies together.
    ordered = stored.where(F.col("bucket") == rows.first().bucket).select("word", F.input_file_name().alias("file"))
    for path in read:
        words = [r.word for r in ordered.where(F.col("file") == path).collect()]
        assert words == sorted(words)


@pytest.mark.parametrize("query", ["fitness", "the Fitness café", "the", "unheard-of"])
def test_searches_find_what_a_scan_finds(spark, medium_dir, stored, query):
    table = read_table(spark, medium_dir, "posts")
    scanned = ops.posts_by_tag_word(table, query, 50).collect()
    assert ops.posts_by_index(table, stored, "hashtags", query, 50).collect() == scanned


def test_a_second_run_finds_the_index(spark, small_dir, out_dir):
    first = social.build_post_search_index(spark, small_dir, out_dir).count()
    before = sorted(os.listdir(out_dir))
    assert social.build_post_search_index(spark, small_dir, out_dir).count() == first
    assert sorted(os.listdir(out_dir)) == before
    assert path_exists(spark, os.path.join(out_dir, before[0]))
