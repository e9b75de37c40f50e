"""Loaders on small made-up files: failures, clean tables and quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerline.plans import loading
from ledgerline.sources.tables import MEMBERS, POST_EVENTS, POSTS

T = dt.datetime(2025, 3, 1, 10, 0)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_social_loader_collapses_copies_and_flags_conflicts(spark, out_dir):
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    member = (None, "n", None, None, None, None, None, None, None)
    _write(spark, raw, "members", [(1, *member), (2, *member), (2, *member), (None, *member)], MEMBERS)
    _write(
        spark, raw, "posts",
        [(10, 1, "a", T, 0, None), (11, 9, "b", T, 0, None), (12, None, "c", T, 0, None)],
        POSTS,
    )
    _write(
        spark, raw, "post_events",
        [
            (100, 10, 1, "view", T, T),
            (100, 10, 1, "view", T, T),  # an exact copy: kept once, no failure
            (101, 10, 1, "like", T, T),
            (101, 10, 2, "like", T, T),  # same id, another member: both rows fail
            (102, 99, None, "view", T, T),  # unknown post, anonymous viewer: fine
        ],
        POST_EVENTS,
    )
    failures = loading.load_social_tables(spark, raw, out_dir)
    assert {tuple(r) for r in failures.collect()} == {
        ("members", 2, "duplicate_key"),
        ("members", None, "duplicate_key"),
        ("post_events", 101, "duplicate_key"),
        ("posts", 11, "orphan_member"),
    }
    clean_events = spark.read.parquet(os.path.join(out_dir, "clean", "post_events"))
    assert sorted(r.event_id for r in clean_events.collect()) == [100, 102]
    quarantined = spark.read.parquet(os.path.join(out_dir, "quarantine", "post_events"))
    assert sorted(r.member_id for r in quarantined.collect()) == [1, 2]
    clean_members = spark.read.parquet(os.path.join(out_dir, "clean", "members"))
    assert [r.member_id for r in clean_members.collect()] == [1]


def test_loader_rerun_on_the_same_output_writes_nothing_twice(spark, small_dir, out_dir):
    first = sorted(tuple(r) for r in loading.load_bank_tables(spark, small_dir, out_dir).collect())
    again = sorted(tuple(r) for r in loading.load_bank_tables(spark, small_dir, out_dir).collect())
    assert first == again
    clean = spark.read.parquet(os.path.join(out_dir, "clean", "transfers")).count()
    quarantined = spark.read.parquet(os.path.join(out_dir, "quarantine", "transfers")).select("transfer_id").distinct().count()
    raw = spark.read.parquet(os.path.join(small_dir, "transfers.parquet")).count()
    assert clean + quarantined == raw
