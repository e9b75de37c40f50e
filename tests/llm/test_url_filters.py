"""Captures judged by dated list changes, on worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm import url_filters

CHANGES = [
    ("spam", "bad.example", "add", "2024-01-10"), ("spam", "bad.example", "remove", "2024-02-10"),
    ("spam", "bad.example", "add", "2024-03-10"), ("spam", "bad.example", "add", "2024-03-10"),
    ("malware", " Bad.Example ", "add", "2024-03-20"), ("malware", "a.b.example", "add", "2024-01-01"),
    ("malware", "a.b.example", "remove", "2024-01-01"), ("spam", "never.example", "remove", "2024-01-01"),
    ("spam", "undated.example", "add", None), ("spam", None, "add", "2024-01-01"),
]
CAPTURES = [
    ("http://bad.example/x", "2024-01-09", []), ("http://bad.example/x", "2024-01-10", ["spam"]),
    ("https://user@www.BAD.example:81/x?y#z", "2024-02-09", ["spam"]), ("http://bad.example/x", "2024-02-10", []),
    ("http://bad.example", "2024-04-01", ["malware", "spam"]), ("http://notbad.example/", "2024-04-01", []),
    ("http://a.b.example/", "2024-01-01", []), ("http://never.example/", "2024-04-01", []),
    ("http://undated.example/", "2024-04-01", []), (None, "2024-04-01", []), ("http://bad.example/x", None, []),
    ("no url", "2024-04-01", []), ("", "2024-04-01", []), ("http://bad.example/x", "2024-01-10", ["spam"]),
]


def _tables(spark):
    changes = spark.createDataFrame(CHANGES, "list string, domain string, action string, dated string")
    captures = spark.createDataFrame(
        [(url, at, want, "own") for url, at, want in CAPTURES], "url string, at string, want array<string>, domain string"
    )
    return captures.withColumn("fetched_at", F.col("at").cast("timestamp")), changes


def test_entries_count_only_while_they_are_listed(spark):
    captures, changes = _tables(spark)
    got = url_filters.judge_captures(captures, changes).collect()
    assert len(got) == len(CAPTURES)
    for row in got:
        assert (row.lists, row.blocked, row.domain) == (row.want, bool(row.want), "own")


def test_empty_tables(spark):
    captures, changes = _tables(spark)
    assert url_filters.judge_captures(captures.limit(0), changes).count() == 0
    assert url_filters.judge_captures(captures, changes.limit(0)).where("blocked").count() == 0
