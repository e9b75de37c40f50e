"""Generic table changes, sorted and range-partitioned copies, and integrity rules."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import quality, tables
from ledgerline.sources.storage import cut_lineage

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
    ]
)


@pytest.fixture()
def people(spark):
    rows = [(1, "an", "new", None), (2, "binh", "old", None), (None, "chi", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_insert_by_name_and_by_position(spark, people):
    by_name = spark.createDataFrame([("dung", 4)], "name string, id int")
    out = tables.insert_rows(people, by_name)
    assert out.schema == people.schema
    assert out.where("id = 4").select("name", "status").first() == ("dung", None)
    by_pos = spark.createDataFrame([(5, "em", "new", None)], "a int, b string, c string, d timestamp_ntz")
    assert tables.insert_rows(people, by_pos, by_name=False).where("id = 5").first().name == "em"


def test_update_and_delete_leave_unknown_tests_alone(people):
    updated = tables.update_where(people, F.col("id") > 1, {"status": "gone"})
    assert {r.name: r.status for r in updated.collect()} == {"an": "new", "binh": "gone", "chi": None}
    kept = tables.delete_where(people, F.col("id") == 1)
    assert sorted(r.name for r in kept.collect()) == ["binh", "chi"]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id long, status string")
    now = dt.datetime(2025, 6, 1, 12, 0)
    out = tables.apply_defaults(rows, SCHEMA, {"status": "active", "created": "now", "name": "x"}, now)
    assert out.first() == (1, "x", None, now)


def test_lookup_pushes_the_key_filter_to_the_scan(spark, medium_dir):
    accounts = spark.read.parquet(os.path.join(medium_dir, "accounts.parquet"))
    df = tables.lookup_by_key(accounts, "account_id", [1, 2, 2, 10**12], ["account_id", "balance"])
    assert sorted(r.account_id for r in df.collect()) == [1, 2]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(account_id" in plan
    assert "ReadSchema: struct<account_id:bigint,balance:decimal(15,2)>" in plan


def test_clustered_copy_gives_each_file_a_narrow_sorted_range(spark, medium_dir, out_dir):
    orders = spark.read.parquet(os.path.join(medium_dir, "shop_orders.parquet"))
    path = os.path.join(out_dir, "orders_by_status")
    tables.clustered(orders, ["status", F.desc("order_date")], num_partitions=4).write.parquet(path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        t = pq.read_table(os.path.join(path, f), columns=["status"]).column("status").to_pylist()
        known = [s for s in t if s is not None]
        assert known == sorted(known)
        if known:
            ranges.append((known[0], known[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    assert spark.read.parquet(path).count() == orders.count()


def test_range_partitioned_copy_is_pruned_by_partition(spark, out_dir):
    df = spark.createDataFrame([(i, 202500 + i % 6 + 1) for i in range(60)], "id int, ym int")
    path = os.path.join(out_dir, "ranged")
    bounds = [("p1", 202502), ("p2", 202504)]
    tables.write_range_partitioned(df, F.col("ym"), bounds, "pMAX", path)
    back = spark.read.parquet(path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("partition_name="))
    assert folders == ["partition_name=p1", "partition_name=p2", "partition_name=pMAX"]
    p2 = back.where(F.col("partition_name") == "p2")
    assert sorted({r.ym for r in p2.collect()}) == [202502, 202503]
    assert "PartitionFilters: [isnotnull(partition_name" in p2._jdf.queryExecution().executedPlan().toString()


def test_load_table_creates_once_and_keeps_on_request(spark, people, out_dir):
    loc = os.path.join(out_dir, "people")
    t = tables.load_table(spark, people, "ledgerline_test", "people", SCHEMA, loc)
    assert t.count() == 3
    with pytest.raises(ValueError):
        tables.load_table(spark, people, "ledgerline_test", "people", SCHEMA, loc)
    assert tables.load_table(spark, people.limit(1), "ledgerline_test", "people", SCHEMA, loc, "keep").count() == 3
    spark.sql("DROP TABLE ledgerline_test.people")


def test_integrity_rules(spark, people):
    dup = people.unionByName(people.where("id = 1"))
    assert sorted(r.name for r in quality.check_primary_key(dup, "id").collect()) == ["an", "an", "chi"]
    assert sorted(r.name for r in quality.check_unique(dup, F.lower("name")).collect()) == ["an", "an"]
    assert [r.name for r in quality.check_not_null(people, ["id", "status"]).collect()] == ["chi"]
    parents = people.sparkSession.createDataFrame([(1,)], "id long")
    orphans = quality.check_foreign_key(people, "id", parents, "id")
    assert [r.name for r in orphans.collect()] == ["binh"]
    bad = quality.check_predicates(
        people, {"known_status": F.col("status").isin("new", "old"), "short_name": F.length("name") <= 3}
    )
    assert sorted((r.name, r.rule) for r in bad.collect()) == [("binh", "short_name")]


def test_write_once_never_overwrites(spark, out_dir):
    from ledgerline.sources.storage import write_once

    target = os.path.join(out_dir, "t")
    assert write_once(spark.range(3), target) is True
    assert write_once(spark.range(10), target) is False
    assert spark.read.parquet(target).count() == 3
    assert not [f for f in os.listdir(out_dir) if f.startswith("_staging")]


def test_a_written_table_leaves_no_shuffle_files(spark):
    def files() -> set[str]:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {path for path in found.split("\n") if "shuffle_" in path}

    before = files()
    table = cut_lineage(spark.range(10_000).repartition(8, "id"))
    deadline = time.monotonic() + 10  # Spark deletes them in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 10_000
