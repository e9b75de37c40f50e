"""Structured Streaming jobs over the post event feed.

Post events land as Parquet files, in any order.  A delivery can repeat, and a
repeat is an exact copy of the row, so it carries the same arrival time
(``ingested_at``).  Seen event ids are stored by arrival day, and each
micro-batch is compared with the days that it contains alone.  Nothing is
dropped for being late, and no state grows in memory.

Sinks and restarts.  Every query has a checkpoint location and writes one
folder per batch id with ``foreachBatch``.  A replayed batch finds its folder
and skips it, so a stop and restart neither loses nor double counts anything.
Daily counts are stored as changes; each run ends by writing the current table,
one row per day and post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import social
from ledgerline.operators.tables import range_partition
from ledgerline.sources.storage import default_output_dir, is_directory, join_path, path_exists, write_once
from ledgerline.sources.tables import POST_EVENTS, read_table, table_path

EVENT_FILES = "post_events*.parquet"

# Partition bounds of the view table: a view goes to the first partition
# whose bound its year*100+month is strictly below, else to pMAX.
VIEW_PARTITIONS = [("p202501", 202502), ("p202502", 202503), ("p202503", 202504)]
VIEW_OVERFLOW = "pMAX"


def read_event_stream(
    spark: SparkSession,
    source_dir: str,
    files: str = EVENT_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Post events as a stream, with the declared schema, oldest files first.

    The table is either a folder of part files (``post_events.parquet/``),
    which is streamed as it grows, or single files named ``post_events*.parquet``
    landing in ``source_dir``.
    """
    reader = spark.readStream.schema(POST_EVENTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(source_dir, "post_events")
    if is_directory(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", files).parquet(source_dir)


def new_events(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Events of a batch that no earlier batch had, each once; stores their ids under ``seen``."""
    spark = batch.sparkSession
    arrived = F.coalesce(F.to_date("ingested_at"), F.lit("1970-01-01").cast("date"))
    events = batch.withColumn("arrived", arrived).dropDuplicates(["event_id"])
    if path_exists(spark, seen):
        days = [row.arrived for row in events.select("arrived").distinct().collect()]  # one value per day
        earlier = spark.read.schema("event_id long, batch_id long, arrived date").parquet(seen)
        earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("arrived").isin(days))
        events = events.join(earlier.select("event_id"), "event_id", "left_anti")
    write_once(events.select("event_id", "arrived"), join_path(seen, f"batch_id={batch_id}"), ["arrived"])
    return events.drop("arrived")


def view_partition(yyyymm: F.Column) -> F.Column:
    return range_partition(yyyymm, VIEW_PARTITIONS, VIEW_OVERFLOW)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer


def stream_post_views_by_month(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream each view once into a table partitioned by view month.

    Runs until the available input is consumed (rerun to continue; the
    checkpoint carries the position) and returns the table as written.
    """
    out = out_dir or default_output_dir(spark, "post_views_by_month")
    table = join_path(out, "post_views")
    yyyymm = (F.year("event_time") * 100 + F.month("event_time")).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        views = new_events(batch, batch_id, join_path(out, "seen_views")).select(
            F.col("event_id").alias("view_id"),
            "post_id",
            F.col("member_id").alias("viewer_id"),
            F.col("event_time").alias("view_time"),
            yyyymm.alias("view_yyyymm"),
            view_partition(yyyymm).alias("partition_name"),
        )
        write_once(views, join_path(table, f"batch_id={batch_id}"), ["partition_name"])

    views = read_event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    views = views.where(F.col("action") == social.VIEW)
    _run(views.writeStream, join_path(out, "_checkpoints", "views")).foreachBatch(write).start().awaitTermination()
    return read_views(spark, table)


VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("viewer_id", T.LongType()),
        T.StructField("view_time", T.TimestampNTZType()),
        T.StructField("view_yyyymm", T.IntegerType()),
        T.StructField("partition_name", T.StringType()),
    ]
)


def read_views(spark: SparkSession, table: str, partitions: Sequence[str] | None = None) -> DataFrame:
    """Read the view table, optionally only some partitions (pruned at listing).

    The declared schema lets a table that has received no views yet read as
    empty.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], VIEWS_SCHEMA)
    df = spark.read.schema(VIEWS_SCHEMA).parquet(table)
    if partitions:
        df = df.where(F.col("partition_name").isin(list(partitions)))
    return df.select("view_id", "post_id", "viewer_id", "view_time", "view_yyyymm", "partition_name")


DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)
LIKES_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("liked_at", T.TimestampNTZType()),
    ]
)


def stream_daily_post_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-day, per-post like and view counts current as events stream in.

    Each micro-batch stores what it adds to the counts, so a late event still
    corrects its own day.  The run ends by writing the current table, which
    holds one row per day and post.
    """
    out = out_dir or default_output_dir(spark, "daily_post_counts")
    changes = join_path(out, "daily_changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        added = new_events(batch, batch_id, join_path(out, "seen_events")).groupBy(
            F.to_date("event_time").alias("dt"), "post_id"
        ).agg(
            F.count_if(F.col("action") == social.LIKE).alias("likes"),
            F.count_if(F.col("action") == social.VIEW).alias("views"),
        )
        write_once(added, join_path(changes, f"batch_id={batch_id}"))

    events = read_event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    _run(events.writeStream, join_path(out, "_checkpoints", "daily")).foreachBatch(write).start().awaitTermination()
    if not path_exists(spark, changes):
        return spark.createDataFrame([], DAILY_COUNTS_SCHEMA)
    stored = spark.read.parquet(changes)
    current = join_path(out, "daily_post_counts", f"after_batch={stored.agg(F.max('batch_id')).first()[0]}")
    write_once(stored.groupBy("dt", "post_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")), current)
    return spark.read.parquet(current)


def stream_like_requests(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply like events once per (member, post) and raise post counters.

    A pair's like is dated by its lowest event id, whatever order events arrive
    in.  Each micro-batch stores the first like that it has of every pair.  A
    minimum doesn't change when a delivery is repeated, so no pairs are kept in
    memory: the run ends by taking every pair's first like over all batches.
    The posts table is then written with counters raised by each post's number
    of liking members.
    """
    out = out_dir or default_output_dir(spark, "like_requests")
    changes = join_path(out, "first_likes")
    pair = ["member_id", "post_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*pair).agg(F.min("event_id").alias("event_id"), F.min_by("event_time", "event_id").alias("liked_at"))
        write_once(first, join_path(changes, f"batch_id={batch_id}"))

    requests = social.like_requests(
        read_event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    )
    _run(requests.writeStream, join_path(out, "_checkpoints", "likes")).foreachBatch(write).start().awaitTermination()
    likes, last_batch = spark.createDataFrame([], LIKES_SCHEMA), -1
    if path_exists(spark, changes):
        stored = spark.read.parquet(changes)
        last_batch = stored.agg(F.max("batch_id")).first()[0]
        current = join_path(out, "likes", f"after_batch={last_batch}")
        write_once(stored.groupBy(*pair).agg(F.min_by("liked_at", "event_id").alias("liked_at")), current)
        likes = spark.read.parquet(current)
    write_once(
        social.raise_like_counters(read_table(spark, source_dir, "posts"), likes),
        join_path(out, "posts", f"after_batch={last_batch}"),
    )
    return likes


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# the final state each stream reaches after consuming all input.

STREAM_POST_VIEWS_BY_MONTH_SQL = """
SELECT DISTINCT event_id AS view_id, post_id, member_id AS viewer_id, event_time AS view_time,
       CAST(year(event_time) * 100 + month(event_time) AS INTEGER) AS view_yyyymm,
       CASE WHEN year(event_time) * 100 + month(event_time) < 202502 THEN 'p202501'
            WHEN year(event_time) * 100 + month(event_time) < 202503 THEN 'p202502'
            WHEN year(event_time) * 100 + month(event_time) < 202504 THEN 'p202503'
            ELSE 'pMAX' END AS partition_name
FROM post_events WHERE action = 'view'
"""

STREAM_LIKE_REQUESTS_SQL = """
SELECT member_id, post_id, arg_min(event_time, event_id) AS liked_at
FROM post_events
WHERE action = 'like' AND member_id IS NOT NULL AND post_id IS NOT NULL
GROUP BY member_id, post_id
"""

STREAM_DAILY_POST_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS dt, post_id,
       COUNT(DISTINCT event_id) FILTER (WHERE action = 'like') AS likes,
       COUNT(DISTINCT event_id) FILTER (WHERE action = 'view') AS views
FROM post_events GROUP BY 1, 2
"""
