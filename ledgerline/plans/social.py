"""Social feed jobs: reports, search, summary tables and like batches."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.operators import social as ops
from ledgerline.sources.storage import join_path, run_dir, shared_dir, write_once
from ledgerline.sources.tables import read_table, read_tables, table_path


def top_liked_today(
    spark: SparkSession, source_dir: str, as_of: str | dt.datetime | None = None, k: int = 10
) -> DataFrame:
    posts = read_table(spark, source_dir, "posts")
    return ops.top_liked_today(posts, resolve_as_of(as_of, posts, "created_at"), k)


def top_posts_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    k: int = 10,
    width: int = 1000,
    table: str = "top_posts_today",
    out_dir: str | None = None,
) -> DataFrame:
    """Store today's top posts as catalog table ``table``, replacing the last snapshot.

    Each snapshot is written once to its own folder; the catalog table is then
    pointed at the newest one, so readers switch from the old snapshot to the
    new one in a single catalog change and never see a half-written table.
    Earlier snapshot folders are kept for their owners to expire.
    """
    posts = read_table(spark, source_dir, "posts")
    snap = ops.top_posts_snapshot(posts, resolve_as_of(as_of, posts, "created_at"), k, width)
    base = out_dir or join_path(shared_dir(spark), "ledgerline-output", "snapshots")
    version = join_path(base, table, f"version-{uuid.uuid4().hex}")
    write_once(snap, version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return spark.table(table)


def trending_posts(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    days: int = 7,
    k: int = 25,
) -> DataFrame:
    posts, members, events = read_tables(spark, source_dir, "posts", "members", "post_events")
    return ops.trending_posts(posts, members, events, resolve_as_of(as_of, posts, "created_at"), days, k)


def top_posts_per_day(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return ops.top_posts_per_day(read_table(spark, source_dir, "post_events"), k)


def monthly_views(
    spark: SparkSession, source_dir: str, as_of: str | dt.datetime | None = None, months: int = 6
) -> DataFrame:
    events = read_table(spark, source_dir, "post_events")
    return ops.monthly_views(events, resolve_as_of(as_of, events, "event_time"), months)


def posts_by_tag_substring(
    spark: SparkSession, source_dir: str, text: str = "fitness", k: int = 20
) -> DataFrame:
    return ops.posts_by_tag_substring(read_table(spark, source_dir, "posts"), text, k)


def posts_by_tag_word(
    spark: SparkSession, source_dir: str, query: str = "fitness", k: int = 20
) -> DataFrame:
    return ops.posts_by_tag_word(read_table(spark, source_dir, "posts"), query, k)


def member_posts_containing(
    spark: SparkSession, source_dir: str, member_id: int = 5, text: str = "thing"
) -> DataFrame:
    return ops.member_posts_containing(read_table(spark, source_dir, "posts"), member_id, text)


def member_posts_word(
    spark: SparkSession, source_dir: str, member_id: int = 5, query: str = "thing", k: int = 20
) -> DataFrame:
    return ops.member_posts_word(read_table(spark, source_dir, "posts"), member_id, query, k)


def build_post_search_index(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word index of post contents and hashtags, laid out by word; return it.

    ``operators.social.posts_by_index`` searches the written table.
    """
    out = run_dir(spark, out_dir, "post_search_index", [table_path(source_dir, "posts")])
    index = ops.post_search_index(read_table(spark, source_dir, "posts"))
    write_once(ops.laid_out_by_word(index), out, partition_by=["bucket"])
    return spark.read.schema("field string, word string, post_id long, occurrences long").parquet(out).drop("bucket")


def normalize_hashtags(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tag dictionary and the post-tag bridge; return the bridge."""
    return _write_hashtags(spark, source_dir, run_dir(spark, out_dir, "normalize_hashtags", [table_path(source_dir, "posts")]))


def _write_hashtags(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    dictionary, _ = ops.normalize_hashtags(read_table(spark, source_dir, "posts"))
    dict_path = join_path(out, "hashtags")
    write_once(dictionary, dict_path)
    tags = ops.post_tags(read_table(spark, source_dir, "posts"))
    bridge = tags.join(spark.read.parquet(dict_path), "tag").select("post_id", "hashtag_id", "tag")
    bridge_path = join_path(out, "post_hashtags")
    write_once(bridge, bridge_path)
    return spark.read.parquet(bridge_path)


def popular_posts_daily(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-day, per-post like and view counts; return them."""
    return _write_daily_counts(spark, source_dir, run_dir(spark, out_dir, "popular_posts_daily", [table_path(source_dir, "post_events")]))


def _write_daily_counts(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    target = join_path(out, "popular_posts_daily")
    write_once(ops.popular_posts_daily(read_table(spark, source_dir, "post_events")), target)
    return spark.read.parquet(target)


def like_posts(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    likes_path: str | None = None,
    posts_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the like events as a batch of like requests.

    ``likes_path`` / ``posts_path`` name an earlier run's output to continue
    from (default: an empty likes table and the raw posts).  New pairs are
    written to ``<out>/likes`` (the old likes plus the new ones) and posts with
    raised counters to ``<out>/posts``.  Running again on its own output with
    the same requests adds nothing.
    """
    events = read_table(spark, source_dir, "post_events")
    posts = spark.read.parquet(posts_path) if posts_path else read_table(spark, source_dir, "posts")
    likes = spark.read.parquet(likes_path) if likes_path else None
    clock = resolve_as_of(as_of, events, "event_time")
    out = run_dir(
        spark, out_dir, "like_posts", [table_path(source_dir, "post_events"), posts_path or table_path(source_dir, "posts")],
        clock, likes_path,
    )

    added_path = join_path(out, "new_likes")
    write_once(ops.new_likes(ops.like_requests(events), likes, clock), added_path)
    added = spark.read.parquet(added_path)
    all_likes = added if likes is None else likes.select(*added.columns).unionByName(added)
    write_once(all_likes, join_path(out, "likes"))
    posts_out = join_path(out, "posts")
    write_once(ops.raise_like_counters(posts, added), posts_out)
    return spark.read.parquet(posts_out).select("post_id", "likes")


def build_social_summaries(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Nightly build: hashtag dictionary and bridge, daily counts, top-posts snapshot.

    Every night's tables go to a folder of their own under ``out_dir``; a night
    that was stopped is resumed.  Returns one row per written table with its
    row count.
    """
    posts = read_table(spark, source_dir, "posts")
    clock = resolve_as_of(as_of, posts, "created_at")
    inputs = [table_path(source_dir, name) for name in ("posts", "post_events")]
    out = run_dir(spark, out_dir, "social_summaries", inputs, clock)
    bridge = _write_hashtags(spark, source_dir, out)
    daily = _write_daily_counts(spark, source_dir, out)
    snapshot_path = join_path(out, "top_posts_today")
    snap = ops.top_posts_snapshot(posts, clock)
    write_once(snap, snapshot_path)
    dictionary = spark.read.parquet(join_path(out, "hashtags"))

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return (
        counted("hashtags", dictionary)
        .unionByName(counted("post_hashtags", bridge))
        .unionByName(counted("popular_posts_daily", daily))
        .unionByName(counted("top_posts_today", spark.read.parquet(snapshot_path)))
    )


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# each report above with its default parameters.  Without an explicit clock a
# report runs as of the newest row of the table that defines its period.
# Text compares ignoring case and accents as lower(strip_accents(...)).

_WORD_EDGE = r"[^\p{L}\p{N}_]"

TOP_LIKED_TODAY_SQL = """
WITH clock AS (SELECT CAST(MAX(created_at) AS DATE) AS today FROM posts)
SELECT post_id, member_id, content, likes FROM posts, clock
WHERE CAST(created_at AS DATE) = clock.today
ORDER BY likes DESC NULLS LAST, post_id ASC
LIMIT 10
"""

TOP_POSTS_SNAPSHOT_SQL = f"""
SELECT post_id, member_id, left(content, 1000) AS content, likes FROM ({TOP_LIKED_TODAY_SQL}) t
"""

TRENDING_POSTS_SQL = """
WITH clock AS (SELECT CAST(CAST(MAX(created_at) AS DATE) - 7 AS TIMESTAMP) AS since FROM posts),
recent AS (
  SELECT p.post_id, m.username FROM posts p JOIN members m ON m.member_id = p.member_id, clock
  WHERE p.created_at >= clock.since),
views AS (
  SELECT post_id, COUNT(DISTINCT event_id) AS views FROM post_events WHERE action = 'view'
  GROUP BY post_id)
SELECT r.post_id, r.username, CAST(COALESCE(v.views, 0) AS BIGINT) AS views
FROM recent r LEFT JOIN views v ON v.post_id = r.post_id
ORDER BY views DESC, r.post_id ASC
LIMIT 25
"""

TOP_POSTS_PER_DAY_SQL = """
WITH daily AS (
  SELECT post_id, CAST(event_time AS DATE) AS view_date, COUNT(DISTINCT event_id) AS cnt_views
  FROM post_events WHERE action = 'view' GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY view_date ORDER BY cnt_views DESC) AS rnk FROM daily)
SELECT post_id, view_date, CAST(cnt_views AS BIGINT) AS cnt_views, CAST(rnk AS INTEGER) AS rnk
FROM ranked WHERE rnk <= 3
"""

MONTHLY_VIEWS_SQL = """
WITH clock AS (
  SELECT CAST(CAST(MAX(event_time) AS DATE) - INTERVAL 6 MONTH AS TIMESTAMP) AS start FROM post_events)
SELECT strftime(event_time, '%Y-%m') AS ym, COUNT(DISTINCT event_id) AS views
FROM post_events, clock
WHERE action = 'view' AND event_time >= clock.start
GROUP BY 1
ORDER BY 1 DESC
"""

POSTS_BY_TAG_SUBSTRING_SQL = """
SELECT * FROM posts WHERE contains(lower(strip_accents(hashtags)), 'fitness')
ORDER BY created_at DESC NULLS LAST, post_id DESC
LIMIT 20
"""

POSTS_BY_TAG_WORD_SQL = f"""
SELECT * FROM posts
WHERE regexp_matches(lower(strip_accents(hashtags)), '(^|{_WORD_EDGE})fitness({_WORD_EDGE}|$)')
ORDER BY created_at DESC NULLS LAST, post_id DESC
LIMIT 20
"""

MEMBER_POSTS_CONTAINING_SQL = """
SELECT * FROM posts WHERE member_id = 5 AND contains(lower(strip_accents(content)), 'thing')
ORDER BY created_at DESC NULLS LAST, post_id DESC
"""

MEMBER_POSTS_WORD_SQL = f"""
SELECT * FROM posts
WHERE member_id = 5
  AND regexp_matches(lower(strip_accents(content)), '(^|{_WORD_EDGE})thing({_WORD_EDGE}|$)')
ORDER BY created_at DESC NULLS LAST, post_id DESC
LIMIT 20
"""

NORMALIZE_HASHTAGS_SQL = r"""
WITH pieces AS (
  SELECT post_id, unnest(regexp_split_to_array(hashtags, '[,\s]+')) AS piece
  FROM posts WHERE hashtags IS NOT NULL),
tags AS (
  SELECT DISTINCT post_id, lower(regexp_replace(piece, '^#', '')) AS tag FROM pieces),
kept AS (SELECT * FROM tags WHERE length(tag) > 0),
dictionary AS (
  SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS hashtag_id
  FROM (SELECT DISTINCT tag FROM kept))
SELECT k.post_id, d.hashtag_id, k.tag FROM kept k JOIN dictionary d ON d.tag = k.tag
"""

POPULAR_POSTS_DAILY_SQL = """
SELECT CAST(event_time AS DATE) AS dt, post_id,
       COUNT(DISTINCT event_id) FILTER (WHERE action = 'like') AS likes,
       COUNT(DISTINCT event_id) FILTER (WHERE action = 'view') AS views
FROM post_events GROUP BY 1, 2
"""

LIKE_POSTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT member_id, post_id FROM post_events
  WHERE action = 'like' AND member_id IS NOT NULL AND post_id IS NOT NULL),
added AS (SELECT post_id, COUNT(*) AS n FROM pairs GROUP BY post_id)
SELECT p.post_id, CAST(p.likes + COALESCE(a.n, 0) AS INTEGER) AS likes
FROM posts p LEFT JOIN added a ON a.post_id = p.post_id
"""

BUILD_POST_SEARCH_INDEX_SQL = """
WITH texts AS (
  SELECT 'content' AS field, post_id, content AS text FROM posts
  UNION ALL
  SELECT 'hashtags', post_id, hashtags FROM posts),
words AS (
  SELECT field, post_id, unnest(regexp_extract_all(lower(strip_accents(text)), '[\\p{L}\\p{N}_]+')) AS word FROM texts)
SELECT field, word, post_id, COUNT(*) AS occurrences
FROM words
WHERE length(word) >= 3 AND word NOT IN (
  'about', 'are', 'com', 'for', 'from', 'how', 'that', 'the', 'this', 'was', 'what', 'when', 'where', 'who', 'will',
  'with', 'und', 'www')
GROUP BY field, word, post_id
"""
