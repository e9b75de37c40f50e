"""Social feed reports: top posts, views, search, hashtags and likes.

Post events are the largest table.  A delivery may repeat (exact copies
share an event_id), so counts are over distinct event ids: rows are reduced
to distinct (group, event_id) first, which Spark shuffles by the event id as
well as the group, so one viral post is spread over many tasks before the
per-post counts are combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.clock import day_of, instant
from ledgerline.functions.text import folded_contains, query_words, word_match, words_of
from ledgerline.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_bounded
from ledgerline.operators.sequence import assign_dense_ids
from ledgerline.operators.tables import clustered

VIEW = "view"
LIKE = "like"


def _day(as_of: dt.datetime) -> F.Column:
    return day_of(as_of)


def _newest_first(df: DataFrame, k: int | None) -> DataFrame:
    ordered = df.orderBy(F.desc("created_at"), F.desc("post_id"))
    return ordered.limit(k) if k is not None else ordered


def top_liked_today(posts: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` most-liked posts created on the as-of date."""
    today = _day(as_of)
    return (
        posts.where(
            (F.col("created_at") >= today.cast("timestamp_ntz"))
            & (F.col("created_at") < F.date_add(today, 1).cast("timestamp_ntz"))
        )
        .orderBy(F.desc_nulls_last("likes"), F.asc("post_id"))
        .limit(k)
        .select("post_id", "member_id", "content", "likes")
    )


def top_posts_snapshot(
    posts: DataFrame, as_of: dt.datetime, k: int = 10, width: int = 1000
) -> DataFrame:
    """The snapshot rows: today's top posts with content cut to ``width`` characters."""
    return top_liked_today(posts, as_of, k).withColumn("content", F.left("content", F.lit(width)))


def views_per_post(events: DataFrame) -> DataFrame:
    """(post_id, views): distinct view events of any date."""
    return (
        events.where(F.col("action") == VIEW)
        .select("post_id", "event_id")
        .distinct()
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def trending_posts(
    posts: DataFrame,
    members: DataFrame,
    events: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    k: int = 25,
    broadcast_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Top ``k`` recent posts by all-time views, with the author's username.

    When the recent posts are few enough (checked), their ids are broadcast
    and only their events are counted, with no shuffle of the events by post.
    Otherwise views are counted for every post with partial aggregates first
    and then joined.  Either way the distinct-event step shuffles on (post,
    event), so a viral post is spread over many tasks.
    """
    since = F.date_sub(_day(as_of), days).cast("timestamp_ntz")
    recent_posts = posts.where(F.col("created_at") >= since)
    recent = recent_posts.select("post_id", "member_id").join(
        members.select("member_id", "username"), "member_id"
    )
    # The events filter needs only a superset of the candidates: the recent
    # post ids, checked for size with a pushed-down scan and no join.
    ids = recent_posts.select("post_id")
    small = broadcast_if_bounded(ids, broadcast_rows)
    if small is not None:
        views = views_per_post(events.join(small, "post_id", "left_semi"))
    else:
        views = views_per_post(events)
    return (
        recent.join(views, "post_id", "left")
        .select("post_id", "username", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))
        .orderBy(F.desc("views"), F.asc("post_id"))
        .limit(k)
    )


def top_posts_per_day(events: DataFrame, k: int = 3) -> DataFrame:
    """Per view date, posts ranked by that day's views; ties share a rank.

    The rank filter lets Spark insert a partial per-day top-k before the
    shuffle, so a day's full post list never meets in one task unfiltered.
    """
    daily = (
        events.where(F.col("action") == VIEW)
        .select(F.to_date("event_time").alias("view_date"), "post_id", "event_id")
        .distinct()
        .groupBy("view_date", "post_id")
        .agg(F.count(F.lit(1)).alias("cnt_views"))
    )
    ranked = daily.withColumn(
        "rnk", F.rank().over(Window.partitionBy("view_date").orderBy(F.desc("cnt_views")))
    )
    return ranked.where(F.col("rnk") <= k).select(
        "post_id", "view_date", "cnt_views", F.col("rnk").cast("int")
    )


def monthly_views(events: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Views per 'yyyy-MM' since midnight ``months`` calendar months before as_of."""
    start = F.add_months(_day(as_of), -months).cast("timestamp_ntz")
    return (
        events.where((F.col("action") == VIEW) & (F.col("event_time") >= start))
        .select(F.date_format("event_time", "yyyy-MM").alias("ym"), "event_id")
        .distinct()
        .groupBy("ym")
        .agg(F.count(F.lit(1)).alias("views"))
        .orderBy(F.desc("ym"))
    )


def posts_by_tag_substring(posts: DataFrame, text: str = "fitness", k: int = 20) -> DataFrame:
    """Newest ``k`` posts whose hashtags contain ``text`` anywhere."""
    return _newest_first(posts.where(folded_contains("hashtags", text)), k)


def posts_by_tag_word(posts: DataFrame, query: str = "fitness", k: int = 20) -> DataFrame:
    """Newest ``k`` posts with a query word as a whole word of their hashtags."""
    return _newest_first(posts.where(word_match("hashtags", query)), k)


def member_posts_containing(posts: DataFrame, member_id: int = 5, text: str = "thing") -> DataFrame:
    """All posts of one member whose content contains ``text``, newest first."""
    return _newest_first(
        posts.where((F.col("member_id") == member_id) & folded_contains("content", text)), None
    )


def member_posts_word(
    posts: DataFrame, member_id: int = 5, query: str = "thing", k: int = 20
) -> DataFrame:
    """Newest ``k`` posts of one member with a query word as a whole word."""
    return _newest_first(
        posts.where((F.col("member_id") == member_id) & word_match("content", query)), k
    )


INDEX_FIELDS = ("content", "hashtags")
INDEX_BUCKETS = 32


def _word_bucket(word: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_BUCKETS)).cast("int")


def post_search_index(posts: DataFrame) -> DataFrame:
    """(field, word, post_id, occurrences): how often each word stands in a field of a post.

    Occurrences are summed per post before the shuffle, and the key holds the
    post, so a word that every post has is spread over all tasks.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in INDEX_FIELDS]))
    return (
        posts.select("post_id", texts.alias("t"))
        .select("t.field", F.explode(words_of("t.text")).alias("word"), "post_id")
        .groupBy("field", "word", "post_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def laid_out_by_word(index: DataFrame) -> DataFrame:
    """The index with its ``bucket``, ordered so that one word stands in few files of one bucket.

    To be written partitioned by ``bucket``.  A frequent word may run through
    several files.
    """
    return clustered(index.withColumn("bucket", _word_bucket(F.col("word"))), ["bucket", "word", "field", "post_id"])


def indexed_words(index: DataFrame, field: str, query: str) -> DataFrame:
    """Rows of the stored index for a query's words; only their buckets are read."""
    words = query_words(query)
    if not words:
        return index.where(F.lit(False))
    wanted = index.sparkSession.range(1).select(*[_word_bucket(F.lit(w)) for w in words]).first()
    return index.where(F.col("bucket").isin(sorted(set(wanted))) & F.col("word").isin(words) & (F.col("field") == field))


def posts_by_index(posts: DataFrame, index: DataFrame, field: str, query: str, k: int = 20) -> DataFrame:
    """Newest ``k`` posts with a query word in ``field``, found in the stored index."""
    return _newest_first(posts.join(indexed_words(index, field, query), "post_id", "left_semi"), k)


def post_tags(posts: DataFrame) -> DataFrame:
    """Distinct (post_id, tag): hashtags split at commas and white space,
    one leading '#' removed, lower-cased, empty pieces dropped."""
    pieces = posts.where(F.col("hashtags").isNotNull()).select(
        "post_id", F.explode(F.split("hashtags", r"(?U)[,\s]+")).alias("piece")
    )
    return (
        pieces.select("post_id", F.lower(F.regexp_replace("piece", r"^#", "")).alias("tag"))
        .where(F.length("tag") > 0)
        .distinct()
    )


def hashtag_dictionary(tags: DataFrame) -> DataFrame:
    """(hashtag_id, tag): ids 1, 2, ... in code-point order of the tag."""
    return assign_dense_ids(tags.select("tag").distinct(), ["tag"], "hashtag_id").select(
        "hashtag_id", "tag"
    )


def normalize_hashtags(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tag dictionary and the post-to-tag bridge (post_id, hashtag_id, tag)."""
    tags = post_tags(posts)
    dictionary = hashtag_dictionary(tags)
    bridge = tags.join(dictionary, "tag").select("post_id", "hashtag_id", "tag")
    return dictionary, bridge


def popular_posts_daily(events: DataFrame) -> DataFrame:
    """(dt, post_id, likes, views) over distinct events, by event date."""
    return (
        events.select(
            F.to_date("event_time").alias("dt"), "post_id", "event_id", "action"
        )
        .distinct()
        .groupBy("dt", "post_id")
        .agg(
            F.count_if(F.col("action") == LIKE).alias("likes"),
            F.count_if(F.col("action") == VIEW).alias("views"),
        )
    )


def like_requests(events: DataFrame) -> DataFrame:
    """Like events with a known member and post."""
    return events.where(
        (F.col("action") == LIKE) & F.col("member_id").isNotNull() & F.col("post_id").isNotNull()
    )


def new_likes(requests: DataFrame, likes: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """(member_id, post_id, liked_at) for pairs not already in ``likes``."""
    pairs = requests.select("member_id", "post_id").distinct()
    if likes is not None:
        pairs = pairs.join(likes.select("member_id", "post_id"), ["member_id", "post_id"], "left_anti")
    return pairs.withColumn("liked_at", instant(as_of))


def raise_like_counters(posts: DataFrame, added: DataFrame) -> DataFrame:
    """Posts with ``likes`` raised by the number of new liking members.

    A null counter stays null; likes of unknown posts change nothing.
    """
    per_post = added.groupBy("post_id").agg(F.count(F.lit(1)).alias("_new"))
    return posts.join(per_post, "post_id", "left").withColumn(
        "likes", (F.col("likes") + F.coalesce("_new", F.lit(0))).cast("int")
    ).select(*posts.columns)
