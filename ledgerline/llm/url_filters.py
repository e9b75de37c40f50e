"""Judge web captures by the block-list entries that were in force when they were fetched.

Lists change over time: an entry is added on one date and removed on another.
Dated changes become validity intervals, and each capture is joined with the
intervals of its host and of every domain above it that hold at its fetch time.

A change without a date is ignored.  Of changes on one date a removal comes
last.  Captures without a url or fetch time match nothing.  Repeated captures
are judged each; repeated changes count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, domain, action, dated) changes to (list, domain, valid_from, valid_until) intervals.

    ``action`` is 'add' or 'remove'; the end is exclusive, and null while an
    entry is still listed.
    """
    own = Window.partitionBy("list", "domain").orderBy("dated", "action")
    changes = changes.select("list", F.lower(F.trim("domain")).alias("domain"), "action", F.col("dated").cast("timestamp"))
    return (
        changes.where("dated is not null and action in ('add', 'remove')").distinct()
        .withColumn("valid_until", F.lead("dated").over(own))
        .where("action = 'add' and (valid_until is null or valid_until > dated)")
        .select("list", "domain", F.col("dated").alias("valid_from"), "valid_until")
    )


def host_of(url: str | Column) -> Column:
    """Lower-case host name of a url, without user, port and final dot; '' if it has none."""
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|\s*$)", 1))


def domains_of(host: str | Column) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Captures with ``lists`` (those that listed them at fetch time, sorted) and ``blocked``."""
    intervals = validity_intervals(changes)
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).dropna().distinct()
    domains = asked.withColumn("_domain", F.explode(domains_of(host_of("_url"))))
    in_force = (
        (F.col("_domain") == F.col("domain")) & (F.col("_at") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("_at") < F.col("valid_until")))
    )
    listed = domains.join(intervals, in_force).groupBy("_url", "_at").agg(F.sort_array(F.collect_set("list")).alias("_lists"))
    same = (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_at"))
    lists = F.coalesce("_lists", F.array().cast("array<string>"))
    return (
        captures.join(listed, same, "left").withColumns({"lists": lists, "blocked": F.size(lists) > 0})
        .drop("_url", "_at", "_lists")
    )
