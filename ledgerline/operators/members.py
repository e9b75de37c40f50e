"""Member reports: lookups, referrals, sources and uniqueness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions.text import fold, folded_equals
from ledgerline.operators.sequence import assign_dense_ids
from ledgerline.sources.storage import cut_lineage, remove_made


def members_in_city(members: DataFrame, city: str = "Hà Nội") -> DataFrame:
    """Members whose city equals ``city`` ignoring case and accents."""
    return members.where(folded_equals("city", city))


def members_missing_email(members: DataFrame) -> DataFrame:
    """Members whose email is null (blank is not missing)."""
    return members.where(F.col("email").isNull())


def members_with_referrer(members: DataFrame) -> DataFrame:
    """Every member with the full name of its referrer (null when unknown).

    A left self-join on the referrer id; one popular referrer makes that key
    hot on the left side, which adaptive execution splits.
    """
    referrers = members.select(
        F.col("member_id").alias("_ref_id"), F.col("full_name").alias("referrer_name")
    )
    return members.join(
        referrers, members["referrer_id"] == referrers["_ref_id"], "left"
    ).select("member_id", "full_name", "referrer_name")


def members_without_orders(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Members that appear on no order of any status."""
    buyers = orders.select("member_id").distinct()
    return members.join(buyers, "member_id", "left_anti").select("member_id", "full_name")


def first_members(members: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` members with the lowest ids (a top-k, not a full sort)."""
    return members.orderBy("member_id").limit(n)


def member_sources(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (member, name, source): placed an order and/or was referred."""
    buyers = members.join(orders.select("member_id").distinct(), "member_id", "left_semi").select(
        "member_id", "full_name", F.lit("placed_order").alias("source")
    )
    referred = members.where(F.col("referrer_id").isNotNull()).select(
        "member_id", "full_name", F.lit("referred").alias("source")
    )
    return buyers.unionByName(referred).distinct()


def duplicate_member_emails(members: DataFrame) -> DataFrame:
    """Members whose non-null email clashes with another member's.

    Emails compare ignoring case and accents; spaces count.  Clashing keys are
    found with an aggregate (skew-safe) and joined back.
    """
    keyed = members.where(F.col("email").isNotNull()).select(
        "member_id", "email", fold("email").alias("_key")
    )
    clashes = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(clashes.select("_key"), "_key", "left_semi").select("member_id", "email")


def add_member_status(members: DataFrame, default: str = "active") -> DataFrame:
    """Members with a new ``status`` column set to ``default`` for every row."""
    return members.withColumn("status", F.lit(default))


def assign_dense_member_ids(members: DataFrame, start: int = 1) -> DataFrame:
    """Number members start..n by joining time, then id (an auto-increment)."""
    return assign_dense_ids(
        members.select("member_id", "created_at"),
        [F.asc_nulls_first("created_at"), F.asc("member_id")],
        "dense_id",
        start,
    ).select("member_id", "dense_id")


class ReferralCycleError(RuntimeError):
    """The referral walk from the root reached a member on its own path."""


def referral_downline(
    members: DataFrame, root: int = 7, max_levels: int | None = None
) -> DataFrame:
    """Everyone below ``root`` in the referral tree: (referee, referrer, level).

    Breadth-first: each round joins the current frontier to the referral
    edges.  The edges (two columns, members with a referrer) are written once
    to the shared folder and keep their file layout, so a very popular
    referrer's referees stay spread over many tasks: a small frontier is
    broadcast against them, a large one is shuffled with adaptive skew
    splitting.  Each frontier row carries its path; reaching a member already
    on its own path is a cycle and raises.  The frontier is written out every
    level so lineage does not grow with depth.  ``max_levels`` only guards
    against runaway input and raises when exceeded; it never truncates a
    result.
    """
    spark = members.sparkSession
    made: list[str] = []
    edges = cut_lineage(
        members.where(F.col("referrer_id").isNotNull()).select(
            F.col("referrer_id").alias("referrer_id"), F.col("member_id").alias("referee_id")
        ),
        made,
    )
    def written(level_rows: DataFrame) -> tuple[DataFrame, int, int]:
        """Write one level; return it with its row count and cycle count (one job)."""
        watch = Observation()
        observed = level_rows.observe(
            watch,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.array_contains("path", F.col("referee_id"))).alias("cycles"),
        )
        saved = cut_lineage(observed, made)
        return saved, watch.get["rows"], watch.get["cycles"]

    frontier, rows, cycles = written(
        edges.where(F.col("referrer_id") == F.lit(root)).select(
            "referee_id",
            "referrer_id",
            F.lit(1).alias("level"),
            F.array(F.lit(root).cast("bigint")).alias("path"),
        )
    )
    levels = []
    level = 1
    while rows:
        if cycles:
            remove_made(spark, made)
            raise ReferralCycleError(f"referral cycle reached from member {root}")
        levels.append(frontier.select("referee_id", "referrer_id", "level"))
        level += 1
        nxt = frontier.select(
            F.col("referee_id").alias("referrer_id"),
            F.concat("path", F.array("referee_id")).alias("path"),
        ).join(edges, "referrer_id")
        if max_levels is not None and level > max_levels:
            if nxt.limit(1).count():
                remove_made(spark, made)
                raise RuntimeError(f"referral tree deeper than {max_levels} levels")
            break
        frontier, rows, cycles = written(
            nxt.select("referee_id", "referrer_id", F.lit(level).alias("level"), "path")
        )
    out = levels[0] if levels else frontier.select("referee_id", "referrer_id", "level")
    for part in levels[1:]:
        out = out.unionByName(part)
    # One table for the whole downline; the edges and levels are not needed after it.
    result = cut_lineage(out.select("referee_id", "referrer_id", F.col("level").cast("int")))
    remove_made(spark, made)
    return result


def referral_team_sizes(members: DataFrame) -> DataFrame:
    """(member_id, direct_referrals, team_size) for every member.

    A team is everyone below a member in the referral tree, at any depth.  A
    missing, unknown or own id as referrer adds nobody.

    Every member holds the id of an ancestor and the number of members found
    below it so far.  In each round it gives that number to the ancestor and
    takes over the ancestor's own, so the distance doubles: a chain of 100,000
    members takes 17 rounds.  Members whose ancestors have run out drop out, so
    later rounds get smaller.  The numbers for a popular referrer are summed
    before they are shuffled.

    On a cycle nobody runs out of ancestors.  Once the ancestors stay as many
    from one round to the next, they are exactly the members on cycles.  Their
    team is everyone on the cycle and below it.
    """
    spark = members.sparkSession
    made: list[str] = []
    edges = cut_lineage(
        members.where(F.col("referrer_id") != F.col("member_id")).select(
            F.col("member_id").alias("id"), F.col("referrer_id").alias("up")
        ),
        made,
    )
    below = edges.withColumn("n", F.lit(1).cast("long"))
    gains, ancestors = [], None
    while True:
        watch = Observation()
        gain = cut_lineage(
            below.groupBy(F.col("up").alias("id")).agg(F.sum("n").alias("gain"))
            .observe(watch, F.count(F.lit(1)).alias("ancestors")),
            made,
        )
        gains.append(gain.withColumn("direct", F.col("gain") if not gains else F.lit(0).cast("long")))
        found = watch.get["ancestors"]
        if found in (0, ancestors):
            break
        ancestors = found
        above = below.select(F.col("id").alias("up"), F.col("up").alias("further"))
        below = cut_lineage(
            below.join(above, "up").join(gain, "id", "left")
            .select("id", F.col("further").alias("up"), (F.col("n") + F.coalesce("gain", F.lit(0))).alias("n")),
            made,
        )
    sizes = gains[0]
    for gain in gains[1:]:
        sizes = sizes.unionByName(gain)
    sizes = sizes.groupBy("id").agg(F.sum("direct").alias("direct"), F.sum("gain").alias("team"))
    if found:
        sizes = cut_lineage(sizes, made)
        rings = _ring_teams(edges, gains[-1].select("id"), sizes, made)
        sizes = sizes.join(rings, "id", "left").withColumn("team", F.coalesce("ring_team", "team"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    result = cut_lineage(
        members.select("member_id").join(sizes, F.col("member_id") == F.col("id"), "left")
        .select("member_id", count("direct").alias("direct_referrals"), count("team").alias("team_size"))
    )
    remove_made(spark, made)
    return result


def _ring_teams(edges: DataFrame, on_ring: DataFrame, sizes: DataFrame, made: list[str]) -> DataFrame:
    """(id, ring_team) of the members on cycles, who are given by ``on_ring``.

    A cycle is named by its smallest id, which spreads at doubling distance
    until no member learns a smaller one.
    """
    ring = cut_lineage(edges.join(on_ring, "id").withColumn("ring", F.col("id")), made)
    while True:
        watch = Observation()
        above = ring.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("ring").alias("other"))
        ring = cut_lineage(
            ring.join(above, "up")
            .observe(watch, F.count_if(F.col("other") < F.col("ring")).alias("changed"))
            .select("id", F.col("further").alias("up"), F.least("ring", "other").alias("ring")),
            made,
        )
        if not watch.get["changed"]:
            break
    named = ring.select("id", "ring")
    hanging = (
        edges.join(on_ring, "id", "left_anti").join(named.withColumnRenamed("id", "up"), "up").join(sizes, "id", "left")
        .select("ring", (F.lit(1) + F.coalesce("team", F.lit(0))).alias("n"))
    )
    teams = hanging.unionByName(named.select("ring", F.lit(1).cast("long").alias("n"))).groupBy("ring").agg(
        (F.sum("n") - 1).alias("ring_team")
    )
    return named.join(teams, "ring").select("id", "ring_team")
