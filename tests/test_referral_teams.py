"""Team sizes against walking down from every member."""

from __future__ import annotations

import random

import pytest

from ledgerline.operators.members import referral_team_sizes


def teams(referrers: dict[int, int | None]) -> set[tuple[int, int, int]]:
    below: dict[int, list[int]] = {}
    for member, referrer in referrers.items():
        if referrer is not None and referrer != member:
            below.setdefault(referrer, []).append(member)
    out = set()
    for member in referrers:
        seen, todo = set(), list(below.get(member, []))
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                todo += below.get(at, [])
        out.add((member, len(below.get(member, [])), len(seen - {member})))
    return out


def found(spark, referrers):
    rows = spark.createDataFrame(list(referrers.items()), "member_id long, referrer_id long")
    got = [tuple(r) for r in referral_team_sizes(rows).collect()]
    assert len(got) == len(referrers)
    return set(got)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_referrals(spark, seed):
    """Any member may refer any other, so trees hang on cycles of many lengths."""
    rng = random.Random(seed)
    referrers = {i: rng.choice([None, i, 999_999, *[rng.randrange(300)] * 9]) for i in range(300)}
    assert found(spark, referrers) == teams(referrers)


@pytest.mark.parametrize(
    "referrers",
    [
        {1: None},
        {1: 1, 2: 1, 3: 2},
        {1: 2, 2: 1},
        {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9},  # a tail longer than its cycle
        {**{i: i % 37 + 1 for i in range(1, 38)}, **{i: None for i in range(50, 60)}, 60: 50, 61: 60},  # a cycle without tails
    ],
)
def test_cycles_and_self_referrals(spark, referrers):
    assert found(spark, referrers) == teams(referrers)


def test_chain_of_100_000_members(spark):
    n = 100_000
    rows = spark.range(1, n + 1).selectExpr("id AS member_id", "nullif(id - 1, 0) AS referrer_id")
    sizes = referral_team_sizes(rows)
    assert sizes.where(f"team_size != {n} - member_id OR direct_referrals != int(member_id < {n})").count() == 0
    assert sizes.count() == n
