"""Small hand-checked scenarios for the shop, member, hiring, hotel, bank and social jobs.

The rows are made up for these tests; every expected value below was worked
out by hand from them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import bank, hotel, members, shop, social
from ledgerline.sources.tables import (
    ACCOUNTS,
    BOOKINGS,
    MEMBERS,
    ORDER_ITEMS,
    POST_EVENTS,
    POSTS,
    PRODUCTS,
    ROOMS,
    SHOP_ORDERS,
    TRANSFERS,
)

D = dt.date
T = dt.datetime


def person(member_id, name, **values):
    """A member row with the given fields and nothing else."""
    row = dict.fromkeys(MEMBERS.fieldNames()) | {"member_id": member_id, "full_name": name, "username": name} | values
    return tuple(row.values())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_garden_shop(spark):
    """Two gardeners; the pump belongs to nobody's completed order, the hose has a new price."""
    goods = spark.createDataFrame(
        [(31, "hose", "water", Decimal("12.50"), 1, 9, None), (32, "pump", "water", Decimal("80.00"), 0, 0, None),
         (33, "seed mix", "plants", Decimal("2.20"), 1, 400, None)],
        PRODUCTS,
    )
    people = spark.createDataFrame([person(70, "Ines", city="Porto"), person(71, "Olaf", city="Bergen")], MEMBERS)
    orders = spark.createDataFrame(
        [(501, 70, T(2024, 4, 2), "Completed", None), (502, 70, T(2024, 4, 9), "Completed", None),
         (503, 71, T(2024, 5, 1), "Pending", None)],
        SHOP_ORDERS,
    )
    lines = spark.createDataFrame(
        [(1, 501, 31, 2, Decimal("11.00")), (2, 501, 33, 10, Decimal("2.20")), (3, 502, 33, 5, Decimal("2.00")),
         (4, 503, 32, 1, Decimal("80.00"))],
        ORDER_ITEMS,
    )
    # 2 hoses at 12.50; 15 seed mixes at 2.20.
    assert rows(shop.revenue_by_category(orders, lines, goods)) == [("plants", Decimal("33.00")), ("water", Decimal("25.00"))]
    assert rows(shop.spend_per_member(orders, lines, goods)) == [(70, Decimal("58.00"))]
    assert rows(shop.first_order_per_member(orders)) == [(70, 501), (71, 503)]
    assert rows(shop.multi_category_orders(lines, goods)) == [(501,)]
    assert [r.product_id for r in shop.ordered_inactive_products(lines, goods).collect()] == [32]
    assert rows(shop.city_summary(people, orders, lines, goods)) == [
        ("Bergen", 1, Decimal("0.00")), ("Porto", 2, Decimal("58.00"))
    ]


def test_referrals(spark):
    """90 brought 91 and 94, 91 brought 92, 92 brought 93; 95 came alone."""
    links = {90: None, 91: 90, 92: 91, 93: 92, 94: 90, 95: None}
    people = spark.createDataFrame([person(i, f"m{i}", referrer_id=by) for i, by in links.items()], MEMBERS)
    assert rows(members.referral_downline(people, 90)) == [(91, 90, 1), (92, 91, 2), (93, 92, 3), (94, 90, 1)]
    assert rows(members.members_with_referrer(people))[:2] == [(90, "m90", None), (91, "m91", "m90")]


def test_mountain_hut(spark):
    """Stay 9 is asked for while stay 8 holds the bunk; stay 10 begins the day stay 8 ends."""
    huts = spark.createDataFrame([(41, "bunk", "Shared", "Available", 35), (42, "loft", "Private", "Available", 90)], ROOMS)
    guests = spark.createDataFrame([person(1, "hiker"), person(2, "skier")], MEMBERS)
    stays = spark.createDataFrame(
        [(8, 1, 41, D(2024, 8, 10), D(2024, 8, 13), "Confirmed", None), (9, 2, 41, D(2024, 8, 12), D(2024, 8, 14), "Requested", None),
         (10, 2, 41, D(2024, 8, 13), D(2024, 8, 18), "Requested", None)],
        BOOKINGS,
    )
    assert rows(hotel.booking_conflicts(stays).select("booking_id")) == [(9,)]
    outcomes = hotel.booking_outcomes(stays, huts, guests)
    assert {r.booking_id: r.outcome == "Confirmed" for r in outcomes.collect()} == {9: False, 10: True}
    booked, taken = hotel.apply_booking_outcomes(outcomes, stays, huts)
    assert {r.room_id: r.status for r in taken.collect()} == {41: "Occupied", 42: "Available"}
    asked = spark.createDataFrame([(0, 10)], "seq long, booking_id long")
    # Five nights at 35.
    assert rows(hotel.generate_invoices(asked, booked, taken, T(2024, 8, 9))) == [(1, 10, 175, D(2024, 8, 9))]


def test_market_stall_wallets(spark):
    """The baker can pay the miller only after the cafe has paid the baker."""
    wallets = spark.createDataFrame(
        [(21, "baker", Decimal("3.00"), "Active", None), (22, "miller", Decimal("0.50"), "Active", None),
         (23, "cafe", Decimal("40.00"), "Active", None)],
        ACCOUNTS,
    )
    asked = spark.createDataFrame(
        [(1, 21, 22, Decimal("18.00"), None, "x"), (2, 23, 21, Decimal("25.50"), None, "x"), (3, 21, 22, Decimal("18.00"), None, "x")],
        TRANSFERS,
    )
    done = bank.settle_transfers(asked, wallets)
    assert rows(done.select("transfer_id", "outcome")) == [(1, "Insufficient funds"), (2, "Success"), (3, "Success")]
    left = {r.account_id: r.balance for r in bank.settled_balances(wallets, done).collect()}
    assert left == {21: Decimal("10.50"), 22: Decimal("18.50"), 23: Decimal("14.50")}
    # The mean is 20.50.
    assert [r.amount_label for r in bank.transfer_amount_labels(asked).orderBy("transfer_id").collect()] == ["Low", "High", "Low"]


def test_birdwatchers_feed(spark):
    """Two sightings on one morning, one the evening before."""
    posts = spark.createDataFrame(
        [(81, 5, "Heron at the weir", T(2025, 3, 8, 6), 4, "#heron,#river"), (82, 6, "Two owls!", T(2025, 3, 8, 7), 9, "owl"),
         (83, 5, "Empty nest", T(2025, 3, 7, 20), 30, None)],
        POSTS,
    )
    seen = [(81, 6, "view"), (81, 7, "view"), (82, 5, "view"), (82, 7, "like"), (82, 7, "like")]
    events = spark.createDataFrame(
        [(i, post, who, what, T(2025, 3, 8, 9, i), T(2025, 3, 8, 9, i)) for i, (post, who, what) in enumerate(seen)], POST_EVENTS
    )
    now = T(2025, 3, 8, 12)
    assert [r.post_id for r in social.top_liked_today(posts, now).collect()] == [82, 81]
    assert [r.post_id for r in social.posts_by_tag_word(posts, "HERON").collect()] == [81]
    assert rows(social.top_posts_per_day(events).select("post_id")) == [(81,), (82,)]
    added = social.new_likes(social.like_requests(events), None, now)
    assert {r.post_id: r.likes for r in social.raise_like_counters(posts, added).collect()} == {81: 4, 82: 10, 83: 30}
