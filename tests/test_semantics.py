"""Edge cases of single operators on small tables built by the tests.

Names, emails and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import fold, fold_text, query_words, word_match
from ledgerline.operators import hotel, members, social
from ledgerline.operators.sequence import assign_dense_ids
from ledgerline.sources.tables import BOOKINGS, MEMBERS, POST_EVENTS, POSTS, ROOMS

D = dt.date
T = dt.datetime


def member_rows(rows):
    """Members from (member_id, city, email, referrer_id, years_exp, expected_salary)."""
    return [
        (m, f"user{m}", f"Name {m}", e, None, c, r, y, s, T(2024, 1, 1) + dt.timedelta(days=m))
        for m, c, e, r, y, s in rows
    ]


def test_fold_matches_python_on_accents_case_and_decomposed_text(spark):
    words = ["Hà Nội", "HÀ NỘI", unicodedata.normalize("NFD", "Hà Nội"), "Đà Nẵng", "Straße", " Hà Nội", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(fold("w")).collect()]
    assert got == [None if w is None else fold_text(w) for w in words]


def test_members_in_city_laws(spark):
    rows = member_rows(
        [
            (1, "Hà Nội", None, None, None, None),
            (2, "Ha Noi", None, None, None, None),
            (3, "HÀ NỘI", None, None, None, None),
            (4, unicodedata.normalize("NFD", "Hà Nội"), None, None, None, None),
            (5, "hanoi", None, None, None, None),
            (6, " Hà Nội", None, None, None, None),
            (7, None, None, None, None, None),
        ]
    )
    df = spark.createDataFrame(rows, MEMBERS)
    got = sorted(r.member_id for r in members.members_in_city(df, "Hà Nội").collect())
    assert got == [1, 2, 3, 4]


def test_duplicate_emails_ignore_case_but_not_spaces(spark):
    rows = member_rows(
        [
            (1, None, "A@x.test", None, None, None),
            (2, None, "a@x.test", None, None, None),
            (3, None, "a@x.test ", None, None, None),
            (4, None, None, None, None, None),
            (5, None, None, None, None, None),
        ]
    )
    df = spark.createDataFrame(rows, MEMBERS)
    assert sorted(r.member_id for r in members.duplicate_member_emails(df).collect()) == [1, 2]


def test_word_search_rules():
    assert query_words("the thing IS a Thing") == ["thing"]
    assert query_words("is to of") == []


def test_word_match_is_whole_word(spark):
    df = spark.createDataFrame(
        [(1, "#Fitness #gym"), (2, "src10"), (3, "src1, other"), (4, "something things"), (5, None)],
        "id int, tags string",
    )

    def hits(q):
        return sorted(r.id for r in df.where(word_match("tags", q)).collect())

    assert hits("fitness") == [1]
    assert hits("src1") == [3]
    assert hits("thing") == []
    assert hits("to is") == []


def test_referral_downline_counts_every_path_and_level(spark):
    rows = member_rows(
        [
            (7, None, None, None, None, None),
            (8, None, None, 7, None, None),
            (9, None, None, 7, None, None),
            (10, None, None, 8, None, None),
            (11, None, None, 10, None, None),
            (12, None, None, 99, None, None),
        ]
    )
    got = sorted(tuple(r) for r in members.referral_downline(spark.createDataFrame(rows, MEMBERS), 7).collect())
    assert got == [(8, 7, 1), (9, 7, 1), (10, 8, 2), (11, 10, 3)]


def test_referral_cycle_fails(spark):
    # 7 -> 8 -> 9 -> 7: member 7 is referred by 9.
    rows = member_rows(
        [(7, None, None, 9, None, None), (8, None, None, 7, None, None), (9, None, None, 8, None, None)]
    )
    with pytest.raises(members.ReferralCycleError):
        members.referral_downline(spark.createDataFrame(rows, MEMBERS), 7).collect()


def test_dense_ids_are_consecutive_in_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k long, t int")
    got = assign_dense_ids(df, ["t", "k"], "dense_id", num_partitions=7).collect()
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.k: r.dense_id for r in got} == want


def serial_bookings(bookings, rooms, member_ids):
    """One-by-one handling of 'Requested' bookings, in booking_id order."""
    status = {r[0]: r[3] for r in rooms}
    stays = [b for b in bookings if fold_text(b[5]) == "confirmed"]
    out = {}
    for b in sorted((b for b in bookings if fold_text(b[5]) == "requested"), key=lambda b: b[0]):
        bid, guest, room, cin, cout = b[:5]
        if room not in status or status[room] is None or fold_text(status[room]) != "available":
            out[bid] = hotel.NOT_AVAILABLE
        elif any(
            s[2] == room and None not in (s[3], s[4], cin, cout) and s[3] < cout and cin < s[4]
            for s in stays
        ):
            out[bid] = hotel.ALREADY_BOOKED
        elif guest is None or guest not in member_ids or cin is None or cout is None:
            out[bid] = hotel.INVALID
        else:
            out[bid] = "Confirmed"
            status[room] = "Occupied"
            stays.append((bid, guest, room, cin, cout, "Confirmed"))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_make_bookings_equals_one_by_one_handling(spark, seed):
    rng = random.Random(seed)
    rooms = [(r, f"R{r}", "Std", rng.choice(["Available", "available", "Occupied", None]), 100) for r in range(1, 6)]
    member_ids = {1, 2, 3}
    bookings = []
    for b in range(1, 80):
        cin = D(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        cout = cin + dt.timedelta(days=rng.randint(-1, 6))
        if rng.random() < 0.05:
            cin = None
        bookings.append(
            (b, rng.choice([1, 2, 3, 4, None]), rng.choice([1, 2, 3, 4, 5, 6]), cin, cout,
             rng.choice(["Requested", "Confirmed", "Pending", "requested"]), None)
        )
    got = hotel.booking_outcomes(
        spark.createDataFrame(bookings, BOOKINGS),
        spark.createDataFrame(rooms, ROOMS),
        spark.createDataFrame(member_rows([(m, None, None, None, None, None) for m in member_ids]), MEMBERS),
    ).collect()
    assert {r.booking_id: r.outcome for r in got} == serial_bookings(bookings, rooms, member_ids)


def test_like_batch_counts_each_pair_once_and_replay_changes_nothing(spark):
    posts = spark.createDataFrame(
        [(1, 1, "a", None, 5, None), (2, 1, "b", None, None, None), (3, 2, "c", None, 0, None)], POSTS
    )
    t = T(2025, 3, 1)
    events = spark.createDataFrame(
        [
            (1, 1, 10, "like", t, t),
            (1, 1, 10, "like", t, t),  # repeated delivery
            (2, 1, 10, "like", t, t),  # same pair again
            (3, 1, 11, "like", t, t),
            (4, 2, 11, "like", t, t),  # null counter stays null
            (5, 9, 11, "like", t, t),  # unknown post: recorded, no counter
            (6, 3, None, "like", t, t),  # anonymous: not a request
            (7, 3, 12, "view", t, t),
        ],
        POST_EVENTS,
    )
    added = social.new_likes(social.like_requests(events), None, t)
    assert added.count() == 4
    raised = social.raise_like_counters(posts, added)
    assert {r.post_id: r.likes for r in raised.collect()} == {1: 7, 2: None, 3: 0}
    again = social.new_likes(social.like_requests(events), added, t)
    assert again.count() == 0


def test_release_rooms_keeps_rooms_held_by_future_stays(spark):
    today = T(2025, 6, 1, 15, 0)
    bookings = spark.createDataFrame(
        [
            (1, 1, 1, D(2025, 5, 30), D(2025, 6, 3), "Confirmed", None),
            (2, 1, 2, D(2025, 6, 5), D(2025, 6, 7), "Confirmed", None),
            (3, 1, 2, D(2025, 6, 10), D(2025, 6, 12), "Confirmed", None),
            (4, 1, 3, D(2025, 6, 10), D(2025, 6, 12), "cancelled", None),
            (5, 1, 1, D(2025, 5, 1), D(2025, 6, 2), "Confirmed", None),
        ],
        BOOKINGS,
    )
    rooms = spark.createDataFrame(
        [(1, "101", "Std", "Occupied", 10), (2, "102", "Std", "Maintenance", 10), (3, "103", "Std", "Occupied", 10)],
        ROOMS,
    )
    new_bookings, new_rooms = hotel.release_rooms(bookings, rooms, [1, 2, 4, 99], today)
    statuses = {r.room_id: r.status for r in new_rooms.collect()}
    # Room 1: its other stay is under way, which does not hold it.  Room 2: a
    # confirmed stay starts after today.  Room 3: booking 4 was already cancelled.
    assert statuses == {1: "Available", 2: "Maintenance", 3: "Occupied"}
    assert {r.booking_id: r.status for r in new_bookings.collect()}[2] == "Cancelled"


def test_generate_invoices_repeats_and_skips_unknowns(spark):
    bookings = spark.createDataFrame(
        [
            (1, 1, 1, D(2025, 6, 1), D(2025, 6, 4), "Pending", None),
            (2, 1, 2, D(2025, 6, 1), D(2025, 6, 2), "Confirmed", None),
            (3, 1, 9, D(2025, 6, 1), D(2025, 6, 2), "Confirmed", None),
            (4, 1, 1, None, D(2025, 6, 2), "Confirmed", None),
        ],
        BOOKINGS,
    )
    rooms = spark.createDataFrame([(1, "1", "S", "Available", 100), (2, "2", "S", "Available", -5)], ROOMS)
    requests = spark.createDataFrame([(0, 2), (1, 1), (2, 3), (3, 2), (4, 4), (5, 77)], "seq long, booking_id long")
    got = hotel.generate_invoices(requests, bookings, rooms, T(2025, 6, 10, 8)).orderBy("invoice_id").collect()
    assert [(r.invoice_id, r.booking_id, r.total_amount) for r in got] == [(1, 2, -5), (2, 1, 300), (3, 2, -5)]
    assert {r.generated_date for r in got} == {D(2025, 6, 10)}


def test_order_totals_of_an_empty_table(spark):
    from ledgerline.operators import shop
    from ledgerline.sources.tables import SHOP_ORDERS

    row = shop.order_totals(spark.createDataFrame([], SHOP_ORDERS)).collect()[0]
    assert tuple(row) == (0, None, None)
    row = shop.order_totals(
        spark.createDataFrame([(1, 1, None, "x", Decimal("1.00")), (2, 1, None, "x", Decimal("2.00")),
                               (3, 1, None, "x", Decimal("2.00")), (4, 1, None, "x", None)], SHOP_ORDERS)
    ).collect()[0]
    assert tuple(row) == (4, Decimal("5.00"), Decimal("1.666667"))


def test_hashtags_split_strip_and_number_in_code_point_order(spark):
    posts = spark.createDataFrame(
        [(1, 1, "", None, 0, "#Fitness, fitness  #Gym"), (2, 1, "", None, 0, "ăn,#b"), (3, 1, "", None, 0, None),
         (4, 1, "", None, 0, " , ")],
        POSTS,
    )
    dictionary, bridge = social.normalize_hashtags(posts)
    assert [tuple(r) for r in dictionary.orderBy("hashtag_id").collect()] == [(1, "b"), (2, "fitness"), (3, "gym"), (4, "ăn")]
    assert sorted(tuple(r) for r in bridge.collect()) == [(1, 2, "fitness"), (1, 3, "gym"), (2, 1, "b"), (2, 4, "ăn")]


def test_trending_posts_same_with_and_without_broadcast(spark, medium_dir):
    from ledgerline.sources.tables import read_tables

    posts, people, events = read_tables(spark, medium_dir, "posts", "members", "post_events")
    as_of = posts.agg(F.max("created_at")).first()[0]
    broadcast = social.trending_posts(posts, people, events, as_of)
    shuffled = social.trending_posts(posts, people, events, as_of, broadcast_rows=0)
    assert [tuple(r) for r in broadcast.collect()] == [tuple(r) for r in shuffled.collect()]
    assert broadcast.count() == 25


def test_added_status_defaults_for_later_inserts(spark, small_dir, out_dir):
    from ledgerline.plans import members as member_jobs

    table = member_jobs.add_member_status(spark, small_dir, out_dir=out_dir, table="members_with_status")
    assert {r.status for r in table.select("status").distinct().collect()} == {"active"}
    spark.sql(
        "INSERT INTO members_with_status (member_id, username) VALUES (999999999, 'new member')"
    )
    row = spark.table("members_with_status").where("member_id = 999999999").first()
    assert row.status == "active"
    spark.sql("DROP TABLE members_with_status")


def test_search_terms_and_values_fold_alike_outside_latin_scripts(spark):
    rows = member_rows(
        [(1, "서울", None, None, None, None), (2, "ŉ town", None, None, None, None), (3, "ʼN TOWN", None, None, None, None)]
    )
    df = spark.createDataFrame(rows, MEMBERS)
    assert [r.member_id for r in members.members_in_city(df, "서울").collect()] == [1]
    assert sorted(r.member_id for r in members.members_in_city(df, "ŉ Town").collect()) == [2, 3]


def serial_release(bookings, rooms, cancel_ids, today):
    """Cancel bookings one at a time, firing the room release after each."""
    status = {b[0]: b[5] for b in bookings}
    room_status = {r[0]: r[3] for r in rooms}
    for bid in cancel_ids:
        if bid not in status or fold_text(status[bid]) == "cancelled":
            continue
        status[bid] = "Cancelled"
        room = next(b[2] for b in bookings if b[0] == bid)
        held = any(
            b[2] == room and fold_text(status[b[0]]) == "confirmed" and b[3] is not None and b[3] > today
            for b in bookings
        )
        if not held and room in room_status:
            room_status[room] = "Available"
    return status, room_status


@pytest.mark.parametrize("seed", range(3))
def test_release_rooms_equals_firing_after_each_cancellation(spark, seed):
    rng = random.Random(seed)
    today = D(2025, 6, 15)
    rooms = [(r, f"R{r}", "Std", rng.choice(["Occupied", "Maintenance", "Available"]), 10) for r in range(1, 6)]
    bookings = []
    for b in range(1, 60):
        cin = today + dt.timedelta(days=rng.randint(-10, 10))
        bookings.append((b, 1, rng.randint(1, 6), cin, cin + dt.timedelta(days=2),
                         rng.choice(["Confirmed", "Confirmed", "Cancelled", "cancelled", "Pending"]), None))
    cancel = rng.sample(range(1, 70), 25)
    want_status, want_rooms = serial_release(bookings, rooms, cancel, today)
    new_bookings, new_rooms = hotel.release_rooms(
        spark.createDataFrame(bookings, BOOKINGS), spark.createDataFrame(rooms, ROOMS), cancel,
        T(2025, 6, 15, 9),
    )
    assert {r.booking_id: r.status for r in new_bookings.collect()} == want_status
    assert {r.room_id: r.status for r in new_rooms.collect()} == want_rooms


@pytest.mark.parametrize("seed", range(3))
def test_like_batch_equals_one_request_at_a_time(spark, seed):
    rng = random.Random(seed)
    posts = [(p, 1, "x", None, rng.choice([None, 0, 3, 10]), None) for p in range(1, 8)]
    t = T(2025, 3, 1)
    events = []
    for e in range(1, 200):
        row = (e, rng.randint(1, 9), rng.choice([None, 1, 2, 3, 4]), rng.choice(["like", "like", "view"]), t, t)
        events.append(row)
        if rng.random() < 0.1:
            events.append(row)  # a repeated delivery
    liked, counters = set(), {p[0]: p[4] for p in posts}
    for e, post, member, action, *_ in sorted(set(events)):
        if action != "like" or member is None or (member, post) in liked:
            continue
        liked.add((member, post))
        if post in counters and counters[post] is not None:
            counters[post] += 1
    requests = social.like_requests(spark.createDataFrame(events, POST_EVENTS))
    added = social.new_likes(requests, None, t)
    assert {(r.member_id, r.post_id) for r in added.collect()} == liked
    raised = social.raise_like_counters(spark.createDataFrame(posts, POSTS), added)
    assert {r.post_id: r.likes for r in raised.collect()} == counters


@pytest.mark.parametrize("how", ["sum", "max"])
def test_prefix_aggregate_over_a_hot_key_matches_brute_force(spark, how):
    from ledgerline.operators.sequence import prefix_aggregate

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 6)  # one key holds most rows
        value = None if rng.random() < 0.1 else rng.randint(-50, 100)
        rows.append((key, rng.randint(0, 400), i, value))
    df = spark.createDataFrame(rows, "k long, pos int, id long, v long")
    got = {
        r.id: r.out
        for r in prefix_aggregate(df, "k", ["pos", "id"], "v", "out", how, num_partitions=7).collect()
    }
    combine = sum if how == "sum" else max
    for key, pos, i, _ in rows:
        earlier = [v for k, p, j, v in rows if k == key and (p, j) < (pos, i) and v is not None]
        assert got[i] == (combine(earlier) if earlier else None)
