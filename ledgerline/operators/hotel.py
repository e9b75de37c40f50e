"""Hotel operations as bulk jobs: conflicts, bookings, cancellations, invoices.

The front desk handles one request at a time; these operators take a whole
table of requests and return what handling them one by one in id order
would have produced.

Overlap test without pairs.  A request [in, out) overlaps some confirmed stay
of its room exactly when the latest check-out among the room's stays that
start before ``out`` lies after ``in``.  That is a running maximum along the
date axis per room (``prefix_aggregate``), so no request is ever paired with
every stay of a busy room, and a room holding a large share of all bookings
is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import day_of
from ledgerline.functions.text import folded_equals, folded_in
from ledgerline.operators.sequence import assign_dense_ids, prefix_aggregate
from ledgerline.operators.tables import update_from, update_where
from ledgerline.sources.storage import cut_lineage, remove_made

NOT_AVAILABLE = "Room is not available!"
ALREADY_BOOKED = "Room is already booked for the selected dates!"
INVALID = "Invalid booking"
CONFIRMED = "Confirmed"

def _days(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def requests_of(bookings: DataFrame) -> DataFrame:
    return bookings.where(folded_equals("status", "Requested"))


def stays_of(bookings: DataFrame) -> DataFrame:
    return bookings.where(folded_equals("status", "Confirmed"))


def conflict_flags(requests: DataFrame, stays: DataFrame) -> DataFrame:
    """(booking_id, conflict) for every request: overlaps a stay of its room."""
    stay_rows = stays.where(
        F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    ).select(
        "room_id",
        _days("check_in").alias("_pos"),
        F.lit(1).alias("_kind"),
        F.col("booking_id").alias("_id"),
        F.col("check_out").alias("_value"),
        F.lit(None).cast("date").alias("_req_in"),
    )
    req_rows = requests.where(
        F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    ).select(
        "room_id",
        _days("check_out").alias("_pos"),
        F.lit(0).alias("_kind"),
        F.col("booking_id").alias("_id"),
        F.lit(None).cast("date").alias("_value"),
        F.col("check_in").alias("_req_in"),
    )
    scanned = prefix_aggregate(
        stay_rows.unionByName(req_rows),
        key="room_id",
        order=["_pos", "_kind", "_id"],
        value="_value",
        out_col="_latest_out",
        how="max",
    )
    hits = scanned.where(F.col("_kind") == 0).select(
        F.col("_id").alias("booking_id"),
        F.coalesce(F.col("_latest_out") > F.col("_req_in"), F.lit(False)).alias("conflict"),
    )
    return requests.select("booking_id").join(hits, "booking_id", "left").select(
        "booking_id", F.coalesce("conflict", F.lit(False)).alias("conflict")
    )


def booking_conflicts(bookings: DataFrame) -> DataFrame:
    """Requests whose dates overlap a confirmed stay of the same room."""
    flags = conflict_flags(requests_of(bookings), stays_of(bookings))
    return flags.where("conflict").select("booking_id")


def room_occupancy_by_month(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """(month, room_type, occupied_nights, room_nights) of confirmed stays.

    A stay adds only the nights after the latest check-out among the stays of
    its room that begin before it, so overlapping stays count once and no row
    per night is made.  What it adds is cut at the ends of months.
    ``room_nights`` is what all rooms of the type could offer in the month.
    """
    spark = bookings.sparkSession
    made: list[str] = []
    stays = stays_of(bookings).where(F.col("check_in") < F.col("check_out")).select(
        "room_id", "booking_id", "check_in", "check_out"
    )
    seen = prefix_aggregate(
        stays, key="room_id", order=["check_in", "booking_id"], value="check_out", out_col="_taken_until", how="max", made=made
    )
    begin = F.greatest("check_in", "_taken_until")  # greatest leaves out nulls
    new = seen.withColumn("_begin", begin).where(F.col("_begin") < F.col("check_out"))
    months = F.sequence(F.trunc("_begin", "MM"), F.date_sub("check_out", 1), F.expr("interval 1 month"))
    nights = new.select("room_id", "_begin", "check_out", F.explode(months).alias("_month")).select(
        "room_id", "_month",
        F.datediff(F.least("check_out", F.add_months("_month", 1)), F.greatest("_begin", "_month")).cast("long").alias("_nights"),
    )
    # Summed per room before the rooms are joined, so a busy room is one row a month there.
    taken = (
        nights.groupBy("room_id", "_month").agg(F.sum("_nights").alias("_nights"))
        .join(rooms.select("room_id", "room_type"), "room_id")
        .groupBy("_month", "room_type").agg(F.sum("_nights").alias("occupied_nights"))
    )
    offered = rooms.groupBy(F.col("room_type").alias("_type")).agg(F.count(F.lit(1)).alias("_rooms"))
    result = cut_lineage(
        taken.join(offered, F.col("room_type").eqNullSafe(F.col("_type"))).select(
            F.date_format("_month", "yyyy-MM").alias("month"), "room_type", "occupied_nights",
            (F.col("_rooms") * F.day(F.last_day("_month"))).alias("room_nights"),
        )
    )
    remove_made(spark, made)
    return result


def booking_outcomes(bookings: DataFrame, rooms: DataFrame, members: DataFrame) -> DataFrame:
    """(booking_id, room_id, outcome) for every request, as if handled in id order.

    A success makes the room Occupied, which fails the first check of every
    later request for that room, so per room only the lowest eligible request
    can succeed: no sequential loop is needed.
    """
    requests = requests_of(bookings)
    flags = conflict_flags(requests, stays_of(bookings))
    room_state = rooms.select(
        "room_id", folded_equals("status", "Available").alias("_available")
    )
    guests = members.select(F.col("member_id").alias("guest_id"), F.lit(True).alias("_guest"))
    judged = (
        requests.select("booking_id", "guest_id", "room_id", "check_in", "check_out")
        .join(room_state, "room_id", "left")
        .join(flags, "booking_id", "left")
        .join(guests, "guest_id", "left")
        .withColumn(
            "_fail",
            F.when(~F.coalesce("_available", F.lit(False)), F.lit(NOT_AVAILABLE))
            .when(F.col("conflict"), F.lit(ALREADY_BOOKED))
            .when(
                F.col("_guest").isNull() | F.col("check_in").isNull() | F.col("check_out").isNull(),
                F.lit(INVALID),
            ),
        )
    )
    winners = (
        judged.where(F.col("_fail").isNull())
        .groupBy("room_id")
        .agg(F.min("booking_id").alias("_winner"))
    )
    return judged.join(winners, "room_id", "left").select(
        "booking_id",
        "room_id",
        F.when(F.col("booking_id") == F.col("_winner"), F.lit(CONFIRMED))
        .when(F.col("booking_id") > F.col("_winner"), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("_fail"))
        .alias("outcome"),
    )


def apply_booking_outcomes(
    outcomes: DataFrame, bookings: DataFrame, rooms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """New bookings (accepted requests Confirmed) and rooms (taken ones Occupied)."""
    accepted = outcomes.where(F.col("outcome") == CONFIRMED)
    new_bookings = update_from(
        bookings, "booking_id", accepted.select("booking_id", F.lit(CONFIRMED).alias("status")), ["status"]
    )
    new_rooms = update_from(
        rooms, "room_id", accepted.select("room_id", F.lit("Occupied").alias("status")), ["status"]
    )
    return new_bookings, new_rooms


def cancel_bookings(bookings: DataFrame, booking_ids: Sequence[int]) -> DataFrame:
    """Bookings with the listed ones set to Cancelled."""
    return update_where(bookings, F.col("booking_id").isin(list(booking_ids)), {"status": "Cancelled"})


def release_rooms(
    bookings: DataFrame, rooms: DataFrame, booking_ids: Sequence[int], as_of: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Cancel ``booking_ids`` and free their rooms unless a future stay holds them.

    Returns (new bookings, new rooms).  Only bookings that were not already
    cancelled count as a change.  A room is held by a confirmed booking whose
    check-in is after the as-of date; a stay under way does not hold it.
    """
    listed = F.coalesce(F.col("booking_id").isin(list(booking_ids)), F.lit(False))
    newly = listed & ~F.coalesce(folded_equals("status", "Cancelled"), F.lit(False))
    marked = bookings.withColumn("_newly", newly)
    new_bookings = update_where(marked, F.col("_newly"), {"status": "Cancelled"})
    today = day_of(as_of)
    held = stays_of(new_bookings).where(F.col("check_in") > today).select("room_id")
    freed = (
        marked.where("_newly")
        .select("room_id")
        .join(held, "room_id", "left_anti")
        .distinct()
        .withColumn("status", F.lit("Available"))
    )
    return new_bookings.drop("_newly"), update_from(rooms, "room_id", freed, ["status"])


def invoice_requests(bookings: DataFrame) -> DataFrame:
    """Default invoice requests: every booking stored exactly as Confirmed."""
    return bookings.where(F.col("status") == CONFIRMED).select(
        F.col("booking_id").alias("seq"), "booking_id"
    )


def generate_invoices(
    requests: DataFrame,
    bookings: DataFrame,
    rooms: DataFrame,
    as_of: dt.datetime,
    first_invoice_id: int = 1,
) -> DataFrame:
    """One invoice per request (seq, booking_id): nights × the room's price now.

    Requests with an unknown booking or room, or null dates or price, get no
    invoice.  Invoice ids are consecutive in request order.
    """
    stays = bookings.select("booking_id", "room_id", "check_in", "check_out")
    prices = rooms.select("room_id", "price")
    priced = (
        requests.join(stays, "booking_id")
        .join(prices, "room_id")
        .select(
            "seq",
            "booking_id",
            (
                F.datediff("check_out", "check_in").cast("bigint") * F.col("price").cast("bigint")
            ).alias("total_amount"),
        )
        .where(F.col("total_amount").isNotNull())
    )
    numbered = assign_dense_ids(priced, ["seq"], "invoice_id", first_invoice_id)
    return numbered.select(
        "invoice_id",
        "booking_id",
        "total_amount",
        day_of(as_of).alias("generated_date"),
    )


# Integrity rules of the hotel tables.
ROOM_STATUSES = ["Available", "Occupied", "Maintenance"]
BOOKING_STATUSES = ["Pending", "Confirmed", "Cancelled", "Requested"]
ROOM_NUMBER_MAX = 10


def room_status_ok(col: str = "status") -> F.Column:
    return F.coalesce(folded_in(col, ROOM_STATUSES), F.lit(False))


def booking_status_ok(col: str = "status") -> F.Column:
    return F.coalesce(folded_in(col, BOOKING_STATUSES), F.lit(False))
