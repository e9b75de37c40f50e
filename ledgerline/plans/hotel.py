"""Hotel jobs: conflicts, bookings, cancellations, invoices and the daily run.

Jobs that change tables write the new tables to ``out_dir`` (never over
their inputs) and return what they report, read back from what was written
where the report is a written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.operators import hotel as ops
from ledgerline.sources.storage import cut_lineage, default_output_dir, join_path, path_exists, run_dir, run_id, write_once
from ledgerline.sources.tables import read_tables, table_path


def _inputs(source_dir: str) -> list[str]:
    return [table_path(source_dir, name) for name in ("bookings", "rooms", "members")]


def booking_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    (bookings,) = read_tables(spark, source_dir, "bookings")
    return ops.booking_conflicts(bookings)


def room_occupancy_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.room_occupancy_by_month(*read_tables(spark, source_dir, "bookings", "rooms"))


def make_bookings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Handle all 'Requested' bookings in id order; write new bookings and rooms."""
    bookings, rooms, members = read_tables(spark, source_dir, "bookings", "rooms", "members")
    out = run_dir(spark, out_dir, "make_bookings", _inputs(source_dir))
    outcomes = cut_lineage(ops.booking_outcomes(bookings, rooms, members))
    new_bookings, new_rooms = ops.apply_booking_outcomes(outcomes, bookings, rooms)
    write_once(new_bookings, join_path(out, "bookings"))
    write_once(new_rooms, join_path(out, "rooms"))
    return outcomes.select("booking_id", "outcome")


def cancel_bookings(
    spark: SparkSession,
    source_dir: str,
    booking_ids: Sequence[int] = (1, 2, 3),
    out_dir: str | None = None,
) -> DataFrame:
    (bookings,) = read_tables(spark, source_dir, "bookings")
    out = run_dir(spark, out_dir, "cancel_bookings", _inputs(source_dir), *booking_ids)
    target = join_path(out, "bookings")
    write_once(ops.cancel_bookings(bookings, booking_ids), target)
    return spark.read.parquet(target)


def release_rooms(
    spark: SparkSession,
    source_dir: str,
    booking_ids: Sequence[int] = (1, 2, 3),
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Cancel the listed bookings, free their rooms, write both tables."""
    bookings, rooms = read_tables(spark, source_dir, "bookings", "rooms")
    clock = resolve_as_of(as_of, bookings, "created_at")
    out = run_dir(spark, out_dir, "release_rooms", _inputs(source_dir), clock, *booking_ids)
    new_bookings, new_rooms = ops.release_rooms(bookings, rooms, booking_ids, clock)
    write_once(new_bookings, join_path(out, "bookings"))
    target = join_path(out, "rooms")
    write_once(new_rooms, target)
    return spark.read.parquet(target)


def _requests_from_list(spark: SparkSession, booking_ids: Sequence[int]) -> DataFrame:
    rows = [(i, int(b)) for i, b in enumerate(booking_ids)]
    return spark.createDataFrame(rows, "seq bigint, booking_id bigint")


def _next_invoice_id(spark: SparkSession, invoices_path: str) -> int:
    """One past the largest invoice id already written (1 for a new table)."""
    if not path_exists(spark, invoices_path):
        return 1
    top = spark.read.parquet(invoices_path).agg(F.max("invoice_id")).first()[0]
    return (top or 0) + 1


def generate_invoices(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    booking_ids: Sequence[int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Invoice each requested booking (default: every Confirmed one) and append them.

    The invoices table under ``out_dir`` gains one folder per day and list of
    bookings; ids continue after the largest one already there, and the same
    list is not invoiced twice on one day.
    """
    bookings, rooms = read_tables(spark, source_dir, "bookings", "rooms")
    clock = resolve_as_of(as_of, bookings, "created_at")
    requests = (
        ops.invoice_requests(bookings)
        if booking_ids is None
        else _requests_from_list(spark, booking_ids)
    )
    out = out_dir or default_output_dir(spark, "generate_invoices")
    invoices_path = join_path(out, "invoices")
    run = run_id(spark, _inputs(source_dir), None if booking_ids is None else list(booking_ids))
    target = join_path(invoices_path, f"generated_date={clock.date()}", f"run={run}")
    if not path_exists(spark, target):
        first_id = _next_invoice_id(spark, invoices_path)
        invoices = ops.generate_invoices(requests, bookings, rooms, clock, first_id)
        write_once(invoices.drop("generated_date"), target)
    return spark.read.parquet(invoices_path).select(
        "invoice_id", "booking_id", "total_amount", "generated_date"
    )


def hotel_daily_run(
    spark: SparkSession,
    source_dir: str,
    cancel_ids: Sequence[int] = (1, 2, 3),
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The hotel's day in one job.

    1. Confirm or reject every 'Requested' booking in id order.
    2. Cancel ``cancel_ids`` and free rooms no future stay holds.
    3. Invoice every booking confirmed after those changes.
    4. Write rooms and bookings to the run's own folder and append the invoices.

    Each step is written once and skipped on a rerun with the same inputs and
    parameters, so a stopped run resumes where it left off.

    Returns one row per request and cancellation and a count of invoices:
    (step, booking_id, outcome).
    """
    bookings, rooms, members = read_tables(spark, source_dir, "bookings", "rooms", "members")
    clock = resolve_as_of(as_of, bookings, "created_at")
    shared = out_dir or default_output_dir(spark, "hotel_daily_run")
    run = run_id(spark, _inputs(source_dir), clock, *cancel_ids)
    out = join_path(shared, "days", f"run={run}")

    outcomes_path = join_path(out, "booking_outcomes")
    write_once(ops.booking_outcomes(bookings, rooms, members), outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    booked, occupied = ops.apply_booking_outcomes(outcomes, bookings, rooms)

    bookings_path, rooms_path = join_path(out, "bookings"), join_path(out, "rooms")
    new_bookings, new_rooms = ops.release_rooms(booked, occupied, cancel_ids, clock)
    write_once(new_bookings, bookings_path)
    write_once(new_rooms, rooms_path)
    final_bookings = spark.read.parquet(bookings_path)
    final_rooms = spark.read.parquet(rooms_path)

    invoices_path = join_path(shared, "invoices", f"generated_date={clock.date()}", f"run={run}")
    if not path_exists(spark, invoices_path):
        invoices = ops.generate_invoices(
            ops.invoice_requests(final_bookings), final_bookings, final_rooms, clock,
            _next_invoice_id(spark, join_path(shared, "invoices")),
        )
        write_once(invoices.drop("generated_date"), invoices_path)

    cancelled = final_bookings.where(
        F.col("booking_id").isin(list(cancel_ids))
    ).select(F.lit("cancel").alias("step"), "booking_id", F.col("status").alias("outcome"))
    invoiced = spark.read.parquet(invoices_path).select(
        F.lit("invoice").alias("step"), "booking_id",
        F.concat(F.lit("invoice "), F.col("invoice_id").cast("string")).alias("outcome"),
    )
    return (
        outcomes.select(F.lit("request").alias("step"), "booking_id", "outcome")
        .unionByName(cancelled)
        .unionByName(invoiced)
    )


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# each job above with its default parameters.  Statuses compare ignoring case
# and accents as lower(strip_accents(...)).  The tests run both and compare.

BOOKING_CONFLICTS_SQL = """
SELECT r.booking_id FROM bookings r
WHERE lower(strip_accents(r.status)) = 'requested'
  AND EXISTS (
    SELECT 1 FROM bookings s
    WHERE lower(strip_accents(s.status)) = 'confirmed' AND s.room_id = r.room_id
      AND s.check_in < r.check_out AND r.check_in < s.check_out)
"""

ROOM_OCCUPANCY_BY_MONTH_SQL = """
WITH nights AS (
  SELECT DISTINCT b.room_id, CAST(unnest(generate_series(b.check_in, b.check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM bookings b
  WHERE lower(strip_accents(b.status)) = 'confirmed' AND b.check_in < b.check_out),
taken AS (
  SELECT strftime(n.night, '%Y-%m') AS month, r.room_type, COUNT(*) AS occupied_nights,
         MIN(day(last_day(n.night))) AS days
  FROM nights n JOIN rooms r ON r.room_id = n.room_id
  GROUP BY 1, 2)
SELECT month, room_type, occupied_nights,
  days * (SELECT COUNT(*) FROM rooms r WHERE r.room_type IS NOT DISTINCT FROM taken.room_type) AS room_nights
FROM taken
"""

# A success occupies the room, so per room only the lowest request that
# passes every check against the stored state can succeed.
MAKE_BOOKINGS_SQL = """
WITH judged AS (
  SELECT r.booking_id, r.room_id,
    CASE
      WHEN rm.room_id IS NULL OR lower(strip_accents(rm.status)) IS DISTINCT FROM 'available'
        THEN 'Room is not available!'
      WHEN EXISTS (
        SELECT 1 FROM bookings s
        WHERE lower(strip_accents(s.status)) = 'confirmed' AND s.room_id = r.room_id
          AND s.check_in < r.check_out AND r.check_in < s.check_out)
        THEN 'Room is already booked for the selected dates!'
      WHEN r.guest_id IS NULL OR r.check_in IS NULL OR r.check_out IS NULL
        OR NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = r.guest_id)
        THEN 'Invalid booking'
    END AS fail
  FROM bookings r LEFT JOIN rooms rm ON rm.room_id = r.room_id
  WHERE lower(strip_accents(r.status)) = 'requested'),
winners AS (SELECT room_id, MIN(booking_id) AS winner FROM judged WHERE fail IS NULL GROUP BY room_id)
SELECT j.booking_id,
       CASE WHEN j.booking_id = w.winner THEN 'Confirmed'
            WHEN j.booking_id > w.winner THEN 'Room is not available!'
            ELSE j.fail END AS outcome
FROM judged j LEFT JOIN winners w ON w.room_id = j.room_id
"""

CANCEL_BOOKINGS_SQL = """
SELECT booking_id, guest_id, room_id, check_in, check_out,
       CASE WHEN booking_id IN (1, 2, 3) THEN 'Cancelled' ELSE status END AS status,
       created_at
FROM bookings
"""

# Without an explicit clock the job runs as of the newest booking.
RELEASE_ROOMS_SQL = """
WITH clock AS (SELECT CAST(MAX(created_at) AS DATE) AS today FROM bookings),
newly AS (
  SELECT booking_id, room_id FROM bookings
  WHERE booking_id IN (1, 2, 3) AND lower(strip_accents(status)) IS DISTINCT FROM 'cancelled'),
after AS (
  SELECT b.room_id, b.check_in,
         CASE WHEN b.booking_id IN (SELECT booking_id FROM newly) THEN 'Cancelled' ELSE b.status END AS status
  FROM bookings b),
held AS (
  SELECT DISTINCT room_id FROM after, clock
  WHERE lower(strip_accents(status)) = 'confirmed' AND check_in > clock.today),
freed AS (
  SELECT DISTINCT room_id FROM newly WHERE room_id NOT IN (SELECT room_id FROM held))
SELECT r.room_id, r.room_number, r.room_type,
       CASE WHEN r.room_id IN (SELECT room_id FROM freed) THEN 'Available' ELSE r.status END AS status,
       r.price
FROM rooms r
"""

GENERATE_INVOICES_SQL = """
WITH clock AS (SELECT CAST(MAX(created_at) AS DATE) AS today FROM bookings),
priced AS (
  SELECT b.booking_id,
         CAST(date_diff('day', b.check_in, b.check_out) AS BIGINT) * CAST(rm.price AS BIGINT) AS total_amount
  FROM bookings b JOIN rooms rm ON rm.room_id = b.room_id
  WHERE b.status = 'Confirmed'
    AND b.check_in IS NOT NULL AND b.check_out IS NOT NULL AND rm.price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY booking_id) AS BIGINT) AS invoice_id,
       booking_id, total_amount, clock.today AS generated_date
FROM priced, clock
"""
