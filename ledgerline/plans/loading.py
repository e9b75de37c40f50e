"""Loaders: read raw tables with declared schemas, check them, write clean tables.

Each loader reads its raw files with the declared column types, evaluates
the domain's integrity rules on every row as read (references are checked
against all rows read, failing ones included), writes passing rows
unchanged to ``<out_dir>/clean/<table>`` and failing rows with their rule to
``<out_dir>/quarantine/<table>``, and returns one row per distinct failure:
(table_name, row_id, rule).

Only the keys and references that break a rule are brought to the rows, so the
tables are not shuffled.  The flagged tables are materialised once in the shared
checkpoint folder so that the clean and quarantine writes do not evaluate the
rules twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import fold
from ledgerline.operators import hotel
from ledgerline.operators.quality import (
    clashing_value_flag,
    clean_rows,
    failures,
    quarantined_rows,
    repeated_key_flag,
    unknown_reference_flag,
    with_rules,
)
from ledgerline.sources.storage import cut_lineage, default_output_dir, join_path, path_exists, remove_made, write_once
from ledgerline.sources.tables import KEYS, SCHEMAS, read_table

FAILURE_COLUMNS = ["table_name", "row_id", "rule"]


def write_checked(spark: SparkSession, out: str, flagged: Mapping[str, DataFrame], made: list[str]) -> None:
    """Write the clean and the quarantined rows, and remove the scratch tables in ``made``."""
    for name, df in flagged.items():
        cols = SCHEMAS[name].fieldNames()
        df = cut_lineage(df, made)
        write_once(clean_rows(df, cols), join_path(out, "clean", name))
        write_once(quarantined_rows(df, cols), join_path(out, "quarantine", name))
    # They fed only the clean and quarantine writes.
    remove_made(spark, made)


def loaded_failures(spark: SparkSession, out: str, names: Sequence[str]) -> DataFrame | None:
    """The distinct failures of a finished load, or None if a table of it isn't written yet."""
    parts = []
    for name in names:
        path = join_path(out, "quarantine", name)
        if not path_exists(spark, path):
            return None
        parts.append(failures(spark.read.parquet(path), name, KEYS[name]))
    return reduce(DataFrame.unionByName, parts).select(*FAILURE_COLUMNS)


def _finish(spark: SparkSession, out: str, flagged: Mapping[str, DataFrame], made: list[str]) -> DataFrame:
    write_checked(spark, out, flagged, made)
    return loaded_failures(spark, out, list(flagged))


def _rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return with_rules(df, rules)


def load_commerce_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products, order headers and order lines: keys, names and references."""
    out = out_dir or default_output_dir(spark, "load_commerce")
    made: list[str] = []
    products = read_table(spark, source_dir, "products")
    orders = read_table(spark, source_dir, "shop_orders")
    items = read_table(spark, source_dir, "order_items")

    p = repeated_key_flag(products, "product_id", "_dup", made)
    p = _rules(p, {"duplicate_key": F.col("_dup"), "missing_name": F.col("name").isNull()})
    o = repeated_key_flag(orders, "order_id", "_dup", made)
    o = _rules(o, {"duplicate_key": F.col("_dup")})
    i = repeated_key_flag(items, "order_item_id", "_dup", made)
    i = unknown_reference_flag(i, "order_id", orders, "order_id", "_no_order", made)
    i = unknown_reference_flag(i, "product_id", products, "product_id", "_no_product", made)
    i = _rules(
        i,
        {
            "duplicate_key": F.col("_dup"),
            "orphan_order": F.col("_no_order"),
            "orphan_product": F.col("_no_product"),
        },
    )
    return _finish(spark, out, {"products": p, "shop_orders": o, "order_items": i}, made)


def load_social_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members, posts and post events: collapse copies, keys and authors."""
    out = out_dir or default_output_dir(spark, "load_social")
    made: list[str] = []
    members = read_table(spark, source_dir, "members")
    posts = read_table(spark, source_dir, "posts")
    events = read_table(spark, source_dir, "post_events")

    m = _rules(repeated_key_flag(members, "member_id", "_dup", made), {"duplicate_key": F.col("_dup")})
    p = repeated_key_flag(posts, "post_id", "_dup", made)
    p = unknown_reference_flag(p, "member_id", members, "member_id", "_no_member", made)
    p = _rules(p, {"duplicate_key": F.col("_dup"), "orphan_member": F.col("_no_member")})
    return _finish(spark, out, {"members": m, "posts": p, "post_events": _collapsed_events(events, made)}, made)


def _collapsed_events(events: DataFrame, made: list[str]) -> DataFrame:
    """Post events with repeated deliveries kept once, flagged per event id.

    The distinct over whole rows aggregates map-side first, so exact copies
    collapse before any shuffle.  Ids whose distinct rows differ (or a null id)
    fail the key rule on every such row.
    """
    distinct_rows = cut_lineage(events.distinct(), made)
    flagged = repeated_key_flag(distinct_rows, "event_id", "_dup", made)
    return _rules(flagged, {"duplicate_key": F.col("_dup")})


def load_hotel_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rooms and bookings: keys, room numbers, statuses, prices, guests, rooms."""
    out = out_dir or default_output_dir(spark, "load_hotel")
    made: list[str] = []
    rooms = read_table(spark, source_dir, "rooms")
    bookings = read_table(spark, source_dir, "bookings")
    members = read_table(spark, source_dir, "members")

    r = repeated_key_flag(rooms, "room_id", "_dup", made)
    r = clashing_value_flag(r, fold("room_number"), "_same_number", made)
    r = _rules(
        r,
        {
            "duplicate_key": F.col("_dup"),
            "bad_room_number": F.col("room_number").isNull()
            | (F.length("room_number") > hotel.ROOM_NUMBER_MAX)
            | F.col("_same_number"),
            "missing_type": F.col("room_type").isNull(),
            "bad_status": ~hotel.room_status_ok("status"),
            "bad_price": F.col("price").isNull() | (F.col("price") < 0),
        },
    )
    b = repeated_key_flag(bookings, "booking_id", "_dup", made)
    b = unknown_reference_flag(b, "guest_id", members, "member_id", "_no_guest", made)
    b = unknown_reference_flag(b, "room_id", rooms, "room_id", "_no_room", made)
    b = _rules(
        b,
        {
            "duplicate_key": F.col("_dup"),
            "bad_guest": F.col("guest_id").isNull() | F.col("_no_guest"),
            "bad_room": F.col("room_id").isNull() | F.col("_no_room"),
            "missing_dates": F.col("check_in").isNull() | F.col("check_out").isNull(),
            "bad_status": ~hotel.booking_status_ok("status"),
        },
    )
    return _finish(spark, out, {"rooms": r, "bookings": b}, made)


def load_bank_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts and transfer requests: keys and account references."""
    out = out_dir or default_output_dir(spark, "load_bank")
    made: list[str] = []
    accounts = read_table(spark, source_dir, "accounts")
    transfers = read_table(spark, source_dir, "transfers")

    a = _rules(repeated_key_flag(accounts, "account_id", "_dup", made), {"duplicate_key": F.col("_dup")})
    t = repeated_key_flag(transfers, "transfer_id", "_dup", made)
    t = unknown_reference_flag(t, "from_account", accounts, "account_id", "_no_from", made)
    t = unknown_reference_flag(t, "to_account", accounts, "account_id", "_no_to", made)
    t = _rules(
        t, {"duplicate_key": F.col("_dup"), "orphan_account": F.col("_no_from") | F.col("_no_to")}
    )
    return _finish(spark, out, {"accounts": a, "transfers": t}, made)


def load_hiring_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members (candidates), jobs and applications: keys and references."""
    out = out_dir or default_output_dir(spark, "load_hiring")
    made: list[str] = []
    members = read_table(spark, source_dir, "members")
    jobs = read_table(spark, source_dir, "jobs")
    apps = read_table(spark, source_dir, "applications")

    m = _rules(repeated_key_flag(members, "member_id", "_dup", made), {"duplicate_key": F.col("_dup")})
    j = _rules(repeated_key_flag(jobs, "job_id", "_dup", made), {"duplicate_key": F.col("_dup")})
    a = repeated_key_flag(apps, "app_id", "_dup", made)
    a = unknown_reference_flag(a, "candidate_id", members, "member_id", "_no_candidate", made)
    a = unknown_reference_flag(a, "job_id", jobs, "job_id", "_no_job", made)
    a = _rules(
        a,
        {
            "duplicate_key": F.col("_dup"),
            "orphan_candidate": F.col("_no_candidate"),
            "orphan_job": F.col("_no_job"),
        },
    )
    return _finish(spark, out, {"members": m, "jobs": j, "applications": a}, made)


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# the failures each loader reports: one row per distinct (table, key, rule).


def _duplicate_key_sql(table: str, key: str, source: str | None = None) -> str:
    rows = source or table
    return f"""
SELECT '{table}' AS table_name, {key} AS row_id, 'duplicate_key' AS rule FROM {rows}
WHERE {key} IS NULL OR {key} IN (SELECT {key} FROM {rows} GROUP BY {key} HAVING COUNT(*) > 1)"""


def _orphan_sql(table: str, key: str, ref: str, parent: str, parent_key: str, rule: str) -> str:
    return f"""
SELECT '{table}', {key}, '{rule}' FROM {table} c
WHERE c.{ref} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{ref})"""


LOAD_COMMERCE_TABLES_SQL = "\nUNION\n".join([
    _duplicate_key_sql("products", "product_id"),
    "SELECT 'products', product_id, 'missing_name' FROM products WHERE name IS NULL",
    _duplicate_key_sql("shop_orders", "order_id"),
    _duplicate_key_sql("order_items", "order_item_id"),
    _orphan_sql("order_items", "order_item_id", "order_id", "shop_orders", "order_id", "orphan_order"),
    _orphan_sql("order_items", "order_item_id", "product_id", "products", "product_id", "orphan_product"),
])

LOAD_SOCIAL_TABLES_SQL = "\nUNION\n".join([
    _duplicate_key_sql("members", "member_id"),
    _duplicate_key_sql("posts", "post_id"),
    _orphan_sql("posts", "post_id", "member_id", "members", "member_id", "orphan_member"),
    _duplicate_key_sql("post_events", "event_id", "(SELECT DISTINCT * FROM post_events)"),
])

_ROOM_STATUSES = "('available', 'occupied', 'maintenance')"
_BOOKING_STATUSES = "('pending', 'confirmed', 'cancelled', 'requested')"

LOAD_HOTEL_TABLES_SQL = "\nUNION\n".join([
    _duplicate_key_sql("rooms", "room_id"),
    """
SELECT 'rooms', room_id, 'bad_room_number' FROM rooms
WHERE room_number IS NULL OR length(room_number) > 10
   OR lower(strip_accents(room_number)) IN (
     SELECT lower(strip_accents(room_number)) FROM rooms WHERE room_number IS NOT NULL
     GROUP BY 1 HAVING COUNT(*) > 1)""",
    "SELECT 'rooms', room_id, 'missing_type' FROM rooms WHERE room_type IS NULL",
    f"""
SELECT 'rooms', room_id, 'bad_status' FROM rooms
WHERE status IS NULL OR lower(strip_accents(status)) NOT IN {_ROOM_STATUSES}""",
    "SELECT 'rooms', room_id, 'bad_price' FROM rooms WHERE price IS NULL OR price < 0",
    _duplicate_key_sql("bookings", "booking_id"),
    """
SELECT 'bookings', booking_id, 'bad_guest' FROM bookings b
WHERE guest_id IS NULL OR NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = b.guest_id)""",
    """
SELECT 'bookings', booking_id, 'bad_room' FROM bookings b
WHERE room_id IS NULL OR NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = b.room_id)""",
    """
SELECT 'bookings', booking_id, 'missing_dates' FROM bookings
WHERE check_in IS NULL OR check_out IS NULL""",
    f"""
SELECT 'bookings', booking_id, 'bad_status' FROM bookings
WHERE status IS NULL OR lower(strip_accents(status)) NOT IN {_BOOKING_STATUSES}""",
])

LOAD_BANK_TABLES_SQL = "\nUNION\n".join([
    _duplicate_key_sql("accounts", "account_id"),
    _duplicate_key_sql("transfers", "transfer_id"),
    _orphan_sql("transfers", "transfer_id", "from_account", "accounts", "account_id", "orphan_account"),
    _orphan_sql("transfers", "transfer_id", "to_account", "accounts", "account_id", "orphan_account"),
])

LOAD_HIRING_TABLES_SQL = "\nUNION\n".join([
    _duplicate_key_sql("members", "member_id"),
    _duplicate_key_sql("jobs", "job_id"),
    _duplicate_key_sql("applications", "app_id"),
    _orphan_sql("applications", "app_id", "candidate_id", "members", "member_id", "orphan_candidate"),
    _orphan_sql("applications", "app_id", "job_id", "jobs", "job_id", "orphan_job"),
])
