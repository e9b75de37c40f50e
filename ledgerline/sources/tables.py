"""Declared schemas of the platform's raw tables and typed readers.

Schemas are fixed and never inferred: a file whose columns do not match the
declaration fails at read time instead of silently changing a report.  Ids
are 64-bit, money is decimal, and times are timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEMBERS = _schema(
    ("member_id", _ID), ("username", T.StringType()), ("full_name", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("city", T.StringType()),
    ("referrer_id", _ID), ("years_exp", T.IntegerType()),
    ("expected_salary", T.IntegerType()), ("created_at", _TS),
)
PRODUCTS = _schema(
    ("product_id", _ID), ("name", T.StringType()), ("category", T.StringType()),
    ("price", T.DecimalType(12, 2)), ("is_active", T.ByteType()),
    ("stock_quantity", T.IntegerType()), ("created_at", _TS),
)
SHOP_ORDERS = _schema(
    ("order_id", _ID), ("member_id", _ID), ("order_date", _TS),
    ("status", T.StringType()), ("total_amount", T.DecimalType(15, 2)),
)
ORDER_ITEMS = _schema(
    ("order_item_id", _ID), ("order_id", _ID), ("product_id", _ID),
    ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(12, 2)),
)
POSTS = _schema(
    ("post_id", _ID), ("member_id", _ID), ("content", T.StringType()),
    ("created_at", _TS), ("likes", T.IntegerType()), ("hashtags", T.StringType()),
)
POST_EVENTS = _schema(
    ("event_id", _ID), ("post_id", _ID), ("member_id", _ID),
    ("action", T.StringType()), ("event_time", _TS), ("ingested_at", _TS),
)
ACCOUNTS = _schema(
    ("account_id", _ID), ("full_name", T.StringType()),
    ("balance", T.DecimalType(15, 2)), ("status", T.StringType()), ("opened_at", _TS),
)
TRANSFERS = _schema(
    ("transfer_id", _ID), ("from_account", _ID), ("to_account", _ID),
    ("amount", T.DecimalType(15, 2)), ("requested_at", _TS), ("channel", T.StringType()),
)
ROOMS = _schema(
    ("room_id", _ID), ("room_number", T.StringType()), ("room_type", T.StringType()),
    ("status", T.StringType()), ("price", T.IntegerType()),
)
BOOKINGS = _schema(
    ("booking_id", _ID), ("guest_id", _ID), ("room_id", _ID),
    ("check_in", T.DateType()), ("check_out", T.DateType()),
    ("status", T.StringType()), ("created_at", _TS),
)
JOBS = _schema(
    ("job_id", _ID), ("title", T.StringType()), ("department", T.StringType()),
    ("min_salary", T.IntegerType()), ("max_salary", T.IntegerType()),
    ("posted_at", T.DateType()),
)
APPLICATIONS = _schema(
    ("app_id", _ID), ("candidate_id", _ID), ("job_id", _ID),
    ("apply_date", T.DateType()), ("status", T.StringType()),
)
STUDENTS = _schema(
    ("student_id", _ID), ("full_name", T.StringType()), ("email", T.StringType()),
    ("join_date", T.DateType()),
)
COURSES = _schema(
    ("course_id", _ID), ("title", T.StringType()), ("description", T.StringType()),
    ("price", T.IntegerType()),
)
ENROLLMENTS = _schema(
    ("enrollment_id", _ID), ("student_id", _ID), ("course_id", _ID),
    ("enroll_date", T.DateType()),
)
ENROLLMENT_REQUESTS = _schema(
    ("request_id", _ID), ("student_id", _ID), ("course_id", _ID),
)

SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "posts": POSTS,
    "post_events": POST_EVENTS,
    "accounts": ACCOUNTS,
    "transfers": TRANSFERS,
    "rooms": ROOMS,
    "bookings": BOOKINGS,
    "jobs": JOBS,
    "applications": APPLICATIONS,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
    "enrollment_requests": ENROLLMENT_REQUESTS,
}

# The key column of every keyed table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, in the order named."""
    return [read_table(spark, source_dir, n) for n in names]
