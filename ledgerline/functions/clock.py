"""The business clock of a run.

Reports that speak of "today" or "the last 30 days" take an explicit
``as_of`` instant.  When a job is run without one it reports as of the end
of the snapshot it reads (the latest timestamp in the table that defines the
period), so reruns and backfills of the same snapshot give the same answer
instead of drifting with the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def resolve_as_of(
    as_of: str | dt.datetime | dt.date | None, snapshot: DataFrame, column: str
) -> dt.datetime:
    """``as_of`` if given, else the latest ``column`` value in ``snapshot``.

    The fallback is one global max aggregate (partial per task, one row to
    the driver).  An empty snapshot falls back to the wall clock.
    """
    if as_of is not None:
        return parse_instant(as_of)
    latest = snapshot.agg(F.max(column).cast("timestamp_ntz")).first()[0]
    if latest is None:
        return dt.datetime.now().replace(microsecond=0)
    return latest


def instant(as_of: dt.datetime | dt.date | str) -> F.Column:
    """``as_of`` as a timestamp-without-zone literal.

    Built from its ISO text, so neither the Python process's nor the Spark
    session's time zone can shift it.
    """
    return F.lit(parse_instant(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(as_of: dt.datetime | dt.date | str) -> F.Column:
    """The calendar date of ``as_of`` as a date literal."""
    return F.lit(parse_instant(as_of).date().isoformat()).cast("date")
