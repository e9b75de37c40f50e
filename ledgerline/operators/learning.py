"""Course enrollments: refusing bad requests and appending the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.quality import clean_rows, quarantined_rows, unknown_reference_flag, with_rules
from ledgerline.operators.sequence import assign_dense_ids
from ledgerline.operators.tables import apply_defaults, insert_rows
from ledgerline.sources.tables import ENROLLMENTS

ACTIVE = "active"
WITH_STATUS = T.StructType([*ENROLLMENTS.fields, T.StructField("status", T.StringType())])


def judged_requests(requests: DataFrame, students: DataFrame, courses: DataFrame, made: list[str]) -> DataFrame:
    """Requests with the references that fail; a null id passes."""
    judged = unknown_reference_flag(requests, "student_id", students, "student_id", "_no_student", made)
    judged = unknown_reference_flag(judged, "course_id", courses, "course_id", "_no_course", made)
    return with_rules(judged, {"unknown_student": F.col("_no_student"), "unknown_course": F.col("_no_course")})


def refused_requests(judged: DataFrame) -> DataFrame:
    """(request_id, student_id, course_id, rule), one row for each reference that fails."""
    return quarantined_rows(judged, ["request_id", "student_id", "course_id"])


def enroll(enrollments: DataFrame, judged: DataFrame, as_of: dt.datetime, made: list[str]) -> DataFrame:
    """The enrollments with every accepted request appended.

    New rows continue the stored ids in the order of the requests.  They take
    the date of ``as_of``, and every row the status 'active'.  Stored rows keep
    all else.
    """
    last = enrollments.agg(F.max("enrollment_id")).first()[0] or 0
    accepted = clean_rows(judged, ["request_id", "student_id", "course_id"])
    numbered = assign_dense_ids(accepted, ["request_id"], "enrollment_id", last + 1, made=made).drop("request_id")
    defaults = {"enroll_date": "now", "status": ACTIVE}
    stored = apply_defaults(enrollments, WITH_STATUS, defaults, as_of)
    return insert_rows(stored, apply_defaults(numbered, WITH_STATUS, defaults, as_of))
