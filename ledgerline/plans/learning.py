"""Online courses: the learning tables in their own namespace, and new enrollments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.functions.text import fold
from ledgerline.operators import learning as ops
from ledgerline.operators.quality import clashing_value_flag, repeated_key_flag, unknown_reference_flag, with_rules
from ledgerline.operators.tables import register_table
from ledgerline.plans.loading import loaded_failures, write_checked
from ledgerline.sources.storage import join_path, path_exists, remove_made, run_dir, run_id, shared_dir, write_together
from ledgerline.sources.tables import SCHEMAS, read_tables, table_path

LOADED = ("students", "courses", "enrollments")


def load_learning_tables(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """Create the learning tables in a namespace of their own, from raw files that pass the rules.

    Students, courses and enrollments are read with their declared types.
    Passing rows become the typed tables ``students``, ``courses`` and
    ``enrollments`` of ``database``; failing rows go to quarantine with their
    rule.  Returns one row per distinct failure: (table_name, row_id, rule).

    ``database`` is by default named after the state of the raw files, so each
    delivery gets its own.  Tables that exist already are left as they are.  A
    second run over the same files finds everything in place and writes nothing.
    """
    delivery = run_id(spark, [table_path(source_dir, name) for name in LOADED])
    out = join_path(out_dir or join_path(shared_dir(spark), "ledgerline-output"), f"load_learning-{delivery}")
    if not loaded_failures(spark, out, LOADED):
        _check_learning_tables(spark, source_dir, out)
    for name in LOADED:
        location = join_path(out, "clean", name)
        register_table(spark, database or f"learning_{delivery}", name, SCHEMAS[name], location, if_exists="keep")
    return loaded_failures(spark, out, LOADED)


def _check_learning_tables(spark: SparkSession, source_dir: str, out: str) -> None:
    students, courses, enrollments = read_tables(spark, source_dir, *LOADED)
    made: list[str] = []
    s = repeated_key_flag(students, "student_id", "_dup", made)
    s = clashing_value_flag(s, fold("email"), "_same_email", made)
    s = with_rules(
        s,
        {"duplicate_key": F.col("_dup"), "missing_name": F.col("full_name").isNull(), "duplicate_email": F.col("_same_email")},
    )
    c = repeated_key_flag(courses, "course_id", "_dup", made)
    c = with_rules(c, {"duplicate_key": F.col("_dup"), "missing_title": F.col("title").isNull(), "bad_price": F.col("price") < 0})
    e = repeated_key_flag(enrollments, "enrollment_id", "_dup", made)
    e = unknown_reference_flag(e, "student_id", students, "student_id", "_no_student", made)
    e = unknown_reference_flag(e, "course_id", courses, "course_id", "_no_course", made)
    e = with_rules(
        e, {"duplicate_key": F.col("_dup"), "orphan_student": F.col("_no_student"), "orphan_course": F.col("_no_course")}
    )
    write_checked(spark, out, dict(zip(LOADED, (s, c, e), strict=True)), made)


def enroll_students(
    spark: SparkSession, source_dir: str, as_of: str | dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Append a batch of enrollment requests; return the new enrollments table.

    Requests for unknown students or courses are refused.  The new table and
    the refused requests, with the reference that failed, are written in one
    commit.  Running the same batch again adds nothing.
    """
    names = ("enrollments", "enrollment_requests", "students", "courses")
    enrollments, requests, students, courses = read_tables(spark, source_dir, *names)
    clock = resolve_as_of(as_of, enrollments, "enroll_date")
    out = run_dir(spark, out_dir, "enroll_students", [table_path(source_dir, name) for name in names], clock)
    if not path_exists(spark, out):
        made: list[str] = []
        judged = ops.judged_requests(requests, students, courses, made)
        new = ops.enroll(enrollments, judged, clock, made)
        write_together({"enrollments": new, "refused_requests": ops.refused_requests(judged)}, out)
        remove_made(spark, made)
    return spark.read.schema(ops.WITH_STATUS).parquet(join_path(out, "enrollments"))


# Reference SQL (DuckDB, over the raw tables as views of the same names).

LOAD_LEARNING_TABLES_SQL = """
WITH s AS (
  SELECT *, COUNT(*) OVER (PARTITION BY student_id) AS same_id,
         COUNT(email) OVER (PARTITION BY lower(strip_accents(email))) AS same_email FROM students),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY course_id) AS same_id FROM courses),
e AS (SELECT *, COUNT(*) OVER (PARTITION BY enrollment_id) AS same_id FROM enrollments)
SELECT 'students' AS table_name, student_id AS row_id, 'duplicate_key' AS rule FROM s WHERE student_id IS NULL OR same_id > 1
UNION SELECT 'students', student_id, 'missing_name' FROM s WHERE full_name IS NULL
UNION SELECT 'students', student_id, 'duplicate_email' FROM s WHERE same_email > 1
UNION SELECT 'courses', course_id, 'duplicate_key' FROM c WHERE course_id IS NULL OR same_id > 1
UNION SELECT 'courses', course_id, 'missing_title' FROM c WHERE title IS NULL
UNION SELECT 'courses', course_id, 'bad_price' FROM c WHERE price < 0
UNION SELECT 'enrollments', enrollment_id, 'duplicate_key' FROM e WHERE enrollment_id IS NULL OR same_id > 1
UNION SELECT 'enrollments', enrollment_id, 'orphan_student' FROM e
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
UNION SELECT 'enrollments', enrollment_id, 'orphan_course' FROM e
  WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
"""

# Without an as_of, new enrollments take the latest stored date.
ENROLL_STUDENTS_SQL = """
WITH accepted AS (
  SELECT * FROM enrollment_requests r
  WHERE (r.student_id IS NULL OR EXISTS (SELECT 1 FROM students s WHERE s.student_id = r.student_id))
    AND (r.course_id IS NULL OR EXISTS (SELECT 1 FROM courses c WHERE c.course_id = r.course_id)))
SELECT enrollment_id, student_id, course_id, enroll_date, 'active' AS status FROM enrollments
UNION ALL
SELECT (SELECT COALESCE(MAX(enrollment_id), 0) FROM enrollments) + row_number() OVER (ORDER BY request_id),
       student_id, course_id, (SELECT MAX(enroll_date) FROM enrollments), 'active'
FROM accepted
"""
