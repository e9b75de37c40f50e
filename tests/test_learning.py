"""The learning tables: what a load leaves behind, and what a batch of requests adds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerline.plans import learning
from ledgerline.sources.tables import COURSES, ENROLLMENT_REQUESTS, ENROLLMENTS, STUDENTS

D = dt.date(2025, 1, 2)


@pytest.fixture(scope="module")
def raw(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "students": (STUDENTS, [
            (1, "An", "an@x.vn", D), (2, "Bình", "AN@x.vn", D), (3, None, None, D), (4, "Chi", None, D), (5, "Dũng", "an@x.vn ", D),
        ]),
        "courses": (COURSES, [(10, "SQL", None, 0), (11, None, None, -5), (12, "SQL", None, None)]),
        "enrollments": (ENROLLMENTS, [(7, 4, 10, D), (8, 4, 10, None), (9, 99, 12, D), (20, None, 98, D), (21, 1, 11, D)]),
        "enrollment_requests": (ENROLLMENT_REQUESTS, [
            (5, 4, 10), (1, 1, 12), (2, 77, 10), (3, 77, 78), (4, None, None), (6, 1, 12), (7, 3, 78),
        ]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def files(folder):
    return sorted((os.path.join(at, f), os.path.getmtime(os.path.join(at, f))) for at, _, names in os.walk(folder) for f in names)


def test_load_creates_typed_tables_once(spark, raw, out_dir):
    failures = learning.load_learning_tables(spark, raw, out_dir, "learning_test")
    expected = {
        ("students", 1, "duplicate_email"), ("students", 2, "duplicate_email"), ("students", 3, "missing_name"),
        ("courses", 11, "missing_title"), ("courses", 11, "bad_price"),
        ("enrollments", 9, "orphan_student"), ("enrollments", 20, "orphan_course"),
    }
    assert sorted(map(tuple, failures.collect())) == sorted(expected)
    assert spark.table("learning_test.students").schema == STUDENTS
    clean = {name: sorted(r[0] for r in spark.table(f"learning_test.{name}").collect()) for name in learning.LOADED}
    assert clean == {"students": [4, 5], "courses": [10, 12], "enrollments": [7, 8, 21]}
    before = files(out_dir)
    again = learning.load_learning_tables(spark, raw, out_dir, "learning_test")
    assert sorted(map(tuple, again.collect())) == sorted(expected)
    assert files(out_dir) == before
    for name in learning.LOADED:
        spark.sql(f"DROP TABLE learning_test.{name}")


def test_load_goes_on_after_a_stop(spark, raw, out_dir, monkeypatch):
    """A load that stops between two tables is finished by the next run."""
    write = learning.write_checked

    def stop_after_students(spark, out, tables, made):
        write(spark, out, {"students": tables["students"]}, made)
        raise InterruptedError

    monkeypatch.setattr(learning, "write_checked", stop_after_students)
    with pytest.raises(InterruptedError):
        learning.load_learning_tables(spark, raw, out_dir, "learning_stopped")
    monkeypatch.undo()
    assert learning.load_learning_tables(spark, raw, out_dir, "learning_stopped").count() == 7
    assert spark.table("learning_stopped.enrollments").count() == 3
    for name in learning.LOADED:
        spark.sql(f"DROP TABLE learning_stopped.{name}")


def test_enrollments_continue_ids_and_take_defaults(spark, raw, out_dir):
    new = learning.enroll_students(spark, raw, "2025-06-30 23:30:00", out_dir)
    day = dt.date(2025, 6, 30)
    assert sorted(map(tuple, new.collect())) == [
        (7, 4, 10, D, "active"), (8, 4, 10, None, "active"), (9, 99, 12, D, "active"), (20, None, 98, D, "active"),
        (21, 1, 11, D, "active"), (22, 1, 12, day, "active"), (23, None, None, day, "active"), (24, 4, 10, day, "active"),
        (25, 1, 12, day, "active"),
    ]
    (run,) = os.listdir(out_dir)
    refused = spark.read.parquet(os.path.join(out_dir, run, "refused_requests"))
    assert sorted((r.request_id, r.rule) for r in refused.collect()) == [
        (2, "unknown_student"), (3, "unknown_course"), (3, "unknown_student"), (7, "unknown_course"),
    ]
    before = files(out_dir)
    assert learning.enroll_students(spark, raw, "2025-06-30 23:30:00", out_dir).count() == 9
    assert files(out_dir) == before
