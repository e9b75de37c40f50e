"""Member and job-board jobs: read raw tables from a folder and run one report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.operators import hiring
from ledgerline.operators import members as ops
from ledgerline.sources.storage import default_output_dir, join_path, path_exists, run_dir, run_id, write_once
from ledgerline.sources.tables import read_table, read_tables, table_path


def members_in_city(spark: SparkSession, source_dir: str, city: str = "Hà Nội") -> DataFrame:
    return ops.members_in_city(read_table(spark, source_dir, "members"), city)


def members_missing_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.members_missing_email(read_table(spark, source_dir, "members"))


def members_with_referrer(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.members_with_referrer(read_table(spark, source_dir, "members"))


def members_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    members, orders = read_tables(spark, source_dir, "members", "shop_orders")
    return ops.members_without_orders(members, orders)


def first_members(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    return ops.first_members(read_table(spark, source_dir, "members"), n)


def member_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    members, orders = read_tables(spark, source_dir, "members", "shop_orders")
    return ops.member_sources(members, orders)


def referral_downline(spark: SparkSession, source_dir: str, root: int = 7) -> DataFrame:
    return ops.referral_downline(read_table(spark, source_dir, "members"), root)


def referral_team_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.referral_team_sizes(read_table(spark, source_dir, "members"))


def duplicate_member_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.duplicate_member_emails(read_table(spark, source_dir, "members"))


def add_member_status(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write members with a ``status`` column defaulting to 'active'.

    The column is in the written files, and the copy is registered as a catalog
    table whose later inserts get 'active' when they leave the column out.
    """
    out = run_dir(spark, out_dir, "add_member_status", [table_path(source_dir, "members")])
    location = join_path(out, "members")
    name = table or f"members_{run_id(spark, [], location)}"
    members = read_table(spark, source_dir, "members")
    write_once(members.withColumn("status", F.lit("active")), location)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, status STRING DEFAULT 'active') "
        f"USING parquet LOCATION '{location}'"
    )
    return spark.table(name)


def assign_dense_member_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.assign_dense_member_ids(read_table(spark, source_dir, "members"))


def candidates_in_department(spark: SparkSession, source_dir: str, dept: str = "IT") -> DataFrame:
    members, apps, jobs = read_tables(spark, source_dir, "members", "applications", "jobs")
    return hiring.candidates_in_department(members, apps, jobs, dept)


def jobs_above_any(spark: SparkSession, source_dir: str) -> DataFrame:
    jobs, members = read_tables(spark, source_dir, "jobs", "members")
    return hiring.jobs_above_any(jobs, members)


def jobs_above_all(spark: SparkSession, source_dir: str) -> DataFrame:
    jobs, members = read_tables(spark, source_dir, "jobs", "members")
    return hiring.jobs_above_all(jobs, members)


def jobs_with_salary_range(spark: SparkSession, source_dir: str, floor: int = 1000) -> DataFrame:
    return hiring.jobs_with_salary_range(read_table(spark, source_dir, "jobs"), floor)


def experience_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return hiring.experience_level(read_table(spark, source_dir, "members"))


def fill_missing_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return hiring.fill_missing_phone(read_table(spark, source_dir, "members"))


def shortlist_accepted(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append accepted applications to the shortlist, all or nothing.

    The key check runs before anything is written, over the new rows and those
    already on the shortlist; on a clash the job raises and the shortlist stays
    as it was.  The same insert is not applied twice.
    """
    apps = read_table(spark, source_dir, "applications")
    clock = resolve_as_of(as_of, apps, "apply_date")
    rows = hiring.shortlist_accepted(apps, clock)
    shortlist = join_path(out_dir or default_output_dir(spark, "shortlist"), "shortlisted_candidates")
    run = run_id(spark, [table_path(source_dir, "applications")])
    target = join_path(shortlist, f"selection_date={clock.date()}", f"run={run}")
    if not path_exists(spark, target):
        pairs = rows.select("candidate_id", "job_id")
        if path_exists(spark, shortlist):
            pairs = pairs.unionByName(spark.read.parquet(shortlist).select("candidate_id", "job_id"))
        hiring.check_shortlist_keys(pairs)
        write_once(rows.drop("selection_date"), target)
    return spark.read.parquet(shortlist).select(
        "candidate_id", "job_id", "selection_date"
    )


def shortlist_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to mend before ``shortlist_accepted`` can insert."""
    return hiring.shortlist_clashes(read_table(spark, source_dir, "applications"))


def student_course_view(spark: SparkSession, source_dir: str, view_name: str = "student_course_view") -> DataFrame:
    """Register a replaceable view of who takes which course; it shows later input too."""
    enrollments, students, courses = (table_path(source_dir, t) for t in ("enrollments", "students", "courses"))
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
        SELECT CAST(e.student_id AS BIGINT) AS student_id, CAST(s.full_name AS STRING) AS full_name,
               CAST(s.email AS STRING) AS email, CAST(e.course_id AS BIGINT) AS course_id,
               CAST(c.title AS STRING) AS course_title
        FROM parquet.`{enrollments}` e
        JOIN parquet.`{students}` s ON s.student_id = e.student_id
        JOIN parquet.`{courses}` c ON c.course_id = e.course_id
        """
    )
    return spark.table(view_name)


def candidate_job_view(
    spark: SparkSession, source_dir: str, view_name: str = "candidate_job_view"
) -> DataFrame:
    """Register a replaceable view of applications with names and job titles.

    The view is defined by its SQL text over the table locations, so Spark
    analyses it and lists the files again every time it is read: reading it
    after the inputs change shows the new inputs.  Columns are cast to their
    declared types.
    """
    apps, people, jobs = (table_path(source_dir, t) for t in ("applications", "members", "jobs"))
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
        SELECT CAST(a.app_id AS BIGINT) AS app_id,
               CAST(a.candidate_id AS BIGINT) AS candidate_id,
               CAST(m.full_name AS STRING) AS full_name,
               CAST(m.email AS STRING) AS email,
               CAST(a.job_id AS BIGINT) AS job_id,
               CAST(j.title AS STRING) AS job_title
        FROM parquet.`{apps}` a
        JOIN parquet.`{people}` m ON m.member_id = a.candidate_id
        JOIN parquet.`{jobs}` j ON j.job_id = a.job_id
        """
    )
    return spark.table(view_name)


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# each report above with its default parameters.  Text compares ignoring case
# and accents as lower(strip_accents(...)).  The tests run both and compare.

_CANDIDATES = "(years_exp IS NOT NULL OR expected_salary IS NOT NULL)"

SHORTLIST_CLASHES_SQL = """
SELECT candidate_id, job_id, COUNT(*) AS accepted_applications FROM applications
WHERE lower(strip_accents(status)) = 'accepted' GROUP BY 1, 2
HAVING COUNT(*) > 1 OR candidate_id IS NULL OR job_id IS NULL
"""

STUDENT_COURSE_VIEW_SQL = """
SELECT s.student_id, s.full_name, s.email, c.course_id, c.title AS course_title
FROM enrollments e JOIN students s USING (student_id) JOIN courses c USING (course_id)
"""

MEMBERS_IN_CITY_SQL = """
SELECT * FROM members WHERE lower(strip_accents(city)) = 'ha noi'
"""

MEMBERS_MISSING_EMAIL_SQL = """
SELECT * FROM members WHERE email IS NULL
"""

MEMBERS_WITH_REFERRER_SQL = """
SELECT m.member_id, m.full_name, r.full_name AS referrer_name
FROM members m LEFT JOIN members r ON r.member_id = m.referrer_id
"""

MEMBERS_WITHOUT_ORDERS_SQL = """
SELECT member_id, full_name FROM members m
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.member_id = m.member_id)
"""

FIRST_MEMBERS_SQL = """
SELECT * FROM members ORDER BY member_id LIMIT 2
"""

MEMBER_SOURCES_SQL = """
SELECT member_id, full_name, 'placed_order' AS source FROM members
WHERE member_id IN (SELECT member_id FROM shop_orders)
UNION
SELECT member_id, full_name, 'referred' AS source FROM members WHERE referrer_id IS NOT NULL
"""

# Walks carry their path; reaching a member already on it is a cycle, and
# the query then fails through error().
REFERRAL_DOWNLINE_SQL = """
WITH RECURSIVE walk(referee_id, referrer_id, level, path, cycle) AS (
  SELECT member_id, referrer_id, 1, [CAST(7 AS BIGINT), member_id], member_id = 7
  FROM members WHERE referrer_id = 7
  UNION ALL
  SELECT m.member_id, m.referrer_id, w.level + 1, list_append(w.path, m.member_id),
         list_contains(w.path, m.member_id)
  FROM members m JOIN walk w ON m.referrer_id = w.referee_id
  WHERE NOT w.cycle)
SELECT referee_id, referrer_id,
       CASE WHEN EXISTS (SELECT 1 FROM walk WHERE cycle) THEN error('referral cycle')
            ELSE CAST(level AS INTEGER) END AS level
FROM walk
"""

# Every member with each of its ancestors; a pair is followed once, so cycles end.
REFERRAL_TEAM_SIZES_SQL = """
WITH RECURSIVE edges AS (
  SELECT member_id, referrer_id FROM members WHERE referrer_id <> member_id),
above(member_id, ancestor) AS (
  SELECT member_id, referrer_id FROM edges
  UNION
  SELECT a.member_id, e.referrer_id FROM above a JOIN edges e ON e.member_id = a.ancestor)
SELECT m.member_id,
  (SELECT COUNT(*) FROM edges e WHERE e.referrer_id = m.member_id) AS direct_referrals,
  (SELECT COUNT(*) FROM above a WHERE a.ancestor = m.member_id AND a.member_id <> m.member_id) AS team_size
FROM members m
"""

DUPLICATE_MEMBER_EMAILS_SQL = """
SELECT member_id, email FROM members
WHERE email IS NOT NULL
  AND lower(strip_accents(email)) IN (
    SELECT lower(strip_accents(email)) FROM members WHERE email IS NOT NULL
    GROUP BY 1 HAVING COUNT(*) > 1)
"""

ADD_MEMBER_STATUS_SQL = """
SELECT *, 'active' AS status FROM members
"""

ASSIGN_DENSE_MEMBER_IDS_SQL = """
SELECT member_id,
       CAST(row_number() OVER (ORDER BY created_at ASC NULLS FIRST, member_id ASC) AS BIGINT) AS dense_id
FROM members
"""

CANDIDATES_IN_DEPARTMENT_SQL = """
SELECT member_id, full_name, email, phone, years_exp, expected_salary FROM members m
WHERE EXISTS (
  SELECT 1 FROM applications a JOIN jobs j ON j.job_id = a.job_id
  WHERE a.candidate_id = m.member_id AND lower(strip_accents(j.department)) = 'it')
"""

JOBS_ABOVE_ANY_SQL = f"""
SELECT * FROM jobs
WHERE max_salary > ANY (SELECT expected_salary FROM members WHERE {_CANDIDATES})
"""

JOBS_ABOVE_ALL_SQL = f"""
SELECT * FROM jobs
WHERE min_salary > ALL (SELECT expected_salary FROM members WHERE {_CANDIDATES})
"""

JOBS_WITH_SALARY_RANGE_SQL = """
SELECT * FROM jobs WHERE max_salary <> min_salary AND max_salary >= 1000
"""

EXPERIENCE_LEVEL_SQL = f"""
SELECT member_id AS candidate_id, full_name, years_exp,
       CASE WHEN years_exp < 1 THEN 'Fresher'
            WHEN years_exp BETWEEN 1 AND 3 THEN 'Junior'
            WHEN years_exp BETWEEN 4 AND 6 THEN 'Mid-level'
            ELSE 'Senior' END AS experience_level
FROM members WHERE {_CANDIDATES}
"""

FILL_MISSING_PHONE_SQL = f"""
SELECT member_id AS candidate_id, full_name, email, COALESCE(phone, 'Chưa cung cấp') AS phone,
       years_exp, expected_salary
FROM members WHERE {_CANDIDATES}
"""

# The insert is all or nothing: a repeated or null (candidate, job) key fails it.
SHORTLIST_ACCEPTED_SQL = """
WITH clock AS (SELECT MAX(apply_date) AS as_of FROM applications),
picked AS (
  SELECT candidate_id, job_id FROM applications
  WHERE lower(strip_accents(status)) = 'accepted'),
clash AS (
  SELECT COUNT(*) AS n FROM (
    SELECT candidate_id, job_id FROM picked GROUP BY ALL
    HAVING COUNT(*) > 1 OR candidate_id IS NULL OR job_id IS NULL))
SELECT candidate_id, job_id,
       CASE WHEN clash.n > 0 THEN error('shortlist key clash')
            ELSE CAST(clock.as_of AS DATE) END AS selection_date
FROM picked, clock, clash
"""

CANDIDATE_JOB_VIEW_SQL = """
SELECT a.app_id, a.candidate_id, m.full_name, m.email, a.job_id, j.title AS job_title
FROM applications a
JOIN members m ON m.member_id = a.candidate_id
JOIN jobs j ON j.job_id = a.job_id
"""
