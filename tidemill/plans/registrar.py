"""Registrar queries: students, professors, courses, teaching and transcripts.

Tables (a dict of DataFrames):

- ``student``: id, name
- ``professor``: id, name
- ``course``: crsCode, deptId
- ``teaching``: crsCode, semester, profId
- ``transcript``: studId, crsCode, semester

No keys are declared, so every query keeps duplicates as plain SQL would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


def student_by_id(r: Tables, student_id: int) -> DataFrame:
    return r["student"].where(F.col("id") == student_id).select("name")


def students_in_range(r: Tables, lo: int, hi: int) -> DataFrame:
    return r["student"].where(F.col("id").between(lo, hi)).select("name")


def course_takers(r: Tables, crs_code: str) -> DataFrame:
    """One name per transcript row of the course."""
    took = r["transcript"].where(F.col("crsCode") == crs_code).select(F.col("studId").alias("id"))
    return r["student"].join(took, "id").select("name")


def professor_students(r: Tables, professor: str) -> DataFrame:
    """Students taught by the named professor, matched on course and semester."""
    prof = r["professor"].where(F.col("name") == professor).select(F.col("id").alias("profId"))
    taught = r["teaching"].join(prof, "profId").select("crsCode", "semester")
    took = r["transcript"].join(taught, ["crsCode", "semester"]).select(F.col("studId").alias("id"))
    return r["student"].join(took, "id").select("name")


def _dept_courses(r: Tables, dept: str) -> DataFrame:
    return r["course"].where(F.col("deptId") == dept).select("crsCode")


def took_but_not(r: Tables, dept: str, other: str) -> DataFrame:
    """Transcript rows in ``dept`` courses of students whose id is NOT IN the student ids
    of ``other``'s transcript rows, with SQL semantics: one null id there empties the result.

    Written as an anti join on non-null ids plus a scalar null check, instead of
    the null-aware anti join Spark would otherwise broadcast.
    """
    rows = r["transcript"].join(_dept_courses(r, dept), "crsCode", "left_semi")
    took = r["student"].join(rows.select(F.col("studId").alias("id")), "id").select("id", "name")
    excluded = r["transcript"].join(_dept_courses(r, other), "crsCode", "left_semi").select(F.col("studId").alias("id"))
    has_null = excluded.select(F.max(F.col("id").isNull().cast("int"))).scalar()
    # Distinct ids first: the anti join needs each excluded id once, however many rows it has.
    kept = took.join(excluded.where(F.col("id").isNotNull()).distinct(), "id", "left_anti")
    return kept.where(F.coalesce(has_null, F.lit(0)) == 0).select("name")


def took_all_courses(r: Tables, dept: str) -> DataFrame:
    """As coded: per name, transcript rows in ``dept`` courses equal to the number of its course rows."""
    rows = r["transcript"].join(_dept_courses(r, dept), "crsCode", "left_semi")
    per_name = r["student"].join(rows.select(F.col("studId").alias("id")), "id").groupBy("name").agg(
        F.count(F.lit(1)).alias("n")
    )
    needed = _dept_courses(r, dept).select(F.count(F.lit(1))).scalar()
    return per_name.where(F.col("n") == needed).select("name")


def took_all_courses_division(r: Tables, dept: str) -> DataFrame:
    """Relational division: students whose distinct courses include every ``dept`` course.

    Distinct (student, course) pairs are counted per student and compared
    with the number of distinct department courses; a department without
    courses is contained in every set, so every student qualifies.
    """
    courses = _dept_courses(r, dept).distinct()
    pairs = r["transcript"].join(courses, "crsCode", "left_semi").select(F.col("studId").alias("id"), "crsCode").distinct()
    per_student = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    needed = courses.select(F.count(F.lit(1))).scalar()
    s = r["student"].join(per_student, "id", "left")
    return s.where(F.coalesce(F.col("n"), F.lit(0)) == needed).select("id", "name")
