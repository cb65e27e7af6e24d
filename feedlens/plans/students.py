"""Student reports over the mark and student feeds.

Marks are summed per student in 64 bits (so totals never wrap), the current
standard is the one on the student's latest valid mark line, and names and
cities come from the latest student line or default to ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.aggregates import lookup, top_k_per_group
from feedlens.sources.dimensions import load_students
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds, ingest, rejected_lines
from feedlens.sources.layouts import MARKS, STUDENTS

# Name and city given to a student with no usable student line.
UNKNOWN_STUDENT = "unknown"


def mark_summary(marks: DataFrame) -> DataFrame:
    """Per student: number of marks, 64-bit total, and standard of the latest line.

    Lines are first summed per student and standard, with numbers only, which
    needs no sort; the standard of the latest line is then chosen among those few rows.
    """
    per_standard = marks.groupBy("student_id", "standard").agg(
        F.count("*").alias("n_marks"),
        F.sum(F.col("marks").cast("long")).alias("total_marks"),
        F.max("line_id").alias("last_line"),
    )
    return per_standard.groupBy("student_id").agg(
        F.sum("n_marks").alias("n_marks"),
        F.sum("total_marks").alias("total_marks"),
        F.max_by("standard", "last_line").alias("standard"),
    )


@dataclass(frozen=True)
class StudentTotals:
    """All outputs of the student totals job."""

    report: DataFrame
    rejected: DataFrame


def shared_mark_summary(f: Feeds) -> DataFrame:
    """Per-student mark summary, shared by the student reports."""
    return f.shared("mark_summary", lambda: mark_summary(f.valid(MARKS, "student_id", "marks", "standard", "line_id")))


def name_students(summary: DataFrame, student_lines: DataFrame) -> DataFrame:
    """Totals with name and city of the latest student line (or ``unknown``), largest total first."""
    named = lookup(
        summary.select("student_id", "total_marks", "standard"),
        load_students(student_lines),
        "student_id",
        {"name": UNKNOWN_STUDENT, "city": UNKNOWN_STUDENT},
    )
    return named.orderBy(F.desc("total_marks"), F.asc("student_id")).select(
        "student_id", "name", "city", "standard", "total_marks"
    )


def student_totals_outputs(mark_lines: DataFrame, student_lines: DataFrame) -> StudentTotals:
    """Totals per student with current standard, name and city, largest total first."""
    marks = ingest(mark_lines, MARKS)
    return StudentTotals(
        report=name_students(mark_summary(marks.valid), student_lines), rejected=marks.rejected.orderBy("line_id")
    )


def student_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total marks per student with current standard, name and city, largest total first."""
    f = Feeds.of(spark, folder)
    return name_students(shared_mark_summary(f), f.lines("student_lines"))


def mark_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Mark lines the student totals job sets aside, verbatim, by ``line_id``."""
    return rejected_lines(Feeds.of(spark, folder).tagged(MARKS)).orderBy("line_id")


def student_mark_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: total marks, number of marks and current standard."""
    return shared_mark_summary(Feeds.of(spark, folder)).select("student_id", "n_marks", "total_marks", "standard")


def subject_mark_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number, 64-bit total and mean of marks per (standard, subject)."""
    grouped = (
        Feeds.of(spark, folder)
        .valid(MARKS, "standard", "subject", "marks")
        .groupBy("standard", "subject")
        .agg(F.count("*").alias("n_marks"), F.sum(F.col("marks").cast("long")).alias("total_marks"))
    )
    return grouped.withColumn("avg_marks", F.col("total_marks") / F.col("n_marks"))


def top_students_per_standard(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """In each current standard, the ``k`` students with the largest totals, ranked 1..k."""
    summary = shared_mark_summary(Feeds.of(spark, folder))
    ranked = top_k_per_group(summary, "standard", k, [F.desc("total_marks"), F.asc("student_id")])
    return ranked.select("standard", "student_id", "total_marks", F.col("rank").cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MARK_SUMMARY = (
    "mark_summary AS (SELECT student_id, count(*) AS n_marks, CAST(sum(CAST(marks AS BIGINT)) AS BIGINT) "
    "AS total_marks, arg_max(standard, line_id) AS standard FROM marks GROUP BY student_id)\n"
)

STUDENT_TOTALS_SQL = with_feeds(marks=MARKS, students=STUDENTS) + ", " + _MARK_SUMMARY + """
SELECT m.student_id, coalesce(s.name, 'unknown') AS name, coalesce(s.city, 'unknown') AS city,
       m.standard, m.total_marks
FROM mark_summary m LEFT JOIN students_latest s USING (student_id)
ORDER BY m.total_marks DESC, m.student_id
"""

MARK_REJECTS_SQL = with_feeds(marks=MARKS) + """
SELECT line_id, line FROM marks_tagged WHERE NOT is_valid ORDER BY line_id
"""

STUDENT_MARK_SUMMARY_SQL = with_feeds(marks=MARKS) + ", " + _MARK_SUMMARY + """
SELECT student_id, n_marks, total_marks, standard FROM mark_summary
"""

SUBJECT_MARK_SUMMARY_SQL = with_feeds(marks=MARKS) + """
SELECT standard, subject, count(*) AS n_marks, CAST(sum(CAST(marks AS BIGINT)) AS BIGINT) AS total_marks,
       CAST(sum(CAST(marks AS BIGINT)) AS DOUBLE) / count(*) AS avg_marks
FROM marks GROUP BY standard, subject
"""

TOP_STUDENTS_PER_STANDARD_SQL = with_feeds(marks=MARKS) + ", " + _MARK_SUMMARY + """
SELECT standard, student_id, total_marks,
       CAST(row_number() OVER (PARTITION BY standard ORDER BY total_marks DESC, student_id) AS INTEGER) AS rank
FROM mark_summary
QUALIFY rank <= 3
"""
