"""Standard reports over enrollment records from either CSV exports or the registry table.

Null grouping keys form their own group, and strings are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lit

from lectern.functions.values import percent, plain_decimal

FACULTY_COURSE_KEY = ["faculty_name", "course"]
DETAIL_COLUMNS = ["course", "student_id", "faculty_name", "program", "batch"]
# Fill values for nulls in the student details report.
DETAIL_DEFAULTS = {"faculty_name": "N/A", "batch": "Unassigned"}


def is_passed() -> Column:
    """Return whether the exam result is exactly ``Pass``; null if the result is pending."""
    return col("exam_result") == "Pass"


def parse_attendance() -> Column:
    """Parse the attendance percentage as a number; null if it is not a plain decimal."""
    return plain_decimal(col("avg_attendance_percent"))


def attendance_report(records: DataFrame, student_threshold: int = 0) -> DataFrame:
    """Return mean attendance and distinct student count per program and course, over records with valid attendance."""
    valid_records = records.withColumn("attendance", parse_attendance()).where(
        "attendance IS NOT NULL"
    )
    report = valid_records.groupBy("program", "course").agg(
        avg("attendance").alias("avg_attendance"),
        count_distinct("student_id").alias("student_count"),
    )
    return report.where(col("student_count") > student_threshold)


def pass_rates(records: DataFrame) -> DataFrame:
    """Return passes, results and pass rate per faculty and course. Excludes pending results; counts duplicates."""
    results = records.where("exam_result IS NOT NULL")
    return combine_pass_rates(
        results.withColumns(
            {"pass_count": is_passed().cast("int"), "total_students": lit(1)}
        )
    )


def combine_pass_rates(partial_counts: DataFrame) -> DataFrame:
    """Merge the rows of several ``pass_rates`` reports into one report."""
    totals = partial_counts.groupBy(FACULTY_COURSE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("pass_count", "total_students")]
    )
    return totals.withColumn(
        "pass_rate", percent(col("pass_count"), col("total_students"))
    )


def student_details(records: DataFrame) -> DataFrame:
    """Return one row per record with a non-null student, course and program, filling in missing faculty and batch."""
    return (
        records.dropna(subset=["student_id", "course", "program"])
        .select(DETAIL_COLUMNS)
        .fillna(DETAIL_DEFAULTS)
    )
