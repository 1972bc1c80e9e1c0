"""Jobs that write reports from raw CSV export lines. Each returns the rows it wrote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lectern.enrollment import exports, reports
from lectern.sources.outputs import to_delimited_line, publish_lines
from lectern.sources.text_files import read_delimited

LEGACY_MIN_STUDENTS = 5
PREVIEW_ROWS = 10


def write_attendance_report(
    lines: DataFrame, output: str, student_threshold: int = 0
) -> DataFrame:
    """Write the attendance report as CSV, highest attendance first."""
    report = reports.attendance_report(
        exports.parse_student_records(lines), student_threshold
    )
    return _publish_csv(
        report.orderBy(desc("avg_attendance"), "program", "course"), output
    )


def build_legacy_attendance_report(
    lines: DataFrame, student_threshold: int = LEGACY_MIN_STUDENTS
) -> DataFrame:
    """Build the attendance report for legacy exports, highest first. The mean includes lines without a student id."""
    report = reports.attendance_report(
        exports.split_fields(lines, "legacy"), student_threshold
    )
    return report.orderBy(desc("avg_attendance"), "program", "course")


def write_pass_rates(lines: DataFrame, output: str) -> DataFrame:
    """Write faculty pass rates as CSV, highest rate first."""
    report = reports.pass_rates(exports.parse_student_records(lines))
    return _publish_csv(
        report.orderBy(desc("pass_rate"), *reports.FACULTY_COURSE_KEY), output
    )


def write_student_details(
    lines: DataFrame, output: str, limit: int | None = None
) -> DataFrame:
    """Write student details as CSV, optionally as a preview of ``limit`` arbitrary rows."""
    details = reports.student_details(exports.parse_student_records(lines))
    return _publish_csv(details if limit is None else details.limit(limit), output)


def _publish_csv(df: DataFrame, output: str) -> DataFrame:
    """Publish unquoted CSV and read it back. Fields were split on commas and contain none, so they round-trip."""
    publish_lines(df, to_delimited_line(df.columns, ","), output)
    return read_delimited(df.sparkSession, output, df.schema, ",")
