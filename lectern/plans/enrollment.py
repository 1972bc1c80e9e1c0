"""Queries over the tables ``enrollments``, ``enrollment_lines`` and ``legacy_enrollment_lines``."""

from pyspark.sql import DataFrame, SparkSession

from lectern.enrollment import exports, jobs, loads, registry
from lectern.sources.scratch import new_scratch_path
from lectern.sources.tables import load_table, repartition_small_scan
from lectern.sources.versioned import VersionedFolder


def attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average attendance and student count per program and course from the CSV exports."""
    return jobs.write_attendance_report(
        _load_lines(spark, data_dir), new_scratch_path(spark, "attendance")
    )


def attendance_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance for groups of more than five students from exports in the legacy layout."""
    return jobs.build_legacy_attendance_report(
        _load_lines(spark, data_dir, "legacy_enrollment_lines")
    )


def faculty_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass count, result count and pass rate per faculty member and course from the CSV exports."""
    return jobs.write_pass_rates(
        _load_lines(spark, data_dir), new_scratch_path(spark, "pass-rates")
    )


def student_details_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary student detail rows."""
    lines = load_table(spark, data_dir, "enrollment_lines")
    return jobs.write_student_details(
        lines, new_scratch_path(spark, "preview"), jobs.PREVIEW_ROWS
    )


def student_details_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all student detail rows, filling missing values with defaults."""
    return jobs.write_student_details(
        _load_lines(spark, data_dir), new_scratch_path(spark, "details")
    )


def enrollment_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed export lines from both layouts into one typed table."""
    table = VersionedFolder(spark, new_scratch_path(spark, "enrollments"))
    return loads.load_exports(_load_lines_by_layout(spark, data_dir), table)


def enrollment_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines quarantined by the typed load, with reject reasons, for the registry to correct."""
    table = VersionedFolder(spark, new_scratch_path(spark, "enrollments"))
    loads.load_exports(_load_lines_by_layout(spark, data_dir), table)
    return loads.read_quarantined_exports(table)


def enrollment_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected course attempts from the exports and return the registry with each row's action."""
    registry_table = loads.Registry(
        spark,
        new_scratch_path(spark, "registry"),
        load_table(spark, data_dir, "enrollments"),
    )
    return registry_table.update(_load_lines_by_layout(spark, data_dir))


def enrollment_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per export file that the reports, which ignore CSV quoting, drop, misalign or misparse."""
    return exports.audit(load_table(spark, data_dir, "enrollment_lines"))


def program_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up student count, attendance and pass rate per course, per program and overall."""
    return registry.program_overview(load_table(spark, data_dir, "enrollments"))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's courses, passes, credits and latest period."""
    return registry.transcripts(load_table(spark, data_dir, "enrollments"))


def pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's period-over-period pass rate trend."""
    return registry.pass_rate_trend(load_table(spark, data_dir, "enrollments"))


def faculty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the faculty members of each course by pass rate."""
    return registry.faculty_ranking(load_table(spark, data_dir, "enrollments"))


def approx_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count and attendance percentiles per program and course."""
    return registry.attendance_summary(load_table(spark, data_dir, "enrollments"))


def _load_lines(
    spark: SparkSession, data_dir: str, table: str = "enrollment_lines"
) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, table))


def _load_lines_by_layout(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "current": _load_lines(spark, data_dir),
        "legacy": _load_lines(spark, data_dir, "legacy_enrollment_lines"),
    }
