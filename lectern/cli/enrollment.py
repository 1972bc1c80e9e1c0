"""CLI commands for the enrollment CSV exports and the registry table."""

from pyspark.sql import SparkSession

from lectern.cli import inputs
from lectern.enrollment import jobs, loads
from lectern.learning import passing
from lectern.sources.outputs import print_rows, publish_table
from lectern.sources.scratch import materialize
from lectern.sources.tables import read_table
from lectern.sources.versioned import VersionedFolder


def attendance(
    spark: SparkSession, exports: str, output: str, more_students_than: int = 0
) -> None:
    """Write average attendance and student count per program and course."""
    jobs.write_attendance_report(
        inputs.load_export_lines(spark, exports), output, more_students_than
    )


def legacy_attendance(
    spark: SparkSession,
    exports: str,
    more_students_than: int = jobs.LEGACY_MIN_STUDENTS,
) -> None:
    """Print the attendance report for exports in the legacy layout, sorted by attendance descending."""
    print_rows(
        jobs.build_legacy_attendance_report(
            inputs.load_export_lines(spark, exports), more_students_than
        )
    )


def pass_rates(spark: SparkSession, exports: str, output: str) -> None:
    """Write the pass count, result count and pass rate per teacher and course."""
    jobs.write_pass_rates(inputs.load_export_lines(spark, exports), output)


def student_details(
    spark: SparkSession, exports: str, output: str, preview: bool = False
) -> None:
    """Write the details of all enrolled students, or ten arbitrary rows as a preview."""
    jobs.write_student_details(
        inputs.load_export_lines(spark, exports),
        output,
        jobs.PREVIEW_ROWS if preview else None,
    )


def load_exports(
    spark: SparkSession,
    exports: str,
    table: str,
    legacy_exports: str | None = None,
    snapshot: str | None = None,
) -> None:
    """Load exports into the typed table and quarantine malformed lines. Optionally write a Parquet copy to SNAPSHOT."""
    loaded_df = loads.load_exports(
        inputs.load_exports_by_layout(spark, exports, legacy_exports),
        VersionedFolder(spark, table),
    )
    if snapshot:
        publish_table(loaded_df, snapshot)


def update_registry(
    spark: SparkSession,
    exports: str,
    table: str,
    legacy_exports: str | None = None,
    enrollments: str | None = None,
    snapshot: str | None = None,
) -> None:
    """Upsert new and corrected attempts into the registry table. A new table is seeded from ENROLLMENTS."""
    registry = loads.Registry(
        spark,
        table,
        read_table(spark, "enrollments", enrollments) if enrollments else None,
    )
    registry.update(inputs.load_exports_by_layout(spark, exports, legacy_exports))
    if snapshot:
        publish_table(registry.table.read(), snapshot)


def export_rejects(spark: SparkSession, table: str) -> None:
    """Print the quarantined export lines of the typed table or the registry table."""
    print_rows(
        loads.read_quarantined_exports(VersionedFolder(spark, table)).orderBy(
            "layout", "file_name", "line_no"
        )
    )


def train_pass_model(spark: SparkSession, enrollments: str, output: str) -> None:
    """Train the pass prediction model; write the model, its scores and its metrics on held-out students."""
    passing.write_predictions(read_table(spark, "enrollments", enrollments), output)


def predict_passes(
    spark: SparkSession, enrollments: str, model: str, output: str
) -> None:
    """Score enrollments with a saved pass prediction model."""
    attempts_df = materialize(
        passing.build_attempts(read_table(spark, "enrollments", enrollments))
    )
    publish_table(passing.PassModel.load(model).score(attempts_df), output)
