"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lectern.session import get_parallelism

_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "articles": "file_name string, body string, arrived_at timestamp_ntz",
    "focus_articles": "file_name string, body string",
    "stop_lines": "line_no bigint, line string",
    "search_phrases": "phrase_id bigint, phrase string",
    "enrollments": (
        "student_id string, student_name string, course string, program string, batch string, "
        "faculty_name string, course_type string, classes_attended int, classes_absent int, "
        "avg_attendance_percent string, enrollment_date string, course_credit float, "
        "obtained_marks_grade string, exam_result string, period string"
    ),
    "enrollment_lines": _FILE_LINES_SCHEMA,
    "legacy_enrollment_lines": _FILE_LINES_SCHEMA,
    "oplog": (
        "entry_id bigint, store string, op_id bigint, op string, sid string, course string, "
        "grade string, ts timestamp_ntz"
    ),
    "oplog_lines": "line_id bigint, store string, line string",
    "grade_rows": "store string, sid string, course string, grade string, ts timestamp_ntz",
    "script_lines": "script_id bigint, line_no bigint, issued_at timestamp_ntz, line string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table at ``<data_dir>/<name>.parquet``."""
    return read_table(spark, name, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{columns_ddl}>>)) LIMIT 0"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores ahead of expensive per-row work. Larger scans are unchanged."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
