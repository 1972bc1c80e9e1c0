"""Load DataFrames from command-line paths. Paths ending in ``.parquet`` are read as tables, all others as text."""

import inspect
import re
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lectern.corpus.pieces import needs_chunking, read_chunks
from lectern.functions.terms import Analyzer
from lectern.grades.log_text import LogPaths, parse_log_entries, read_log_files
from lectern.grades.script_text import read_script_files
from lectern.grades.stores import GradeStores
from lectern.sources.scratch import materialize
from lectern.sources.tables import (
    SCHEMAS,
    empty_table,
    read_table,
    repartition_small_scan,
)
from lectern.sources.text_files import read_documents, read_lines, read_numbered_lines


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the modules (excluding imports), keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def articles(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_text(spark, path, "focus_articles", read_documents)


def load_article_lines(spark: SparkSession, path: str, distance: int = 2) -> DataFrame:
    """Load ``file_name, body`` with one row per line of text, so that large files are read in parallel.

    If a line could be too long for one task, the rows are chunks instead, preserving neighbours up to ``distance``.
    """
    if not _is_parquet_path(path) and needs_chunking(spark, path):
        return read_chunks(spark, path, distance)
    return _read_table_or_text(
        spark, path, "focus_articles", read_lines
    ).withColumnRenamed("line", "body")


def stop_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_text(spark, path, "stop_lines", read_lines)


def load_analyzer(spark: SparkSession, stop_words_path: str | None) -> Analyzer:
    return (
        Analyzer.from_lines(stop_lines(spark, stop_words_path))
        if stop_words_path
        else Analyzer()
    )


def phrases(spark: SparkSession, path: str) -> DataFrame:
    """Load one phrase per line, numbered consecutively across all files."""
    return read_numbered_lines(spark, path, lit("")).selectExpr(
        "line_no AS phrase_id", "line AS phrase"
    )


def load_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_text(spark, path, "enrollment_lines", read_lines)


def numbered_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_text(
        spark, path, "enrollment_lines", read_numbered_lines
    ).withColumnRenamed("source", "file_name")


def load_exports_by_layout(
    spark: SparkSession, current_path: str, legacy_path: str | None
) -> dict[str, DataFrame]:
    paths = {"current": current_path, "legacy": legacy_path}
    return {
        layout: numbered_export_lines(spark, path)
        for layout, path in paths.items()
        if path
    }


def parse_log_paths(path_spec: str) -> LogPaths:
    """Parse a text log location: either a directory or per-store paths such as ``SQL=a.log,MONGO=b.log``."""
    if not re.match(r"[A-Z]+=", path_spec):
        return path_spec
    return dict(entry.partition("=")[::2] for entry in path_spec.split(","))


def log_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        repartition_small_scan(read_table(spark, "oplog_lines", path))
        if _is_parquet_path(path)
        else read_log_files(spark, parse_log_paths(path))
    )


def log(spark: SparkSession, path: str) -> DataFrame:
    """Load the operation log. Text logs are parsed once and materialized, since log jobs scan them several times."""
    if _is_parquet_path(path):
        return read_table(spark, "oplog", path)
    return materialize(parse_log_entries(log_lines(spark, path)))


def script_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_text(spark, path, "script_lines", read_script_files)


def grade_rows(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_table(spark, "grade_rows", path)
        if path
        else empty_table(spark, SCHEMAS["grade_rows"])
    )


def open_stores(
    spark: SparkSession, path: str, rows_path: str | None, log_path: str | None
) -> GradeStores:
    return GradeStores(
        spark,
        path,
        grade_rows(spark, rows_path),
        log(spark, log_path) if log_path else None,
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_table_or_text(
    spark: SparkSession, path: str, table_name: str, read_text: Callable[..., DataFrame]
) -> DataFrame:
    return (
        repartition_small_scan(read_table(spark, table_name, path))
        if _is_parquet_path(path)
        else read_text(spark, path)
    )
