"""Streaming readers for landing directories, with explicit schemas."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from lectern.grades.log_text import LogPaths, infer_store_from_path
from lectern.grades.model import validate_stores
from lectern.operators.joins import union_all
from lectern.session import get_parallelism
from lectern.sources.tables import SCHEMAS
from lectern.sources.text_files import to_documents, file_path
from lectern.streaming.tail import tail

_BATCH_BYTES_PER_CORE = 512 << 20


def read_table_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files using the schema of the named table."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def log_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream operation log entries from Parquet files."""
    return read_table_stream(spark, "oplog", folder, files_per_batch)


def document_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream whole text files as ``file_name, body``. Each file is read once and must be complete on arrival."""
    return to_documents(
        _build_stream_reader(spark, files_per_batch).text(folder, wholetext=True)
    )


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files, such as CSV exports, as a single ``line`` column."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .text(folder)
        .select(col("value").alias("line"))
    )


def log_line_stream(spark: SparkSession, logs: LogPaths) -> DataFrame:
    """Stream complete lines of new or growing logs as ``store, line``. ``store`` is null if it cannot be inferred."""
    return _union_store_logs(logs, partial(tail, spark))


def closed_log_stream(
    spark: SparkSession, logs: LogPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``log_line_stream``, but for immutable files such as rotated and compressed logs. Each is read once."""

    def read_lines(folder: str) -> DataFrame:
        lines = _build_stream_reader(spark, files_per_batch).text(
            folder, recursiveFileLookup=True
        )
        return lines.select(file_path().alias("path"), col("value").alias("line"))

    return _union_store_logs(logs, read_lines)


def _union_store_logs(
    logs: LogPaths, read_lines: Callable[[str], DataFrame]
) -> DataFrame:
    if not isinstance(logs, dict):
        return read_lines(logs).select(
            infer_store_from_path(col("path")).alias("store"), "line"
        )
    validate_stores(*logs)
    return union_all(
        read_lines(logs[store]).select(lit(store).alias("store"), "line")
        for store in sorted(logs)
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that caps batches by file count, or by bytes by default, so a backlog commits incrementally."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * get_parallelism(spark)
    )
