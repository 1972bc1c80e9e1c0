"""Readers for directories of text files that track the source of each line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from lectern.functions.text import substring_after_last
from lectern.functions.values import content_digest
from lectern.operators.joins import lookup_join, materialize_and_broadcast
from lectern.sources.locations import Location
from lectern.sources.scratch import materialize

_SPLIT_COLUMNS = ["source", "file_path", "file_block_start"]
# Bin size, in lines, for the range join of lines to splits. A line is only compared with splits overlapping its bin.
_PAGE_LINES = 1 << 16


def file_name() -> Column:
    """Return the name of each row's source file."""
    return _decode_path(col("_metadata.file_name"))


def file_path() -> Column:
    """Return the full path of each row's source file."""
    return _decode_path(col("_metadata.file_path"))


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each row's file path relative to ``path`` (or its glob's base directory), falling back to the file name."""
    depth = Location(spark, re.split(r"/[^/]*[*?[{]", str(path))[0] or "/.").depth
    relative_path = regexp_replace(
        "_metadata.file_path", rf"^[^:]*:(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/?", ""
    )
    return when(relative_path != "", _decode_path(relative_path)).otherwise(file_name())


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``file_name, body`` row per file, including empty files. Many small files are packed into each task."""
    whole_files_df = spark.read.text(path, wholetext=True)
    # Spark scans skip zero-byte files. This scan selects only file names, so it reads no content.
    non_empty_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(file_name().alias("file_name"))
    )
    empty_files_df = materialize(
        _list_file_names(whole_files_df).join(
            non_empty_files_df, "file_name", "left_anti"
        )
    )
    return to_documents(whole_files_df).unionByName(
        empty_files_df.withColumn("body", lit(""))
    )


def to_documents(whole_files_df: DataFrame) -> DataFrame:
    """Convert a whole-file scan to ``file_name, body`` and strip the BOM, which Spark only does when reading by line."""
    body = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    return whole_files_df.select(file_name().alias("file_name"), body.alias("body"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``file_name, line`` row per line. Large files are split across tasks."""
    return spark.read.text(path).select(
        file_name().alias("file_name"), col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, source: Column | None = None
) -> DataFrame:
    """Read all files under ``path`` as ``source, line_no, line, modified_at``.

    ``line_no`` starts at 1 for each ``source``, which defaults to ``relative_file_path`` and can be any expression over
    ``_metadata``. Files that share a source are numbered consecutively in path order. No file has to be read by a
    single task: lines are numbered within each split, then offset by the line counts of the preceding splits.
    """
    lines_df = materialize(
        _read_lines_with_splits(
            spark, path, relative_file_path(spark, path) if source is None else source
        )
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    offsets_df = materialize(
        _summarize_splits(lines_df).select(*_SPLIT_COLUMNS, "shift")
    )
    return lookup_join(lines_df, offsets_df, _SPLIT_COLUMNS).select(
        "source", line_no, "line", "modified_at"
    )


def files_match_lines(path: str, lines_df: DataFrame) -> bool:
    """Return whether the files under ``path``, in path order, exactly match the 1-based ``line_no, line`` rows.

    Neither side is copied or shuffled. Each file split is hashed as it is read, and the stored lines are hashed with
    the ``serial`` IDs they would have had in that split.
    """
    spark = lines_df.sparkSession
    if not Location(spark, path).exists():
        return lines_df.isEmpty()
    digest = content_digest("serial", "line").alias("digest")
    splits_df = materialize_and_broadcast(
        _summarize_splits(_read_lines_with_splits(spark, path, lit("")), digest).drop(
            *_SPLIT_COLUMNS
        )
    )
    ranges_df = splits_df.selectExpr(
        "last", "shift", "last + shift - size + 1 AS start", "last + shift AS end"
    )
    ranges_df = ranges_df.withColumn(
        "page",
        expr(f"explode(sequence(start div {_PAGE_LINES}, end div {_PAGE_LINES}))"),
    )
    join_condition = expr(
        f"line_no div {_PAGE_LINES} = page AND line_no BETWEEN start AND end"
    )
    joined_df = lines_df.join(broadcast(ranges_df), join_condition, "left").withColumn(
        "serial", col("line_no") - col("shift")
    )
    return dict(joined_df.groupBy("last").agg(digest).collect()) == dict(
        splits_df.select("last", "digest").collect()
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, separator: str
) -> DataFrame:
    """Read unquoted CSV or TSV, mapping fields to columns by position. Empty, missing and malformed fields are null."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields_df = spark.read.text(path).select(split("value", separator).alias("fields"))
    return fields_df.select(
        [
            nullif(get("fields", i), lit("")).try_cast(c.dataType).alias(c.name)
            for i, c in enumerate(columns)
        ]
    )


def _read_lines_with_splits(
    spark: SparkSession, path: str, source: Column
) -> DataFrame:
    """Read lines with their split metadata and a ``serial`` ID that is consecutive within each split."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        source.alias("source"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )


def _summarize_splits(lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each split's line count (``size``), max serial ID (``last``) and ID-to-line-number offset (``shift``)."""
    split_stats_df = lines_df.groupBy(_SPLIT_COLUMNS).agg(
        count("*").alias("size"), F.max("serial").alias("last"), *aggregates
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("file_path", "file_block_start")
    )
    return split_stats_df.withColumn("shift", cumulative_size - col("last"))


def _decode_path(path: Column) -> Column:
    """Decode a percent-encoded path as reported by Spark."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _list_file_names(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file of ``df``. The file listing stays in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        _decode_path(substring_after_last("value", "/")).alias("file_name")
    )
