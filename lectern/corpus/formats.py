"""Formatters and readers for the text output of the corpus jobs, consumed by users and downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    left,
    length,
    lit,
    transform,
    when,
)

from lectern.functions.text import (
    substring_after,
    substring_after_last,
    substring_before,
    substring_before_last,
)
from lectern.sources.text_files import read_delimited

_COMPLETE_ENTRY = r"(?s)^[0-9]{1,9}\t\(.*?, [^ ]+\)\z"
_NUMBERED_ENTRY = r"^[0-9]{1,9}\t\([0-9]{1,18}, [^ ]+\)\z"


def format_index_line() -> Column:
    """Format a row as ``pos<TAB>(doc, word)``."""
    return concat("pos", lit("\t("), "doc", lit(", "), "word", lit(")"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a positional index as ``pos, doc, word``, skipping malformed lines."""
    # Words never contain spaces, so the last ", " in the line ends the doc even if either field contains commas.
    doc = substring_after(substring_before_last("value", ", "), "(").alias("doc")
    return (
        spark.read.text(path)
        .where(col("value").rlike(_COMPLETE_ENTRY))
        .select(_parse_position(), doc, _parse_word())
    )


def read_numbered_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return ``pos, doc_id, word`` for all index lines (null if invalid) and ``line, reject_reason`` for invalid ones.

    A line is valid if it has all fields and its doc is numeric.
    """
    lines_df = spark.read.text(path)
    line = col("value")
    is_valid = line.rlike(_NUMBERED_ENTRY)
    doc_id = (
        substring_after_last(substring_before(line, ","), "(")
        .try_cast("bigint")
        .alias("doc_id")
    )
    reject_reason = (
        when(line.rlike(_COMPLETE_ENTRY), "non_numeric_doc")
        .otherwise("missing_field")
        .alias("reject_reason")
    )
    rejected_df = lines_df.where(~is_valid).select(line.alias("line"), reject_reason)
    return (
        lines_df.select(when(is_valid, line).alias("value")).select(
            _parse_position(), doc_id, _parse_word()
        ),
        rejected_df,
    )


def format_latest_word_line() -> Column:
    """Format a row as ``pos<TAB>( doc_id,word)``."""
    return concat("pos", lit("\t( "), "doc_id", lit(","), "word", lit(")"))


def read_latest_words(spark: SparkSession, path: str) -> DataFrame:
    latest_entry = btrim(col("winner"), lit("( )"))
    return read_delimited(spark, path, "pos int, winner string", "\t").select(
        "pos",
        substring_before(latest_entry, ",").cast("bigint").alias("doc_id"),
        substring_after(latest_entry, ",").alias("word"),
    )


def format_pair_line() -> Column:
    """Format a row as ``w1,w2<TAB>n``."""
    return concat("w1", lit(","), "w2", lit("\t"), "n")


def format_stripe_line() -> Column:
    """Format a row as ``word<TAB>neighbor n<TAB>neighbor n...``; only whitespace can never occur inside a word."""
    cells = transform(
        "cells", lambda cell: concat(cell["neighbor"], lit(" "), cell["n"])
    )
    return concat("word", lit("\t"), array_join(cells, "\t"))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, "term string, n bigint", "\t")


def read_document_frequencies(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, "term string, df bigint", "\t")


def _parse_position() -> Column:
    return substring_before("value", "\t").try_cast("int").alias("pos")


def _parse_word() -> Column:
    word_with_paren = substring_after_last("value", " ")
    return left(word_with_paren, length(word_with_paren) - 1).alias("word")
