"""Positional indexing of articles, and selection of the latest article's word at each position.

An article's *doc* is its file name up to the first dot. Parsed as a number, it serves as both the document id and
the article's timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, replace, struct, when

from lectern.corpus.pieces import is_chunked
from lectern.functions.text import substring_before, lines, words
from lectern.functions.values import serial_number


def parse_doc_name() -> Column:
    return substring_before("file_name", ".").alias("doc")


def doc_id() -> Column:
    """Parse the doc name as a number; null for names such as ``draft-400.txt``."""
    return serial_number(parse_doc_name()).alias("doc_id")


def split_article_lines(articles: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, doc_id, line`` with one row per line, numbered from 0 in each file."""
    docs = articles.select("file_name", doc_id(), "body")
    numbered_lines = docs.select(
        "file_name", "doc_id", posexplode(lines("body")).alias("line_no", "line")
    )
    return numbered_lines.select("file_name", "line_no", "doc_id", "line")


def build_positional_index(articles: DataFrame) -> DataFrame:
    """Return ``pos, doc, word`` for every raw word, without a shuffle. ``pos`` restarts at 0 on each line."""
    docs = articles.select(
        parse_doc_name(),
        "body",
        "first_pos" if is_chunked(articles) else lit(0).alias("first_pos"),
    )
    doc_lines = docs.select(
        "doc", "first_pos", posexplode(lines("body")).alias("line_no", "line")
    )
    word_offset = (
        when(col("line_no") == 0, col("first_pos")).otherwise(0).alias("opening")
    )
    tokens = doc_lines.select(
        "doc", word_offset, posexplode(words("line")).alias("at", "word")
    )
    return tokens.selectExpr("opening + at AS pos", "doc", "word")


def latest_word_by_position(index: DataFrame, counted: bool = False) -> DataFrame:
    """Return the latest document's word at each position of a ``pos, doc_id, word`` index.

    Parentheses are stripped from words first, and words left empty are ignored.
    If ``counted``, every position is returned with its ``entries`` count, and a null word if it has no candidate.
    """
    cleaned = index.withColumn("word", replace(replace("word", lit("(")), lit(")")))
    return (
        get_latest_per_position(cleaned, entries=count("*"))
        if counted
        else get_latest_per_position(cleaned.where("word != ''"))
    )


def latest_word_by_line_position(articles: DataFrame) -> DataFrame:
    """Compute ``latest_word_by_position`` directly from articles, excluding those without a document id."""
    index = build_positional_index(articles.where(doc_id().isNotNull()))
    return latest_word_by_position(
        index.select("pos", col("doc").try_cast("bigint").alias("doc_id"), "word")
    )


def latest_word_by_document_position(articles: DataFrame) -> DataFrame:
    """Return the latest document's raw word at each position, with positions counted across the whole body."""
    docs = articles.select(doc_id(), "body").where("doc_id IS NOT NULL")
    return get_latest_per_position(
        docs.select("doc_id", posexplode(words("body")).alias("pos", "word"))
    )


def get_latest_per_position(index: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the highest ``doc_id`` per ``pos`` and its smallest word. Partial results can be re-aggregated.

    ``extra_aggs`` are additional aggregates per position; entries without a word contribute only to those.
    """
    sort_key = when(col("word") != "", struct((-col("doc_id")).alias("age"), "word"))
    latest = index.groupBy("pos").agg(
        F.min(sort_key).alias("best"),
        *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return latest.select(
        "pos", (-col("best.age")).alias("doc_id"), "best.word", *extra_aggs
    )
