"""Read articles of any size, even single-line ones, in parallel as *chunks*.

Spark's text reader passes a whole line to one task as a single value. This module splits files into byte ranges at
whitespace, so no word or character is split. A chunk is a ``file_name, body`` row like any article, plus two columns of
boundary context: ``first_pos``, the number of words of its first line that fall in earlier chunks, and ``ahead``, the
next few words of its last line. Word positions and co-occurrences match those of the unsplit file.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    element_at,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    split,
)

from lectern.functions.batches import iter_batch_rows
from lectern.functions.text import LINE_END, WORD_PATTERN
from lectern.session import get_shuffle_partitions
from lectern.sources.byte_ranges import (
    BYTE_ORDER_MARK,
    PROBE_BYTES,
    RANGE_BYTES,
    find_split_boundary,
    resolve_file_system,
)
from lectern.sources.scratch import materialize
from lectern.sources.text_files import file_name

_WORD_END = re.compile(rb"[ \t\n\r\f]")
# File extensions that Spark treats as compressed text, which cannot be read from an arbitrary offset.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def is_chunked(articles: DataFrame) -> bool:
    return {"first_pos", "ahead"} <= set(articles.columns)


def needs_chunking(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the byte range size and none is compressed. Only reads the file listing."""
    is_large = col("length") > RANGE_BYTES.of(spark)
    is_compressed = col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
    return bool(
        _files(spark, path).agg(bool_or(is_large) & ~bool_or(is_compressed)).first()[0]
    )


def read_chunks(spark: SparkSession, path: str, overlap: int = 0) -> DataFrame:
    """Read text files as ``file_name, body, first_pos, ahead``; co-occurrences are exact within ``overlap`` words."""
    range_bytes = RANGE_BYTES.of(spark)
    start = explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias(
        "start"
    )
    ranges = (
        _files(spark, path)
        .where("length > 0")
        .select("*", start)
        .withColumn("end", col("start") + range_bytes)
    )
    # Computing word offsets takes an extra read of every chunk except the last one in each file.
    non_final_chunks = _read_byte_ranges(
        ranges.where("end < length").withColumn("first_pos", lit(0).cast("bigint")), 0
    )
    with_offsets = ranges.join(
        materialize(_compute_word_offsets(non_final_chunks)), ["uri", "start"], "left"
    ).fillna({"first_pos": 0})
    return _read_byte_ranges(with_offsets, overlap).select(
        "file_name", "body", "first_pos", "ahead"
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(
        col("_metadata.file_path").alias("uri"),
        file_name().alias("file_name"),
        "length",
    )


def _compute_word_offsets(chunks: DataFrame) -> DataFrame:
    """Return ``uri, start, first_pos``: the running word count of the current line at the end of each chunk."""
    last_line = element_at(split("body", LINE_END), -1)
    has_newline = col("body").contains("\n") | col("body").contains("\r")
    tail_counts = chunks.select(
        "uri",
        "end",
        has_newline.alias("breaks"),
        regexp_count(last_line, lit(WORD_PATTERN)).alias("words"),
    )
    tail_counts = tail_counts.withColumn(
        "line", count_if("breaks").over(Window.partitionBy("uri").orderBy("end"))
    )
    running_count = F.sum("words").over(
        Window.partitionBy("uri", "line").orderBy("end")
    )
    return tail_counts.select(
        "uri", col("end").alias("start"), running_count.alias("first_pos")
    )


def _read_byte_ranges(ranges: DataFrame, overlap: int) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (uri, *bounds) in enumerate(
                iter_batch_rows(batch, ["uri", "start", "end"])
            ):
                fs, path = resolve_file_system(uri)
                with fs.open_input_file(path) as file:
                    start, end = (
                        find_split_boundary(file, offset, _WORD_END)
                        for offset in bounds
                    )
                    body = file.read_at(end - start, start).removeprefix(
                        b"" if start else BYTE_ORDER_MARK
                    )
                    lookahead = _read_lookahead_words(file, end, overlap)
                yield batch.slice(row_index, 1).append_column(
                    "body", [body]
                ).append_column("ahead", [lookahead])

    partitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "uri", "start"
    )
    raw_chunks = partitioned.mapInArrow(
        read_partition, f"{ranges.schema.toDDL()}, body binary, ahead binary"
    )
    return raw_chunks.withColumns(
        {name: make_valid_utf8(col(name).cast("string")) for name in ("body", "ahead")}
    )


def _read_lookahead_words(file: pa.NativeFile, boundary: int, max_words: int) -> bytes:
    """Read up to ``max_words`` words after ``boundary``, stopping at the line end, which may be the boundary itself."""
    words, start = [], boundary
    while len(words) < max_words and start < file.size():
        end = find_split_boundary(file, start + PROBE_BYTES, _WORD_END)
        line, *remainder = re.split(
            rb"[\r\n]", file.read_at(end - start + 1, start - 1), maxsplit=1
        )
        words += re.findall(WORD_PATTERN.encode(), line)
        start = file.size() if remainder else end
    return b" ".join(words[:max_words])
