"""A streaming data source that tails append-only text files.

Spark's file source reads each file once and ignores later appends. This source instead tracks a byte position per file
in its offset: the end of the last complete line. A partial line is not read until its line feed is written. New data is
split into byte ranges that tasks read in parallel, so one large log is no slower than many small ones. A rotated file
keeps its position under its new name.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, rtrim
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lectern.sources.byte_ranges import (
    BYTE_ORDER_MARK,
    PROBE_BYTES,
    RANGE_BYTES,
    find_split_boundary,
    resolve_file_system,
)
from lectern.sources.locations import Location
from lectern.streaming.rotation import (
    generation_of,
    list_generations,
    has_mark,
    is_archive,
    is_copytruncate_in_progress,
    create_bookmark,
    open_bookmarked_file,
)

_LINE_FEED = re.compile(b"\n")


def tail(spark: SparkSession, path: str) -> DataFrame:
    """Stream each complete line of a log, or of all logs under a directory, exactly once.

    The columns are ``generation, path, position, line``. ``position`` is the line's byte offset, and the first three
    columns give the write order within a batch. A log includes its rotated files. The path does not need to exist yet.
    Names starting with ``.`` or ``_`` are skipped, as are compressed rotated files, so compression must be delayed until
    a file has been read. Files may be deleted, but the stream fails if one is truncated or rewritten, to avoid data loss.
    """
    spark.dataSource.register(TailSource)
    reader = spark.readStream.format(TailSource.name())
    lines = reader.options(
        uri=Location(spark, path).uri, range_bytes=RANGE_BYTES.of(spark)
    ).load()
    return lines.withColumn(
        "line", rtrim(make_valid_utf8(col("line").cast("string")), lit("\r\n"))
    )


class TailSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "lectern_tail"

    def schema(self) -> str:
        return "generation bigint, path string, position bigint, line binary"

    def streamReader(self, schema: StructType) -> "TailReader":
        return TailReader(self.options["uri"], int(self.options["range_bytes"]))


@dataclass
class LineRange(InputPartition):
    """The lines starting in byte range ``[start, end)`` of the file identified by the bookmark ``mark``."""

    path: str
    mark: list[int]
    start: int
    end: int


class TailReader(DataSourceStreamReader):
    """A stream reader whose offsets map each path to a bookmark: a position and a checksum of the preceding bytes."""

    def __init__(self, uri: str, range_bytes: int):
        self._files, self._root = resolve_file_system(uri)
        self._range_bytes = range_bytes
        self._measured: dict[tuple, list[int]] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Return the latest offset, rescanning only files changed since the last call. Retry on concurrent rotation."""
        while True:
            listing = self._listing()
            file_stats = sorted(
                (info.path, info.size, info.mtime_ns) for info in listing
            )
            with suppress(FileNotFoundError):
                bookmarks = {
                    stat: self._measured.get(stat) or self._finished_part(stat[0])
                    for stat in file_stats
                }
                offset = self._without_copies(
                    {
                        path: bookmark
                        for (path, _, _), bookmark in bookmarks.items()
                        if bookmark[0]
                    }
                )
                if not _was_rotated_between(listing, self._listing()):
                    self._measured = bookmarks
                    return offset

    def partitions(self, start: dict, end: dict) -> list[LineRange]:
        start_by_log = _group_offset_by_log(start)
        end_by_log = _group_offset_by_log(end)
        ranges = []
        for log in start_by_log | end_by_log:
            if start_by_log.get(log) != end_by_log.get(log):
                for path, resume_pos in self._resumed_at(
                    start_by_log.get(log, {}), end_by_log.get(log, {})
                ).items():
                    end_pos, size = end[path][0], self._range_bytes
                    ranges += [
                        LineRange(path, end[path], pos, min(pos + size, end_pos))
                        for pos in range(resume_pos, end_pos, size)
                    ]
        return ranges

    def read(self, partition: LineRange) -> Iterator[pa.RecordBatch]:
        with open_bookmarked_file(self._files, partition.path, partition.mark) as file:
            start, end = (
                find_split_boundary(file, position, _LINE_FEED)
                for position in (partition.start, partition.end)
            )
            if (
                partition.start == 0
                and file.read_at(len(BYTE_ORDER_MARK), 0) == BYTE_ORDER_MARK
            ):
                start = len(BYTE_ORDER_MARK)
            lines = file.read_at(end - start, start).splitlines(keepends=True)
        if lines:
            lengths = np.fromiter(map(len, lines), np.int64)
            file_metadata = {
                "generation": generation_of(partition.path).number,
                "path": partition.path,
            }
            columns = {
                name: pa.repeat(value, len(lines))
                for name, value in file_metadata.items()
            }
            yield pa.record_batch(
                columns
                | {"position": start + np.cumsum(lengths) - lengths, "line": lines}
            )

    def _without_copies(self, offset: dict) -> dict:
        last_rotated = [
            path
            for log, bookmarks in _group_offset_by_log(offset).items()
            if log in bookmarks
            for path in list(bookmarks)[-2:-1]
        ]
        copies = {
            path
            for path in last_rotated
            if is_copytruncate_in_progress(self._files, path, offset[path])
        }
        return {
            path: bookmark for path, bookmark in offset.items() if path not in copies
        }

    def _resumed_at(self, previous: dict, current: dict) -> dict[str, int]:
        """Return the resume position for each file of a log. Rotation only lowers generations and preserves order."""

        def is_same_file(candidate: str, path: str, bookmark: list[int]) -> bool:
            if (
                generation_of(candidate) > generation_of(path)
                or current[candidate][0] < bookmark[0]
            ):
                return False
            if current[candidate][0] == bookmark[0]:
                return current[candidate] == bookmark
            with open_bookmarked_file(
                self._files, candidate, current[candidate]
            ) as file:
                return has_mark(file, bookmark)

        positions, candidates = dict.fromkeys(current, 0), list(current)
        for path, bookmark in previous.items():
            if candidate := next(
                (
                    candidate
                    for candidate in candidates
                    if is_same_file(candidate, path, bookmark)
                ),
                None,
            ):
                positions[candidate], candidates = (
                    bookmark[0],
                    candidates[candidates.index(candidate) + 1 :],
                )
            elif (
                not generation_of(path).shifts
                and self._files.get_file_info(path).is_file
            ):
                # The path still exists, so raise unless the previously read file can still be found.
                open_bookmarked_file(self._files, path, bookmark).close()
        return positions

    def _listing(self) -> list[FileInfo]:
        """List the log files, skipping hidden directories because a writer may be moving files inside them."""
        root = self._files.get_file_info(self._root)
        log_files, pending_dirs = (
            ([], [root])
            if root.type == FileType.Directory
            else (list_generations(self._files, self._root), [])
        )
        while pending_dirs:
            for info in self._files.get_file_info(
                FileSelector(pending_dirs.pop().path, allow_not_found=True)
            ):
                if not info.base_name.startswith((".", "_")) and not is_archive(
                    info.path
                ):
                    (log_files if info.is_file else pending_dirs).append(info)
        return log_files

    def _finished_part(self, path: str) -> list[int]:
        with self._files.open_input_file(path) as file:
            for end in range(file.size(), 0, -PROBE_BYTES):
                start = max(end - PROBE_BYTES, 0)
                if length := file.read_at(end - start, start).rfind(b"\n") + 1:
                    return create_bookmark(file, start + length)
        return [0, 0]


def _group_offset_by_log(offset: dict) -> dict[str, dict]:
    """Group an offset's bookmarks by log, oldest file first."""
    grouped = groupby(
        sorted(offset, key=generation_of), lambda path: generation_of(path).log
    )
    return {log: {path: offset[path] for path in paths} for log, paths in grouped}


def _was_rotated_between(
    old_listing: list[FileInfo], new_listing: list[FileInfo]
) -> bool:
    old_sizes, new_sizes = (
        {info.path: info.size for info in listing}
        for listing in (old_listing, new_listing)
    )
    any_shrunk = any(new_sizes.get(path, -1) < size for path, size in old_sizes.items())
    return any_shrunk or any(
        generation_of(path).number < 0 for path in new_sizes.keys() - old_sizes.keys()
    )
