"""Track log files across rotations.

Rotation renames ``sql.log`` to ``sql.log.1``, then to ``sql.log.2`` and so on, or once to ``sql.log-20260105``, and
creates a new ``sql.log``. It may also copy and then truncate the file (copytruncate). A copy has a different inode, and
not all file systems have inodes, so files are identified by a bookmark instead: a byte position and a content checksum.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

_ROTATED_NAME_PATTERN = re.compile(
    r"(.+?)(?:\.(\d{1,3})|[.-](\d{4}-\d\d-\d\d|\d{8}|\d{10}))", re.ASCII
)
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".xz", ".zst")
_DATE_DIGITS = 10
_CHECKSUM_BYTES = 1024


class Generation(NamedTuple):
    """A file's base log path and generation number, which is higher for newer files and 0 for the active file."""

    log: str
    number: int
    # True for numbered suffixes, where each rotation reassigns the name to a different file.
    shifts: bool


def generation_of(path: str) -> Generation:
    if not (match := _ROTATED_NAME_PATTERN.fullmatch(path)):
        return Generation(path, 0, False)
    log, index, date = match.groups()
    return Generation(
        log,
        -1 - int(index) if index else int(date.replace("-", "")) - 10**_DATE_DIGITS,
        bool(index),
    )


def is_archive(path: str) -> bool:
    """Return whether the path is a compressed rotated file."""
    stem, extension = posixpath.splitext(path)
    return extension in _COMPRESSED_SUFFIXES and generation_of(stem).number < 0


def list_generations(files: FileSystem, log: str) -> list[FileInfo]:
    """List a log's rotated and active files, oldest first."""
    siblings = files.get_file_info(
        FileSelector(posixpath.dirname(log), allow_not_found=True)
    )
    log_files = [
        info
        for info in siblings
        if info.is_file and log in (info.path, generation_of(info.path).log)
    ]
    return sorted(log_files, key=lambda info: generation_of(info.path))


def create_bookmark(file: pa.NativeFile, position: int) -> list[int]:
    """Return ``[position, checksum]``, where the checksum covers the bytes just before the position."""
    length = min(position, _CHECKSUM_BYTES)
    return [position, zlib.crc32(file.read_at(length, position - length))]


def has_mark(file: pa.NativeFile, bookmark: list[int]) -> bool:
    return file.size() >= bookmark[0] and create_bookmark(file, bookmark[0]) == bookmark


def is_copytruncate_in_progress(
    files: FileSystem, path: str, bookmark: list[int]
) -> bool:
    """Return whether a rotated file duplicates a prefix of the active log, which is copied but not yet truncated."""
    with files.open_input_file(generation_of(path).log) as active_log:
        return has_mark(active_log, bookmark)


def open_bookmarked_file(
    files: FileSystem, path: str, bookmark: list[int]
) -> pa.NativeFile:
    """Open the file that was bookmarked at ``path``, even if rotation has since renamed it."""

    def iter_candidate_paths() -> Iterator[str]:
        yield path
        yield from (
            info.path
            for info in reversed(list_generations(files, generation_of(path).log))
        )

    for candidate in iter_candidate_paths():
        with suppress(FileNotFoundError):
            if has_mark(file := files.open_input_file(candidate), bookmark):
                return file
            file.close()
    raise OSError(
        f"{path} no longer begins with the {bookmark[0]} bytes that it had, and no rotated file does"
    )
